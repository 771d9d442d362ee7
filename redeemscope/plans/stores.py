"""Stored tables maintained by merges: the current property catalogue and the
latest eligible offers of each search, the latter also with a log of changes.

All merges are order-free and idempotent: applying the same input again, or
inputs in another order, leaves the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.operators import ingest, monitoring
from redeemscope.schemas import RATE_COLUMNS
from redeemscope.sources import decode_responses, scan_offer_responses
from redeemscope.sources.snapshots import delete_folder, read_snapshot, write_snapshot


class PropertyTable:
    """The current catalogue: each hotel code keeps the rows of the latest
    export that lists it (see :func:`redeemscope.operators.ingest.merge_properties`)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame | None:
        return read_snapshot(self.spark, self.path)

    def merge(self, incoming: DataFrame) -> DataFrame:
        """Merge built property rows into the table and return the new table."""
        current = self.read()
        rows = incoming if current is None else current.unionByName(incoming)
        write_snapshot(self.spark, self.path, ingest.merge_properties(rows))
        return self.read()

    def merge_exports(self, kml_exports: DataFrame, award_chart: DataFrame, brand_chains: DataFrame) -> DataFrame:
        """Merge each export time's documents in turn, oldest first.

        Only the list of export times (one entry per export run) reaches the
        driver; every merge runs as a Spark job.
        """
        # As text: a time without a zone must not pass through the driver's zone.
        exported = kml_exports.select(F.col("exported_at").cast("string").alias("text")).distinct()
        times = [row["text"] for row in exported.orderBy("text").collect()]
        result = self.read()
        for text in times:
            export = kml_exports.where(F.col("exported_at") == F.lit(text).cast("timestamp_ntz"))
            result = self.merge(ingest.build_properties(export, award_chart, brand_chains))
        return result


class LatestSearchTable:
    """For each (search_code, check_in), the eligible offers of its latest
    successful fetch (greatest fetched_at, then greatest response_id).

    One stored table holds both the choice and its offers, so a merge publishes
    them together. A chosen response with no eligible offer is one row with
    ``is_offer`` false, because it still replaces older responses.
    """

    CHOICE = ["search_code", "check_in", "response_id", "fetched_at"]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def rows(self) -> DataFrame | None:
        """The table's offer rows."""
        stored = read_snapshot(self.spark, self.path)
        return stored and stored.where("is_offer").select(*RATE_COLUMNS, "response_id", "fetched_at")

    def merge(self, responses: DataFrame) -> DataFrame:
        """Merge landed responses and return the table's offer rows."""
        choices = monitoring.latest_successful_responses(scan_offer_responses(responses)).select(*self.CHOICE)
        offers = ingest.flatten_offers(responses).where(ingest.is_eligible_rate()).select(*RATE_COLUMNS, "response_id")
        stored = read_snapshot(self.spark, self.path)
        if stored is not None:
            choices = choices.unionByName(stored.select(*self.CHOICE))
            offers = offers.unionByName(stored.where("is_offer").select(*offers.columns))
        latest = F.max_by(F.struct("response_id", "fetched_at"), F.struct("fetched_at", "response_id"))
        chosen = choices.groupBy("search_code", "check_in").agg(latest.alias("latest")).select(
            "search_code", "check_in", "latest.*"
        )
        found = offers.distinct().drop("search_code").withColumn("is_offer", F.lit(True))
        table = chosen.join(found, "response_id", "left").withColumn("is_offer", F.coalesce("is_offer", F.lit(False)))
        write_snapshot(self.spark, self.path, table)
        return self.rows()


class OfferStore:
    """The latest eligible offers of each search, stored by month of check-in, with a
    log of every offer that a refresh added or removed.

    A refresh writes new files only for the months in which a search got a newer
    answer. A list of the current files, itself replaced as a snapshot, publishes the
    new months and their log entries together, so readers and repeated refreshes never
    see half of one.
    """

    SEARCH = ["search_code", "check_in"]
    ANSWER = ["fetched_at", "response_id"]
    OFFER = ["check_in", *RATE_COLUMNS]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: list[str] = []

    def _files(self) -> dict[tuple[str, str], str]:
        """Folder of each month's offers and of each refresh's log entries."""
        listed = read_snapshot(self.spark, f"{self.path}/current")
        return {(row["kind"], row["part"]): row["folder"] for row in listed.collect()} if listed else {}

    def _read(self, kind: str, parts: list[str] | None = None) -> DataFrame | None:
        folders = [folder for (of, part), folder in self._files().items() if of == kind and (parts is None or part in parts)]
        return self.spark.read.parquet(*folders) if folders else None

    def offers(self) -> DataFrame | None:
        """The table's offers: check-in date of the search and the rate columns."""
        stored = self._read("offers")
        return stored and stored.where("is_offer").select(*self.OFFER)

    def changes(self) -> DataFrame | None:
        """The log: ``landed_month``, ``change`` ('added' or 'removed') and the offer."""
        return self._read("changes")

    def refresh(self, responses: DataFrame, landed_month: str) -> list[str]:
        """Take in responses that landed in a month (its first day, as text). Returns
        the check-in months that were written."""
        run = f"{self.path}/data/{landed_month}-{uuid.uuid4().hex}"
        decode_responses(responses).write.parquet(f"{run}/decoded")
        decoded = self.spark.read.parquet(f"{run}/decoded")
        newest = monitoring.latest_successful_responses(scan_offer_responses(decoded)).select(*self.SEARCH, *self.ANSWER)
        stored = self._read("offers")
        if stored is not None:
            known = stored.groupBy(*self.SEARCH).agg(F.max(F.struct(*self.ANSWER)).alias("known"))
            newest = newest.join(known, self.SEARCH, "left").where(
                F.col("known").isNull() | (F.struct(*self.ANSWER) > F.col("known"))
            ).drop("known")
        newest.withColumn("check_in_month", F.trunc("check_in", "month")).write.parquet(f"{run}/answers")
        answers = self.spark.read.parquet(f"{run}/answers")
        months = [row["text"] for row in answers.select(F.col("check_in_month").cast("string").alias("text")).distinct().collect()]
        if months:
            self._replace(run, decoded, answers, sorted(months), landed_month)
        delete_folder(self.spark, f"{run}/decoded")
        return sorted(months)

    def _replace(self, run: str, decoded: DataFrame, answers: DataFrame, months: list[str], landed_month: str) -> None:
        chosen = decoded.join(answers.select("response_id"), "response_id", "left_semi")
        found = ingest.flatten_offers(chosen).where(ingest.is_eligible_rate()).distinct().drop("search_code")
        rows = answers.join(found.withColumn("is_offer", F.lit(True)), "response_id", "left").withColumn(
            "is_offer", F.coalesce("is_offer", F.lit(False))
        )
        before = self._read("offers", months)
        if before is not None:
            before = before.withColumn("check_in_month", F.trunc("check_in", "month"))
            rows = rows.unionByName(before.join(answers.select(*self.SEARCH), self.SEARCH, "left_anti"))
        rows.write.partitionBy("check_in_month").parquet(f"{run}/offers")
        self._written.append(f"{run}/offers")

        after = self.spark.read.parquet(f"{run}/offers").where("is_offer").select(*self.OFFER)
        signed = after.withColumn("sign", F.lit(1))
        if before is not None:
            signed = signed.unionByName(before.where("is_offer").select(*self.OFFER).withColumn("sign", F.lit(-1)))
        changed = signed.groupBy(*self.OFFER).agg(F.sum("sign").alias("sign")).where("sign != 0")
        changed.select(
            F.lit(landed_month).cast("date").alias("landed_month"),
            F.when(F.col("sign") > 0, "added").otherwise("removed").alias("change"), *self.OFFER,
        ).write.parquet(f"{run}/changes")

        files = self._files()
        files |= {("offers", month): f"{run}/offers/check_in_month={month}" for month in months}
        files["changes", run.rsplit("/", 1)[1]] = f"{run}/changes"
        listed = [(kind, part, folder) for (kind, part), folder in sorted(files.items())]
        write_snapshot(
            self.spark, f"{self.path}/current", self.spark.createDataFrame(listed, "kind string, part string, folder string")
        )

    def expire(self) -> list[str]:
        """Delete the offer files written through this object that no month uses any
        more, and return their folders. Those of earlier runs are left alone."""
        used = set(self._files().values())
        old = [folder for folder in self._written if not any(path.startswith(f"{folder}/") for path in used)]
        for folder in old:
            delete_folder(self.spark, folder)
            self._written.remove(folder)
        return old
