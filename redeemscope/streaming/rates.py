"""Structured Streaming versions of the rate ingest.

Landed search responses arrive as files in a landing folder, in landing
order. Every query keeps its progress in a checkpoint folder, so it can be
stopped and restarted without losing or repeating rows:

* :func:`start_build_rates` keeps each distinct eligible offer once with a
  stateful ``dropDuplicates`` and appends it to a Parquet file sink, whose
  commit log makes the writes exactly-once. Rejected responses go to a second
  sink, one row per response id.
* :func:`start_cheapest_nightly_rate`, :func:`start_error_counts_hourly`,
  :func:`start_rejects_by_reason` and :func:`start_late_drop_nightly_minimum`
  maintain keyed tables. Each
  micro-batch writes the next snapshot of the table, which carries the query's
  and the batch's id, so a batch replayed after a failure changes nothing. A
  query with a new checkpoint goes on from the table as it is.

No query drops rows for lateness except :func:`start_late_drop_nightly_minimum`,
whose purpose is to keep no more state than its limit needs.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from redeemscope.operators import ingest
from redeemscope.functions import phone_key
from redeemscope.operators.normalize import drop_null_keys, normalize_rates, usd_total
from redeemscope.schemas import HOTEL_KEY, INPUT_SCHEMAS, NIGHT_KEY, RATE_COLUMNS
from redeemscope.sources.responses import decode_responses
from redeemscope.sources.snapshots import is_merged, read_all_snapshots, read_snapshot, write_snapshot

# Schema of a landed response row.
LANDED_RESPONSE_SCHEMA = INPUT_SCHEMAS["offer_responses"]


def read_landed_responses(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed responses from Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(LANDED_RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(writer, trigger: dict | None, name: str) -> StreamingQuery:
    writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# ---------------------------------------------------------------------------
# Rates table and rejects
# ---------------------------------------------------------------------------
def start_build_rates(
    responses: DataFrame,
    rates_path: str,
    rejects_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the rates and rejects queries over a stream of landed responses.

    No watermark is used: a late response is never dropped, and a copy that
    arrives in any later batch is recognised by the deduplication state.
    """
    rates = (
        ingest.flatten_offers(responses)
        .where(ingest.is_eligible_rate())
        .select(*RATE_COLUMNS)
        .dropDuplicates(RATE_COLUMNS)
    )
    rejects = ingest.rejected_responses(responses)
    q1 = _start(
        rates.writeStream.format("parquet")
        .option("path", rates_path)
        .option("checkpointLocation", f"{checkpoint_dir}/rates")
        .outputMode("append"),
        trigger,
        "build_rates",
    )
    q2 = _start(
        rejects.writeStream.format("parquet")
        .option("path", rejects_path)
        .option("checkpointLocation", f"{checkpoint_dir}/rejects")
        .outputMode("append"),
        trigger,
        "rejected_responses",
    )
    return [q1, q2]


# ---------------------------------------------------------------------------
# Keyed tables maintained batch by batch
# ---------------------------------------------------------------------------
def _batch_name(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """Name of a batch by its query's and its own id, the same when it is replayed."""
    query = json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]
    return f"{query}-{batch_id}"


def _merge_into_snapshot(table_path: str, checkpoint_dir: str, keys: list[str], value: str, how: str):
    """foreachBatch function merging a batch of (keys, value) rows into the
    table at ``table_path``: ``how`` is 'least' (keep the smaller value) or
    'add' (sum the values)."""
    agg = F.min if how == "least" else F.sum

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = _batch_name(spark, checkpoint_dir, batch_id)
        if is_merged(spark, table_path, merged):
            return
        rows = batch.groupBy(*keys).agg(agg(value).alias(value))
        old = read_snapshot(spark, table_path)
        if old is not None:
            rows = old.unionByName(rows).groupBy(*keys).agg(agg(value).alias(value))
        write_snapshot(spark, table_path, rows, merged)

    return merge


def read_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Current content of a table maintained by these streams."""
    return read_snapshot(spark, table_path)


def nightly_offer_rows(responses: DataFrame, search_regions: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Eligible offers of a response stream with their region, city key,
    phone key and US-dollar total, rows with a null key dropped."""
    offers = ingest.flatten_offers(responses).where(ingest.is_eligible_rate()).select(*RATE_COLUMNS)
    return drop_null_keys(normalize_rates(offers, search_regions, currency_rates)).select(*NIGHT_KEY, "adj_total")


def start_cheapest_nightly_rate(
    responses: DataFrame,
    search_regions: DataFrame,
    currency_rates: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the least US-dollar total per region, city, hotel key and night.

    ``min`` is idempotent, so redelivered rows change nothing and no
    deduplication state is needed; each batch is reduced before it is merged.
    """
    rows = nightly_offer_rows(responses, search_regions, currency_rates).withColumnRenamed("adj_total", "min_total")
    return _start(
        rows.writeStream.foreachBatch(_merge_into_snapshot(table_path, checkpoint_dir, NIGHT_KEY, "min_total", "least"))
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append"),
        trigger,
        "cheapest_nightly_rate",
    )


def start_error_counts_hourly(responses: DataFrame, table_path: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Count distinct responses per fetch hour and outcome.

    Each response id is counted once: a stateful ``dropDuplicates`` passes
    only its first copy, and each batch adds its counts to the table. A late
    response updates its old hour.
    """
    decoded = decode_responses(responses).select(
        "response_id",
        # Cut from the text, as the time has no zone and may not exist in the session's.
        F.concat(F.substring(F.col("fetched_at").cast("string"), 1, 13), F.lit(":00:00"))
        .cast("timestamp_ntz").alias("window_start"),
        "status",
    )
    merge = _merge_into_snapshot(table_path, checkpoint_dir, ["window_start", "status"], "responses", "add")
    firsts = decoded.dropDuplicates(["response_id"]).withColumn("responses", F.lit(1).cast("long"))
    return _start(
        firsts.drop("response_id")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append"),
        trigger,
        "error_counts_hourly",
    )


def start_rejects_by_reason(responses: DataFrame, table_path: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Count distinct rejected responses per search code and reason.

    As for :func:`start_error_counts_hourly`, a response id counts once, however
    often and late it is delivered.
    """
    rejects = ingest.rejected_responses(responses).select("search_code", "reason", F.lit(1).cast("long").alias("responses"))
    merge = _merge_into_snapshot(table_path, checkpoint_dir, ["search_code", "reason"], "responses", "add")
    return _start(
        rejects.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir).outputMode("append"),
        trigger,
        "rejects_by_reason",
    )


def drop_late_rows(batch: DataFrame, progress: DataFrame | None, lateness: dt.timedelta) -> tuple[DataFrame, DataFrame]:
    """Rows of ``batch`` in time, and the new progress: per landing date the greatest
    ``fetched_at``.

    A row is late if it was fetched more than ``lateness`` before the greatest fetch
    time of all earlier landing dates. As the limit follows landing dates, it does not
    depend on how rows are split into batches, and a repeated row is judged as before.
    """
    dated = batch.withColumn("landed_on", F.to_date("landed_at"))
    newest = dated.groupBy("landed_on").agg(F.max("fetched_at").alias("newest"))
    if progress is not None:
        newest = newest.unionByName(progress).groupBy("landed_on").agg(F.max("newest").alias("newest"))
    # One row per landing date.
    earlier = Window.orderBy("landed_on").rowsBetween(Window.unboundedPreceding, -1)
    limits = newest.select("landed_on", (F.max("newest").over(earlier) - F.lit(lateness)).alias("limit"))
    in_time = dated.join(limits, "landed_on").where("limit IS NULL OR fetched_at >= limit")
    return in_time.drop("landed_on", "limit"), newest


def start_late_drop_nightly_minimum(
    responses: DataFrame,
    search_regions: DataFrame,
    currency_rates: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    lateness: dt.timedelta = dt.timedelta(days=1),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the least US-dollar total per region, city, hotel key and night, over the
    responses that landed in time.

    The only state besides the table is one row per landing date, stored in
    ``<table_path>-progress``; see :func:`drop_late_rows`.
    """
    progress_path = f"{table_path}-progress"
    merge = _merge_into_snapshot(table_path, checkpoint_dir, NIGHT_KEY, "min_total", "least")

    def merge_in_time(batch: DataFrame, batch_id: int) -> None:
        in_time, progress = drop_late_rows(batch, read_snapshot(batch.sparkSession, progress_path), lateness)
        rows = nightly_offer_rows(in_time, search_regions, currency_rates)
        merge(rows.withColumnRenamed("adj_total", "min_total"), batch_id)
        write_snapshot(batch.sparkSession, progress_path, progress)

    return _start(
        responses.writeStream.foreachBatch(merge_in_time).option("checkpointLocation", checkpoint_dir).outputMode("append"),
        trigger,
        "late_drop_nightly_minimum",
    )


# ---------------------------------------------------------------------------
# Alerts
# ---------------------------------------------------------------------------
HOTEL_NIGHT = [*HOTEL_KEY, "check_in_date"]


def response_prices(responses: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Each response's cheapest flexible rate per hotel night, for nights after it landed."""
    offers = ingest.flatten_offers(responses, carry=("fetched_at", "landed_at")).where(ingest.is_eligible_rate())
    priced = offers.join(currency_rates.select("currency", "usd_per_unit"), "currency", "left").select(
        "response_id", "landed_at", "fetched_at", "chain_code", phone_key("phone_number").alias("phone_key"), "check_in_date",
        usd_total(F.col("total"), F.col("usd_per_unit")).alias("price"),
    )
    return (
        priced.where("price > 0 AND to_date(landed_at) < check_in_date").dropna(subset=HOTEL_NIGHT)
        .groupBy("response_id", "landed_at", "fetched_at", *HOTEL_NIGHT).agg(F.min("price").alias("price"))
    )


def find_price_drops(prices: DataFrame, state: DataFrame | None, most: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Alerts of a batch of response prices, and the state after it: of each hotel night
    the last counted price, when that was fetched, and the last response about it.

    A price counts if it was fetched no earlier than all prices before it, in order of
    landing. An alert is a counted price of at most ``most`` times the one before.
    Responses up to the last one that the state knows of a night are repeats.
    """
    order = F.struct("landed_at", "response_id")
    rows = prices.withColumn("known", F.lit(False))
    if state is not None:
        last = state.select(*HOTEL_NIGHT, F.struct("landed_at", "response_id").alias("last"))
        rows = rows.join(last, HOTEL_NIGHT, "left").where(F.col("last").isNull() | (order > F.col("last"))).drop("last")
        rows = rows.unionByName(state.withColumnRenamed("newest", "fetched_at").withColumn("known", F.lit(True)))
    night = Window.partitionBy(*HOTEL_NIGHT).orderBy("landed_at", "response_id")
    seen = rows.withColumn("newest", F.max("fetched_at").over(night.rowsBetween(Window.unboundedPreceding, 0)))
    counted = seen.where("fetched_at = newest").withColumn("previous", F.lag("price").over(night))
    alerts = counted.where(~F.col("known") & (F.col("price") <= F.col("previous") * F.lit(str(most)).cast("decimal(4,3)"))).select(
        "response_id", "landed_at", *HOTEL_NIGHT, F.col("previous").alias("previous_total"), F.col("price").alias("new_total")
    )
    after = seen.groupBy(*HOTEL_NIGHT).agg(
        F.max(order).alias("last"), F.max("newest").alias("newest"),
        F.max_by("price", F.struct("fetched_at", "landed_at", "response_id")).alias("price"),
    )
    return alerts, after.select(*HOTEL_NIGHT, "last.landed_at", "last.response_id", "newest", "price")


def start_price_drop_alerts(
    responses: DataFrame, currency_rates: DataFrame, alerts_path: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write an alert when a hotel night's cheapest rate falls by a tenth or more.

    Alerts are added to ``alerts_path`` (read them with :func:`read_alerts`) before the
    state in ``<alerts_path>-state`` moves on; both carry the batch's name, so a
    replayed batch alerts nobody twice. Nights that have passed are forgotten; the state
    keeps the last landing date in a row without a hotel, to tell repeats about them.
    """
    state_path = f"{alerts_path}-state"

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = _batch_name(spark, checkpoint_dir, batch_id)
        if is_merged(spark, state_path, name):
            return
        state, prices = read_snapshot(spark, state_path), response_prices(batch, currency_rates)
        days = [batch.agg(F.max(F.to_date("landed_at"))).first()[0]]
        if state is not None:
            days.append(state.where("chain_code IS NULL").agg(F.max("check_in_date")).first()[0])
            state = state.where("chain_code IS NOT NULL")
            if days[1]:
                # New responses land later and only count for nights after that.
                prices = prices.where(F.col("check_in_date") > F.lit(days[1]))
        today = max(filter(None, days), default=None)
        alerts, state = find_price_drops(prices, state)
        if not is_merged(spark, alerts_path, name):
            write_snapshot(spark, alerts_path, alerts, name)
        clock = spark.createDataFrame([(today,)], "check_in_date date")
        ahead = state.where(F.col("check_in_date") > F.lit(today)) if today else state
        write_snapshot(spark, state_path, ahead.unionByName(clock, allowMissingColumns=True), name)

    return _start(
        responses.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint_dir).outputMode("append"),
        trigger,
        "price_drop_alerts",
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame | None:
    """All alerts written so far."""
    return read_all_snapshots(spark, alerts_path)
