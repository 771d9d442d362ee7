"""Monitoring the collection of search responses: redeliveries, late data,
failures, missing searches and price changes between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemscope.functions import phone_key, rate_label
from redeemscope.operators.ingest import (
    ELIGIBLE_RATE_COUNTRIES,
    ELIGIBLE_RATE_TYPE,
    flatten_offers,
)
from redeemscope.operators.normalize import usd_total
from redeemscope.sources.responses import STATUS_DATA, decode_responses
from redeemscope.schemas import HOTEL_KEY


def redelivered_responses(responses: DataFrame) -> DataFrame:
    """Response ids landed more than once, with the number of copies."""
    return (
        responses.groupBy("response_id")
        .agg(
            F.first("search_code").alias("search_code"),
            F.first("check_in").alias("check_in"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
    )


def late_responses(responses: DataFrame, lag_seconds: int = 86400) -> DataFrame:
    """Responses whose landing came more than ``lag_seconds`` after the fetch."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))
    return (
        responses.where(lag_us > F.lit(lag_seconds * 1_000_000))
        .select(
            "response_id",
            "search_code",
            "check_in",
            "fetched_at",
            "landed_at",
            F.timestamp_diff("SECOND", F.col("fetched_at"), F.col("landed_at")).cast("long").alias("lag_seconds"),
        )
        .dropDuplicates(["response_id"])
    )


def offers_per_search(responses: DataFrame) -> DataFrame:
    """Hotels, offers and eligible offers of each successful response.

    Counts are computed per row with array functions on the decoded body, so
    only small rows are shuffled when copies are collapsed.
    """
    decoded = decode_responses(responses).where(F.col("status") == STATUS_DATA)

    def eligible_in(h):
        in_country = h["hotel"]["address"]["country"].isin(*ELIGIBLE_RATE_COUNTRIES)
        flex = F.filter(
            h["offers"], lambda o: rate_label(o["room"]["description"]["text"]) == F.lit(ELIGIBLE_RATE_TYPE)
        )
        return F.when(in_country, F.coalesce(F.size(flex), F.lit(0))).otherwise(F.lit(0))

    hotels = F.col("parsed.data")
    return decoded.select(
        "response_id",
        "search_code",
        "check_in",
        "fetched_at",
        F.size(hotels).cast("int").alias("hotels"),
        F.aggregate(hotels, F.lit(0), lambda acc, h: acc + F.coalesce(F.size(h["offers"]), F.lit(0)))
        .cast("int")
        .alias("offers"),
        F.aggregate(hotels, F.lit(0), lambda acc, h: acc + eligible_in(h)).cast("long").alias("eligible"),
    ).dropDuplicates(["response_id"])


def response_error_summary(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("search_code", "reason", "error_status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("check_in").alias("first_check_in"),
        F.max("check_in").alias("last_check_in"),
    )


def _attempt_order():
    return F.struct(F.col("fetched_at"), F.col("response_id"))


def missing_search_results(scanned: DataFrame, responses: DataFrame, search_regions: DataFrame) -> DataFrame:
    """Search code and check-in pairs with no successful response yet.

    The grid pairs every known search code with every requested check-in
    date. One aggregate over the union of the codes (a bounded lookup) and the
    distinct dates (calendar days) folds both into one row, so no join builds
    the grid. Codes are spread over tasks before their dates are generated. The
    dates come from the landed rows, whose bodies need no decoding for that.
    """
    dates = responses.select("check_in").distinct()
    both = search_regions.select("search_code", F.lit(None).cast("date").alias("check_in")).unionByName(
        dates.select(F.lit(None).cast("string").alias("search_code"), "check_in")
    )
    folded = both.agg(F.collect_set("search_code").alias("_codes"), F.collect_set("check_in").alias("_dates"))
    grid = folded.select(F.explode("_codes").alias("search_code"), "_dates").repartition("search_code").select(
        "search_code", F.explode("_dates").alias("check_in")
    )
    attempts = scanned.groupBy("search_code", "check_in").agg(
        F.count_distinct("response_id").alias("attempts"),
        F.max((F.col("status") == STATUS_DATA).cast("int")).alias("_has_data"),
        F.max_by(F.col("status"), _attempt_order()).alias("last_status"),
    )
    return (
        grid.join(attempts, on=["search_code", "check_in"], how="left")
        .where(F.coalesce(F.col("_has_data"), F.lit(0)) == 0)
        .select(
            "search_code",
            "check_in",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
            "last_status",
        )
    )


def eligible_offer_minima(responses: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Least US-dollar eligible total per response and hotel key.

    Rows with a null chain code or phone key are dropped. ``min`` ignores
    repeats, so redelivered copies need not be removed first.
    """
    fx = currency_rates.select("currency", F.col("usd_per_unit").alias("_usd"))
    offers = flatten_offers(responses).where(
        (F.col("rate_type") == F.lit(ELIGIBLE_RATE_TYPE)) & F.col("country").isin(*ELIGIBLE_RATE_COUNTRIES)
    )
    return (
        offers.join(fx, on="currency", how="left")
        .select("response_id", "chain_code", phone_key("phone_number").alias("phone_key"),
                usd_total(F.col("total"), F.col("_usd")).alias("adj_total"))
        .where(F.col("chain_code").isNotNull() & F.col("phone_key").isNotNull())
        .groupBy("response_id", *HOTEL_KEY)
        .agg(F.min("adj_total").alias("min_total"))
    )


def refetch_price_changes(scanned: DataFrame, responses: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """For searches with two or more successful fetches, each hotel's cheapest
    eligible rate in the first and in the latest fetch."""
    ok = scanned.where(F.col("status") == STATUS_DATA)
    pairs = (
        ok.groupBy("search_code", "check_in")
        .agg(
            F.count_distinct("response_id").alias("_fetches"),
            F.min_by("response_id", _attempt_order()).alias("first_response_id"),
            F.max_by("response_id", _attempt_order()).alias("last_response_id"),
        )
        .where(F.col("_fetches") >= 2)
        .drop("_fetches")
    )
    minima = eligible_offer_minima(responses, currency_rates)
    first = pairs.join(
        minima.withColumnRenamed("response_id", "first_response_id").withColumnRenamed("min_total", "first_min"),
        on="first_response_id",
    )
    last = pairs.join(
        minima.withColumnRenamed("response_id", "last_response_id").withColumnRenamed("min_total", "last_min"),
        on="last_response_id",
    )
    keys = ["search_code", "check_in", "first_response_id", "last_response_id", *HOTEL_KEY]
    both = first.select(*keys, "first_min").join(last.select(*keys, "last_min"), on=keys, how="full_outer")
    return both.select(
        "search_code",
        "check_in",
        *HOTEL_KEY,
        "first_response_id",
        "last_response_id",
        "first_min",
        "last_min",
        (F.col("last_min") - F.col("first_min")).cast("decimal(18,4)").alias("change"),
    )


def latest_successful_responses(scanned: DataFrame) -> DataFrame:
    """For each search code and check-in date, the successful response with the
    greatest fetch time (ties: greatest response id)."""
    ok = scanned.where(F.col("status") == STATUS_DATA)
    return ok.groupBy("search_code", "check_in").agg(
        F.max_by(F.struct("response_id", "fetched_at"), _attempt_order()).alias("_latest")
    ).select("search_code", "check_in", "_latest.response_id", "_latest.fetched_at")
