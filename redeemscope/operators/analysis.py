"""Summaries and rankings built on the valuation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemscope.functions import cents_per_point, row_digest
from redeemscope.operators.ingest import ELIGIBLE_RATE_TYPE
from redeemscope.operators.normalize import drop_null_keys
from redeemscope.operators.valuation import mean_half_even
from redeemscope.schemas import HOTEL_KEY, NIGHT_KEY, RATE_COLUMNS


def month_start(date_col: str = "check_in_date"):
    """First day of the month of a date."""
    return F.trunc(F.col(date_col), "month")


# ---------------------------------------------------------------------------
# Value summaries over valued rows
# ---------------------------------------------------------------------------
def value_by_region(valued: DataFrame) -> DataFrame:
    return valued.groupBy("search_city").agg(
        F.count(F.lit(1)).alias("hotels"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.when(F.col("confidence") == "High", 1)).alias("high_confidence"),
    )


def value_by_brand(valued: DataFrame) -> DataFrame:
    return valued.groupBy("brand").agg(
        F.count(F.lit(1)).alias("hotels"),
        F.avg("value").alias("mean_value"),
        F.percentile(F.col("value"), F.lit(0.5)).alias("median_value"),
    )


def value_by_category(valued: DataFrame) -> DataFrame:
    return valued.groupBy("category", "standard_points").agg(
        F.count(F.lit(1)).alias("hotels"),
        F.avg("value").alias("mean_value"),
        F.avg(F.col("avg_min_rate").cast("double")).alias("mean_rate"),
    )


def value_by_award_tier(valued: DataFrame) -> DataFrame:
    """Cents per point of each valued row at the off-peak, standard and peak prices."""
    return valued.select(
        "name",
        "hotel_id",
        "search_city",
        "chain_code",
        "phone_key",
        "avg_min_rate",
        cents_per_point("avg_min_rate", "off_peak_points").alias("value_off_peak"),
        cents_per_point("avg_min_rate", "standard_points").alias("value_standard"),
        cents_per_point("avg_min_rate", "peak_points").alias("value_peak"),
    )


def confidence_mix_by_region(report: DataFrame) -> DataFrame:
    return report.groupBy("Region", "Confidence").agg(F.count(F.lit(1)).alias("report_rows"))


def value_percentile_in_region(report: DataFrame) -> DataFrame:
    """Percent rank of each report row's value within its region: the share of
    the region's other rows with a strictly smaller value (0 for a region of
    one row).

    Values are rounded to cents, so rows are first counted per (region,
    value); only those distinct values are ranked in a window per region, and
    the ranks are joined back. A region holding most rows still ranks only
    its distinct values in one task.
    """
    value = F.col("Average Value (cpp)")
    counts = report.groupBy("Region", value.alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy("Region").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("Region")
    ranked = counts.select(
        "Region",
        "value",
        F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_smaller"),
        F.sum("_n").over(whole).alias("_rows"),
    ).select(
        "Region",
        "value",
        F.when(F.col("_rows") == 1, F.lit(0.0))
        .otherwise(F.col("_smaller") / (F.col("_rows") - 1))
        .cast("double")
        .alias("pct"),
    )
    rows = report.select("Region", "Hotel", value.alias("value"))
    return rows.join(ranked, on=["Region", "value"], how="inner").select("Region", "Hotel", "value", "pct")


# ---------------------------------------------------------------------------
# Nightly views
# ---------------------------------------------------------------------------
def best_nights_per_hotel(nightly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-value nights of each property in each region and city.

    ``row_number`` with a limit lets Spark keep only the top rows of each
    group before the shuffle.
    """
    rows = nightly.where(F.col("hotel_id").isNotNull()).select(
        "hotel_id", "search_city", "city_key", "check_in_date", "chain_code", "phone_key", "night_value"
    ).distinct()
    w = Window.partitionBy("hotel_id", "search_city", "city_key").orderBy(
        F.col("night_value").desc(), F.col("check_in_date").asc(), F.col("chain_code").asc(), F.col("phone_key").asc()
    )
    return (
        rows.withColumn("night_rank", F.row_number().over(w))
        .where(F.col("night_rank") <= k)
        .select("hotel_id", "search_city", "city_key", F.col("night_rank").cast("int"), "check_in_date", "night_value")
    )


def best_hotel_per_region_night(nightly: DataFrame) -> DataFrame:
    """Properties with the greatest night value for each region and night,
    ties kept. The maximum is a partial aggregate joined back, so a busy
    region-night is split by the adaptive skew-join handling."""
    cols = ["search_city", "check_in_date", "hotel_id", "chain_code", "phone_key", "night_value"]
    rows = nightly.select(*cols).distinct()
    best = rows.groupBy("search_city", "check_in_date").agg(F.max("night_value").alias("night_value"))
    return rows.join(best, on=["search_city", "check_in_date", "night_value"], how="left_semi").select(*cols)


def monthly_rate_trend(kept: DataFrame) -> DataFrame:
    priced = kept.where(F.col("min_total").isNotNull()).withColumn("check_in_month", month_start())
    return priced.groupBy(*HOTEL_KEY, "check_in_month").agg(
        F.count(F.lit(1)).alias("nights"),
        mean_half_even(F.sum("min_total"), F.count("min_total")).alias("avg_rate"),
        F.min("min_total").alias("min_rate"),
        F.max("min_total").alias("max_rate"),
    )


def coverage_by_month(minima: DataFrame) -> DataFrame:
    """Hotels, hotel-nights and dates per region and month, before outlier removal."""
    return (
        minima.withColumn("check_in_month", month_start())
        .groupBy("search_city", "check_in_month")
        .agg(
            F.count_distinct("chain_code", "phone_key").alias("hotels"),
            F.count_distinct("chain_code", "phone_key", "check_in_date").alias("hotel_nights"),
            F.count_distinct("check_in_date").alias("dates"),
        )
    )


def flexible_rate_premium(normalized_any_type: DataFrame) -> DataFrame:
    """Cheapest flexible rate over cheapest other rate, minus one, per night."""
    rows = drop_null_keys(normalized_any_type)
    is_flex = F.col("rate_type") == F.lit(ELIGIBLE_RATE_TYPE)
    is_other = F.col("rate_type").isNotNull() & ~is_flex
    agg = rows.groupBy(*NIGHT_KEY).agg(
        F.min(F.when(is_flex, F.col("adj_total"))).alias("flex_min"),
        F.min(F.when(is_other, F.col("adj_total"))).alias("other_min"),
    )
    return agg.where(
        F.col("flex_min").isNotNull() & F.col("other_min").isNotNull() & (F.col("other_min") > 0)
    ).withColumn("premium", F.col("flex_min").cast("double") / F.col("other_min").cast("double") - F.lit(1.0))


def rate_type_mix(rate_quotes: DataFrame) -> DataFrame:
    """Share of each exact rate label among each search code's distinct offers.

    Rows are told apart by a digest of all columns, which takes a third of their memory.
    """
    kinds = dict(rate_quotes.dtypes)
    # 0.0 and -0.0 are equal, but are written differently.
    fields = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if kinds[c] == "double" else F.col(c) for c in RATE_COLUMNS]
    distinct_rows = rate_quotes.select("search_code", "rate_type", F.unhex(row_digest(*fields)).alias("row")).distinct()
    counts = distinct_rows.groupBy("search_code", "rate_type").agg(F.count(F.lit(1)).alias("offers"))
    total = F.sum("offers").over(Window.partitionBy("search_code"))
    return counts.withColumn("share", F.col("offers") / total)


def currency_mix(normalized: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Eligible offers by country and currency, with whether the currency is
    converted and the US-dollar total."""
    known = currency_rates.select("currency", F.lit(True).alias("_known"))
    return (
        normalized.join(known, on="currency", how="left")
        .groupBy("country", "currency")
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.coalesce(F.max("_known"), F.lit(False)).alias("converted"),
            F.sum("adj_total").cast("decimal(38,4)").alias("total_usd"),
        )
    )


def approx_distinct_hotels(rate_quotes_keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct hotel keys per search code."""
    both = F.col("chain_code").isNotNull() & F.col("phone_key").isNotNull()
    return rate_quotes_keyed.groupBy("search_code").agg(
        F.approx_count_distinct(F.when(both, F.xxhash64("chain_code", "phone_key")), rsd).alias("approx_hotels")
    )


def multi_region_hotels(kept: DataFrame) -> DataFrame:
    agg = kept.groupBy(*HOTEL_KEY).agg(F.array_sort(F.collect_set("search_city")).alias("region_list"))
    return agg.withColumn("regions", F.size("region_list").cast("long")).where(F.col("regions") > 1).select(
        *HOTEL_KEY, "regions", "region_list"
    )


def unmatched_rate_hotels(summary: DataFrame, properties: DataFrame, normalized: DataFrame) -> DataFrame:
    """Hotel keys with rates but no catalogue property, with regions, nights
    and the smallest hotel name seen in their rates."""
    unmatched = summary.join(properties.select(*HOTEL_KEY), on=HOTEL_KEY, how="left_anti")
    per_key = unmatched.groupBy(*HOTEL_KEY).agg(
        F.count_distinct("search_city").alias("regions"), F.sum("num_dates").alias("nights")
    )
    names = normalized.where(F.col("name").isNotNull()).groupBy(*HOTEL_KEY).agg(F.min("name").alias("name"))
    return per_key.join(names, on=HOTEL_KEY, how="left")


def properties_without_rates(properties: DataFrame, minima: DataFrame) -> DataFrame:
    keys = minima.select(*HOTEL_KEY)
    return properties.join(keys, on=HOTEL_KEY, how="left_anti").select(
        "hotel_id", "name", "brand", "chain_code", "city", "country", "category", "phone_key"
    )


def catalogue_key_collisions(properties: DataFrame) -> DataFrame:
    """Properties whose chain code and phone key are shared with another hotel code."""
    rows = properties.where(F.col("chain_code").isNotNull() & F.col("hotel_id").isNotNull())
    per_hotel = rows.groupBy(*HOTEL_KEY, "hotel_id").agg(F.min("name").alias("name"))
    shared = per_hotel.groupBy(*HOTEL_KEY).agg(F.count(F.lit(1)).alias("properties")).where(F.col("properties") > 1)
    return per_hotel.join(shared, on=HOTEL_KEY, how="inner").select(*HOTEL_KEY, "hotel_id", "name", "properties")
