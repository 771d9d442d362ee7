"""From kept nightly rates to cents per point, confidence labels and the report.

Grains differ on purpose: coverage is counted per region, city and hotel key,
while the average rate belongs to the hotel key alone and repeats for every
region and city in which the key appears. A hotel key may match several
catalogue properties; every match is kept (see :func:`audit_duplicate_links`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemscope.functions import cents_per_point, confidence_band, decimal_div_half_even
from redeemscope.schemas import HOTEL_KEY, REGION_HOTEL_KEY

PROPERTY_LINK_COLUMNS = [
    "name", "brand", "hotel_id", "category", "standard_points", "off_peak_points", "peak_points",
]

REPORT_COLUMNS = {
    "name": "Hotel",
    "search_city": "Region",
    "property_city": "City/Town",
    "brand": "Brand",
    "category": "Category",
    "standard_points": "Standard Points",
    "value": "Average Value (cpp)",
    "confidence": "Confidence",
}


def mean_half_even(total, count, scale: int = 2):
    """Exact mean of decimals ``total / count`` rounded half to even."""
    return decimal_div_half_even(total.cast("decimal(28,4)"), count, scale).cast(f"decimal(18,{scale})")


def date_coverage(kept: DataFrame) -> DataFrame:
    """Distinct check-in nights per region, city key and hotel key.

    Kept rows are unique per (region, city, hotel, night), so a row count is
    the distinct-night count without a distinct aggregate.
    """
    return kept.groupBy(*REGION_HOTEL_KEY).agg(F.count(F.lit(1)).alias("num_dates"))


def average_nightly_rate(kept: DataFrame) -> DataFrame:
    """Exact mean of each hotel key's non-null nightly minima, half-even to cents."""
    return kept.groupBy(*HOTEL_KEY).agg(
        mean_half_even(F.sum("min_total"), F.count("min_total")).alias("avg_min_rate")
    )


def hotel_rate_summary(kept: DataFrame) -> DataFrame:
    """Nights per region, city and hotel key with the hotel key's average rate.

    One aggregate by region-hotel gives nights, price sum and price count;
    a window on the hotel key totals the last two, so the rates are not
    scanned twice. The window sees one row per region and city of a key, not
    its nights.
    """
    per_region = kept.groupBy(*REGION_HOTEL_KEY).agg(
        F.count(F.lit(1)).alias("num_dates"),
        F.sum("min_total").alias("_sum"),
        F.count("min_total").alias("_cnt"),
    )
    w = Window.partitionBy(*HOTEL_KEY)
    return per_region.select(
        *REGION_HOTEL_KEY,
        "num_dates",
        mean_half_even(F.sum("_sum").over(w), F.sum("_cnt").over(w)).alias("avg_min_rate"),
    )


def linked_rates(summary: DataFrame, properties: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach every catalogue property sharing the hotel key to each summary
    row, with its ``extra`` columns; rows without a match keep null property columns."""
    props = properties.select(
        *HOTEL_KEY, *PROPERTY_LINK_COLUMNS, F.col("city").alias("property_city"), *extra
    )
    return summary.join(props, on=HOTEL_KEY, how="left").select(
        *REGION_HOTEL_KEY, "num_dates", "avg_min_rate", *PROPERTY_LINK_COLUMNS, "property_city", *extra
    )


def valued_hotels(linked: DataFrame) -> DataFrame:
    """Linked rows with ``value`` (cents per standard point, half-even to two
    decimals) and a ``confidence`` label; rows that cannot be valued drop."""
    return (
        linked.withColumn("value", cents_per_point("avg_min_rate", "standard_points"))
        .where(F.col("value").isNotNull())
        .withColumn("confidence", confidence_band("num_dates"))
    )


def overall_value(valued: DataFrame) -> DataFrame:
    """One row: mean of ``value`` over all valued rows (fan-out and excluded
    hotels included) and the row count."""
    return valued.agg(
        F.avg("value").alias("overall_value"), F.count(F.lit(1)).alias("valued_rows")
    )


def audit_duplicate_links(linked: DataFrame) -> DataFrame:
    """Every linked row whose hotel key occurs in more than one linked row."""
    counts = linked.groupBy(*HOTEL_KEY).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return linked.join(counts.select(*HOTEL_KEY), on=HOTEL_KEY, how="left_semi").select(
        "name", "chain_code", "phone_key", "search_city", "city_key", "hotel_id"
    )


def exclude_hotels(valued: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove hotels named in the exclusion list; rows with a null name stay."""
    return valued.join(excluded.select("name"), on="name", how="left_anti")


def redemption_report(valued: DataFrame, excluded: DataFrame) -> DataFrame:
    """The published table: excluded hotels removed, display columns, sorted by
    value (highest first), then hotel, region and city."""
    kept = exclude_hotels(valued, excluded)
    cols = [F.col(src).alias(dst) for src, dst in REPORT_COLUMNS.items()]
    return kept.select(*cols).orderBy(
        F.desc_nulls_last("Average Value (cpp)"), F.asc("Hotel"), F.asc("Region"), F.asc("City/Town")
    )


def nightly_value(kept: DataFrame, properties: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cents per standard point for each priced kept night of each linked
    property with positive standard points. ``extra`` names columns to add."""
    props = properties.where(F.col("standard_points") > 0).select(*HOTEL_KEY, "hotel_id", "standard_points")
    return (
        kept.where(F.col("min_total").isNotNull())
        .join(props, on=HOTEL_KEY, how="inner")
        .select(
            *REGION_HOTEL_KEY,
            "check_in_date",
            "hotel_id",
            "min_total",
            cents_per_point("min_total", "standard_points").alias("night_value"),
            *extra,
        )
    )


def write_report(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Publish the ranked report as Parquet or CSV (with a header).

    The report is range-partitioned by its sort, so its files read back in
    rank order by file name; no single task has to hold the whole report. A
    folder that already exists is left alone and raises an error.
    """
    writer = report.write
    if fmt == "csv":
        writer.option("header", "true").option("escape", '"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported report format: {fmt}")
