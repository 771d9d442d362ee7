"""Data-quality checks: quarantine rows that cannot be valued, profile tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemscope.functions import has_ascii_digit
from redeemscope.schemas import RATE_COLUMNS


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure condition is true, else null."""
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def validate_rate_quotes(rate_quotes: DataFrame, search_regions: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Rate rows that cannot be valued, each with the first check it fails:
    unknown_search_code, missing_city, missing_chain, missing_phone,
    missing_date, missing_total, unknown_currency. Repeats stay."""
    regions = search_regions.select("search_code", F.lit(True).alias("_region_ok"))
    fx = currency_rates.select("currency", F.lit(True).alias("_fx_ok"))
    rows = rate_quotes.join(regions, on="search_code", how="left").join(fx, on="currency", how="left")
    reason = first_failure(
        [
            ("unknown_search_code", F.col("_region_ok").isNull()),
            ("missing_city", _blank(F.col("city"))),
            ("missing_chain", F.col("chain_code").isNull()),
            ("missing_phone", F.col("phone_number").isNull() | ~has_ascii_digit("phone_number")),
            ("missing_date", F.col("check_in_date").isNull()),
            ("missing_total", F.col("total").isNull()),
            ("unknown_currency", F.col("_fx_ok").isNull()),
        ]
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*RATE_COLUMNS, "reason")


def validate_placemarks(fields: DataFrame, award_chart: DataFrame, brand_chains: DataFrame) -> DataFrame:
    """Placemarks that cannot be linked or valued, with the first failing check:
    missing_hotel_id, bad_category, no_award_points, unknown_brand,
    missing_phone, bad_coordinates."""
    chart = award_chart.select("category", F.lit(True).alias("_chart_ok"))
    brands = brand_chains.select("brand", F.lit(True).alias("_brand_ok"))
    rows = fields.join(chart, on="category", how="left").join(brands, on="brand", how="left")
    lon, lat = F.col("lon"), F.col("lat")
    reason = first_failure(
        [
            ("missing_hotel_id", F.col("hotel_id").isNull()),
            ("bad_category", F.col("category").isNull()),
            ("no_award_points", F.col("_chart_ok").isNull()),
            ("unknown_brand", F.col("brand").isNull() | F.col("_brand_ok").isNull()),
            ("missing_phone", F.col("phone_number").isNull() | ~has_ascii_digit("phone_number")),
            (
                "bad_coordinates",
                lon.isNull() | lat.isNull() | ~lon.between(-180.0, 180.0) | ~lat.between(-90.0, 90.0) | F.isnan(lon) | F.isnan(lat),
            ),
        ]
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "doc_id", "hotel_id", "name", "reason"
    )


def table_profile(table: DataFrame) -> DataFrame:
    """Per column: position, Spark SQL type, non-null count, and the row count.

    One aggregate pass computes every count; the result is unpivoted to one
    row per column.
    """
    fields = table.schema.fields
    counts = table.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("p"), F.col("_rows").alias("row_count")).select(
        "p.column_name", "p.ordinal", "p.data_type", "p.non_null", "row_count"
    )
