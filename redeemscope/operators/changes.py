"""Change log of the property catalogue across exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def property_changes(properties: DataFrame) -> DataFrame:
    """When each hotel code was first listed and which columns changed later.

    A listing is one (hotel_id, exported_at). Each column of a listing is
    summarised as its sorted set of distinct values, nulls included (values
    are wrapped in a struct so a null is kept as a value). Each listing is
    compared with the hotel's previous listing through ``lag`` over a window
    per hotel, whose size is the number of exports.
    """
    compared = [c for c in properties.columns if c != "exported_at"]
    listings = properties.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id", "exported_at").agg(
        *[F.array_sort(F.collect_set(F.struct(F.col(c).alias("v")))).alias(c) for c in compared if c != "hotel_id"]
    )
    value_cols = [c for c in compared if c != "hotel_id"]
    w = Window.partitionBy("hotel_id").orderBy("exported_at")
    prev = listings.select(
        "hotel_id",
        "exported_at",
        F.lag("exported_at").over(w).alias("previous_exported_at"),
        *[F.col(c) for c in value_cols],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in value_cols],
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in sorted(value_cols)])
    )
    first = F.col("previous_exported_at").isNull()
    out = prev.select(
        "hotel_id",
        "exported_at",
        "previous_exported_at",
        F.when(first, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        F.when(first, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
    )
    return out.where(first | (F.size("changed_columns") > 0))
