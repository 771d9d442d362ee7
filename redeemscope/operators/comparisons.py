"""Redemption value by month, stay, catalogue export and collection run, and the
choices that no other hotel beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemscope.functions import cents_per_point, phone_key
from redeemscope.operators.analysis import monthly_rate_trend
from redeemscope.operators.valuation import exclude_hotels
from redeemscope.schemas import HOTEL_KEY

PRICED_PROPERTY = ["hotel_id", *HOTEL_KEY, "standard_points"]
STAY_NIGHTS = range(2, 8)


def priced_properties(properties: DataFrame) -> DataFrame:
    """Distinct properties that an award night can be bought at."""
    return properties.where("standard_points > 0").select(*PRICED_PROPERTY).distinct()


def monthly_value_by_property(kept: DataFrame, properties: DataFrame) -> DataFrame:
    """Cents per standard point of each property and check-in month. ``month_rank`` is
    1 for the month in which points buy the most; equal months share a rank."""
    trend = monthly_rate_trend(kept).select(*HOTEL_KEY, "check_in_month", "nights", "avg_rate")
    best_first = Window.partitionBy(*PRICED_PROPERTY).orderBy(F.desc("value"))
    return (
        priced_properties(properties).join(trend, HOTEL_KEY)
        .withColumn("value", cents_per_point("avg_rate", "standard_points"))
        .select(*PRICED_PROPERTY, "check_in_month", "nights", "avg_rate", "value", F.rank().over(best_first).alias("month_rank"))
    )


def award_repricing_impact(built: DataFrame, averages: DataFrame) -> DataFrame:
    """What each change of a property's standard award price did to its value.

    ``built`` holds the properties of all exports. An export that lists a hotel code
    with several keys or prices says nothing certain about it and is passed over.
    """
    listed = (
        built.where("hotel_id IS NOT NULL AND chain_code IS NOT NULL AND phone_number IS NOT NULL AND standard_points > 0")
        .select("hotel_id", "exported_at", "chain_code", phone_key("phone_number").alias("phone_key"), "standard_points")
        .distinct()
    )
    entry = F.struct(*HOTEL_KEY, "standard_points")
    single = listed.groupBy("hotel_id", "exported_at").agg(F.count("*").alias("entries"), F.first(entry).alias("entry"))
    before = F.lag("new_points").over(Window.partitionBy("hotel_id").orderBy("exported_at"))
    changed = (
        single.where("entries = 1")
        .select("hotel_id", "exported_at", "entry.chain_code", "entry.phone_key", F.col("entry.standard_points").alias("new_points"))
        .withColumn("old_points", before).where("old_points != new_points")
    )
    values = {f"value_{when}": cents_per_point("avg_min_rate", f"{points}_points") for when, points in (("before", "old"), ("after", "new"))}
    return changed.join(averages, HOTEL_KEY, "left").withColumns(values).select(
        "hotel_id", "exported_at", *HOTEL_KEY, "old_points", "new_points", "avg_min_rate", *values,
        F.round(F.col("value_after") - F.col("value_before"), 2).alias("value_change"),
    )


def value_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Value of each hotel in two valuations and the difference, null where it is in
    one of them only."""
    hotel = ["search_city", *PRICED_PROPERTY]
    both = earlier.select(*hotel, F.col("value").alias("earlier"), F.lit(None).cast("double").alias("later")).unionByName(
        later.select(*hotel, F.lit(None).cast("double").alias("earlier"), F.col("value").alias("later"))
    )
    return (
        both.groupBy(*hotel).agg(F.max("earlier").alias("earlier_value"), F.max("later").alias("later_value"))
        .withColumn("value_change", F.round(F.col("later_value") - F.col("earlier_value"), 2))
    )


def best_stay_per_property(kept: DataFrame, properties: DataFrame) -> DataFrame:
    """For stays of 2 to 7 nights, the consecutive dates at each property that cost
    the most in cash, so that points are worth the most; the earliest of equal ones.

    Each date looks ahead over the next dates of its hotel; a stay counts if none of
    them is missing. A hotel's window holds one row per date.
    """
    nightly = kept.where("min_total IS NOT NULL").groupBy(*HOTEL_KEY, "check_in_date").agg(F.min("min_total").alias("price"))
    day = F.unix_date("check_in_date")
    by_date = Window.partitionBy(*HOTEL_KEY).orderBy(day)

    def stay(nights: int):
        ahead = by_date.rangeBetween(0, nights - 1)
        return F.when(F.count("price").over(ahead) == nights, F.sum("price").over(ahead))

    stays = nightly.select(*HOTEL_KEY, "check_in_date", *(stay(n).alias(f"total_{n}") for n in STAY_NIGHTS))
    options = F.array(*(F.struct(F.lit(n).alias("nights"), F.col(f"total_{n}").alias("total")) for n in STAY_NIGHTS))
    best = F.max(F.struct(F.col("total"), (-F.unix_date("check_in_date")).alias("early"), F.col("check_in_date").alias("first")))
    per_hotel = (
        stays.select(*HOTEL_KEY, "check_in_date", F.inline(options)).where("total IS NOT NULL")
        .groupBy(*HOTEL_KEY, "nights").agg(best.alias("best"))
    )
    total = F.col("best.total").cast("decimal(18,4)")
    return priced_properties(properties).join(per_hotel, HOTEL_KEY).select(
        *PRICED_PROPERTY, "nights", F.col("best.first").alias("first_night"), total.alias("stay_total"),
        cents_per_point(total, F.col("nights") * F.col("standard_points")).alias("stay_value"),
    )


def best_choice_hotels(valued: DataFrame, excluded: DataFrame) -> DataFrame:
    """Hotels of each region that no other beats on value, points price and rating
    together. ``valued`` must carry the property's ``rating``.

    First, each points price keeps the hotels that no other at that price beats. What
    is left has one row per rating and price at most, and only that is compared
    across prices.
    """
    rating = F.regexp_replace("rating", r"^\s+|\s+$", "").try_cast("decimal(18,6)").cast("double")
    choice = ["search_city", "hotel_id", "value", "standard_points", "rating"]
    choices = exclude_hotels(valued, excluded).withColumn("rating", rating).where("rating IS NOT NULL").select(*choice).distinct()
    peaks = choices.groupBy("search_city", "standard_points", "rating").agg(F.max("value").alias("value"))
    higher = Window.partitionBy("search_city", "standard_points").orderBy(F.desc("rating")).rowsBetween(Window.unboundedPreceding, -1)
    fronts = peaks.withColumn("above", F.max("value").over(higher)).where("above IS NULL OR value > above").drop("above")
    other = fronts.select("search_city", *(F.col(name).alias(f"other_{name}") for name in ("value", "standard_points", "rating")))
    cheaper = (
        (fronts["search_city"] == other["search_city"]) & (F.col("other_standard_points") < F.col("standard_points"))
        & (F.col("other_value") >= F.col("value")) & (F.col("other_rating") >= F.col("rating"))
    )
    front = fronts.join(other, cheaper, "left_anti")
    return choices.join(front, ["search_city", "standard_points", "rating", "value"], "left_semi").select(*choice)


def value_when_fetched(offers: DataFrame, built: DataFrame) -> DataFrame:
    """Cents per point of each collected price at the award price then in force.

    ``offers`` are normalised eligible offers with ``response_id`` and ``fetched_at``;
    ``built`` the properties of all exports. An export's entry of a hotel code holds
    from its time until the next export that lists the code; entries without a code
    hold from then on.
    """
    times = built.where("hotel_id IS NOT NULL").select("hotel_id", "exported_at").distinct()
    following = F.lead("exported_at").over(Window.partitionBy("hotel_id").orderBy("exported_at"))
    entries = (
        built.where("phone_number IS NOT NULL AND standard_points > 0")
        .select("hotel_id", "exported_at", "chain_code", phone_key("phone_number").alias("phone_key"), "standard_points").distinct()
        .join(times.withColumn("replaced_at", following), ["hotel_id", "exported_at"], "left")
    )
    prices = (
        offers.where("adj_total IS NOT NULL AND chain_code IS NOT NULL AND phone_number IS NOT NULL AND check_in_date IS NOT NULL")
        .groupBy("response_id", "fetched_at", *HOTEL_KEY, "check_in_date").agg(F.min("adj_total").alias("min_total"))
    )
    in_force = (F.col("fetched_at") >= F.col("exported_at")) & (
        F.col("replaced_at").isNull() | (F.col("fetched_at") < F.col("replaced_at"))
    )
    return prices.join(entries, HOTEL_KEY).where(in_force).select(
        "response_id", "fetched_at", *HOTEL_KEY, "check_in_date", "min_total", "hotel_id", "exported_at", "standard_points",
        cents_per_point("min_total", "standard_points").alias("fetch_value"),
    )
