"""Estimating the nightly rates that a hotel was never searched for.

The logarithm of a hotel's cheapest rate is taken as the hotel's own level plus an
effect of the week of the season plus one of the weekday. Levels and effects are
fitted in turns. Levels are medians and far-off nights are drawn in before effects
are averaged, so single extreme prices move neither.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.schemas import HOTEL_KEY, NIGHT_KEY, REGION_HOTEL_KEY

SEASON = dt.date(2021, 5, 1), dt.date(2021, 12, 31)
#: Days of each month whose prices no estimate may use.
HELD_OUT_DAYS = (5, 15, 25)
ROUNDS = 4
#: How far (as a logarithm) a night may pull on the effect of its date.
LARGEST_PULL = 0.5


def calendar(spark: SparkSession, season: tuple[dt.date, dt.date], weeks: np.ndarray, weekdays: np.ndarray) -> DataFrame:
    """``check_in_date`` and its ``effect``, one row per date of the season."""
    days = [season[0] + dt.timedelta(n) for n in range((season[1] - season[0]).days + 1)]
    # Between the middles of two weeks the effect changes evenly.
    middles = 7 * np.arange(len(weeks)) + 3
    effects = np.interp(np.arange(len(days)), middles, weeks) + weekdays[[day.weekday() for day in days]]
    rows = [(day, float(effect)) for day, effect in zip(days, effects, strict=True)]
    return spark.createDataFrame(rows, "check_in_date date, effect double")


def split_effects(cells: np.ndarray, weeks: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Effects of weeks and weekdays from rows of week, weekday, mean and count.
    A week without nights gets the effect between its neighbours'."""
    week, weekday, mean, count = cells[:, 0].astype(int), cells[:, 1].astype(int), cells[:, 2], cells[:, 3]
    by_week, by_weekday = np.zeros(weeks), np.zeros(7)
    in_week, in_weekday = (np.bincount(at, count, size) for at, size in ((week, weeks), (weekday, 7)))
    known = np.flatnonzero(in_week)
    for _ in range(rounds if len(known) else 0):
        found = np.bincount(week, count * (mean - by_weekday[weekday]), weeks)
        by_week = np.interp(np.arange(weeks), known, found[known] / in_week[known])
        found = np.bincount(weekday, count * (mean - by_week[week]), 7)
        by_weekday = found / np.maximum(in_weekday, 1)
    return by_week, by_weekday


def hotel_levels(nights: DataFrame, effects: DataFrame) -> DataFrame:
    """Median price level of each hotel key, the effects of its dates taken out."""
    free = F.ln(F.col("min_total").cast("double")) - F.coalesce("effect", F.lit(0.0))
    return nights.join(effects, "check_in_date", "left").groupBy(*HOTEL_KEY).agg(F.median(free).alias("level"))


def fit_calendar(known: DataFrame, season: tuple[dt.date, dt.date] = SEASON) -> DataFrame:
    """Effect of each date of the season on prices, over all hotels.

    Each round sends one row per week and weekday to the driver."""
    spark = known.sparkSession
    weeks = (season[1] - season[0]).days // 7 + 1
    effects = calendar(spark, season, np.zeros(weeks), np.zeros(7))
    within = known.where(F.col("check_in_date").between(*season))
    week = F.floor(F.datediff("check_in_date", F.lit(season[0])) / 7)
    for _ in range(ROUNDS):
        off = F.ln(F.col("min_total").cast("double")) - F.col("level") - F.col("effect")
        drawn_in = F.greatest(F.lit(-LARGEST_PULL), F.least(F.lit(LARGEST_PULL), off)) + F.col("effect")
        cells = (
            within.join(hotel_levels(known, effects), HOTEL_KEY).join(effects, "check_in_date")
            .groupBy(week.alias("week"), F.weekday("check_in_date").alias("weekday"))
            .agg(F.avg(drawn_in).alias("mean"), F.count("*").alias("nights"))
        )
        rows = sorted(tuple(row) for row in cells.collect())
        effects = calendar(spark, season, *split_effects(np.array(rows, float).reshape(-1, 4), weeks))
    return effects


def is_held_out(date: Column) -> Column:
    return F.dayofmonth(date).isin(*HELD_OUT_DAYS)


def predict_missing_rates(minima: DataFrame, season: tuple[dt.date, dt.date] = SEASON) -> DataFrame:
    """``estimated_total`` for every night of the season that a hotel has no known
    price for, per region and city in which the hotel was seen.

    Nights on ``HELD_OUT_DAYS`` count as unknown: their price is returned in
    ``actual_total`` and enters no estimate.
    """
    priced = minima.where(F.col("min_total") > 0)
    known = priced.where(~is_held_out(F.col("check_in_date")))
    effects = fit_calendar(known, season)
    dates = F.explode(F.sequence(F.lit(season[0]), F.lit(season[1]))).alias("check_in_date")
    nights = known.select(*REGION_HOTEL_KEY).distinct().join(hotel_levels(known, effects), HOTEL_KEY).select("*", dates)
    return (
        nights.join(priced.select(*NIGHT_KEY, F.col("min_total").alias("actual_total")), NIGHT_KEY, "left")
        .where(F.col("actual_total").isNull() | is_held_out(F.col("check_in_date")))
        .join(effects, "check_in_date")
        .select(*NIGHT_KEY, "actual_total", F.exp(F.col("level") + F.col("effect")).alias("estimated_total"))
    )


def prediction_errors(predicted: DataFrame, minima: DataFrame) -> DataFrame:
    """One row on the held-out nights: their number, the median error of the estimates,
    that of each hotel's plain mean price, and the first divided by the second."""
    known = minima.where((F.col("min_total") > 0) & ~is_held_out(F.col("check_in_date")))
    means = known.groupBy(*HOTEL_KEY).agg(F.avg(F.col("min_total").cast("double")).alias("mean"))
    actual = F.col("actual_total").cast("double")
    return (
        predicted.where("actual_total IS NOT NULL").join(means, HOTEL_KEY)
        .agg(
            F.count("*").alias("nights"),
            F.percentile_approx(F.abs(F.col("estimated_total") - actual), 0.5, 10_000).alias("model_error"),
            F.percentile_approx(F.abs(F.col("mean") - actual), 0.5, 10_000).alias("mean_error"),
        )
        .withColumn("error_ratio", F.try_divide("model_error", "mean_error"))
    )
