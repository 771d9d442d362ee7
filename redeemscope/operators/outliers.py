"""Nightly minima, per-hotel price statistics and high-price outlier removal.

Only high prices are outliers: a low price can always be booked with points.
A night is dropped only when it fails both tests:

* IQR test: above ``mean + 1.5 * (q3 - q1)`` (the fence is centred on the
  mean, not on the quartiles);
* sigma test: above ``mean + 3 * std`` (sample standard deviation).

Statistics include the night being tested and are not recomputed, except in
:func:`iterative_outlier_removal`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemscope.operators.normalize import drop_null_keys
from redeemscope.schemas import HOTEL_KEY, NIGHT_KEY

IQR_MULTIPLIER = 1.5
SIGMA_MULTIPLIER = 3.0
#: Parts that one hotel key's nights are divided into when limits are joined.
KEY_PARTS = 32


def cheapest_nightly_rate(normalized: DataFrame) -> DataFrame:
    """Least US-dollar total per region, city key, hotel key and check-in date.

    Rows with any null key are dropped first. ``min`` ignores repeats, so
    ``normalized`` may still hold repeated rows; Spark combines map-side
    before the shuffle.
    """
    return (
        drop_null_keys(normalized)
        .select(*NIGHT_KEY, "adj_total")
        .groupBy(*NIGHT_KEY)
        .agg(F.min("adj_total").alias("min_total"))
    )


def _stat_columns(value: Column) -> list[Column]:
    x = value.cast("double")
    return [
        F.count(value).alias("n"),
        F.avg(value).cast("double").alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
        F.max(x).alias("highest"),
    ]


def _with_fences(stats: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return (
        stats.withColumn("q1", F.col("_q")[0])
        .withColumn("q3", F.col("_q")[1])
        .drop("_q")
        .withColumn("w_min", F.col("mean") - F.lit(IQR_MULTIPLIER) * iqr)
        .withColumn("w_max", F.col("mean") + F.lit(IQR_MULTIPLIER) * iqr)
    )


def _statistics(minima: DataFrame) -> DataFrame:
    priced = minima.where(F.col("min_total").isNotNull())
    stats = priced.groupBy(*HOTEL_KEY).agg(*_stat_columns(F.col("min_total")))
    return _with_fences(stats.withColumn("std", F.when(F.col("n") > 1, F.col("std"))))


def rate_statistics(minima: DataFrame) -> DataFrame:
    """Per hotel key: n, mean, sample std, q1, q3 (linear interpolation) and
    the mean-centred fences, over its non-null nightly minima.

    Quartiles are exact for every key. Their buffer holds a key's distinct
    prices with counts, so it stays small for very long histories too.
    """
    return _statistics(minima).select(*HOTEL_KEY, "n", "mean", "std", "q1", "q3", "w_min", "w_max")


def _flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flag_rate_outliers(minima: DataFrame) -> DataFrame:
    """Nightly minima with their hotel's mean, std and upper fence and the two
    0/1 outlier flags. Null operands give 0.

    The statistics are a partial aggregate per hotel key (map-side combined;
    the exact percentile buffer holds distinct prices, not rows) joined back on
    the key. A key shared by very many nights, such as a placeholder phone
    number, is then split by the adaptive skew-join handling instead of
    landing whole in one task.
    """
    # The hotel key is never null here; stating it on both sides keeps the two
    # branches identical, so Spark computes the minima once and reuses them.
    keyed = minima.where(F.col("chain_code").isNotNull() & F.col("phone_key").isNotNull())
    stats = rate_statistics(keyed).select(*HOTEL_KEY, "mean", "std", "w_max")
    x = F.col("min_total").cast("double")
    return (
        keyed.join(stats, on=HOTEL_KEY, how="left")
        .select(*minima.columns, "mean", "std", "w_max")
        .withColumn("is_outlier_iqr", _flag(x > F.col("w_max")))
        .withColumn("is_outlier_sigma", _flag(x > F.col("mean") + F.lit(SIGMA_MULTIPLIER) * F.col("std")))
    )


def drop_consensus_outliers(flagged: DataFrame) -> DataFrame:
    """Drop a night only when both outlier tests flag it."""
    return flagged.where((F.col("is_outlier_iqr") == 0) | (F.col("is_outlier_sigma") == 0))


def attach_price_limits(minima: DataFrame) -> DataFrame:
    """Nightly minima with ``limit``, the price above which both tests flag a
    night. It is null for a hotel key that has no such night.

    Few keys have one, so the joined side is small. Each of its rows is copied
    to ``KEY_PARTS`` parts of the key, between which the nights are divided by
    their date and city: a key with very many nights is then spread over tasks,
    and a later aggregate combines its rows before it shuffles them.
    """
    # The hotel key is never null here; stating it on both sides keeps the two
    # branches identical, so Spark computes the minima once and reuses them.
    keyed = minima.where(F.col("chain_code").isNotNull() & F.col("phone_key").isNotNull())
    above_both = F.greatest("w_max", F.col("mean") + F.lit(SIGMA_MULTIPLIER) * F.col("std"))
    limits = (
        _statistics(keyed)
        .select(*HOTEL_KEY, "highest", F.when(F.col("std").isNotNull(), above_both).alias("limit"))
        .where(F.col("highest") > F.col("limit"))
        .select(*HOTEL_KEY, "limit", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))).alias("_part"))
    )
    part = F.pmod(F.hash("check_in_date", "city_key"), F.lit(KEY_PARTS))
    return keyed.withColumn("_part", part).join(limits, [*HOTEL_KEY, "_part"], "left").select(*minima.columns, "limit")


def _above_limit() -> Column:
    return F.coalesce(F.col("min_total").cast("double") > F.col("limit"), F.lit(False))


def kept_nightly_rates(minima: DataFrame) -> DataFrame:
    """Nightly minima left after one pass of two-test outlier removal.

    Nights with no price stay; a hotel with ten or fewer nights never loses
    one (a sample z-score cannot exceed (n-1)/sqrt(n)).
    """
    return attach_price_limits(minima).where(~_above_limit()).select(*NIGHT_KEY, "min_total")


def iterative_outlier_removal(minima: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Repeat the two-test removal with recomputed statistics until a round
    drops nothing.

    Only a hotel key that lost a night can lose another, so the others are set
    aside after each round and later rounds read ever fewer rows. Each round is
    checkpointed to the shared folder; the loop only asks whether any key is
    left. ``dropped_rounds`` counts the rounds in which the row's hotel key lost
    a night. ``max_rounds`` (default: no limit) can bound the loop.
    """
    current = minima.select(*NIGHT_KEY, "min_total")
    settled, number = [], 0
    while max_rounds is None or number < max_rounds:
        marked = attach_price_limits(current).checkpoint()
        settled.append(marked.where("limit IS NULL").drop("limit").withColumn("dropped_rounds", F.lit(number)))
        losing = marked.where("limit IS NOT NULL")
        current = losing.where(~_above_limit()).drop("limit")
        if losing.isEmpty():
            break
        number += 1
    else:
        settled.append(current.withColumn("dropped_rounds", F.lit(number)))
    return reduce(DataFrame.unionByName, settled)
