"""Bootstrap intervals of redemption values.

A hotel's average rate rests on the nights that happened to be searched. Drawing as
many nights again at random, with replacement, many times over shows how much the
average would move with other nights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemscope.schemas import HOTEL_KEY

DRAWS = 4_000
SHARES = (0.025, 0.975)
#: Counts or prices held in memory at a time.
BATCH = 2_000_000
#: Drawing how often a price comes up takes as long as drawing so many nights.
NIGHTS_PER_COUNT = 16


def mean_limits(prices: np.ndarray, counts: np.ndarray, seed: int, draws: int = DRAWS) -> tuple[float, float]:
    """Limits between which the mean lies in 95% of the draws.

    Nights are drawn one by one. If prices recur often, it is drawn how often each
    distinct price comes up instead, so the work never depends on the number of
    nights alone."""
    if len(prices) == 1:
        return float(prices[0]), float(prices[0])
    nights, rng = int(counts.sum()), np.random.default_rng(seed)
    singly = nights <= NIGHTS_PER_COUNT * len(prices)
    size = max(1, BATCH // (nights if singly else len(prices)))
    batches = [min(size, draws - done) for done in range(0, draws, size)]
    if singly:
        priced = np.repeat(prices, counts)
        means = [priced[rng.integers(0, nights, (batch, nights), dtype=np.int32)].mean(axis=1) for batch in batches]
    else:
        means = [rng.multinomial(nights, counts / nights, batch) @ prices / nights for batch in batches]
    low, high = np.quantile(np.concatenate(means), SHARES, method="inverted_cdf")
    return float(low), float(high)


def _limits(prices: pd.Series, counts: pd.Series, seeds: pd.Series) -> pd.DataFrame:
    found = [mean_limits(np.asarray(p), np.asarray(c), s) for p, c, s in zip(prices, counts, seeds, strict=True)]
    return pd.DataFrame(found, columns=["low", "high"])


def rate_intervals(kept: DataFrame) -> DataFrame:
    """Per hotel key its number of priced nights, and in ``mean_low`` and ``mean_high``
    the limits of their mean.

    Equal prices are counted before they are gathered, so a key with very many nights
    is a list of its distinct prices. Draws depend on the key alone: a repeated run
    gives the same limits.
    """
    prices = kept.where("min_total IS NOT NULL").groupBy(*HOTEL_KEY, "min_total").count()
    price = F.struct(F.col("min_total").cast("double").alias("price"), "count")
    hotels = prices.groupBy(*HOTEL_KEY).agg(F.sum("count").alias("nights"), F.array_sort(F.collect_list(price)).alias("prices"))
    seed = F.pmod(F.xxhash64(*HOTEL_KEY), F.lit(2**40))
    limits = F.pandas_udf(_limits, "low double, high double")
    return hotels.withColumn("limits", limits("prices.price", "prices.count", seed)).select(
        *HOTEL_KEY, "nights", F.col("limits.low").alias("mean_low"), F.col("limits.high").alias("mean_high")
    )


def value_intervals(valued: DataFrame, kept: DataFrame) -> DataFrame:
    """Each valued property with a 95% interval of its cents per standard point.

    With one night, or only equal prices, both limits are the value before rounding.
    """
    hotels = valued.select("hotel_id", *HOTEL_KEY, "standard_points", "value").distinct()
    cents = [(F.col(f"mean_{end}") * 100 / F.col("standard_points")).alias(f"value_{end}") for end in ("low", "high")]
    return hotels.join(rate_intervals(kept), HOTEL_KEY).select(
        "hotel_id", *HOTEL_KEY, "standard_points", "nights", "value", *cents
    )
