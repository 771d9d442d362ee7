"""The nights that a balance of points is best spent on."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BALANCE = 200_000


def best_nights(days: np.ndarray, points: np.ndarray, worth: np.ndarray, balance: int) -> list[int]:
    """Positions of the offers, one a day at most, that are worth the most together and
    cost no more than ``balance`` points. Offers are ordered by day.

    Day by day, the best worth is kept for every amount that could be spent, counted in
    the greatest unit that all prices are multiples of.
    """
    if not len(days):
        return []
    unit = math.gcd(*points.tolist())
    amounts, prices = balance // unit + 1, points // unit
    best = np.zeros(amounts, np.int64)
    taken = []
    for offers in np.split(np.arange(len(days)), np.flatnonzero(np.diff(days)) + 1):
        with_day, choice = best.copy(), np.full(amounts, -1, np.int32)
        for i in offers.tolist():
            worths = best[: amounts - prices[i]] + worth[i]
            better = np.flatnonzero(worths > with_day[prices[i] :])
            with_day[prices[i] + better] = worths[better]
            choice[prices[i] + better] = i
        best = with_day
        taken.append(choice)
    plan, left = [], amounts - 1
    for choice in reversed(taken):
        i = int(choice[left])
        if i >= 0:
            plan.append(i)
            left -= int(prices[i])
    return plan[::-1]


def spend_points_balance(nights: DataFrame, balance: int = BALANCE) -> DataFrame:
    """For each region the stays, one a night at most and at any hotels, that ``balance``
    points buy and that would cost the most in cash: ``best_total``, ``points_used`` and
    ``stays`` in order of date. A region where nothing is affordable has no stays.

    ``nights`` are priced nights with their property's ``standard_points``. Of a night's
    offers at one points price only the dearest can be part of the best plan. So a region
    is reduced to a few offers a date before they are gathered.
    """
    def choose(days: pd.Series, points: pd.Series, worth: pd.Series) -> pd.Series:
        return pd.Series([best_nights(*map(np.asarray, offers), balance) for offers in zip(days, points, worth, strict=True)])

    dearest = nights.groupBy("search_city", "check_in_date", "standard_points").agg(
        F.max(F.struct("min_total", "hotel_id")).alias("top")
    )
    stay = F.struct("check_in_date", "top.hotel_id", "top.min_total", F.col("standard_points").cast("int").alias("standard_points"))
    affordable = (F.col("standard_points") <= balance) & (F.col("top.min_total") > 0)
    offers = dearest.groupBy("search_city").agg(F.array_sort(F.collect_list(F.when(affordable, stay))).alias("offers"))
    chosen = F.pandas_udf(choose, "array<int>")(
        F.transform("offers", lambda o: F.unix_date(o["check_in_date"])),
        F.transform("offers", lambda o: o["standard_points"].cast("long")),
        F.transform("offers", lambda o: (o["min_total"] * 10_000).cast("long")),
    )
    stays = F.transform("chosen", lambda i: F.get("offers", i))
    total = F.aggregate("stays", F.lit(0).cast("decimal(28,4)"), lambda a, s: (a + s["min_total"]).cast("decimal(28,4)"))
    points = F.aggregate("stays", F.lit(0).cast("long"), lambda a, s: a + s["standard_points"])
    return offers.withColumn("chosen", chosen).withColumn("stays", stays).select(
        "search_city", total.cast("decimal(18,4)").alias("best_total"), points.alias("points_used"), "stays"
    )
