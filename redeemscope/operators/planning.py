"""Planning a collection run: which searches to send to the hotel-search service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemscope.functions import sampled_date

# Fixed options sent with every search request.
SEARCH_RADIUS = 50
BEST_RATE_ONLY = False
SEARCH_VIEW = "LIGHT"

DEFAULT_DRAWS = 25
DEFAULT_START = dt.date(2021, 5, 1)
DEFAULT_END = dt.date(2021, 12, 31)


def plan_rate_searches(
    search_regions: DataFrame,
    brand_chains: DataFrame,
    seed: str = "0",
    draws: int = DEFAULT_DRAWS,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """One request per sampled check-in draw and distinct search code, with the
    chain codes (distinct, sorted) and the fixed search options.

    Both lookups are folded into one row by a single aggregate over their
    union (codes and chains are bounded lookups), and the requests are
    generated from it with ``explode``, so no join is needed.
    """
    both = search_regions.select("search_code", F.lit(None).cast("string").alias("chain_code")).unionByName(
        brand_chains.select(F.lit(None).cast("string").alias("search_code"), "chain_code")
    )
    folded = both.agg(
        F.collect_set("search_code").alias("codes"), F.array_sort(F.collect_set("chain_code")).alias("chains")
    )
    per_code = folded.select(F.explode("codes").alias("search_code"), "chains")
    requests = per_code.select(
        "search_code", "chains", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw")
    )
    return requests.select(
        F.col("draw").cast("int").alias("draw"),
        sampled_date(F.col("draw"), seed, start, end).alias("check_in"),
        "search_code",
        F.lit(SEARCH_RADIUS).cast("int").alias("radius"),
        "chains",
        F.lit(BEST_RATE_ONLY).alias("best_rate_only"),
        F.lit(SEARCH_VIEW).alias("search_view"),
    )
