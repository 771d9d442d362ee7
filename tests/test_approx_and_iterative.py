"""Jobs without an exact SQL statement: approximations against the exact jobs,
and iterative outlier removal against a brute-force loop."""

from __future__ import annotations

import datetime as dt
import decimal
import random
import statistics

import pytest

from redeemscope.operators import analysis, outliers
from redeemscope.plans import jobs
from redeemscope.schemas import RATE_COLUMNS, RATE_SCHEMA


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are not present")
    return path


def _by_key(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_approx_date_coverage_within_five_percent(spark, folder):
    keys = ["search_city", "city_key", "chain_code", "phone_key"]
    exact = _by_key(jobs.date_coverage(spark, folder), keys, "num_dates")
    approx = _by_key(jobs.approx_date_coverage(spark, folder), keys, "approx_num_dates")
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_approx_distinct_hotels_within_five_percent(spark, folder):
    from pyspark.sql import functions as F

    from redeemscope.functions import phone_key
    from redeemscope.sources import Tables

    rows = Tables(spark, folder).rate_quotes.select(
        "search_code", "chain_code", phone_key("phone_number").alias("phone_key")
    )
    both = F.col("chain_code").isNotNull() & F.col("phone_key").isNotNull()
    exact = _by_key(
        rows.groupBy("search_code").agg(F.count_distinct(F.when(both, F.struct("chain_code", "phone_key"))).alias("n")),
        ["search_code"], "n",
    )
    approx = _by_key(jobs.approx_distinct_hotels(spark, folder), ["search_code"], "approx_hotels")
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_approx_quartiles_between_neighbouring_percentiles(spark, folder):
    from pyspark.sql import functions as F

    minima = jobs.cheapest_nightly_rate(spark, folder).where(F.col("min_total").isNotNull())
    x = F.col("min_total").cast("double")
    bounds = minima.groupBy("chain_code", "phone_key").agg(
        F.percentile(x, F.array(*[F.lit(p) for p in (0.24, 0.26, 0.74, 0.76)])).alias("b")
    )
    exact = {(r.chain_code, r.phone_key): r.b for r in bounds.collect()}
    approx = jobs.approx_rate_quartiles(spark, folder).collect()
    assert {(r.chain_code, r.phone_key) for r in approx} == set(exact)
    for r in approx:
        b = exact[(r.chain_code, r.phone_key)]
        assert b[0] - 1e-9 <= r.q1 <= b[1] + 1e-9
        assert b[2] - 1e-9 <= r.q3 <= b[3] + 1e-9
        assert r.w_max == pytest.approx(r.mean + 1.5 * (r.q3 - r.q1))


def _quantile(sorted_values, p):
    pos = p * (len(sorted_values) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(sorted_values) - 1)
    return sorted_values[lo] + (sorted_values[hi] - sorted_values[lo]) * (pos - lo)


def _brute_force(rows):
    """Repeat the two-test removal per hotel key with plain Python."""
    current = {r[:5]: r[5] for r in rows}
    rounds = {}
    while True:
        by_key = {}
        for k, v in current.items():
            by_key.setdefault((k[2], k[3]), []).append((k, v))
        drop = set()
        for hk, items in by_key.items():
            prices = sorted(float(v) for _, v in items if v is not None)
            if not prices:
                continue
            mean = statistics.fmean(prices)
            std = statistics.stdev(prices) if len(prices) > 1 else None
            fence = mean + 1.5 * (_quantile(prices, 0.75) - _quantile(prices, 0.25))
            for k, v in items:
                if v is None or std is None:
                    continue
                if float(v) > fence and float(v) > mean + 3 * std:
                    drop.add(k)
        if not drop:
            return {k: (v, rounds.get((k[2], k[3]), 0)) for k, v in current.items()}
        for hk in {(k[2], k[3]) for k in drop}:
            rounds[hk] = rounds.get(hk, 0) + 1
        for k in drop:
            del current[k]


def test_iterative_removal_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # Made-up nightly minima: one placeholder hotel key holds a third of the
    # rows across many cities; others are ordinary; some prices are missing
    # and a few are 4 to 20 times the usual level.
    keys = [("HL", "1")] * 6 + [("HL", f"1201555{i:04d}") for i in range(12)]
    for i, (chain, phone) in enumerate(keys):
        for city in range(3 if phone == "1" else 1):
            for day in range(rng.randint(3, 40)):
                price = round(rng.uniform(90, 140), 2)
                r = rng.random()
                if r < 0.04:
                    price = None
                elif r < 0.10:
                    price = round(price * rng.uniform(4, 20), 2)
                rows.append(("Region", f"City {i}-{city}", chain, phone,
                             dt.date(2021, 5, 1) + dt.timedelta(days=day),
                             None if price is None else decimal.Decimal(str(price))))
    df = spark.createDataFrame(
        rows,
        "search_city string, city_key string, chain_code string, phone_key string, "
        "check_in_date date, min_total decimal(18,4)",
    ).repartition(5)
    got = {tuple(r[:5]): (r.min_total, r.dropped_rounds) for r in outliers.iterative_outlier_removal(df).collect()}
    want = _brute_force(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert (None if got[k][0] is None else float(got[k][0]), got[k][1]) == (
            None if want[k][0] is None else float(want[k][0]), want[k][1]
        ), k


@pytest.mark.parametrize("n", [150, 12_500])
def test_long_history_keeps_quartiles_within_band(spark, n):
    from pyspark.sql import functions as F

    minima = spark.range(n).select(
        F.lit("Region").alias("search_city"),
        F.concat(F.lit("City "), (F.col("id") % 97).cast("string")).alias("city_key"),
        F.lit("HL").alias("chain_code"),
        F.lit("1").alias("phone_key"),
        F.date_add(F.lit(dt.date(2021, 5, 1)), (F.col("id") % 245).cast("int")).alias("check_in_date"),
        (F.lit(50) + (F.col("id") * 7919 % 10007) / 37).cast("decimal(18,4)").alias("min_total"),
    )
    approx = outliers.rate_statistics(minima).first()
    x = F.col("min_total").cast("double")
    b = minima.agg(F.percentile(x, F.array(*[F.lit(p) for p in (0.24, 0.26, 0.74, 0.76)])).alias("b")).first().b
    assert approx.n == n
    assert b[0] <= approx.q1 <= b[1] and b[2] <= approx.q3 <= b[3]


def test_date_sketches_grow_with_their_nights(spark, folder):
    """A sketch of fixed size takes 13 KB for each of very many hotels."""
    plan = jobs.approx_date_coverage(spark, folder)._jdf.queryExecution().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_distinct_offers_are_told_apart_by_digest(spark):
    """Only the label and a digest are kept of each offer; rows are equal as columns are."""
    base = dict.fromkeys(RATE_COLUMNS) | {"search_code": "S", "rate_type": "A", "lon": 0.0}
    changes = [{}, {}, {"lon": -0.0}, {"lon": None}, {"name": "x"}, {"street": "x"}, {"name": ""}, {"rate_type": None}]
    df = spark.createDataFrame([tuple((base | change)[c] for c in RATE_COLUMNS) for change in changes], RATE_SCHEMA)
    mix = analysis.rate_type_mix(df)
    assert {(row["rate_type"], row["offers"]) for row in mix.collect()} == {("A", 5), (None, 1)}
    grouped = mix._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("Aggregate [" in line and "phone_number" in line.split("], [")[0] for line in grouped)
