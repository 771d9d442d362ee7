"""Estimated rates by their held-out error, and bootstrap intervals by all possible draws."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from redeemscope.operators import intervals, nearby, seasonal
from redeemscope.plans import jobs
from redeemscope.schemas import NIGHT_KEY
from tests.conftest import data_root

NIGHTS = "search_city string, city_key string, chain_code string, phone_key string, check_in_date date, min_total decimal(18,4)"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_estimates_beat_the_plain_mean(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    predicted = jobs.predict_missing_rates(spark, os.path.join(data_root(), folder), out)
    errors = spark.read.parquet(f"{out}/errors").first()
    assert errors["nights"] > 100 and errors["error_ratio"] <= 0.6
    assert predicted.where("estimated_total IS NULL OR NOT estimated_total > 0 OR isnan(estimated_total)").count() == 0
    assert predicted.count() == predicted.select(*NIGHT_KEY).distinct().count()


def test_no_estimate_uses_a_held_out_price(spark):
    days = [dt.date(2021, 5, 1) + dt.timedelta(n) for n in range(0, 200, 3)]
    rows = [("R", "C", "XX", phone, day, Decimal(100 + day.weekday())) for phone in ("1", "2") for day in days]
    rows += [("R", "C", "XX", "3", dt.date(2021, 6, 5), Decimal(80)), ("R", "C", "XX", "1", dt.date(2021, 5, 2), None), ("R", "C", "XX", "1", dt.date(2021, 5, 3), Decimal(0))]
    df = spark.createDataFrame(rows, NIGHTS)
    dearer = df.withColumn("min_total", F.when(seasonal.is_held_out(F.col("check_in_date")), F.col("min_total") * 9).otherwise(F.col("min_total")))
    first, second = ({tuple(r[:5]): r["estimated_total"] for r in seasonal.predict_missing_rates(d).collect()} for d in (df, dearer))
    assert first.keys() == second.keys() and all(abs(first[k] - second[k]) < 1e-9 for k in first)
    # Hotel 3 has no known night; the others lack all dates but the known ones.
    known = sum(day.day not in seasonal.HELD_OUT_DAYS for day in days)
    assert len(first) == 2 * (245 - known)
    assert seasonal.predict_missing_rates(df.limit(0)).count() == 0


def test_intervals_lie_in_the_bands_of_all_draws(spark):
    hotels = {"1": [100, 100, 130, 180], "2": [90, 95, 200, 210, 400, 90, 91], "3": [70, 80], "4": [50], "5": [60, 60, 60]}
    rows = [("R", "C", "XX", phone, dt.date(2021, 5, 1 + i), Decimal(p)) for phone, prices in hotels.items() for i, p in enumerate(prices)]
    df = spark.createDataFrame([*rows, ("R", "C", "XX", "1", dt.date(2021, 6, 1), None)], NIGHTS)
    for row in intervals.rate_intervals(df).collect():
        prices = hotels[row["phone_key"]]
        means = np.sort([sum(draw) / len(prices) for draw in itertools.product(prices, repeat=len(prices))])
        band = np.quantile(means, [0.01, 0.04, 0.96, 0.99], method="inverted_cdf")
        assert row["nights"] == len(prices)
        assert band[0] - 1e-9 <= row["mean_low"] <= band[1] + 1e-9 and band[2] - 1e-9 <= row["mean_high"] <= band[3] + 1e-9


def test_a_draw_does_not_depend_on_its_batches(monkeypatch):
    prices, counts = np.array([80.0, 100.0, 130.0]), np.array([5, 90, 7])
    whole = intervals.mean_limits(prices, counts, 3)
    monkeypatch.setattr(intervals, "BATCH", 100)
    assert intervals.mean_limits(prices, counts, 3) == whole


def test_prices_that_rarely_recur_are_drawn_by_night(monkeypatch):
    prices, counts = np.arange(80.0, 140.0), np.ones(60, dtype=int)
    monkeypatch.setattr(intervals, "NIGHTS_PER_COUNT", 0)
    counted = intervals.mean_limits(prices, counts, 3)
    monkeypatch.undo()
    rng = np.random.default_rng(3)
    monkeypatch.setattr(np.random, "default_rng", lambda seed: SimpleNamespace(integers=rng.integers))
    assert np.allclose(intervals.mean_limits(prices, counts, 3), counted, atol=0.5)


def test_dense_places_start_with_narrow_cells(spark):
    rng = random.Random(5)
    rows = [("R", f"h{i}", -100 + rng.random() / 50, 40 + rng.random() / 50, float(rng.randrange(50))) for i in range(300)]
    df = spark.createDataFrame(rows, "search_city string, hotel_id string, lon double, lat double, value double")
    assert nearby.first_cell_width(df) < nearby.FIRST_CELL_M == nearby.first_cell_width(df.limit(5))

    def metres(a, b):
        (x, y), (u, v) = (map(math.radians, p[2:4]) for p in (a, b))
        return 2 * 6_371_008.8 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))

    want = {a[1]: min((metres(a, b) for b in rows if b[4] > a[4]), default=None) for a in rows}
    found = {row["hotel_id"]: row["distance_m"] for row in nearby.better_value_nearby(df).collect()}
    assert found == {name: least if least is None else pytest.approx(least, abs=0.01) for name, least in want.items()}


def test_closest_better_place_by_hand(spark):
    rows = [
        ("R", "a", -100.0, 40.0, 1.0), ("R", "b", -100.1, 40.0, 1.5), ("R", "c", -100.05, 40.0, 0.9),
        ("R", "d", -60.0, 40.0, 1.2), ("R", "b", 10.0, -40.0, 1.4), ("S", "e", -100.0, 40.0, 9.0), ("S", "e", -100.0, 41.0, 8.0),
        ("R", "f", -100.0, 40.0, 1.0), ("R", "b", -100.1, 40.0, 1.5),
    ]
    df = spark.createDataFrame(rows, "search_city string, hotel_id string, lon double, lat double, value double")
    found = {(r["search_city"], r["hotel_id"], r["value"]): r["better_hotel_id"] for r in nearby.better_value_nearby(df).collect()}
    # c is as far from b as from a and f; b is worth more. The other e has only itself.
    assert found == {
        ("R", "a", 1.0): "b", ("R", "f", 1.0): "b", ("R", "c", 0.9): found["R", "c", 0.9], ("R", "d", 1.2): "b",
        ("R", "b", 1.5): None, ("R", "b", 1.4): None, ("S", "e", 9.0): None, ("S", "e", 8.0): None,
    }
    assert found["R", "c", 0.9] in ("a", "b")
    assert nearby.better_value_nearby(df.limit(0)).count() == 0
