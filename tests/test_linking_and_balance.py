"""Links by name and address against all pairs, and point plans against all plans."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from redeemscope.operators import balance, linking
from redeemscope.plans import jobs
from redeemscope.plans import pipeline as P
from redeemscope.sources import Tables
from tests.conftest import data_root

PROPERTY = "chain_code string, hotel_id string, name string, address string"


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _digits(text: str) -> list[str]:
    return "".join(c if c.isdigit() else " " for c in text).split()


def _same(hotel, other) -> bool:
    texts = [["".join((t or "").lower().split()) for t in pair] for pair in (hotel[1:], other[2:])]
    (name, street), (to_name, address) = texts
    near = hotel[0] == other[0] and _distance(name, to_name) <= 1 and _digits(name) == _digits(to_name)
    return near and (not address or (_distance(street, address) <= 1 and _digits(street) == _digits(address)))


def test_similar_places_are_those_of_all_pairs(spark):
    rng = random.Random(5)

    def text() -> str:
        return "".join(rng.choice("abB 1") for _ in range(rng.randint(0, 6)))

    hotels = sorted({(rng.choice("XY"), text(), text()) for _ in range(250)})
    properties = [(rng.choice("XY"), f"h{i}", text(), text() if i % 4 else None) for i in range(150)]
    found = linking.similar_places(
        spark.createDataFrame(hotels, "chain_code string, name string, street string"),
        spark.createDataFrame([*properties, ("X", None, "ab", "a"), ("X", "n", None, "a")], PROPERTY),
    ).collect()
    expected = {(*h, p[1]) for h in hotels for p in properties if _same(h, p)}
    assert len(found) == len(expected) > 300 and {tuple(r)[:4] for r in found} == expected


def test_links_are_one_to_one_and_best_first(spark):
    pairs = [("X", "a", "s", "1", 1), ("X", "a", "s", "2", 0), ("X", "b", "s", "2", 1), ("X", "b", "s", "1", 2), ("X", "c", "s", "2", 2)]
    pairs += [("Y", f"n{i}", "s", f"y{j}", 0) for i in range(12) for j in range(10)]
    df = spark.createDataFrame(pairs, "chain_code string, name string, street string, hotel_id string, slips int")
    links = [(r["name"], r["hotel_id"]) for r in linking.one_to_one(df).collect()]
    assert {("a", "2"), ("b", "1")} == {link for link in links if len(link[0]) == 1}
    assert len(links) == 12 == len({name for name, _ in links}) == len({hotel for _, hotel in links})
    assert linking.one_to_one(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_by_name_agree_with_phones(spark, folder, tmp_path):
    links = jobs.link_hotels_by_name(spark, os.path.join(data_root(), folder), str(tmp_path / "out"))
    counts = spark.read.parquet(str(tmp_path / "out" / "agreement")).first()
    assert counts["hotels"] == links.select(*linking.RATE_HOTEL).distinct().count()
    assert counts["linked_by_phone"] > 20 and counts["agree"] >= 0.95 * counts["linked_by_phone"]
    assert counts["linked_by_name"] == links.select("hotel_id").na.drop().distinct().count()


def test_links_hold_with_slips_and_vanish_with_the_property(spark):
    """One letter of every name and street is replaced; then half the catalogue is taken out."""
    t = Tables(spark, os.path.join(data_root(), "sf0.1"))
    rates = P.normalized_rates(t, distinct=False).select(*linking.RATE_HOTEL, "phone_key").distinct().dropna()

    def slip(column: str):
        text = F.col(column)
        at = F.pmod(F.xxhash64("name", "street"), F.length(F.regexp_replace(text, r"(?U)[^\p{L}]+$", ""))).cast("int") + 1
        letter = F.substring(text, at, F.lit(1))
        changed = F.concat(F.substring(text, F.lit(1), at - 1), F.lit("q"), F.substring(text, at + 1, F.length(text)))
        return F.when(letter.rlike(r"^\p{L}$"), changed).otherwise(text)

    current = P.current_properties(t)
    altered = rates.select("chain_code", slip("name").alias("name"), slip("street").alias("street"), "phone_key")
    linked = linking.link_hotels_by_name(altered, current, P.normalized_properties(t))
    counts = linking.link_agreement(linked).first()
    assert counts["linked_by_phone"] > 500 and counts["agree"] >= 0.95 * counts["linked_by_phone"]
    kept = linking.link_hotels_by_name(rates, current.where("hash(hotel_id) % 2 = 0"), P.normalized_properties(t))
    gone = kept.where("phone_hotel_id IS NOT NULL AND hash(phone_hotel_id) % 2 != 0")
    assert gone.count() > 200 and gone.where("hotel_id IS NOT NULL").count() <= 0.05 * gone.count()


NIGHT = "search_city string, check_in_date date, hotel_id string, min_total decimal(18,4), standard_points int"


def _best_total(offers, points: int) -> Decimal:
    days = [[(0, Decimal(0)), *((o[4], o[3]) for o in offers if o[1] == day)] for day in sorted({o[1] for o in offers})]
    return max(sum(o[1] for o in plan) for plan in itertools.product(*days) if sum(o[0] for o in plan) <= points)


@pytest.mark.parametrize("points", [0, 7_000, 30_001, 60_000, 200_000])
def test_spent_points_are_worth_the_most_of_all_plans(spark, points):
    rng = random.Random(points)
    rows = [
        (city, dt.date(2021, 5, 1 + day), rng.choice([None, "a", "b"]), Decimal(rng.randint(0, 90_000)) / 100, rng.choice(prices))
        for city, prices in (("R", [5_000, 12_500, 30_000]), ("S", [6_999, 7_001, 15_000]), ("T", [250_000])) for day in range(6) for _ in range(3)
    ]
    found = balance.spend_points_balance(spark.createDataFrame([*rows, *rows[:9]], NIGHT), points).collect()
    assert sorted(r["search_city"] for r in found) == ["R", "S", "T"]
    for row in found:
        offers = [r for r in rows if r[0] == row["search_city"]]
        dates = [s["check_in_date"] for s in row["stays"]]
        assert row["best_total"] == _best_total(offers, points) == sum(s["min_total"] for s in row["stays"])
        assert row["points_used"] == sum(s["standard_points"] for s in row["stays"]) <= points
        assert dates == sorted(set(dates)) and {(row["search_city"], *s) for s in row["stays"]} <= set(offers)


def test_spent_points_on_stored_tables(spark, tables_dir):
    nights = jobs.nightly_value(spark, tables_dir)
    plans = jobs.spend_points_balance(spark, tables_dir)
    assert plans.count() == nights.select("search_city").distinct().count() > 5
    assert plans.where("points_used > 200000 OR best_total IS NULL OR size(stays) = 0").count() == 0
    assert dict(plans.dtypes)["stays"] == "array<struct<check_in_date:date,hotel_id:string,min_total:decimal(18,4),standard_points:int>>"
