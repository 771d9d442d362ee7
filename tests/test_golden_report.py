"""The whole valuation on a small hand-worked example.

Rates cover single days of May 2021; every expected number below was worked
out by hand from these rows.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from redeemscope.operators import analysis, ingest, normalize, outliers, valuation
from redeemscope.schemas import PROPERTY_FIELD_COLUMNS, RATE_COLUMNS

AWARD_CHART = [
    (1, 4500, 7500, 10000), (2, 9000, 12500, 15000), (3, 13500, 17500, 20000), (4, 18000, 25000, 30000),
    (5, 27000, 35000, 40000), (6, 36000, 50000, 60000), (7, 45000, 60000, 70000), (8, 63000, 85000, 100000),
]
BRANDS = [(f"Brand {c}", c) for c in ("MC", "WI", "SI", "WH", "RZ", "XR")]
REGIONS = [("SEA", "Seattle"), ("YYZ", "Toronto"), ("SFO", "Bay Area"), ("SJC", "Bay Area"),
           ("LGA", "New York"), ("PHL", "Philadelphia"), ("ORD", "Chicago")]

PROPERTIES = [
    ("Alpha", "WI", 5, "+1 206-555-0101", "USA"),
    ("Bravo", "SI", 4, "+1 416-555-0102", "Canada"),
    ("Charlie", "MC", 6, "+1 212-555-0103", "USA"),
    ("Annex", "MC", 4, "1-212-555-0103", "USA"),
    ("Dover", "WH", 7, "+1 609-555-0104", "USA"),
    ("Echo", "MC", 3, "+1 847-555-0105", "USA"),
    ("Fox", "RZ", 8, None, "USA"),
    ("Golf", "XR", 9, "+1 206-555-0107", "USA"),
    ("Hotel", "WI", 5, "+1 206-555-0101", "Mexico"),
]

# (code, chain, phone, days, total, currency)
RATE_GROUPS = [
    ("SEA", "WI", "206-555-0101", range(1, 21), "175", "USD"),
    ("SEA", "WI", "206-555-0101", [1], "250", "USD"),
    ("SEA", "WI", "206-555-0101", [21], "1000", "USD"),
    ("ZZZ", "WI", "206-555-0101", [22], "1", "USD"),
    ("YYZ", "SI", "416-555-0102", range(1, 10), "200", "CAD"),
    ("YYZ", "SI", "416-555-0102", [10], "2000", "CAD"),
    ("LGA", "MC", "212-555-0103", [1], "300", "USD"),
    ("LGA", "WH", "609-555-0104", range(1, 27), "400", "USD"),
    ("PHL", "WH", "609-555-0104", range(1, 5), "550", "USD"),
    ("ORD", "MC", "847-555-0105", range(1, 9), "350", "USD"),
    ("SEA", "RZ", "206-555-0106", [1], "500", "USD"),
    ("SEA", "XR", "206-555-0107", [1], "500", "USD"),
]


def _rates(spark):
    rows = []
    for code, chain, phone, days, total, cur in RATE_GROUPS:
        for d in days:
            rec = dict.fromkeys(RATE_COLUMNS)
            rec.update(
                search_code=code, name=f"{chain} hotel", chain_code=chain, city="SPRINGFIELD", country="US",
                phone_number=phone, check_in_date=dt.date(2021, 5, d), rate_type="Flexible Rate",
                currency=cur, total=decimal.Decimal(total),
            )
            rows.append(tuple(rec[c] for c in RATE_COLUMNS))
    from redeemscope.schemas import RATE_SCHEMA

    return spark.createDataFrame(rows, RATE_SCHEMA)


def _properties(spark):
    rows = []
    for i, (name, chain, cat, phone, country) in enumerate(PROPERTIES):
        rec = dict.fromkeys(PROPERTY_FIELD_COLUMNS)
        rec.update(name=name, brand=f"Brand {chain}", hotel_id=f"H{i}", category=cat, city=f"{name} City",
                   phone_number=phone, country=country)
        rows.append(tuple(rec[c] for c in PROPERTY_FIELD_COLUMNS))
    ddl = ", ".join(
        f"{c} {'double' if c in ('lon', 'lat') else 'int' if c == 'category' else 'string'}"
        for c in PROPERTY_FIELD_COLUMNS
    )
    fields = spark.createDataFrame(rows, ddl).withColumn("exported_at", F.lit(dt.datetime(2021, 4, 20)).cast("timestamp_ntz"))
    chart = spark.createDataFrame(AWARD_CHART, "category int, off_peak_points int, standard_points int, peak_points int")
    brands = spark.createDataFrame(BRANDS, "brand string, chain_code string")
    kept = fields.where(F.col("country").isin(*ingest.ELIGIBLE_PROPERTY_COUNTRIES))
    return ingest.attach_chain_code(ingest.attach_award_chart(kept, chart), brands)


@pytest.fixture(scope="module")
def valued(spark):
    regions = spark.createDataFrame(REGIONS, "search_code string, search_city string")
    fx = spark.createDataFrame([("CAD", decimal.Decimal("0.78"))], "currency string, usd_per_unit decimal(10,6)")
    rates = normalize.normalize_rates(ingest.eligible_rates(_rates(spark)), regions, fx)
    minima = outliers.cheapest_nightly_rate(rates)
    assert minima.count() == 72
    kept = outliers.kept_nightly_rates(minima)
    assert kept.count() == 71
    props = normalize.normalized_properties(ingest.merge_properties(_properties(spark)))
    linked = valuation.linked_rates(valuation.hotel_rate_summary(kept), props)
    return linked, valuation.valued_hotels(linked)


def test_valued_rows(valued):
    _, v = valued
    got = sorted(
        (r.name, r.search_city, r.num_dates, str(r.avg_min_rate), r.standard_points, r.value, r.confidence)
        for r in v.collect()
    )
    assert got == sorted([
        ("Echo", "Chicago", 8, "350.00", 17500, 2.00, "Medium"),
        ("Annex", "New York", 1, "300.00", 25000, 1.20, "Low"),
        ("Bravo", "Toronto", 10, "296.40", 25000, 1.19, "Medium"),
        ("Dover", "New York", 26, "420.00", 60000, 0.70, "Low"),
        ("Dover", "Philadelphia", 4, "420.00", 60000, 0.70, "Low"),
        ("Charlie", "New York", 1, "300.00", 50000, 0.60, "Low"),
        ("Alpha", "Seattle", 20, "175.00", 35000, 0.50, "High"),
    ])


def test_report_excludes_and_ranks(spark, valued):
    _, v = valued
    excluded = spark.createDataFrame([("Echo",)], "name string")
    report = valuation.redemption_report(v, excluded).collect()
    assert [(r["Hotel"], r["Region"]) for r in report] == [
        ("Annex", "New York"), ("Bravo", "Toronto"), ("Dover", "New York"), ("Dover", "Philadelphia"),
        ("Charlie", "New York"), ("Alpha", "Seattle"),
    ]
    assert report[0]["City/Town"] == "Annex City" and report[0]["Category"] == 4


def test_overall_value_counts_excluded_and_fanned_out_rows(valued):
    _, v = valued
    o = valuation.overall_value(v).first()
    assert o.valued_rows == 7 and o.overall_value == pytest.approx(6.89 / 7)


def test_duplicate_audit(valued):
    linked, _ = valued
    names = sorted(r.name for r in valuation.audit_duplicate_links(linked).collect())
    assert names == ["Annex", "Charlie", "Dover", "Dover"]


def test_summaries_on_golden_rows(spark, valued):
    _, v = valued
    by_region = {r.search_city: (r.hotels, r.high_confidence) for r in analysis.value_by_region(v).collect()}
    assert by_region["New York"] == (3, 0) and by_region["Seattle"] == (1, 1)
    tiers = {r.name: (r.value_off_peak, r.value_standard, r.value_peak) for r in analysis.value_by_award_tier(v).collect()}
    assert tiers["Alpha"] == (0.65, 0.5, 0.44)


def test_written_report_reads_back_in_rank_order(spark, valued):
    import os
    import tempfile

    _, v = valued
    excluded = spark.createDataFrame([("Echo",)], "name string")
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "report")
    valuation.write_report(valuation.redemption_report(v, excluded), path, fmt="csv")
    files = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    names = []
    for f in files:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            names += [line.split(",")[0] for line in fh.read().splitlines()[1:]]
    assert names == ["Annex", "Bravo", "Dover", "Dover", "Charlie", "Alpha"]
