"""Edge cases of the column functions and single operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from redeemscope.functions import (
    city_key,
    confidence_band,
    parse_category,
    phone_key,
    rate_label,
    sampled_date,
    street_number,
)
from redeemscope.operators import outliers, valuation
from redeemscope.operators.normalize import usd_total


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def _apply(spark, fn, values, ddl="v string"):
    df = _one_col(spark, values, ddl).withColumn("_i", F.monotonically_increasing_id())
    return [r[0] for r in df.orderBy("_i").select(fn(F.col("v"))).collect()]


def test_phone_key(spark):
    got = _apply(
        spark,
        phone_key,
        ["+1 206-555-0101", "(206) 555-0101", "1-206-555-0101 x22", "206-555-0101 x22", "555-0101", "none", None],
    )
    assert got == ["12065550101", "12065550101", "12065550101", "20655501012", "15550101", "1", None]


def test_phone_key_ignores_non_ascii_digits(spark):
    # Arabic-Indic digits are not ASCII digits.
    assert _apply(spark, phone_key, ["٢٠٦ 555 0101"]) == ["15550101"]


def test_city_key(spark):
    got = _apply(
        spark,
        city_key,
        ["WINSTON-SALEM", "O'FALLON", "MONTRÉAL", "JW at US", "Carmel-by-the-Sea", "CARMEL-BY-THE-SEA",
         "  san   francisco ", "new york", "", None],
    )
    assert got == [
        "Winston Salem", "O'fallon", "Montréal", "JW at US", "Carmel by The Sea", "Carmel By The Sea",
        "San Francisco", "New York", "", None,
    ]


def test_street_number_and_rate_label(spark):
    assert _apply(spark, street_number, [" 12 Main St", "One Way", "   ", None]) == ["12", "One", None, None]
    got = _apply(spark, rate_label, ["Flexible Rate, x", "Flexible Rate\nKing, y", "Flexible Rate\r\nK", None])
    assert got == ["Flexible Rate", "Flexible Rate", "Flexible Rate\r", None]


def test_parse_category(spark):
    assert _apply(spark, parse_category, ["5.0", "5.9", " 5", "x", "", "9", None]) == [5, 5, 5, None, None, 9, None]


def test_usd_total(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("100.00"), "CAD"), (decimal.Decimal("100.00"), "USD"),
         (decimal.Decimal("100.00"), "EUR"), (decimal.Decimal("100.00"), None), (None, "CAD")],
        "total decimal(12,2), currency string",
    )
    fx = spark.createDataFrame([("CAD", decimal.Decimal("0.78")), ("USD", decimal.Decimal("1"))],
                               "currency string, usd_per_unit decimal(10,6)")
    rows = (
        df.withColumn("_i", F.monotonically_increasing_id())
        .join(fx, "currency", "left")
        .orderBy("_i")
        .select(usd_total(F.col("total"), F.col("usd_per_unit")).alias("x"))
        .collect()
    )
    assert [r.x for r in rows] == [decimal.Decimal("78.0000"), decimal.Decimal("100.0000"),
                                   decimal.Decimal("100.0000"), decimal.Decimal("100.0000"), None]


def test_confidence_band(spark):
    got = _apply(spark, confidence_band, [7, 8, 19, 20, 25, 26, None], "v long")
    assert got == ["Low", "Medium", "Medium", "High", "High", "Low", "Low"]


def test_sampled_dates(spark):
    df = spark.range(3).select(sampled_date(F.col("id"), "42", dt.date(2021, 5, 1), dt.date(2021, 12, 31)).alias("d"))
    assert [r.d for r in df.orderBy("id").collect()] == [dt.date(2021, 8, 9), dt.date(2021, 5, 4), dt.date(2021, 12, 27)]


def _minima(spark, prices, key=("MC", "12065550101")):
    rows = [
        ("Seattle", "Springfield", key[0], key[1], dt.date(2021, 5, 1) + dt.timedelta(days=i),
         None if p is None else decimal.Decimal(str(p)))
        for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(
        rows,
        "search_city string, city_key string, chain_code string, phone_key string, check_in_date date, "
        "min_total decimal(18,4)",
    )


def test_rate_statistics_interpolates_quartiles(spark):
    s = outliers.rate_statistics(_minima(spark, [1, 2, 3, 10])).first()
    assert (s.n, s.mean, s.q1, s.q3) == (4, 4.0, 1.75, 4.75)
    assert s.w_max == pytest.approx(8.5) and s.w_min == pytest.approx(-0.5)


def test_single_night_has_no_std_and_no_flags(spark):
    f = outliers.flag_rate_outliers(_minima(spark, [100])).first()
    assert f.std is None and f.is_outlier_iqr == 0 and f.is_outlier_sigma == 0


@pytest.mark.parametrize(
    "prices,iqr,sigma,kept",
    [
        ([100] * 5, 0, 0, 5),
        ([100] * 9 + [1000], 1, 0, 10),
        ([100] * 7 + [200] * 11 + [300] * 6 + [500], 0, 1, 25),
        ([100] * 10 + [1000], 1, 1, 10),
    ],
)
def test_outlier_flag_combinations(spark, prices, iqr, sigma, kept):
    flagged = outliers.flag_rate_outliers(_minima(spark, prices))
    top = flagged.orderBy(F.desc("min_total")).first()
    assert (top.is_outlier_iqr, top.is_outlier_sigma) == (iqr, sigma)
    assert outliers.kept_nightly_rates(_minima(spark, prices)).count() == kept


def test_null_price_night_is_kept_and_counted(spark):
    kept = outliers.kept_nightly_rates(_minima(spark, [100, None, 120]))
    assert kept.count() == 3
    cov = valuation.date_coverage(kept).first()
    avg = valuation.average_nightly_rate(kept).first()
    assert cov.num_dates == 3 and avg.avg_min_rate == decimal.Decimal("110.00")


@pytest.mark.parametrize(
    "prices,expected",
    [(["100.00", "100.01"], "100.00"), (["100.01", "100.02"], "100.02"), (["0.005", "0.005"], "0.00")],
)
def test_average_rounds_half_to_even(spark, prices, expected):
    avg = valuation.average_nightly_rate(_minima(spark, prices)).first()
    assert avg.avg_min_rate == decimal.Decimal(expected)


def test_iterative_removal_stops_and_counts_rounds(spark):
    prices = [100] * 30 + [1000, 5000]
    once = outliers.kept_nightly_rates(_minima(spark, prices))
    repeated = outliers.iterative_outlier_removal(_minima(spark, prices))
    assert once.count() == 31
    assert repeated.count() == 30
    assert {r.dropped_rounds for r in repeated.collect()} == {2}
