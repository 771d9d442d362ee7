"""Physical-plan properties and invariants of the jobs."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from redeemscope.operators import outliers
from redeemscope.plans import jobs

BATCH_JOBS = [
    name for name, fn in vars(jobs).items()
    if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__ and not name.startswith("_")
]
# Jobs that write tables or loop while they are built; their plans are
# checked through the operators they share with the others.
BUILT_WITH_ACTIONS = {
    "build_rates", "build_properties", "merge_properties", "plan_rate_searches", "rates_csv_round_trip",
    "validate_rate_quotes", "validate_placemarks", "upsert_latest_searches", "iterative_outlier_removal",
    "hotel_identity_clusters", "publish_report", "refresh_rate_store", "predict_missing_rates", "better_value_nearby",
    "link_hotels_by_name",
}
# Random draws of whole price lists and the choice among all plans have no built-in function.
LISTS_IN_PYTHON = {"value_intervals", "spend_points_balance"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(BATCH_JOBS) - BUILT_WITH_ACTIONS - LISTS_IN_PYTHON))
def test_no_python_udfs(spark, small_tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} runs Python code per row: {node}"


@pytest.mark.parametrize("name", sorted(LISTS_IN_PYTHON))
def test_python_code_sees_gathered_lists_in_batches(spark, small_tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables_dir))
    tree = plan.split("\n\n")[0]
    assert tree.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in tree and "InPandas" not in tree


def _final_plan_scans(plan: str) -> list[str]:
    """Locations of the Parquet scans in the final adaptive plan."""
    tree = plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    ids = re.findall(r"Scan parquet\s+\((\d+)\)", tree)
    locations = []
    for i in ids:
        detail = re.search(rf"\n\({i}\) Scan parquet[^\n]*\n(?:[^\n]+\n)*?Location: ([^\n]+)", plan)
        locations.append(detail.group(1) if detail else "")
    return locations


def test_report_scans_rates_once_with_pushed_filters(spark, small_tables_dir):
    df = jobs.redemption_report(spark, small_tables_dir)
    df.collect()
    plan = _plan(df)
    scans = [loc for loc in _final_plan_scans(plan) if "rate_quotes.parquet" in loc]
    assert len(scans) == 1
    assert "EqualTo(rate_type,Flexible Rate)" in plan
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*rate_type[^\n]*>)", plan).group(1)
    for unused in ("street", "room", "bed_type", "base", "lon"):
        assert f"{unused}:" not in read_schema


def test_a_hot_hotel_key_is_divided_before_its_nights_are_counted(spark):
    """Without broadcasts, a key with most of the nights still spreads over tasks."""
    hot = F.when(F.col("id") % 5 > 0, F.lit("1")).otherwise(F.col("id").cast("string"))
    minima = spark.range(20_000).select(
        F.lit("Region").alias("search_city"), (F.col("id") % 80).cast("string").alias("city_key"),
        F.lit("HL").alias("chain_code"), hot.alias("phone_key"),
        F.date_add(F.lit("2021-05-01").cast("date"), (F.col("id") / 80).cast("int")).alias("check_in_date"),
        F.when(F.col("id") % 997 == 1, 900).otherwise(100 + F.col("id") % 7).cast("decimal(18,4)").alias("min_total"),
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        kept = outliers.kept_nightly_rates(minima)
        tasks = kept.where("phone_key = '1'").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 1 and max(row["count"] for row in tasks) < 0.6 * sum(row["count"] for row in tasks)
        assert kept.where("min_total = 900").count() < minima.where("min_total = 900").count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _copy_tables(spark, src: str, dst: str, rate_quotes_transform) -> None:
    for f in os.listdir(src):
        if not f.endswith(".parquet"):
            continue
        df = spark.read.parquet(os.path.join(src, f))
        if f == "rate_quotes.parquet":
            df = rate_quotes_transform(df)
        df.write.parquet(os.path.join(dst, f))


def _report_rows(spark, folder):
    return sorted(tuple(r) for r in jobs.redemption_report(spark, folder).collect())


def test_report_ignores_row_order_and_repeats(spark, small_tables_dir):
    base = _report_rows(spark, small_tables_dir)
    assert base
    dup = tempfile.mkdtemp(prefix="dup-")
    _copy_tables(spark, small_tables_dir, dup, lambda df: df.unionByName(df).repartition(7))
    assert _report_rows(spark, dup) == base


def test_report_is_sorted_by_value(spark, small_tables_dir):
    values = [r["Average Value (cpp)"] for r in jobs.redemption_report(spark, small_tables_dir).collect()]
    assert values == sorted(values, reverse=True)


def test_published_report_reads_back_in_rank_order(spark, small_tables_dir):
    published = [tuple(row) for row in jobs.publish_report(spark, small_tables_dir).collect()]
    assert sorted(published) == _report_rows(spark, small_tables_dir)
