"""Inputs at the edge of what the sources allow, and session time zones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from redeemscope import streaming
from redeemscope.functions import parse_category, parse_coordinate
from redeemscope.operators import components
from redeemscope.operators.components import connected_components
from redeemscope.plans import jobs
from redeemscope.sources import scan_placemarks
from redeemscope.sources.responses import decode_responses


@pytest.mark.parametrize(
    ("body", "status"),
    [
        (None, "null"), ("", "corrupt"), ("<html></html>", "corrupt"), ('{"data":[', "corrupt"), ("[1]", "corrupt"),
        ('{"data":[]}', "data"), ('{"data":[]} x', "corrupt"), ('{"data":[]},{"a":1}', "corrupt"), ('{"data":1}', "corrupt"),
        ('{"errors":null,"data":[]}', "errors"), ('{"errors":"boom"}', "errors"),
    ],
)
def test_response_status(spark, body, status):
    df = spark.createDataFrame([(1, body)], "response_id long, body string")
    assert decode_responses(df).first()["status"] == status


def test_an_odd_field_loses_only_its_own_value(spark):
    body = '{"data":[{"hotel":{"name":"A","contact":"none"},"offers":[]},{"hotel":{"name":"B","contact":{"phone":"1"}},"offers":[]}]}'
    row = decode_responses(spark.createDataFrame([(1, body)], "response_id long, body string")).first()
    assert row["status"] == "data"
    hotels = [item["hotel"] for item in row["parsed"]["data"]]
    assert [hotel["name"] for hotel in hotels] == ["A", "B"]
    assert hotels[0]["contact"] is None and hotels[1]["contact"]["phone"] == "1"


def test_numbers_in_placemark_values(spark):
    texts = ["5", "5.0", " 5", " 5 ", "5.99999999999", "-1.5", ".5", "x", "", None, "5d", "NaN", "1 2", "99999999999"]
    df = spark.createDataFrame([(text,) for text in texts], "t string")
    rows = df.select(parse_category("t").alias("c"), parse_coordinate("t").alias("x")).collect()
    assert [row["c"] for row in rows] == [5, 5, 5, 5, 5, -1, 0, None, None, None, None, None, None, None]
    assert [row["x"] for row in rows][:7] == [5.0, 5.0, 5.0, 5.0, 5.99999999999, -1.5, 0.5]
    assert [row["x"] for row in rows][7:13] == [None] * 6


KML = 'xmlns="http://www.opengis.net/kml/2.2"'


@pytest.mark.parametrize(
    ("kml", "found"),
    [
        (f"<kml {KML}><Placemark/><Placemark id='a/b' /><Placemark><name>A</name></Placemark></kml>", [(None, []), (None, []), ("A", [])]),
        (
            f"<k:kml {KML.replace('=', ':k=', 1)}><k:Placemark><k:name>B</k:name><k:ExtendedData><k:Data name='x'>"
            "<k:value>v</k:value></k:Data><k:Data/></k:ExtendedData></k:Placemark></k:kml>",
            [("B", ["v", None])],
        ),
        (
            f"<kml {KML}><!-- <Placemark/> --><Placemark><name>C</name><ExtendedData><Data><value>"
            "<![CDATA[</Placemark> &]]></value></Data></ExtendedData></Placemark></kml>",
            [("C", ["</Placemark> &"])],
        ),
        (f"<kml {KML} xmlns:o='urn:o'><o:Placemark><name>other</name></o:Placemark></kml>", []),
        (f"<kml {KML}><Placemark><name>D</name><text>{'<b>long</b> ' * 50_000}</text></Placemark></kml>", [("D", [])]),
        (None, []), ("", []),
    ],
    ids=["self-closing", "prefix", "comment and CDATA", "other namespace", "long", "null", "empty"],
)
def test_placemark_forms(spark, kml, found):
    df = spark.createDataFrame([(1, dt.datetime(2021, 4, 20), kml)], "doc_id long, exported_at timestamp_ntz, kml string")
    assert [(row["name"], row["data_values"]) for row in scan_placemarks(df).collect()] == found


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_merged_properties_do_not_depend_on_the_time_zone(spark, small_tables_dir, new_york):
    here = sorted(map(str, jobs.merge_properties(spark, small_tables_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert here and here == sorted(map(str, jobs.merge_properties(spark, small_tables_dir).collect()))


def test_hours_that_the_time_zone_skips_are_counted(spark, tmp_path, new_york):
    landed, times = str(tmp_path / "landed"), [dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 3, 30)]
    rows = [(i, "QHB", dt.date(2021, 5, 1), time, time, 200, "{}") for i, time in enumerate(times)]
    schema = (
        "response_id long, search_code string, check_in date, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
        "http_status int, body string"
    )
    spark.createDataFrame(rows, schema).write.parquet(landed)
    table = str(tmp_path / "table")
    source = streaming.read_landed_responses(spark, landed)
    streaming.start_error_counts_hourly(source, table, str(tmp_path / "state"), {"availableNow": True}).awaitTermination()
    found = {row["window_start"] for row in streaming.read_table(spark, table).collect()}
    assert found == {dt.datetime(2021, 3, 14, 2), dt.datetime(2021, 3, 14, 3)}
    assert os.path.isdir(table)


def _land(spark, folder, *responses):
    """Land made-up responses, each with one offer: id, landing and fetch time, price."""
    body = (
        '{"data":[{"hotel":{"name":"A","chainCode":"WI","address":{"city":"X","country":"US"},"contact":{"phone":"1"}},'
        '"offers":[{"checkInDate":"2021-05-01","room":{"description":{"text":"Flexible Rate"}},"price":{"currency":"USD","total":"%s"}}]}]}'
    )
    rows = [(i, "QHB", dt.date(2021, 5, 1), fetched, landed, 200, body % total) for i, landed, fetched, total in responses]
    spark.createDataFrame(rows, streaming.LANDED_RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files_at_once", [1, None])
def test_late_offers_are_dropped_however_they_are_split(spark, tmp_path, files_at_once):
    landed, table = str(tmp_path / "landed"), str(tmp_path / "table")
    regions = spark.createDataFrame([("QHB", "Region")], "search_code string, search_city string")
    usd = spark.createDataFrame([("USD", 1)], "currency string, usd_per_unit int").selectExpr(
        "currency", "cast(usd_per_unit as decimal(10,6)) as usd_per_unit"
    )

    def least(state):
        source = streaming.read_landed_responses(spark, landed, files_at_once)
        streaming.start_late_drop_nightly_minimum(
            source, regions, usd, table, str(tmp_path / state), trigger={"availableNow": True}
        ).awaitTermination()
        return [float(row["min_total"]) for row in streaming.read_table(spark, table).collect()]

    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    newest = dt.datetime(2021, 4, 10, 12)
    # Three landing dates in one run: what landed last is two days late.
    _land(spark, landed, (1, newest, newest, 200), (2, newest, newest - 9 * day, 190))
    _land(spark, landed, (3, newest + day, newest - 23 * hour, 180))
    _land(spark, landed, (4, newest + 2 * day, newest - 2 * day, 100))
    assert least("state") == [180]
    _land(spark, landed, (5, newest + 3 * day, newest - 24 * hour, 170), (4, newest + 2 * day, newest - 2 * day, 100))
    assert least("state") == [170]
    assert least("new state") == [170]


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(links)
    assert found.count() == 1001 and found.where("component <> 0").count() == 0


def test_a_node_with_most_of_the_links_is_spread_over_tasks(spark, tmp_path):
    """Without broadcasts, the join of a node that four of five links share is split."""
    hub = F.when(F.col("id") % 5 > 0, F.lit(-1)).otherwise(F.col("id"))
    links = spark.range(0, 60_000, 1, 8).select(hub.alias("u"), (F.col("id") + 1).alias("v"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        least = components.stored(components.least_neighbours(links), str(tmp_path / "least"))
        tied = components.tie(links, least)
        tasks = [row["count"] for row in tied.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) > 45_000 and max(tasks) < 0.5 * sum(tasks)
        # Nodes 0 and 1 only know each other; the hub's neighbours lead to all others.
        found = connected_components(links, "u", "v").groupBy("component").count().collect()
        assert {tuple(row) for row in found} == {(-1, 60_000), (0, 2)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
