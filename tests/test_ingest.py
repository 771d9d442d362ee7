"""Decoding responses, KML and CSV on documents written here, including broken ones."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import tempfile

from pyspark.sql import functions as F

from redeemscope.operators import ingest
from redeemscope.plans.stores import LatestSearchTable, PropertyTable
from redeemscope.schemas import RATE_COLUMNS, RATE_SCHEMA
from redeemscope.sources import read_csv, scan_offer_responses, scan_placemarks, write_csv
from redeemscope.streaming import LANDED_RESPONSE_SCHEMA

T0 = dt.datetime(2021, 4, 1, 10, 0)


def _hotel(name, offers, phone="206-555-0101", country="US", contact=True):
    hotel = {"name": name, "chainCode": "WI", "longitude": -122.3, "latitude": "47.6",
             "address": {"lines": ["12 Main St"], "zip": "02110", "city": "SEATTLE", "country": country}}
    if contact:
        hotel["contact"] = {"phone": phone}
    return {"hotel": hotel, "offers": offers}


def _offer(text="Flexible Rate, King", total="175.00", room=True, day="2021-05-01"):
    o = {"checkInDate": day, "room": {"description": {"text": text}},
         "price": {"currency": "USD", "base": 150, "total": total}}
    if room:
        o["room"]["typeEstimated"] = {"category": "SUITE", "beds": 2, "bedType": "KING"}
    return o


def _responses(spark, bodies):
    rows = [(i + 1, "SEA", dt.date(2021, 5, 1), T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=5),
             200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDED_RESPONSE_SCHEMA)


def test_flatten_counts_offers_per_hotel(spark):
    body = json.dumps({"data": [_hotel("A", [_offer(), _offer(total=180)]), _hotel("B", [])]})
    df = _responses(spark, [body, '{"data":[]}'])
    flat = ingest.flatten_offers(df)
    assert flat.count() == 2
    assert sorted(r.total for r in flat.collect()) == [decimal.Decimal("175.00"), decimal.Decimal("180.00")]
    scanned = {r.response_id: (r.status, r.hotel_count, r.offer_count) for r in scan_offer_responses(df).collect()}
    assert scanned == {1: ("data", 2, 2), 2: ("data", 0, 0)}


def test_missing_room_type_and_contact_give_nulls(spark):
    body = json.dumps({"data": [_hotel("A", [_offer(room=False)], contact=False)]})
    r = ingest.flatten_offers(_responses(spark, [body])).first()
    assert (r.room, r.beds, r.bed_type, r.phone_number) == (None, None, None, None)
    assert r.lat == 47.6 and r.street_num == "12" and r.zip_code == "02110"


def test_errors_html_truncated_and_null_bodies_are_rejected(spark):
    good = json.dumps({"data": [_hotel("A", [_offer()])]})
    # Made-up failure bodies of the kinds a search service returns.
    bodies = ['{"errors":[{"status":429,"code":141,"title":"Too Many Requests"}]}',
              "<html><body>502 Bad Gateway</body></html>", good[: len(good) // 2], None, "", good]
    df = _responses(spark, bodies)
    rejected = {r.response_id: (r.reason, r.error_status, r.error_title) for r in ingest.rejected_responses(df).collect()}
    assert rejected == {
        1: ("errors", "429", "Too Many Requests"),
        2: ("corrupt", None, None),
        3: ("corrupt", None, None),
        4: ("null", None, None),
        5: ("corrupt", None, None),
    }
    assert ingest.flatten_offers(df).count() == 1


def test_build_rates_dedupes_and_filters(spark):
    body = json.dumps({"data": [
        _hotel("A", [_offer(), _offer(), _offer(text="flexible rate, x"), _offer(text="Flexible Rate\r\nKing")]),
        _hotel("B", [_offer()], country="MX"),
    ]})
    df = _responses(spark, [body, body])
    assert ingest.flatten_offers(df).count() == 10
    rates = ingest.build_rates(df).collect()
    assert len(rates) == 1 and rates[0].rate_type == "Flexible Rate"


KML = """<?xml version="1.0" encoding="UTF-8"?>
<kml xmlns="http://www.opengis.net/kml/2.2"><Document><Folder><name>Region</name>
<Placemark><name>Alpha &amp; Co</name><ExtendedData>
<Data name="Brand"><value>Brand WI</value></Data><Data name="Code"><value>H1</value></Data>
<Data name="Lon"><value/></Data><Data name="Lat"><value>47.6</value></Data>
<Data name="Category"><value> 5</value></Data><Data name="Marker"/>
<Data name="Desc"><value><![CDATA[<p>Rooms & suites</p>]]></value></Data>
</ExtendedData></Placemark>
<Folder><Placemark><name>Bravo</name><ExtendedData><Data name="Brand"><value>Brand SI</value></Data></ExtendedData></Placemark></Folder>
</Folder></Document></kml>"""


def test_placemarks_keep_slots_and_decode_text(spark):
    docs = spark.createDataFrame([(1, "a.kml", dt.datetime(2021, 4, 20), KML)],
                                 "doc_id long, file_name string, exported_at timestamp_ntz, kml string")
    pms = {r.name: r.data_values for r in scan_placemarks(docs).collect()}
    assert pms["Alpha & Co"] == ["Brand WI", "H1", None, "47.6", " 5", None, "<p>Rooms & suites</p>"]
    assert pms["Bravo"] == ["Brand SI"]
    fields = {r.name: r for r in ingest.project_property_fields(scan_placemarks(docs)).collect()}
    a = fields["Alpha & Co"]
    assert (a.brand, a.hotel_id, a.lon, a.lat, a.category, a.website_url) == ("Brand WI", "H1", None, 47.6, 5, "<p>Rooms & suites</p>")
    assert fields["Bravo"].hotel_id is None


def test_csv_round_trip_keeps_values(spark):
    rec = dict.fromkeys(RATE_COLUMNS)
    rec.update(search_code="SEA", name='He said "hi", then\nleft\r\n', street="  padded  ", zip_code="02110",
               city="MONTRÉAL", state="NA", lon=-122.33333333333333, check_in_date=dt.date(2021, 5, 1),
               beds=2, total=decimal.Decimal("175.05"))
    other = dict.fromkeys(RATE_COLUMNS)
    other.update(search_code="SEA")
    rows = [tuple(r[c] for c in RATE_COLUMNS) for r in (rec, rec, other)]
    df = spark.createDataFrame(rows, RATE_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "rates")
    write_csv(df, path)
    back = read_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_files_stay_small(spark, monkeypatch):
    monkeypatch.setattr("redeemscope.sources.csv.ROWS_PER_FILE", 2)
    rows = [tuple(f"S{i}" if c == "search_code" else None for c in RATE_COLUMNS) for i in range(5)]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "rates")
    write_csv(spark.createDataFrame(rows, RATE_SCHEMA).coalesce(1), path)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 3
    assert sorted(row["search_code"] for row in read_csv(spark, path).collect()) == ["S0", "S1", "S2", "S3", "S4"]


def _properties_export(spark, ts, rows):
    docs = [(i, f"export-{ts:%Y%m%d}-{i}.kml", ts, r) for i, r in enumerate(rows)]
    return spark.createDataFrame(docs, "doc_id long, file_name string, exported_at timestamp_ntz, kml string")


def _kml(*placemarks):
    body = "".join(
        f"<Placemark><name>{n}</name><ExtendedData>"
        + "".join(f"<Data name='d{i}'><value>{v}</value></Data>" for i, v in enumerate(vals))
        + "</ExtendedData></Placemark>"
        for n, vals in placemarks
    )
    return f'<kml xmlns="http://www.opengis.net/kml/2.2"><Document>{body}</Document></kml>'


def _values(code, category, phone):
    vals = [""] * 21
    vals[0], vals[1], vals[4], vals[14], vals[15] = "Brand WI", code, category, "USA", phone
    return vals


def test_property_merge_is_idempotent_and_order_free(spark):
    chart = spark.createDataFrame([(5, 1, 2, 3), (6, 4, 5, 6)], "category int, off_peak_points int, standard_points int, peak_points int")
    brands = spark.createDataFrame([("Brand WI", "WI")], "brand string, chain_code string")
    first = _properties_export(spark, dt.datetime(2021, 4, 20), [_kml(("A", _values("H1", "5", "1")), ("B", _values("H2", "5", "2")))])
    later = _properties_export(spark, dt.datetime(2021, 9, 15), [_kml(("A", _values("H1", "6", "1")))])

    def build(docs):
        return ingest.build_properties(docs, chart, brands)

    results = []
    for order in ([first, later], [later, first], [first, later, later, first]):
        table = PropertyTable(spark, os.path.join(tempfile.mkdtemp(prefix="props-"), "t"))
        for docs in order:
            out = table.merge(build(docs))
        results.append(sorted((r.hotel_id, r.category) for r in out.collect()))
    assert results[0] == [("H1", 6), ("H2", 5)]
    assert results[0] == results[1] == results[2]


def test_latest_search_upsert_replaces_older_fetches(spark):
    old = json.dumps({"data": [_hotel("A", [_offer(total="200")])]})
    new_empty = '{"data":[]}'
    newer = json.dumps({"data": [_hotel("A", [_offer(total="150")])]})
    r1 = _responses(spark, [old])
    r2 = spark.createDataFrame([(7, "SEA", dt.date(2021, 5, 1), T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1), 200, new_empty)],
                               LANDED_RESPONSE_SCHEMA)
    r3 = spark.createDataFrame([(9, "SEA", dt.date(2021, 5, 1), T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2), 200, newer)],
                               LANDED_RESPONSE_SCHEMA)
    table = LatestSearchTable(spark, os.path.join(tempfile.mkdtemp(prefix="latest-"), "t"))
    assert [r.total for r in table.merge(r1).collect()] == [decimal.Decimal("200.00")]
    assert table.merge(r2).count() == 0
    assert table.merge(r1).count() == 0
    rows = table.merge(r3).collect()
    assert [(r.response_id, r.total) for r in rows] == [(9, decimal.Decimal("150.00"))]
    assert table.merge(r3.unionByName(r1)).count() == 1
