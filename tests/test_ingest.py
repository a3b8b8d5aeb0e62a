"""Catalog selection, raw-zone landing and header-aware CSV parsing on made-up inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

from rentwise.plans import ingest
from rentwise.sources import landed_csv, raw_zone
from rentwise.sources.catalog import catalog_resources

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)

RESOURCES = [
    {"name": "a.csv", "url": "https://data.example.com/a.csv"},
    {"name": "b", "url": "https://data.example.com/b.csv?v=2"},
    {"name": "c.csv.zip", "url": "https://data.example.com/c.csv.zip"},
    {"name": "d.csv", "url": "https://data.example.com/d.CSV"},
    {"name": "e.json", "url": "https://data.example.com/e.json"},
    {"name": 7, "url": "https://data.example.com/f.csv"},
    {"name": "g.csv", "url": None},
]


def _catalog(spark):
    good = json.dumps({"success": True, "result": {"resources": RESOURCES}}, indent=2)
    later = json.dumps({"success": True, "result": {"resources": RESOURCES[:1]}})
    rows = [
        (T0, "x", good),
        (T0 + dt.timedelta(days=1), "y", later),
        (T0, "x", json.dumps({"success": False})),
        (T0, "x", good[:40]),
        (T0, "x", json.dumps({"success": True, "result": {"resources": {"name": "z.csv"}}})),
    ]
    return spark.createDataFrame(rows, "fetched_at timestamp, dataset string, body string")


def test_catalog_selection(spark):
    got = {(r.name, r.object_key, r.matches_scan, r.fetched_at.astimezone(UTC)) for r in catalog_resources(_catalog(spark)).collect()}
    assert got == {
        ("a.csv", "apartment_ratings/a.csv", True, T0 + dt.timedelta(days=1)),
        ("b", "apartment_ratings/b", False, T0),
        ("c.csv.zip", "apartment_ratings/c.csv.zip", False, T0),
    }


# Made-up CSV payloads: BOM, CRLF, quoted commas, doubled quotes, a quoted line
# break, a reordered header, a short and a long record, and a file missing a column.
HEADER = "_id,RSN,YEAR_BUILT,PROPERTY_TYPE,WARDNAME,SITE_ADDRESS,CONFIRMED_STOREYS,CONFIRMED_UNITS,SCORE,LATITUDE,LONGITUDE"
FILE_A = (
    "﻿" + HEADER + ",COMMENTS\r\n"
    '1,10,1990,T,W,"1 MAIN ST, UNIT ""B""",5,40,70,43.7,-79.4,"line one\r\nline two"\r\n'
    "2,11,,T,W, 2 KING ,6,41,71,43.6,-79.3\r\n"
    "3,12,1991,T,W,3 BAY,7,42,72,43.5,-79.2,x,extra\r\n"
)
FILE_B = (
    "RSN,_id,YEAR_BUILT,PROPERTY_TYPE,WARDNAME,SITE_ADDRESS,CONFIRMED_STOREYS,CONFIRMED_UNITS,SCORE,LATITUDE,LONGITUDE\n"
    '20,4,2001,T,W,"",8,43,73,43.4,-79.1\n'
)
FILE_C = "_id,RSN\n5,30\n"


def _objects(spark):
    rows = [
        ("apartment_ratings/a.csv", FILE_A.encode()),
        ("apartment_ratings/b.csv", FILE_B.encode()),
        ("apartment_ratings/c.csv", FILE_C.encode()),
    ]
    return spark.createDataFrame(rows, "object_key string, content binary")


def test_rows_by_header(spark):
    rows = landed_csv.rows_by_header(landed_csv.csv_records(_objects(spark))).collect()
    got = sorted((r.object_key, r._id, r.RSN, r.YEAR_BUILT, r.SITE_ADDRESS, r.LONGITUDE) for r in rows)
    assert got == [
        ("apartment_ratings/a.csv", "1", "10", "1990", '1 MAIN ST, UNIT "B"', "-79.4"),
        ("apartment_ratings/a.csv", "2", "11", None, " 2 KING ", "-79.3"),
        ("apartment_ratings/a.csv", "3", "12", "1991", "3 BAY", "-79.2"),
        ("apartment_ratings/b.csv", "4", "20", "2001", None, "-79.1"),
    ]


def test_header_report(spark):
    rep = {r.object_key: r for r in landed_csv.header_report(landed_csv.csv_records(_objects(spark))).collect()}
    a, b, c = rep["apartment_ratings/a.csv"], rep["apartment_ratings/b.csv"], rep["apartment_ratings/c.csv"]
    assert (a.header_ok, a.reordered, a.records, a.short_records, a.long_records) == (True, False, 3, 1, 1)
    assert (b.header_ok, b.reordered, b.records) == (True, True, 1)
    assert c.header_ok is False and c.missing == sorted(
        ["YEAR_BUILT", "PROPERTY_TYPE", "WARDNAME", "SITE_ADDRESS", "CONFIRMED_STOREYS",
         "CONFIRMED_UNITS", "SCORE", "LATITUDE", "LONGITUDE"]
    )


def test_empty_files_and_lone_carriage_returns(spark):
    # Made-up files: one empty, one blank, one with a carriage return inside a value.
    rows = [("e.csv", b""), ("blank.csv", b"\n\n"), ("cr.csv", b'_id,RSN\r\n1,a\rb\r\n2,"c\rd"\r\n')]
    for some in (rows, rows[:1]):
        objects = spark.createDataFrame(some, "object_key string, content binary")
        records = landed_csv.csv_records(objects)
        report = {r.object_key: r for r in landed_csv.header_report(records).collect()}
        assert len(report) == len(some)
        assert (report["e.csv"].header_ok, len(report["e.csv"].missing), report["e.csv"].records) == (False, 11, 0)
    objects = spark.createDataFrame(rows, "object_key string, content binary")
    fields = landed_csv.csv_records(objects).where("object_key = 'cr.csv' and record_no > 0").orderBy("record_no")
    assert [r.fields for r in fields.collect()] == [["1", "a\rb"], ["2", "c\rd"]]


def test_landing_replaces_only_its_keys(spark, scratch):
    zone = os.path.join(scratch, "raw")
    downloads = spark.createDataFrame(
        [
            ("https://data.example.com/a.csv", T0, 200, "text/csv", b"old"),
            ("https://data.example.com/a.csv", T0 + dt.timedelta(hours=1), 200, "text/csv", b"new"),
            ("https://data.example.com/a.csv", T0 + dt.timedelta(hours=2), 500, "text/html", b"err"),
            ("https://data.example.com/b.csv?v=2", T0, 200, "text/csv", b"\xef\xbb\xbfbom"),
        ],
        "url string, fetched_at timestamp, http_status int, content_type string, body binary",
    )
    other = spark.createDataFrame(
        [("https://elsewhere.example.com/o", T0, 1, "x", b"o", "other/o")], raw_zone.RAW_SCHEMA
    )
    raw_zone.land(other.select("object_key", "url", "fetched_at", "length", "sha256", "content"), zone)
    first = ingest.run_ingest(_catalog(spark), downloads, zone).collect()
    again = ingest.run_ingest(_catalog(spark), downloads, zone).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    objects = {r.object_key: r for r in raw_zone.read_raw_zone(spark, zone).collect()}
    assert set(objects) == {"other/o", "apartment_ratings/a.csv", "apartment_ratings/b"}
    assert bytes(objects["apartment_ratings/a.csv"].content) == b"new"
    assert bytes(objects["apartment_ratings/b"].content) == b"\xef\xbb\xbfbom"
    assert objects["apartment_ratings/b"].length == 6


def test_repeated_downloads_land_once(spark, scratch):
    # Made-up downloads: one stored twice, and two of the same URL and time that differ.
    a, b = "https://data.example.com/a.csv", "https://data.example.com/b.csv?v=2"
    rows = [(a, T0, 200, "x", b"same"), (a, T0, 200, "x", b"same"), (b, T0, 200, "x", b"1"), (b, T0, 200, "x", b"2")]
    downloads = spark.createDataFrame(
        rows, "url string, fetched_at timestamp, http_status int, content_type string, body binary"
    )
    landed = {r.object_key: r for r in ingest.run_ingest(_catalog(spark), downloads, f"{scratch}/raw").collect()}
    smaller = min((b"1", b"2"), key=lambda body: hashlib.sha256(body).hexdigest())
    assert {k: bytes(r.content) for k, r in landed.items()} == {
        "apartment_ratings/a.csv": b"same", "apartment_ratings/b": smaller
    }
