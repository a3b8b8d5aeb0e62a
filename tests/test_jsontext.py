"""Canonical listing JSON and fingerprints against a plain-Python writer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import brute
from rentwise.functions.jsontext import canonical_json, fingerprint, js_number, listing_json

UTC = dt.timezone.utc


def test_numbers_as_javascript_writes_them(spark):
    values = [1500.0, 1450.5, 12000000.0, 0.1, -0.0, 1e-6, 1234567.891, 99999999999.25, None, float("nan"),
              1e21, -1.5e300, 1e-7, 2.5e-10]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(canonical_json([("p", js_number(F.col("p")))], numbers=["p"])).collect()]
    assert got == [
        '{"p":1500}', '{"p":1450.5}', '{"p":12000000}', '{"p":0.1}', '{"p":0}', '{"p":0.000001}',
        '{"p":1234567.891}', '{"p":99999999999.25}', "{}", "{}",
        '{"p":1e+21}', '{"p":-1.5e+300}', '{"p":1e-7}', '{"p":2.5e-10}',
    ]


def test_string_escapes_match_json_stringify(spark):
    # Made-up text exercising every escape class.
    text = 'a"b\\c/d\b\f\n\r\t\x00\x0b\x1f\x7f é 😀 \\u001F'
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(canonical_json([("s", F.col("s"))])).collect()[0][0]
    assert got == brute.canonical({"s": text})
    assert "\\u000b" in got and "\\u001f" in got


def test_listing_json_key_order_and_nulls(spark):
    when = dt.datetime(2023, 10, 5, 14, 3, 11, tzinfo=UTC)
    row = ("1001", "Room", 1500.0, None, "desc", "https://ads.example.com/1", when, True, None)
    schema = (
        "id string, title string, price double, location string, description string, url string, "
        "date timestamp, furnished boolean, petsallowed boolean"
    )
    df = spark.createDataFrame([row], schema)
    got = df.select(listing_json(*[F.col(c) for c in df.columns])).collect()[0][0]
    assert got == (
        '{"date":"2023-10-05T14:03:11.000Z","description":"desc","furnished":true,"id":"1001",'
        '"price":1500,"title":"Room","url":"https://ads.example.com/1"}'
    )


def test_known_fingerprints(spark):
    df = spark.createDataFrame([("1001", 1500.0), ("1001", 1450.5), ("1002", None)], "id string, p double")
    got = [r[0][:16] for r in df.select(fingerprint(F.col("id"), F.col("p"))).collect()]
    assert got == ["26832c8589e063ca", "b87a3346c10490b6", "4b7d32113368fa08"]
