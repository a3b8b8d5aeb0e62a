"""Market reports on made-up rows and against reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from rentwise.operators.listings import ancestors
from rentwise.plans import listing_streams, listings, market

UTC = dt.timezone.utc


def _at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def test_ancestors_of_deep_and_looping_trees(spark):
    # Made-up tree: a chain of 20 nodes, two nodes that name each other, one with an unknown parent.
    rows = [(i, i - 1 if i > 1 else None) for i in range(1, 21)] + [(30, 31), (31, 30), (40, 99)]
    found = ancestors(spark.createDataFrame(rows, "location_id long, parent_id long"), "location_id").collect()
    expected = {(i, j) for i in range(1, 21) for j in range(1, i + 1)}
    expected |= {(30, 30), (30, 31), (31, 31), (31, 30), (40, 40)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_rents_by_region_match_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("search_pages", "ad_locations"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    expected = con.execute(market.RENTS_BY_REGION_SQL).fetchall()
    got = market.monthly_rents_by_region(spark, sf001).collect()
    assert len(got) > 0
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_market_spells(spark):
    # Made-up sightings and checks.
    seen = [
        ("a", _at(1, 1)), ("a", _at(1, 1)), ("a", _at(1, 3, 23)), ("a", _at(1, 9)),  # gone on the 5th, back on the 9th
        ("b", _at(1, 31)), ("b", _at(4, 1)), ("b", _at(6, 30)),  # forgotten from January to April, not to June
        ("c", _at(2, 1)),  # found gone at the very time of its sighting
    ]
    gone = [("a", _at(1, 5)), ("a", _at(1, 6)), ("c", _at(1, 1)), ("c", _at(2, 1)), ("never", _at(1, 1))]
    schema = "id string, observed_at timestamp"
    spells = market.market_spells(spark.createDataFrame(seen, schema), spark.createDataFrame(gone, schema))
    micros = "unix_micros({0}) div 3600000000 as {0}"
    hours = spells.selectExpr("id", *(micros.format(c) for c in ("first_seen", "last_seen")), "days", micros.format("gone_at"))

    def hour(*at):
        return int(_at(*at).timestamp()) // 3600

    assert {tuple(r) for r in hours.collect()} == {
        ("a", hour(1, 1), hour(1, 3, 23), 2, hour(1, 5)),
        ("a", hour(1, 9), hour(1, 9), 0, None),
        ("b", hour(1, 31), hour(1, 31), 0, None),
        ("b", hour(4, 1), hour(6, 30), 90, None),
        ("c", hour(2, 1), hour(2, 1), 0, hour(2, 1)),
    }


def test_rated_listings(spark, scratch):
    # Made-up listings and ratings.
    obs = spark.createDataFrame(
        [
            ("a", _at(1, 1), 0, 1, 900.0, "somewhere else"),
            ("a", _at(1, 2), 0, 2, 950.0, " 12  Elm\u00a0ST , Toronto"),
            ("b", _at(1, 1), 0, 3, None, None),
            ("c", _at(1, 1), 0, 4, 1.0, " , Toronto"),
        ],
        "id string, observed_at timestamp, partition int, offset long, price double, location string",
    )
    ratings = spark.createDataFrame(
        [("7", "12 ELM ST", 80.0), ("7", "12 ELM ST", 80.0), ("8", "12 Elm  St ", 50.0), ("9", " ", 10.0)],
        "RSN string, SITE_ADDRESS string, SCORE double",
    )
    for _ in range(2):  # a later run replaces the output
        rows = market.run_rated_listings(obs, ratings, os.path.join(scratch, "rated")).collect()
    assert {(r.id, r.price, r.ratings, r.buildings, r.mean_score) for r in rows} == {
        ("a", 950.0, 3, 2, 70.0), ("b", None, 0, 0, None), ("c", 1.0, 0, 0, None),
    }


def test_quarantine_counts_equal_the_quarantined_messages(spark, sf001):
    counted = {(r.day, r.reason): r.messages for r in listing_streams.stream_quarantine_counts(spark, sf001).collect()}
    expected: dict = {}
    rows = listings.quarantine_listing_messages(spark, sf001).selectExpr("unix_micros(observed_at) as at", "reason")
    for at, reason in rows.collect():
        key = dt.datetime.fromtimestamp(at / 1e6, UTC).date(), reason
        expected[key] = expected.get(key, 0) + 1
    assert counted and counted == expected
