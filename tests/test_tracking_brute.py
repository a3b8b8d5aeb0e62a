"""Listing decode, first sightings and price changes against plain-Python versions."""

from __future__ import annotations

import pytest

import brute
from rentwise.plans import listings


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def obs(tables):
    return brute.observations(tables)


def test_known_fingerprints():
    assert brute.fingerprint("1001", 1500.0).startswith("26832c8589e063ca")
    assert brute.fingerprint("1001", 1450.5).startswith("b87a3346c10490b6")
    assert brute.fingerprint("1002", None).startswith("4b7d32113368fa08")


def test_decode_matches(spark, tables, obs):
    got = listings.decode_listings(spark, tables).where("valid").select("partition", "offset", "id", "price").collect()
    assert sorted((r.partition, r.offset, r.id, r.price) for r in got) == sorted(
        (o["partition"], o["offset"], o["id"], o["price"]) for o in obs
    )


def test_fingerprints_match(spark, tables, obs):
    got = {(r.partition, r.offset): r.fingerprint for r in listings.fingerprint_listings(spark, tables).collect()}
    assert got == {(o["partition"], o["offset"]): brute.fingerprint(o["id"], o["price"]) for o in obs}


def test_first_seen_matches(spark, tables, obs):
    got = {
        (r.month, r.id, r.partition, r.offset, r.fingerprint)
        for r in listings.first_seen_listings(spark, tables).collect()
    }
    assert got == brute.first_seen(obs)


def test_price_changes_match(spark, tables, obs):
    got = {
        (r.partition, r.offset, r.price, r.previous_price, r.previous_month, r.update_key)
        for r in listings.price_changes(spark, tables).collect()
    }
    assert got == brute.price_changes(obs)


def test_quarantine_matches(spark, tables):
    import pyarrow.parquet as pq

    want = {}
    for r in pq.read_table(f"{tables}/rent_messages.parquet").to_pylist():
        reason, _ = brute.decode(r["value"])
        if reason:
            want[(r["topic"], r["partition"], r["offset"])] = reason
    got = {
        (r.topic, r.partition, r.offset): r.reason
        for r in listings.quarantine_listing_messages(spark, tables).collect()
    }
    assert got == want
