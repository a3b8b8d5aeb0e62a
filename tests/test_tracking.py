"""First sightings, state, expiry and price changes on a made-up timeline and on stored tables."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
import timeline
from rentwise.operators import listings as L
from rentwise.operators import tracking as T
from rentwise.plans import listings as P
from rentwise.schemas import TOPIC_SCHEMA

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def obs(spark):
    rows = timeline.envelopes()
    rows.append(dict(rows[2]))  # an exact redelivery
    df = spark.createDataFrame([tuple(r[f] for f in TOPIC_SCHEMA.fieldNames()) for r in rows], TOPIC_SCHEMA)
    return L.observations(df, dedupe=False)


@pytest.mark.parametrize("max_group_rows", [0, 10**9], ids=["bucketed", "whole-key"])
def test_price_changes(obs, max_group_rows):
    got = {
        (r.offset, r.price, r.previous_price, r.previous_month, r.update_key)
        for r in T.price_changes(obs, bucket_seconds=86_400 * 3, max_group_rows=max_group_rows).collect()
    }
    assert got == timeline.CHANGES


def test_bucketed_lag_matches_whole_key_lag(spark, sf001):
    obs = L.observations(spark.read.parquet(f"{sf001}/rent_messages.parquet"), dedupe=False)
    whole = T.price_changes(obs, max_group_rows=10**9).collect()
    for seconds in (600, 3600, 86_400 * 40):
        bucketed = T.price_changes(obs, bucket_seconds=seconds, max_group_rows=0).collect()
        assert sorted(map(tuple, bucketed)) == sorted(map(tuple, whole))


def test_first_sightings(obs):
    assert {(r.month, r.id) for r in T.first_sightings(obs).collect()} == timeline.FIRST_SEEN


def test_expire_keeps_three_months(spark):
    months = [dt.date(2023, m, 1) for m in (10, 11, 12)] + [dt.date(2024, m, 1) for m in (1, 2)]
    state = spark.createDataFrame([(f"{m.month - 1}-x", m, "x") for m in months], "state_key string, month date, id string")
    kept = {r.month for r in T.expire_state(state, dt.datetime(2024, 2, 10, tzinfo=UTC)).collect()}
    assert kept == {dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)}


def test_upsert_is_idempotent(spark, sf001):
    state = spark.read.parquet(f"{sf001}/listing_state.parquet")
    obs = L.observations(spark.read.parquet(f"{sf001}/rent_messages.parquet"), dedupe=False)
    unseen = T.unseen_sightings(obs, state, P.STATE_CUT)
    snap = T.refresh_snapshot(spark.read.parquet(f"{sf001}/ad_refreshes.parquet"))
    changed = T.changed_only(T.lookup_tracked(state, snap, "ad_id", ["check_id", "checked_at", "price"]))
    once = T.upsert_state(state, unseen, changed)
    twice = T.upsert_state(once, unseen, changed)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == state.count() + unseen.count()


def test_recheck_rounds_match_daily_loop(spark, sf001):
    state = pq.read_table(f"{sf001}/listing_state.parquet").to_pylist()
    refreshes = pq.read_table(f"{sf001}/ad_refreshes.parquet").to_pylist()
    by_day: dict = {}
    for r in refreshes:
        if r["http_status"] != 200 or r["ad"] is None:
            continue
        day = r["checked_at"].astimezone(UTC).date()
        k = (r["ad_id"], day)
        if k not in by_day or (r["checked_at"], r["check_id"]) > (by_day[k]["checked_at"], by_day[k]["check_id"]):
            by_day[k] = r
    keys = {s["state_key"]: dict(s) for s in state}
    expected = set()
    day = dt.date(2024, 1, 15)
    while day <= dt.date(2024, 4, 30):
        first = dt.date(day.year, day.month, 1)
        for k in list(keys):
            if brute.months_between(keys[k]["month"], first) not in (0, 1, 2):
                del keys[k]
        for k, s in keys.items():
            r = by_day.get((s["id"], day))
            if r is None:
                continue
            price = (r["ad"]["attributes"] or {}).get("price") if r["ad"]["attributes"] else None
            new = brute.fingerprint(s["id"], price)
            if new != s["fingerprint"]:
                expected.add((day, k, r["check_id"], s["fingerprint"], new, price))
                s["fingerprint"] = new
        day += dt.timedelta(days=1)
    got = {tuple(r) for r in P.price_recheck_rounds(spark, sf001).collect()}
    assert got == expected


def test_changed_listings_compare_text_exactly(spark, sf001):
    rows = P.changed_listings(spark, sf001).collect()
    assert all(r.stored_fingerprint != r.new_fingerprint for r in rows)
    looked = P.lookup_tracked(spark, sf001)
    assert looked.where(F.col("stored_fingerprint") != F.col("new_fingerprint")).count() == len(rows)
