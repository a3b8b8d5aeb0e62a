"""Listing queries without reference SQL, against plain-Python versions over stored tables."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from rentwise.plans import listings as P

UTC = dt.timezone.utc
CUT = dt.datetime(2024, 1, 15, tzinfo=UTC)
def ORDER(o):
    return (o["observed_at"], o["partition"], o["offset"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def obs(tables):
    return brute.full_observations(tables)


def _month(ts):
    return brute.month_of(ts)


def test_month_keys(spark, tables, obs):
    got = {(r.partition, r.offset): (r.month, r.month0, r.state_key) for r in P.month_keys(spark, tables).collect()}
    want = {
        (o["partition"], o["offset"]): (_month(o["observed_at"]), _month(o["observed_at"]).month - 1,
                                        f"{_month(o['observed_at']).month - 1}-{o['id']}")
        for o in obs
    }
    assert got == want


def test_canonical_json(spark, tables, obs):
    got = {(r.partition, r.offset): r.json for r in P.canonical_listing_json(spark, tables).collect()}
    fields = ("id", "title", "price", "location", "description", "url", "date", "furnished", "petsallowed")
    want = {(o["partition"], o["offset"]): brute.canonical({k: o[k] for k in fields}) for o in obs}
    assert got == want


def test_state_snapshot_and_changes_from_log(spark, tables, obs):
    before = [o for o in obs if o["observed_at"] < CUT]
    after = [o for o in obs if o["observed_at"] >= CUT]
    state = brute.last_by(before, lambda o: (_month(o["observed_at"]), o["id"]), ORDER)
    snap = brute.last_by(after, lambda o: o["id"], ORDER)
    got_state = {(r.month, r.id): (r.state_key, r.fingerprint, r.offset) for r in P.build_listing_state(spark, tables).collect()}
    assert got_state == {
        k: (f"{k[0].month - 1}-{k[1]}", brute.fingerprint(o["id"], o["price"]), o["offset"]) for k, o in state.items()
    }
    got_snap = {r.id: (r.offset, r.fingerprint) for r in P.listing_snapshot(spark, tables).collect()}
    assert got_snap == {i: (o["offset"], brute.fingerprint(i, o["price"])) for i, o in snap.items()}
    want_changed = {
        f"{k[0].month - 1}-{k[1]}"
        for k, o in state.items()
        if k[1] in snap and brute.fingerprint(k[1], o["price"]) != brute.fingerprint(k[1], snap[k[1]]["price"])
    }
    assert {r.state_key for r in P.changed_listings_from_log(spark, tables).collect()} == want_changed
    want_lookup = {f"{k[0].month - 1}-{k[1]}" for k in state if k[1] in snap}
    assert {r.state_key for r in P.lookup_tracked_from_log(spark, tables).collect()} == want_lookup


def test_unseen(spark, tables, obs):
    stored = {(r["month"], r["id"]) for r in pq.read_table(f"{tables}/listing_state.parquet").to_pylist()}
    after = [o for o in obs if o["observed_at"] >= CUT]
    first = brute.last_by(after, lambda o: (_month(o["observed_at"]), o["id"]), lambda o: tuple(-x.timestamp() if isinstance(x, dt.datetime) else -x for x in ORDER(o)))
    want = {k: o["offset"] for k, o in first.items() if k not in stored}
    assert {(r.month, r.id): r.offset for r in P.unseen_listings(spark, tables).collect()} == want


def test_refresh_snapshot_and_changes(spark, tables):
    rows = [r for r in pq.read_table(f"{tables}/ad_refreshes.parquet").to_pylist() if r["http_status"] == 200 and r["ad"]]
    snap = brute.last_by(rows, lambda r: r["ad_id"], lambda r: (r["checked_at"], r["check_id"]))
    def price(r):
        return (r["ad"]["attributes"] or {}).get("price")

    got = {r.ad_id: (r.check_id, r.fingerprint) for r in P.refresh_snapshot(spark, tables).collect()}
    assert got == {k: (r["check_id"], brute.fingerprint(k, price(r))) for k, r in snap.items()}
    state = pq.read_table(f"{tables}/listing_state.parquet").to_pylist()
    want = {
        s["state_key"] for s in state
        if s["id"] in snap and s["fingerprint"] != brute.fingerprint(s["id"], price(snap[s["id"]]))
    }
    assert {r.state_key for r in P.changed_listings(spark, tables).collect()} == want


def _flat(tables):
    out = []
    for p in pq.read_table(f"{tables}/search_pages.parquet").to_pylist():
        for i, ad in enumerate(p["ads"] or []):
            a = ad["attributes"] or {}
            out.append({
                "poll_id": p["poll_id"], "position": i, "polled_at": p["polled_at"], "id": ad["id"],
                "title": ad["title"], "description": ad["description"], "url": ad["url"], "date": ad["date"],
                "price": a.get("price"), "location": a.get("location"), "furnished": a.get("furnished"),
                "petsallowed": a.get("petsallowed"),
            })
    return out


def test_publish_and_guarded(spark, tables):
    flat = _flat(tables)
    fields = ("id", "title", "price", "location", "description", "url", "date", "furnished", "petsallowed")
    want = {(f["poll_id"], f["position"]): (str(_month(f["polled_at"]).month - 1), brute.canonical({k: f[k] for k in fields})) for f in flat}
    got = {(r.poll_id, r.position): (r.key, r.value) for r in P.publish_listings(spark, tables).collect()}
    assert got == want
    first = brute.last_by(flat, lambda f: (_month(f["polled_at"]), f["id"]),
                          lambda f: (-f["polled_at"].timestamp(), -f["poll_id"], -f["position"]))
    got_g = {(r.month, r.id): (r.poll_id, r.position, r.value) for r in P.guarded_publish_listings(spark, tables).collect()}
    assert got_g == {k: (f["poll_id"], f["position"], want[(f["poll_id"], f["position"])][1]) for k, f in first.items()}


def test_price_history(spark, tables, obs):
    changes = brute.price_changes(obs)
    by_key: dict = {}
    for o in obs:
        by_key.setdefault((o["id"], _month(o["observed_at"])), []).append(o)
    changed_at = {(p, off) for p, off, *_ in changes}
    want = {}
    for k, rows in by_key.items():
        rows.sort(key=ORDER)
        prices = [r["price"] for r in rows if r["price"] is not None]
        want[k] = (
            len(rows), rows[0]["price"], rows[-1]["price"], min(prices, default=None), max(prices, default=None),
            sum(1 for r in rows if (r["partition"], r["offset"]) in changed_at),
        )
    got = {
        (r.id, r.month): (r.observations, r.first_price, r.last_price, r.min_price, r.max_price, r.changes)
        for r in P.listing_price_history(spark, tables).collect()
    }
    assert got == want
