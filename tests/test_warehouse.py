"""The listings warehouse and the building register against plain Python over rows made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

from rentwise.plans.buildings import building_register
from rentwise.plans.warehouse import load_listings
from rentwise.schemas import TOPIC_SCHEMA

T0 = dt.datetime(2024, 1, 31, 20, tzinfo=dt.timezone.utc)


def utc(at):
    return at and at.astimezone(dt.timezone.utc)


def _expected(messages):
    by_id = {}
    for at, partition, offset, ad in sorted({(m[5], m[3], m[4], m[1]) for m in messages}):
        ad = json.loads(ad) if ad != b"broken" else {}
        if ad:
            by_id.setdefault(ad["id"], []).append((at, ad.get("title"), ad.get("price")))
    rows = set()
    for id_, seen in by_id.items():
        runs = [list(g) for _, g in itertools.groupby(seen, key=lambda s: s[1:])]
        for i, run in enumerate(runs):
            until = runs[i + 1][0][0] if i + 1 < len(runs) else None
            rows.add((id_, i + 1, *run[0][1:], run[0][0], run[-1][0], until, len(run)))
    return rows


def test_versions_do_not_depend_on_loads(spark, scratch):
    rng = random.Random(3)
    messages = []
    for offset in range(120):
        ad = {"id": rng.choice("aaab"), "title": rng.choice(["x", "X", "x ", None]), "price": rng.choice([1.5, 2.0])}
        ad = {k: v for k, v in ad.items() if v is not None}
        value = b"broken" if offset % 40 == 7 else json.dumps(ad).encode()
        at = T0 + dt.timedelta(minutes=20 * rng.randint(0, 40))  # ties, and both sides of a month's end
        messages.append((None, value, "rent", offset % 2, offset, at, 0))
    expected = _expected(messages)
    pieces = messages[:]
    rng.shuffle(pieces)
    loads = {"once": [messages], "pieces": [pieces[:50], pieces[50:52], pieces[40:], pieces[:50]]}
    for name, parts in loads.items():
        for part in parts:
            table = load_listings(spark.createDataFrame(part, TOPIC_SCHEMA), f"{scratch}/{name}")
        got = [
            (r.id, r.version, r.title, r.price, utc(r.valid_from), utc(r.last_seen), utc(r.valid_to), r.observations)
            for r in table.collect()
        ]
        assert len(got) == len(set(got)) and set(got) == expected


def test_building_register(spark):
    rows = [
        ("1", "1 MAIN", 80.0, "2020-01-05"),
        ("1", "1 MAIN", 70.0, " 2022-03-01\t"),
        ("1", "1 MAIN", 75.0, "2022-03-01"),
        ("1", "1 MAIN", 10.0, "2023-02-30"),
        ("1", "1 MAIN", 10.0, "2023-2-3"),
        ("1", "OLD", 60.0, "2018-01-01"),
        ("01", "2 KING", 90.0, "2021-01-01"),
        ("3", "3 BAY", 90.0, None),
    ]
    ratings = spark.createDataFrame(rows, "RSN string, SITE_ADDRESS string, SCORE double, EVALUATION_COMPLETED_ON string")
    day = dt.date
    for some in (ratings, ratings.union(ratings)):
        assert sorted(map(tuple, building_register(some).collect())) == [
            ("01", "2 KING", 1, day(2021, 1, 1), 90.0, None, None, None),
            ("1", "1 MAIN", 3, day(2022, 3, 1), 70.0, day(2020, 1, 5), 80.0, -10.0),
        ]
