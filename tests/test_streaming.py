"""Streaming jobs over topic files delivered in small batches, with late rows and a restart."""

from __future__ import annotations

import os

import datetime as dt

import pytest

import brute

import timeline
from rentwise.operators import listings as L
from rentwise.operators import tracking as T
from rentwise.schemas import TOPIC_SCHEMA
from rentwise.sources import state_store
from rentwise.streaming import jobs, offsets


@pytest.fixture
def feed(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    source = jobs.TopicSource(src, max_files_per_trigger=1)
    paths = jobs.ConsumerPaths(os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
    files = timeline.arrival_files()

    def deliver(first, last):
        for i in range(first, last):
            timeline.write_file(files[i], os.path.join(src, f"part-{i:03d}.parquet"))

    return source, paths, deliver, len(files)


def test_price_changes_stream_equals_batch_across_restart(spark, feed):
    source, paths, deliver, n = feed
    deliver(0, 3)
    jobs.run_price_changes(spark, source, paths)
    deliver(3, n)
    early = jobs.run_price_changes(spark, source, paths).count()
    assert 0 < early < len(timeline.CHANGES) + 1
    out = jobs.run_price_changes(spark, source, paths, complete=True)
    got = [(r.offset, r.price, r.previous_price, r.previous_month, r.update_key) for r in out.collect()]
    assert len(got) == len(set(got))
    assert set(got) == timeline.CHANGES


def test_first_seen_and_archive_have_no_duplicates(spark, feed):
    source, paths, deliver, n = feed
    deliver(0, 2)
    jobs.run_first_seen(spark, source, paths)
    jobs.run_archive(spark, source, paths)
    deliver(2, n)
    keys = [tuple(r) for r in jobs.run_first_seen(spark, source, paths).collect()]
    assert len(keys) == len(set(keys)) and set(keys) == timeline.FIRST_SEEN
    archive = jobs.run_archive(spark, source, paths).collect()
    offsets = [r.offset for r in archive]
    assert sorted(offsets) == sorted(e[0] for e in timeline.EVENTS)
    quarantine = spark.read.parquet(paths.out("quarantine")).collect()
    assert [(r.offset, r.reason) for r in quarantine] == [(10, "not_json")]


def test_consumer_updates_match_batch(spark, feed):
    source, paths, deliver, n = feed
    deliver(0, n)
    out = jobs.run_consumer(spark, source, paths, complete=True)
    rows = timeline.envelopes()
    env = spark.createDataFrame([tuple(r[f] for f in TOPIC_SCHEMA.fieldNames()) for r in rows], TOPIC_SCHEMA)
    expected = T.update_messages(T.price_changes(L.observations(env), keep_fields=True))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))


def test_state_upsert_stream(spark, feed, scratch):
    source, paths, deliver, n = feed
    initial = spark.createDataFrame(
        [("9-A", dt.date(2023, 10, 1), "A", "stale", dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)),
         ("8-Z", dt.date(2023, 9, 1), "Z", "kept", dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc))],
        "state_key string, month date, id string, fingerprint string, observed_at timestamp",
    )
    root = os.path.join(scratch, "state")
    deliver(0, 2)
    jobs.run_state_upsert(spark, source, initial, root, paths.checkpoint("state"))
    deliver(2, n)
    state = {(r.month, r.id): r.fingerprint for r in
             jobs.run_state_upsert(spark, source, initial, root, paths.checkpoint("state")).collect()}
    last = {}
    for off, ts, id_, price in timeline.EVENTS:
        last[(dt.date(ts.year, ts.month, 1), id_)] = brute.fingerprint(id_, price)
    assert state == {**last, (dt.date(2023, 9, 1), "Z"): "kept"}


def test_copied_topic_keeps_ranges_not_keys(spark, scratch):
    # Made-up deliveries: out of order, with gaps, sent again, over two partitions and past a block of offsets.
    source, paths = os.path.join(scratch, "topic"), jobs.ConsumerPaths(f"{scratch}/out", f"{scratch}/cp")
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    sent = [
        [(0, o) for o in range(65_500, 65_600)] + [(1, 5)],
        [(0, o) for o in range(65_590, 65_650)] + [(1, 3), (1, 3), (1, 7)],
        [(0, 65_500), (0, 10), (1, 4), (1, 5), (1, 6), (1, 2**40)],
        [(1, 8), (0, 10)],
    ]
    for keys in sent:
        rows = [(None, b"x", "rent", p, o, at, 0) for p, o in keys]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        copied = jobs.run_topic_copy(spark, jobs.TopicSource(source), paths)
    got = [(r.partition, r.offset) for r in copied.collect()]
    assert sorted(got) == sorted({k for keys in sent for k in keys})
    ranges = spark.read.schema(offsets.RANGES).parquet(f"{paths.out('envelope_ranges')}/3").collect()
    assert sorted((r.partition, r.first, r.last) for r in ranges) == [
        (0, 10, 10), (0, 65_500, 65_649), (1, 3, 8), (1, 2**40, 2**40)
    ]


def test_state_months_come_from_their_latest_version(spark, scratch):
    def state(*rows):
        rows = [(f"{m}-{i}", i, f, None, m and dt.date(2024, m, 1)) for m, i, f in rows]
        return spark.createDataFrame(rows, state_store.MONTH_STATE)

    def read(version, months=None):
        return sorted((r.id, r.fingerprint) for r in state_store.read_months(spark, root, version, months).collect())

    root = os.path.join(scratch, "months")
    assert state_store.latest_months(spark, root) is None
    state_store.write_months(state((1, "a", "old"), (2, "b", "kept"), (None, "n", "no month")), root, 0)
    state_store.write_months(state((1, "a", "new"), (3, "c", "added")), root, 1, 0)
    state_store.write_months(state(), root, 2, 1)
    assert state_store.latest_months(spark, root) == 2
    assert read(0) == [("a", "old"), ("b", "kept"), ("n", "no month")]
    assert read(2) == [("a", "new"), ("b", "kept"), ("c", "added"), ("n", "no month")]
    assert read(2, [dt.date(2024, 3, 1), dt.date(2024, 4, 1)]) == [("c", "added")]


def test_quarantine_holds_no_valid_message_against_others(spark, feed):
    source, _, deliver, n = feed
    deliver(0, n)
    found = jobs.quarantine_stream(source.read(spark)).writeStream.format("memory").queryName("set_aside")
    query = found.trigger(availableNow=True).start()
    query.awaitTermination()
    compared = sum(p.stateOperators[0].numRowsUpdated for p in query.recentProgress if p.stateOperators)
    assert 0 < compared == spark.table("set_aside").count()
