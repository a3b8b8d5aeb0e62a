"""The streaming tracker over made-up sightings and re-fetches, in small batches with restarts."""

from __future__ import annotations

import datetime as dt
import os

import brute
import pytest
import timeline
from rentwise.streaming import jobs, tracker

REFRESH = (
    "check_id bigint, checked_at timestamp, ad_id string, http_status int, ad struct<id string, title string, "
    "description string, url string, date timestamp, attributes struct<price double, location string, "
    "furnished boolean, petsallowed boolean>, location_id bigint, category_id bigint>"
)


def _ts(month: int, day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024 if month < 6 else 2023, month, day, hour, tzinfo=dt.timezone.utc)


def _check(number: int, at: dt.datetime, id_: str, price: float | None, status: int = 200) -> tuple:
    ad = (id_, "t", "d", "u", None, (price, "l", None, None), 1, 2) if status == 200 else None
    return number, at, id_, status, ad


#: Files of the refresh log in the order in which they arrive; the second holds a late row and a copy.
CHECKS = [
    [_check(1, _ts(10, 4), "A", 5.0), _check(2, _ts(10, 7), "A", 1000.0), _check(3, _ts(10, 9), "A", 1300.0)],
    [_check(4, _ts(10, 8), "A", 1200.0), _check(3, _ts(10, 9), "A", 1300.0), _check(5, _ts(10, 10), "A", None, 404)],
    [_check(6, _ts(11, 2, 13), "A", 1000.0), _check(7, _ts(11, 3), "B", 10.0), _check(8, _ts(12, 20), "A", 1300.0)],
    [_check(9, _ts(1, 9), "A", 1000.0), _check(10, _ts(1, 11), "B", None), _check(11, _ts(2, 3), "A", 1250.0)],
]


def _expected() -> set[tuple]:
    first: dict = {}
    for _, at, id_, price in timeline.EVENTS:
        first.setdefault((at.year * 12 + at.month, id_), (at, price))
    rows = sorted({r[0]: r for f in CHECKS for r in f}.values(), key=lambda r: (r[1], r[0]))
    found = set()
    for (month, id_), (seen, price) in first.items():
        for number, at, ad_id, status, ad in rows:
            if ad_id == id_ and status == 200 and at > seen and 0 <= at.year * 12 + at.month - month <= 2:
                if brute.fingerprint(id_, ad[5][0]) != brute.fingerprint(id_, price):
                    found.add((f"{(month - 1) % 12}-{id_}", number))
                    price = ad[5][0]
    return found


@pytest.mark.parametrize("order", ["together", "checks first"])
def test_updates_do_not_depend_on_batches_and_restarts(spark, scratch, order):
    topic, log = os.path.join(scratch, "topic"), os.path.join(scratch, "log")
    os.makedirs(topic)
    os.makedirs(log)
    files = timeline.arrival_files()

    def deliver(messages: range, checks: range) -> None:
        for i in messages:
            timeline.write_file(files[i], os.path.join(topic, f"part-{i:03d}.parquet"))
        for i in checks:
            spark.createDataFrame(CHECKS[i], REFRESH).coalesce(1).write.mode("append").parquet(log)

    def run(complete: bool = False) -> set[tuple]:
        messages = jobs.TopicSource(topic, max_files_per_trigger=1).read(spark)
        checks = spark.readStream.schema(REFRESH).option("maxFilesPerTrigger", 1).parquet(log)
        paths = [os.path.join(scratch, name) for name in ("state", "updates", "checkpoint")]
        found = [(r.key, r.check_id) for r in jobs.run_tracker(spark, messages, checks, *paths, complete=complete).collect()]
        assert len(found) == len(set(found))
        return set(found)

    if order == "together":
        deliver(range(3), range(2))
        run()
        deliver(range(3, len(files)), range(2, len(CHECKS)))
    else:
        deliver(range(0), range(len(CHECKS)))
        assert not run()
        deliver(range(len(files)), range(0))
    early = run()
    assert early < _expected()
    assert run(complete=True) == _expected()
    # Nothing new came, so nothing is released again.
    assert run(complete=True) == _expected()


def test_a_repeated_micro_batch_changes_nothing(spark, scratch):
    days = tracker.price_change_days(os.path.join(scratch, "days"), os.path.join(scratch, "changes"))
    for number, file in enumerate(timeline.arrival_files()):
        path = os.path.join(scratch, f"in-{number}.parquet")
        timeline.write_file(file, path)
        for _ in range(2):
            days.apply(tracker.sightings(spark.read.parquet(path)), number)
    found = [(r.offset, r.price, r.previous_price, r.previous_month, r.update_key) for r in days.release(spark).collect()]
    assert len(found) == len(timeline.CHANGES) and set(found) == timeline.CHANGES
