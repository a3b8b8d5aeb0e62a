"""A small made-up listing timeline, as topic envelopes.

Listing A repeats, changes price, reverts, reappears in a new month and after
its state expires; B starts without a price. Row 9 is stamped two days before
row 4 but delivered after it, row 3 is delivered twice, and one message is
not JSON.
"""

from __future__ import annotations

import datetime as dt
import json
import time

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc


def _ts(y, m, d, h=12):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


# (offset, observed_at, id, price) in event-time order.
EVENTS = [
    (1, _ts(2023, 10, 5), "A", 1000.0),
    (2, _ts(2023, 10, 6), "A", 1000.0),
    (3, _ts(2023, 10, 20), "A", 1100.0),
    (9, _ts(2023, 10, 23), "A", 1050.0),
    (4, _ts(2023, 10, 25), "A", 1000.0),
    (5, _ts(2023, 11, 1), "A", 1000.0),
    (6, _ts(2023, 11, 2), "B", None),
    (7, _ts(2024, 1, 10), "B", 900.0),
    (8, _ts(2024, 2, 1), "A", 1200.0),
]

# Expected price changes: (offset, price, previous_price, previous_month, update_key).
CHANGES = {
    (3, 1100.0, 1000.0, dt.date(2023, 10, 1), "9-A"),
    (9, 1050.0, 1100.0, dt.date(2023, 10, 1), "9-A"),
    (4, 1000.0, 1050.0, dt.date(2023, 10, 1), "9-A"),
    (7, 900.0, None, dt.date(2023, 11, 1), "10-B"),
}
FIRST_SEEN = {
    (dt.date(2023, 10, 1), "A"), (dt.date(2023, 11, 1), "A"), (dt.date(2023, 11, 1), "B"),
    (dt.date(2024, 1, 1), "B"), (dt.date(2024, 2, 1), "A"),
}


def envelope(offset, ts, id_, price, value=None):
    if value is None:
        body = {"id": id_, "title": f"Room {id_}", "url": f"https://ads.example.com/{id_}",
                "date": "2023-09-01T00:00:00.000Z", "description": 'Bright "sunny" room\n'}
        if price is not None:
            body["price"] = price
        value = json.dumps(body, sort_keys=True).encode()
    return {"key": b"0", "value": value, "topic": "rent", "partition": 0, "offset": offset,
            "timestamp": ts, "timestampType": 0}


def envelopes():
    rows = [envelope(*e) for e in EVENTS]
    rows.append(envelope(10, _ts(2023, 11, 3), None, None, value=b"<html>502</html>"))
    return rows


# Delivery order in files: row 9 arrives after row 4, row 3 is delivered twice.
_ARRIVAL = [[1, 2, 3], [4], [9, 3], [5, 6, 10], [7], [8]]


def arrival_files() -> list[list[dict]]:
    by_offset = {r["offset"]: r for r in envelopes()}
    return [[by_offset[o] for o in f] for f in _ARRIVAL]


_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def write_file(rows: list[dict], path: str) -> None:
    # A stream reads files by their time, so two of one moment could arrive in either order.
    time.sleep(0.02)
    pq.write_table(pa.Table.from_pylist(rows, schema=_SCHEMA), path)
