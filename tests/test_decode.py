"""Decoding and quarantining topic messages, on made-up message bodies."""

from __future__ import annotations

import datetime as dt

from rentwise.operators import listings as L
from rentwise.schemas import TOPIC_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

# Made-up message values covering each validity rule and field conversion.
CASES = [
    (None, "null_value", None),
    (b"", "empty", None),
    (b"<html><body>502 Bad Gateway</body></html>", "not_json", None),
    (b'{"id":"1","price":15', "not_json", None),
    (b'\xff\xfe{"id":"1"}', "not_json", None),
    (b"null", "no_id", None),
    (b'["1"]', "no_id", None),
    (b'{"id":1}', "no_id", None),
    (b'{"id":""}', "no_id", None),
    (b'{"title":"x"}', "no_id", None),
    (b'{"id":"a","price":1500}', None, ("a", 1500.0, None, None, None, None)),
    (b'{"id":"b","price":"1500","furnished":1,"petsallowed":0}', None, ("b", 1500.0, True, False, None, None)),
    (b'{"id":"c","price":"Please Contact","furnished":2,"petsallowed":"1"}', None, ("c", None, None, None, None, None)),
    (b'{"id":"d","price":true,"location":{"lat":43.6,"city":"Toronto"}}', None,
     ("d", None, None, None, '{"city":"Toronto","lat":43.6}', None)),
    (b'{"id":"e","date":"2023-10-05T14:03:11.000Z","adType":"OFFER","price":null}', None,
     ("e", None, None, None, None, dt.datetime(2023, 10, 5, 14, 3, 11, tzinfo=UTC))),
    (b'{"id":"f","date":1696514591,"location":"  Toronto  "}', None, ("f", None, None, None, "  Toronto  ", None)),
    (b'{"id":"x","id":"h","price":1,"location":{"a":1,"b":{"c":1,"c":2},"a":3},"price":2}', None,
     ("h", 2.0, None, None, '{"a":3,"b":{"c":2}}', None)),
    (b'{"id":"i","a":{"b":1,"b":2}} x', "not_json", None),
    ('{"id":"g","title":"  CAFÉ \U0001f600\\n "}'.encode(), None, ("g", None, None, None, None, None)),
]


def _envelopes(spark, rows):
    data = [(b"0", v, "rent", 0, i, T0, 0) for i, (v, _, _) in enumerate(rows)]
    data.append(data[0])  # an exact redelivery
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def test_decode_rules(spark):
    out = {r.offset: r for r in L.decoded_listings(_envelopes(spark, CASES)).collect()}
    assert len(out) == len(CASES)
    for i, (_, reason, fields) in enumerate(CASES):
        r = out[i]
        assert r.valid == (reason is None), i
        if fields:
            got = (r.id, r.price, r.furnished, r.petsallowed, r.location,
                   r.date.astimezone(UTC) if r.date else None)
            assert got == fields, i
        else:
            assert r.id is None and r.price is None
    assert out[len(CASES) - 1].title == "  CAFÉ \U0001f600\n "


def test_quarantine_reasons(spark):
    q = {r.offset: r.reason for r in L.quarantined_messages(_envelopes(spark, CASES)).collect()}
    assert q == {i: reason for i, (_, reason, _) in enumerate(CASES) if reason}
