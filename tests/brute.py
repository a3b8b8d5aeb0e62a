"""Plain-Python versions of listing semantics, used as independent checks."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import pyarrow.parquet as pq

_PLAIN_DECIMAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")


def js_number(x: float) -> str:
    if x == math.floor(x) and abs(x) < 1e21:
        return str(int(x))
    return repr(x)


def canonical(obj: dict) -> str:
    parts = []
    for k in sorted(obj):
        v = obj[k]
        if v is None:
            continue
        if isinstance(v, bool):
            t = "true" if v else "false"
        elif isinstance(v, float):
            t = js_number(v)
        elif isinstance(v, dt.datetime):
            t = '"' + v.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z" + '"'
        else:
            t = json.dumps(v, ensure_ascii=False)
        parts.append(json.dumps(k) + ":" + t)
    return "{" + ",".join(parts) + "}"


def fingerprint(id_: str, price: float | None) -> str:
    return hashlib.sha512(canonical({"id": id_, "price": price}).encode()).hexdigest()


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def decode(value: bytes | None):
    """(reason, fields) of one message value."""
    if value is None:
        return "null_value", None
    if len(value) == 0:
        return "empty", None
    try:
        doc = json.loads(value.decode("utf-8"), object_pairs_hook=_no_dupes)
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(doc, dict) or not isinstance(doc.get("id"), str) or doc["id"] == "":
        return "no_id", None
    p = doc.get("price")
    if isinstance(p, bool):
        price = None
    elif isinstance(p, (int, float)):
        price = float(p)
    elif isinstance(p, str) and _PLAIN_DECIMAL.match(p):
        price = float(p)
    else:
        price = None
    return None, {"id": doc["id"], "price": price}


def observations(tables_dir: str):
    """Distinct valid deliveries as dicts with id, price, observed_at, partition, offset."""
    t = pq.read_table(f"{tables_dir}/rent_messages.parquet").to_pylist()
    seen, out = set(), []
    for r in t:
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        reason, f = decode(r["value"])
        if reason is None:
            out.append({**f, "observed_at": r["timestamp"], "partition": r["partition"], "offset": r["offset"]})
    return out


def month_of(ts: dt.datetime) -> dt.date:
    u = ts.astimezone(dt.timezone.utc)
    return dt.date(u.year, u.month, 1)


def months_between(a: dt.date, b: dt.date) -> int:
    return (b.year - a.year) * 12 + (b.month - a.month)


def price_changes(obs):
    by_id = {}
    for o in obs:
        by_id.setdefault(o["id"], []).append(o)
    out = set()
    for i, rows in by_id.items():
        rows.sort(key=lambda o: (o["observed_at"], o["partition"], o["offset"]))
        for prev, cur in zip(rows, rows[1:]):
            pm, cm = month_of(prev["observed_at"]), month_of(cur["observed_at"])
            if prev["price"] != cur["price"] and months_between(pm, cm) <= 2:
                out.add((cur["partition"], cur["offset"], cur["price"], prev["price"], pm, f"{pm.month - 1}-{i}"))
    return out


def first_seen(obs):
    best = {}
    for o in obs:
        k = (month_of(o["observed_at"]), o["id"])
        key = (o["observed_at"], o["partition"], o["offset"])
        if k not in best or key < best[k][0]:
            best[k] = (key, o)
    return {(k[0], k[1], v[1]["partition"], v[1]["offset"], fingerprint(v[1]["id"], v[1]["price"])) for k, v in best.items()}


def decode_full(value: bytes | None):
    """(reason, all nine fields) of one message value."""
    reason, f = decode(value)
    if reason:
        return reason, None
    doc = json.loads(value.decode("utf-8"))

    def text(k):
        v = doc.get(k)
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), sort_keys=True)

    def flag(k):
        v = doc.get(k)
        if isinstance(v, bool):
            return v
        if isinstance(v, (int, float)) and v in (0, 1):
            return bool(v)
        return None

    date = doc.get("date")
    parsed = None
    if isinstance(date, str):
        try:
            parsed = dt.datetime.fromisoformat(date.replace("Z", "+00:00"))
        except ValueError:
            parsed = None
    return None, {
        "id": f["id"], "title": text("title"), "description": text("description"), "url": text("url"),
        "location": text("location"), "date": parsed, "price": f["price"],
        "furnished": flag("furnished"), "petsallowed": flag("petsallowed"),
    }


def full_observations(tables_dir: str):
    t = pq.read_table(f"{tables_dir}/rent_messages.parquet").to_pylist()
    seen, out = set(), []
    for r in t:
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        reason, f = decode_full(r["value"])
        if reason is None:
            out.append({**f, "observed_at": r["timestamp"], "partition": r["partition"], "offset": r["offset"]})
    return out


def last_by(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best
