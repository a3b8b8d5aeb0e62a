"""Canonical JSON text of listings, as a JavaScript producer writes it.

Objects are written with keys in code-point order, no white space, and null
fields omitted. Numbers follow JavaScript (``1500``, ``1450.5``, ``12000000``),
strings are escaped as ``JSON.stringify`` escapes them, and timestamps are
ISO-8601 UTC with milliseconds and ``Z``. Everything is one ``to_json`` call
over a struct whose numeric fields are variants of exact decimals, followed by
a small fix-up of hexadecimal escapes, so it runs inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"}
# Control characters that Jackson escapes with upper-case hex digits and
# JavaScript with lower-case ones (the rest are digits only or short forms).
_UPPER_HEX_CONTROLS = ("0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F")
# A raw NUL never occurs in JSON text (it is always escaped), so it can stand
# in for an escaped backslash while the hex escapes are rewritten.
_HOLD = "\u0000"


def js_number(c: Column) -> Column:
    """A double as a variant that ``to_json`` prints the way JavaScript prints numbers.

    Integral values below 1e21 print without a fraction; others keep the
    shortest digits that Java gives for the double, written without an
    exponent between 1e-6 and 1e21 as JavaScript does. Outside that range the
    variant is text such as ``1.5e+21``, whose quotes ``canonical_json`` removes.
    NaN and infinities are null.
    """
    a = F.abs(c)
    finite = c.isNotNull() & ~F.isnan(c) & (a != float("inf"))
    integral = (c % F.lit(1.0)) == 0
    text = c.cast("string")
    exponent = F.regexp_replace(F.regexp_replace(text, r"(\.0)?E-", "e-"), r"(\.0)?E", "e+")
    num = (
        F.when(integral & (a < 1e21), c.cast("decimal(38,0)").cast("variant"))
        .when((a >= 1e21) | (a < 1e-6), exponent.cast("variant"))
        .when(a >= 1.0, text.try_cast("decimal(38,17)").cast("variant"))
        .otherwise(text.try_cast("decimal(38,37)").cast("variant"))
    )
    return F.when(finite, num)


def _lower_hex_escapes(json: Column) -> Column:
    fixed = F.replace(json, F.lit("\\\\"), F.lit(_HOLD))
    for h in _UPPER_HEX_CONTROLS:
        fixed = F.replace(fixed, F.lit("\\u00" + h), F.lit("\\u00" + h.lower()))
    fixed = F.replace(fixed, F.lit(_HOLD), F.lit("\\\\"))
    return F.when(F.instr(json, "\\u00") > 0, fixed).otherwise(json)


def canonical_json(fields: Sequence[tuple[str, Column]], numbers: Sequence[str] = ("price",)) -> Column:
    """JSON object of ``(name, value)`` pairs with sorted keys and nulls omitted.

    ``numbers`` names the fields whose values come from ``js_number``.
    """
    ordered = sorted(fields, key=lambda kv: kv[0])
    obj = F.struct(*[v.alias(k) for k, v in ordered])
    json = _lower_hex_escapes(F.to_json(obj, _JSON_OPTIONS))
    for name in numbers:
        # Quotes inside a string are escaped, so this text can only be the field itself.
        quoted = f'"{name}":"'
        bare = F.regexp_replace(json, quoted + '([^"]*)"', f'"{name}":$1')
        json = F.when(F.instr(json, quoted) > 0, bare).otherwise(json)
    return json


def listing_json(
    id: Column,
    title: Column,
    price: Column,
    location: Column,
    description: Column,
    url: Column,
    date: Column,
    furnished: Column,
    petsallowed: Column,
) -> Column:
    """Canonical JSON of the nine listing fields."""
    return canonical_json(
        [
            ("id", id),
            ("title", title),
            ("price", js_number(price)),
            ("location", location),
            ("description", description),
            ("url", url),
            ("date", date),
            ("furnished", furnished),
            ("petsallowed", petsallowed),
        ]
    )


def listing_json_of(prefix: str = "") -> Column:
    """``listing_json`` over columns named like the listing fields (optionally prefixed)."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return listing_json(
        c("id"), c("title"), c("price"), c("location"), c("description"),
        c("url"), c("date"), c("furnished"), c("petsallowed"),
    )


def listing_json_of_ad(ad: Column) -> Column:
    """Canonical JSON of a nested ad struct's nine listing fields."""
    a = ad["attributes"]
    return listing_json(
        ad["id"], ad["title"], a["price"], a["location"], ad["description"], ad["url"],
        ad["date"], a["furnished"], a["petsallowed"],
    )


def fingerprint(id: Column, price: Column, bits: int = 512) -> Column:
    """Lower-case hex SHA-2 digest of the canonical JSON of id and price only."""
    return F.sha2(canonical_json([("id", id), ("price", js_number(price))]), bits)
