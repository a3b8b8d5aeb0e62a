"""JSON text parsed whole, as ``JSON.parse`` reads it.

Spark's own parser stops after the first value, so text that goes on behind it
would count as well-formed, and by default it turns down objects that repeat a
key. Here anything behind the value makes the text malformed, and of a repeated
key the last value counts, at every depth.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parse_json(text: Column) -> Column:
    """The text's one JSON value as a variant; null if it isn't well-formed UTF-8 JSON.

    The text is parsed as the first item of an array whose second item is the
    text's own hash, which is found there only if the text is exactly one value.
    Lets the active session accept repeated keys in all variants that it parses.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n,"), mark.cast("string"), F.lit("]")))
    value = F.when(
        F.try_variant_get(pair, "$[1]", "long") == mark, F.try_variant_get(pair, "$[0]", "variant")
    )
    return F.when(F.is_valid_utf8(text), value)
