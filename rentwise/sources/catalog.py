"""Open-data catalog answers: which resources to fetch and where to land them.

A catalog answer is the JSON text of a package description. Only answers that
parse, report ``success: true`` and list ``result.resources`` as an array are
used. A resource is selected when its URL contains ``.csv`` anywhere
(case-sensitive, so ``.csv?format=csv`` and ``.csv.zip`` qualify and ``.CSV``
does not); it is landed under ``<dataset folder>/<resource name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.strictjson import parse_json

# Folder of the raw zone that holds the building-evaluation resources.
RATINGS_FOLDER = "apartment_ratings"


def _kind(v):
    return F.schema_of_variant(v)


def catalog_resources(
    responses: DataFrame, folder: str = RATINGS_FOLDER, contains: str = ".csv"
) -> DataFrame:
    """One row per distinct (name, url) selected: object key, scan match and latest fetch time.

    ``matches_scan`` tells whether a ``*.csv`` scan of the raw zone would read
    the object, which it does not when the name lacks the suffix.
    """
    # A generator keeps later filters from parsing each answer again.
    parsed = responses.select("fetched_at", F.inline(F.array(F.struct(parse_json(F.col("body")).alias("doc")))))
    counted = parsed.where(
        (_kind(F.try_variant_get("doc", "$.success", "variant")) == "BOOLEAN")
        & F.try_variant_get("doc", "$.success", "boolean")
        & _kind(F.try_variant_get("doc", "$.result.resources", "variant")).startswith("ARRAY")
    )
    resources = counted.select(
        "fetched_at",
        F.explode(F.try_variant_get("doc", "$.result.resources", "array<variant>")).alias("r"),
    )
    name = F.try_variant_get("r", "$.name", "variant")
    url = F.try_variant_get("r", "$.url", "variant")
    picked = resources.where(
        (_kind(name) == "STRING") & (_kind(url) == "STRING")
    ).select(
        "fetched_at",
        F.try_variant_get(name, "$", "string").alias("name"),
        F.try_variant_get(url, "$", "string").alias("url"),
    ).where(F.col("url").contains(contains))
    key = F.concat(F.lit(folder + "/"), F.col("name"))
    return (
        picked.groupBy("name", "url")
        .agg(F.max("fetched_at").alias("fetched_at"))
        .select("name", "url", key.alias("object_key"), key.endswith(".csv").alias("matches_scan"), "fetched_at")
    )
