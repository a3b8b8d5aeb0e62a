"""Listings: decoding topic messages, flattening search results, searching and publishing.

A topic message carries one flattened ad as JSON. Decoding keeps the delivery
coordinates ``(topic, partition, offset)`` as the identity of a message, so an
exact redelivery collapses to one row; malformed messages are flagged with a
reason rather than dropped, and can be set aside in a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.jsontext import fingerprint, listing_json_of
from rentwise.functions.months import month_number0, utc_month
from rentwise.functions.strictjson import parse_json
from rentwise.workspace import checkpoint_root

DELIVERY = ("topic", "partition", "offset")
DECODED_FIELDS = (
    "id", "title", "description", "url", "location", "date", "price", "furnished", "petsallowed",
)
# A price given as text counts only when it is a plain decimal number.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def distinct_deliveries(envelopes: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: exact redeliveries collapse."""
    return envelopes.dropDuplicates(list(DELIVERY))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _text_field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "string")


def _price(doc: Column) -> Column:
    p = F.try_variant_get(doc, "$.price", "variant")
    kind = _kind(p)
    as_text = F.try_variant_get(p, "$", "string")
    return (
        F.when(kind == "STRING", F.when(as_text.rlike(_PLAIN_DECIMAL), as_text.try_cast("double")))
        .when(kind.isin("BOOLEAN", "VOID"), F.lit(None))
        .otherwise(F.try_variant_get(p, "$", "double"))
        .cast("double")
    )


def _date(doc: Column) -> Column:
    """ISO-8601 text to timestamp; other JSON types and unreadable text give null."""
    v = F.try_variant_get(doc, "$.date", "variant")
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "timestamp"))


def _flag(doc: Column, name: str) -> Column:
    f = F.try_variant_get(doc, f"$.{name}", "variant")
    kind = _kind(f)
    num = F.try_variant_get(f, "$", "double")
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))
        .when(kind.isin("STRING", "VOID") | kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(None))
        .when(num == 1.0, F.lit(True))
        .when(num == 0.0, F.lit(False))
        .cast("boolean")
    )


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """Decode every delivery (no deduplication): envelope columns, ``valid``, ``reason`` and fields.

    ``reason`` is null for a valid message, else ``'null_value'``, ``'empty'``,
    ``'not_json'`` (not well-formed UTF-8 JSON) or ``'no_id'`` (JSON, but not an
    object with a non-empty string ``id``). Fields of invalid messages are null.
    """
    value = F.col("value")
    text = value.cast("string")
    doc = parse_json(text)
    # The parsed document comes out of a generator: a later filter (on ``valid``
    # above all) is then evaluated on the parsed column instead of being pushed
    # below it with the parse inlined, which would parse each message again for
    # every reference. Fields are derived above it, so unused ones are pruned.
    df = envelopes.select("*", F.inline(F.array(F.struct(doc.alias("_doc")))))
    d = F.col("_doc")
    id_ = F.try_variant_get(d, "$.id", "variant")
    has_id = (
        _kind(d).startswith("OBJECT")
        & (_kind(id_) == "STRING")
        & (F.length(F.try_variant_get(id_, "$", "string")) > 0)
    )
    reason = (
        F.when(value.isNull(), "null_value")
        .when(F.length(value) == 0, "empty")
        .when(d.isNull(), "not_json")
        .when(~F.coalesce(has_id, F.lit(False)), "no_id")
    )
    df = df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    fields = {
        "id": _text_field(d, "id"),
        "title": _text_field(d, "title"),
        "description": _text_field(d, "description"),
        "url": _text_field(d, "url"),
        "location": _text_field(d, "location"),
        "date": _date(d),
        "price": _price(d),
        "furnished": _flag(d, "furnished"),
        "petsallowed": _flag(d, "petsallowed"),
    }
    return df.withColumns({k: F.when(ok, v) for k, v in fields.items()}).drop("_doc")


def decoded_listings(envelopes: DataFrame) -> DataFrame:
    """Typed observations of all distinct deliveries, with ``valid`` flags."""
    return (
        distinct_deliveries(envelopes)
        .transform(decode_messages)
        .select(
            *DELIVERY,
            F.col("timestamp").alias("observed_at"),
            F.col("key").cast("string").alias("message_key"),
            "valid",
            *DECODED_FIELDS,
        )
    )


def quarantined_messages(envelopes: DataFrame) -> DataFrame:
    """Distinct deliveries that cannot be decoded, with raw bytes and a reason."""
    return (
        distinct_deliveries(envelopes)
        .transform(decode_messages)
        .where(~F.col("valid"))
        .select(*DELIVERY, F.col("timestamp").alias("observed_at"), "key", "value", "reason")
    )


def observations(envelopes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid decoded listings with delivery coordinates, ``observed_at`` and UTC ``month``.

    Operators that keep a minimum or maximum per key, or compare each row with
    its predecessor, give the same answer with or without exact redeliveries,
    so they pass ``dedupe=False`` and skip the shuffle on the full messages.
    """
    src = distinct_deliveries(envelopes) if dedupe else envelopes
    return (
        src.transform(decode_messages)
        .where(F.col("valid"))
        .select(*DELIVERY, F.col("timestamp").alias("observed_at"), *DECODED_FIELDS)
        .withColumn("month", utc_month(F.col("observed_at")))
    )


def with_month_keys(obs: DataFrame) -> DataFrame:
    """Adds ``month``, ``month0`` and ``state_key`` from ``observed_at`` in UTC."""
    month = utc_month(F.col("observed_at"))
    return obs.withColumns(
        {
            "month": month,
            "month0": month_number0(month),
            "state_key": F.concat(month_number0(month).cast("string"), F.lit("-"), F.col("id")),
        }
    )


def with_fingerprint(df: DataFrame, id_col: str = "id", price_col: str = "price") -> DataFrame:
    """Adds ``fingerprint``: SHA-512 of the canonical JSON of id and price."""
    return df.withColumn("fingerprint", fingerprint(F.col(id_col), F.col(price_col)))


def with_listing_json(df: DataFrame, name: str = "json", prefix: str = "") -> DataFrame:
    """Adds the canonical JSON of the nine listing fields."""
    return df.withColumn(name, listing_json_of(prefix))


# --- search results -------------------------------------------------------

FLAT_COLUMNS = (
    "poll_id", "position", "polled_at", "id", "title", "description", "url", "location", "date",
    "price", "furnished", "petsallowed", "location_id", "category_id",
)


def flatten_listings(pages: DataFrame) -> DataFrame:
    """One row per ad shown on a results page, with its position and flat fields.

    A null ``attributes`` struct gives null price, location, furnished and
    petsallowed; a null or empty ``ads`` array gives no rows.
    """
    ads = pages.select("poll_id", "polled_at", F.posexplode("ads").alias("position", "ad"))
    a = F.col("ad")
    return ads.select(
        "poll_id",
        F.col("position").cast("int").alias("position"),
        "polled_at",
        a["id"].alias("id"),
        a["title"].alias("title"),
        a["description"].alias("description"),
        a["url"].alias("url"),
        a["attributes"]["location"].alias("location"),
        a["date"].alias("date"),
        a["attributes"]["price"].alias("price"),
        a["attributes"]["furnished"].alias("furnished"),
        a["attributes"]["petsallowed"].alias("petsallowed"),
        a["location_id"].alias("location_id"),
        a["category_id"].alias("category_id"),
    )


def search_listings(flat: DataFrame, location_id: int, category_id: int) -> DataFrame:
    """Ads whose own location and category equal the parameters; null never matches."""
    return flat.where(
        (F.col("location_id") == F.lit(location_id)) & (F.col("category_id") == F.lit(category_id))
    )


def descendants(tree: DataFrame, id_col: str, root: int) -> DataFrame:
    """``root`` and every node below it in a parent-id tree, as one column ``id_col``.

    Every node looks up its ancestors in steps that double in length, so the
    number of rounds grows with the logarithm of the number of nodes, however
    deep the tree, and cycles end too. Each round is checkpointed (reliable
    checkpoint in the session's checkpoint folder) to keep the plan short.
    """
    checkpoint_root(tree.sparkSession)
    node = F.col(id_col)
    nodes = tree.select(node.alias("node"), F.col("parent_id").alias("up"), (node == root).alias("below"))
    nodes = nodes.where("node is not null").distinct().checkpoint(eager=True)
    for _ in range(nodes.count().bit_length()):
        above = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("below").alias("_below"))
        nodes = (
            nodes.join(above, "up", "left")
            .select("node", F.col("next").alias("up"), (F.col("below") | F.coalesce("_below", F.lit(False))).alias("below"))
            .distinct()
            .checkpoint(eager=True)
        )
    return nodes.where("below").select(F.col("node").alias(id_col)).distinct()


def ancestors(tree: DataFrame, id_col: str) -> DataFrame:
    """Every node with itself and each node above it, once, as ``id_col`` and ``ancestor``.

    The paths double in length each round until none is new, so deep trees
    take few rounds and loops end. Parents missing from ``tree`` are no nodes.
    """
    checkpoint_root(tree.sparkSession)
    nodes = tree.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("node"), "parent_id")
    known = nodes.select(F.col("node").alias("parent_id"))
    up = nodes.join(known, "parent_id", "left_semi").select("node", F.col("parent_id").alias("ancestor"))
    pairs = nodes.select("node", F.col("node").alias("ancestor")).union(up).distinct().checkpoint(eager=True)
    before, found = 0, pairs.count()
    while found > before:
        further = pairs.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("_next"))
        pairs = pairs.join(further, "ancestor").select("node", F.col("_next").alias("ancestor")).distinct()
        pairs = pairs.checkpoint(eager=True)
        before, found = found, pairs.count()
    return pairs.withColumnRenamed("node", id_col)


# Largest id set broadcast to the listing scan; larger sets are joined by shuffle.
BROADCAST_MAX_IDS = 1_000_000


def small_side(ids: DataFrame) -> DataFrame:
    """Broadcast an id set only after counting it (it is already materialized)."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_MAX_IDS else ids


def search_in_region(
    flat: DataFrame, locations: DataFrame, categories: DataFrame, location_id: int, category_id: int
) -> DataFrame:
    """Ads in a location subtree and a category subtree; ids outside the trees never match.

    Most ads share a few location ids, so a shuffle join would send them to one
    task; the subtree id sets are broadcast instead when their counted size
    allows, and the listings are filtered where they are read.
    """
    locs = small_side(descendants(locations, "location_id", location_id))
    cats = small_side(descendants(categories, "category_id", category_id))
    return flat.join(locs, "location_id", "left_semi").join(cats, "category_id", "left_semi")


def current_versions(flat: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each id's row from its latest poll (ties: greater poll_id, then smaller position).

    One map-side-combined aggregate per id, so a heavily repeated ad never
    gathers its rows in one task. ``columns`` limits what is carried along.
    """
    order = F.struct(
        F.col("polled_at"), F.col("poll_id"), (-F.col("position")).alias("neg_position"),
    )
    keep = [c for c in (columns or flat.columns) if c != "id"]
    payload = F.struct(*[F.col(c) for c in keep])
    return (
        flat.groupBy("id")
        .agg(F.max_by(payload, order).alias("cur"))
        .select("id", "cur.*")
    )


def newest_listings(flat: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` current versions with the latest ``date`` (ties by id; null dates last)."""
    top = (
        current_versions(flat, ["title", "price", "date", "polled_at"])
        .orderBy(F.col("date").desc_nulls_last(), F.col("id").asc_nulls_last())
        .limit(n)
    )
    w = Window.orderBy(F.col("date").desc_nulls_last(), F.col("id").asc_nulls_last())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "title", "price", "date", "polled_at"
    )


def publish_messages(flat: DataFrame, with_poll_time: bool = False) -> DataFrame:
    """One message per ad shown: key is the zero-based UTC month of the poll, value its JSON."""
    return flat.select(
        "poll_id",
        "position",
        *(["polled_at"] if with_poll_time else []),
        month_number0(utc_month(F.col("polled_at"))).cast("string").alias("key"),
        listing_json_of().alias("value"),
    )


def first_publications(flat: DataFrame) -> DataFrame:
    """Only the first sighting of each (UTC month, id), least (polled_at, poll_id, position)."""
    first = (
        flat.withColumn("month", utc_month(F.col("polled_at")))
        .groupBy("month", "id")
        .agg(
            F.min_by(
                F.struct(*[F.col(c) for c in flat.columns if c != "id"]),
                F.struct("polled_at", "poll_id", "position"),
            ).alias("f")
        )
        .select("month", "id", "f.*")
    )
    return first.select(
        "month",
        "id",
        "poll_id",
        "position",
        month_number0(F.col("month")).cast("string").alias("key"),
        listing_json_of().alias("value"),
    )
