"""The listing tracker on streams: price changes between sightings, and re-checks of tracked listings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.jsontext import fingerprint, listing_json_of, listing_json_of_ad
from rentwise.functions.months import state_key, utc_month
from rentwise.operators import tracking
from rentwise.operators.listings import decode_messages
from rentwise.streaming.closed_days import ClosedDays
from rentwise.workspace import materialize

_POSITION = "observed_at timestamp, partition int, offset bigint"
ROWS = f"kind string, id string, {_POSITION}, price double, value string"
LISTING, REFRESH = "listing", "refresh"


def sightings(envelopes: DataFrame, with_value: bool = False) -> DataFrame:
    """Decoded topic messages as rows of kind ``listing``; ``value`` is the listing's JSON when asked for."""
    decoded = decode_messages(envelopes).where("valid")
    value = listing_json_of() if with_value else F.lit(None).cast("string")
    return decoded.select(
        F.lit(LISTING).alias("kind"), "id", F.col("timestamp").alias("observed_at"), "partition", "offset", "price",
        value.alias("value"),
    )


def refreshed(refreshes: DataFrame) -> DataFrame:
    """Successful re-fetches as rows of kind ``refresh``; ``offset`` is the check's id, ``value`` the listing's JSON."""
    return tracking.successful_refreshes(refreshes).select(
        F.lit(REFRESH).alias("kind"), F.col("ad_id").alias("id"), F.col("checked_at").alias("observed_at"),
        F.lit(0).alias("partition"), F.col("check_id").alias("offset"), F.col("ad.attributes.price").alias("price"),
        listing_json_of_ad(F.col("ad")).alias("value"),
    )


def _live(state: DataFrame, until: dt.date | None) -> DataFrame:
    """State rows of the month of ``until`` and the two before it; later rows can't refer to older ones."""
    if until is None:
        return state
    return state.where(F.col("month") >= F.add_months(F.trunc(F.lit(until), "month"), 1 - tracking.RETENTION_MONTHS))


def _price_step(rows: DataFrame, last: DataFrame | None, until: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """Price changes of some days, and the last sighting of every listing after them."""
    seen = rows.select(*_SEEN, "value", utc_month(F.col("observed_at")).alias("month"))
    # The last sighting before these days is the first of its listing here, so it is no change itself.
    seen = materialize(seen if last is None else seen.unionByName(last, allowMissingColumns=True), "sightings")
    left = seen.groupBy("id").agg(F.max(F.struct(*_SEEN[1:], "month")).alias("s")).select("id", "s.*")
    return tracking.price_changes(seen, keep_fields=True), _live(left, until)


def _update_step(rows: DataFrame, last: DataFrame | None, until: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """As ``_price_step``, with changes as update messages."""
    changes, left = _price_step(rows, last, until)
    return changes.select("partition", "offset", F.col("update_key").alias("key"), "value"), left


_SEEN = ["id", "observed_at", "partition", "offset", "price"]
_LAST = f"id string, {_POSITION}, price double, month date"


def price_change_days(root: str, sink: str) -> ClosedDays:
    """Price changes of every listing, as ``tracking.price_changes`` finds them over the whole topic."""
    result = f"id string, {_POSITION}, price double, previous_price double, previous_month date, update_key string"
    return ClosedDays(root, sink, _price_step, ROWS, _LAST, result, kinds=[LISTING], key=["partition", "offset"])


def update_days(root: str, sink: str, forward: Callable[[DataFrame], None] | None = None) -> ClosedDays:
    """An update message with the whole new listing for every price change."""
    result = "partition int, offset bigint, key string, value string"
    return ClosedDays(root, sink, _update_step, ROWS, _LAST, result, [LISTING], ["partition", "offset"], forward)


def _track_step(rows: DataFrame, tracked: DataFrame | None, until: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """Updates of some days, and the live keys after them."""
    seen = rows.where(F.col("kind") == LISTING).withColumn("month", utc_month(F.col("observed_at")))
    keys = tracking.first_sightings(seen).select("month", "id", "observed_at", "fingerprint")
    if tracked is not None:
        keys = tracked.unionByName(keys.join(tracked, ["month", "id"], "left_anti"))
    keys = materialize(keys.withColumn("key", state_key(F.col("month"), F.col("id"))), "tracked-keys")
    checks = rows.where(F.col("kind") == REFRESH).dropDuplicates(["offset"]).drop("kind")
    checks = checks.withColumn("fingerprint", fingerprint(F.col("id"), F.col("price")))
    due = keys.select("key", "month", "id", F.col("observed_at").alias("first")).join(checks, "id").where(
        (F.col("observed_at") > F.col("first"))
        & (utc_month(F.col("observed_at")).between(F.col("month"), F.add_months("month", tracking.RETENTION_MONTHS - 1)))
    )
    columns = ["key", "month", "id", "observed_at", "partition", "offset", "fingerprint"]
    # The key's own fingerprint stands before all checks.
    stored = keys.withColumn("partition", F.lit(-1)).withColumn("offset", F.lit(-1).cast("long"))
    entries = materialize(due.select(*columns, "value").unionByName(stored.select(*columns), allowMissingColumns=True), "checks")
    compared = tracking.with_previous(entries, "key", ["fingerprint"])
    updates = compared.where(F.col("fingerprint") != F.col("prev.fingerprint")).select(
        "key", F.col("offset").alias("check_id"), F.col("observed_at").alias("checked_at"), "value"
    )
    left = entries.groupBy("month", "id").agg(
        F.min("observed_at").alias("observed_at"),
        F.max_by("fingerprint", F.struct("observed_at", "partition", "offset")).alias("fingerprint"),
    )
    return updates, _live(left, until)


def tracker_days(root: str, sink: str) -> ClosedDays:
    """The whole tracker, from an empty state.

    The first sighting of a listing in a month opens a key with its
    fingerprint. Every later re-fetch of the listing in that month or the two
    after it is compared with the key; a difference is an update, and the key
    takes the new fingerprint.
    """
    return ClosedDays(
        root, sink, _track_step, ROWS, "month date, id string, observed_at timestamp, fingerprint string",
        "key string, check_id bigint, checked_at timestamp, value string",
        kinds=[LISTING, REFRESH], key=["key", "check_id"],
    )
