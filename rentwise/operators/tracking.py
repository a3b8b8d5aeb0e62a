"""Tracking listings over time: first sightings, fingerprint state and price changes.

State is month-scoped: one row per ``(month, id)`` holding the fingerprint of
the listing's id and price. An ad is new again in a new calendar month. A
change is a fingerprint that differs from the previous one of the same id,
as long as that previous observation is no older than the two months before
the current one.

All per-key work is written as aggregates with map-side combining (``min_by``
/ ``max_by``) or as window functions over bounded groups, so a single heavily
repeated ad (one promoted listing can be a large share of all messages) never
has to be gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.jsontext import fingerprint, listing_json_of
from rentwise.functions.months import state_key, utc_date, utc_month
from rentwise.workspace import materialize

ORDER = ("observed_at", "partition", "offset")
RETENTION_MONTHS = 3
# Largest number of rows of one key that a single task sorts for a window.
MAX_GROUP_ROWS = 2_000_000


def _order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def first_sightings(obs: DataFrame) -> DataFrame:
    """First observation of every (month, id), by (observed_at, partition, offset)."""
    first = (
        obs.groupBy("month", "id")
        .agg(F.min_by(F.struct(*ORDER, "price"), _order()).alias("f"))
        .select("month", "id", "f.*")
    )
    return first.withColumn("fingerprint", fingerprint(F.col("id"), F.col("price")))


def unseen_sightings(obs: DataFrame, state: DataFrame, since: dt.datetime) -> DataFrame:
    """First sightings from ``since`` onwards whose (month, id) the state does not hold."""
    recent = obs.where(F.col("observed_at") >= F.lit(since))
    return first_sightings(recent).join(
        state.select("month", "id"), ["month", "id"], "left_anti"
    )


def rebuild_state(obs: DataFrame, before: dt.datetime) -> DataFrame:
    """State as of ``before``: the last observation of each (month, id) before it."""
    last = (
        obs.where(F.col("observed_at") < F.lit(before))
        .groupBy("month", "id")
        .agg(F.max_by(F.struct(*ORDER, "price"), _order()).alias("l"))
        .select("month", "id", "l.*")
    )
    return last.select(
        state_key(F.col("month"), F.col("id")).alias("state_key"),
        "month",
        "id",
        fingerprint(F.col("id"), F.col("price")).alias("fingerprint"),
        *ORDER,
    )


def snapshot(obs: DataFrame, since: dt.datetime) -> DataFrame:
    """Current version of every id observed from ``since`` on: its last observation."""
    last = (
        obs.where(F.col("observed_at") >= F.lit(since))
        .groupBy("id")
        .agg(F.max_by(F.struct(*ORDER, "price"), _order()).alias("l"))
        .select("id", "l.*")
    )
    return last.withColumn("fingerprint", fingerprint(F.col("id"), F.col("price")))


def successful_refreshes(refreshes: DataFrame) -> DataFrame:
    """Re-fetches that returned the listing (status 200 with an ad)."""
    return refreshes.where((F.col("http_status") == 200) & F.col("ad").isNotNull())


def refresh_snapshot(refreshes: DataFrame, with_ad: bool = False) -> DataFrame:
    """Latest successful re-fetch per ad_id (ties: greater check_id), with price and fingerprint.

    Rows logged twice are identical, so the maximum needs no deduplication.
    """
    payload = ["check_id", "checked_at", F.col("ad.attributes.price").alias("price")]
    if with_ad:
        payload.append("ad")
    latest = (
        successful_refreshes(refreshes)
        .groupBy("ad_id")
        .agg(F.max_by(F.struct(*payload), F.struct("checked_at", "check_id")).alias("l"))
        .select("ad_id", "l.*")
    )
    return latest.withColumn("fingerprint", fingerprint(F.col("ad_id"), F.col("price")))


def lookup_tracked(state: DataFrame, snap: DataFrame, snap_id: str, carry: list[str]) -> DataFrame:
    """Every state row whose id has a current version, with the stored and new fingerprints."""
    s = state.select("state_key", "month", "id", F.col("fingerprint").alias("stored_fingerprint"))
    n = snap.select(
        F.col(snap_id).alias("_sid"), *carry, F.col("fingerprint").alias("new_fingerprint")
    )
    return (
        s.join(n, s["id"] == n["_sid"])
        .select("state_key", "month", "id", "stored_fingerprint", *carry, "new_fingerprint")
    )


def changed_only(looked_up: DataFrame) -> DataFrame:
    """Rows whose stored fingerprint differs from the new one as text."""
    return looked_up.where(F.col("stored_fingerprint") != F.col("new_fingerprint"))


def upsert_state(state: DataFrame, unseen: DataFrame | None, changed: DataFrame) -> DataFrame:
    """New state: changed keys take the new fingerprint and check time, unseen keys are inserted.

    One union and one map-side-combined aggregate on (month, id); applying
    the same inputs again leaves the result unchanged.
    """
    cols = ["month", "id", "fingerprint", "observed_at"]
    base = state.select(*cols, F.lit(0).alias("_p"))
    if unseen is not None:
        base = base.unionByName(unseen.select(*cols, F.lit(1).alias("_p")))
    upd = changed.select(
        "month", "id", F.col("new_fingerprint").alias("fingerprint"),
        F.col("checked_at").alias("observed_at"), F.lit(2).alias("_p"),
    )
    merged = (
        base.unionByName(upd)
        .groupBy("month", "id")
        .agg(F.max_by(F.struct("fingerprint", "observed_at"), F.col("_p")).alias("v"))
    )
    return merged.select(
        state_key(F.col("month"), F.col("id")).alias("state_key"), "month", "id", "v.*"
    )


def live_months_from(as_of: Column, retention_months: int = RETENTION_MONTHS) -> Column:
    """Earliest live month as of an instant: its UTC month and the months before, in all."""
    return F.add_months(F.trunc(utc_date(as_of), "month"), -(retention_months - 1))


def expire_state(
    state: DataFrame, as_of: dt.datetime, retention_months: int = RETENTION_MONTHS
) -> DataFrame:
    """Keep keys whose month is as_of's UTC month or one of the two before it."""
    return state.where(F.col("month") >= live_months_from(F.lit(as_of), retention_months))


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def with_previous(
    df: DataFrame,
    key: str,
    carry: list[str],
    bucket_seconds: int = 3600,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Adds ``prev``: struct of ``carry`` from the previous row of the same ``key`` by ORDER.

    A plain ``lag`` over ``partitionBy(key)`` sorts all rows of a key in one
    task. One map-side-combined count per key finds the largest key first: if
    it has at most ``max_group_rows`` rows the plain window is used (one
    shuffle). Otherwise rows are windowed per (key, time bucket), and the first row
    of each bucket takes the last row of the key's nearest earlier bucket,
    found from one summary row per (key, bucket). The largest group a task
    sorts is then one key's rows within one bucket: for listings that is one
    sighting per poll (every 15 seconds, so a few hundred per hour) plus
    redeliveries, however large a share of all messages one listing has.
    Narrower buckets bound it further for faster producers.
    """
    record = F.struct(*[F.col(c) for c in ORDER + tuple(c for c in carry if c not in ORDER)])
    largest = df.groupBy(key).count().agg(F.max("count")).collect()[0][0]
    if largest is None or largest <= max_group_rows:
        whole = Window.partitionBy(key).orderBy(*[F.col(c) for c in ORDER])
        return df.withColumn("prev", F.lag(record).over(whole))
    b = _bucket(F.col("observed_at"), bucket_seconds)
    rows = df.withColumn("_b", b)
    within = Window.partitionBy(key, "_b").orderBy(*[F.col(c) for c in ORDER])
    rows = rows.withColumn("_rec", record).withColumn("_prev_in", F.lag("_rec").over(within))
    # The summaries come from the windowed rows, which are already partitioned
    # by (key, bucket): the aggregate needs no shuffle and both sides of the
    # join below share one exchange of the input.
    last = rows.groupBy(key, "_b").agg(F.max("_rec").alias("_last"))
    across = Window.partitionBy(key).orderBy("_b")
    edges = last.select(key, "_b", F.lag("_last").over(across).alias("_prev_bucket"))
    return (
        rows.join(edges, [key, "_b"])
        .withColumn("prev", F.coalesce("_prev_in", "_prev_bucket"))
        .drop("_b", "_rec", "_prev_in", "_prev_bucket")
    )


def price_changes(
    obs: DataFrame,
    retention_months: int = RETENTION_MONTHS,
    bucket_seconds: int = 3600,
    keep_fields: bool = False,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Observations whose id-and-price fingerprint differs from the id's previous, unexpired one.

    For one id the fingerprint changes exactly when the price changes (null
    counts as a value), so prices are compared directly and digests are only
    computed for emitted rows. ``keep_fields`` keeps the whole listing. The
    observations are materialized once because the bucketed lag reads them
    in two branches.
    """
    needed = ["id", *ORDER, "price", "month"]
    if keep_fields:
        needed += [c for c in obs.columns if c not in needed]
    obs = materialize(obs.select(*needed))
    with_prev = with_previous(obs, "id", ["price", "month"], bucket_seconds, max_group_rows)
    p = F.col("prev")
    emitted = with_prev.where(
        p.isNotNull()
        & ~(F.col("price").eqNullSafe(p["price"]))
        & (p["month"] >= F.add_months(F.col("month"), -(retention_months - 1)))
    )
    extra = [c for c in obs.columns if c not in ("id", "price", *ORDER)] if keep_fields else []
    return emitted.select(
        "id",
        *ORDER,
        "price",
        p["price"].alias("previous_price"),
        p["month"].alias("previous_month"),
        state_key(p["month"], F.col("id")).alias("update_key"),
        *extra,
    )


def update_messages(changes: DataFrame) -> DataFrame:
    """One update per change: key is the update key, value the whole new listing as JSON."""
    return changes.select(
        "partition", "offset", F.col("update_key").alias("key"), listing_json_of().alias("value")
    )


def recheck_rounds(
    state: DataFrame,
    refreshes: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    retention_months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Replay a daily re-check loop over a refresh log, without a loop over days.

    On each day every live key whose id was re-fetched that day compares the
    day's latest fetch with its current fingerprint and takes it on a change.
    Because a key's fingerprint after any day equals that day's fetched one,
    the fingerprint before a day is simply the previous fetched day's (or the
    stored one), so the replay is a ``lag`` per key over at most one row per
    day. A key is live on a day while its month is within the retention
    window; keys dated after the first day's month drop out in the first round.
    """
    day = utc_date(F.col("checked_at"))
    daily = (
        successful_refreshes(refreshes)
        .withColumn("day", day)
        .where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("ad_id", "day")
        .agg(
            F.max_by(
                F.struct("check_id", F.col("ad.attributes.price").alias("price")),
                F.struct("checked_at", "check_id"),
            ).alias("l")
        )
        .select("ad_id", "day", "l.*")
    )
    first_month = F.trunc(F.lit(first_day), "month")
    keys = state.where(F.col("month") <= first_month).select(
        "state_key", "month", "id", F.col("fingerprint").alias("stored")
    )
    joined = keys.join(daily, keys["id"] == daily["ad_id"]).where(
        F.col("month") >= F.add_months(F.trunc(F.col("day"), "month"), -(retention_months - 1))
    )
    joined = joined.withColumn("new_fingerprint", fingerprint(F.col("id"), F.col("price")))
    w = Window.partitionBy("state_key").orderBy("day")
    joined = joined.withColumn(
        "old_fingerprint", F.coalesce(F.lag("new_fingerprint").over(w), F.col("stored"))
    )
    return joined.where(F.col("old_fingerprint") != F.col("new_fingerprint")).select(
        "day", "state_key", "check_id", "old_fingerprint", "new_fingerprint", "price"
    )


def monthly_price_history(obs: DataFrame, changes: DataFrame) -> DataFrame:
    """Per listing and UTC month: observations, first, last, lowest and highest price, changes.

    ``obs`` are distinct deliveries; ``changes`` is the output of
    ``price_changes`` over the same observations, counted in the month of the
    changed observation. Both sides are map-side-combined aggregates on
    (id, month), joined on that key.
    """
    history = obs.groupBy("id", "month").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min_by("price", _order()).alias("first_price"),
        F.max_by("price", _order()).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    counted = (
        changes.withColumn("month", utc_month(F.col("observed_at")))
        .groupBy("id", "month")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    return history.join(counted, ["id", "month"], "left").select(
        "id", "month", "observations", "first_price", "last_price", "min_price", "max_price",
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
    )
