"""Listing queries over the stored topic, search results, refresh log and state dump.

The topic table ``rent_messages`` is read as a batch here; the streaming twins
live in ``rentwise.streaming``. Cut-off times are parameters with the
defaults the state dump was taken at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.jsontext import fingerprint, listing_json_of, listing_json_of_ad
from rentwise.functions.months import key_id, key_month0, month_number0
from rentwise.operators import listings as L
from rentwise.operators import tracking as T
from rentwise.sources.state_store import write_state_version
from rentwise.sources.tables import read_table
from rentwise.workspace import fresh_dir, materialize

UTC = dt.timezone.utc
# The instant the stored fingerprint state was dumped; the log splits here.
STATE_CUT = dt.datetime(2024, 1, 15, tzinfo=UTC)
# The producer's search parameters: main metro area and long-term rentals.
SEARCH_LOCATION = 9100017
SEARCH_CATEGORY = 9200037
# A wider search: a region and a category together with everything below them.
REGION_LOCATION = 9100001
REGION_CATEGORY = 9200030


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rent_messages")


def _obs(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    return L.observations(_messages(spark, tables_dir), dedupe=dedupe)


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.flatten_listings(read_table(spark, tables_dir, "search_pages"))


def decode_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observations of every distinct delivery, with a validity flag."""
    return L.decoded_listings(_messages(spark, tables_dir))


def quarantine_listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct deliveries that cannot be decoded, with a reason."""
    return L.quarantined_messages(_messages(spark, tables_dir))


def month_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC month, zero-based month number and state key of every observation."""
    return (
        _obs(spark, tables_dir)
        .transform(L.with_month_keys)
        .select("topic", "partition", "offset", "id", "observed_at", "month", "month0", "state_key")
    )


def parse_state_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month number and id recovered from each stored state key, checked against the row."""
    state = read_table(spark, tables_dir, "listing_state")
    k = F.col("state_key")
    parsed = state.select(
        "state_key",
        key_month0(k).alias("month0"),
        key_id(k).alias("id"),
        F.col("id").alias("_row_id"),
        month_number0(F.col("month")).alias("_row_m0"),
    )
    consistent = F.coalesce(
        (F.col("id") == F.col("_row_id")) & (F.col("month0") == F.col("_row_m0")), F.lit(False)
    )
    return parsed.select("state_key", "month0", "id", consistent.alias("consistent"))


def canonical_listing_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical JSON text of every observation."""
    return _obs(spark, tables_dir).select(
        "topic", "partition", "offset", listing_json_of().alias("json")
    )


def fingerprint_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-512 fingerprint of id and price of every observation."""
    return _obs(spark, tables_dir).select(
        "topic", "partition", "offset", "id", "price",
        fingerprint(F.col("id"), F.col("price")).alias("fingerprint"),
    )


def flatten_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ad shown on a search results page."""
    return _flat(spark, tables_dir)


def search_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shown ads of the producer's location and category."""
    return L.search_listings(_flat(spark, tables_dir), SEARCH_LOCATION, SEARCH_CATEGORY)


def search_listings_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shown ads in a region and category, sub-locations and sub-categories included."""
    return L.search_in_region(
        _flat(spark, tables_dir),
        read_table(spark, tables_dir, "ad_locations"),
        read_table(spark, tables_dir, "ad_categories"),
        REGION_LOCATION,
        REGION_CATEGORY,
    ).select(*L.FLAT_COLUMNS)


def newest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest distinct ads across all search results."""
    return L.newest_listings(_flat(spark, tables_dir), 20)


def publish_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed topic message per ad shown by a poll."""
    return L.publish_messages(_flat(spark, tables_dir))


def guarded_publish_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages only for the first sighting of each (month, id)."""
    return L.first_publications(_flat(spark, tables_dir))


def listing_producer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer over all stored polls of its search; the messages it sends."""
    pages = read_table(spark, tables_dir, "search_pages")
    return run_producer(pages)


# Offsets of a file-fed topic: poll id times this, plus the ad's position on the page.
POLL_OFFSET_STRIDE = 1 << 31


def topic_envelopes(messages: DataFrame, topic: str = "rent") -> DataFrame:
    """Messages as topic envelopes for a file-fed topic (one partition).

    The offset is the poll id times 2^31 plus the position, which no position
    (an int) can reach, so offsets are unique; the timestamp is the poll time.
    """
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        (F.col("poll_id") * POLL_OFFSET_STRIDE + F.col("position")).alias("offset"),
        F.col("polled_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def run_producer(
    pages: DataFrame, sink_path: str | None = None, kafka: str | None = None
) -> DataFrame:
    """Flatten the producer's result pages and publish one keyed message per ad.

    Pages of other searches are ignored. With ``sink_path`` the messages are
    appended as topic envelopes in Parquet, which the consumer reads as a
    file-fed topic; with ``kafka`` (``<bootstrap servers>/<topic>``) they are
    sent to a Kafka topic. Either can run per poll tick (one batch of pages)
    or over many polls at once.
    """
    mine = pages.where(
        (F.col("location_id") == SEARCH_LOCATION) & (F.col("category_id") == SEARCH_CATEGORY)
    )
    messages = L.publish_messages(L.flatten_listings(mine), with_poll_time=True)
    if sink_path:
        topic_envelopes(messages).write.mode("append").parquet(sink_path)
    if kafka:
        servers, topic = kafka.rsplit("/", 1)
        (
            messages.select("key", "value").write.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        )
    return messages.select("poll_id", "position", "key", "value")


def first_seen_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First observation of every id in every UTC month."""
    return T.first_sightings(_obs(spark, tables_dir, dedupe=False)).select(
        "month", "id", "observed_at", "partition", "offset", "price", "fingerprint"
    )


def unseen_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sightings since the state dump that the stored state does not hold."""
    state = read_table(spark, tables_dir, "listing_state")
    return T.unseen_sightings(_obs(spark, tables_dir, dedupe=False), state, STATE_CUT).select(
        "month", "id", "observed_at", "partition", "offset", "price", "fingerprint"
    )


def build_listing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint state rebuilt from the log before the cut."""
    return T.rebuild_state(_obs(spark, tables_dir, dedupe=False), STATE_CUT)


def listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every listing seen from the cut on."""
    return T.snapshot(_obs(spark, tables_dir, dedupe=False), STATE_CUT).select(
        "id", "observed_at", "partition", "offset", "price", "fingerprint"
    )


def refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest successful re-fetch of every tracked listing."""
    return T.refresh_snapshot(read_table(spark, tables_dir, "ad_refreshes")).select(
        "ad_id", "check_id", "checked_at", "price", "fingerprint"
    )


def _lookup_refreshed(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = read_table(spark, tables_dir, "listing_state")
    snap = T.refresh_snapshot(read_table(spark, tables_dir, "ad_refreshes"))
    return T.lookup_tracked(state, snap, "ad_id", ["check_id", "checked_at", "price"])


def lookup_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored state rows with the latest re-fetch of their listing."""
    return _lookup_refreshed(spark, tables_dir)


def changed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored state keys whose fingerprint differs from the latest re-fetch."""
    return T.changed_only(_lookup_refreshed(spark, tables_dir))


def _lookup_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    # State and snapshot read the same observations: decode them once.
    obs = materialize(
        _obs(spark, tables_dir, dedupe=False).select("id", "month", *T.ORDER, "price")
    )
    state = T.rebuild_state(obs, STATE_CUT)
    snap = T.snapshot(obs, STATE_CUT)
    return T.lookup_tracked(state, snap, "id", ["observed_at", "partition", "offset", "price"])


def lookup_tracked_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State rebuilt before the cut joined with the snapshot after it."""
    return _lookup_from_log(spark, tables_dir)


def changed_listings_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt state keys whose fingerprint differs from the current version after the cut."""
    return T.changed_only(_lookup_from_log(spark, tables_dir))


def upsert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored state with unseen sightings inserted and re-fetch changes applied."""
    out = fresh_dir(spark, "listing-state")
    return run_state_upsert(spark, tables_dir, out)


def run_state_upsert(spark: SparkSession, tables_dir: str, state_root: str) -> DataFrame:
    """Apply unseen sightings and changes to the dump and write them as a new state version."""
    state = read_table(spark, tables_dir, "listing_state")
    unseen = T.unseen_sightings(_obs(spark, tables_dir, dedupe=False), state, STATE_CUT)
    changed = T.changed_only(_lookup_refreshed(spark, tables_dir))
    new_state = T.upsert_state(state, unseen, changed)
    return write_state_version(new_state, state_root)


def expire_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored state keys still within three calendar months of 2024-02-10."""
    return T.expire_state(
        read_table(spark, tables_dir, "listing_state"), dt.datetime(2024, 2, 10, tzinfo=UTC)
    )


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose price differs from the same listing's previous, unexpired one."""
    return T.price_changes(_obs(spark, tables_dir, dedupe=False))


def publish_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update message per price change, with the whole new listing."""
    return T.update_messages(T.price_changes(_obs(spark, tables_dir, dedupe=False), keep_fields=True))


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price history of every listing: first, last, lowest, highest price and changes."""
    obs = materialize(_obs(spark, tables_dir).select("id", "month", *T.ORDER, "price"))
    return T.monthly_price_history(obs, T.price_changes(obs))


def price_recheck_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily re-check rounds from the state dump to the end of the refresh log."""
    return T.recheck_rounds(
        read_table(spark, tables_dir, "listing_state"),
        read_table(spark, tables_dir, "ad_refreshes"),
        dt.date(2024, 1, 15),
        dt.date(2024, 4, 30),
    )


def price_recheck_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One re-check round as of the state dump; the update messages it sends."""
    out = fresh_dir(spark, "price-recheck")
    return run_price_recheck(
        read_table(spark, tables_dir, "listing_state"),
        read_table(spark, tables_dir, "ad_refreshes"),
        STATE_CUT,
        out + "/state",
        out + "/updates",
    )


def run_price_recheck(
    state: DataFrame,
    refreshes: DataFrame,
    as_of: dt.datetime,
    state_root: str,
    updates_path: str,
) -> DataFrame:
    """Expire old keys, compare live keys with fetches since ``as_of``, publish updates.

    Writes a new state version (live keys, changed fingerprints replaced) under
    ``state_root`` and the update messages as JSON under ``updates_path``;
    returns the messages.
    """
    live = T.expire_state(state, as_of)
    recent = refreshes.where(F.col("checked_at") >= F.lit(as_of))
    snap = T.refresh_snapshot(recent, with_ad=True)
    looked = T.lookup_tracked(live, snap, "ad_id", ["check_id", "checked_at", "ad"])
    changed = T.changed_only(looked)
    ad = F.col("ad")
    messages = changed.select(
        F.col("state_key").alias("key"),
        "check_id",
        listing_json_of_ad(ad).alias("value"),
    )
    messages.write.mode("overwrite").json(updates_path)
    new_state = T.upsert_state(live, None, changed)
    write_state_version(new_state, state_root)
    return messages.sparkSession.read.schema(
        "key string, check_id bigint, value string"
    ).json(updates_path)


# Reference SQL (DuckDB) over the stored tables, registered as views by name.
FLAT_LISTINGS_SQL = """
SELECT p.poll_id, CAST(g.i - 1 AS INTEGER) AS position, p.polled_at,
       p.ads[g.i].id AS id, p.ads[g.i].title AS title, p.ads[g.i].description AS description,
       p.ads[g.i].url AS url, p.ads[g.i].attributes.location AS location, p.ads[g.i].date AS date,
       p.ads[g.i].attributes.price AS price, p.ads[g.i].attributes.furnished AS furnished,
       p.ads[g.i].attributes.petsallowed AS petsallowed,
       p.ads[g.i].location_id AS location_id, p.ads[g.i].category_id AS category_id
FROM search_pages p, generate_series(1, coalesce(len(p.ads), 0)) AS g(i)
"""

SEARCH_LISTINGS_SQL = f"""
SELECT * FROM ({FLAT_LISTINGS_SQL}) f
WHERE location_id = {SEARCH_LOCATION} AND category_id = {SEARCH_CATEGORY}
"""

REGION_LISTINGS_SQL = f"""
WITH RECURSIVE locs(location_id) AS (
  SELECT location_id FROM ad_locations WHERE location_id = {REGION_LOCATION}
  UNION
  SELECT l.location_id FROM ad_locations l JOIN locs ON l.parent_id = locs.location_id
), cats(category_id) AS (
  SELECT category_id FROM ad_categories WHERE category_id = {REGION_CATEGORY}
  UNION
  SELECT c.category_id FROM ad_categories c JOIN cats ON c.parent_id = cats.category_id
)
SELECT * FROM ({FLAT_LISTINGS_SQL}) f
WHERE location_id IN (SELECT location_id FROM locs) AND category_id IN (SELECT category_id FROM cats)
"""

NEWEST_LISTINGS_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC, position ASC) AS rn
    FROM ({FLAT_LISTINGS_SQL}) f) r
  WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, id ASC NULLS LAST) AS INTEGER) AS rank,
       id, title, price, date, polled_at
FROM cur ORDER BY date DESC NULLS LAST, id ASC NULLS LAST LIMIT 20
"""

STATE_KEYS_SQL = """
SELECT state_key,
       TRY_CAST(split_part(state_key, '-', 1) AS INTEGER) AS month0,
       CASE WHEN strpos(state_key, '-') > 0 THEN substr(state_key, strpos(state_key, '-') + 1) END AS id,
       coalesce(
         CASE WHEN strpos(state_key, '-') > 0 THEN substr(state_key, strpos(state_key, '-') + 1) END = id
         AND TRY_CAST(split_part(state_key, '-', 1) AS INTEGER) = month(month) - 1, false) AS consistent
FROM listing_state
"""

EXPIRED_STATE_SQL = """
SELECT * FROM listing_state WHERE month >= DATE '2023-12-01'
"""
