"""Reports on the rental market: asking rents by region, time on the market, rated buildings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions.months import utc_month
from rentwise.operators import listings as L
from rentwise.operators import tracking as T
from rentwise.plans.listings import FLAT_LISTINGS_SQL
from rentwise.plans.ratings import filter_outliers_exact
from rentwise.sources.state_store import write_state_version
from rentwise.sources.tables import read_table
from rentwise.workspace import fresh_dir, materialize


def rents_by_region(flat: DataFrame, locations: DataFrame) -> DataFrame:
    """Ads and median asking rent per month, category and location, sub-locations included.

    An ad counts once a month, by its last version of that month. Ads without
    a category or a known location are left out. The median is a value of the
    data; ads without a price count in ``ads`` only.
    """
    shown = flat.where("id is not null").withColumn("month", utc_month(F.col("polled_at")))
    order = F.struct("polled_at", "poll_id", -F.col("position"))
    last = (
        shown.groupBy("month", "id")
        .agg(F.max_by(F.struct("price", "location_id", "category_id"), order).alias("v"))
        .select("month", "v.*")
        .where("category_id is not null")
    )
    # Most ads share a few locations, which a shuffle join would send to one task each.
    regions = L.small_side(L.ancestors(locations, "location_id"))
    price = F.when(~F.isnan("price"), F.col("price"))
    counted = (
        last.withColumn("price", price)
        .join(regions, "location_id")
        .groupBy("month", F.col("ancestor").alias("location_id"), "category_id")
        .agg(
            F.count(F.lit(1)).alias("ads"),
            F.count("price").alias("priced"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").cast("double").alias("median_price"),
        )
    )
    return counted.join(locations.select("location_id", "name"), "location_id").select(
        "month", "location_id", "category_id", "name", "ads", "priced", "median_price"
    )


def monthly_rents_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the rental market month by month in every region."""
    flat = L.flatten_listings(read_table(spark, tables_dir, "search_pages"))
    return rents_by_region(flat, read_table(spark, tables_dir, "ad_locations"))


def market_spells(sightings: DataFrame, gone: DataFrame) -> DataFrame:
    """Spells on the market, from sightings and checks that found the ad gone (``id``, ``observed_at``).

    A spell ends when the ad is found gone, or when it isn't seen for so long
    that the tracker forgets it. At equal times sightings come first. Only the
    rows where a spell begins or ends reach the last window, so an ad seen
    very often is no burden there.
    """
    events = sightings.select("id", "observed_at", F.lit(0).alias("partition")).union(
        gone.select("id", "observed_at", F.lit(1).alias("partition"))
    )
    events = events.where("id is not null").distinct().withColumn("offset", F.lit(0).cast("long"))
    events = materialize(events.withColumn("month", utc_month(F.col("observed_at"))), "market-events")
    prev = F.col("prev")
    is_gone, after_sighting = F.col("partition") == 1, F.coalesce(prev["partition"] == 0, F.lit(False))
    forgotten = prev["month"] < F.add_months("month", 1 - T.RETENTION_MONTHS)
    edges = T.with_previous(events, "id", ["month"]).where(
        F.when(is_gone, after_sighting).otherwise(~after_sighting | forgotten)
    )
    by_time = Window.partitionBy("id").orderBy("observed_at", "partition")
    following = F.lead(F.struct("observed_at", is_gone.alias("gone"), prev["observed_at"].alias("seen"))).over(by_time)
    latest = events.where("partition = 0").groupBy("id").agg(F.max("observed_at").alias("_latest"))
    first, last = F.col("first_seen"), F.col("last_seen")
    return (
        edges.select("id", F.col("observed_at").alias("first_seen"), is_gone.alias("_gone"), following.alias("next"))
        .where("not _gone")
        .join(latest, "id")
        .withColumn("last_seen", F.coalesce("next.seen", "_latest"))
        .select(
            "id", "first_seen", "last_seen",
            F.floor((F.unix_micros(last) - F.unix_micros(first)) / 86_400_000_000).cast("long").alias("days"),
            F.when(F.col("next.gone"), F.col("next.observed_at")).alias("gone_at"),
        )
    )


def listing_market_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each listing appeared, was last seen and was found gone."""
    checks = read_table(spark, tables_dir, "ad_refreshes").withColumnsRenamed({"ad_id": "id", "checked_at": "observed_at"})
    seen = L.observations(read_table(spark, tables_dir, "rent_messages"), dedupe=False).select("id", "observed_at")
    seen = seen.union(T.successful_refreshes(checks).select("id", "observed_at"))
    return market_spells(seen, checks.where("http_status in (404, 410)"))


def address_key(address: Column) -> Column:
    """An address without regard to letter case and white space; null if blank."""
    plain = F.trim(F.regexp_replace(F.lower(address), r"(?U)\s+", " "))
    return F.when(plain != "", plain)


def rate_listings(obs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Last observation of every listing with the ratings of the buildings at its address.

    A listing's address is its location up to the first comma. Listings
    without a rated building stay, with counts of 0.
    """
    last = (
        obs.groupBy("id")
        .agg(F.max_by(F.struct("observed_at", "price", "location"), F.struct(*T.ORDER)).alias("l"))
        .select("id", "l.*")
        .withColumn("_address", address_key(F.substring_index("location", ",", 1)))
    )
    scores = (
        ratings.withColumn("_address", address_key(F.col("SITE_ADDRESS")))
        .where("_address is not null")
        .groupBy("_address")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("RSN").alias("buildings"),
            F.avg("SCORE").alias("mean_score"),
        )
    )
    return last.join(scores, "_address", "left").select(
        "id", "observed_at", "price", "location",
        F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"),
        F.coalesce("buildings", F.lit(0)).cast("long").alias("buildings"),
        "mean_score",
    )


def run_rated_listings(obs: DataFrame, ratings: DataFrame, output_root: str) -> DataFrame:
    """Write the rated listings as the new current version under ``output_root``; returns the rows written."""
    return write_state_version(rate_listings(obs, ratings), output_root, partition_by=())


def rated_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current listing with the evaluation scores of the building at its address."""
    obs = L.observations(read_table(spark, tables_dir, "rent_messages"), dedupe=False)
    return run_rated_listings(obs, filter_outliers_exact(spark, tables_dir), fresh_dir(spark, "rated-listings"))


# Reference SQL (DuckDB) over the stored tables, registered as views by name.
RENTS_BY_REGION_SQL = f"""
WITH RECURSIVE regions(location_id, ancestor) AS (
  SELECT location_id, location_id FROM ad_locations
  UNION
  SELECT r.location_id, p.location_id
  FROM regions r JOIN ad_locations l ON l.location_id = r.ancestor JOIN ad_locations p ON p.location_id = l.parent_id
), versions AS (
  SELECT CAST(date_trunc('month', polled_at AT TIME ZONE 'UTC') AS DATE) AS month, *
  FROM ({FLAT_LISTINGS_SQL}) f WHERE id IS NOT NULL
), last AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY polled_at DESC, poll_id DESC, position) = 1
)
SELECT month, ancestor AS location_id, category_id, any_value(a.name) AS name, count(*) AS ads,
       count(price) FILTER (WHERE NOT isnan(price)) AS priced,
       quantile_disc(price, 0.5) FILTER (WHERE NOT isnan(price)) AS median_price
FROM last JOIN regions USING (location_id) JOIN ad_locations a ON a.location_id = ancestor
WHERE category_id IS NOT NULL
GROUP BY month, ancestor, category_id
"""
