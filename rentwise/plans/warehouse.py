"""The listings warehouse: every version of every ad, with the time in which it was shown that way.

A load adds messages to an archive of deliveries, shortens the months they fall
in to runs of equal content, and derives the versions from the runs. Messages may
thus come late, in any order or twice: the table is the same as if all had come at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rentwise.functions.months import utc_month
from rentwise.plans.listing_streams import backfill_archive
from rentwise.sources.state_store import write_state_version
from rentwise.sources.tables import read_table
from rentwise.workspace import fresh_dir

#: What makes a version: an ad that differs in one of these is a new one.
CONTENT = ("title", "description", "url", "location", "date", "price", "furnished", "petsallowed")
_ORDER = ("observed_at", "partition", "offset", "topic")
_RUNS = (
    "id string, title string, description string, url string, location string, date timestamp, price double, "
    "furnished boolean, petsallowed boolean, last_seen timestamp, observations bigint, month date, "
    "first struct<observed_at:timestamp,partition:int,offset:bigint,topic:string>"
)


def _number_runs(rows: DataFrame, order: WindowSpec, name: str) -> DataFrame:
    """Number stretches of equal content from 1 in ``order``; null equals null."""
    content: Column = F.struct(*CONTENT)
    starts = ~content.eqNullSafe(F.lag(content).over(order))
    rows = rows.withColumn("_starts", starts.cast("bigint"))
    return rows.withColumn(name, F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_starts")


def content_runs(observations: DataFrame) -> DataFrame:
    """Observations of an id in a row with equal content, as one row per hour and run.

    The hours keep an ad that is seen very often from filling one task.
    """
    rows = observations.withColumn("hour", F.date_trunc("hour", "observed_at"))
    within = ["month", "id", "hour"]
    return (
        _number_runs(rows, Window.partitionBy(*within).orderBy(*_ORDER), "run")
        .groupBy(*within, "run")
        .agg(
            *[F.any_value(c).alias(c) for c in CONTENT],
            F.min(F.struct(*_ORDER)).alias("first"),
            F.max("observed_at").alias("last_seen"),
            F.count(F.lit(1)).alias("observations"),
        )
        .drop("hour", "run")
    )


def listing_versions(runs: DataFrame) -> DataFrame:
    """One row per version of an id, numbered from 1, with the time until the next one (null: the newest)."""
    versions = (
        _number_runs(runs, Window.partitionBy("id").orderBy("first"), "version")
        .groupBy("id", "version")
        .agg(
            *[F.any_value(c).alias(c) for c in CONTENT],
            F.min("first.observed_at").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("observations").alias("observations"),
        )
    )
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "id", "version", *CONTENT, "valid_from", "last_seen", "valid_to", "observations"
    )


def load_listings(messages: DataFrame, warehouse: str) -> DataFrame:
    """Load topic ``messages`` into the table under ``warehouse``; returns its new version.

    Only the months of ``messages`` are read again from the archive. A load that
    failed is repaired by repeating it.
    """
    spark = messages.sparkSession
    archive = backfill_archive(messages, f"{warehouse}/archive", f"{warehouse}/quarantine")
    months = [r[0] for r in messages.select(utc_month(F.col("timestamp"))).distinct().collect()]
    content_runs(archive.where(F.col("month").isin(months))).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("month").parquet(f"{warehouse}/runs")
    runs = spark.read.schema(_RUNS).parquet(f"{warehouse}/runs")
    return write_state_version(listing_versions(runs), f"{warehouse}/versions", partition_by=())


def listing_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of all ads in the topic, loaded into a new warehouse."""
    return load_listings(read_table(spark, tables_dir, "rent_messages"), fresh_dir(spark, "warehouse"))
