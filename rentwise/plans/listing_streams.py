"""Streaming listing queries over a stored topic table, run to completion.

Each query streams ``rent_messages`` from a fresh checkpoint under the
session's checkpoint folder, waits until everything available is processed,
and returns what the sink holds. The archive backfill is the batch twin of
the streaming archive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.months import utc_month
from rentwise.operators.listings import DELIVERY, decode_messages, distinct_deliveries
from rentwise.sources.tables import read_table, table_path
from rentwise.streaming import jobs
from rentwise.workspace import fresh_dir, materialize


def replay_setup(
    spark: SparkSession, tables_dir: str, name: str
) -> tuple[jobs.TopicSource, jobs.ConsumerPaths]:
    """A topic source over the stored ``rent_messages`` table, and fresh output and checkpoint
    folders for one run of job ``name``."""
    run = fresh_dir(spark, name)
    source = jobs.TopicSource(as_glob(table_path(tables_dir, "rent_messages")))
    return source, jobs.ConsumerPaths(os.path.join(run, "out"), os.path.join(run, "checkpoints"))


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``; file stream sources read directories or globs."""
    head, tail = os.path.split(path)
    return os.path.join(head, f"[{tail[0]}]{tail[1:]}")


def read_listing_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct envelopes of the topic as a stream from its earliest offsets persists them."""
    source, paths = replay_setup(spark, tables_dir, "topic-copy")
    return jobs.run_topic_copy(spark, source, paths)


def stream_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(month, id) keys of first sightings, found by a streaming deduplication."""
    source, paths = replay_setup(spark, tables_dir, "first-seen")
    return jobs.run_first_seen(spark, source, paths)


def stream_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change in the topic, found by the stream."""
    source, paths = replay_setup(spark, tables_dir, "price-changes")
    return jobs.run_price_changes(spark, source, paths, complete=True)


def listing_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's update messages; it also archives, quarantines and finds first sightings."""
    source, paths = replay_setup(spark, tables_dir, "consumer")
    return jobs.run_consumer(spark, source, paths, complete=True)


def listing_tracker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates of the tracker, run from an empty state over the topic and the log of re-fetches."""
    source, paths = replay_setup(spark, tables_dir, "tracker")
    refreshes = spark.readStream.schema(read_table(spark, tables_dir, "ad_refreshes").schema).parquet(
        as_glob(table_path(tables_dir, "ad_refreshes"))
    )
    return jobs.run_tracker(
        spark, source.read(spark), refreshes, paths.out("state"), paths.out("updates"), paths.checkpoint("tracker"), complete=True
    )


def archive_listings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month-partitioned archive written by the streaming archiver."""
    source, paths = replay_setup(spark, tables_dir, "archive-stream")
    return jobs.run_archive(spark, source, paths)


def stream_quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that could not be decoded, per UTC day and reason, to watch the producer's health."""
    source, paths = replay_setup(spark, tables_dir, "quarantine-counts")
    return jobs.run_quarantine_counts(spark, source, paths)


def stream_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint state after the stream's micro-batches are applied to the dump."""
    source, paths = replay_setup(spark, tables_dir, "state-upsert")
    initial = read_table(spark, tables_dir, "listing_state").select(
        "state_key", "month", "id", "fingerprint", "observed_at"
    )
    return jobs.run_state_upsert(
        spark, source, initial, paths.out("state"), paths.checkpoint("state")
    )


def backfill_archive(envelopes: DataFrame, archive_path: str, quarantine_path: str) -> DataFrame:
    """Merge a batch of topic rows into the month-partitioned archive by delivery.

    Deliveries already archived are skipped (an anti-join restricted to the
    months present in the batch, so partition pruning limits what is read),
    and the rest are appended; a rerun over overlapping input adds nothing.
    Invalid deliveries are merged into the quarantine table the same way.
    """
    spark = envelopes.sparkSession
    # Decoded once: the month list, the archive merge and the quarantine merge
    # all read it.
    decoded = materialize(
        decode_messages(distinct_deliveries(envelopes))
        .withColumn("month", utc_month(F.col("timestamp")))
        .withColumn("observed_at", F.col("timestamp"))
        .select(*jobs.ARCHIVE_COLUMNS, "valid", "timestamp", "key", "value", "reason")
    )
    valid = decoded.where(F.col("valid")).select(*jobs.ARCHIVE_COLUMNS)
    invalid = jobs.quarantine_rows(decoded)
    if _exists(spark, archive_path):
        months = [r[0] for r in valid.select("month").distinct().collect()]
        have = (
            spark.read.schema(jobs.ARCHIVE_SCHEMA).parquet(archive_path)
            .where(F.col("month").isin(months))
            .select("month", *DELIVERY)
        )
        valid = valid.join(have, ["month", *DELIVERY], "left_anti")
    valid.write.mode("append").partitionBy("month").parquet(archive_path)
    if _exists(spark, quarantine_path):
        seen = spark.read.schema(jobs.QUARANTINE_SCHEMA).parquet(quarantine_path).select(*DELIVERY)
        invalid = invalid.join(seen, list(DELIVERY), "left_anti")
    invalid.write.mode("append").parquet(quarantine_path)
    return spark.read.schema(jobs.ARCHIVE_SCHEMA).parquet(archive_path).select(*jobs.ARCHIVE_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def archive_listings_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the archive from the whole topic table, twice; the second run adds nothing."""
    run = fresh_dir(spark, "archive-batch")
    messages = read_table(spark, tables_dir, "rent_messages")
    backfill_archive(messages, os.path.join(run, "archive"), os.path.join(run, "quarantine"))
    return backfill_archive(messages, os.path.join(run, "archive"), os.path.join(run, "quarantine"))
