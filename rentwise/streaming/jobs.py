"""Streaming queries of the listing consumer and their runners.

Each output is its own streaming query with its own checkpoint, so outputs
can be restarted, replayed or added independently. Runners use the
``availableNow`` trigger: they process everything the source holds, in as many
micro-batches as the source limits allow, and stop; running them again
resumes from the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentwise.functions.jsontext import fingerprint
from rentwise.functions.months import state_key, utc_date, utc_month
from rentwise.operators.listings import DELIVERY, decode_messages
from rentwise.schemas import TOPIC_SCHEMA
from rentwise.sources.state_store import has_months, latest_months, read_months, write_months
from rentwise.streaming import offsets, tracker
from rentwise.streaming.closed_days import ClosedDays
from rentwise.streaming.topic import (
    LATENESS_SECONDS,
    distinct_envelopes,
    read_topic,
    watermarked,
)

MONTH_SECONDS = 31 * 86_400


@dataclass
class TopicSource:
    """Where and how to read the listing topic."""

    location: str
    fmt: str = "parquet"
    max_files_per_trigger: int | None = None
    topic: str = "rent"
    max_offsets_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_topic(
            spark, self.location, self.fmt, topic=self.topic,
            max_files_per_trigger=self.max_files_per_trigger,
            max_offsets_per_trigger=self.max_offsets_per_trigger,
        )


ARCHIVE_COLUMNS = (
    "topic", "partition", "offset", "observed_at", "id", "title", "description", "url",
    "location", "date", "price", "furnished", "petsallowed", "month",
)


def decoded_stream(envelopes: DataFrame) -> DataFrame:
    """Distinct deliveries of a watermarked stream, decoded, with ``observed_at`` and ``month``."""
    return (
        decode_messages(distinct_envelopes(envelopes))
        .withColumn("observed_at", F.col("timestamp"))
        .withColumn("month", utc_month(F.col("timestamp")))
    )


def archive_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("valid")).select(*ARCHIVE_COLUMNS)


def quarantine_stream(envelopes: DataFrame) -> DataFrame:
    """Distinct deliveries that cannot be decoded. Only they are held against each other, not the whole topic."""
    invalid = decode_messages(watermarked(envelopes)).where(~F.col("valid"))
    return quarantine_rows(invalid.dropDuplicatesWithinWatermark(list(DELIVERY)))


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("valid")).select(
        *DELIVERY, F.col("timestamp").alias("observed_at"), "key", "value", "reason"
    )


def first_seen_stream(envelopes: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """(month, id) of each listing's first sighting per UTC month, emitted once.

    The deduplication key holds until the watermark is a month plus the
    lateness past the key's first row, so late rows of that month still find
    it and a key is never emitted twice.
    """
    delay = f"{lateness_seconds + MONTH_SECONDS} seconds"
    decoded = decode_messages(watermarked(envelopes, delay))
    return (
        decoded.where(F.col("valid"))
        # The rest of the message would travel along, since rows are dropped whole.
        .select(utc_month(F.col("timestamp")).alias("month"), "id", "timestamp")
        .dropDuplicatesWithinWatermark(["month", "id"])
        .select("month", "id")
    )


def _start(
    df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (), continuous: bool = False
) -> StreamingQuery:
    """Start an append-mode query writing Parquet files at ``path``."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.option("path", path).partitionBy(*partition_by)
    return (w.trigger(processingTime="15 seconds") if continuous else w.trigger(availableNow=True)).start()


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


@dataclass
class ConsumerPaths:
    """Output and checkpoint folders of the consumer's streaming queries.

    ``updates_kafka`` (``<bootstrap servers>/<topic>``) also sends the update
    messages to a Kafka topic.
    """

    output_root: str
    checkpoint_root: str
    updates_kafka: str | None = None

    def out(self, name: str) -> str:
        return os.path.join(self.output_root, name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.checkpoint_root, name)


def _stored_envelopes(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(root)


def topic_copy_batch(root: str, ranges_root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing the deliveries that no earlier micro-batch stored.

    What is stored is known by ranges of offsets, kept per micro-batch under
    ``ranges_root``, so no stored message is read again and no row is lost,
    however late. Each micro-batch has its own folders, which a replay writes again.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(*TOPIC_SCHEMA.fieldNames()).dropDuplicates(list(DELIVERY)).persist()
        try:
            ranges = offsets.ranges_of(new)
            target = os.path.join(root, f"batch={batch_id}")
            if batch_id == 0:
                new.write.mode("overwrite").parquet(target)
            else:
                stored = spark.read.schema(offsets.RANGES).parquet(os.path.join(ranges_root, str(batch_id - 1)))
                offsets.not_in_ranges(new, stored).write.mode("overwrite").parquet(target)
                ranges = ranges.unionByName(stored)
            offsets.merge_ranges(ranges).write.mode("overwrite").parquet(os.path.join(ranges_root, str(batch_id)))
        finally:
            new.unpersist()

    return apply


def run_topic_copy(spark: SparkSession, source: TopicSource, paths: ConsumerPaths) -> DataFrame:
    """Distinct envelopes of the topic, persisted as Parquet; returns the persisted rows."""
    root = paths.out("envelopes")
    q = (
        source.read(spark).writeStream.foreachBatch(topic_copy_batch(root, paths.out("envelope_ranges")))
        .option("checkpointLocation", paths.checkpoint("envelopes"))
        .trigger(availableNow=True)
        .start()
    )
    _await([q])
    return _stored_envelopes(spark, root).drop("batch")


def run_first_seen(spark: SparkSession, source: TopicSource, paths: ConsumerPaths) -> DataFrame:
    q = _start(first_seen_stream(source.read(spark)), paths.out("first_seen"),
               paths.checkpoint("first_seen"))
    _await([q])
    return spark.read.schema("month date, id string").parquet(paths.out("first_seen"))


def run_closed_days(
    spark: SparkSession, days: ClosedDays, rows: DataFrame, checkpoint: str, complete: bool = False
) -> DataFrame:
    """Process what the source holds; ``complete`` says that the input ends there. Returns all results so far."""
    _await([days.start(rows, checkpoint)])
    return days.release(spark) if complete else days.results(spark)


def run_price_changes(
    spark: SparkSession, source: TopicSource, paths: ConsumerPaths, complete: bool = False
) -> DataFrame:
    """Price changes of the days that are closed, or of all if the input is ``complete``."""
    days = tracker.price_change_days(paths.out("price_change_days"), paths.out("price_changes"))
    rows = tracker.sightings(source.read(spark))
    return run_closed_days(spark, days, rows, paths.checkpoint("price_changes"), complete)


def run_tracker(
    spark: SparkSession,
    topic: DataFrame,
    refreshes: DataFrame,
    state: str,
    sink: str,
    checkpoint: str,
    complete: bool = False,
) -> DataFrame:
    """Run the listing tracker over two streams, topic messages and re-fetches; returns all updates so far.

    ``state`` holds the live keys, ``sink`` the updates; both start empty and
    go on from run to run.
    """
    rows = tracker.sightings(topic).unionByName(tracker.refreshed(refreshes))
    return run_closed_days(spark, tracker.tracker_days(state, sink), rows, checkpoint, complete)


ARCHIVE_SCHEMA = (
    "topic string, partition int, offset bigint, observed_at timestamp, id string, title string, "
    "description string, url string, location string, date timestamp, price double, "
    "furnished boolean, petsallowed boolean, month date"
)
QUARANTINE_SCHEMA = (
    "topic string, partition int, offset bigint, observed_at timestamp, key binary, "
    "value binary, reason string"
)


def run_archive(spark: SparkSession, source: TopicSource, paths: ConsumerPaths) -> DataFrame:
    """Valid deliveries to the month-partitioned archive, invalid ones to quarantine."""
    qs = [
        _start(archive_rows(decoded_stream(source.read(spark))), paths.out("archive"),
               paths.checkpoint("archive"), partition_by=("month",)),
        _start(quarantine_stream(source.read(spark)), paths.out("quarantine"),
               paths.checkpoint("quarantine")),
    ]
    _await(qs)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(paths.out("archive")).select(*ARCHIVE_COLUMNS)


def run_quarantine_counts(spark: SparkSession, source: TopicSource, paths: ConsumerPaths) -> DataFrame:
    """Distinct quarantined deliveries per UTC day and reason.

    The stream only notes each delivery that cannot be decoded, without a
    watermark, so a message counts on its own day however late it comes. The
    few notes are counted when read, where redeliveries collapse even if they
    came in different micro-batches or runs.
    """
    notes = decode_messages(source.read(spark)).where(~F.col("valid")).select(
        *DELIVERY, utc_date(F.col("timestamp")).alias("day"), "reason"
    )
    _await([_start(notes, paths.out("quarantine_notes"), paths.checkpoint("quarantine_notes"))])
    schema = "topic string, partition int, offset bigint, day date, reason string"
    return (
        spark.read.schema(schema).parquet(paths.out("quarantine_notes"))
        .dropDuplicates(list(DELIVERY))
        .groupBy("day", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def start_consumer(
    spark: SparkSession, source: TopicSource, paths: ConsumerPaths, continuous: bool = False
) -> list[StreamingQuery]:
    """Start the consumer's four queries: quarantine, archive, first sightings and updates.

    Each has its own checkpoint. ``continuous`` keeps them running with a
    15-second trigger, the producer's polling interval; otherwise they process
    what is available and stop.
    """
    return [
        _start(quarantine_stream(source.read(spark)), paths.out("quarantine"),
               paths.checkpoint("quarantine"), continuous=continuous),
        _start(archive_rows(decoded_stream(source.read(spark))), paths.out("archive"),
               paths.checkpoint("archive"), partition_by=("month",), continuous=continuous),
        _start(first_seen_stream(source.read(spark)), paths.out("first_seen"),
               paths.checkpoint("first_seen"), continuous=continuous),
        _updates(paths).start(
            tracker.sightings(source.read(spark), with_value=True), paths.checkpoint("updates"), continuous
        ),
    ]


def _updates(paths: ConsumerPaths) -> ClosedDays:
    def to_kafka(messages: DataFrame) -> None:
        servers, topic = paths.updates_kafka.rsplit("/", 1)
        out = messages.select("key", "value").write.format("kafka")
        out.option("kafka.bootstrap.servers", servers).option("topic", topic).save()

    return tracker.update_days(paths.out("update_days"), paths.out("updates"), to_kafka if paths.updates_kafka else None)


def run_consumer(spark: SparkSession, source: TopicSource, paths: ConsumerPaths, complete: bool = False) -> DataFrame:
    """Run the consumer over what the source holds; returns the update messages written so far.

    Updates of the last 4 days wait for late messages, unless the input is ``complete``.
    """
    _await(start_consumer(spark, source, paths))
    return _updates(paths).release(spark) if complete else _updates(paths).results(spark)


def state_upsert_batch(state_root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function applying each micro-batch to a month-scoped state store.

    Each (month, id) holds the fingerprint and time of its latest observation
    by event time: a new key is inserted, an existing key takes a newer
    observation's fingerprint and time and keeps its month, and a late row never
    overwrites a newer one, so the result does not depend on batch boundaries.
    Only the months the batch touches are read and rewritten, as version
    ``batch id + 1``, on top of the version before; a replayed batch finds its
    version committed and writes nothing, so the store is exactly-once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if has_months(spark, state_root, batch_id + 1):
            return
        order = F.struct("timestamp", "partition", "offset")
        last = (
            batch.groupBy("month", "id")
            .agg(F.max_by(F.struct("timestamp", "price"), order).alias("l"))
            .select("month", "id", F.col("l.timestamp").alias("observed_at"), F.col("l.price").alias("price"))
            .withColumn("fingerprint", fingerprint(F.col("id"), F.col("price")))
            .drop("price")
        ).persist()
        try:
            months = [r[0] for r in last.select("month").distinct().collect()]
            cols = ["month", "id", "fingerprint", "observed_at"]
            base = read_months(spark, state_root, batch_id, months).select(*cols)
            merged = (
                base.withColumn("_p", F.lit(0))
                .unionByName(last.select(*cols).withColumn("_p", F.lit(1)))
                .groupBy("month", "id")
                .agg(
                    F.max_by(F.struct("fingerprint", "observed_at"), F.struct("observed_at", "_p")).alias("v")
                )
            )
            new_months = merged.select(
                state_key(F.col("month"), F.col("id")).alias("state_key"), "month", "id", "v.*"
            )
            write_months(new_months, state_root, batch_id + 1, batch_id)
        finally:
            last.unpersist()

    return apply


def run_state_upsert(
    spark: SparkSession,
    source: TopicSource,
    initial_state: DataFrame,
    state_root: str,
    checkpoint: str,
) -> DataFrame:
    """Maintain the fingerprint state table from the stream; returns the current state.

    An empty store is first seeded with ``initial_state`` as version 0.
    """
    if latest_months(spark, state_root) is None:
        write_months(initial_state.select("state_key", "month", "id", "fingerprint", "observed_at"), state_root, 0)
    decoded = decoded_stream(source.read(spark)).where(F.col("valid"))
    q = (
        decoded.select("month", "id", "timestamp", "partition", "offset", "price")
        .writeStream.foreachBatch(state_upsert_batch(state_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _await([q])
    return read_months(spark, state_root, latest_months(spark, state_root))
