"""The listing topic as a stream.

The topic is read from Kafka when ``fmt='kafka'`` (the connector jar must be
on the classpath) or from files holding the same envelope columns, such as a
topic export in Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.schemas import TOPIC_SCHEMA

# A row may be 4 days late. Spark drops rows at the watermark itself, so it stays a second behind that.
LATENESS = "4 days 1 second"
LATENESS_SECONDS = 4 * 86_400 + 1


def read_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    topic: str = "rent",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Raw envelopes from the start of the topic, as a streaming DataFrame.

    ``max_files_per_trigger`` (files) and ``max_offsets_per_trigger`` (Kafka)
    bound the size of each micro-batch.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        df = reader.load().select(*TOPIC_SCHEMA.fieldNames())
    else:
        reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(source)
    return df


def watermarked(envelopes: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Envelopes with an event-time watermark on the message timestamp."""
    return envelopes.withWatermark("timestamp", lateness)


def distinct_envelopes(envelopes: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming deliveries with exact redeliveries collapsed.

    A redelivery carries the original timestamp, so it arrives within the
    lateness bound of the original and the deduplication state for a delivery
    can expire once the watermark passes it.
    """
    return watermarked(envelopes, lateness).dropDuplicatesWithinWatermark(
        ["topic", "partition", "offset"]
    )
