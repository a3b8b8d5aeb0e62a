"""The raw zone: fetched payloads stored byte for byte under their object keys.

The zone is a Parquet table partitioned by ``object_key`` holding the URL,
fetch time, length, SHA-256 and the payload bytes. Landing overwrites only the
partitions of the keys it writes (dynamic partition overwrite), so a rerun
replaces the same keys and leaves every other object in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.workspace import materialize

# Most selected resources, or object keys, broadcast against the downloads.
BROADCAST_MAX_RESOURCES = 100_000

RAW_SCHEMA = (
    "url string, fetched_at timestamp, length bigint, sha256 string, content binary, object_key string"
)


def latest_downloads(resources: DataFrame, downloads: DataFrame) -> DataFrame:
    """Which download each object key takes: the latest successful one of a selected resource.

    Ties on fetch time go to the smaller URL. No payload is read: the choice
    needs only URLs and times, and comes to one small row per key, written once.
    ``copies`` counts the downloads with that URL and time.
    """
    wanted = resources.select("object_key", "url").distinct()
    if wanted.count() <= BROADCAST_MAX_RESOURCES:
        wanted = F.broadcast(wanted)
    found = downloads.where(F.col("http_status") == 200).select("url", "fetched_at").join(wanted, "url")
    rank = F.struct((-F.unix_micros("fetched_at")).alias("newest"), F.col("url"))
    chosen = (
        found.groupBy("object_key", "url", "fetched_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("object_key")
        .agg(F.min_by(F.struct("url", "fetched_at", "copies"), rank).alias("d"))
    )
    return materialize(chosen.select("object_key", "d.*"), "chosen-downloads")


def payloads_of(chosen: DataFrame, downloads: DataFrame) -> DataFrame:
    """The chosen downloads with their payloads, which are joined where they are read.

    Of several downloads with the same URL and time, the one with the smallest digest counts.
    """
    if chosen.count() <= BROADCAST_MAX_RESOURCES:
        chosen = F.broadcast(chosen)
    d, c = downloads.where(F.col("http_status") == 200).alias("d"), chosen.alias("c")
    same = (F.col("d.url") == F.col("c.url")) & F.col("d.fetched_at").eqNullSafe(F.col("c.fetched_at"))
    payloads = d.join(c, same).select(
        "c.object_key",
        "c.url",
        "c.fetched_at",
        F.length("d.body").cast("bigint").alias("length"),
        F.sha2("d.body", 256).alias("sha256"),
        F.col("d.body").alias("content"),
        "c.copies",
    )
    single = payloads.where("copies = 1").drop("copies")
    if chosen.where("copies > 1").isEmpty():
        return single
    row = F.struct(*single.columns[1:])
    repeated = payloads.where("copies > 1").groupBy("object_key").agg(F.min_by(row, "sha256").alias("p"))
    return single.unionByName(repeated.select("object_key", "p.*"))


def land(payloads: DataFrame, raw_zone: str) -> None:
    """Write payloads under their keys, replacing only those keys."""
    (
        payloads.select("url", "fetched_at", "length", "sha256", "content", "object_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("object_key")
        .parquet(raw_zone)
    )


def read_raw_zone(spark: SparkSession, raw_zone: str) -> DataFrame:
    """All objects of the raw zone."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_zone).select(
        "object_key", "url", "fetched_at", "length", "sha256", "content"
    )


def land_raw(resources: DataFrame, downloads: DataFrame, raw_zone: str) -> DataFrame:
    """Land the latest download of every selected resource; returns the landed objects."""
    chosen = latest_downloads(resources, downloads)
    land(payloads_of(chosen, downloads), raw_zone)
    return read_raw_zone(resources.sparkSession, raw_zone).join(chosen.select("object_key"), "object_key", "left_semi")
