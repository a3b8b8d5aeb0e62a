"""Which offsets of a topic are stored, as ranges without gaps.

A topic numbers its messages in a row, so what a job has stored of a partition
is one range, or a few where messages are missing or came out of order. Telling
new messages from stored ones by these ranges costs the same however many are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = "topic string, partition int, first bigint, last bigint"
_SOURCE = ["topic", "partition"]


def _block(offset: str | Column) -> Column:
    """65,536 offsets in a row are one block, so that a busy partition is spread over tasks."""
    return F.shiftright(offset, 16)


def not_in_ranges(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` whose offset lies in none of the ``stored`` ranges.

    Only the part of the ranges between the lowest and highest offset of
    ``rows`` is compared, which is nothing for messages read in order.
    """
    spans = rows.groupBy(*_SOURCE).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    near = (
        stored.join(spans, _SOURCE)
        .where("first <= high and last >= low")
        .select(*_SOURCE, F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))
        .withColumn("block", F.explode(F.sequence(_block("first"), _block("last"))))
    )
    r, s = rows.alias("r"), near.alias("s")
    same = [F.col(f"r.{c}") == F.col(f"s.{c}") for c in _SOURCE] + [_block(F.col("r.offset")) == F.col("s.block")]
    return r.join(s, [*same, F.col("r.offset").between(F.col("s.first"), F.col("s.last"))], "left_anti")


def ranges_of(rows: DataFrame) -> DataFrame:
    """The offsets of ``rows``, each given once, as ranges within their blocks."""
    in_block = Window.partitionBy(*_SOURCE, _block("offset")).orderBy("offset")
    return (
        rows.where(F.col("offset").isNotNull())
        .select(*_SOURCE, "offset", _block("offset").alias("block"), (F.col("offset") - F.row_number().over(in_block)).alias("run"))
        .groupBy(*_SOURCE, "block", "run")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .select(*_SOURCE, "first", "last")
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    in_order = Window.partitionBy(*_SOURCE).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("bigint")
    return (
        ranges.withColumn("starts", starts)
        .withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_SOURCE, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(*_SOURCE, "first", "last")
    )
