"""Intermediate tables and what they leave behind."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import functions as F

from rentwise.workspace import materialize


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    written = materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count())
    for _ in range(50):
        left = shuffle_files() - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert sorted(map(tuple, written.collect())) == [(digit, 100) for digit in range(10)]


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("text"))
    found = materialize(texts.mapInArrow(sizes, "rows long, bytes long")).collect()
    assert sum(batch.rows for batch in found) == 9000
    assert max(batch.bytes for batch in found) < 9 << 20
