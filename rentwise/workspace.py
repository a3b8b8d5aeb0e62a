"""Where jobs put intermediate tables, stream checkpoints and outputs.

Jobs take explicit paths. When a caller leaves them out, they are placed under
the shared folder the session names in ``spark.checkpoint.dir``. Only a local
session may fall back to a fresh temporary folder, since on a cluster a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings while a table is written: shuffle files go when the query ends, and
#: rows go to Python in batches small enough for several tasks in one executor.
_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions if unset."""
    root = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rentwise-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used where a plan reads the same intermediate result in several branches
    or rounds: it is computed once, and the lineage is cut, so a lost executor
    re-reads the written table instead of recomputing it. Parquet keeps it
    columnar and compressed, and later reads prune columns. Nothing reads the
    shuffles behind it again, so their files go at once instead of whenever the
    driver collects garbage. Python steps get their rows in batches of up to 8 MB,
    since long texts by the ten thousand fill an executor's memory.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    before = {name: spark.conf.get(name) for name in _WRITING}
    for name, value in _WRITING.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.parquet(path)
