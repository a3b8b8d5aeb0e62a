"""Streams whose rows depend on each other, processed one closed day of event time after another.

Rows may arrive up to 4 days late. Every micro-batch therefore only stores its
rows by their UTC day. A day is closed once the latest row of each kind is 4
days past its end: nothing can be added to it any more, so it is processed in
order of event time by batch operators, with a table of what earlier days left
behind. Results don't depend on how rows were cut into micro-batches, no task has
to hold all rows of a key, and a micro-batch reads only the days that it closes.

A folder has ``rows/day=/batch=`` (stored rows), ``state/<batch>`` (what is known
up to the closed days) and ``progress/<batch>``, written last: a micro-batch that
is repeated after a failure finds what the one before it left and writes the
same folders again. Results are appended to the sink as ``part=<batch>``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.months import utc_date

LATENESS = dt.timedelta(days=4)
_PROGRESS = "closed date, state string, latest map<string,timestamp>"

#: Rows of days in a row, what earlier days left (None at first) and the first day that stays open
#: (None: all are processed) to results and what is left now.
Step = Callable[[DataFrame, DataFrame | None, dt.date | None], tuple[DataFrame, DataFrame]]


@dataclass
class ClosedDays:
    """One job on closed days: its folder, sink, step and what it reads.

    Rows have ``kind`` and ``observed_at``; no day closes before every one of
    ``kinds`` has passed it. ``key`` names the columns that identify a result.
    """

    root: str
    sink: str
    step: Step
    rows_schema: str
    state_schema: str
    result_schema: str
    kinds: Sequence[str]
    key: Sequence[str]
    #: Also given each piece of results once it is in the sink; after a failure it may be given a piece again.
    forward: Callable[[DataFrame], None] | None = None

    def start(self, rows: DataFrame, checkpoint: str, continuous: bool = False):
        """Start the stream; it stops when the source is drained unless ``continuous``."""
        writer = rows.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
        return (writer.trigger(processingTime="15 seconds") if continuous else writer.trigger(availableNow=True)).start()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and process the days that it closes."""
        spark = batch.sparkSession
        closed, state, latest = self._progress(spark, batch_id - 1)
        batch = batch.withColumn("day", utc_date(F.col("observed_at"))).withColumn("batch", F.lit(batch_id)).persist()
        try:
            batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(
                f"{self.root}/rows"
            )
            for kind, at in batch.groupBy("kind").agg(F.unix_micros(F.max("observed_at"))).collect():
                at = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=at)
                latest[kind] = max(at, latest.get(kind, at))
        finally:
            batch.unpersist()
        if all(kind in latest for kind in self.kinds):
            until = (min(latest[kind] for kind in self.kinds) - LATENESS).date()
            days = self._days(spark, closed, until)
            if days:
                results, left = self.step(self._rows(spark, days), self._state(spark, state), until)
                state = str(batch_id)
                left.write.mode("overwrite").parquet(f"{self.root}/state/{state}")
                self._append(results, str(batch_id), closed)
                closed = until
        row = spark.createDataFrame([(closed, state, latest)], _PROGRESS)
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/progress/{batch_id}")

    def release(self, spark: SparkSession) -> DataFrame:
        """When the input has ended, append the results of the days that are still open; returns all results.

        The days stay open. If more input comes after all, a later run goes on
        as if nothing had been released, but appends no result again.
        """
        last = max((int(name) for name in _folders(spark, f"{self.root}/progress")), default=-1)
        closed, state, _ = self._progress(spark, last)
        days = self._days(spark, closed, None)
        if days:
            results, _ = self.step(self._rows(spark, days), self._state(spark, state), None)
            self._append(results, f"open-{last}-{max(days)}", closed)
        return self.results(spark)

    def results(self, spark: SparkSession) -> DataFrame:
        """Everything in the sink."""
        names = _folders(spark, self.sink)
        paths = [f"{self.sink}/{name}" for name in names]
        return spark.read.schema(self.result_schema).parquet(*paths) if paths else spark.createDataFrame([], self.result_schema)

    def _append(self, results: DataFrame, name: str, closed: dt.date | None) -> None:
        spark, target = results.sparkSession, f"part={name}"
        released = [
            f"{self.sink}/{part}"
            for part in _folders(spark, self.sink)
            if part.startswith("part=open-") and part != target and (not closed or part[-10:] >= closed.isoformat())
        ]
        if released:
            known = spark.read.schema(self.result_schema).parquet(*released).select(*self.key)
            results = results.join(known, list(self.key), "left_anti")
        results.write.mode("overwrite").parquet(f"{self.sink}/{target}")
        if self.forward:
            self.forward(spark.read.schema(self.result_schema).parquet(f"{self.sink}/{target}"))

    def _progress(self, spark: SparkSession, batch_id: int) -> tuple[dt.date | None, str | None, dict]:
        if batch_id < 0:
            return None, None, {}
        row = spark.read.schema(_PROGRESS).parquet(f"{self.root}/progress/{batch_id}").select(
            "closed", "state", F.transform_values("latest", lambda _, at: F.unix_micros(at)).alias("latest")
        ).first()
        start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return row.closed, row.state, {k: start + dt.timedelta(microseconds=v) for k, v in row.latest.items()}

    def _days(self, spark: SparkSession, since: dt.date | None, until: dt.date | None) -> list[str]:
        days = [name.removeprefix("day=") for name in _folders(spark, f"{self.root}/rows")]
        return [d for d in days if (not since or d >= since.isoformat()) and (not until or d < until.isoformat())]

    def _rows(self, spark: SparkSession, days: list[str]) -> DataFrame:
        return spark.read.schema(self.rows_schema).parquet(*[f"{self.root}/rows/day={day}/*" for day in days])

    def _state(self, spark: SparkSession, name: str | None) -> DataFrame | None:
        return spark.read.schema(self.state_schema).parquet(f"{self.root}/state/{name}") if name else None


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path``, sorted, without those of unfinished writes."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(found):
        return []
    names = [s.getPath().getName() for s in files.listStatus(found) if s.isDirectory()]
    return sorted(n for n in names if n[0] not in "._")
