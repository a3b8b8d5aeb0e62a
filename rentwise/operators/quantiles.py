"""Quartiles of numeric columns: exact, sketched, or the range extremes.

Exact quartiles come from one scan of the input: every (column, value) pair is
counted, combined in the map tasks, so a value that fills a third of a column is
one row afterwards. A small result is decided on the driver. A large one is
sorted into ranges; the totals of the ranges tell which of them holds a wanted
position, and running counts within that range alone find the value. No task
sees more than one range, and only range totals and results reach the driver.

Positions are 1-based over the non-null, non-NaN values sorted ascending; the
q-quantile is the value at position ``ceil(q * n)``. Infinities are ordinary
values.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.workspace import materialize

# Most distinct (column, value) pairs decided on the driver.
MAX_COLLECT = 50_000


def valid_value(c: Column) -> Column:
    """The value as double, or null when it is null or NaN."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def rank_of(q: float, n: int) -> int:
    """1-based position of the q-quantile among ``n`` sorted values: ceil(q * n)."""
    return max(1, min(n, math.ceil(q * n)))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], max_collect: int = MAX_COLLECT
) -> dict[str, tuple[int, int, list[float] | None]]:
    """(rows, n, quantiles) of every column from one scan; the quantiles are None when n is 0."""
    pairs = [
        F.struct(F.lit(i).alias("column"), valid_value(F.col(f"`{c}`")).alias("value")) for i, c in enumerate(columns)
    ]
    counts = df.select(F.inline(F.array(*pairs))).groupBy("column", "value").agg(F.count(F.lit(1)).alias("times"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        few = counts.limit(max_collect + 1).collect()
        if len(few) <= max_collect:
            return {c: _quantiles_of([r for r in few if r.column == i], probabilities) for i, c in enumerate(columns)}
        ranges = counts.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id())
        return _quantiles_in_ranges(materialize(ranges, "value-ranges"), columns, probabilities)
    finally:
        counts.unpersist()


def _quantiles_of(counts: list, probabilities: Sequence[float]) -> tuple[int, int, list[float] | None]:
    """(rows, n, quantiles) of one column from the counts of all its values."""
    valid = sorted((r.value, r.times) for r in counts if r.value is not None)
    upto = list(itertools.accumulate(times for _, times in valid))
    rows, n = sum(r.times for r in counts), upto[-1] if upto else 0
    return rows, n, [valid[bisect.bisect_left(upto, rank_of(p, n))][0] for p in probabilities] if n else None


def _quantiles_in_ranges(
    ranges: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple[int, int, list[float] | None]]:
    """As ``exact_quantiles``, from counted values that are numbered by the range they lie in."""
    valid = F.col("value").isNotNull()
    totals = (
        ranges.groupBy("column", "range")
        .agg(F.sum("times").alias("rows"), F.coalesce(F.sum(F.when(valid, F.col("times"))), F.lit(0)).alias("n"))
        .orderBy("column", "range")
        .collect()
    )
    sizes, targets = {}, {}
    for i, c in enumerate(columns):
        own = [t for t in totals if t.column == i]
        upto = list(itertools.accumulate(t.n for t in own))
        sizes[c] = (sum(t.rows for t in own), upto[-1])
        for p in probabilities if upto[-1] else ():
            at = bisect.bisect_left(upto, rank_of(p, upto[-1]))
            targets[c, p] = (i, own[at].range, rank_of(p, upto[-1]) - (upto[at] - own[at].n))
    if not targets:
        return {c: (*sizes[c], None) for c in columns}
    wanted = functools.reduce(
        Column.__or__, [(F.col("column") == i) & (F.col("range") == r) for i, r in {t[:2] for t in targets.values()}]
    )
    upto = F.sum("times").over(
        Window.partitionBy("column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    )
    hit = functools.reduce(
        Column.__or__,
        [
            (F.col("column") == i) & (F.col("range") == r) & F.lit(k).between(F.col("upto") - F.col("times") + 1, F.col("upto"))
            for i, r, k in set(targets.values())
        ],
    )
    found = ranges.where(valid & wanted).withColumn("upto", upto).where(hit).collect()

    def value(i: int, r: int, k: int) -> float:
        return next(f.value for f in found if (f.column, f.range) == (i, r) and f.upto - f.times < k <= f.upto)

    return {
        c: (*sizes[c], [value(*targets[c, p]) for p in probabilities] if sizes[c][1] else None) for c in columns
    }


def column_quartiles(
    df: DataFrame,
    column: str,
    relative_error: float = 0.0,
    probabilities: Sequence[float] = (0.25, 0.75),
    max_collect: int = MAX_COLLECT,
) -> tuple[int, int, list[float] | None]:
    """(rows, n, quantiles) of one column; the quantiles are None when n is 0.

    ``rows`` counts all rows of ``df`` and ``n`` the non-null, non-NaN values.
    """
    v = valid_value(F.col(f"`{column}`"))
    if relative_error != 0.0:
        aggs = [F.count(F.lit(1)).alias("rows"), F.count(v).alias("n")]
        if relative_error >= 0.5:
            aggs.append(F.array(*[F.min(v) if p <= 0.5 else F.max(v) for p in probabilities]).alias("q"))
        else:
            accuracy = max(1, math.ceil(1.0 / relative_error))
            aggs.append(F.percentile_approx(v, list(probabilities), accuracy).alias("q"))
        row = df.agg(*aggs).collect()[0]
        n = int(row["n"])
        return int(row["rows"]), n, [float(x) for x in row["q"]] if n else None
    return exact_quantiles(df, [column], probabilities, max_collect)[column]


def quartiles(
    df: DataFrame,
    columns: Sequence[str],
    relative_error: float = 0.0,
    max_collect: int = MAX_COLLECT,
) -> list[tuple[str, int, list[float] | None]]:
    """(column, n, [q1, q3]) per column: exact when ``relative_error`` is 0.

    An error of 0.5 or more admits any value, and the range extremes are used,
    which is what a sketch of that accuracy returns.
    """
    if relative_error != 0.0:
        aggs = []
        for i, c in enumerate(columns):
            v = valid_value(F.col(f"`{c}`"))
            aggs.append(F.count(v).alias(f"n{i}"))
            if relative_error >= 0.5:
                aggs.append(F.array(F.min(v), F.max(v)).alias(f"q{i}"))
            else:
                accuracy = max(1, math.ceil(1.0 / relative_error))
                aggs.append(F.percentile_approx(v, [0.25, 0.75], accuracy).alias(f"q{i}"))
        row = df.agg(*aggs).collect()[0]
        out = []
        for i, c in enumerate(columns):
            n = int(row[f"n{i}"])
            out.append((c, n, [float(x) for x in row[f"q{i}"]] if n else None))
        return out
    found = exact_quantiles(df, columns, (0.25, 0.75), max_collect)
    return [(c, *found[c][1:]) for c in columns]


def quartiles_frame(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0
) -> DataFrame:
    """Quartiles as a DataFrame ``(column_name, n, q1, q3)``, one row per non-empty column."""
    rows = [
        (c, n, v[0], v[1])
        for c, n, v in quartiles(df, columns, relative_error)
        if n
    ]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, n bigint, q1 double, q3 double"
    )
