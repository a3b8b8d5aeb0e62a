"""Interquartile-range outlier removal, one column after another.

For each column in turn the fences are computed on the rows that survived the
previous columns: ``lower = q1 - factor * iqr`` and ``upper = q3 + factor * iqr``
with ``iqr = q3 - q1``. Rows whose value is null, NaN or outside the fences are
removed; values are never clipped. The order of the columns changes the result.

Quartiles come from ``rentwise.operators.quantiles``: exact (relative error 0),
sketched, or the range extremes for an error of 0.5 or more. Each step needs
its quartiles as literals before the next step can filter, so the steps run as
separate small jobs over a persisted projection holding only the measure
columns; the full rows are filtered once at the end with all fences combined
into one predicate, which Spark pushes into a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.operators.quantiles import MAX_COLLECT, column_quartiles, quartiles
from rentwise.schemas import RATING_MEASURES


@dataclass(frozen=True)
class Fence:
    """Fences of one column at one step of the sequential filter."""

    step: int
    column: str
    rows_in: int
    n: int
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None
    rows_out: int


def fences_of(q1: float, q3: float, factor: float = 1.5) -> tuple[float, float, float]:
    """(iqr, lower, upper) in double arithmetic."""
    iqr = q3 - q1
    return iqr, q1 - factor * iqr, q3 + factor * iqr


def keep_condition(column: str, lower: float, upper: float) -> Column:
    """True for a non-null, non-NaN value within ``[lower, upper]``."""
    v = F.col(f"`{column}`").cast("double")
    return v.isNotNull() & ~F.isnan(v) & v.between(F.lit(lower), F.lit(upper))


def fit_fences(
    df: DataFrame,
    columns: Sequence[str] = RATING_MEASURES,
    factor: float = 1.5,
    relative_error: float = 0.0,
    max_collect: int = MAX_COLLECT,
    count_last: bool = False,
) -> list[Fence]:
    """Run the sequential filter's fitting steps and return one ``Fence`` per column.

    A step with no valid values ends the filter: it and every later step keep
    no rows, and later steps carry null quartiles and fences. ``rows_out`` of
    the last step costs one more pass and is only counted with ``count_last``.
    """
    measures = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    measures = measures.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps: list[list] = []
        kept = F.lit(True)
        emptied = False
        for step, c in enumerate(columns, start=1):
            if emptied:
                steps.append([step, c, 0, 0, None, None, None, None, 0])
                continue
            rows_in, n, q = column_quartiles(
                measures.where(kept), c, relative_error, max_collect=max_collect
            )
            if steps:
                steps[-1][8] = rows_in
            if n == 0:
                steps.append([step, c, rows_in, 0, None, None, None, None, 0])
                emptied = True
                continue
            q1, q3 = q
            _, lower, upper = fences_of(q1, q3, factor)
            kept = kept & keep_condition(c, lower, upper)
            steps.append([step, c, rows_in, n, q1, q3, lower, upper, None])
        if steps and steps[-1][8] is None:
            steps[-1][8] = measures.where(kept).count() if count_last else -1
        return [Fence(*s) for s in steps]
    finally:
        measures.unpersist()


def apply_fences(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Keep rows inside every fence; empty when a step had no valid values."""
    cond = F.lit(True)
    for f in fences:
        if f.lower is None:
            return df.where(F.lit(False))
        cond = cond & keep_condition(f.column, f.lower, f.upper)
    return df.where(cond)


def filter_outliers(
    df: DataFrame,
    columns: Sequence[str] = RATING_MEASURES,
    factor: float = 1.5,
    relative_error: float = 0.0,
) -> DataFrame:
    """Remove IQR outliers column by column; the survivors are returned unchanged."""
    return apply_fences(df, fit_fences(df, columns, factor, relative_error))


def removed_rows(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """The rows the filter removes, with ``removed_by`` (first failing column) and ``reason``.

    ``reason`` is ``'missing'`` for a null or NaN value and ``'outside'`` for a value
    beyond that step's fences. One pass; no join back to the input.
    """
    by = F.lit(None).cast("string")
    reason = F.lit(None).cast("string")
    for f in reversed(fences):
        v = F.col(f"`{f.column}`").cast("double")
        missing = v.isNull() | F.isnan(v)
        if f.lower is None:
            fails = F.lit(True)
            why = F.when(missing, "missing").otherwise("outside")
        else:
            fails = ~keep_condition(f.column, f.lower, f.upper)
            why = F.when(missing, "missing").otherwise("outside")
        by = F.when(fails, F.lit(f.column)).otherwise(by)
        reason = F.when(fails, why).otherwise(reason)
    return df.withColumns({"removed_by": by, "reason": reason}).where(F.col("removed_by").isNotNull())


def fences_frame(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """The per-step audit as a DataFrame."""
    rows = [
        (f.step, f.column, f.rows_in, f.n, f.q1, f.q3, f.lower, f.upper, f.rows_out)
        for f in fences
    ]
    return df.sparkSession.createDataFrame(
        rows,
        "step int, column_name string, rows_in bigint, n bigint, q1 double, q3 double, "
        "lower double, upper double, rows_out bigint",
    )


def column_fences(
    df: DataFrame,
    columns: Sequence[str] = RATING_MEASURES,
    factor: float = 1.5,
    relative_error: float = 0.0,
) -> DataFrame:
    """Fences of every column over all rows (no sequential filtering)."""
    rows = []
    for c, n, q in quartiles(df, columns, relative_error):
        if n:
            iqr, lower, upper = fences_of(q[0], q[1], factor)
            rows.append((c, q[0], q[1], iqr, lower, upper))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, q3 double, iqr double, lower double, upper double"
    )


def _valid_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"


def _quartile_sql(source: str, c: str, factor: float) -> str:
    """One row (n, q1, q3, lower, upper) of exact quartiles and fences of ``c`` over ``source``."""
    return f"""SELECT n, q1, q3, q1 - {factor} * (q3 - q1) AS lo, q3 + {factor} * (q3 - q1) AS hi
FROM (SELECT count(*) AS n,
             max(v) FILTER (WHERE rn = ceil(0.25 * cnt)) AS q1,
             max(v) FILTER (WHERE rn = ceil(0.75 * cnt)) AS q3
      FROM (SELECT CAST({c} AS DOUBLE) AS v, row_number() OVER (ORDER BY CAST({c} AS DOUBLE)) AS rn,
                   count(*) OVER () AS cnt
            FROM {source} WHERE {_valid_sql(c)}) r) t"""


def _minmax_sql(source: str, c: str, factor: float) -> str:
    return f"""SELECT n, q1, q3, q1 - {factor} * (q3 - q1) AS lo, q3 + {factor} * (q3 - q1) AS hi
FROM (SELECT count(*) AS n, min(CAST({c} AS DOUBLE)) AS q1, max(CAST({c} AS DOUBLE)) AS q3
      FROM {source} WHERE {_valid_sql(c)}) t"""


def sequential_filter_ctes(
    source_sql: str, columns: Sequence[str], factor: float = 1.5, extremes: bool = False
) -> str:
    """CTEs ``s0`` (input), ``f1..fk`` (fences) and ``s1..sk`` (survivors) in DuckDB SQL."""
    fence = _minmax_sql if extremes else _quartile_sql
    parts = [f"s0 AS ({source_sql})"]
    for j, c in enumerate(columns, start=1):
        parts.append(f"f{j} AS ({fence(f's{j - 1}', c, factor)})")
        parts.append(
            f"s{j} AS (SELECT s{j - 1}.* FROM s{j - 1}, f{j} WHERE {_valid_sql(c)} "
            f"AND CAST({c} AS DOUBLE) BETWEEN f{j}.lo AND f{j}.hi)"
        )
    return "WITH " + ",\n".join(parts)


def sequential_filter_sql(
    source_sql: str, columns: Sequence[str], factor: float = 1.5, extremes: bool = False
) -> str:
    """Reference SQL of the sequential filter's survivors."""
    k = len(columns)
    return sequential_filter_ctes(source_sql, columns, factor, extremes) + f"\nSELECT * FROM s{k}"


def filter_trace_sql(source_sql: str, columns: Sequence[str], factor: float = 1.5) -> str:
    """Reference SQL of the per-step audit of the exact sequential filter."""
    rows = []
    for j, c in enumerate(columns, start=1):
        rows.append(
            f"SELECT {j} AS step, '{c}' AS column_name, (SELECT count(*) FROM s{j - 1}) AS rows_in, "
            f"f{j}.n, CASE WHEN f{j}.n > 0 THEN f{j}.q1 END AS q1, CASE WHEN f{j}.n > 0 THEN f{j}.q3 END AS q3, "
            f"CASE WHEN f{j}.n > 0 THEN f{j}.lo END AS lower, CASE WHEN f{j}.n > 0 THEN f{j}.hi END AS upper, "
            f"(SELECT count(*) FROM s{j}) AS rows_out FROM f{j}"
        )
    return sequential_filter_ctes(source_sql, columns, factor) + "\n" + "\nUNION ALL\n".join(rows)


def removed_rows_sql(source_sql: str, columns: Sequence[str], factor: float = 1.5) -> str:
    """Reference SQL of the rows the exact sequential filter removes, with column and reason."""
    fails = [
        f"NOT coalesce({_valid_sql(c)} AND CAST({c} AS DOUBLE) BETWEEN f{j}.lo AND f{j}.hi, false)"
        for j, c in enumerate(columns, start=1)
    ]
    by = "CASE " + " ".join(f"WHEN {f} THEN '{c}'" for f, c in zip(fails, columns)) + " END"
    why = (
        "CASE "
        + " ".join(
            f"WHEN {f} THEN CASE WHEN {_valid_sql(c)} THEN 'outside' ELSE 'missing' END"
            for f, c in zip(fails, columns)
        )
        + " END"
    )
    froms = ", ".join(f"f{j}" for j in range(1, len(columns) + 1))
    return (
        sequential_filter_ctes(source_sql, columns, factor)
        + f"\nSELECT * FROM (SELECT s0.*, {by} AS removed_by, {why} AS reason FROM s0, {froms}) r "
        "WHERE removed_by IS NOT NULL"
    )


def column_quartiles_sql(source_sql: str, columns: Sequence[str], factor: float = 1.5) -> str:
    """Reference SQL of exact quartiles and fences per column over all rows of ``source_sql``."""
    rows = [
        f"SELECT '{c}' AS column_name, n, q1, q3, q3 - q1 AS iqr, lo AS lower, hi AS upper "
        f"FROM ({_quartile_sql('src', c, factor)}) q WHERE n > 0"
        for c in columns
    ]
    return f"WITH src AS ({source_sql})\n" + "\nUNION ALL\n".join(rows)
