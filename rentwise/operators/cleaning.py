"""Row-level cleaning of building-evaluation ratings.

The order of the steps matters and is kept by ``clean_ratings``: projection
first (so nulls in unused columns never drop a row), then the null check on
the raw text (so ``'NaN'`` and blank strings survive it), then the address
repair and the lenient casts. Nulls created by the casts are left for the
outlier filter to remove.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.functions.casts import is_nan_text, lenient_double, lenient_int
from rentwise.functions.text import ERROR_MARKER, strip_literal
from rentwise.schemas import RATING_COLUMNS, RATING_DOUBLE_COLUMNS, RATING_INT_COLUMNS


def project_columns(df: DataFrame, columns: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Keep exactly ``columns`` in the given order; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a real null in any of ``subset`` (all columns by default)."""
    cols = list(subset) if subset is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return df.where(cond)


def strip_error_marker(
    df: DataFrame, column: str = "SITE_ADDRESS", marker: str = ERROR_MARKER
) -> DataFrame:
    """Remove the data-entry error marker from ``column``; no row is dropped."""
    return df.withColumn(column, strip_literal(F.col(column), marker))


def cast_ratings(
    df: DataFrame,
    int_columns: Sequence[str] = RATING_INT_COLUMNS,
    double_columns: Sequence[str] = RATING_DOUBLE_COLUMNS,
) -> DataFrame:
    """Cast the measure columns leniently: bad text becomes null, fractions truncate for ints."""
    changes = {c: lenient_int(F.col(c)) for c in int_columns}
    changes.update({c: lenient_double(F.col(c)) for c in double_columns})
    return df.withColumns(changes)


def select_numeric(
    df: DataFrame, types: tuple[type, ...] = (T.IntegerType, T.DoubleType)
) -> DataFrame:
    """Columns whose type is one of ``types`` (int and double by default), in schema order."""
    picked = [f.name for f in df.schema.fields if isinstance(f.dataType, types)]
    return df.select(*[F.col(f"`{c}`") for c in picked])


def filter_range(df: DataFrame, column: str, lower: float, upper: float) -> DataFrame:
    """Keep rows whose ``column`` lies in ``[lower, upper]``; null and NaN are dropped."""
    c = F.col(column)
    return df.where(c.between(F.lit(lower), F.lit(upper)) & ~F.isnan(c))


def null_profile(df: DataFrame) -> DataFrame:
    """One row counting, per column, the values that are null or text reading as NaN.

    A single aggregate over all columns, so the input is scanned once with
    partial (map-side) aggregation.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            missing = c.isNull() | is_nan_text(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = c.isNull() | F.isnan(c)
        else:
            missing = c.isNull()
        aggs.append(F.count_if(missing).cast("bigint").alias(f.name))
    return df.agg(*aggs)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Projection, null drop, address repair and casts, in the order the job needs."""
    return (
        raw.transform(project_columns)
        .transform(drop_incomplete)
        .transform(strip_error_marker)
        .transform(cast_ratings)
    )


# Reference SQL over the view ``building_evaluations`` (DuckDB dialect).
PROJECTED_RATINGS_SQL = """
SELECT _id, RSN, YEAR_BUILT, PROPERTY_TYPE, WARDNAME, SITE_ADDRESS,
       CONFIRMED_STOREYS, CONFIRMED_UNITS, SCORE, LATITUDE, LONGITUDE
FROM building_evaluations
"""

COMPLETE_RATINGS_SQL = f"""
SELECT * FROM ({PROJECTED_RATINGS_SQL}) p
WHERE _id IS NOT NULL AND RSN IS NOT NULL AND YEAR_BUILT IS NOT NULL
  AND PROPERTY_TYPE IS NOT NULL AND WARDNAME IS NOT NULL AND SITE_ADDRESS IS NOT NULL
  AND CONFIRMED_STOREYS IS NOT NULL AND CONFIRMED_UNITS IS NOT NULL AND SCORE IS NOT NULL
  AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
"""

STRIPPED_RATINGS_SQL = f"""
SELECT _id, RSN, YEAR_BUILT, PROPERTY_TYPE, WARDNAME,
       replace(SITE_ADDRESS, '** CREATED IN ERROR ** ', '') AS SITE_ADDRESS,
       CONFIRMED_STOREYS, CONFIRMED_UNITS, SCORE, LATITUDE, LONGITUDE
FROM ({PROJECTED_RATINGS_SQL}) p
"""


_SQL_WS = "[ \\t\\n\\x0B\\f\\r]*"
_SQL_PLAIN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"


def _sql_int(c: str) -> str:
    whole = f"regexp_extract({c}, '^{_SQL_WS}([+-]?[0-9]*)', 1)"
    whole = f"regexp_replace({whole}, '^([+-]?)$', '\\10')"
    return (
        f"CASE WHEN regexp_full_match({c}, '{_SQL_WS}{_SQL_PLAIN}{_SQL_WS}') "
        f"THEN TRY_CAST(TRY_CAST({whole} AS HUGEINT) AS INTEGER) END"
    )


def _sql_double(c: str) -> str:
    t = f"regexp_replace({c}, '^{_SQL_WS}|{_SQL_WS}$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({c}, '{_SQL_WS}({_SQL_PLAIN}([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:inf|infinity)){_SQL_WS}') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def cast_ratings_sql(source_sql: str) -> str:
    """Reference SQL applying the lenient casts to the rows of ``source_sql``."""
    return f"""
SELECT _id, RSN, YEAR_BUILT, PROPERTY_TYPE, WARDNAME, SITE_ADDRESS,
       {_sql_int('CONFIRMED_STOREYS')} AS CONFIRMED_STOREYS,
       {_sql_int('CONFIRMED_UNITS')} AS CONFIRMED_UNITS,
       {_sql_double('SCORE')} AS SCORE,
       {_sql_double('LATITUDE')} AS LATITUDE,
       {_sql_double('LONGITUDE')} AS LONGITUDE
FROM ({source_sql}) s
"""


CAST_RATINGS_SQL = cast_ratings_sql(PROJECTED_RATINGS_SQL)

NUMERIC_RATINGS_SQL = f"""
SELECT CONFIRMED_STOREYS, CONFIRMED_UNITS, SCORE, LATITUDE, LONGITUDE FROM ({CAST_RATINGS_SQL}) c
"""

SCORE_IN_RANGE_SQL = f"""
SELECT * FROM ({CAST_RATINGS_SQL}) c WHERE SCORE BETWEEN 50 AND 100 AND NOT isnan(SCORE)
"""


def _nan_or_null(c: str) -> str:
    nan = f"regexp_full_match({c}, '{_SQL_WS}(?i:nan){_SQL_WS}')"
    return f"CAST(count_if({c} IS NULL OR {nan}) AS BIGINT) AS {c}"


NULL_PROFILE_SQL = (
    "SELECT "
    + ", ".join(_nan_or_null(c) for c in RATING_COLUMNS)
    + f" FROM ({PROJECTED_RATINGS_SQL}) p"
)

# The rows entering the outlier filter: projected, complete, repaired and cast.
CLEANED_RATINGS_SQL = cast_ratings_sql(
    STRIPPED_RATINGS_SQL.replace(f"FROM ({PROJECTED_RATINGS_SQL}) p", f"FROM ({COMPLETE_RATINGS_SQL}) q")
)
