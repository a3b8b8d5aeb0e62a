"""Ratings cleaning: named queries over ``building_evaluations`` and the batch job.

The job profiles missing values on the projected rows (a side output), drops
incomplete rows, repairs addresses, casts the measures, removes outliers
column by column and writes headed CSV. It scans its input once for the
profile, a few small passes over a persisted five-column projection to fit the
fences, and once more to write the survivors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators import cleaning, outliers
from rentwise.operators.quantiles import quartiles_frame
from rentwise.schemas import RATING_MEASURES
from rentwise.sources.ratings_csv import read_ratings_csv, scan_csv, write_csv, write_single_csv
from rentwise.sources.tables import read_table
from rentwise.workspace import fresh_dir


def _evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "building_evaluations")


def _cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _evaluations(spark, tables_dir)
        .transform(cleaning.project_columns)
        .transform(cleaning.cast_ratings)
    )


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _evaluations(spark, tables_dir).transform(cleaning.clean_ratings)


def project_rating_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven kept columns, in order, every row."""
    return _evaluations(spark, tables_dir).transform(cleaning.project_columns)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per kept column before any row is dropped."""
    return project_rating_columns(spark, tables_dir).transform(cleaning.null_profile)


def drop_incomplete_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no real null in the kept columns."""
    return project_rating_columns(spark, tables_dir).transform(cleaning.drop_incomplete)


def strip_error_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses without the data-entry error marker; no row dropped."""
    return project_rating_columns(spark, tables_dir).transform(cleaning.strip_error_marker)


def cast_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept columns with the five measures cast leniently."""
    return _cast(spark, tables_dir)


def select_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The int and double columns of the cast ratings."""
    return _cast(spark, tables_dir).transform(cleaning.select_numeric)


def filter_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast ratings whose score lies in [50, 100]."""
    return cleaning.filter_range(_cast(spark, tables_dir), "SCORE", 50.0, 100.0)


def rating_quartiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of each measure over all cast rows."""
    df = _cast(spark, tables_dir).transform(cleaning.select_numeric)
    return quartiles_frame(df, list(RATING_MEASURES), 0.0)


def rating_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of each measure from sketches with relative rank error 1e-4."""
    df = _cast(spark, tables_dir).transform(cleaning.select_numeric)
    return quartiles_frame(df, list(RATING_MEASURES), 1e-4)


def iqr_fences_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1.5-IQR fences per measure from exact quartiles over all cast rows."""
    df = _cast(spark, tables_dir).transform(cleaning.select_numeric)
    return outliers.column_fences(df, RATING_MEASURES, 1.5, 0.0)


def iqr_fences_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1.5-IQR fences per measure from sketched quartiles (relative rank error 1e-4)."""
    df = _cast(spark, tables_dir).transform(cleaning.select_numeric)
    return outliers.column_fences(df, RATING_MEASURES, 1.5, 1e-4)


def filter_outliers_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ratings after the sequential exact 1.5-IQR filter."""
    return outliers.filter_outliers(_cleaned(spark, tables_dir), RATING_MEASURES, 1.5, 0.0)


def filter_outliers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ratings after the sequential filter with sketched quartiles."""
    return outliers.filter_outliers(_cleaned(spark, tables_dir), RATING_MEASURES, 1.5, 1e-4)


def filter_outliers_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequential filter with relative error 0.5: quartiles are the range extremes."""
    return outliers.filter_outliers(_cleaned(spark, tables_dir), RATING_MEASURES, 1.5, 0.5)


def quartiles_by_ward(ratings: DataFrame) -> DataFrame:
    """Number and exact score quartiles of ratings per ward and property type.

    Quartiles are values of the data, without interpolation. Spark counts equal
    scores before the shuffle, so a large ward costs as many values as it has
    different scores.
    """
    def quartile(share: float) -> F.Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY SCORE)").cast("double")

    return ratings.groupBy("WARDNAME", "PROPERTY_TYPE").agg(
        F.count(F.lit(1)).alias("ratings"),
        quartile(0.25).alias("q1"),
        quartile(0.5).alias("median"),
        quartile(0.75).alias("q3"),
    )


def ratings_by_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare districts by the scores of their cleaned ratings."""
    return quartiles_by_ward(filter_outliers_exact(spark, tables_dir))


def outlier_filter_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, fences and row counts at each step of the exact sequential filter."""
    df = _cleaned(spark, tables_dir)
    return outliers.fences_frame(
        df, outliers.fit_fences(df, RATING_MEASURES, 1.5, 0.0, count_last=True)
    )


def rating_outliers_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the exact filter removes, with the column and reason for each."""
    df = _cleaned(spark, tables_dir)
    return outliers.removed_rows(df, outliers.fit_fences(df, RATING_MEASURES, 1.5, 0.0))


@dataclass
class CleanResult:
    """Outputs of one cleaning run."""

    written: DataFrame  # the records written, read back with the typed schema
    profile: DataFrame  # missing values per kept column, before any row is dropped
    fences: list[outliers.Fence]


def clean_and_write(
    raw: DataFrame,
    output_path: str,
    relative_error: float = 0.0,
    header: bool = True,
    single_file: bool = False,
    profile_path: str | None = None,
) -> CleanResult:
    """Profile, clean, filter outliers and write ``raw`` (all-string rows) as CSV.

    The profile is computed on the projected rows before anything is dropped
    and, when ``profile_path`` is given, written there as Parquet.
    """
    spark = raw.sparkSession
    projected = raw.transform(cleaning.project_columns)
    profile = projected.transform(cleaning.null_profile)
    if profile_path:
        profile.write.mode("overwrite").parquet(profile_path)
        profile = spark.read.parquet(profile_path)
    cleaned = (
        projected.transform(cleaning.drop_incomplete)
        .transform(cleaning.strip_error_marker)
        .transform(cleaning.cast_ratings)
    )
    fences = outliers.fit_fences(cleaned, RATING_MEASURES, 1.5, relative_error)
    survivors = outliers.apply_fences(cleaned, fences)
    if single_file:
        written = read_ratings_csv(spark, write_single_csv(survivors, output_path, header), header=False)
    else:
        write_csv(survivors, output_path, header)
        written = read_ratings_csv(spark, output_path, header=header)
    return CleanResult(written, profile, fences)


def run_ratings_clean(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    relative_error: float = 0.0,
    header: bool = True,
    single_file: bool = False,
    input_format: str = "csv",
    profile_path: str | None = None,
) -> CleanResult:
    """The batch cleaning job: read headed CSV (or Parquet) at ``input_path``, write to ``output_path``.

    ``relative_error`` 0 gives exact quartiles, 1e-4 sketches, 0.5 the
    settings of the original job (range extremes). ``header=False`` with
    ``single_file=True`` reproduces its one headerless output file.
    """
    if input_format == "csv":
        raw = scan_csv(spark, input_path)
    else:
        raw = spark.read.format(input_format).load(input_path)
    return clean_and_write(raw, output_path, relative_error, header, single_file, profile_path)


def _job_on_table(
    spark: SparkSession, tables_dir: str, relative_error: float, header: bool, single_file: bool
) -> DataFrame:
    out = fresh_dir(spark, "ratings-clean")
    result = clean_and_write(
        _evaluations(spark, tables_dir),
        out + "/processed",
        relative_error,
        header,
        single_file,
        profile_path=out + "/null_profile",
    )
    return result.written


def ratings_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job with exact quartiles over ``building_evaluations``; the rows written."""
    return _job_on_table(spark, tables_dir, 0.0, True, False)


def ratings_clean_sketch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job with quartile sketches of relative error 1e-4."""
    return _job_on_table(spark, tables_dir, 1e-4, True, False)


def ratings_clean_reference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job as originally configured: error 0.5, one headerless file."""
    return _job_on_table(spark, tables_dir, 0.5, False, True)


def export_ratings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly filtered ratings written as headed CSV and read back."""
    out = fresh_dir(spark, "ratings-export")
    write_csv(filter_outliers_exact(spark, tables_dir), out)
    return read_ratings_csv(spark, out)


# Reference SQL (DuckDB) of the ratings queries over the view ``building_evaluations``.
_CLEANED = cleaning.CLEANED_RATINGS_SQL
EXACT_SURVIVORS_SQL = outliers.sequential_filter_sql(_CLEANED, RATING_MEASURES)
EXTREMES_SURVIVORS_SQL = outliers.sequential_filter_sql(_CLEANED, RATING_MEASURES, extremes=True)
FILTER_TRACE_SQL = outliers.filter_trace_sql(_CLEANED, RATING_MEASURES)
REMOVED_ROWS_SQL = outliers.removed_rows_sql(_CLEANED, RATING_MEASURES)
_QUARTILES = outliers.column_quartiles_sql(cleaning.CAST_RATINGS_SQL, RATING_MEASURES)
EXACT_QUARTILES_SQL = f"SELECT column_name, n, q1, q3 FROM ({_QUARTILES}) q"
EXACT_FENCES_SQL = f"SELECT column_name, q1, q3, iqr, lower, upper FROM ({_QUARTILES}) q"
