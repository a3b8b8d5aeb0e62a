"""Ratings ingest: catalog discovery, raw-zone landing, CSV scanning and the end-to-end job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.plans.ratings import clean_and_write
from rentwise.sources import landed_csv, raw_zone
from rentwise.sources.catalog import catalog_resources as select_resources
from rentwise.sources.tables import read_table
from rentwise.workspace import fresh_dir, materialize


def catalog_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog resources whose URL marks them as CSV, with their raw-zone keys."""
    return select_resources(read_table(spark, tables_dir, "catalog_responses"))


def run_ingest(catalog: DataFrame, downloads: DataFrame, raw_zone_path: str) -> DataFrame:
    """Select the catalog's CSV resources and land their latest downloads; returns the landed objects."""
    return raw_zone.land_raw(select_resources(catalog), downloads, raw_zone_path)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    zone = os.path.join(fresh_dir(spark, "raw-zone"), "raw")
    return run_ingest(
        read_table(spark, tables_dir, "catalog_responses"),
        read_table(spark, tables_dir, "resource_downloads"),
        zone,
    )


def ratings_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover CSV resources and land their payloads in a fresh raw zone."""
    return _landed(spark, tables_dir)


def _csv_objects(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("object_key").endswith(".csv"))


def _csv_records(landed: DataFrame) -> DataFrame:
    """Records of the landed CSV objects, parsed once for all that reads them."""
    return materialize(landed_csv.csv_records(_csv_objects(landed)), "csv-records")


def scan_rating_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV objects read as one all-string table, columns matched by header name."""
    records = _csv_records(_landed(spark, tables_dir))
    return landed_csv.rows_by_header(records)


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and record-shape report of every landed CSV object."""
    records = _csv_records(_landed(spark, tables_dir))
    return landed_csv.header_report(records)


def run_ratings_from_downloads(
    catalog: DataFrame, downloads: DataFrame, raw_zone_path: str, output_path: str, report_path: str
) -> DataFrame:
    """Land, validate, scan and clean the catalog's CSV resources; returns the written rows.

    Files whose header lacks a kept column are skipped and listed in the
    header report written to ``report_path``; the null profile is written
    beside it. Quartiles are computed over all files together.
    """
    landed = run_ingest(catalog, downloads, raw_zone_path)
    records = _csv_records(landed)
    landed_csv.header_report(records).write.mode("overwrite").parquet(
        os.path.join(report_path, "header_check")
    )
    rows = landed_csv.rows_by_header(records).drop("object_key")
    result = clean_and_write(
        rows, output_path, profile_path=os.path.join(report_path, "null_profile")
    )
    result.written.count()
    return result.written


def ratings_clean_from_downloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end ratings job from catalog answers and downloads."""
    run = fresh_dir(spark, "ratings-from-downloads")
    return run_ratings_from_downloads(
        read_table(spark, tables_dir, "catalog_responses"),
        read_table(spark, tables_dir, "resource_downloads"),
        os.path.join(run, "raw"),
        os.path.join(run, "processed"),
        os.path.join(run, "reports"),
    )
