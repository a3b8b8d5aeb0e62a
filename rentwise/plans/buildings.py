"""A register of buildings with their current score and its change, to find those that get worse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators import cleaning, outliers
from rentwise.schemas import RATING_COLUMNS, RATING_MEASURES
from rentwise.sources.tables import read_table
from rentwise.workspace import fresh_dir

EVALUATED_ON = "EVALUATION_COMPLETED_ON"


def dated_ratings(evaluations: DataFrame) -> DataFrame:
    """Cleaned ratings without outliers, with the day of each; the day takes no part in the cleaning."""
    return (
        cleaning.project_columns(evaluations, (*RATING_COLUMNS, EVALUATED_ON))
        .transform(cleaning.drop_incomplete, RATING_COLUMNS)
        .transform(cleaning.strip_error_marker)
        .transform(cleaning.cast_ratings)
        .transform(outliers.filter_outliers, RATING_MEASURES, 1.5, 0.0)
    )


def building_register(ratings: DataFrame) -> DataFrame:
    """One row per building (``RSN``): its latest evaluation and the change since the one before.

    All rows of a building on one day are one evaluation, with their lowest
    score. Rows without a real date (YYYY-MM-DD) are left out.
    """
    day = F.regexp_extract(EVALUATED_ON, r"(?U)^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$", 1).try_cast("date")
    evaluations = (
        ratings.withColumn("day", day)
        .where(F.col("day").isNotNull())
        .groupBy("RSN", "day")
        .agg(F.min("SCORE").alias("score"), F.min("SITE_ADDRESS").alias("address"))
    )
    # A building has at most one evaluation a day, so its list stays short.
    newest_first = F.sort_array(F.collect_list(F.struct("day", "score", "address")), asc=False)
    found = evaluations.groupBy("RSN").agg(newest_first.alias("e"))
    latest, before = F.get("e", F.lit(0)), F.get("e", F.lit(1))
    return found.select(
        "RSN",
        latest["address"].alias("SITE_ADDRESS"),
        F.size("e").cast("bigint").alias("evaluations"),
        latest["day"].alias("evaluated_on"),
        latest["score"].alias("score"),
        before["day"].alias("previous_on"),
        before["score"].alias("previous_score"),
        (latest["score"] - before["score"]).alias("change"),
    )


def run_building_register(evaluations: DataFrame, output: str) -> DataFrame:
    """Write the register of ``evaluations`` to ``output``, replacing what is there; returns the rows written."""
    building_register(dated_ratings(evaluations)).write.mode("overwrite").parquet(output)
    return evaluations.sparkSession.read.parquet(output)


def building_register_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register of all buildings in ``building_evaluations``."""
    return run_building_register(
        read_table(spark, tables_dir, "building_evaluations"), fresh_dir(spark, "building-register")
    )
