"""Headed CSV input and output for ratings.

The writer and reader share one set of options so that a written table reads
back exactly: white space is never trimmed, quotes are escaped by doubling,
a null is an unquoted empty field and an empty string a quoted empty field
(``""``), and values may span lines.
"""

from __future__ import annotations

import csv
import functools
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.schemas import CLEAN_RATINGS_SCHEMA
from rentwise.workspace import fresh_dir

# Stand-in used while reading for a quoted empty field, turned back into ''.
# It is new in every process, so no data can hold it.
_EMPTY_MARK = f"empty-{uuid.uuid4().hex}"

_COMMON = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Column names of every non-empty file at ``path``, from its first line.

    Only one line per file reaches the driver.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id()).alias("at"),
        "value",
    )
    first = lines.where("at.block = 0").groupBy("file").agg(F.min_by("value", "at").alias("line"))
    return {r.file: next(csv.reader([r.line.lstrip("\ufeff")]), []) for r in first.orderBy("file").collect()}


def scan_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read headed CSV files as one all-string table, columns matched by header name.

    Files that share a header are read together with an explicit schema. The
    columns come in the order of the first file; a file without one of them
    has nulls there. ``multi_line`` keeps quoted line breaks inside a value at
    the cost of reading each file in one task.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, names in file_headers(spark, path).items():
        layouts.setdefault(tuple(names), []).append(file)
    if not layouts:
        raise ValueError(f"no CSV header found at {path}")
    parts = [
        spark.read.options(**_COMMON)
        .schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", str(multi_line).lower())
        .csv(files)
        for names, files in layouts.items()
    ]
    return _restore_empty(functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f.name: F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(
                F.col(f"`{f.name}`")
            )
            for f in df.schema.fields
            if isinstance(f.dataType, T.StringType)
        }
    )


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Replace ``path`` with ``df`` as CSV; ``single_file`` writes one part file."""
    if single_file:
        write_single_csv(df, path, header)
    else:
        _write_parts(df, path, header)


def write_single_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Replace ``path`` with ``df`` as one CSV file; returns a folder with the same records in several.

    Many tasks write the records as compressed files without a header. One task
    then only copies their lines, and whoever needs the rows again can read
    those files side by side, which one file with quoted line breaks doesn't allow.
    """
    spark = df.sparkSession
    parts = fresh_dir(spark, "csv-parts")
    _write_parts(df, parts, header=False, compression="gzip")
    lines = spark.read.option("lineSep", "\n").text(parts).coalesce(1)
    if header:
        names = F.to_csv(F.struct(*[F.lit(c).alias(f"c{i}") for i, c in enumerate(df.columns)]), _COMMON)
        first = spark.range(1).select(names.alias("value")).first().value

        def headed(batches):
            yield pa.RecordBatch.from_pydict({"value": [first]})
            yield from batches

        lines = lines.mapInArrow(headed, "value string")
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)
    return parts


def _write_parts(df: DataFrame, path: str, header: bool, compression: str = "none") -> None:
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("header", str(header).lower())
        .option("compression", compression)
        .csv(path)
    )


def read_ratings_csv(
    spark: SparkSession, path: str, header: bool = True, schema: T.StructType = CLEAN_RATINGS_SCHEMA
) -> DataFrame:
    """Read cleaned ratings written by ``write_csv`` back with their typed schema.

    The line end is given, since Spark would guess it from the first record,
    which may hold a quoted one of another kind.
    """
    df = (
        spark.read.options(**_COMMON)
        .schema(schema)
        .option("header", str(header).lower())
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("enforceSchema", "false" if header else "true")
        .csv(path)
    )
    return _restore_empty(df)
