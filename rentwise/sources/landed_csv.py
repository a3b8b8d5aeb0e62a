"""Headed CSV objects of the raw zone, parsed per file and matched by header name.

Files landed from a catalog need not share a layout: headers differ in order,
a column may be missing, records may be short or long. Each object is parsed
by one task with Python's ``csv`` module (UTF-8, byte-order mark ignored, LF
or CRLF, quoted commas, line breaks and doubled quotes), emitting one row per
record with its fields, some thousand at a time. Everything after that, header matching, validation
and projection, is Spark expressions and aggregates.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.schemas import RATING_COLUMNS

# Task code of this module is shipped by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Records handed to Spark at once, which bounds a task's memory beside the file itself.
CHUNK_RECORDS = 10_000
_LONE_CR = re.compile(r"\r(?!\n)")
RECORD_SCHEMA = "object_key string, record_no bigint, fields array<string>"


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)  # long comment fields are legitimate
    for batch in batches:
        for key, content in zip(batch["object_key"], batch["content"]):
            numbered = enumerate(_parse(bytes(content).decode("utf-8-sig", errors="replace")))
            while chunk := list(itertools.islice(numbered, CHUNK_RECORDS)):
                numbers, fields = zip(*chunk)
                yield pd.DataFrame({"object_key": key, "record_no": numbers, "fields": fields})


def _parse(text: str) -> Iterator[list[str]]:
    """Records of one file without blank lines; a file without any has one record of no fields."""
    hold = None
    if _LONE_CR.search(text):
        # The csv module takes every carriage return for a line end; one alone is data here.
        hold = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
        text = _LONE_CR.sub(hold, text)
    records = (r for r in csv.reader(io.StringIO(text, newline="")) if r)
    first = next(records, [])
    for record in itertools.chain([first], records):
        yield [f.replace(hold, "\r") for f in record] if hold else record


def csv_records(objects: DataFrame) -> DataFrame:
    """One row per CSV record of each object; record 0 is the header."""
    return objects.select("object_key", "content").mapInPandas(_records, RECORD_SCHEMA)


def _split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    headers = records.where(F.col("record_no") == 0).select(
        "object_key", F.col("fields").alias("header")
    )
    data = records.where(F.col("record_no") > 0)
    return headers, data


def header_positions(header, columns: Sequence[str] = RATING_COLUMNS) -> list:
    """1-based position of each column in the header array, 0 when absent."""
    return [F.array_position(header, c) for c in columns]


def header_report(records: DataFrame, columns: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Per object: missing kept columns, order check and record shape counts."""
    headers, data = _split(records)
    h = F.col("header")
    pos = header_positions(h, columns)
    missing = F.array_sort(
        F.filter(F.array(*[F.when(p == 0, F.lit(c)) for p, c in zip(pos, columns)]), lambda x: x.isNotNull())
    )
    present = F.filter(F.array(*pos), lambda p: p > 0)
    shapes = (
        data.join(headers, "object_key")
        .groupBy("object_key")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.size("fields") < F.size("header")).alias("short_records"),
            F.count_if(F.size("fields") > F.size("header")).alias("long_records"),
        )
    )
    report = headers.select(
        "object_key",
        missing.alias("missing"),
        (F.array_sort(present) != present).alias("reordered"),
    )
    return report.join(shapes, "object_key", "left").select(
        "object_key",
        (F.size("missing") == 0).alias("header_ok"),
        "missing",
        "reordered",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("short_records", F.lit(0)).cast("bigint").alias("short_records"),
        F.coalesce("long_records", F.lit(0)).cast("bigint").alias("long_records"),
    )


def rows_by_header(records: DataFrame, columns: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Data records as string columns taken by header name; empty fields are null.

    Objects whose header lacks one of ``columns`` give no rows; a short record
    has null for its missing fields, extra fields are ignored.
    """
    headers, data = _split(records)
    pos = header_positions(F.col("header"), columns)
    complete = F.lit(True)
    for p in pos:
        complete = complete & (p > 0)
    positions = headers.select(
        "object_key", *[p.cast("int").alias(f"_p{i}") for i, p in enumerate(pos)]
    ).where(complete)
    joined = data.join(positions, "object_key")
    values = [
        F.nullif(F.try_element_at("fields", F.col(f"_p{i}")), F.lit("")).alias(c)
        for i, c in enumerate(columns)
    ]
    return joined.select("object_key", *values)
