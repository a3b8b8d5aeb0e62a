"""Cleaned ratings written as CSV read back exactly."""

from __future__ import annotations

import os

from rentwise.plans.ratings import clean_and_write
from rentwise.schemas import CLEAN_RATINGS_SCHEMA
from rentwise.sources.ratings_csv import read_ratings_csv, write_csv


def test_round_trip_keeps_every_value(spark, scratch):
    # Made-up values that CSV writers commonly damage.
    odd_text = ["", " lead", "trail ", " nbsp ", 'q"uote', "a,b", "line\nbreak", "crlf\r\nx", "café 😀", None, "\\", "NaN", "\x00"]
    rows = [
        (str(i), "R", t, "T", "W", t, i, -i, 0.1 * i, 43.000001 + i, -79.123456789)
        for i, t in enumerate(odd_text)
    ]
    df = spark.createDataFrame(rows, CLEAN_RATINGS_SCHEMA)
    out = os.path.join(scratch, "csv")
    write_csv(df, out)
    write_csv(df, out)  # replaces, never appends
    back = read_ratings_csv(spark, out)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_single_headerless_file(spark, scratch):
    df = spark.createDataFrame([("1", "R", "1990", "T", "W", "A", 1, 2, 3.0, 4.0, 5.0)] * 5, CLEAN_RATINGS_SCHEMA)
    out = os.path.join(scratch, "one")
    write_csv(df.repartition(3), out, header=False, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().startswith("1,R,1990")
    assert read_ratings_csv(spark, out, header=False).count() == 5


def test_records_of_a_single_file_can_be_read_side_by_side(spark, scratch):
    # Made-up values with line breaks, which keep a CSV file from being split.
    rows = [(str(i), "R", "1990", "T", "W", f"A\n{i}\r\n,\"", 1, 2, 3.0, 4.0, 5.0) for i in range(6)]
    raw = spark.createDataFrame(rows, CLEAN_RATINGS_SCHEMA).repartition(3)
    for header in (False, True):
        out = os.path.join(scratch, f"one-{header}")
        written = clean_and_write(raw, out, 0.5, header, single_file=True).written
        assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
        assert len(written.inputFiles()) > 1
        assert sorted(map(tuple, written.collect())) == rows
        assert sorted(map(tuple, read_ratings_csv(spark, out, header=header).collect())) == rows


def test_cleaning_job_from_headed_csv(spark, sf001, scratch):
    from rentwise.plans.ratings import run_ratings_clean

    raw = spark.read.parquet(f"{sf001}/building_evaluations.parquet")
    src = os.path.join(scratch, "raw_csv")
    write_csv(raw, src)
    from_csv = run_ratings_clean(spark, src, os.path.join(scratch, "a"))
    from_table = run_ratings_clean(
        spark, f"{sf001}/building_evaluations.parquet", os.path.join(scratch, "b"), input_format="parquet"
    )
    assert from_csv.written.count() > 0
    assert sorted(map(tuple, from_csv.written.collect()), key=repr) == sorted(
        map(tuple, from_table.written.collect()), key=repr
    )
    assert from_csv.profile.collect() == from_table.profile.collect()


def test_scan_matches_columns_by_header_name(spark, scratch):
    from rentwise.sources.ratings_csv import scan_csv

    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    files = {"a.csv": "_id,RSN\n1,10\n", "b.csv": "RSN,_id\n20,2\n", "c.csv": "_id\n3\n", "d.csv": ""}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    found = scan_csv(spark, folder)
    assert found.columns == ["_id", "RSN"]
    assert sorted(map(tuple, found.collect())) == [("1", "10"), ("2", "20"), ("3", None)]
