"""Sequential IQR filter and distributed exact quartiles, on small rows built here."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentwise.operators import outliers
from rentwise.operators.quantiles import column_quartiles, exact_quantiles, rank_of

A = [1, 2, 3, 4, 5, 6, 7, 8, 100, 100]
B = [10, 11, 12, 13, 14, 15, 16, 30, 31, 32]


@pytest.fixture(scope="module")
def ab(spark):
    return spark.createDataFrame(list(zip(A, B)), "a int, b int")


def test_column_order_changes_result(ab):
    assert outliers.filter_outliers(ab, ["a", "b"]).count() == 7
    assert outliers.filter_outliers(ab, ["b", "a"]).count() == 8


def test_fences_from_all_rows(ab):
    got = {r.column_name: (r.q1, r.q3, r.iqr, r.lower, r.upper) for r in outliers.column_fences(ab, ["a", "b"]).collect()}
    assert got["a"] == (3.0, 8.0, 5.0, -4.5, 15.5)
    assert got["b"] == (12.0, 30.0, 18.0, -15.0, 57.0)


def test_range_extremes_keep_all_finite(ab):
    assert outliers.filter_outliers(ab, ["a", "b"], relative_error=0.5).count() == 10


def test_nulls_nan_and_empty(spark):
    df = spark.createDataFrame(
        [(1.0,), (2.0,), (float("nan"),), (None,), (3.0,), (4.0,)], "x double"
    )
    assert sorted(r.x for r in outliers.filter_outliers(df, ["x"]).collect()) == [1.0, 2.0, 3.0, 4.0]
    empty = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert outliers.filter_outliers(empty, ["x"]).count() == 0
    trace = outliers.fit_fences(empty, ["x"], count_last=True)
    assert trace[0].n == 0 and trace[0].q1 is None and trace[0].rows_out == 0


def test_zero_iqr_keeps_only_q1(spark):
    df = spark.createDataFrame([(5.0,)] * 8 + [(4.0,), (6.0,)], "x double")
    assert sorted({r.x for r in outliers.filter_outliers(df, ["x"]).collect()}) == [5.0]


def test_removed_rows_complete_input(ab):
    fences = outliers.fit_fences(ab, ["a", "b"])
    kept = outliers.apply_fences(ab, fences).count()
    removed = outliers.removed_rows(ab, fences).collect()
    assert kept + len(removed) == 10
    assert {r.reason for r in removed} == {"outside"}


def _brute(values, q):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    return vals[rank_of(q, len(vals)) - 1]


def test_quantiles_of_many_values_match_sort(spark):
    rng = random.Random(7)
    values = [rng.choice([rng.gauss(0, 1), float(rng.randint(0, 50)), math.inf, -math.inf]) for _ in range(5000)]
    values += [None, float("nan")] * 20
    rows = [(v, None, 3.0 if i % 3 else float(i)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "x double, empty double, `a.b` double").repartition(4)
    wanted = (0.001, 0.25, 0.5, 0.75, 1.0)
    # With a tiny limit on the driver, the values are searched in sorted ranges.
    for max_collect in (20, 50_000):
        got = exact_quantiles(df, ["x", "empty", "a.b"], wanted, max_collect)
        assert got["x"] == (len(rows), 5000, [_brute(values, q) for q in wanted])
        assert got["empty"] == (len(rows), 0, None)
        assert got["a.b"] == (len(rows), len(rows), [_brute([r[2] for r in rows], q) for q in wanted])


def test_exact_quartiles_read_the_input_once(spark, scratch):
    path = f"{scratch}/values"
    spark.range(20_000).selectExpr("id * 1.5 as x", "id % 7 as y").write.parquet(path)
    scanned = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            scanned.add(batch.num_rows)
            yield batch

    df = spark.read.parquet(path).select(F.col("x").cast("double"), F.col("y").cast("double"))
    exact_quantiles(df.mapInArrow(count, df.schema), ["x", "y"], (0.25, 0.75), max_collect=100)
    assert scanned.value == 20_000


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6), st.none()), min_size=1, max_size=60))
def test_quartiles_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows, n, q = column_quartiles(df, "x", max_collect=3)
    assert rows == len(values)
    valid = [v for v in values if v is not None]
    assert n == len(valid)
    if n:
        assert q == [_brute(values, 0.25), _brute(values, 0.75)]
        kept = outliers.filter_outliers(df, ["x"]).collect()
        assert len(kept) <= len(values)
