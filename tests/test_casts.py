"""Lenient casts, NaN text detection and the error-marker repair."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rentwise.functions.casts import is_nan_text, lenient_double, lenient_int
from rentwise.functions.text import strip_literal

INT_CASES = [
    ("12", 12), ("12.0", 12), ("12.7", 12), ("-12.7", -12), ("12.", 12), (".5", 0), ("-.5", 0),
    ("+7", 7), (" 42 ", 42), ("\t9\n", 9), ("1e2", None), ("3000000000", None), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("2147483648", None), ("NaN", None), ("N/A", None), ("1,200", None),
    ("", None), (" ", None), (".", None), ("-", None), ("12d", None), ("0x10", None), (None, None),
    (" 12", None),
]

DOUBLE_CASES = [
    ("12", 12.0), ("12.7", 12.7), ("-12.7", -12.7), ("1e2", 100.0), ("3000000000", 3e9), (" 1.5 ", 1.5),
    ("NaN", "nan"), ("nan", "nan"), ("Infinity", math.inf), ("-inf", -math.inf), ("N/A", None),
    ("1,200", None), ("", None), ("0x1p3", None), ("12d", None), (None, None),
]


def _run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_lenient_int(spark):
    got = _run(spark, [v for v, _ in INT_CASES], lenient_int)
    assert got == [e for _, e in INT_CASES]


def test_lenient_double(spark):
    got = _run(spark, [v for v, _ in DOUBLE_CASES], lenient_double)
    for g, (v, e) in zip(got, DOUBLE_CASES):
        if e == "nan":
            assert g is not None and math.isnan(g), v
        else:
            assert g == e, v


@pytest.mark.parametrize(
    "text,expected",
    [("NaN", True), (" nan ", True), ("NAN", True), ("N/A", False), ("", False), (" ", False), ("NaNa", False)],
)
def test_nan_text(spark, text, expected):
    assert _run(spark, [text], is_nan_text) == [expected]


def test_strip_marker(spark):
    cases = [
        ("** CREATED IN ERROR ** 1 MAIN ST", "1 MAIN ST"),
        ("** CREATED IN ERROR ** ** CREATED IN ERROR ** 2 KING", "2 KING"),
        ("** created in error ** 3 BAY", "** created in error ** 3 BAY"),
        ("** CREATED IN ERROR **4 BAY", "** CREATED IN ERROR **4 BAY"),
        ("** CREATED IN ERROR ** 5 BAY", "** CREATED IN ERROR ** 5 BAY"),
        (" 6 QUEEN ", " 6 QUEEN "),
        (None, None),
    ]
    assert _run(spark, [c for c, _ in cases], strip_literal) == [e for _, e in cases]
