"""Sketch-based ratings queries checked for admissibility, and the downloads job end to end."""

from __future__ import annotations

import csv
import io
import json
import math

import duckdb
import pytest
import pyarrow.parquet as pq

from rentwise.operators import outliers
from rentwise.operators.cleaning import clean_ratings
from rentwise.plans import ingest, ratings
from rentwise.schemas import RATING_COLUMNS, RATING_MEASURES

EPS = 1e-4


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _valid(values):
    return sorted(v for v in values if v is not None and not math.isnan(v))


def _admissible(sorted_vals, q, value):
    n = len(sorted_vals)
    target, slack = math.ceil(q * n), math.ceil(EPS * n)
    positions = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return any(abs(p - target) <= slack for p in positions)


def test_approx_quartiles_and_fences_admissible(spark, tables):
    cast = ratings.cast_ratings(spark, tables).collect()
    quart = {r.column_name: r for r in ratings.rating_quartiles_approx(spark, tables).collect()}
    fences = {r.column_name: r for r in ratings.iqr_fences_approx(spark, tables).collect()}
    for c in RATING_MEASURES:
        vals = _valid([None if r[c] is None else float(r[c]) for r in cast])
        assert quart[c].n == len(vals)
        for q, v in ((0.25, quart[c].q1), (0.75, fences[c].q3)):
            assert _admissible(vals, q, v)
        f = fences[c]
        assert f.iqr == f.q3 - f.q1 and f.lower == f.q1 - 1.5 * f.iqr and f.upper == f.q3 + 1.5 * f.iqr


def test_approx_filter_is_an_admissible_sequential_filter(spark, tables):
    cleaned = spark.read.parquet(f"{tables}/building_evaluations.parquet").transform(clean_ratings)
    rows = cleaned.collect()
    steps = outliers.fit_fences(cleaned, RATING_MEASURES, 1.5, EPS)
    kept = rows
    for f in steps:
        vals = _valid([None if r[f.column] is None else float(r[f.column]) for r in kept])
        assert _admissible(vals, 0.25, f.q1) and _admissible(vals, 0.75, f.q3)
        kept = [r for r in kept if r[f.column] is not None and not math.isnan(r[f.column])
                and f.lower <= r[f.column] <= f.upper]
    got = ratings.filter_outliers_approx(spark, tables).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, kept), key=repr)


def _brute_scan(tables_dir):
    """Latest successful download of each selected resource, parsed by header name."""
    selected = {}
    for r in pq.read_table(f"{tables_dir}/catalog_responses.parquet").to_pylist():
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        res = doc.get("result") if isinstance(doc, dict) else None
        if not (isinstance(doc, dict) and doc.get("success") is True and isinstance(res, dict)
                and isinstance(res.get("resources"), list)):
            continue
        for x in res["resources"]:
            if isinstance(x, dict) and isinstance(x.get("name"), str) and isinstance(x.get("url"), str) and ".csv" in x["url"]:
                selected.setdefault("apartment_ratings/" + x["name"], set()).add(x["url"])
    downloads = [d for d in pq.read_table(f"{tables_dir}/resource_downloads.parquet").to_pylist() if d["http_status"] == 200]
    rows = []
    for key, urls in selected.items():
        if not key.endswith(".csv"):
            continue
        cands = [d for d in downloads if d["url"] in urls]
        if not cands:
            continue
        best = min(cands, key=lambda d: (-d["fetched_at"].timestamp(), d["url"]))
        recs = [r for r in csv.reader(io.StringIO(best["body"].decode("utf-8-sig"), newline="")) if r]
        header = recs[0]
        if not all(c in header for c in RATING_COLUMNS):
            continue
        idx = [header.index(c) for c in RATING_COLUMNS]
        for rec in recs[1:]:
            rows.append(tuple((rec[i] if i < len(rec) and rec[i] != "" else None) for i in idx))
    return rows


def _norm(rows):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


def test_downloads_job_matches_cleaning_sql(spark, tables):
    scanned = _brute_scan(tables)
    con = duckdb.connect()
    cols = ", ".join(f"{c} VARCHAR" for c in RATING_COLUMNS)
    con.execute(f"CREATE TABLE building_evaluations ({cols})")
    con.executemany(f"INSERT INTO building_evaluations VALUES ({', '.join('?' * len(RATING_COLUMNS))})", scanned)
    want = con.execute(ratings.EXACT_SURVIVORS_SQL).fetchall()
    got = ingest.ratings_clean_from_downloads_job(spark, tables).collect()
    assert _norm(got) == _norm(want)
    assert len(got) > 0
