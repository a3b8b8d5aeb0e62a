"""Queries compared with their DuckDB reference SQL over the stored tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from rentwise.operators import cleaning
from rentwise.plans import listings, ratings

TABLES = ["building_evaluations", "search_pages", "ad_locations", "ad_categories", "listing_state"]

CASES = [
    (ratings.project_rating_columns, cleaning.PROJECTED_RATINGS_SQL),
    (ratings.null_profile, cleaning.NULL_PROFILE_SQL),
    (ratings.drop_incomplete_ratings, cleaning.COMPLETE_RATINGS_SQL),
    (ratings.strip_error_marker, cleaning.STRIPPED_RATINGS_SQL),
    (ratings.cast_ratings, cleaning.CAST_RATINGS_SQL),
    (ratings.select_numeric_columns, cleaning.NUMERIC_RATINGS_SQL),
    (ratings.filter_rating_range, cleaning.SCORE_IN_RANGE_SQL),
    (ratings.rating_quartiles_exact, ratings.EXACT_QUARTILES_SQL),
    (ratings.iqr_fences_exact, ratings.EXACT_FENCES_SQL),
    (ratings.filter_outliers_exact, ratings.EXACT_SURVIVORS_SQL),
    (ratings.filter_outliers_reference, ratings.EXTREMES_SURVIVORS_SQL),
    (ratings.outlier_filter_trace, ratings.FILTER_TRACE_SQL),
    (ratings.rating_outliers_removed, ratings.REMOVED_ROWS_SQL),
    (ratings.ratings_clean_job, ratings.EXACT_SURVIVORS_SQL),
    (ratings.ratings_clean_reference_job, ratings.EXTREMES_SURVIVORS_SQL),
    (listings.flatten_listings, listings.FLAT_LISTINGS_SQL),
    (listings.search_listings, listings.SEARCH_LISTINGS_SQL),
    (listings.search_listings_in_region, listings.REGION_LISTINGS_SQL),
    (listings.newest_listings, listings.NEWEST_LISTINGS_SQL),
    (listings.parse_state_keys, listings.STATE_KEYS_SQL),
    (listings.expire_state, listings.EXPIRED_STATE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, duck, query, sql):
    folder, con = duck
    got = sorted((tuple(_norm(x) for x in r) for r in query(spark, folder).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want
