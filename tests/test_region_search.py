"""Region search over location and category trees, on made-up trees with a cycle."""

from __future__ import annotations

from rentwise.operators.listings import descendants, search_in_region


def test_descendants_handle_depth_and_cycles(spark):
    # Made-up tree: 1 > 2 > 3 > 4, 1 > 5; 6 and 7 point at each other (a cycle); 8 is a root.
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 1), (6, 7), (7, 6), (8, None)]
    tree = spark.createDataFrame(rows, "location_id bigint, parent_id bigint")
    assert sorted(r[0] for r in descendants(tree, "location_id", 1).collect()) == [1, 2, 3, 4, 5]
    assert sorted(r[0] for r in descendants(tree, "location_id", 6).collect()) == [6, 7]
    assert sorted(r[0] for r in descendants(tree, "location_id", 99).collect()) == []


def test_search_in_region_keeps_subtrees_only(spark):
    locations = spark.createDataFrame([(1, None), (2, 1), (3, None)], "location_id bigint, parent_id bigint")
    categories = spark.createDataFrame([(10, None), (11, 10), (12, None)], "category_id bigint, parent_id bigint")
    flat = spark.createDataFrame(
        [(1, 0, 2, 11), (1, 1, 3, 11), (1, 2, 2, 12), (2, 0, None, 10), (2, 1, 1, 10), (2, 2, 1, 10)],
        "poll_id bigint, position int, location_id bigint, category_id bigint",
    )
    got = sorted((r.poll_id, r.position) for r in search_in_region(flat, locations, categories, 1, 10).collect())
    assert got == [(1, 0), (2, 1), (2, 2)]
