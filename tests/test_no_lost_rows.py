"""Inputs at the edges that once cost rows; all values are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rentwise.functions.strictjson import parse_json
from rentwise.operators.listings import descendants
from rentwise.plans.listings import topic_envelopes
from rentwise.plans.ratings import quartiles_by_ward
from rentwise.sources.ratings_csv import read_ratings_csv, write_csv
from rentwise.sources.state_store import write_state_version
from rentwise.streaming import jobs
from rentwise.streaming.topic import LATENESS_SECONDS


def test_deep_trees_are_followed_to_the_end(spark):
    tree = spark.range(70).select(
        F.col("id").alias("location_id"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent_id")
    )
    assert descendants(tree, "location_id", 0).count() == 70


def test_watermark_stays_behind_the_allowed_lateness():
    assert LATENESS_SECONDS > 4 * 86_400


def test_offsets_of_long_pages_do_not_meet_the_next_poll(spark):
    rows = spark.sql(
        "select '1' key, '{}' value, poll_id, position, timestamp'2024-01-01' polled_at "
        "from (select explode(array(1L, 2L)) poll_id), (select explode(sequence(0, 10000)) position)"
    )
    assert topic_envelopes(rows).select("offset").distinct().count() == 2 * 10_001


def test_headerless_csv_keeps_rows_after_a_quoted_line_end(spark, scratch):
    rows = spark.createDataFrame([("a\r\nb", 1), ("c", 2), ("d\re", 3)], "name string, number int")
    for header in (False, True):
        path = os.path.join(scratch, f"csv-{header}")
        write_csv(rows, path, header=header, single_file=True)
        back = read_ratings_csv(spark, path, header=header, schema=rows.schema)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_an_empty_state_can_be_read_back(spark, scratch):
    state = spark.createDataFrame([], "month date, id string")
    assert write_state_version(state, os.path.join(scratch, "state")).count() == 0


def test_quartiles_by_ward_are_values_of_the_data(spark):
    rows = [("A", "x", s) for s in (10.0, 20.0, 30.0, 40.0, 50.0)] + [("A", " ", 7.0), ("a", "x", 1.0), ("a", "x", 2.0)]
    ratings = spark.createDataFrame(rows, "WARDNAME string, PROPERTY_TYPE string, SCORE double")
    assert sorted(map(tuple, quartiles_by_ward(ratings).collect())) == [
        ("A", " ", 1, 7.0, 7.0, 7.0),
        ("A", "x", 5, 20.0, 30.0, 40.0),
        ("a", "x", 2, 1.0, 1.0, 2.0),
    ]


def test_topic_copy_keeps_rows_of_any_lateness_once(spark, scratch):
    source = os.path.join(scratch, "topic")
    # Made-up deliveries: the second file repeats one and brings one that is two months late.
    for rows in (["(0, timestamp'2024-03-01')", "(1, timestamp'2024-03-02')"],
                 ["(1, timestamp'2024-03-02')", "(2, timestamp'2024-01-01')"]):
        spark.sql(
            "select cast('2' as binary) key, cast('{}' as binary) value, 'rent' topic, 0 partition, "
            f"cast(o as bigint) offset, t timestamp, 0 timestampType from values {', '.join(rows)} v(o, t)"
        ).coalesce(1).write.mode("append").parquet(source)
        paths = jobs.ConsumerPaths(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoints"))
        copied = jobs.run_topic_copy(spark, jobs.TopicSource(source), paths)
    assert sorted(r.offset for r in copied.collect()) == [0, 1, 2]


def test_json_must_be_one_whole_value(spark):
    # Made-up texts around the edge of well-formed JSON.
    texts = {
        '{"id":"1"}': '{"id":"1"}',
        ' {"id":"1"}\n': '{"id":"1"}',
        '{"id":"1"} trailing': None,
        '{"id":"1"}{"id":"2"}': None,
        '{"id":"1"},0] x': None,
        '{"id":"1","price":5,"id":"2"}': '{"id":"2","price":5}',
        '{"id":"1","id":"2"} x': None,
        '{"id":"1","id":': None,
        "null": "null",
        "7": "7",
        "": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: r.json for r in rows.select("text", F.to_json(parse_json(F.col("text"))).alias("json")).collect()}
    assert found == texts
