"""The command-line entry points on stored tables."""

from __future__ import annotations

import os

from rentwise.__main__ import main
from rentwise.sources.ratings_csv import read_ratings_csv


def test_ratings_clean_cli(spark, sf001, scratch):
    out = os.path.join(scratch, "processed")
    main([
        "ratings-clean", "--input", f"{sf001}/building_evaluations.parquet", "--input-format", "parquet",
        "--output", out, "--profile", os.path.join(scratch, "profile"),
    ])
    assert read_ratings_csv(spark, out).count() > 0
    assert spark.read.parquet(os.path.join(scratch, "profile")).count() == 1


def test_price_recheck_cli(spark, sf001, scratch):
    root = os.path.join(scratch, "state")
    args = [
        "price-recheck", "--state", f"{sf001}/listing_state.parquet", "--refreshes",
        f"{sf001}/ad_refreshes.parquet", "--as-of", "2024-01-15T00:00:00Z", "--state-root", root,
        "--updates", os.path.join(scratch, "updates"),
    ]
    main(args)
    first = spark.read.json(os.path.join(scratch, "updates")).count()
    main(args)  # reads the version just written: nothing has changed since
    assert first > 0
    assert spark.read.json(os.path.join(scratch, "updates")).count() == 0
    assert sorted(os.listdir(root))[:2] == ["v00000001", "v00000002"]


def test_producer_feeds_consumer(spark, sf001, scratch):
    tables = sf001
    from rentwise.plans.listings import listing_producer_job
    from rentwise.sources.tables import read_table
    from rentwise.streaming import jobs

    topic = os.path.join(scratch, "topic")
    main(["producer", "--pages", f"{tables}/search_pages.parquet", "--sink", topic])
    expected = listing_producer_job(spark, tables).count()
    envelopes = spark.read.parquet(topic)
    assert envelopes.count() == expected
    assert envelopes.select("topic", "partition", "offset").distinct().count() == expected
    source = jobs.TopicSource(topic)
    paths = jobs.ConsumerPaths(os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
    archive = jobs.run_archive(spark, source, paths)
    shown = read_table(spark, tables, "search_pages").count()
    assert archive.count() == expected and shown > 0


def test_downloads_and_consumer_cli(spark, sf001, scratch):
    from rentwise.plans.ingest import ratings_clean_from_downloads_job

    out = os.path.join(scratch, "processed")
    main([
        "ratings-from-downloads", "--catalog", f"{sf001}/catalog_responses.parquet",
        "--downloads", f"{sf001}/resource_downloads.parquet", "--raw-zone", os.path.join(scratch, "raw"),
        "--output", out, "--reports", os.path.join(scratch, "reports"),
    ])
    assert read_ratings_csv(spark, out).count() == ratings_clean_from_downloads_job(spark, sf001).count()
    assert spark.read.parquet(os.path.join(scratch, "reports", "header_check")).count() > 0

    topic = os.path.join(scratch, "topic")
    main(["producer", "--pages", f"{sf001}/search_pages.parquet", "--sink", topic])
    main(["consumer", "--source", topic, "--output", os.path.join(scratch, "out"),
          "--checkpoints", os.path.join(scratch, "cp")])
    archived = spark.read.parquet(os.path.join(scratch, "out", "archive")).count()
    assert archived == spark.read.parquet(topic).count()


def test_warehouse_and_building_register_cli(spark, sf001, scratch):
    main(["warehouse", "--messages", f"{sf001}/rent_messages.parquet", "--warehouse", f"{scratch}/warehouse"])
    assert spark.read.parquet(f"{scratch}/warehouse/versions/v00000001").count() > 0
    main([
        "building-register", "--input", f"{sf001}/building_evaluations.parquet", "--input-format", "parquet",
        "--output", f"{scratch}/register",
    ])
    register = spark.read.parquet(f"{scratch}/register")
    assert register.count() == register.select("RSN").distinct().count() > 0
