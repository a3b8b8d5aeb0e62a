"""Command-line entry points of the batch and streaming jobs.

    python -m rentwise ratings-clean --input CSV_GLOB --output DIR [--relative-error 0] [--legacy-layout]
    python -m rentwise ratings-ingest --catalog PARQUET --downloads PARQUET --raw-zone DIR
    python -m rentwise ratings-from-downloads --catalog P --downloads P --raw-zone DIR --output DIR --reports DIR
    python -m rentwise producer --pages PARQUET [--sink DIR] [--kafka SERVERS/TOPIC]
    python -m rentwise consumer --source DIR_OR_BROKERS [--format parquet|kafka] --output DIR --checkpoints DIR
    python -m rentwise price-recheck --state DIR --refreshes PARQUET --as-of ISO_TIME --state-root DIR --updates DIR

Paths may be any file system Spark can reach. The session is created with
the settings passed to ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rentwise")
    sub = p.add_subparsers(dest="job", required=True)
    c = sub.add_parser("ratings-clean", help="clean building evaluations and write CSV")
    c.add_argument("--input", required=True)
    c.add_argument("--output", required=True)
    c.add_argument("--input-format", default="csv")
    c.add_argument("--relative-error", type=float, default=0.0)
    c.add_argument("--legacy-layout", action="store_true", help="one headerless output file")
    c.add_argument("--profile")
    i = sub.add_parser("ratings-ingest", help="land catalog CSV resources in the raw zone")
    i.add_argument("--catalog", required=True)
    i.add_argument("--downloads", required=True)
    i.add_argument("--raw-zone", required=True)
    d = sub.add_parser("ratings-from-downloads", help="land, scan, clean and write")
    d.add_argument("--catalog", required=True)
    d.add_argument("--downloads", required=True)
    d.add_argument("--raw-zone", required=True)
    d.add_argument("--output", required=True)
    d.add_argument("--reports", required=True)
    pr = sub.add_parser("producer", help="publish search results as keyed messages")
    pr.add_argument("--pages", required=True)
    pr.add_argument("--sink", help="folder of the file-fed topic (Parquet envelopes)")
    pr.add_argument("--kafka", help="<bootstrap servers>/<topic>")
    co = sub.add_parser("consumer", help="decode, archive, first sightings and updates")
    co.add_argument("--source", required=True)
    co.add_argument("--format", default="parquet")
    co.add_argument("--topic", default="rent")
    co.add_argument("--output", required=True)
    co.add_argument("--checkpoints", required=True)
    co.add_argument("--continuous", action="store_true", help="keep running instead of stopping")
    co.add_argument("--updates-kafka", help="send updates to <bootstrap servers>/<topic>")
    co.add_argument("--complete", action="store_true", help="the input has ended: release all updates")
    tr = sub.add_parser("tracker", help="first sightings, expiry, re-checks and updates from an empty state")
    tr.add_argument("--source", required=True)
    tr.add_argument("--format", default="parquet")
    tr.add_argument("--topic", default="rent")
    tr.add_argument("--refreshes", required=True, help="folder that re-fetches are logged to")
    tr.add_argument("--state", required=True)
    tr.add_argument("--updates", required=True)
    tr.add_argument("--checkpoint", required=True)
    tr.add_argument("--complete", action="store_true", help="the input has ended: release all updates")
    rc = sub.add_parser("price-recheck", help="one round of the price re-check loop")
    rc.add_argument("--state", required=True, help="state table used when the state root is empty")
    rc.add_argument("--refreshes", required=True)
    rc.add_argument("--as-of", required=True)
    rc.add_argument("--state-root", required=True)
    rc.add_argument("--updates", required=True)
    wh = sub.add_parser("warehouse", help="load topic messages into the table of listing versions")
    wh.add_argument("--messages", required=True)
    wh.add_argument("--warehouse", required=True)
    br = sub.add_parser("building-register", help="current score and change of every building")
    br.add_argument("--input", required=True)
    br.add_argument("--input-format", default="csv")
    br.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"rentwise-{args.job}").getOrCreate()
    if args.job == "ratings-clean":
        from rentwise.plans.ratings import run_ratings_clean

        run_ratings_clean(
            spark, args.input, args.output, args.relative_error,
            header=not args.legacy_layout, single_file=args.legacy_layout,
            input_format=args.input_format, profile_path=args.profile,
        )
    elif args.job == "ratings-ingest":
        from rentwise.plans.ingest import run_ingest

        run_ingest(spark.read.parquet(args.catalog), spark.read.parquet(args.downloads), args.raw_zone)
    elif args.job == "ratings-from-downloads":
        from rentwise.plans.ingest import run_ratings_from_downloads

        run_ratings_from_downloads(
            spark.read.parquet(args.catalog), spark.read.parquet(args.downloads),
            args.raw_zone, args.output, args.reports,
        )
    elif args.job == "producer":
        from rentwise.plans.listings import run_producer

        run_producer(spark.read.parquet(args.pages), args.sink, args.kafka)
    elif args.job == "consumer":
        from rentwise.streaming import jobs

        source = jobs.TopicSource(args.source, args.format, topic=args.topic)
        paths = jobs.ConsumerPaths(args.output, args.checkpoints, args.updates_kafka)
        if args.continuous:
            for q in jobs.start_consumer(spark, source, paths, continuous=True):
                q.awaitTermination()
        else:
            jobs.run_consumer(spark, source, paths, args.complete)
    elif args.job == "tracker":
        from rentwise.streaming import jobs

        topic = jobs.TopicSource(args.source, args.format, topic=args.topic).read(spark)
        logged = spark.readStream.schema(spark.read.parquet(args.refreshes).schema).parquet(args.refreshes)
        jobs.run_tracker(spark, topic, logged, args.state, args.updates, args.checkpoint, args.complete)
    elif args.job == "price-recheck":
        from rentwise.plans.listings import run_price_recheck
        from rentwise.sources.state_store import read_current_state

        state = read_current_state(spark, args.state_root)
        if state is None:
            state = spark.read.parquet(args.state)
        as_of = dt.datetime.fromisoformat(args.as_of.replace("Z", "+00:00"))
        run_price_recheck(state, spark.read.parquet(args.refreshes), as_of, args.state_root, args.updates)
    elif args.job == "warehouse":
        from rentwise.plans.warehouse import load_listings

        load_listings(spark.read.parquet(args.messages), args.warehouse)
    elif args.job == "building-register":
        from rentwise.plans.buildings import run_building_register
        from rentwise.sources.ratings_csv import scan_csv

        read = spark.read.format(args.input_format).load
        run_building_register(scan_csv(spark, args.input) if args.input_format == "csv" else read(args.input), args.output)


if __name__ == "__main__":
    main()
