"""Run a streaming job as a lasting service over any source of log records.

``python -m ratingsmith.live online --tables DIR --root DIR --log PATH`` keeps
the recommendation lists current from log files as they land in ``PATH``.
``--source kafka --option kafka.bootstrap.servers=... --option subscribe=...``
reads a topic instead.  The service runs until it is stopped, and started
again with the same ``--root`` it goes on where it was; ``--once`` ends it when everything is consumed.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingsmith.plans import streams
from ratingsmith.session import build_session
from ratingsmith.sources import tables
from ratingsmith.sources.replay import size_in_bytes
from ratingsmith.sources.topics import from_kafka_records, partitioned_offset
from ratingsmith.streaming import jobs, trending


def log_records(spark: SparkSession, source: str, path: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Log records as a stream from files of format ``source`` in ``path``, or from a Kafka topic."""
    reader = spark.readStream.format(source).options(**(options or {}))
    if source == "kafka":
        return partitioned_offset(from_kafka_records(reader.load()))
    return reader.schema(tables.SCHEMAS["log_records"]).load(path)


def _online(records: DataFrame, data_dir: str, root: str, trigger: dict | None) -> list[StreamingQuery]:
    return streams.start_live_online(records, data_dir, root, trigger)


def _ingest(records: DataFrame, data_dir: str, root: str, trigger: dict | None) -> list[StreamingQuery]:
    ratings = tables.ratings(records.sparkSession, data_dir)
    store = jobs.user_folders(records.sparkSession, os.path.join(root, "ratings"), jobs.RATING, size_in_bytes(ratings))
    store.write(ratings, "store")
    return [jobs.start_rating_ingest(records, store, os.path.join(root, "checkpoint"), trigger)]


def _extract(records: DataFrame, data_dir: str, root: str, trigger: dict | None) -> list[StreamingQuery]:
    return [jobs.start_log_extract(records, os.path.join(root, "payloads"), os.path.join(root, "checkpoint"), trigger)]


def _trending(records: DataFrame, data_dir: str, root: str, trigger: dict | None) -> list[StreamingQuery]:
    return [trending.start_trending(records, os.path.join(root, "trending"), os.path.join(root, "checkpoint"), trigger)]


SERVICES = {"online": _online, "ingest": _ingest, "extract": _extract, "trending": _trending}


def start(spark: SparkSession, argv: list[str]) -> list[StreamingQuery]:
    """Start the service that the command line names; returns its running queries."""
    args = _parser().parse_args(argv)
    records = log_records(spark, args.source, args.log, dict(o.split("=", 1) for o in args.option))
    return SERVICES[args.service](records, args.tables, args.root, streams.TO_THE_END if args.once else None)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m ratingsmith.live", description=__doc__)
    parser.add_argument("service", choices=sorted(SERVICES))
    parser.add_argument("--tables", required=True, help="folder of the stored tables")
    parser.add_argument("--root", required=True, help="shared folder for the service's tables and progress")
    parser.add_argument("--log", help="folder in which log files land")
    parser.add_argument("--source", default="parquet", help="format of the log source")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option of the log source")
    parser.add_argument("--once", action="store_true", help="end when everything is consumed")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    return parser


def main(argv: list[str]) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"ratingsmith-live-{args.service}", master=args.master)
    try:
        queries = start(spark, argv)
        if args.once:
            for query in queries:
                query.awaitTermination()
        else:
            # The service ends as a whole when one of its queries fails.
            spark.streams.awaitAnyTermination()
    finally:
        spark.stop()


if __name__ == "__main__":
    import sys

    main(sys.argv[1:])
