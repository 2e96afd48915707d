"""Run one report or job: ``python -m ratingsmith NAME DATA_DIR [--out PATH] [--show N]``.

``DATA_DIR`` holds the stored tables.  With ``--out`` a job writes its tables
under that folder, and a report's result is written there as Parquet
(replacing it); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
from inspect import signature

from pyspark.sql import SparkSession

from ratingsmith.plans.catalog import RUNNABLE
from ratingsmith.session import build_session


def run(spark: SparkSession, name: str, data_dir: str, out: str | None = None, show: int = 20) -> None:
    """Run report or job ``name`` over ``data_dir``: a job writes its tables under ``out``, a report its result."""
    report = RUNNABLE[name]
    writes_tables = "out" in signature(report).parameters
    result = report(spark, data_dir, out) if writes_tables else report(spark, data_dir)
    if out and not writes_tables:
        result.write.mode("overwrite").parquet(out)
    else:
        result.show(show)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ratingsmith", description=__doc__)
    parser.add_argument("name", choices=sorted(RUNNABLE), metavar="NAME",
                        help="report or job: " + ", ".join(sorted(RUNNABLE)))
    parser.add_argument("data_dir", help="folder of the stored tables")
    parser.add_argument("--out", help="folder for a job's tables, or for a report's result")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"ratingsmith-{args.name}", master=args.master)
    try:
        run(spark, args.name, args.data_dir, args.out, args.show)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
