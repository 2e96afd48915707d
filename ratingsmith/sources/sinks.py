"""Writers for the service's output tables.

Versioned keyed tables (recommendation and history lists) are upserted in
versions: each version writes only the keys it changes into its own
``batch=<id>`` folder, replaced whole on retry, and a reader takes every
key's row from its highest version.

Every write replaces its table whole (``overwrite``), so a re-run or a
retried job leaves the same content.  Keyed layouts range-partition the
rows by the lookup key and sort within files, which makes each file cover a
disjoint key range; Parquet keeps per-row-group min/max statistics, so a
lookup of one key reads only the files and row groups whose range holds it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)


def write_keyed_table(df: DataFrame, path: str, key: str, partitions: int | None = None,
                      fmt: str = "parquet") -> None:
    """Replace the table at ``path``, clustered and range-ordered by ``key``."""
    ranged = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    write_table(ranged.sortWithinPartitions(key), path, fmt)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def batch_folder(out: str, batch_id: int) -> str:
    return os.path.join(out, f"batch={batch_id}")


# Every this many batch folders, the latest row per key is written as a
# snapshot; readers then take the newest snapshot and only the later
# batch folders, so reading the table does not grow with the stream's age.
SNAPSHOT_EVERY = 20


def _snapshots(out: str) -> str:
    # A leading underscore hides the folder from partition discovery of ``out``.
    return os.path.join(out, "_snapshots")


def _newest_snapshot(spark: SparkSession, out: str, before: int | None = None) -> int | None:
    try:
        versions = spark.read.parquet(_snapshots(out)).select("upto").distinct()
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("upto") < before)
    return versions.agg(F.max("upto")).first()[0]


def latest_per_key(spark: SparkSession, out: str, key: str, upto: int | None = None) -> DataFrame:
    """Each key's row from its highest batch folder under ``out``.

    Starts from the newest snapshot (below ``upto`` when given) and reads
    only batch folders after it; the partition filter prunes the rest.
    ``upto`` also caps the batch folders read.
    """
    batches = read_back(spark, out)
    cols = [c for c in batches.columns if c not in (key, "batch")]
    base = _newest_snapshot(spark, out, before=upto)
    rows = batches.withColumnRenamed("batch", "version")
    if base is not None:
        rows = rows.where(F.col("version") > base)
    if upto is not None:
        rows = rows.where(F.col("version") <= upto)
    if base is not None:
        snap = (spark.read.parquet(_snapshots(out)).where(F.col("upto") == base)
                .withColumnRenamed("upto", "version"))
        rows = rows.unionByName(snap.select(*rows.columns))
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("version")).alias("v"))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in cols])


def write_batch(df: DataFrame, out: str, folder_id: int, key: str,
                snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Replace batch folder ``folder_id``; every ``snapshot_every`` folders, snapshot the table.

    Both writes replace their folder whole, so a retried batch leaves the
    same folders; the snapshot is built from older snapshots and batches
    only, never from the folder it replaces.
    """
    df.write.mode("overwrite").parquet(batch_folder(out, folder_id))
    if snapshot_every and folder_id > 0 and folder_id % snapshot_every == 0:
        snap = latest_per_key(df.sparkSession, out, key, upto=folder_id)
        snap.write.mode("overwrite").parquet(os.path.join(_snapshots(out), f"upto={folder_id}"))
