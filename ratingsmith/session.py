"""Session construction and the shared working folder.

Jobs that write tables, stream checkpoints or saved models put them under a
*workspace*: a folder inside the cluster's shared checkpoint location
(``spark.checkpoint.dir``).  The setting is read from the session; only a
local-mode session without it gets a private scratch folder, so tests and
laptops work without configuration while cluster runs always land on shared
storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "ratingsmith", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE and Arrow."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoint files of DataFrames that are no longer referenced are
        # deleted by Spark's cleaner instead of accumulating on shared storage.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  When neither is set and the session runs in local mode,
    a scratch folder is created and registered; on a cluster a missing
    setting is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="ratingsmith-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job run under the checkpoint root.

    ``fresh`` gives every call its own sub-folder, so repeated runs never see
    each other's output; pass ``False`` to reuse a stable location (for a
    stream that must resume from its checkpoint).
    """
    root = checkpoint_root(spark)
    path = os.path.join(root, "ratingsmith", name)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, where any executor can read it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
