"""Streams equal their batch definitions, across batches, restarts and crashes."""

from __future__ import annotations

import os
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F
from ratingsmith.operators.joins import look_up
from ratingsmith.session import checkpointed
from ratingsmith.sources.tables import SCHEMAS


def test_a_trigger_of_a_third_of_all_users_stays_spread(spark):
    triggers = checkpointed(spark.range(0, 30_000, 1, 8).selectExpr("id AS user_id", "if(id % 3 = 0, 5, id) AS trigger_id"))
    edges = checkpointed(spark.range(0, 30_000, 1, 8).selectExpr("id AS trigger_id", "id + 1 AS neighbor_id", "0.9 AS sim"))
    joined = look_up(triggers, edges, ["trigger_id"])
    assert joined.count() == 30_000
    hot = joined.where("trigger_id = 5").groupBy(F.spark_partition_id()).count().collect()
    assert len(hot) >= 8 and max(r["count"] for r in hot) < 2_000


def test_batch_folders_and_snapshots(spark, tmp_path):
    import os

    from ratingsmith.sources.sinks import latest_per_key, write_batch

    out = str(tmp_path / "lists")
    want = {}
    for folder in range(1, 8):
        rows = [(u, folder * 10 + u) for u in range(folder % 3, 6, 2)]
        want.update(dict(rows))
        write_batch(spark.createDataFrame(rows, "user_id bigint, value bigint"), out, folder, "user_id",
                    snapshot_every=2)
    # A retried batch replaces its folder and its snapshot with the same content.
    rows = [(u, 6 * 10 + u) for u in range(0, 6, 2)]
    write_batch(spark.createDataFrame(rows, "user_id bigint, value bigint"), out, 6, "user_id",
                snapshot_every=2)
    assert sorted(os.listdir(os.path.join(out, "_snapshots"))) == ["upto=2", "upto=4", "upto=6"]
    got = {r.user_id: r.value for r in latest_per_key(spark, out, "user_id").collect()}
    assert got == want
