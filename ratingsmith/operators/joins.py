"""Join helpers that pick a broadcast only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.session import checkpointed

# Rows of a narrow key table (two longs and a double) that fit comfortably in
# every executor's memory when broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df`` and mark it for broadcast when it has at most ``max_rows`` rows.

    Larger inputs are returned as they are and joined by a shuffle.  The
    checkpoint keeps the measured rows and the joined rows identical.
    """
    stable = checkpointed(df)
    if stable.count() <= max_rows:
        return F.broadcast(stable)
    return stable


# At most this many keys can each hold more than one in HOT_KEYS of all rows.
HOT_KEYS = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined to ``table``, which has one row, or a short list of them, for each of ``keys``.

    Keys that hold more than a thousandth of ``rows`` number a thousand at
    most, so their part of the table is broadcast and their rows stay spread
    as they were; the other rows are shuffled.  Both inputs are read more than once and should be stored.
    """
    hot = rows.groupBy(*keys).count().where(F.col("count") > max(rows.count() // HOT_KEYS, HOT_KEYS)).select(*keys)
    few = table.join(F.broadcast(hot), keys, "left_semi")
    marked = rows.join(F.broadcast(few.select(*keys).distinct().withColumn("_hot", F.lit(True))), keys, "left")
    cold = marked.where(F.col("_hot").isNull()).drop("_hot").join(table, keys)
    return rows.join(F.broadcast(few), keys).unionByName(cold)
