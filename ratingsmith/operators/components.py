"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``.  Each round hangs every node's
    larger neighbours, and then its smaller ones, on the smallest node it
    knows, so long chains shrink by half a round and the links end as stars.
    A node with many links is only ever aggregated, never gathered.
    """
    checkpoint_root(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node <> low").distinct().checkpoint()
    while True:
        both = stars.unionAll(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        nearest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        large = (both.where("low > node").join(nearest, "node")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct().checkpoint())
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .unionAll(least.select("node", F.col("least").alias("low")))).distinct().checkpoint()
        settled = small.exceptAll(stars).isEmpty() and small.count() == stars.count()
        stars = small
        if settled:
            return stars.select("node", F.col("low").alias("component")).unionAll(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
