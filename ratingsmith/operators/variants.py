"""Groups of near-identical products, such as one article in several colours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.operators.blocks import pairs_above
from ratingsmith.operators.components import connected_components
from ratingsmith.operators.joins import look_up
from ratingsmith.operators.stats import rating_counts
from ratingsmith.session import checkpointed

VARIANT_SIMILARITY = 0.9


def variant_groups(item_vectors: DataFrame, ratings: DataFrame, threshold: float = VARIANT_SIMILARITY) -> DataFrame:
    """Products connected by vectors above ``threshold`` cosine, directly or through others.

    Columns ``product_id``, ``group_id`` (the lowest id of the group),
    ``main_product_id`` (its most rated product, ties to the lower id) and
    ``members``.  Products without a close neighbour have no row.
    """
    # Many near-identical products have a link for every two of them, so only those that connect a group are returned.
    links = pairs_above(item_vectors, threshold, connecting=True).where("product_id < neighbor_id")
    found = connected_components(links.select(F.col("product_id").alias("a"), F.col("neighbor_id").alias("b")))
    members = checkpointed(found.select(F.col("node").alias("product_id"), F.col("component").alias("group_id")))
    rated = members.join(rating_counts(ratings), "product_id", "left")
    popularity = F.struct(F.coalesce("count", F.lit(0)), -F.col("product_id"))
    groups = checkpointed(rated.groupBy("group_id").agg(
        F.max_by("product_id", popularity).alias("main_product_id"), F.count("*").alias("members")))
    return look_up(members, groups, ["group_id"]).select("product_id", "group_id", "main_product_id", "members")
