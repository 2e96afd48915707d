"""Replay of rating events: did the online list hold what the user rated next?

Every event is judged against the list that its user was shown just before.
The replay numbers each user's events, and treats each judged event as a
user of its own, whose history is the events just before it.  Very active
users are numbered day by day, so no task meets all events of one user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.operators import online
from ratingsmith.operators.joins import look_up
from ratingsmith.operators.stats import top_k_per_group
from ratingsmith.session import checkpointed

DAY = 86_400
LAST_ID = 2 ** 63 - 1


def _moment() -> Column:
    return F.struct(F.col("event_ts").alias("ts"), F.col("event_id").alias("id"))


def numbered_events(events: DataFrame) -> DataFrame:
    """``events`` with ``place``: the event's place among its user's, in order of ``(event_ts, event_id)`` from 1."""
    daily = events.withColumn("day", F.floor(F.col("event_ts") / DAY))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = daily.groupBy("user_id", "day").count().select(
        "user_id", "day", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    in_day = F.row_number().over(Window.partitionBy("user_id", "day").orderBy("event_ts", "event_id"))
    return daily.withColumn("in_day", in_day).join(days, ["user_id", "day"]).select(
        *events.columns, (F.col("earlier") + F.col("in_day")).alias("place"))


def rated_since(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(user_id, product_id, since)``: the moment from which on a user has rated a product.

    A stored rating counts for events after its second, and one without a time for all.
    """
    stored = ratings.select("user_id", "product_id", F.struct(
        F.coalesce("rated_at", F.lit(-LAST_ID)).alias("ts"), F.lit(LAST_ID).alias("id")).alias("at"))
    return (events.select("user_id", "product_id", _moment().alias("at")).unionByName(stored)
            .groupBy("user_id", "product_id").agg(F.min("at").alias("since")))


def hits_by_position(events: DataFrame, edges: DataFrame, ratings: DataFrame, history_size: int = online.HISTORY_SIZE,
                     k: int = online.CANDIDATES) -> DataFrame:
    """``(position, judged, shown, hits)`` for each of the ``k`` positions of the online lists.

    Judged are events with an earlier event of their user, for a product that
    the user had not rated by then.  ``shown`` counts those whose list reached
    the position, and ``hits`` those whose list held their product there.
    """
    events = checkpointed(numbered_events(events))
    since = checkpointed(rated_since(events, ratings.join(events.select("user_id").distinct(), "user_id", "left_semi")))
    # The event itself is the earliest rating of its product, or another one came before it.
    judged = checkpointed(events.where("place > 1").join(since, ["user_id", "product_id"]).where(F.col("since") == _moment())
                          .select("user_id", "place", "event_id", _moment().alias("moment"), F.col("product_id").alias("rated_id")))
    follows = events.select("user_id", "product_id", "score", F.explode(F.sequence(F.lit(1), F.lit(history_size))).alias("hpos"),
                            (F.col("place") + F.col("hpos")).alias("place"))
    past = checkpointed(follows.join(judged, ["user_id", "place"]).select(
        F.col("event_id"), F.col("user_id").alias("rater"), "moment", "hpos", "product_id", "score"))
    triggers = checkpointed(past.where("hpos = 1").select("event_id", "rater", "moment", F.col("product_id").alias("trigger_id")))
    near = look_up(triggers, edges.withColumnRenamed("product_id", "trigger_id"), ["trigger_id"])
    known = since.select(F.col("user_id").alias("rater"), F.col("product_id").alias("neighbor_id"), "since")
    unrated = near.join(known, ["rater", "neighbor_id"], "left").where(F.col("since").isNull() | (F.col("since") >= F.col("moment")))
    candidates = top_k_per_group(unrated.select(F.col("event_id").alias("user_id"), F.col("neighbor_id").alias("product_id"), "sim"),
                                 "user_id", [F.desc("sim"), F.asc("product_id")], k)
    scores = online.candidate_scores(candidates, past.withColumnRenamed("event_id", "user_id"), edges)
    held = scores.join(judged.select(F.col("event_id").alias("user_id"), "rated_id"), "user_id")
    found = held.groupBy(F.col("rank").alias("position")).agg(
        F.count("*").alias("shown"), F.count_if(F.col("product_id") == F.col("rated_id")).alias("hits"))
    positions = events.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("position"))
    return positions.join(F.broadcast(found), "position", "left").select(
        "position", F.lit(judged.count()).cast("long").alias("judged"),
        F.coalesce("shown", F.lit(0)).cast("long").alias("shown"), F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))
