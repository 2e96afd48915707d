"""Products that most users rated within a sliding window of whole hours.

An hour is a number of hours since 1970 (UTC), and a window is named by the
hour at which it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.operators.stats import top_k_per_group

WINDOW_HOURS = 24
TOP = 20


def raters_by_hour(events: DataFrame) -> DataFrame:
    """Distinct ``(hour, product_id, user_id)`` of rating events, by the time at which they were logged."""
    hour = F.floor(F.unix_seconds("logged_at") / 3600).cast("long")
    return events.select(hour.alias("hour"), "product_id", "user_id").distinct()


def raters_by_window(raters: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """``(window_end, product_id, raters)``: distinct users in the ``hours`` before each window's end.

    A user counts from the hour after a rating until the window has left it
    behind, or until the user's next rating takes over.  So each rating adds
    one rise and one fall to its product, not a row for each window, and
    only the sums per product and hour are spread over the windows.
    """
    again = F.lead("hour").over(Window.partitionBy("product_id", "user_id").orderBy("hour"))
    stays = raters.select("product_id", (F.col("hour") + 1).alias("first"), F.least(F.col("hour") + hours, again).alias("last"))
    steps = stays.select("product_id", F.explode(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("step")))).alias("s"))
    summed = steps.groupBy("product_id", F.col("s.at").alias("at")).agg(F.sum("s.step").alias("step"))
    by_time = Window.partitionBy("product_id").orderBy("at")
    levels = summed.select("product_id", "at", F.sum("step").over(by_time).alias("raters"), F.lead("at").over(by_time).alias("next"))
    return levels.where("raters > 0").select(F.explode(F.sequence("at", F.col("next") - 1)).alias("window_end"), "product_id", "raters")


def top_of_windows(raters: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` products with the most raters of each window, ties to the lower id."""
    ranked = top_k_per_group(raters, "window_end", [F.desc("raters"), F.asc("product_id")], k)
    return ranked.select("window_end", F.col("rank").cast("int"), "product_id", "raters")
