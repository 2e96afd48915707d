"""The front-page list of trending products, kept current from the log stream.

The raters of every hour are stored in a folder of their own.  A micro-batch
adds to the hours that it touches, reads only the hours that share a window
with them, and replaces the lists of those windows, however late its
records are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingsmith.operators import trending
from ratingsmith.session import checkpointed
from ratingsmith.sources.logs import parse_events
from ratingsmith.sources.sinks import latest_per_key, write_batch

RENEWAL = {"processingTime": "1 hour"}
RATERS = "product_id long, user_id long, hour long, batch long"


def start_trending(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                   hours: int = trending.WINDOW_HOURS, k: int = trending.TOP) -> StreamingQuery:
    """Renew the lists of all windows that new records fall into; hourly unless ``trigger`` says otherwise."""
    raters_path, lists = os.path.join(out, "raters"), os.path.join(out, "lists")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = checkpointed(trending.raters_by_hour(batch))
        # A batch that is tried again has the same hours, so it replaces all that it wrote.
        (new.withColumn("batch", F.lit(batch_id)).repartitionByRange("hour", "product_id", "user_id")
         .write.partitionBy("hour", "batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(raters_path))
        touched = [r["hour"] for r in new.select("hour").distinct().collect()]
        near = {hour + d for hour in touched for d in range(1 - hours, hours)}
        renewed = {hour + d for hour in touched for d in range(1, hours + 1)}
        known = new
        if touched:
            stored = batch.sparkSession.read.schema(RATERS).parquet(raters_path)
            known = stored.where(F.col("hour").isin(near)).select("hour", "product_id", "user_id").distinct()
        windows = trending.raters_by_window(known, hours).where(F.col("window_end").isin(renewed))
        ranked = trending.top_of_windows(windows, k)
        nested = ranked.groupBy("window_end").agg(F.sort_array(F.collect_list(F.struct("rank", "product_id", "raters"))).alias("top"))
        write_batch(nested, lists, batch_id, "window_end")

    events = parse_events(records, keep=("logged_at",))
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or RENEWAL)).start()


def trending_table(spark: SparkSession, out: str) -> DataFrame:
    """The current list of every window, also while the stream runs."""
    rows = latest_per_key(spark, os.path.join(out, "lists"), "window_end").select("window_end", F.inline("top"))
    return rows.withColumn("window_end", F.timestamp_seconds(F.col("window_end") * 3600))
