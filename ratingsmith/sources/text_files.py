"""Lines of plain text files, numbered in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsmith.operators.joins import broadcast_if_small
from ratingsmith.session import checkpointed


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of the text file or files at ``path``, from 1 and on from file to file by name.

    A line ends at a line feed, a carriage return or both.  Files are read
    in splits by many tasks; a split's first number follows from the row
    counts of those before it.  The rows are written once before they are
    counted, as a second read could cut the files in other places.
    """
    split = ["_file", "_start"]
    rows = checkpointed(spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_row")))
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy(*split).agg(F.count("*").alias("n"), F.min("_row").alias("_first")).select(
        *split, "_first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return rows.join(broadcast_if_small(splits), split).select(
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "line")
