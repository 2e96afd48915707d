"""The comma-separated ratings export: ``userId,productId,score,timestamp``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.text import field, parse_decimal, parse_integer, split_fields

RATING_FIELDS = 4


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, line)`` rows; ``reason`` is null for accepted lines.

    Fields past the fourth are ignored, so ``4,5`` in the score position
    reads as score 4 and timestamp 5, exactly as the format's readers do.
    """
    parts = split_fields(F.col("line"), ",")
    user_id = parse_integer(field(parts, 1), int32=True)
    product_id = parse_integer(field(parts, 2), int32=True)
    score = parse_decimal(field(parts, 3))
    rated_at = parse_integer(field(parts, 4))
    n_fields = F.coalesce(F.size(parts), F.lit(0))
    bad_number = user_id.isNull() | product_id.isNull() | score.isNull() | rated_at.isNull()
    reason = (F.when(n_fields < RATING_FIELDS, F.lit("fields"))
              .when(bad_number, F.lit("number")))
    return lines.select(
        "line_no", "line",
        user_id.alias("user_id"), product_id.alias("product_id"),
        score.alias("score"), rated_at.alias("rated_at"),
        reason.alias("reason"),
    )


def scan_ratings(lines: DataFrame) -> DataFrame:
    """Accepted rating lines as typed rows, one per line."""
    return (classify_rating_lines(lines).where(F.col("reason").isNull())
            .select("line_no", "user_id", "product_id", "score", "rated_at"))


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    return (classify_rating_lines(lines).where(F.col("reason").isNotNull())
            .select(F.lit("ratings").alias("source"), "line_no", "line", "reason"))
