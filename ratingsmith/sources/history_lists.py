"""Exported per-user recent-rating lists: key ``userId:<id>``, entries ``productId:score``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.text import parse_decimal, parse_integer, strip_padding

KEY_PREFIX = "userId:"


def user_of_key(list_key):
    return parse_integer(F.substring(list_key, len(KEY_PREFIX) + 1, 1 << 30)).alias("user_id")


def parse_history_lists(lists: DataFrame) -> DataFrame:
    """One row per parseable entry: ``(user_id, position, product_id, score)``.

    ``position`` is the entry's 1-based place in the exported list (1 is the
    newest); entries that do not parse are skipped without renumbering.
    """
    keyed = lists.where(F.col("list_key").startswith(KEY_PREFIX)).select(
        user_of_key(F.col("list_key")), F.posexplode("entries").alias("pos", "entry"))
    colon = F.instr("entry", ":")
    product_text = strip_padding(F.substring_index("entry", ":", 1))
    score_text = strip_padding(F.expr("substring(entry, instr(entry, ':') + 1)"))
    parsed = keyed.where(F.col("user_id").isNotNull() & (colon > 0)).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        parse_integer(product_text).alias("product_id"),
        parse_decimal(score_text).alias("score"),
    )
    return parsed.where(F.col("product_id").isNotNull() & F.col("score").isNotNull())


def format_entry(product_id, score):
    """``productId:score`` with the score in fixed notation, one decimal."""
    return F.concat(product_id.cast("string"), F.lit(":"), F.format_string("%.1f", score))
