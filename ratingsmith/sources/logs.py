"""Rating events carried by application log lines.

A rating line holds the case-sensitive marker ``PRODUCT_RATING_PREFIX:``
followed by ``userId|productId|score|timestamp``.  The same expressions
serve batch DataFrames and streaming DataFrames, so a replayed log and the
live topic are parsed identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.text import field, parse_decimal, parse_integer, split_fields, strip_padding

# The text that introduces a rating payload in an application log line.
RATING_MARKER = "PRODUCT_RATING_PREFIX:"

EVENT_COLUMNS = ["event_id", "user_id", "product_id", "score", "event_ts"]


def has_marker(value: Column) -> Column:
    return value.isNotNull() & value.contains(RATING_MARKER)


def raw_payload(value: Column) -> Column:
    """Text after the first marker, up to the next marker or the line end."""
    return F.split_part(value, F.lit(RATING_MARKER), F.lit(2))


def extract_payloads(records: DataFrame) -> DataFrame:
    """Marked records as ``(log_offset, record_key, payload)``, keyed by user.

    The payload is trimmed of padding and empty payloads are dropped; the
    key is the payload's first field (the user id as text), so a topic
    partitioned by it keeps each user's events in order.
    """
    payload = strip_padding(raw_payload(F.col("value")))
    return (records.where(has_marker(F.col("value")))
            .select("log_offset", payload.alias("payload"))
            .where(F.length("payload") > 0)
            .select("log_offset",
                    strip_padding(F.substring_index("payload", "|", 1)).alias("record_key"),
                    "payload"))


def parse_events(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid rating events of ``log_records`` rows; everything else is dropped.

    ``event_id`` is the record's log offset, so a repeated delivery is a
    separate event with its own id.  ``keep`` names record columns (such
    as ``logged_at``) to carry along.
    """
    parts = split_fields(raw_payload(F.col("value")), r"\|")
    n_fields = F.coalesce(F.size(parts), F.lit(0))
    parsed = records.where(has_marker(F.col("value"))).select(
        F.col("log_offset").alias("event_id"),
        n_fields.alias("n_fields"),
        parse_integer(field(parts, 1)).alias("user_id"),
        parse_integer(field(parts, 2)).alias("product_id"),
        parse_decimal(field(parts, 3)).alias("score"),
        parse_integer(field(parts, 4)).alias("event_ts"),
        *keep,
    )
    valid = ((F.col("n_fields") >= 4) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
             & F.col("score").isNotNull() & F.col("event_ts").isNotNull())
    return parsed.where(valid).select(*EVENT_COLUMNS, *keep)
