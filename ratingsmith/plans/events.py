"""Reports over the log topic, the exported lists and the stored neighbour lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.operators import history, ratings_quality
from ratingsmith.plans.sqltext import EVENTS_PARSED, HISTORY_PARSED, strip
from ratingsmith.session import workspace
from ratingsmith.sources import tables
from ratingsmith.sources.sinks import latest_per_key, write_batch
from ratingsmith.sources.history_lists import parse_history_lists as parse_lists
from ratingsmith.sources.logs import parse_events
from ratingsmith.sources.neighbours import neighbour_edges as flatten_neighbours


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(tables.log_records(spark, data_dir))


def parse_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating events of the log, one per record, repeats included."""
    return events(spark, data_dir)


PARSE_RATING_EVENTS_SQL = f"WITH {EVENTS_PARSED} SELECT * FROM events_sql"


def parse_history_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported recent-rating lists as one row per parseable entry."""
    return parse_lists(tables.history_lists(spark, data_dir))


PARSE_HISTORY_LISTS_SQL = f"WITH {HISTORY_PARSED} SELECT * FROM history_sql"


def neighbour_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored similar-product lists as a pairwise similarity lookup."""
    return flatten_neighbours(tables.product_neighbours(spark, data_dir))


NEIGHBOUR_EDGES_SQL = """
SELECT product_id, r.product_id AS neighbor_id, max(r.score) AS sim
FROM (SELECT product_id, unnest(recs) AS r FROM product_neighbours)
WHERE r.product_id IS NOT NULL AND r.score IS NOT NULL
GROUP BY ALL
"""


def rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-product pairs rated in the store, on the stream, or both."""
    return ratings_quality.rated_pairs(tables.ratings(spark, data_dir), events(spark, data_dir))


RATED_PAIRS_SQL = f"""
WITH {EVENTS_PARSED}
SELECT user_id, product_id, bool_or(s) AS in_store, bool_or(e) AS in_stream FROM (
  SELECT user_id, product_id, true AS s, false AS e FROM ratings
  UNION ALL
  SELECT user_id, product_id, false, true FROM events_sql
) GROUP BY user_id, product_id
"""


def merge_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported lists updated with the log's newer rating events, cut to 21.

    The lists table is upserted: the exported lists are its base version and
    only users with new events get a newer version, so every other user's
    list is left as it was.  Returns the table read back.
    """
    out = workspace(spark, "merge_recent_history")
    entries = parse_history_lists(spark, data_dir)
    new_events = events(spark, data_dir)
    write_batch(history.first_entries(entries), out, 0, "user_id")
    touched = entries.join(new_events.select("user_id").distinct(), "user_id", "left_semi")
    write_batch(history.merge_recent_history(touched, new_events), out, 1, "user_id")
    return latest_per_key(spark, out, "user_id")


MERGE_RECENT_HISTORY_SQL = f"""
WITH {EVENTS_PARSED}, {HISTORY_PARSED}, u AS (
  SELECT user_id, product_id, score, 0 AS src, event_ts AS ts, event_id AS seq, 0 AS pos FROM events_sql
  UNION ALL
  SELECT user_id, product_id, score, 1, NULL, NULL, position FROM history_sql
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src, ts DESC, seq DESC, pos) AS rn FROM u
)
SELECT user_id, list({{'product_id': product_id, 'score': score}} ORDER BY rn) AS history
FROM r WHERE rn <= 21 GROUP BY user_id
"""


# Each user's 21 newest valid events, newest first.
USER_HISTORY_SQL = f"""
WITH {EVENTS_PARSED}, r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) AS rn
  FROM events_sql
)
SELECT user_id, list({{'product_id': product_id, 'score': score}} ORDER BY rn) AS history
FROM r WHERE rn <= 21 GROUP BY user_id
"""

# Per product: valid events and their mean score.
STREAM_RATING_COUNTS_SQL = f"""
WITH {EVENTS_PARSED}
SELECT product_id, count(*) AS events, avg(score) AS avg_score FROM events_sql GROUP BY product_id
"""

# Every marked record with a non-empty payload, keyed by the payload's first field.
LOG_EXTRACT_SQL = f"""
WITH p AS (
  SELECT log_offset, {strip("split_part(value, 'PRODUCT_RATING_PREFIX:', 2)")} AS payload
  FROM log_records WHERE value IS NOT NULL AND contains(value, 'PRODUCT_RATING_PREFIX:')
)
SELECT log_offset, {strip("split_part(payload, '|', 1)")} AS record_key, payload
FROM p WHERE length(payload) > 0
"""


def event_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: valid events, events over an hour late, and the largest lag."""
    arrivals = parse_events(tables.log_records(spark, data_dir), keep=("logged_at",))
    return ratings_quality.event_lag_by_day(arrivals, late_after_seconds=3600)


EVENT_LAG_REPORT_SQL = f"""
WITH {EVENTS_PARSED}, a AS (
  SELECT e.event_ts, CAST(floor(epoch(l.logged_at)) AS BIGINT) AS arrived
  FROM events_sql e JOIN log_records l ON l.log_offset = e.event_id
)
SELECT CAST(strftime(make_timestamp(arrived * 1000000), '%Y%m%d') AS INTEGER) AS day,
       count(*) AS events, count(*) FILTER (WHERE arrived - event_ts > 3600) AS late_events,
       max(arrived - event_ts) AS max_lag_seconds
FROM a GROUP BY day
"""


# The store's rows, then every event that neither it nor another event already gave.
RATING_INGEST_SQL = f"""
WITH {EVENTS_PARSED}, e AS (SELECT DISTINCT user_id, product_id, score, event_ts AS rated_at FROM events_sql)
SELECT user_id, product_id, score, rated_at FROM ratings
UNION ALL
SELECT * FROM e ANTI JOIN ratings USING (user_id, product_id, score, rated_at)
"""

# Per 2 seconds of arrival: events, those after a newer one of their user, and those after at most 20 newer ones.
LATE_EVENTS_SQL = f"""
WITH {EVENTS_PARSED}, n AS (
  SELECT e.event_id, count(o.event_id) AS newer FROM events_sql e
  LEFT JOIN events_sql o ON o.user_id = e.user_id AND o.event_id < e.event_id AND o.event_ts > e.event_ts
  GROUP BY e.event_id
)
SELECT to_timestamp(2 * floor(epoch(l.logged_at) / 2)) AS batch_start, count(*) AS events,
       count(*) FILTER (WHERE newer > 0) AS late_events, count(*) FILTER (WHERE newer BETWEEN 1 AND 20) AS late_in_history
FROM n JOIN log_records l ON l.log_offset = n.event_id GROUP BY batch_start
"""

TRENDING_NOW_SQL = f"""
WITH {EVENTS_PARSED}, w AS (
  SELECT unnest(range(1, 25)) + CAST(floor(epoch(l.logged_at) / 3600) AS BIGINT) AS hour, product_id, user_id
  FROM events_sql e JOIN log_records l ON l.log_offset = e.event_id
), n AS (SELECT hour, product_id, count(DISTINCT user_id) AS raters FROM w GROUP BY ALL)
SELECT to_timestamp(hour * 3600) AS window_end,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY raters DESC, product_id) AS INTEGER) AS rank, product_id, raters
FROM n QUALIFY rank <= 20
"""
