"""Online scoring over a whole log, in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.operators import online, online_quality
from ratingsmith.plans.sqltext import EVENTS_PARSED, HISTORY_PARSED
from ratingsmith.sources import tables
from ratingsmith.sources.logs import parse_events
from ratingsmith.sources.neighbours import neighbour_edges
from ratingsmith.session import checkpointed


def _inputs(spark: SparkSession, data_dir: str):
    events = parse_events(tables.log_records(spark, data_dir))
    edges = neighbour_edges(tables.product_neighbours(spark, data_dir))
    rated = tables.ratings(spark, data_dir).select("user_id", "product_id")
    return events, edges, rated


def top_similar_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user's latest event, the 20 most similar products the user has not rated."""
    events, edges, rated = _inputs(spark, data_dir)
    history = checkpointed(online.latest_events(events))
    return online.top_similar_candidates(online.triggers_of(history), edges, rated)


_EDGES = """
edges AS (
  SELECT product_id, r.product_id AS neighbor_id, max(r.score) AS sim
  FROM (SELECT product_id, unnest(recs) AS r FROM product_neighbours)
  WHERE r.product_id IS NOT NULL AND r.score IS NOT NULL GROUP BY ALL
)"""

_HISTORY = """
hist AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) AS hpos
    FROM events_sql) WHERE hpos <= 21
), rated AS (SELECT user_id, product_id FROM ratings)"""

# Exported entries follow a user's events, and streamed ratings count as rated.
_LIVE_HISTORY = f"""
{HISTORY_PARSED}, merged AS (
  SELECT user_id, product_id, score, 0 AS src, event_ts AS ts, event_id AS seq, 0 AS pos FROM events_sql
  UNION ALL SELECT user_id, product_id, score, 1, NULL, NULL, position FROM history_sql
  WHERE user_id IN (SELECT user_id FROM events_sql)
), hist AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src, ts DESC, seq DESC, pos) AS hpos
    FROM merged) WHERE hpos <= 21
), rated AS (SELECT user_id, product_id FROM ratings UNION SELECT user_id, product_id FROM events_sql)"""

_TOP = """
cand AS (
  SELECT t.user_id, e.neighbor_id AS product_id, e.sim
  FROM hist t JOIN edges e ON e.product_id = t.product_id
  WHERE t.hpos = 1
    AND NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = t.user_id AND r.product_id = e.neighbor_id)
), top AS (
  SELECT * FROM (
    SELECT user_id, product_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY sim DESC, product_id) AS INTEGER) AS rank, sim
    FROM cand) WHERE rank <= 20
)"""

_CANDIDATES = f"{EVENTS_PARSED}, {_EDGES}, {_HISTORY}, {_TOP}"

TOP_SIMILAR_CANDIDATES_SQL = f"WITH {_CANDIDATES} SELECT * FROM top"


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's candidates scored against the user's 21 latest events."""
    events, edges, rated = _inputs(spark, data_dir)
    # Bounded (21 rows per user) and used twice: materialised once.
    history = checkpointed(online.latest_events(events))
    triggers = online.triggers_of(history)
    # One trigger per user, each with at most the longest stored list of neighbours.
    bound = triggers.count() * online.longest_list(edges)
    candidates = online.top_similar_candidates(triggers, edges, rated, rows_bound=bound)
    return online.candidate_scores(candidates, history, edges)


_SCORED = """
m AS (
  SELECT c.user_id, c.product_id, e.sim, h.score AS r
  FROM top c JOIN hist h ON h.user_id = c.user_id
  JOIN edges e ON e.product_id = c.product_id AND e.neighbor_id = h.product_id
  WHERE e.sim > 0.6
), s AS (
  SELECT user_id, product_id,
         sum(sim * r) / count(*) + log10(greatest(count(*) FILTER (WHERE r > 3), 1))
           - log10(greatest(count(*) FILTER (WHERE r <= 3), 1)) AS score,
         CAST(count(*) AS INTEGER) AS matches,
         CAST(count(*) FILTER (WHERE r > 3) AS INTEGER) AS high,
         CAST(count(*) FILTER (WHERE r <= 3) AS INTEGER) AS low
  FROM m GROUP BY user_id, product_id
)"""

_SCORES = f"{_CANDIDATES}, {_SCORED}"

CANDIDATE_SCORES_SQL = f"""
WITH {_SCORES}
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank
FROM s
"""

_LISTS = """
SELECT u.user_id,
       coalesce(list({'product_id': s.product_id, 'score': s.score} ORDER BY s.score DESC, s.product_id)
                FILTER (WHERE s.product_id IS NOT NULL), []) AS recs
FROM (SELECT DISTINCT user_id FROM events_sql) u LEFT JOIN s ON s.user_id = u.user_id
GROUP BY u.user_id
"""

# The final recommendation table of the online job: one row per user with a
# valid event, the scored candidates best first (possibly none).
ONLINE_RECS_SQL = f"WITH {_SCORES} {_LISTS}"

# The same for the live service.
LIVE_RECS_SQL = f"WITH {EVENTS_PARSED}, {_EDGES}, {_LIVE_HISTORY}, {_TOP}, {_SCORED} {_LISTS}"


def online_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online job's final table computed from the whole log at once."""
    return online.recommend(*_inputs(spark, data_dir))


def online_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the online lists held the product that the user rated next, by position in the list."""
    events, edges, _ = _inputs(spark, data_dir)
    return online_quality.hits_by_position(events, edges, tables.ratings(spark, data_dir))


# Each judged event stands for a user of its own.
ONLINE_QUALITY_SQL = f"""
WITH {EVENTS_PARSED}, {_EDGES}, ev AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS p FROM events_sql
), seen AS (
  SELECT n.event_id, o.product_id FROM ev n JOIN ev o ON o.user_id = n.user_id AND o.p < n.p
  UNION SELECT n.event_id, r.product_id FROM ev n JOIN ratings r ON r.user_id = n.user_id AND coalesce(r.rated_at < n.event_ts, true)
), judged AS (
  SELECT * FROM ev WHERE p > 1 AND (event_id, product_id) NOT IN (SELECT (event_id, product_id) FROM seen)
), hist AS (
  SELECT n.event_id AS user_id, n.p - o.p AS hpos, o.product_id, o.score
  FROM judged n JOIN ev o ON o.user_id = n.user_id AND o.p BETWEEN n.p - 21 AND n.p - 1
), rated AS (SELECT event_id AS user_id, product_id FROM seen), {_TOP}, {_SCORED}, lists AS (
  SELECT s.user_id, s.product_id, row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, s.product_id) AS position FROM s
)
SELECT CAST(x.position AS INTEGER) AS position, (SELECT count(*) FROM judged) AS judged, count(l.user_id) AS shown, count(j.event_id) AS hits
FROM (SELECT unnest(range(1, 21)) AS position) x LEFT JOIN lists l ON l.position = x.position
LEFT JOIN judged j ON j.event_id = l.user_id AND j.product_id = l.product_id GROUP BY x.position
"""
