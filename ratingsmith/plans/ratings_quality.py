"""Integrity and history reports over the rating store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.operators import history, ratings_quality
from ratingsmith.sources import tables


def exact_duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows stored more than once, with their number of copies."""
    return ratings_quality.exact_duplicate_ratings(tables.ratings(spark, data_dir))


EXACT_DUPLICATE_RATINGS_SQL = """
SELECT user_id, product_id, score, rated_at, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) > 1
"""


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each product."""
    return ratings_quality.latest_rating_per_pair(tables.ratings(spark, data_dir))


LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, product_id,
       arg_max(score, (rated_at IS NOT NULL, coalesce(rated_at, 0), score)) AS score,
       max(rated_at) AS rated_at, count(*) AS ratings_seen
FROM ratings GROUP BY user_id, product_id
"""


def users_without_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated users missing from the user factor export, with their rating rows."""
    return ratings_quality.rows_per_key_without(
        tables.ratings(spark, data_dir), "user_id", tables.user_vectors(spark, data_dir), "user_id")


USERS_WITHOUT_VECTORS_SQL = """
SELECT user_id, count(*) AS rating_rows FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM user_vectors) GROUP BY user_id
"""


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 21 most recent ratings, position 1 the newest."""
    return history.recent_ratings(tables.ratings(spark, data_dir))


RECENT_RATINGS_SQL = """
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
           ORDER BY rated_at DESC NULLS LAST, product_id, score DESC) AS INTEGER) AS position,
         product_id, score, rated_at
  FROM ratings
) WHERE position <= 21
"""


def build_history_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export-format recent-rating lists seeded from the rating store."""
    return history.build_history_lists(tables.ratings(spark, data_dir))


BUILD_HISTORY_LISTS_SQL = f"""
WITH r AS ({RECENT_RATINGS_SQL})
SELECT 'userId:' || user_id AS list_key,
       list(product_id || ':' || printf('%.1f', score) ORDER BY position) AS entries
FROM r GROUP BY user_id
"""
