"""Rating-store statistics against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from ratingsmith.operators import stats as st_operators


def test_tasks_hold_few_sketches(spark, monkeypatch):
    monkeypatch.setattr(st_operators, "SKETCHED_ROWS", 10)
    ratings = spark.createDataFrame([(user, user % 7, 1_600_000_000) for user in range(300)], "user_id long, product_id long, rated_at long")
    raters = st_operators.approx_distinct_raters(ratings)
    assert raters.rdd.getNumPartitions() == 30
    assert {r.product_id for r in raters.collect()} == set(range(7))
