"""Published lists, vectors of new users and the quality of ranked lists."""

from __future__ import annotations

import numpy as np
import pytest
from ratingsmith.operators.new_users import new_user_vectors


def test_new_users_get_the_ridge_solution(spark, monkeypatch):
    monkeypatch.setattr("ratingsmith.operators.new_users.PIECE_ROWS", 3)
    rng = np.random.default_rng(1)
    items = rng.normal(size=(12, 4))
    rows = [(1, p, float(p % 5)) for p in range(10)] + [(1, 3, 5.0), (2, 4, 2.0), (3, 99, 1.0), (4, 1, 1.0)]
    ratings = spark.createDataFrame(rows, "user_id long, product_id long, score double")
    stored = spark.createDataFrame([(4, [0.0] * 4)], "user_id long, features array<double>")
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "product_id long, features array<double>")
    for repeated in (ratings, ratings.unionAll(ratings)):
        got = {r.user_id: r.features for r in new_user_vectors(repeated, stored, vectors).collect()}
        assert set(got) == {1, 2}
        for user, x in got.items():
            own = [(items[p], s) for u, p, s in rows if u == user]
            y, s = np.array([a for a, _ in own]), np.array([b for _, b in own])
            assert np.allclose(x, np.linalg.solve(y.T @ y + 0.01 * len(own) * np.eye(4), y.T @ s))
