"""Vectors for users whom the factor export lacks, without training again.

With the item vectors fixed, a user's vector is the solution of a small ridge
regression on the user's own ratings.  Its sums add up over any split of the
ratings, so a very active user is worked on in several pieces.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_ROWS = 4096


def _piece_sums(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["features"].to_numpy()).astype(np.float64)
    n, total = rows["n"].to_numpy(np.float64), rows["total"].to_numpy(np.float64)
    squares = (vectors * n[:, None]).T @ vectors
    return pd.DataFrame({"user_id": rows["user_id"].iloc[:1], "n": [n.sum()], "squares": [squares.ravel()],
                         "products": [total @ vectors]})


def new_user_vectors(ratings: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame, reg: float = 0.01) -> DataFrame:
    """``(user_id, features)`` in double precision for rated users without a stored vector.

    Minimises the squared error over a user's rating rows plus ``reg`` times
    their number times the squared length.  Users without a rated product
    that has a vector get none.
    """
    missing = ratings.where("user_id IS NOT NULL").join(user_vectors, "user_id", "left_anti")
    pairs = (missing.where("score IS NOT NULL").groupBy("user_id", "product_id")
             .agg(F.count("*").alias("n"), F.sum("score").alias("total")))
    known = pairs.join(item_vectors.select("product_id", "features"), "product_id")
    pieces = pairs.groupBy("user_id").agg(F.ceil(F.count("*") / PIECE_ROWS).alias("pieces"))
    split = known.join(pieces, "user_id").withColumn("piece", F.pmod(F.xxhash64("product_id"), F.col("pieces")))
    sums = (split.select("user_id", "piece", "n", "total", "features").groupBy("user_id", "piece")
            .applyInPandas(_piece_sums, "user_id long, n double, squares array<double>, products array<double>"))

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        products = np.sum(np.stack(parts["products"].to_numpy()), axis=0)
        squares = np.sum(np.stack(parts["squares"].to_numpy()), axis=0).reshape(len(products), -1)
        vector = np.linalg.solve(squares + reg * parts["n"].sum() * np.eye(len(products)), products)
        return pd.DataFrame({"user_id": parts["user_id"].iloc[:1], "features": [vector]})
    return sums.groupBy("user_id").applyInPandas(solve, "user_id long, features array<double>")
