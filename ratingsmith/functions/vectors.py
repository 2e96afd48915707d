"""Array arithmetic for factor vectors, as built-in higher-order functions.

Stored factors are 32-bit floats; every expression here widens each element
to double before multiplying, so products and sums are double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Double-precision dot product of two equally long numeric arrays."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    """Euclidean length in double precision."""
    return F.sqrt(dot(a, a))


def to_double_array(a: Column) -> Column:
    return F.transform(a, lambda x: x.cast("double"))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; null when either vector is all zeros."""
    denom = norm(a) * norm(b)
    return F.when(denom > 0, dot(a, b) / denom)
