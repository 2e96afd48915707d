"""Column expressions on hand-picked values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from ratingsmith.functions.text import parse_decimal, parse_integer, strip_padding
from ratingsmith.functions.vectors import cosine, dot


def test_strip_padding_removes_control_characters(spark):
    df = spark.createDataFrame([("\t a b \r\n",), ("\x00x\x1f",), ("",), (None,)], "s string")
    got = [r.t for r in df.select(strip_padding(F.col("s")).alias("t")).collect()]
    assert got == ["a b", "x", "", None]


def test_number_parsing(spark):
    values = ["12", "+7", "-3", "1.5", "", " 4", "9223372036854775808", "2147483648", "4.", ".5", "1e3"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(parse_integer(F.col("s")).alias("i"), parse_integer(F.col("s"), int32=True).alias("i32"),
                     parse_decimal(F.col("s")).alias("d")).collect()
    ints = [r.i for r in rows]
    assert ints == [12, 7, -3, None, None, None, None, 2147483648, None, None, None]
    assert [r.i32 for r in rows][7] is None
    assert [r.d for r in rows] == [12.0, 7.0, -3.0, 1.5, None, None, 9223372036854775808.0, 2147483648.0,
                                   None, None, None]


def test_vector_expressions(spark):
    df = spark.createDataFrame([([1.0, 0.0], [1.0, 1.0]), ([0.0, 0.0], [1.0, 2.0])],
                               "a array<float>, b array<float>")
    rows = df.select(dot("a", "b").alias("d"), cosine(F.col("a"), F.col("b")).alias("c")).collect()
    assert rows[0].d == 1.0 and math.isclose(rows[0].c, 1 / math.sqrt(2), rel_tol=1e-12)
    assert rows[1].d == 0.0 and rows[1].c is None
