"""Typed readers for the service's stored tables.

Every table is read with an explicit schema, so no job pays for schema
inference and a changed file fails loudly instead of silently re-typing a
column.  Readers return lazy DataFrames: Catalyst prunes the columns a job
never touches and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECS = T.ArrayType(T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
]))

SCHEMAS: dict[str, T.StructType] = {
    "catalogue_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "rating_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]),
    "log_records": T.StructType([
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "history_lists": T.StructType([
        T.StructField("list_key", T.StringType()),
        T.StructField("entries", T.ArrayType(T.StringType())),
    ]),
    "product_neighbours": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("recs", RECS),
    ]),
    "item_vectors": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]),
    "user_vectors": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]),
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def followed_path(data_dir: str, name: str) -> str:
    """The table's path as a pattern: streams read a table that is one file only through a pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema, whatever format it is stored in."""
    return spark.read.format(fmt).options(**(options or {})).schema(SCHEMAS[name]).load(table_path(data_dir, name, fmt))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def catalogue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalogue_lines")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_records")


def history_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_lists")


def product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_neighbours")


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_vectors")


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_vectors")
