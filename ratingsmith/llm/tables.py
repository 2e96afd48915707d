"""Readers of the document tables that the corpus operators work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's estimate for data that it knows nothing about is far beyond any real input.
UNKNOWN_BYTES = 1 << 60


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table (``documents``, ``pages``, ``benchmark`` or ``labels``) of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_size(docs: DataFrame) -> int:
    """Bytes of the input: Spark's estimate from its files, or else the measured length of ``text``."""
    estimate = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if estimate < UNKNOWN_BYTES:
        return estimate
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
