"""The document pipeline: from raw documents to a mixed training set.

Each stage takes ``(spark, docs, data_dir)`` and works on what its predecessor
kept.  ``run`` writes every stage's result as Parquet in the shared working
folder, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm import decontamination, line_dedup, mixing, near_dedup, quality_rules
from ratingsmith.llm.tables import read_corpus_table
from ratingsmith.session import workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold nothing but repeated lines go."""
    return line_dedup.drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, folder = read_corpus_table(spark, data_dir, "documents"), workspace(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
