"""The application log as a Kafka topic.

``kafka_log_stream`` subscribes to the topic; ``from_kafka_records`` maps
Kafka's record columns onto the stored log-record shape, so every parser
and streaming job works unchanged on the live topic.  The Kafka connector
must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_kafka_records(records: DataFrame) -> DataFrame:
    """``(key, value, partition, offset, timestamp)`` as ``log_records`` columns.

    The offset becomes ``log_offset``; with one partition per topic offsets
    are unique, and with several the caller should fold the partition in
    (see ``partitioned_offset``).
    """
    return records.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").cast("int").alias("log_partition"),
        F.col("timestamp").alias("logged_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
    )


def partitioned_offset(records: DataFrame, partition_bits: int = 16) -> DataFrame:
    """Make ``log_offset`` unique across topic partitions: ``offset * 2^bits + partition``."""
    return records.withColumn(
        "log_offset", F.col("log_offset") * F.lit(1 << partition_bits) + F.col("log_partition"))


def kafka_log_stream(spark: SparkSession, servers: str, topic: str,
                     starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """A streaming DataFrame of the topic's records in the log-record shape, with unique ``log_offset``."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .options(**(options or {}))
           .load())
    return partitioned_offset(from_kafka_records(raw))
