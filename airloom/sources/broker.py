"""Kafka helpers for subscribing, publishing and reading archived records.

Live broker access requires Spark's Kafka connector, ``spark-sql-kafka-0-10``, on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.topics import matches_pattern

CONNECTOR = "kafka"
RECORD_ID = ("topic", "partition_no", "offset_no")


def read_topic_pattern(records: DataFrame, pattern: str) -> DataFrame:
    """Return the archived records whose topic fully matches a regular expression."""
    return records.where(matches_pattern(F.col("topic"), pattern))


def read_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return the archived records for ``topics``. The filter is pushed down to the Parquet scan."""
    return records.where(F.col("topic").isin(list(topics)))


def subscribe(
    spark: SparkSession,
    servers: str,
    topics: str | Sequence[str],
    starting_offsets: str = "latest",
    records_per_batch: int | None = None,
) -> DataFrame:
    """Subscribe to a topic pattern or list of topics and return a stream in the archive schema."""
    options = {
        "kafka.bootstrap.servers": servers,
        # Discover a new device's topics within seconds instead of minutes.
        "kafka.metadata.max.age.ms": "5000",
        "startingOffsets": starting_offsets,
        # Split a high-volume Kafka partition across multiple tasks.
        "maxRecordsPerPartition": "1000000",
    }
    if records_per_batch:
        options["maxOffsetsPerTrigger"] = str(records_per_batch)
    if isinstance(topics, str):
        options["subscribePattern"] = topics
    else:
        options["subscribe"] = ",".join(topics)
    records = spark.readStream.format(CONNECTOR).options(**options).load()
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("ts"),
        F.col("value").alias("payload"),
    )


def publish(messages: DataFrame, servers: str) -> None:
    """Publish each row's ``payload`` to its ``topic``, without a key. Delivery is at least once."""
    records = messages.select("topic", F.col("payload").cast("binary").alias("value"))
    records.write.format(CONNECTOR).mode("append").option(
        "kafka.bootstrap.servers", servers
    ).save()
