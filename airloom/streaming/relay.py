"""Jobs that forward messages between brokers without modifying their payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.topics import PREFIX
from airloom.operators import routing
from airloom.streaming.job import REPLAY, StreamJob, StreamOptions


def broker_relay_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
) -> DataFrame:
    """Relay sensor messages from the local broker to the remote one, and actuator messages back.

    ``outbox`` is partitioned by destination. Payloads in the result are hex-encoded.
    """
    job = StreamJob(spark, "broker_relay", options)
    routed_df = routing.route_messages(
        job.source(data_dir, "mqtt_messages"), prefix
    ).drop("origin")
    job.append("outbox", routed_df, "destination")
    job.run()
    return job.read("outbox", routed_df.schema).select(
        "seq", "destination", "topic", "ts", F.hex("payload").alias("payload_hex")
    )


def mqtt_kafka_bridge(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
) -> DataFrame:
    """Forward the remote MQTT broker's sensor messages to Kafka, rejecting invalid topic names.

    Writes ``messages`` and ``quarantine``, and returns their union with hex-encoded payloads.
    """
    job = StreamJob(spark, "bridge", options)
    messages = job.source(data_dir, "mqtt_messages").where(
        F.col("origin") == routing.REMOTE
    )
    bridged_df = routing.bridge_topics(messages, prefix).drop("origin")
    valid_df = bridged_df.where(F.col("error").isNull()).drop("error", "topic")
    invalid_df = bridged_df.where(F.col("error").isNotNull()).drop("kafka_topic")
    job.append("messages", valid_df)
    job.append("quarantine", invalid_df)
    if options.servers:
        records = valid_df.withColumnRenamed("kafka_topic", "topic")
        job.each_batch("publish", records, lambda batch_df, _: job.publish(batch_df))
    job.run()
    combined_df = job.read("messages", valid_df.schema).unionByName(
        job.read("quarantine", invalid_df.schema), allowMissingColumns=True
    )
    return combined_df.select(
        "seq", "kafka_topic", "ts", F.hex("payload").alias("payload_hex"), "error"
    )
