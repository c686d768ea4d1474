"""Tests for jobs that read from or write to Kafka, using a fake connector."""

import json
import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from airloom.sources import broker
from airloom.streaming.job import StreamOptions
from airloom.streaming.landing import ingest_readings_job
from airloom.streaming.live import live_broker_job
from airloom.streaming.relay import mqtt_kafka_bridge
from airloom.streaming.windowed import short_window_csv_job
from tests.support import naive_timestamp, utc_timestamp, collect_sorted_rows, settings

# Placeholder address; no connection is made.
BOOTSTRAP_SERVERS = "broker.invalid:9092"
CO2_TOPIC = "iot-sensors-d1-SCD41-co2"
BROKER_RECORDS = [
    ("iot-sensors-d1-RPR0521RS-proximity", 0, b"9"),
    ("iot-sensors-d1-RPR0521RS-proximity", 1, b"8"),
    (CO2_TOPIC, 2, b"701"),
    ("iot-sensors-d1-BH1750-illumination", 3, b"10"),
    ("iot-sensors-d1-BH1750-illumination", 40, b"20"),
    ("iot-sensors-d1-BH1750_avg-illumination", 41, b"15.00"),
]


@pytest.fixture
def published(spark, tmp_path, monkeypatch):
    """Fake the Kafka connector's schema and options; yield a function listing published messages."""
    records = [
        (None, value, topic, 0, i, utc_timestamp(seconds), 0)
        for i, (topic, seconds, value) in enumerate(BROKER_RECORDS)
    ]
    servers = BOOTSTRAP_SERVERS
    sink_dir = str(tmp_path)

    class FakeKafkaReader(DataSourceStreamReader):
        def __init__(self, options):
            self.pattern = options.get("subscribePattern") or options[
                "subscribe"
            ].replace(",", "|")
            self.start = {"earliest": 0, "latest": len(records)}[
                options["startingOffsets"]
            ]

        def initialOffset(self):
            return {"offset": self.start}

        def latestOffset(self):
            return {"offset": len(records)}

        def partitions(self, start, end):
            return [
                InputPartition(slice(start["offset"], end["offset"])),
                InputPartition(slice(0)),
            ]

        def read(self, partition):
            return (
                row
                for row in records[partition.value]
                if re.fullmatch(self.pattern, row[2])
            )

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, rows):
            messages = [(topic, value.decode()) for topic, value in rows]
            Path(sink_dir, f"sent-{uuid.uuid4()}").write_text(json.dumps(messages))
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int"
            )

        def streamReader(self, schema):
            return {servers: FakeKafkaReader(self.options)}[
                self.options["kafka.bootstrap.servers"]
            ]

        def writer(self, schema, overwrite):
            return {servers: FakeKafkaWriter()}[self.options["kafka.bootstrap.servers"]]

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(broker, "CONNECTOR", FakeKafkaDataSource.name())

    def read_published_messages():
        batches = [json.loads(file.read_text()) for file in tmp_path.glob("sent-*")]
        return sorted(tuple(message) for batch in batches for message in batch)

    # Unlike the real connector, a Python data source needs this wrapper to stop at the latest offset.
    with settings(
        spark, {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}
    ):
        yield read_published_messages


@pytest.fixture
def from_the_start():
    return StreamOptions(
        mode="drain", servers=BOOTSTRAP_SERVERS, starting_offsets="earliest"
    )


def test_live_job_publishes_logged_messages_and_ignores_its_output_topics(
    spark, published, from_the_start
):
    logged_df = live_broker_job(spark, "unused", from_the_start)
    assert published() == collect_sorted_rows(logged_df, "topic", "payload")
    alert = "ALERT: student d1 detected occupancy at 1704067200000"
    assert [message for message in published() if not message[0].endswith("_new")] == [
        ("iot-actuators-d1-co2_threshold-crossed", "yes"),
        ("iot-sensors-d1-BH1750_avg-illumination", "15.00"),
        ("iot-sensors-d1-analytics-alerts", alert),
        ("iot-sensors-d1-co2_threshold-crossed", "yes"),
    ]
    assert len({topic for topic, _ in published() if topic.endswith("_new")}) == 9


def test_subscription_defaults_to_latest_offsets(spark, published):
    assert ingest_readings_job(
        spark, "unused", StreamOptions(servers=BOOTSTRAP_SERVERS)
    ).isEmpty()


def test_subscribes_to_explicit_topic_list(spark, published, from_the_start):
    ingested_df = ingest_readings_job(
        spark, "unused", from_the_start, topics=[CO2_TOPIC, "other"]
    )
    assert collect_sorted_rows(ingested_df, "topic", "offset_no", "ts", "value") == [
        (CO2_TOPIC, 2, 2, 701)
    ]


def test_short_windows_are_published_as_csv(spark, published, from_the_start):
    short_window_csv_job(spark, "unused", from_the_start, topic="summary")
    assert ("summary", "SCD41-co2,1704067210000,701.00,701.00,701.00") in published()


def test_bridge_publishes_only_accepted_messages(
    spark, data, published, from_the_start
):
    topics = ["iot/sensors/d1/SCD41/co2", "iot/sensors/lab-7/SCD41/co2"]
    data.add(
        "mqtt_messages",
        [
            (i, "remote", topic, naive_timestamp(0), b"5")
            for i, topic in enumerate(topics)
        ],
    )
    mqtt_kafka_bridge(spark, data.path, from_the_start)
    assert published() == [(CO2_TOPIC, "5")]
