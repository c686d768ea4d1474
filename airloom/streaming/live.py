"""Run the statistics, alert and consumer jobs as a single service on the log broker."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.topics import (
    PREFIX,
    PUBLISHER_ID,
    analytics_topic,
    series_pattern,
)
from airloom.streaming import alerts, control, windowed
from airloom.streaming.job import REPLAY, StreamJob, StreamOptions
from airloom.streaming.records import add_readings_query, read_record_stream


def live_broker_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    publisher_id: str = PUBLISHER_ID,
) -> DataFrame:
    """Run window statistics, occupancy alerts and the light and CO2 consumer on the log broker.

    If ``options.servers`` is set, subscribes to all series topics, which excludes the job's own
    output topics, and publishes the results back. Otherwise, performs a dry run over the archive.
    Event time follows the latest record, so idle partitions do not block progress. Records are read
    and parsed once for all three rules. Returns every message sent.
    """
    job = StreamJob(spark, "live_broker", options)
    alert_topic = analytics_topic(alerts.ALERTS, prefix, publisher_id)
    rules = {
        control.BOARD_MESSAGES: control.light_co2_consumer_rule(prefix),
        alerts.ALERTS: alerts.occupancy_alert_rule(alert_topic),
        windowed.STAT_MESSAGES: windowed.window_stats_rule(prefix, publisher_id),
    }
    add_readings_query(
        job, read_record_stream(job, data_dir, series_pattern(prefix)), rules
    )
    job.run()

    def build_message_log(job_name: str, messages: DataFrame, ts_col: str) -> DataFrame:
        columns = [
            F.lit(job_name).alias("job"),
            "topic",
            F.col(ts_col).alias("ts"),
            "payload",
        ]
        return messages.select(*columns)

    stat_messages = job.read(windowed.STAT_MESSAGES, windowed.STAT_MESSAGES_SCHEMA)
    alert_messages = alerts.build_alert_messages(
        job.read(alerts.ALERTS, alerts.ALERTS_SCHEMA), alert_topic
    )
    board_messages = job.read(control.BOARD_MESSAGES, control.BOARD_MESSAGES_SCHEMA)
    logs = [
        build_message_log("window_stats", stat_messages, "window_end"),
        build_message_log("occupancy_alerts", alert_messages, "second_ts"),
        build_message_log("light_co2_consumer", board_messages, "ts"),
    ]
    return reduce(DataFrame.unionByName, logs)
