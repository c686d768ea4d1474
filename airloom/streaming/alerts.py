"""Streaming alerts for occupancy, high CO2 while occupied, and inactive devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.series import (
    CO2_LIMIT_PPM,
    CO2_METRIC,
    PROXIMITY_LIMIT,
    is_proximity_hit,
)
from airloom.functions.times import seconds_between, add_seconds
from airloom.functions.topics import (
    PREFIX,
    analytics_topic,
    series_fields,
    series_pattern,
)
from airloom.operators.lookups import get_latest_rows, with_trailing_aggregates
from airloom.operators.messages import format_alert, with_topic
from airloom.operators.parsing import parse_payloads
from airloom.operators.sequences import (
    PAIR_COLUMNS,
    PAIR_WITHIN_S,
    find_consecutive_hits,
    mark_hits,
    assign_run_ids,
)
from airloom.operators.timeline import ScanAggregate, Timeline, following, previous
from airloom.sources.broker import RECORD_ID
from airloom.sources.folders import stage_as_parquet
from airloom.sources.sinks import write_console
from airloom.streaming.job import REPLAY, StreamJob, StreamOptions
from airloom.streaming.ordered import (
    EventTimeStep,
    add_ordered_query,
    with_event_time_ordering,
    to_heartbeats_unless,
    micros_to_timestamp,
)
from airloom.streaming.records import (
    RECORD_ORDER,
    add_readings_query,
    read_record_stream,
)
from airloom.streaming.steps import Rule

ALERTS = "alerts"
ALERTS_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, device_id string, first_ts timestamp, "
    "second_ts timestamp, first_value double, second_value double, alert string"
)


def occupancy_alert_rule(
    alert_topic: str,
    hit_limit: float = PROXIMITY_LIMIT,
    within_s: float = PAIR_WITHIN_S,
    console: bool = False,
) -> Rule:
    """Build the rule that detects occupancy in broker readings and writes the ``alerts`` table."""

    def emit_alerts(step: EventTimeStep) -> None:
        marked = mark_hits(step.rows, hit_limit).select(
            "device_id", *RECORD_ORDER, "value", "hit"
        )
        combined = step.with_recalled("open_hits", marked)
        recent = combined.where(add_seconds("ts", within_s) > step.until)
        step.remember(
            "open_hits",
            get_latest_rows(recent, ["device_id"], RECORD_ORDER).where("hit"),
        )
        pairs = find_consecutive_hits(
            Timeline.of(combined, ["device_id"], RECORD_ORDER), within_s
        )
        alerts = pairs.select(
            *RECORD_ID, "device_id", *PAIR_COLUMNS, format_alert().alias("alert")
        )
        if console or step.job.options.servers:
            alerts = stage_as_parquet(alerts)
        step.write(ALERTS, alerts)
        step.job.publish(build_alert_messages(alerts, alert_topic))
        if console:
            write_console(alerts, "alert")

    return with_event_time_ordering(ALERTS, emit_alerts)


def build_alert_messages(alerts: DataFrame, topic: str) -> DataFrame:
    """Convert ``alerts`` rows to messages for the given topic."""
    return with_topic(alerts, topic).withColumn("payload", F.col("alert"))


def occupancy_alert_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    hit_limit: float = PROXIMITY_LIMIT,
    within_s: float = PAIR_WITHIN_S,
    console: bool = False,
) -> DataFrame:
    """Alert when a device sends two consecutive proximity hits within ``within_s`` seconds.

    Any other reading from the device between them breaks the pair. Writes ``alerts``, and also
    prints them if ``console`` is set. Non-numeric payloads go to ``quarantine``.
    """
    job = StreamJob(spark, "occupancy_alerts", options)
    rule = occupancy_alert_rule(
        analytics_topic(ALERTS, prefix), hit_limit, within_s, console
    )
    add_readings_query(
        job, read_record_stream(job, data_dir, series_pattern(prefix)), {ALERTS: rule}
    )
    job.run()
    return job.read(ALERTS, ALERTS_SCHEMA)


def stream_occupancy_sessions(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    hit_limit: float = PROXIMITY_LIMIT,
    gap_s: float = 120.0,
) -> DataFrame:
    """Sessionize proximity hits at most ``gap_s`` apart and write the sessions to ``visits``.

    Sessions with a single hit are dropped.
    """
    job = StreamJob(spark, "occupancy_sessions", options)
    readings = parse_payloads(read_record_stream(job, data_dir, series_pattern(prefix)))
    hits = to_heartbeats_unless(readings, is_proximity_hit(hit_limit)).drop(
        "sensor", "metric"
    )

    def write_sessions(step: EventTimeStep) -> None:
        single_hit_sessions = step.rows.where(F.col("value").isNotNull()).selectExpr(
            "device_id",
            "ts AS start_ts",
            "ts AS end_ts",
            "1L AS n_hits",
            "value AS peak_value",
        )
        timeline = Timeline.of(
            step.with_recalled("open", single_hit_sessions), ["device_id"], ["start_ts"]
        )
        is_same_session = F.col("start_ts") <= add_seconds("before", gap_s)
        with_run_ids = assign_run_ids(
            timeline.scan(before=previous("end_ts")), ~is_same_session.eqNullSafe(True)
        )
        sessions = (
            with_run_ids.to_frame()
            .groupBy("device_id", "run")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("n_hits").alias("n_hits"),
                F.max("peak_value").alias("peak_value"),
            )
            .drop("run")
        )
        is_closed = add_seconds("end_ts", gap_s) < step.until
        step.remember("open", sessions.where(~is_closed))
        step.write("visits", sessions.where(is_closed & (F.col("n_hits") >= 2)))

    add_ordered_query(job, "visits", hits, write_sessions, drop_copies=True)
    job.run()
    return job.read(
        "visits",
        "device_id string, start_ts timestamp, end_ts timestamp, n_hits bigint, peak_value double",
    )


def stream_occupied_high_co2(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    hit_limit: float = PROXIMITY_LIMIT,
    limit_ppm: float = CO2_LIMIT_PPM,
    span_s: float = 60.0,
) -> DataFrame:
    """Warn on each CO2 reading above the limit whose device had a recent proximity hit.

    Writes ``warnings`` with the hit count and latest hit time over the trailing ``span_s`` seconds.
    """
    job = StreamJob(spark, "occupied_high_co2", options)
    readings = parse_payloads(read_record_stream(job, data_dir, series_pattern(prefix)))
    is_high_co2 = (F.col("metric") == CO2_METRIC) & (F.col("value") > limit_ppm)
    marked = mark_hits(readings, hit_limit)
    relevant = to_heartbeats_unless(marked, F.col("hit") | is_high_co2).drop(
        "sensor", "metric"
    )
    aggregates = {
        "n_hits": (F.lit(1), ScanAggregate.SUM),
        "last_hit_ts": (F.col("ts"), ScanAggregate.MAX),
    }

    def write_warnings(step: EventTimeStep) -> None:
        hits = step.with_recalled("hits", step.rows.where("hit"))
        step.remember(
            "hits", hits.where(F.col("ts") >= add_seconds(step.until, -span_s))
        )
        high_co2 = (
            step.rows.where(~F.col("hit")).drop("hit").withColumnRenamed("value", "co2")
        )
        with_hit_counts = with_trailing_aggregates(
            high_co2, hits, ["device_id"], span_s, aggregates, row_id="offset_no"
        )
        step.write("warnings", with_hit_counts.where(F.col("n_hits") > 0))

    add_ordered_query(job, "warnings", relevant, write_warnings, drop_copies=True)
    job.run()
    return job.read(
        "warnings",
        "topic string, partition_no int, offset_no bigint, device_id string, ts timestamp, "
        "co2 double, n_hits bigint, last_hit_ts timestamp",
    )


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    silence_s: float = 60.0,
) -> DataFrame:
    """Alert when a device sends nothing for over ``silence_s`` seconds, and record when it resumes.

    Timeouts use fleet-wide event time, never wall-clock time. ``silences`` gets one row as soon as
    a device times out and another, with ``back_at``, when it resumes; the result merges the two.
    """
    job = StreamJob(spark, "silence_alerts", options)
    device_id = series_fields(F.col("topic"))["device_id"].alias("device_id")
    device_events = read_record_stream(job, data_dir, series_pattern(prefix)).select(
        device_id, "ts"
    )

    def write_silences(step: EventTimeStep) -> None:
        combined = step.with_recalled("last_seen", step.rows)
        step.remember(
            "last_seen", combined.groupBy("device_id").agg(F.max("ts").alias("ts"))
        )
        events = (
            Timeline.of(combined, ["device_id"], ["ts"])
            .scan(back_at=following("ts"))
            .to_frame()
        )
        deadline = add_seconds("ts", silence_s)
        back_at = F.col("back_at")
        # A device times out only once another device has reported after its deadline.
        previous_us, current_us = (
            min(clock.settled_us, clock.newest_us)
            for clock in (step.before, step.after)
        )
        is_newly_overdue = (deadline >= micros_to_timestamp(previous_us)) & (
            deadline < micros_to_timestamp(current_us)
        )
        silences = events.where(
            F.when(back_at.isNull(), is_newly_overdue).otherwise(back_at > deadline)
        )
        step.write("silences", silences.withColumnRenamed("ts", "last_seen"))

    add_ordered_query(job, "silences", device_events, write_silences, drop_copies=True)
    job.run()
    return (
        job.read("silences", "device_id string, last_seen timestamp, back_at timestamp")
        .groupBy("device_id", "last_seen")
        .agg(F.max("back_at").alias("back_at"))
        .withColumn("silent_s", seconds_between("last_seen", "back_at"))
    )
