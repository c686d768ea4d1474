"""Jobs that process log broker records in consumer arrival order.

They read ``kafka_deliveries`` and deduplicate to each record's first delivery, even if redeliveries
differ. Rows are not buffered for later input, and results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.series import CO2, CO2_LIMIT_PPM, LIGHT
from airloom.functions.times import to_micros, add_seconds, slot_start
from airloom.functions.topics import (
    PREFIX,
    PUBLISHER_ID,
    exact_series_pattern,
    series_pattern,
    topic_family,
)
from airloom.operators import routing
from airloom.operators.lookups import TRAILING_SPAN_S
from airloom.operators.messages import (
    build_flag_messages,
    build_light_mean_messages,
    stats_to_rows,
)
from airloom.operators.sequences import (
    ARRIVAL_ORDER,
    first_deliveries,
    with_threshold_flag,
)
from airloom.operators.throttle import THROTTLE_GAP_S
from airloom.operators.timeline import ScanAggregate, Timeline, before
from airloom.operators.windows import (
    FIVE_MINUTES,
    FLEET_KEY,
    merge_partial_aggregates,
    partial_aggregates,
    window_end,
    with_average,
)
from airloom.sources.broker import RECORD_ID, read_topic_pattern
from airloom.sources.folders import stage_as_parquet
from airloom.streaming.control import (
    BOARD_MESSAGES,
    detect_flag_changes,
    compute_throttled_means,
)
from airloom.streaming.job import REPLAY, StreamJob, StreamOptions
from airloom.streaming.ordered import (
    MAX_TIMESTAMP_US,
    MIN_TIMESTAMP_US,
    micros_to_timestamp,
)
from airloom.streaming.records import add_readings_query
from airloom.streaming.steps import Step
from airloom.streaming.windowed import STAT_MESSAGES, STAT_MESSAGES_SCHEMA

_WINDOW_KEY = [*FLEET_KEY, "window_end"]


def _update_high_water_mark(
    step: Step, state_name: str, time_col: Column
) -> tuple[int, int]:
    """Update the running maximum of ``time_col``; return its old and new values in microseconds."""
    previous_us = step.recall_values(state_name).get("time_us", MIN_TIMESTAMP_US)
    (current_us,) = step.rows.agg(
        F.greatest(F.max(F.unix_micros(time_col)), F.lit(previous_us))
    ).first()
    step.remember_values(state_name, {"time_us": current_us})
    return previous_us, current_us


def _add_arrival_time_query(
    job: StreamJob,
    data_dir: str,
    topics: str,
    table: str,
    rule: Callable[[Step, Column], None],
) -> None:
    """Add a query that calls ``rule`` with each step's readings and the latest arrival time so far.

    Readings whose ``received_at`` precedes that of an earlier step go to ``<table>_late``.
    """

    def process_in_arrival_order(step: Step) -> None:
        previous_us, current_us = _update_high_water_mark(
            step, "received", F.col("received_at")
        )
        is_on_time = F.col("received_at") >= micros_to_timestamp(previous_us)
        if not step.is_first and not step.rows.where(~is_on_time).isEmpty():
            job.set_aside_late(table, step.rows.where(~is_on_time), step.batch_id)
        rule(
            replace(step, rows=step.rows.where(is_on_time).drop(*RECORD_ID)),
            micros_to_timestamp(current_us),
        )

    deliveries = read_topic_pattern(job.source(data_dir, "kafka_deliveries"), topics)
    add_readings_query(
        job, deliveries, {table: process_in_arrival_order}, condense=first_deliveries
    )


def late_window_stats_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    publisher_id: str = PUBLISHER_ID,
) -> DataFrame:
    """Publish watermarked five-minute statistics and count the late readings each window misses.

    The watermark is the maximum event time so far, with each record's time capped at its arrival
    time, minus the allowed lateness. A window closes once the watermark reaches its end; it is then
    written to ``stat_messages`` and never updated. A late reading still contributes to its open
    windows and is counted in ``missed`` for the closed ones. The result has both counts: ``n`` and
    ``n_late``.
    """
    job = StreamJob(spark, "late_window_stats", options)
    capped_ts = F.least("ts", "received_at")
    pane_start = slot_start("ts", FIVE_MINUTES.slide_s)

    def publish_stats(step: Step, _max_received_at: Column) -> None:
        previous_max_us, current_max_us = _update_high_water_mark(
            step, "clock", capped_ts
        )
        arrivals = Timeline.of(step.rows.drop("device_id"), [], ARRIVAL_ORDER)
        row_watermark = add_seconds(
            F.greatest("clock", micros_to_timestamp(previous_max_us)),
            -options.lateness_s,
        )
        last_missed_end = F.greatest(
            slot_start(row_watermark, FIVE_MINUTES.slide_s), pane_start
        )
        last_missed_end = F.least(
            last_missed_end, add_seconds(pane_start, FIVE_MINUTES.size_s)
        )
        pane_aggregates = stage_as_parquet(
            arrivals.scan(clock=before(capped_ts, ScanAggregate.MAX))
            .to_frame()
            .groupBy(
                *FLEET_KEY, pane_start.alias("ts"), last_missed_end.alias("last_missed")
            )
            .agg(*partial_aggregates())
        )
        windows = pane_aggregates.withColumn("window", FIVE_MINUTES.of("ts")).select(
            "*", window_end()
        )
        is_late = F.col("window_end") <= F.col("last_missed")
        late_counts = (
            windows.where(is_late).groupBy(*_WINDOW_KEY).agg(F.sum("n").alias("n_late"))
        )
        step.write("missed", late_counts)

        on_time = windows.where(~is_late).drop("ts", "last_missed", "window")
        merged = (
            step.with_recalled("open", on_time)
            .groupBy(*_WINDOW_KEY)
            .agg(*merge_partial_aggregates())
        )
        watermark_us = (
            MAX_TIMESTAMP_US
            if step.is_last
            else current_max_us - to_micros(options.lateness_s)
        )
        is_closed = F.col("window_end") <= micros_to_timestamp(watermark_us)
        step.remember("open", merged.where(~is_closed))
        stats = with_average(merged.where(is_closed))
        messages = stats_to_rows(stats, prefix, publisher_id, also=["n"])
        job.send(STAT_MESSAGES, messages, step.batch_id)

    _add_arrival_time_query(
        job, data_dir, series_pattern(prefix), STAT_MESSAGES, publish_stats
    )
    job.run()
    late_counts = job.read(
        "missed", "sensor string, metric string, window_end timestamp, n_late bigint"
    )
    return (
        job.read(STAT_MESSAGES, f"{STAT_MESSAGES_SCHEMA}, n bigint")
        .join(
            late_counts.groupBy(*_WINDOW_KEY).agg(F.sum("n_late").alias("n_late")),
            _WINDOW_KEY,
            "left",
        )
        .withColumn("n_late", F.zeroifnull("n_late"))
        .select(
            "topic", "window_end", *FLEET_KEY, "stat", "value", "n", "n_late", "payload"
        )
    )


def arrival_consumer_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    span_s: float = TRAILING_SPAN_S,
    gap_s: float = THROTTLE_GAP_S,
    limit_ppm: float = CO2_LIMIT_PPM,
) -> DataFrame:
    """Publish immediate CO2 flag changes and throttled light means as readings arrive.

    Only arrival time is used, so device clock skew has no effect. ``board_messages`` is
    partitioned by topic family. Non-numeric payloads go to ``quarantine``.
    """
    job = StreamJob(spark, "arrival_consumer", options)
    order_by = ("ts", "delivery_id")

    def send_messages(step: Step, max_received_at: Column) -> None:
        arrivals = step.rows.drop("ts").withColumnRenamed("received_at", "ts")
        light, co2 = (
            df.drop(*FLEET_KEY) for df in routing.split_by_topic(arrivals, LIGHT, CO2)
        )
        means = compute_throttled_means(
            step, light, order_by, max_received_at, span_s, gap_s, later_ties=False
        )
        changes = detect_flag_changes(
            step, with_threshold_flag(co2, limit_ppm), order_by
        )
        messages = (
            build_light_mean_messages(means, prefix)
            .withColumnRenamed("mean_value", "value")
            .unionByName(build_flag_messages(changes, prefix), allowMissingColumns=True)
            .withColumnRenamed("ts", "received_at")
        )
        job.send(BOARD_MESSAGES, messages, step.batch_id, topic_family(F.col("topic")))

    topics = exact_series_pattern(LIGHT, CO2, prefix=prefix)
    _add_arrival_time_query(job, data_dir, topics, BOARD_MESSAGES, send_messages)
    job.run()
    return job.read(
        BOARD_MESSAGES,
        "topic string, delivery_id bigint, received_at timestamp, value double, flag string, "
        "payload string",
    )
