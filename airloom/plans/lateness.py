"""Historical analysis of how late and out-of-order data affects event-time results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from airloom.functions.times import DAY_S, MINUTE_S, seconds_between, slot_number
from airloom.operators.sequences import first_deliveries
from airloom.operators.timeline import ScanAggregate, Timeline, running
from airloom.operators.windows import (
    FLEET_KEY,
    STAT_COLUMNS,
    THIRTY_SECONDS,
    partial_aggregates,
    window_end,
    with_average,
)
from airloom.sources.folders import stage_as_parquet
from airloom.sources.tables import finite_readings, read_table


def _with_max_event_time(arrivals: Timeline) -> DataFrame:
    """Add ``clock``, the group's running maximum event time, including the current reading."""
    return arrivals.scan(clock=running("ts", ScanAggregate.MAX)).to_frame()


def late_reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the output of 30-second windows that fire once with zero allowed lateness.

    A reading is dropped from windows closed by the fleet-wide watermark but counts in the others.
    ``n_late`` is the number of readings dropped from each window.
    """
    arrivals = Timeline.of(
        finite_readings(spark, data_dir).drop("device_id"), [], ["seq"]
    )
    windowed = _with_max_event_time(arrivals).withColumn(
        "window", THIRTY_SECONDS.of("ts")
    )
    is_late = F.col("window.end") <= F.col("clock")
    aggregated = windowed.groupBy(*FLEET_KEY, window_end()).agg(
        *partial_aggregates(F.when(~is_late, F.col("value"))),
        F.count_if(is_late).alias("n_late"),
    )
    emitted_windows = with_average(aggregated.where(F.col("n") > 0))
    return emitted_windows.select(
        *FLEET_KEY, "window_end", "n", *STAT_COLUMNS, "n_late"
    )


def lateness_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    delays_s: Sequence[int] = (0, 1, 5, 30, 300, 3600),
) -> DataFrame:
    """Count the readings each watermark delay would drop, to help tune the streaming jobs.

    ``n_late`` uses a fleet-wide watermark and ``n_late_in_device`` uses a per-device watermark.
    """
    readings = read_table(spark, data_dir, "sensor_readings").select(
        "seq", "device_id", "ts"
    )
    delay = F.explode(F.lit(sorted(set(delays_s)))).alias("delay_s")
    fleet_timeline = Timeline.of(readings, [], ["seq"])
    device_timeline = Timeline.of(fleet_timeline.to_frame(), ["device_id"], ["seq"])

    def group_late_rows(arrivals: Timeline) -> GroupedData:
        lag_s = seconds_between("ts", "clock")
        late_rows = (
            _with_max_event_time(arrivals)
            .where(lag_s > min(delays_s))
            .select("*", delay)
        )
        return late_rows.where(lag_s > F.col("delay_s")).groupBy("delay_s")

    fleet_counts = group_late_rows(fleet_timeline).agg(
        F.count("*").alias("n_late"), F.count_distinct("device_id").alias("n_devices")
    )
    device_counts = group_late_rows(device_timeline).agg(
        F.count("*").alias("n_late_in_device")
    )
    delays = spark.range(1).select(delay)
    return (
        delays.join(fleet_counts, "delay_s", "left")
        .join(device_counts, "delay_s", "left")
        .fillna(0)
    )


def consumer_backlog(
    spark: SparkSession, data_dir: str, *, max_delay_s: float = DAY_S
) -> DataFrame:
    """Compute the streaming consumer's throughput and backlog per minute.

    A record is misdated if received before its event time or over ``max_delay_s`` after it. Others
    are pending from event time until first delivery; ``n_waiting`` is the end-of-minute backlog.
    """
    deliveries = read_table(spark, data_dir, "kafka_deliveries").drop("payload")
    received_minute = slot_number("received_at", MINUTE_S).alias("minute")
    delay_s = seconds_between("ts", "received_at")
    sent_minute = F.col("sent")
    valid_sent_minute = F.when(
        delay_s.between(0, max_delay_s), slot_number("ts", MINUTE_S)
    )
    cohorts = stage_as_parquet(
        first_deliveries(deliveries)
        .groupBy(received_minute, valid_sent_minute.alias("sent"))
        .agg(
            F.count("*").alias("n"),
            F.max(delay_s).alias("delay_s"),
            F.min("ts").alias("ts"),
        )
    )
    # Take running totals before exploding to get one row per (received minute, pending minute).
    cohort_window = Window.partitionBy("minute").orderBy(sent_minute)
    pending_minutes = F.sequence(
        sent_minute, F.coalesce(F.lead(sent_minute).over(cohort_window), "minute") - 1
    )
    backlog = (
        cohorts.where(sent_minute < F.col("minute"))
        .select(
            pending_minutes.alias("minute"),
            F.sum("n").over(cohort_window).alias("n_waiting"),
            F.min("ts").over(cohort_window).alias("waiting_ts"),
        )
        .withColumn("minute", F.explode("minute"))
    )
    delivery_counts = deliveries.groupBy(received_minute).agg(
        F.count("*").alias("n_delivered")
    )
    return (
        cohorts.unionByName(backlog, allowMissingColumns=True)
        .unionByName(delivery_counts, allowMissingColumns=True)
        .fillna(0, ["n", "n_waiting", "n_delivered"])
        .groupBy(F.timestamp_seconds(F.col("minute") * MINUTE_S).alias("minute_start"))
        .agg(
            F.sum("n").alias("n_received"),
            F.sum(F.when(sent_minute.isNull(), F.col("n")).otherwise(0)).alias(
                "n_misdated"
            ),
            F.sum(F.col("n_delivered") - F.col("n")).alias("n_redelivered"),
            F.max(F.when(sent_minute.isNotNull(), F.col("delay_s"))).alias(
                "max_delay_s"
            ),
            F.sum("n_waiting").alias("n_waiting"),
            F.min("waiting_ts").alias("oldest_waiting_ts"),
        )
    )
