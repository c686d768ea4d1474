"""Streaming window statistics. Each window is written once, when the watermark closes it.

Open windows are stored as panes: partial aggregates covering one slide interval each. A late
reading is merged into its pane like any other, so it counts toward the windows that are still open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions import registers
from airloom.functions.numbers import is_finite
from airloom.functions.series import CO2_METRIC, LIGHT, is_series
from airloom.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    estimate_quantile,
    quantile_sketch,
)
from airloom.functions.times import to_micros, add_seconds, slot_start
from airloom.functions.topics import PREFIX, PUBLISHER_ID, series_fields, series_pattern
from airloom.operators import decoding, parsing
from airloom.operators.lookups import TRAILING_SPAN_S, with_trailing_mean
from airloom.operators.messages import CSV_TOPIC, build_csv_messages, stats_to_rows
from airloom.operators.windows import (
    FIVE_MINUTES,
    FLEET_KEY,
    STAT_COLUMNS,
    THIRTY_SECONDS,
    SlidingWindow,
    merge_partial_aggregates,
    aggregate_panes,
    window_end,
    with_average,
)
from airloom.sources.folders import stage_as_parquet
from airloom.sources.tables import read_table
from airloom.streaming.job import REPLAY, StreamJob, StreamOptions
from airloom.streaming.ordered import (
    EventTimeStep,
    add_ordered_query,
    advance_watermark,
)
from airloom.streaming.records import (
    add_readings_query,
    read_record_stream,
    filter_unseen_records,
    without_copies,
)
from airloom.streaming.steps import Rule, Step, add_micro_batch_query

STAT_MESSAGES = "stat_messages"
STAT_MESSAGES_SCHEMA = (
    "topic string, window_end timestamp, sensor string, metric string, stat string, "
    "value double, payload string"
)

_STAT_COLUMNS_SCHEMA = ", ".join(f"{name} double" for name in STAT_COLUMNS)


def _finalise_windows(
    event_step: EventTimeStep,
    table: str,
    new_panes: DataFrame,
    windows: SlidingWindow,
    by: Sequence[str],
    merge_exprs: Sequence[Column],
) -> DataFrame:
    """Return the windows closed by this step, aggregating their panes with ``merge_exprs``.

    Readings that arrive after one of their windows has closed are also written to ``<table>_late``.
    """
    settled_us = event_step.before.settled_us
    event_step.set_aside(table, settled_us - settled_us % to_micros(windows.slide_s))
    unmerged_panes = event_step.with_recalled("panes", new_panes).where(
        add_seconds("ts", windows.size_s) > event_step.since
    )
    open_panes = event_step.remember(
        "panes", unmerged_panes.groupBy(*by, "ts").agg(*merge_exprs)
    )
    closing_windows = (
        open_panes.withColumn("window", windows.of("ts"))
        .where(
            (F.col("window.end") > event_step.since)
            & (F.col("window.end") <= event_step.until)
        )
        .groupBy(*by, window_end())
    )
    return closing_windows.agg(*merge_exprs)


def _finalise_window_stats(
    step: Step,
    table: str,
    readings: DataFrame,
    windows: SlidingWindow,
    by: Sequence[str] = FLEET_KEY,
) -> DataFrame:
    event_step = advance_watermark(step)
    new_panes = aggregate_panes(readings, windows, by)
    return with_average(
        _finalise_windows(
            event_step, table, new_panes, windows, by, merge_partial_aggregates()
        )
    )


def window_stats_rule(prefix: str, publisher_id: str) -> Rule:
    """Build the rule that aggregates broker readings into the ``stat_messages`` table."""

    def publish(step: Step) -> None:
        stats = _finalise_window_stats(step, STAT_MESSAGES, step.rows, FIVE_MINUTES)
        step.job.send(
            STAT_MESSAGES, stats_to_rows(stats, prefix, publisher_id), step.batch_id
        )

    return publish


def window_stats_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    publisher_id: str = PUBLISHER_ID,
    strict: bool = False,
) -> DataFrame:
    """Publish the fleet's five-minute average, minimum and maximum every 30 seconds.

    Each combination of sensor, metric and statistic has its own topic and its own directory in
    ``stat_messages``. Non-numeric payloads go to ``quarantine``, or fail the job if ``strict``
    is set.
    """
    job = StreamJob(spark, "window_stats", options)
    records = read_record_stream(job, data_dir, series_pattern(prefix))
    rules = {STAT_MESSAGES: window_stats_rule(prefix, publisher_id)}
    add_readings_query(job, records, rules, strict=strict)
    job.run()
    return job.read(STAT_MESSAGES, STAT_MESSAGES_SCHEMA)


def short_window_csv_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    topic: str = CSV_TOPIC,
    prefix: str = PREFIX,
) -> DataFrame:
    """Parse text lines and publish 30-second statistics every 10 seconds, as CSV on one topic.

    Writes ``messages``; invalid lines go to ``quarantine`` with the check they failed. With a live
    broker, the lines are built from the records of the series topics under ``prefix``.
    """
    job = StreamJob(spark, "short_window_csv", options)
    if options.servers:
        records = read_record_stream(job, data_dir, series_pattern(prefix))
        lines = records.select(parsing.format_envelope_line().alias("line"))
    else:
        lines = job.source(data_dir, "envelope_lines")
    job.append("quarantine", parsing.get_invalid_lines(lines))

    def publish(step: Step) -> None:
        stats = _finalise_window_stats(step, "messages", step.rows, THIRTY_SECONDS)
        job.send("messages", build_csv_messages(stats, topic), step.batch_id)

    add_micro_batch_query(
        job,
        "messages",
        parsing.get_valid_readings(lines).select(*parsing.READING_COLUMNS),
        publish,
    )
    job.run()
    return job.read(
        "messages",
        f"sensor string, metric string, window_end timestamp, {_STAT_COLUMNS_SCHEMA}, "
        "topic string, payload string",
    )


def stream_approx_co2_spread(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
) -> DataFrame:
    """Estimate the fleet-wide CO2 distribution in five-minute windows using sketches.

    Writes ``spread`` with the median, the 95th percentile and the number of reporting devices.
    """
    job = StreamJob(spark, "co2_spread", options)
    is_co2 = series_fields(F.col("topic"))["metric"] == CO2_METRIC
    records = read_record_stream(job, data_dir, series_pattern(prefix)).where(is_co2)
    merge_exprs = [
        F.sum("n").alias("n"),
        F.kll_merge_agg_double("values").alias("values"),
        F.hll_union_agg("devices").alias("devices"),
    ]

    def write_spread(step: Step) -> None:
        event_step = advance_watermark(
            step.part("spread", parsing.parse_payloads(filter_unseen_records(step)))
        )
        pane_sketches = event_step.rows.groupBy(
            slot_start("ts", FIVE_MINUTES.slide_s).alias("ts")
        ).agg(
            F.count("*").alias("n"),
            quantile_sketch("value").alias("values"),
            distinct_sketch("device_id").alias("devices"),
        )
        spread = _finalise_windows(
            event_step, "spread", pane_sketches, FIVE_MINUTES, [], merge_exprs
        ).select(
            *(
                "window_end",
                "n",
                estimate_quantile("values", 50),
                estimate_quantile("values", 95),
            ),
            estimate_distinct_count("devices").alias("n_devices"),
        )
        event_step.write("spread", spread)

    add_micro_batch_query(job, "spread", records, write_spread, without_copies)
    job.run()
    return job.read(
        "spread",
        "window_end timestamp, n bigint, p50 double, p95 double, n_devices bigint",
    )


def stream_trailing_mean(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    span_s: float = TRAILING_SPAN_S,
) -> DataFrame:
    """Stream each light reading to ``means`` with its device's five-minute trailing mean."""
    job = StreamJob(spark, "trailing_mean", options)
    readings = job.source(data_dir, "sensor_readings")
    light_readings = readings.where(is_series(LIGHT) & is_finite("value")).drop(
        *FLEET_KEY
    )

    def write_means(event_step: EventTimeStep) -> None:
        history = event_step.with_recalled("recent", event_step.rows)
        event_step.remember(
            "recent",
            history.where(F.col("ts") >= add_seconds(event_step.until, -span_s)),
        )
        event_step.write(
            "means", with_trailing_mean(event_step.rows, history, ["device_id"], span_s)
        )

    add_ordered_query(job, "means", light_readings, write_means)
    job.run()
    return job.read(
        "means", f"{light_readings.schema.toDDL()}, n bigint, mean_value double"
    )


def stream_frame_window_stats(
    spark: SparkSession, data_dir: str, options: StreamOptions = REPLAY
) -> DataFrame:
    """Compute five-minute pressure and temperature statistics per device from a raw frame stream.

    Each frame is decoded with the calibration in effect at its timestamp, using a snapshot taken
    at the start of the run. Finalised windows are written to ``stats``.
    """
    job = StreamJob(spark, "frame_window_stats", options)
    frames = (
        job.source(data_dir, "sensor_frames")
        .where(
            registers.has_valid_register_lengths("dps_p", "dps_t") & decoding.is_ready()
        )
        .select("frame_id", "device_id", "ts", *decoding.pressure_counts())
    )
    calibrations = stage_as_parquet(
        decoding.decode_blocks(read_table(spark, data_dir, "calibration_blocks"))
    )
    pressure, temperature = decoding.compensate_readings(F.col("calibration"))
    metrics = [pressure.alias("air_pressure"), temperature.alias("temperature")]

    def write_finalised_windows(step: Step) -> None:
        device_ids = step.rows.select("device_id").distinct()
        readings = (
            decoding.with_decoded_calibration(
                step.rows, calibrations.join(device_ids, "device_id")
            )
            .where(F.col("calibration").isNotNull())
            .unpivot(["device_id", "ts"], metrics, "metric", "value")
        )
        stats = _finalise_window_stats(
            step, "stats", readings, FIVE_MINUTES, ("device_id", "metric")
        )
        step.write("stats", stats)

    add_micro_batch_query(job, "stats", frames, write_finalised_windows)
    job.run()
    return job.read(
        "stats",
        f"device_id string, metric string, window_end timestamp, n bigint, {_STAT_COLUMNS_SCHEMA}",
    )
