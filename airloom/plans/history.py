"""Compaction, pivoting, resampling and downsampling of historical readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.series import CYCLE_SERIES, SERIES_KEY
from airloom.functions.times import MINUTE_S, floor_div, to_micros, add_seconds
from airloom.operators.sequences import (
    deduplicate_by_timestamp,
    deduplicate_readings,
    assign_run_ids,
)
from airloom.operators.thinning import downsample
from airloom.operators.timeline import Timeline, previous, running
from airloom.sources.folders import output_folder
from airloom.sources.sinks import write_by_date
from airloom.sources.tables import finite_readings

# Maximum deviation of a downsampled series from the original readings, in each metric's unit.
ALLOWED_ERRORS = {
    "illumination": 20.0,
    "temperature": 0.2,
    "air_pressure": 10.0,
    "co2": 25.0,
    "humidity": 0.5,
}


def history_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history into ``readings``, keeping the last row sent per measurement.

    Non-finite values are dropped first so that they never overwrite a valid value.
    """
    output_path = output_folder(spark, out_dir, "history_compaction")
    readings = finite_readings(spark, data_dir).withColumn("sensor", F.upper("sensor"))
    compacted = deduplicate_readings(
        readings, n_sent=F.count("*"), conflicting=F.min("value") != F.max("value")
    )
    return write_by_date(compacted, f"{output_path}/readings", cluster_by=SERIES_KEY)


def reassemble_cycles(
    spark: SparkSession, data_dir: str, *, pause_s: float = 1.0
) -> DataFrame:
    """Pivot readings into one row per polling cycle; ``n_series`` identifies incomplete cycles.

    A gap longer than ``pause_s`` starts a new cycle. Each series keeps its first value per cycle.
    """
    column_index_exprs = [
        F.when((F.col("metric") == metric) & (F.upper("sensor") == sensor), index)
        for index, (sensor, metric) in enumerate(CYCLE_SERIES.values())
    ]
    readings = (
        finite_readings(spark, data_dir)
        .select(
            "device_id",
            "ts",
            "seq",
            "value",
            F.coalesce(*column_index_exprs).alias("column_no"),
        )
        .where(F.col("column_no").isNotNull())
    )
    timeline = Timeline.of(readings, ["device_id"], ["ts", "seq"]).scan(
        before=previous("ts"), place=running(F.lit(1))
    )
    is_cycle_start = F.col("before").isNull() | (
        F.col("ts") > add_seconds("before", pause_s)
    )
    first_values = [
        F.min_by("value", F.when(F.col("column_no") == index, F.col("place"))).alias(
            name
        )
        for index, name in enumerate(CYCLE_SERIES)
    ]
    cycles = (
        assign_run_ids(timeline, is_cycle_start)
        .to_frame()
        .groupBy("device_id", "run")
        .agg(
            F.min("ts").alias("cycle_ts"),
            *first_values,
            F.count("*").alias("n_readings"),
        )
    )
    n_series = sum(F.col(name).isNotNull().cast("int") for name in CYCLE_SERIES).alias(
        "n_series"
    )
    return cycles.select("device_id", "cycle_ts", *CYCLE_SERIES, n_series, "n_readings")


def resample_series(
    spark: SparkSession,
    data_dir: str,
    *,
    step_s: float = MINUTE_S,
    max_gap_s: float = 300.0,
) -> DataFrame:
    """Resample each series to a ``step_s`` grid, interpolating gaps of up to ``max_gap_s``."""
    timeline = Timeline.of(finite_readings(spark, data_dir), SERIES_KEY, ["ts", "seq"])
    readings = (
        deduplicate_by_timestamp(timeline)
        .scan(before=previous(F.struct("ts", "value")))
        .to_frame()
    )

    # Emit the grid points in (previous ts, ts]. After a long gap, emit only a point exactly at ts.
    step = to_micros(step_s)
    start = F.unix_micros("before.ts")
    end = F.unix_micros("ts")
    lower_bound = F.when(end - start <= to_micros(max_gap_s), start).otherwise(end - 1)
    first = floor_div(lower_bound, step) + 1
    last = floor_div(end, step)
    points = readings.withColumn(
        "tick", F.explode(F.when(first <= last, F.sequence(first, last)))
    )

    grid_micros = F.col("tick") * step
    value_delta = F.col("value") - F.col("before.value")
    interpolated = F.col("before.value") + value_delta * F.try_divide(
        grid_micros - start, end - start
    )
    return points.select(
        *SERIES_KEY,
        F.timestamp_micros(grid_micros).alias("grid_ts"),
        F.when(grid_micros == end, F.col("value"))
        .otherwise(interpolated)
        .alias("value"),
        (grid_micros != end).alias("interpolated"),
    )


def compress_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downsample the history for long-term storage and plotting, and write it to ``readings``.

    Linear interpolation between retained readings is within ``ALLOWED_ERRORS`` of all dropped ones.
    """
    output_path = output_folder(spark, out_dir, "compress_series")
    tolerances = F.map_from_arrays(
        F.lit(list(ALLOWED_ERRORS)), F.lit(list(ALLOWED_ERRORS.values()))
    )
    readings = finite_readings(spark, data_dir).where(
        F.col("metric").isin(*ALLOWED_ERRORS)
    )
    series = deduplicate_by_timestamp(
        Timeline.of(readings, SERIES_KEY, ["ts", "seq"])
    ).transform(lambda df: df.withColumn("allowed_error", tolerances[F.col("metric")]))
    return write_by_date(
        downsample(series, "allowed_error"),
        f"{output_path}/readings",
        cluster_by=SERIES_KEY,
    )
