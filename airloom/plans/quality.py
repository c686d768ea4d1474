"""Data quality checks for invalid readings and faulty sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.functions.evaluation import prevent_inlining
from airloom.functions.numbers import is_finite
from airloom.functions.series import (
    PROXIMITY_METRIC,
    ROOM_TEMPERATURE_RANGE_C,
    SERIES_KEY,
)
from airloom.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    floor_div,
    seconds_between,
    slot_number,
)
from airloom.operators.clipping import sigma_clip
from airloom.operators.ranks import exact_median, sorted_groups
from airloom.operators.sequences import deduplicate_by_timestamp, assign_run_ids
from airloom.operators.timeline import ScanAggregate, Timeline, overall, previous
from airloom.sources.folders import checkpoint, output_folder
from airloom.sources.sinks import write_by_date
from airloom.sources.tables import distinct_snapshots, finite_readings, read_table

_OK = "ok"


def validate_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate readings against the series catalog and count rows by series and status.

    Writes valid rows to ``clean`` and invalid rows, with their status, to ``quarantine``.
    """
    output_path = output_folder(spark, out_dir, "validate_readings")
    readings = read_table(spark, data_dir, "sensor_readings")
    value = F.col("value")
    status = (
        F.when(F.col("min_valid").isNull(), "unknown_series")
        .when(value.isNull(), "missing")
        .when(~is_finite(value), "not_finite")
        .when(~value.between(F.col("min_valid"), F.col("max_valid")), "out_of_range")
        .otherwise(_OK)
    )
    validated = (
        readings.withColumn("sensor", F.upper("sensor"))
        .join(
            read_table(spark, data_dir, "series_catalog"), ["sensor", "metric"], "left"
        )
        .select(*readings.columns, status.alias("status"))
    )
    is_valid = F.col("status") == _OK
    write_by_date(validated.where(is_valid).drop("status"), f"{output_path}/clean")
    write_by_date(
        validated.where(~is_valid), f"{output_path}/quarantine", cluster_by=SERIES_KEY
    )
    return validated.groupBy(*SERIES_KEY, "status").agg(
        F.count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def board_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active minutes and outage statistics per device and day.

    An outage is a run of minutes with no data between two readings from a device. An outage that
    spans several days counts once on each, with only the minutes that fall on that day.
    """
    minutes_per_day = DAY_S // MINUTE_S
    minute, day = F.col("minute"), F.col("day")
    active_minutes = (
        read_table(spark, data_dir, "sensor_readings")
        .select("device_id", slot_number("ts", MINUTE_S).alias("minute"))
        .distinct()
    )
    # A device has at most one row per minute at any reporting rate, so a plain window is enough.
    next_minute = F.lead(minute).over(Window.partitionBy("device_id").orderBy(minute))
    gap_end = F.col("silent_through")
    days = F.sequence(
        floor_div(minute, minutes_per_day), floor_div(gap_end, minutes_per_day)
    )
    prev_day_end = day * minutes_per_day - 1
    outage_minutes = F.least(gap_end, prev_day_end + minutes_per_day) - F.greatest(
        minute, prev_day_end
    )
    return (
        active_minutes.withColumn("silent_through", F.coalesce(next_minute - 1, minute))
        .withColumn("day", F.explode(days))
        .groupBy(
            "device_id", F.date_from_unix_date(day.cast("int")).alias("reading_date")
        )
        .agg(
            F.count_if(minute > prev_day_end).alias("active_minutes"),
            F.count_if(outage_minutes > 0).alias("n_outages"),
            F.max(outage_minutes).alias("longest_outage_minutes"),
        )
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, *, min_readings: int = 12
) -> DataFrame:
    """Detect stuck sensors from long constant runs. Zeros are excluded, as darkness is normal."""
    timeline = Timeline.of(finite_readings(spark, data_dir), SERIES_KEY, ["ts", "seq"])
    readings = deduplicate_by_timestamp(timeline).scan(
        before=previous(F.struct("ts", "value"))
    )
    is_repeat = F.col("value").eqNullSafe(F.col("before.value"))
    # Aggregate only repeats, which are rare. A run's first reading is recovered from ``before``.
    runs = (
        assign_run_ids(readings, ~is_repeat)
        .to_frame()
        .where(is_repeat & (F.col("value") != 0))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("before.ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            (F.count("*") + 1).alias("n"),
            F.max("value").alias("value"),
        )
    )
    return runs.where(F.col("n") >= min_readings).drop("run")


def reading_spikes(
    spark: SparkSession, data_dir: str, *, reach: int = 10, max_deviations: float = 10.0
) -> DataFrame:
    """Detect isolated spikes against a rolling median, which adapts to real step changes.

    Distance is measured in median absolute deviations (MAD) over ``reach`` readings on each side.
    """
    readings = finite_readings(spark, data_dir).where(
        F.col("metric") != PROXIMITY_METRIC
    )
    windowed = (
        Timeline.of(readings, SERIES_KEY, ["ts", "seq"])
        .neighbourhoods("value", reach, "around")
        .to_frame()
        .where(F.size("around") == 2 * reach + 1)
        .withColumn("around", prevent_inlining(F.sort_array("around")))
    )
    sorted_values = F.col("around")
    median = sorted_values[reach]
    # The values nearest to the median are adjacent in sorted order, so no second sort is needed.
    bounds = [(sorted_values[i], sorted_values[i + reach]) for i in range(reach + 1)]
    mad = F.least(*[F.greatest(median - low, high - median) for low, high in bounds])
    scored = windowed.select(
        *readings.columns, median.alias("local_median"), mad.alias("local_mad")
    )
    distance = F.abs(F.col("value") - F.col("local_median"))
    return scored.where(
        (F.col("local_mad") > 0) & (distance > max_deviations * F.col("local_mad"))
    )


def thermometer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's SCD41 temperature bias and drift relative to its DPS310.

    Drift is null for devices whose snapshots span less than an hour.
    """
    scd = F.col("scd_temperature")
    dps = F.col("dps_temperature")
    differences = checkpoint(
        distinct_snapshots(spark, data_dir, "scd_temperature", "dps_temperature")
        .where(
            scd.between(*ROOM_TEMPERATURE_RANGE_C)
            & dps.between(*ROOM_TEMPERATURE_RANGE_C)
        )
        .select("snapshot_id", "device_id", "ts", (scd - dps).alias("diff"))
    )
    device_groups = sorted_groups(
        differences,
        ["device_id"],
        "diff",
        "snapshot_id",
        first_ts=overall("ts", ScanAggregate.MIN),
    )
    elapsed_s = seconds_between("first_ts", "ts")
    return device_groups.agg(
        F.count("*").alias("n"),
        F.avg("diff").alias("mean_diff"),
        exact_median("diff").alias("median_diff"),
        F.max(F.abs("diff")).alias("max_abs_diff"),
        F.when(
            F.max(elapsed_s) >= HOUR_S, F.regr_slope("diff", elapsed_s / DAY_S)
        ).alias("drift_per_day"),
    )


def clipped_baselines(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0, passes: int = 10
) -> DataFrame:
    """Estimate each series' baseline and spread, removing outliers by iterative sigma clipping."""
    return sigma_clip(finite_readings(spark, data_dir), SERIES_KEY, sigmas, passes)
