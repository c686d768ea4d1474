"""Air quality metrics from stored CO2 readings: flags, episodes, exposure and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.series import CO2, CO2_CLEAR_PPM, CO2_LIMIT_PPM, CO2_RANGE_PPM
from airloom.functions.times import DAY_S, to_micros, slot_number, utc_date
from airloom.operators.ranks import with_rank
from airloom.operators.segmentation import SplitCriteria, segment
from airloom.operators.sequences import (
    aggregate_active_runs,
    detect_hysteresis_changes,
    hysteresis_action,
    detect_state_changes,
    with_threshold_flag,
)
from airloom.operators.smoothing import exponential_average
from airloom.operators.timeline import Timeline, following, previous
from airloom.sources.folders import checkpoint
from airloom.sources.tables import finite_readings

_FLAG_COLUMNS = ("seq", "device_id", "ts", "value", "flag")


def _build_device_timeline(readings: DataFrame) -> Timeline:
    return Timeline.of(readings, ["device_id"], ["ts", "seq"])


def co2_flag_backfill(
    spark: SparkSession, data_dir: str, *, limit_ppm: float = CO2_LIMIT_PPM
) -> DataFrame:
    """Return each device's historical CO2 flag changes, including its initial state."""
    flags = with_threshold_flag(finite_readings(spark, data_dir, CO2), limit_ppm)
    return (
        detect_state_changes(_build_device_timeline(flags))
        .to_frame()
        .select(*_FLAG_COLUMNS)
    )


def co2_hysteresis_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    limit_ppm: float = CO2_LIMIT_PPM,
    clear_ppm: float = CO2_CLEAR_PPM,
) -> DataFrame:
    """Return CO2 flag changes, using a lower threshold to clear the flag to prevent flapping."""
    action = hysteresis_action(limit_ppm, clear_ppm)
    readings = _build_device_timeline(finite_readings(spark, data_dir, CO2))
    return detect_hysteresis_changes(readings, action).select(*_FLAG_COLUMNS)


def co2_episodes(
    spark: SparkSession, data_dir: str, *, limit_ppm: float = CO2_LIMIT_PPM
) -> DataFrame:
    """Return the duration and peak of each period in which a device's CO2 exceeded the limit."""
    peak = F.min_by(F.struct("value", "ts"), F.struct(-F.col("value"), "ts")).alias(
        "peak"
    )
    readings = _build_device_timeline(finite_readings(spark, data_dir, CO2))
    return aggregate_active_runs(readings, F.col("value") > limit_ppm, peak).select(
        "first_seq",
        "device_id",
        "start_ts",
        "end_ts",
        "duration_s",
        "n",
        F.col("peak.value").alias("peak_value"),
        F.col("peak.ts").alias("peak_ts"),
    )


def co2_daily_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    limit_ppm: float = CO2_LIMIT_PPM,
    hold_s: float = 60.0,
) -> DataFrame:
    """Rank devices by daily time above the limit and compute their time-weighted mean CO2.

    Values are forward-filled for at most ``hold_s``. Intervals are split at UTC midnight.
    """
    readings = _build_device_timeline(finite_readings(spark, data_dir, CO2)).scan(
        next_ts=following("ts")
    )
    start = F.unix_micros("ts")
    end = F.least(start + to_micros(hold_s), F.unix_micros("next_ts"))
    days = F.sequence(
        slot_number("ts", DAY_S), slot_number(F.timestamp_micros(end), DAY_S)
    )
    day_start = F.col("day") * to_micros(DAY_S)
    duration = F.least(end, day_start + to_micros(DAY_S)) - F.greatest(start, day_start)
    daily_exposure = (
        readings.to_frame()
        .withColumn("day", F.explode(days))
        .where(duration > 0)
        .groupBy(
            "device_id",
            F.date_from_unix_date(F.col("day").cast("int")).alias("reading_date"),
        )
        .agg(
            (F.sum(duration) / 1e6).alias("covered_s"),
            (
                F.sum(F.when(F.col("value") > limit_ppm, duration).otherwise(0)) / 1e6
            ).alias("above_s"),
            (F.sum(F.col("value") * duration) / F.sum(duration)).alias("weighted_mean"),
        )
    )
    return with_rank(
        checkpoint(daily_exposure), ["reading_date"], "above_s", "day_rank"
    )


def co2_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    limits_ppm: Sequence[int] = range(500, 1501, 50),
) -> DataFrame:
    """Count the flag changes and alarms that each candidate threshold would produce.

    Readings are bucketed by level, the number of thresholds they exceed. The history is then
    pre-aggregated to level transition counts, so only those are evaluated against each threshold.
    """
    limits = sorted(set(limits_ppm))
    level = sum((F.col("value") > limit).cast("int") for limit in limits).alias("level")
    readings = finite_readings(spark, data_dir, CO2).select(
        "device_id", "ts", "seq", level
    )
    with_previous_level = _build_device_timeline(readings).scan(
        level_before=previous("level")
    )
    transitions = (
        with_previous_level.to_frame()
        .groupBy("device_id", "level_before", "level")
        .count()
    )

    exploded_limits = F.posexplode(F.lit(limits)).alias("limit_no", "limit_ppm")
    is_above = F.col("level") > F.col("limit_no")
    flag_changed = ~is_above.eqNullSafe(F.col("level_before") > F.col("limit_no"))
    counts_by_limit = (
        transitions.select("*", exploded_limits)
        .groupBy("limit_ppm")
        .agg(
            F.sum(F.when(is_above, F.col("count"))).alias("n_above"),
            F.count_distinct(F.when(is_above, F.col("device_id"))).alias("n_devices"),
            F.sum(F.when(flag_changed, F.col("count"))).alias("n_changes"),
            F.sum(F.when(flag_changed & is_above, F.col("count"))).alias("n_alarms"),
        )
    )
    all_limits = spark.range(1).select(exploded_limits).drop("limit_no")
    return all_limits.join(counts_by_limit, "limit_ppm", "left").fillna(0)


def co2_smoothed(
    spark: SparkSession, data_dir: str, *, tau_s: float = 300.0
) -> DataFrame:
    """Return CO2 readings with an exponential moving average adjusted for irregular sampling."""
    return exponential_average(
        _build_device_timeline(finite_readings(spark, data_dir, CO2)), tau_s
    )


def co2_change_points(
    spark: SparkSession,
    data_dir: str,
    *,
    min_readings: int = 20,
    min_gain: float = 200_000.0,
) -> DataFrame:
    """Segment each device's daily CO2 series to detect changes in room use or ventilation."""
    readings = (
        finite_readings(spark, data_dir, CO2)
        .where(F.col("value").between(*CO2_RANGE_PPM))
        .withColumn("day", utc_date("ts"))
    )
    segments = segment(
        readings, ["device_id", "day"], SplitCriteria(min_readings, min_gain)
    )
    return segments.select(
        "first_seq", "device_id", "start_ts", "end_ts", "n", "mean_value"
    )
