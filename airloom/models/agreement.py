"""Cross-calibrate sensors against another sensor on the same board or the rest of the fleet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.numbers import finite_or_null, in_range_or_null, is_finite
from airloom.functions.registers import RPR0521_LUX_DIVISOR
from airloom.functions.series import (
    PRESSURE,
    PRESSURE_RANGE_PA,
    ROOM_TEMPERATURE_RANGE_C,
)
from airloom.functions.times import HOUR_S, slot_number
from airloom.models.linear import TRAIN_UNTIL
from airloom.operators.ranks import exact_median, sorted_groups
from airloom.operators.timeline import Timeline, overall, running
from airloom.operators.two_way import fit_offsets
from airloom.sources.folders import checkpoint, stage_as_parquet
from airloom.sources.tables import distinct_snapshots, finite_readings

# Both light sensors respond linearly in this range.
_COMPARABLE_LUX = (10, 2_000)
# Relative tolerance below which a gradient is treated as zero, to allow for rounding error.
_FLAT_TOLERANCE = 1e-11


def lux_factor_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    noise_lux: float = 20.0,
    min_snapshots: int = 20,
) -> DataFrame:
    """Fit the lux divisor that calibrates each device's proximity sensor to its light sensor.

    The gain minimizes the Huber loss, which downweights outliers such as shadows on one sensor. The
    gradient is piecewise linear in the gain, with a breakpoint wherever a snapshot's residual
    crosses ``noise_lux``. Cumulative sums over the sorted breakpoints give its first root exactly,
    without iterating.
    """
    x, y = F.col("bh_lux"), F.col("rpr_lux")
    snapshots = checkpoint(
        distinct_snapshots(spark, data_dir, "bh_lux", "rpr_lux")
        .where(x.between(*_COMPARABLE_LUX) & y.between(*_COMPARABLE_LUX))
        .drop("ts")
    )

    def build_breakpoint(sign: int) -> Column:
        return F.struct(
            ((y - sign * noise_lux) / x).alias("bend"),
            (sign * x * x).alias("slope_step"),
            (x * (noise_lux - sign * y)).alias("base_step"),
        )

    breakpoints = snapshots.select(
        "*", F.inline(F.array(build_breakpoint(1), build_breakpoint(-1)))
    )
    sort_cols = ("bend", "snapshot_id")
    cumulative = Timeline.of(breakpoints, ["device_id"], sort_cols).scan(
        slope=running("slope_step"),
        base=running("base_step"),
        depth=overall(x * noise_lux / 2),
    )
    gradient = F.col("slope") * F.col("bend") + F.col("base") - F.col("depth")
    is_decreasing = gradient < -_FLAT_TOLERANCE * F.col("depth")
    root = F.col("bend") - F.try_divide(gradient, "slope")
    gain = F.least(
        F.max_by(root, F.when(is_decreasing, F.struct(*sort_cols))),
        F.min(F.when(~is_decreasing, F.col("bend"))),
    )
    fits = (
        cumulative.to_frame()
        .groupBy("device_id")
        .agg(
            F.count_if(F.col("slope_step") > 0).alias("n"),
            gain.alias("gain"),
            (RPR0521_LUX_DIVISOR * gain).alias("divisor"),
        )
    )
    return fits.where(F.col("n") >= min_snapshots)


def fleet_pressure_offsets(
    spark: SparkSession, data_dir: str, *, ridge: float = 0.01
) -> DataFrame:
    """Estimate each device's pressure offset, controlling for the weather in the hours it reports.

    Hourly medians are modeled as a per-hour level plus a per-device offset. ``typical_pa`` is the
    device's expected reading in average weather.
    """
    readings = (
        finite_readings(spark, data_dir, PRESSURE)
        .where(F.col("value").between(*PRESSURE_RANGE_PA))
        .select("seq", "device_id", slot_number("ts", HOUR_S).alias("hour"), "value")
    )
    hourly_groups = sorted_groups(readings, ["device_id", "hour"], "value", "seq")
    offsets = fit_offsets(
        hourly_groups.agg(exact_median("value")).toDF("unit", "period", "value"), ridge
    )
    return offsets.toDF("device_id", "n_hours", "offset_pa", "typical_pa")


def temperature_imputation(
    spark: SparkSession, data_dir: str, *, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Impute the CO2 sensor's missing temperature readings from ``train_until`` onward.

    The estimate is the pressure sensor's temperature plus the device's median offset between the
    two sensors, or the fleet median for a new device. If the pressure sensor's temperature is out
    of range, the estimate falls back to the device's mean temperature.
    """
    snapshots = distinct_snapshots(
        spark, data_dir, "scd_temperature", "dps_temperature"
    )
    scd = in_range_or_null("scd_temperature", ROOM_TEMPERATURE_RANGE_C)
    dps = in_range_or_null("dps_temperature", ROOM_TEMPERATURE_RANGE_C)
    training = snapshots.where(F.col("ts") < train_until).withColumn("gap", scd - dps)
    offsets = checkpoint(training.where(F.col("gap").isNotNull()))
    device_stats = stage_as_parquet(
        sorted_groups(offsets, ["device_id"], "gap", "snapshot_id").agg(
            exact_median("gap").alias("gap"), F.avg(scd).alias("usual")
        )
    )
    fleet_offset, fleet_baseline = device_stats.agg(
        F.zeroifnull(F.percentile_approx("gap", 0.5)), F.percentile_approx("usual", 0.5)
    ).first()

    measured = finite_or_null(F.col("scd_temperature"))
    estimate = F.coalesce(
        dps + F.coalesce("gap", F.lit(fleet_offset)),
        "usual",
        F.lit(fleet_baseline),
        "dps_temperature",
    )
    target_snapshots = snapshots.where(
        (F.col("ts") >= train_until) & is_finite("dps_temperature")
    )
    return target_snapshots.join(device_stats, "device_id", "left").select(
        "snapshot_id",
        "device_id",
        "ts",
        measured.alias("measured"),
        estimate.alias("estimate"),
        F.coalesce(measured, estimate).alias("filled"),
    )
