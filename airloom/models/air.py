"""CO2 models: short-term forecasting and ventilation rate estimation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.functions.numbers import clamp, in_range_or_null
from airloom.functions.series import (
    CO2_RANGE_PPM,
    PROXIMITY_LIMIT,
    LIGHT_RANGE_LUX,
    OUTDOOR_CO2_PPM,
)
from airloom.functions.times import (
    HOUR_S,
    MINUTE_S,
    seconds_between,
    add_seconds,
    slot_start,
)
from airloom.models.linear import TRAIN_UNTIL, LinearModel, fit_robust, load_or_fit
from airloom.sources.folders import checkpoint, output_folder
from airloom.sources.tables import distinct_snapshots

_SLOT_S = 300
_CO2_NOISE_PPM = 10.0


def _read_valid_co2(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    snapshots = distinct_snapshots(spark, data_dir, "scd_co2", *others)
    return snapshots.where(F.col("scd_co2").between(*CO2_RANGE_PPM))


def _adjacent_slot_value(value: str, offset: int, slot_s: float) -> Column:
    """Return ``value`` from the device's next (1) or previous (-1) slot, or null if it is empty.

    A plain window is safe: the time range bounds the slots per device, whatever its sampling rate.
    """
    window = Window.partitionBy("device_id").orderBy("slot_start")
    is_adjacent = F.lead("slot_start", offset).over(window) == add_seconds(
        "slot_start", offset * slot_s
    )
    return F.when(is_adjacent, F.lead(value, offset).over(window))


def _aggregate_co2_slots(snapshots: DataFrame) -> DataFrame:
    """Aggregate CO2 level, trend and recent occupancy signals per device and five-minute slot."""
    start = slot_start("ts", _SLOT_S)
    slot_fraction = seconds_between(start, "ts") / _SLOT_S
    recency_weight = F.exp(4 * slot_fraction)

    def recency_weighted_mean(value: Column) -> Column:
        return F.sum(value * recency_weight) / F.sum(
            F.when(value.isNotNull(), recency_weight)
        )

    slots = snapshots.groupBy("device_id", start.alias("slot_start")).agg(
        F.avg("scd_co2").alias("current_mean"),
        # The constant regularises the slope for slots with only a few seconds of data.
        (
            F.covar_pop("scd_co2", slot_fraction) / (F.var_pop(slot_fraction) + 0.005)
        ).alias("slope"),
        F.avg(slot_fraction).alias("centre"),
        recency_weighted_mean(F.col("scd_co2")).alias("closing"),
        recency_weighted_mean(
            (F.col("rpr_proximity") > PROXIMITY_LIMIT).cast("int")
        ).alias("hits"),
        recency_weighted_mean(
            F.log1p(in_range_or_null("bh_lux", LIGHT_RANGE_LUX))
        ).alias("closing_light"),
        F.avg(F.log1p(in_range_or_null("bh_lux", LIGHT_RANGE_LUX))).alias("mean_light"),
    )
    return slots.withColumns(
        {
            "last_mean": _adjacent_slot_value("current_mean", -1, _SLOT_S),
            "next_mean": _adjacent_slot_value("current_mean", 1, _SLOT_S),
        }
    )


def _forecast_features() -> dict[str, Column]:
    current_mean = F.col("current_mean")
    features = {
        "extrapolated": clamp(F.col("slope") * (1.5 - F.col("centre")), -300, 300),
        "closing_gap": clamp(F.col("closing") - current_mean, -100, 100),
        "last_change": clamp(current_mean - F.col("last_mean"), -300, 300),
        "excess": current_mean - OUTDOOR_CO2_PPM,
        "presence": clamp(F.col("hits"), 0, 0.25),
        "light": F.col("closing_light"),
        "light_change": clamp(F.col("closing_light") - F.col("mean_light"), -0.5, 0.5),
    }
    return {name: F.zeroifnull(column) for name, column in features.items()}


def co2_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Forecast each device's mean CO2 for the next five minutes, from ``train_until`` onwards.

    A single fleet-wide robust linear model predicts the change. It is saved under ``model`` and
    reused by later runs with the same output folder and ``train_until``.
    """
    output_path = output_folder(spark, out_dir, "co2_forecast")
    features = _forecast_features()
    snapshots = _read_valid_co2(spark, data_dir, "rpr_proximity", "bh_lux")
    slots = checkpoint(_aggregate_co2_slots(snapshots).withColumns(features))

    def fit() -> LinearModel:
        is_label_known = add_seconds("slot_start", 2 * _SLOT_S) <= train_until
        train_slots = slots.where(is_label_known & F.col("next_mean").isNotNull())
        train_df = train_slots.withColumn(
            "change", F.col("next_mean") - F.col("current_mean")
        )
        return fit_robust(train_df, list(features), "change", _CO2_NOISE_PPM)

    forecast = (
        F.col("current_mean")
        + load_or_fit(spark, f"{output_path}/model", train_until, fit).value()
    )
    return slots.where(F.col("slot_start") >= train_until).select(
        "device_id",
        "slot_start",
        "current_mean",
        "next_mean",
        forecast.alias("forecast"),
    )


def ventilation_rate_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    min_excess_ppm: float = 100.0,
    min_pairs: int = 3,
) -> DataFrame:
    """Estimate air changes per hour for each device from CO2 decay during vacant periods.

    ``retention`` is the fraction of CO2 above the outdoor level that remains after one minute.
    """
    minute_stats = (
        _read_valid_co2(spark, data_dir, "rpr_proximity")
        .where(F.col("rpr_proximity").isNotNull())
        .groupBy("device_id", slot_start("ts", MINUTE_S).alias("slot_start"))
        .agg(
            (F.avg("scd_co2") - OUTDOOR_CO2_PPM).alias("excess"),
            (F.max("rpr_proximity") <= PROXIMITY_LIMIT).alias("vacant"),
        )
    )
    excess = F.col("excess")
    next_excess = F.col("later")
    retention = F.col("retention")
    decay_fits = (
        minute_stats.where("vacant")
        .withColumn("later", _adjacent_slot_value("excess", 1, MINUTE_S))
        .where(next_excess.isNotNull() & (excess > min_excess_ppm))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_pairs"),
            (F.sum(excess * next_excess) / F.sum(excess * excess)).alias("retention"),
        )
    )
    air_changes = F.when(
        (retention > 0) & (retention < 1), -F.log(retention) * HOUR_S / MINUTE_S
    )
    return decay_fits.where(F.col("n_pairs") >= min_pairs).withColumn(
        "air_changes", air_changes
    )
