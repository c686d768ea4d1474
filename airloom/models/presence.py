"""Room occupancy classification from combined sensor readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.numbers import clamp, in_range_or_null
from airloom.functions.series import (
    CO2_RANGE_PPM,
    PROXIMITY_LIMIT,
    LIGHT_RANGE_LUX,
    OUTDOOR_CO2_PPM,
)
from airloom.functions.times import seconds_between, add_seconds
from airloom.models.linear import TRAIN_UNTIL, LinearModel, fit_logistic, load_or_fit
from airloom.operators.lookups import resolve_labels, with_trailing_aggregates
from airloom.operators.timeline import ScanAggregate
from airloom.sources.folders import checkpoint, output_folder, stage_as_parquet
from airloom.sources.tables import distinct_snapshots, read_table

_LOOKBACK_S = 300.0


def _with_trailing_sums(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's in-range values with its device's trailing five-minute aggregates."""
    lux = F.coalesce(
        *[in_range_or_null(name, LIGHT_RANGE_LUX) for name in ("bh_lux", "rpr_lux")]
    )
    readings = checkpoint(
        snapshots.select(
            "snapshot_id",
            "device_id",
            "ts",
            F.log1p(lux).alias("log_lux"),
            in_range_or_null("scd_co2", CO2_RANGE_PPM).alias("co2"),
            (F.col("rpr_proximity") > PROXIMITY_LIMIT).cast("int").alias("hit"),
        )
    )
    aggregates = {
        "hit_sum": (F.col("hit"), ScanAggregate.SUM),
        "hit_count": (F.col("hit").isNotNull().cast("int"), ScanAggregate.SUM),
        "last_hit_ts": (F.when(F.col("hit") == 1, F.col("ts")), ScanAggregate.MAX),
        "co2_sum": (F.col("co2"), ScanAggregate.SUM),
        "co2_count": (F.col("co2").isNotNull().cast("int"), ScanAggregate.SUM),
        "brightest": (F.col("log_lux"), ScanAggregate.MAX),
    }
    # Shift by a microsecond so a snapshot's window excludes itself and rows with the same timestamp.
    history = readings.withColumn("ts", add_seconds("ts", 1e-6))
    return with_trailing_aggregates(
        readings, history, ["device_id"], _LOOKBACK_S, aggregates, row_id="snapshot_id"
    )


def _build_features() -> dict[str, Column]:
    """Build features from recent proximity hits, light and CO2, since occupants may sit still."""
    since_hit_s = seconds_between("last_hit_ts", "ts")
    features = {
        "is_hit": F.col("hit"),
        "hit_share": F.try_divide("hit_sum", "hit_count"),
        "hit_freshness": F.exp(-since_hit_s / 60),
        "hit_lately": since_hit_s.isNotNull(),
        "polls_without_hit": F.when(
            since_hit_s.isNull(), clamp(F.col("hit_count"), 0, 10)
        ),
        "light": F.col("log_lux"),
        "light_unknown": F.col("log_lux").isNull(),
        "dimming": clamp(F.col("brightest") - F.col("log_lux"), -2, 2),
        "co2_level": F.log(F.col("co2") / OUTDOOR_CO2_PPM),
        "co2_unknown": F.col("co2").isNull(),
        "co2_rise": clamp(F.col("co2") - F.try_divide("co2_sum", "co2_count"), -60, 60),
    }
    return {
        name: F.zeroifnull(column.cast("double")) for name, column in features.items()
    }


def occupancy_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train on manual occupancy labels and score every snapshot from ``train_until`` onwards.

    The model is saved under ``model`` and reused by later runs with the same output folder and
    ``train_until``. Snapshots with conflicting labels are treated as unlabelled.
    """
    output_path = output_folder(spark, out_dir, "occupancy_classifier")
    snapshots = distinct_snapshots(
        spark, data_dir, "bh_lux", "rpr_lux", "rpr_proximity", "scd_co2"
    )
    labels = resolve_labels(read_table(spark, data_dir, "occupancy_labels"))
    features = _build_features()
    base_cols = ["snapshot_id", "device_id", "ts", "actual"]
    labelled = _with_trailing_sums(snapshots).join(labels, "snapshot_id", "left")
    examples = stage_as_parquet(
        labelled.withColumns(features).select(*base_cols, *features)
    )

    def fit() -> LinearModel:
        train_df = examples.where(
            (F.col("ts") < train_until) & F.col("actual").isNotNull()
        )
        return fit_logistic(train_df, list(features), "actual")

    probability = load_or_fit(
        spark, f"{output_path}/model", train_until, fit
    ).probability()
    return examples.where(F.col("ts") >= train_until).select(
        *base_cols,
        probability.alias("probability"),
        (probability >= 0.5).alias("predicted"),
    )
