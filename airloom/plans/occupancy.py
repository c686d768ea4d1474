"""Occupancy detection from stored proximity readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.series import (
    CO2,
    PROXIMITY_LIMIT,
    LIGHT,
    PROXIMITY_METRIC,
    is_proximity_hit,
    is_series,
)
from airloom.functions.times import add_seconds, slot_start, utc_date
from airloom.operators.lookups import resolve_labels, as_of_join
from airloom.operators.messages import format_alert
from airloom.operators.sequences import (
    PAIR_COLUMNS,
    PAIR_WITHIN_S,
    find_consecutive_hits,
    mark_hits,
    deduplicate_readings,
)
from airloom.operators.timeline import (
    ScanAggregate,
    Timeline,
    overall,
    previous,
    running,
)
from airloom.sources.folders import checkpoint, stage_as_parquet
from airloom.sources.sinks import create_small_dataframe
from airloom.sources.tables import distinct_snapshots, finite_readings, read_table


def _find_hit_pairs(
    readings: DataFrame, hit_limit: float, within_s: float
) -> DataFrame:
    timeline = Timeline.of(mark_hits(readings, hit_limit), ["device_id"], ["ts", "seq"])
    id_columns = [
        F.col("seq").alias("first_seq"),
        F.col("second.seq").alias("second_seq"),
    ]
    return find_consecutive_hits(timeline, within_s).select(
        *id_columns, "device_id", *PAIR_COLUMNS
    )


def occupancy_alert_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    hit_limit: float = PROXIMITY_LIMIT,
    within_s: float = PAIR_WITHIN_S,
) -> DataFrame:
    """Replay the streaming alert rule over historical readings to help tune its thresholds.

    As in the streaming job, two hits are not paired if another series has a reading between them.
    """
    pairs = _find_hit_pairs(finite_readings(spark, data_dir), hit_limit, within_s)
    return pairs.withColumn("alert", format_alert())


def proximity_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    hit_limit: float = PROXIMITY_LIMIT,
    within_s: float = 30.0,
) -> DataFrame:
    """Pair consecutive proximity hits within ``within_s``, whose default suits the polling rate.

    Other metrics are ignored. Readings are deduplicated so a resend cannot pair with its original.
    """
    readings = finite_readings(spark, data_dir).where(
        F.col("metric") == PROXIMITY_METRIC
    )
    return _find_hit_pairs(
        checkpoint(deduplicate_readings(readings)), hit_limit, within_s
    )


def hits_with_ambient(
    spark: SparkSession,
    data_dir: str,
    *,
    hit_limit: float = PROXIMITY_LIMIT,
    max_age_s: float = 60.0,
) -> DataFrame:
    """Enrich proximity hits with the device's latest light and CO2, up to ``max_age_s`` old."""
    readings = finite_readings(spark, data_dir)
    hits = readings.where(is_proximity_hit(hit_limit)).select(
        "seq", "device_id", "ts", F.col("value").alias("proximity")
    )
    ambient = readings.where(is_series(LIGHT) | is_series(CO2))
    lookup_columns = {
        name: F.when(is_series(series), F.struct("value", "ts"))
        for name, series in {"lux": LIGHT, "co2": CO2}.items()
    }
    joined = as_of_join(
        hits, ambient, ["device_id"], lookup_columns, probe_id="seq", mark_id="seq"
    )

    def null_if_stale(name: str) -> list[Column]:
        recent = F.when(F.col(name)["ts"] >= add_seconds("ts", -max_age_s), F.col(name))
        return [recent["value"].alias(name), recent["ts"].alias(f"{name}_ts")]

    return joined.select(*hits.columns, *null_if_stale("lux"), *null_if_stale("co2"))


def daily_room_use(
    spark: SparkSession,
    data_dir: str,
    *,
    hit_limit: float = PROXIMITY_LIMIT,
    lit_lux: float = 200.0,
    slot_s: float = 300.0,
) -> DataFrame:
    """Count occupied time slots and vacant slots with the lights on, per device and day."""
    is_proximity = F.col("metric") == PROXIMITY_METRIC
    slots = (
        finite_readings(spark, data_dir)
        .where(is_proximity | is_series(LIGHT))
        .groupBy("device_id", slot_start("ts", slot_s).alias("slot"))
        .agg(
            (F.max(F.when(is_proximity, F.col("value"))) > hit_limit).alias("occupied"),
            (F.min(F.when(~is_proximity, F.col("value"))) > lit_lux).alias("lit"),
        )
    )
    observed_slots = slots.where(F.col("occupied").isNotNull())
    return observed_slots.groupBy(
        "device_id", utc_date("slot").alias("reading_date")
    ).agg(
        F.count("*").alias("n_observed"),
        F.count_if("occupied").alias("n_occupied"),
        F.count_if(F.col("lit") & ~F.col("occupied")).alias("n_lit_vacant"),
        (F.count_if("occupied") / F.count("*")).alias("occupied_share"),
    )


def occupancy_rule_evaluation(
    spark: SparkSession, data_dir: str, *, within_s: float = 30.0
) -> DataFrame:
    """Evaluate the two-hit rule against manual labels at each candidate proximity threshold.

    A snapshot alerts if it and the previous one both exceed the threshold. ``PROXIMITY_LIMIT`` is
    always included, and ``best`` marks the lowest threshold with the highest accuracy.
    """
    snapshots = distinct_snapshots(spark, data_dir, "rpr_proximity").dropna(
        subset="rpr_proximity"
    )
    is_within_window = F.col("ts") < add_seconds("before.ts", within_s)
    pair_score = F.when(
        is_within_window, F.least("rpr_proximity", "before.rpr_proximity")
    )
    labelled = (
        Timeline.of(stage_as_parquet(snapshots), ["device_id"], ["ts", "snapshot_id"])
        .scan(before=previous(F.struct("ts", "rpr_proximity")))
        .to_frame()
        .join(
            resolve_labels(read_table(spark, data_dir, "occupancy_labels")),
            "snapshot_id",
        )
        .where(F.col("actual").isNotNull())
        .select(pair_score.alias("proximity_limit"), "actual")
    )
    default_limit_df = create_small_dataframe(
        spark, [(int(PROXIMITY_LIMIT), None)], "proximity_limit bigint, actual boolean"
    )
    label_counts = stage_as_parquet(
        labelled.unionByName(default_limit_df)
        .groupBy("proximity_limit")
        .agg(
            F.count_if("actual").alias("yes"), F.count_if(~F.col("actual")).alias("no")
        )
    )
    limit = F.col("proximity_limit")
    true_positives = F.col("all_yes") - F.col("n_missed")
    false_positives = F.col("all_no") - F.col("n_quiet")
    ranking_key = F.struct((false_positives + F.col("n_missed")).alias("errors"), limit)
    # Null scores sort first, so those snapshots are predicted negative at every threshold.
    scored = (
        Timeline.of(label_counts, [], ["proximity_limit"])
        .scan(
            n_missed=running("yes"),
            n_quiet=running("no"),
            all_yes=overall("yes"),
            all_no=overall("no"),
        )
        .where(limit.isNotNull())
        .scan(fewest=overall(ranking_key, ScanAggregate.MIN))
    )
    return scored.to_frame().select(
        *(
            limit,
            true_positives.alias("n_true"),
            false_positives.alias("n_false"),
            "n_missed",
            "n_quiet",
        ),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        F.try_divide(true_positives, "all_yes").alias("recall"),
        (limit == F.col("fewest.proximity_limit")).alias("best"),
    )
