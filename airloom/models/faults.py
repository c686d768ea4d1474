"""Rank devices for maintenance based on symptoms of sensor failure.

Most failures are unlabelled, and healthy sensors occasionally show every symptom, so the model is
unsupervised: for each symptom, per-device counts across the fleet are fitted as a mixture of a
healthy and a failing rate. A few events on a low-volume device therefore carry less weight than
many events on a high-volume one.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions import registers
from airloom.functions.numbers import all_finite, finite_or_null, in_range_or_null
from airloom.functions.series import CYCLE_SERIES, ROOM_TEMPERATURE_RANGE_C
from airloom.functions.times import seconds_between
from airloom.models.mixtures import with_failure_probability
from airloom.operators.decoding import is_ready
from airloom.operators.ranks import with_rank
from airloom.operators.timeline import Timeline, following, previous
from airloom.sources.folders import checkpoint, stage_as_parquet
from airloom.sources.tables import distinct_snapshots, read_table

SYMPTOMS = ("drift", "frozen", "spike", "dropout", "damaged", "unready")

# Larger than any plausible change in room air that appears in one poll and reverts by the next.
_SPIKE_THRESHOLDS = {
    "dps_temperature": 3,
    "dps_pressure": 300,
    "scd_co2": 300,
    "scd_temperature": 3,
    "scd_humidity": 10,
}
# How far the offset between a device's temperature sensors may trend from its initial value.
_DRIFT_THRESHOLD_C = 1.0


def _any(conditions: Iterable[Column]) -> Column:
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))


def _count_symptoms(rows: DataFrame, **symptoms: Column) -> DataFrame:
    """Count ``events`` (true values) and ``checks`` (non-null values) per device and symptom."""
    count_structs = [
        F.struct(
            F.lit(name).alias("symptom"),
            F.count_if(condition).alias("events"),
            F.count(condition).alias("checks"),
        )
        for name, condition in symptoms.items()
    ]
    device_counts = rows.groupBy("device_id").agg(
        F.array(*count_structs).alias("tallies")
    )
    return device_counts.select("device_id", F.inline("tallies")).where(
        F.col("checks") > 0
    )


def _count_snapshot_symptoms(snapshots: DataFrame) -> DataFrame:
    scd_temperature, dps_temperature = (
        in_range_or_null(name, ROOM_TEMPERATURE_RANGE_C)
        for name in ("scd_temperature", "dps_temperature")
    )
    value_cols = [
        finite_or_null(F.col(name).cast("double")).alias(name)
        for name in _SPIKE_THRESHOLDS
    ]
    cycles = checkpoint(
        snapshots.select(
            "snapshot_id",
            "device_id",
            "ts",
            F.struct(*value_cols).alias("now"),
            (scd_temperature - dps_temperature).alias("gap"),
            all_finite(*CYCLE_SERIES).eqNullSafe(True).alias("complete"),
        )
    )
    timeline = Timeline.of(cycles, ["device_id"], ["ts", "snapshot_id"])
    curr_values = F.col("now")
    prev_values = F.col("before")
    next_values = F.col("after")

    def is_frozen(name: str) -> Column:
        return (prev_values[name] == curr_values[name]) & (
            curr_values[name] == next_values[name]
        )

    def is_spike(name: str, threshold: float) -> Column:
        prev_diff = curr_values[name] - prev_values[name]
        next_diff = curr_values[name] - next_values[name]
        return ((prev_diff > threshold) & (next_diff > threshold)) | (
            (prev_diff < -threshold) & (next_diff < -threshold)
        )

    symptom_counts = _count_symptoms(
        timeline.scan(before=previous("now"), after=following("now")).to_frame(),
        frozen=_any(map(is_frozen, _SPIKE_THRESHOLDS)),
        spike=_any(
            is_spike(name, threshold) for name, threshold in _SPIKE_THRESHOLDS.items()
        ),
        dropout=~F.col("complete"),
    )
    return symptom_counts.unionByName(
        _detect_drift(cycles.select("device_id", "ts", "gap").dropna())
    )


def _detect_drift(offsets: DataFrame) -> DataFrame:
    """Count drift events from each device's temperature offset trend, ignoring constant bias."""
    slope = F.regr_slope("gap", F.unix_micros("ts") / 1e6).alias("per_second")
    trends = stage_as_parquet(
        offsets.groupBy("device_id").agg(slope, F.min("ts").alias("first_ts"))
    )
    drift_c = F.abs(F.col("per_second")) * seconds_between("first_ts", "ts")
    return _count_symptoms(
        offsets.join(trends, "device_id"), drift=drift_c > _DRIFT_THRESHOLD_C
    )


def _count_frame_symptoms(frames: DataFrame) -> DataFrame:
    is_corrupt = (
        ~registers.has_valid_register_lengths()
        | registers.scd41_checksum_fails(F.col("scd"))
    )
    return _count_symptoms(frames, damaged=is_corrupt, unready=~is_ready())


def sensor_fault_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices for maintenance by drift, frozen values, spikes, dropouts and corrupt frames.

    ``fault_score`` is the fraction of a device's data that maintenance is expected to save: the sum
    of each symptom's excess over the healthy rate, weighted by its failure probability.
    ``main_symptom`` is the largest contributor and ``fault_probability`` is its failure
    probability. The output also includes the rate of every symptom.
    """
    snapshots = distinct_snapshots(spark, data_dir, *CYCLE_SERIES)
    frames = read_table(spark, data_dir, "sensor_frames")
    symptom_counts = checkpoint(
        _count_snapshot_symptoms(snapshots).unionByName(_count_frame_symptoms(frames))
    )
    posteriors = with_failure_probability(symptom_counts)

    rate = F.col("events") / F.col("checks")
    failure_prob = F.col("failing")
    expected_loss = failure_prob * F.greatest(rate - F.col("healthy_rate"), F.lit(0.0))
    top_symptom = F.max(F.struct(expected_loss.alias("loss"), failure_prob, "symptom"))
    device_scores = posteriors.groupBy("device_id").agg(
        F.sum(expected_loss).alias("fault_score"),
        F.when(top_symptom["loss"] > 0, top_symptom["symptom"]).alias("main_symptom"),
        top_symptom["failing"].alias("fault_probability"),
        *[
            F.max(F.when(F.col("symptom") == name, rate)).alias(f"{name}_rate")
            for name in SYMPTOMS
        ],
    )
    return with_rank(checkpoint(device_scores), [], "fault_score", "service_rank")
