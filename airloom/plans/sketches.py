"""Approximate fleet-wide aggregates computed with mergeable sketches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    quantiles,
)
from airloom.functions.times import HOUR_S, to_micros, slot_start, utc_date
from airloom.sources.folders import output_folder
from airloom.sources.sinks import write_by_date
from airloom.sources.tables import finite_readings, read_table

_DAILY_PERCENTILES = (5, 50, 95, 99)


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide daily percentiles per sensor and metric, which are robust to spikes."""
    daily_groups = finite_readings(spark, data_dir).groupBy(
        F.upper("sensor").alias("sensor"),
        "metric",
        utc_date("ts").alias("reading_date"),
    )
    percentiles = quantiles("value", _DAILY_PERCENTILES, rank_error=0.001)
    return daily_groups.agg(F.count("*").alias("n"), *percentiles)


def approx_active_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the active device count for each hour and its trailing 24-hour window.

    Writes one HyperLogLog sketch per hour to ``hourly_devices``; see ``active_devices_between``.
    """
    output_path = output_folder(spark, out_dir, "active_devices")
    summaries = (
        read_table(spark, data_dir, "sensor_readings")
        .groupBy(slot_start("ts", HOUR_S).alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            distinct_sketch("device_id").alias("devices"),
        )
    )
    hourly_sketches = write_by_date(
        summaries, f"{output_path}/hourly_devices", "hour_start", keep_other_dates=True
    )
    is_current_hour = F.col("age") == 0
    target_hour = F.timestamp_micros(
        F.unix_micros("hour_start") + F.col("age") * to_micros(HOUR_S)
    )
    rolling_counts = (
        hourly_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .groupBy(target_hour.alias("hour_start"))
        .agg(
            F.max(F.when(is_current_hour, F.col("n_readings"))).alias("n_readings"),
            F.max(F.when(is_current_hour, estimate_distinct_count("devices"))).alias(
                "devices_1h"
            ),
            estimate_distinct_count(F.hll_union_agg("devices")).alias("devices_24h"),
        )
    )
    return rolling_counts.where(F.col("n_readings").isNotNull())


def active_devices_between(
    hourly_sketches: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Estimate the active device count in ``[start, end)`` from the ``hourly_devices`` sketches."""
    in_range = hourly_sketches.where(
        (F.col("hour_start") >= start) & (F.col("hour_start") < end)
    )
    return in_range.agg(
        estimate_distinct_count(F.hll_union_agg("devices")).alias("n_devices")
    )


def approx_heavy_topics(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter topics that each account for at least ``share`` of all archived rows.

    A frequent-items sketch returns at most ``2 / share`` candidates with no false negatives. A
    second pass counts only those, so the long tail of low-volume topics is never shuffled.
    """
    records = read_table(spark, data_dir, "kafka_records").select("topic")
    (candidates,) = records.freqItems(["topic"], share / 2).first()
    candidate_topic = F.when(F.col("topic").isin(candidates), F.col("topic")).alias(
        "topic"
    )
    counts = records.groupBy(candidate_topic).agg(F.count("*").alias("est_rows"))
    with_total = counts.agg(
        F.collect_list(F.struct("topic", "est_rows")).alias("counts"),
        F.sum("est_rows").alias("total_rows"),
    ).select(F.inline("counts"), "total_rows")
    is_heavy_hitter = F.col("est_rows") / F.col("total_rows") >= share
    return with_total.where(F.col("topic").isNotNull() & is_heavy_hitter)
