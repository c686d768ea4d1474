"""Window statistics and rollups over the stored readings history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.series import LIGHT, SERIES_KEY
from airloom.functions.times import DAY_S, HOUR_S, slot_start, utc_date
from airloom.functions.topics import PREFIX, PUBLISHER_ID, series_pattern
from airloom.operators.lookups import TRAILING_SPAN_S, with_trailing_mean
from airloom.operators.messages import CSV_TOPIC, build_csv_messages, stats_to_rows
from airloom.operators.parsing import parse_payloads
from airloom.operators.throttle import THROTTLE_GAP_S, find_timer_resets
from airloom.operators.windows import (
    FIVE_MINUTES,
    FLEET_KEY,
    STAT_COLUMNS,
    THIRTY_SECONDS,
    merge_partial_aggregates,
    sliding_stats,
    partial_aggregates,
    with_average,
)
from airloom.sources.broker import read_topic_pattern
from airloom.sources.folders import checkpoint, output_folder, stage_as_parquet
from airloom.sources.sinks import DATE_COLUMN, write_by_date, write_routed
from airloom.sources.tables import finite_readings, read_table
from airloom.sources.upserts import UpsertTable, iter_pending_loads

# Rollup tiers from finest to coarsest, with their time bucket sizes in seconds.
TIERS = {"5min": 300, "hour": HOUR_S, "day": DAY_S}

HOURLY_SCHEMA = (
    "device_id string, sensor string, metric string, hour_start timestamp, n bigint, "
    "sum_value double, min_value double, max_value double, "
    "closing struct<ts: timestamp, seq: bigint, value: double>, date date"
)


def sliding_stats_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill fleet-wide statistics over five-minute windows sliding every 30 seconds.

    Aggregates the full history across devices and upper-cases sensor names. Writes ``stats``,
    partitioned by window end date.
    """
    output_dir = output_folder(spark, out_dir, "sliding_stats")
    readings = finite_readings(spark, data_dir).withColumn("sensor", F.upper("sensor"))
    stats = sliding_stats(readings, FIVE_MINUTES)
    path = f"{output_dir}/stats"
    return write_by_date(
        stats, path, "window_end", cluster_by=FLEET_KEY, keep_other_dates=True
    )


def stat_messages_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefix: str = PREFIX,
    publisher_id: str = PUBLISHER_ID,
) -> DataFrame:
    """Rebuild the five-minute statistics topics from the Kafka archive into ``stat_messages``.

    Produces the same output as replaying the streaming job, in one pass and without a checkpoint.
    """
    path = f"{output_folder(spark, out_dir, 'stat_messages')}/stat_messages"
    archive = read_table(spark, data_dir, "kafka_records")
    records = read_topic_pattern(archive, series_pattern(prefix))
    stats = sliding_stats(parse_payloads(records.distinct()), FIVE_MINUTES)
    return write_routed(stats_to_rows(stats, prefix, publisher_id), path)


def short_window_csv_backfill(
    spark: SparkSession, data_dir: str, *, topic: str = CSV_TOPIC
) -> DataFrame:
    """Return fleet-wide 30-second statistics for the full history as CSV messages on one topic."""
    return build_csv_messages(
        sliding_stats(finite_readings(spark, data_dir), THIRTY_SECONDS), topic
    )


def device_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per device and series over 30-second windows sliding every 10 seconds."""
    readings = finite_readings(spark, data_dir)
    return sliding_stats(readings, THIRTY_SECONDS, SERIES_KEY).drop("sum_value")


def trailing_mean(
    spark: SparkSession, data_dir: str, *, span_s: float = TRAILING_SPAN_S
) -> DataFrame:
    """Add the series' trailing mean to each reading (five minutes by default, bounds inclusive)."""
    readings = finite_readings(spark, data_dir)
    return with_trailing_mean(readings, readings, SERIES_KEY, span_s)


def throttled_mean_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    span_s: float = TRAILING_SPAN_S,
    gap_s: float = THROTTLE_GAP_S,
) -> DataFrame:
    """Backfill the trailing light means that would have been published after throttling.

    Each device's means are more than ``gap_s`` seconds apart (30 by default).
    """
    light_readings = finite_readings(spark, data_dir, LIGHT)
    timer_resets = find_timer_resets(light_readings, ["device_id"], ["seq"], gap_s)
    emit_events = checkpoint(
        timer_resets.where("emits").select("seq", "device_id", "ts")
    )
    return with_trailing_mean(emit_events, light_readings, ["device_id"], span_s)


def rollup_tiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build five-minute, hourly and daily rollups for dashboards, per device and fleet-wide.

    Scans the history once and aggregates each tier from the next finer one. Writes one table per
    tier.
    """
    output_dir = output_folder(spark, out_dir, "rollup_tiers")
    finest_tier, *coarser_tiers = TIERS

    def truncate_to_tier(ts_column: str, tier: str) -> Column:
        return slot_start(ts_column, TIERS[tier]).alias("slot_start")

    def write_tier(aggregates: DataFrame, tier: str) -> DataFrame:
        tier_df = with_average(aggregates).withColumn("tier", F.lit(tier))
        return write_by_date(
            tier_df,
            f"{output_dir}/{tier}",
            "slot_start",
            cluster_by=["scope", *SERIES_KEY],
        )

    readings = finite_readings(spark, data_dir).withColumn("scope", F.lit("device"))
    device_aggs = stage_as_parquet(
        readings.groupBy("scope", *SERIES_KEY, truncate_to_tier("ts", finest_tier)).agg(
            *partial_aggregates()
        )
    )
    fleet_aggs = (
        device_aggs.withColumns({"scope": F.lit("fleet"), "device_id": F.lit("")})
        .groupBy("scope", *SERIES_KEY, "slot_start")
        .agg(*merge_partial_aggregates())
    )
    tables = [write_tier(device_aggs.unionByName(fleet_aggs), finest_tier)]
    for tier in coarser_tiers:
        grouped = tables[-1].groupBy(
            "scope", *SERIES_KEY, truncate_to_tier("slot_start", tier)
        )
        tables.append(write_tier(grouped.agg(*merge_partial_aggregates()), tier))
    columns = ["tier", "scope", *SERIES_KEY, "slot_start", "n", *STAT_COLUMNS]
    return reduce(DataFrame.unionByName, tables).select(*columns)


def merge_hourly_load(table: UpsertTable, load_id: int, readings: DataFrame) -> None:
    """Upsert a load of finite readings into the hourly table, reading only the affected dates."""
    hour_start = slot_start("ts", HOUR_S).alias("hour_start")
    latest_reading = F.max(F.struct("ts", "seq", "value")).alias("closing")
    hourly_aggs = readings.groupBy(
        *SERIES_KEY, hour_start, utc_date("ts").alias(DATE_COLUMN)
    ).agg(*partial_aggregates(), latest_reading)

    def merge_aggregates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(incoming_df).groupBy(
            *SERIES_KEY, "hour_start", DATE_COLUMN
        )
        return grouped.agg(
            *merge_partial_aggregates(), F.max("closing").alias("closing")
        )

    table.merge(load_id, checkpoint(hourly_aggs), merge_aggregates)


def hourly_rollup_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Incrementally update the ``hourly`` rollup table with new and late-arriving readings.

    Unprocessed readings are merged in arrival order, in ``loads`` batches. Each load is atomic
    and idempotent, so the job can be stopped and restarted at any point.
    """
    output_dir = output_folder(spark, out_dir, "hourly_rollup")
    table = UpsertTable(spark, f"{output_dir}/hourly", HOURLY_SCHEMA, DATE_COLUMN)
    for load_id, load_df in iter_pending_loads(
        finite_readings(spark, data_dir), "seq", table, loads
    ):
        merge_hourly_load(table, load_id, load_df)
    closing_value = F.col("closing.value").alias("closing_value")
    return with_average(table.read()).select(
        *SERIES_KEY, "hour_start", "n", *STAT_COLUMNS, closing_value
    )
