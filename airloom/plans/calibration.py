"""Jobs that track pressure sensor calibrations and backfill history with corrected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions import registers
from airloom.functions.times import utc_date
from airloom.operators import decoding
from airloom.operators.lookups import get_latest_rows
from airloom.operators.sequences import deduplicate_by_timestamp, assign_run_ids
from airloom.operators.timeline import Timeline, following, previous
from airloom.sources.folders import output_folder, stage_as_parquet
from airloom.sources.sinks import DATE_COLUMN, write_by_date, write_table
from airloom.sources.tables import read_table
from airloom.sources.upserts import UpsertTable, iter_pending_loads

_BLOCK_ORDER = ("ts", "block_id")


def _get_latest_blocks(calibrations: DataFrame) -> DataFrame:
    return get_latest_rows(calibrations, ["device_id"], _BLOCK_ORDER)


def decode_dps310_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the nine coefficients and two scale factors of every valid calibration block."""
    return decoding.decode_blocks(read_table(spark, data_dir, "calibration_blocks"))


def calibration_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Decode and upsert each device's latest valid block into the ``calibration`` table.

    Unprocessed blocks are merged in upload order, in ``loads`` batches. A late-arriving older
    block never overwrites a newer one. Invalid blocks are written to ``quarantine``.
    """
    output_path = output_folder(spark, out_dir, "calibration_table")
    blocks = read_table(spark, data_dir, "calibration_blocks")
    invalid_blocks = blocks.where(~decoding.is_valid_block())
    write_by_date(invalid_blocks, f"{output_path}/quarantine", keep_other_dates=True)
    decoded = decoding.decode_blocks(blocks)
    table = UpsertTable(spark, f"{output_path}/calibration", decoded.schema)
    for load_id, load_df in iter_pending_loads(decoded, "block_id", table, loads):
        table.merge(
            load_id,
            load_df,
            lambda existing, updates: _get_latest_blocks(existing.unionByName(updates)),
        )
    return table.read()


def calibration_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each device's calibration history with a validity interval per version (SCD type 2).

    Re-reading unchanged content does not create a version, but reverting to earlier content does.
    Writes the ``versions`` table.
    """
    output_path = output_folder(spark, out_dir, "calibration_versions")
    content = F.struct(
        F.hex("coef").alias("coef_hex"),
        registers.oversampling(F.col("osr_p")).alias("osr_p"),
        registers.oversampling(F.col("osr_t")).alias("osr_t"),
    )
    blocks = (
        read_table(spark, data_dir, "calibration_blocks")
        .where(decoding.is_valid_block())
        .select("device_id", *_BLOCK_ORDER, content.alias("content"))
    )
    reads = deduplicate_by_timestamp(
        Timeline.of(blocks, ["device_id"], _BLOCK_ORDER)
    ).scan(before=previous("content"), next_ts=following("ts"))
    versioned_reads = assign_run_ids(
        reads, ~F.col("content").eqNullSafe(F.col("before"))
    )
    versions = (
        versioned_reads.to_frame()
        .groupBy("device_id", "run", "content")
        .agg(
            F.min("ts").alias("valid_from"),
            F.max_by("next_ts", "ts").alias("valid_to"),
            F.count("*").alias("n_reads"),
        )
    )
    history = versions.select(
        "device_id",
        F.col("run").cast("int").alias("version_no"),
        "valid_from",
        "valid_to",
        "content.*",
        "n_reads",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return write_table(history, f"{output_path}/versions", "is_current").drop(
        "is_current"
    )


def recalibration_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the pressure history with each device's latest coefficients and return the changes.

    The first run writes ``pressure_history`` using the blocks in effect at measurement time. Every
    run then upserts the frames whose coefficients differ (``update``) and those that had no block
    (``insert``). Frames keep their original scale factors where known.
    """
    output_path = output_folder(spark, out_dir, "recalibration")
    decoded = stage_as_parquet(_decode_with_original_and_latest(spark, data_dir))
    changes = decoded.where(F.col("action").isNotNull())

    def to_history_rows(frames: DataFrame, prefix: str) -> DataFrame:
        value_cols = [
            F.col(f"{prefix}_{name}").alias(name)
            for name in ("pressure", "temperature")
        ]
        return frames.select(
            "frame_id",
            "device_id",
            "ts",
            *value_cols,
            utc_date("ts").alias(DATE_COLUMN),
        )

    def upsert_frames(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, "frame_id", "left_anti").unionByName(updates)

    original_history = to_history_rows(
        decoded.where(F.col("old_pressure").isNotNull()), "old"
    )
    table = UpsertTable(
        spark, f"{output_path}/pressure_history", original_history.schema, DATE_COLUMN
    )
    if table.last_load() is None:
        table.merge(table.next_load(), original_history, upsert_frames)
        pending_updates = to_history_rows(changes, "new")
    else:
        # Frames and blocks may have arrived since the last run, so diff against the stored table.
        expected = to_history_rows(decoded, "new")
        pending_updates = stage_as_parquet(
            expected.join(table.read(), expected.columns, "left_anti")
        )
    table.merge(table.next_load(), pending_updates, upsert_frames)
    return changes


def _decode_with_original_and_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid frame of a calibrated device with both its original and the latest block."""
    blocks = read_table(spark, data_dir, "calibration_blocks")
    frames = (
        read_table(spark, data_dir, "sensor_frames")
        .where(registers.has_valid_register_lengths("dps_p", "dps_t"))
        .select("frame_id", "device_id", "ts", *decoding.pressure_counts())
    )
    latest_blocks = _get_latest_blocks(decoding.decode_blocks(blocks))
    latest_blocks = stage_as_parquet(
        latest_blocks.select("device_id", F.struct("*").alias("newest"))
    )

    original = F.col("calibration")
    latest = F.col("newest")
    scales = F.struct(
        *[
            F.coalesce(original[name], latest[name]).alias(name)
            for name in ("scale_p", "scale_t")
        ]
    )
    old_coefficients, new_coefficients = (
        F.struct(*[block[name] for name in registers.DPS310_COEFFICIENT_BITS])
        for block in (original, latest)
    )
    is_outdated = old_coefficients != new_coefficients
    action = F.when(original.isNull(), "insert").when(is_outdated, "update")
    old_pressure, old_temperature = decoding.compensate_readings(original)
    new_pressure, new_temperature = decoding.compensate_readings(latest, scales)
    joined = decoding.with_calibration(frames, blocks).join(latest_blocks, "device_id")
    return joined.select(
        "frame_id",
        "device_id",
        "ts",
        action.alias("action"),
        old_pressure.alias("old_pressure"),
        new_pressure.alias("new_pressure"),
        old_temperature.alias("old_temperature"),
        new_temperature.alias("new_temperature"),
    )
