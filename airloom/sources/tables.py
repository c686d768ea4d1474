"""Batch and streaming readers for the input tables, with explicit schemas.

Each table is stored in the data folder as ``<name>.parquet``, either one file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airloom.functions.numbers import is_finite
from airloom.functions.series import is_series
from airloom.sources.folders import Folder

SCHEMAS = {
    "sensor_readings": (
        "seq bigint, device_id string, sensor string, metric string, ts timestamp, value double"
    ),
    "kafka_records": (
        "topic string, partition_no int, offset_no bigint, ts timestamp, payload binary"
    ),
    "kafka_deliveries": (
        "delivery_id bigint, received_at timestamp, topic string, partition_no int, "
        "offset_no bigint, ts timestamp, payload binary"
    ),
    "envelope_lines": "seq bigint, file_id bigint, line string",
    "mqtt_messages": "seq bigint, origin string, topic string, ts timestamp, payload binary",
    "mqtt_subscriptions": "client_id string, broker string, topic_filter string",
    "sensor_frames": (
        "frame_id bigint, device_id string, ts timestamp, bh binary, dps_p binary, dps_t binary, "
        "rpr binary, scd binary, polls array<binary>"
    ),
    "calibration_blocks": (
        "block_id bigint, device_id string, ts timestamp, coef binary, osr_p int, osr_t int"
    ),
    "cycle_snapshots": (
        "snapshot_id bigint, device_id string, ts timestamp, bh_lux double, rpr_lux double, "
        "rpr_proximity bigint, dps_temperature double, dps_pressure double, scd_co2 bigint, "
        "scd_temperature double, scd_humidity double"
    ),
    "occupancy_labels": "snapshot_id bigint, occupied boolean",
    "series_catalog": (
        "sensor string, metric string, unit string, min_valid double, max_valid double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder unless the path is a glob, which can match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def finite_readings(
    spark: SparkSession, data_dir: str, series: tuple[str, str] | None = None
) -> DataFrame:
    """Load sensor readings, excluding null, NaN and infinite values, optionally for one series."""
    readings = read_table(spark, data_dir, "sensor_readings").where(is_finite("value"))
    if series is None:
        return readings
    return readings.where(is_series(series)).drop("sensor", "metric")


def distinct_snapshots(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return deduplicated polling cycle snapshots with ID, device, timestamp and ``columns``."""
    snapshots = read_table(spark, data_dir, "cycle_snapshots")
    return snapshots.select("snapshot_id", "device_id", "ts", *columns).distinct()
