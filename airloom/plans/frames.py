"""Batch decoding of the fleet's raw sensor frames, mirroring the on-device register logic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions import registers
from airloom.functions.series import CYCLE_SERIES
from airloom.functions.times import utc_date
from airloom.functions.topics import LOG_SEPARATOR, MQTT_SEPARATOR, PREFIX
from airloom.operators import decoding
from airloom.operators.messages import snapshot_to_messages
from airloom.sources.folders import output_folder, stage_as_parquet
from airloom.sources.sinks import write_by_date
from airloom.sources.tables import distinct_snapshots, read_table

FRAME_KEY = ("frame_id", "device_id", "ts")


def _read_frames(spark: SparkSession, data_dir: str, *columns: Column) -> DataFrame:
    return read_table(spark, data_dir, "sensor_frames").select(*FRAME_KEY, *columns)


def decode_bh1750(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode BH1750 lux for each frame, or null if the register is malformed."""
    return _read_frames(spark, data_dir, registers.bh1750_lux(F.col("bh")).alias("lux"))


def decode_rpr0521(
    spark: SparkSession,
    data_dir: str,
    *,
    lux_divisor: float = registers.RPR0521_LUX_DIVISOR,
) -> DataFrame:
    """Decode RPR0521 proximity and lux for each frame, or null if the register is malformed."""
    proximity = registers.rpr0521_proximity(F.col("rpr")).alias("proximity")
    lux = registers.rpr0521_lux(F.col("rpr"), lux_divisor).alias("lux")
    return _read_frames(spark, data_dir, proximity, lux).withColumn(
        "lux_rounded", F.bround("lux", 2)
    )


def decode_scd41(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode SCD41 CO2, temperature and humidity with on-device rounding; flag length errors."""
    scd = F.col("scd")
    return _read_frames(
        spark,
        data_dir,
        registers.scd41_co2(scd).alias("co2"),
        F.bround(registers.scd41_temperature(scd), 2).alias("temperature"),
        F.bround(registers.scd41_humidity(scd), 2).alias("humidity"),
        F.when(~registers.has_valid_register_lengths("scd"), "length").alias("error"),
    )


def compensate_dps310(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DPS310 pressure and temperature using the device's calibration as of each frame."""
    frames = _read_frames(spark, data_dir, *decoding.pressure_counts())
    calibration_blocks = read_table(spark, data_dir, "calibration_blocks")
    pressure, temperature = decoding.compensate_readings(F.col("calibration"))
    return decoding.with_calibration(frames, calibration_blocks).select(
        *FRAME_KEY,
        "calibration.block_id",
        pressure.alias("pressure"),
        temperature.alias("temperature"),
    )


def ready_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycles in which the CO2 sensor became ready in time, with the first ready poll."""
    ready_poll = registers.first_ready_poll(F.col("polls")).alias("ready_poll")
    return _read_frames(spark, data_dir, ready_poll).where(
        F.col("ready_poll").isNotNull()
    )


def frame_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-ready cycles, malformed registers and checksum failures per device and day.

    This helps detect faulty wiring. The devices themselves never verify checksums.
    """
    frames = read_table(spark, data_dir, "sensor_frames")
    return frames.groupBy("device_id", utc_date("ts").alias("frame_date")).agg(
        F.count("*").alias("n_frames"),
        F.count_if(~decoding.is_ready()).alias("n_not_ready"),
        F.count_if(~registers.has_valid_register_lengths()).alias("n_bad_length"),
        F.count_if(registers.scd41_checksum_fails(F.col("scd"))).alias(
            "n_bad_checksum"
        ),
    )


def frames_to_messages_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefix: str = PREFIX,
    separator: str = MQTT_SEPARATOR,
) -> DataFrame:
    """Convert each valid frame to eight messages, mirroring the on-device polling loop.

    Writes ``messages``. Invalid frames go to ``quarantine`` with their registers and reject reason.
    """
    output_path = output_folder(spark, out_dir, "frames_to_messages")
    frames = read_table(spark, data_dir, "sensor_frames")
    calibration_blocks = read_table(spark, data_dir, "calibration_blocks")
    cycles = stage_as_parquet(decoding.decode_cycles(frames, calibration_blocks))
    is_valid = F.col("reason").isNull()
    invalid_cycles = cycles.where(~is_valid).select(
        *FRAME_KEY, *registers.REGISTER_BYTES, "reason"
    )
    write_by_date(invalid_cycles, f"{output_path}/quarantine", cluster_by=["device_id"])
    valid_cycles = cycles.where(is_valid).select(*FRAME_KEY, *CYCLE_SERIES)
    messages = snapshot_to_messages(valid_cycles, prefix, separator)
    columns = ["frame_id", "topic", "ts", "value", "payload"]
    return write_by_date(messages.select(*columns), f"{output_path}/messages")


def snapshots_to_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefix: str = PREFIX,
    separator: str = LOG_SEPARATOR,
) -> DataFrame:
    """Unpivot wide polling cycles into one message per finite value and write ``messages``."""
    output_path = output_folder(spark, out_dir, "snapshots_to_messages")
    snapshots = distinct_snapshots(spark, data_dir, *CYCLE_SERIES)
    messages = snapshot_to_messages(snapshots, prefix, separator)
    columns = ["snapshot_id", "topic", "ts", "payload"]
    return write_by_date(messages.select(*columns), f"{output_path}/messages")
