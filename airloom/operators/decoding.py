"""Decode raw sensor frames using each device's point-in-time calibration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions import registers
from airloom.operators.lookups import as_of_join


def is_valid_block() -> Column:
    """Check whether a calibration block has the length required to decode its coefficients."""
    return registers.has_length(F.col("coef"), registers.CALIBRATION_BYTES)


def is_ready() -> Column:
    """Check whether the CO2 sensor had data in time. If not, the device drops the whole cycle."""
    return registers.first_ready_poll(F.col("polls")).isNotNull()


def _calibration_fields() -> list[Column]:
    fields = {
        **registers.dps310_coefficients(F.col("coef")),
        **registers.dps310_scales(F.col("osr_p"), F.col("osr_t")),
    }
    return [column.alias(name) for name, column in fields.items()]


def decode_blocks(blocks: DataFrame) -> DataFrame:
    """Decode valid calibration blocks into nine coefficient and two scale factor columns."""
    return blocks.where(is_valid_block()).select(
        "device_id", "block_id", "ts", *_calibration_fields()
    )


def with_calibration(frames: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``calibration``, decoded from the device's latest valid block at or before each frame.

    It is null if no such block exists. The blocks table grows with the fleet, so it is not
    broadcast.
    """
    return with_decoded_calibration(frames, decode_blocks(blocks))


def with_decoded_calibration(frames: DataFrame, decoded_blocks: DataFrame) -> DataFrame:
    """Add ``calibration`` as in ``with_calibration``, given the output of ``decode_blocks``."""
    calibration = F.struct(*decoded_blocks.drop("device_id", "ts").columns)
    value_cols = {"calibration": calibration}
    return as_of_join(
        frames,
        decoded_blocks,
        ["device_id"],
        value_cols,
        probe_id="frame_id",
        mark_id="block_id",
    )


def pressure_counts() -> list[Column]:
    """Return ``raw_p`` and ``raw_t``; both are null unless both registers have valid lengths."""
    has_valid_lengths = registers.has_valid_register_lengths("dps_p", "dps_t")
    return [
        F.when(has_valid_lengths, registers.dps310_raw(F.col("dps_p"))).alias("raw_p"),
        F.when(has_valid_lengths, registers.dps310_raw(F.col("dps_t"))).alias("raw_t"),
    ]


def compensate_readings(
    coefficients: Column, scales: Column | None = None
) -> tuple[Column, Column]:
    """Compute calibrated pressure and temperature from the ``pressure_counts`` columns.

    When overriding the coefficients, pass ``scales`` to take the scale factors from another
    calibration.
    """
    scales = coefficients if scales is None else scales
    raw_p, raw_t = F.col("raw_p"), F.col("raw_t")
    return (
        registers.dps310_pressure(raw_p, raw_t, coefficients, scales),
        registers.dps310_temperature(raw_t, coefficients, scales),
    )


def decode_cycles(frames: DataFrame, blocks: DataFrame) -> DataFrame:
    """Decode each frame into eight unrounded values, with a ``reason`` if it cannot be published.

    The reason is the first of ``not_ready``, ``bad_length`` and ``no_calibration`` that applies.
    """
    rpr, scd = F.col("rpr"), F.col("scd")
    reject_reason = F.when(~is_ready(), "not_ready").when(
        ~registers.has_valid_register_lengths(), "bad_length"
    )
    # Status replies can be large, so validate and drop them before the shuffle.
    validated = (
        frames.withColumn("reason", reject_reason)
        .drop("polls")
        .select("*", *pressure_counts())
    )
    calibration = F.col("calibration")
    pressure, temperature = compensate_readings(calibration)
    decoded_cols = {
        "reason": F.coalesce("reason", F.when(calibration.isNull(), "no_calibration")),
        "bh_lux": registers.bh1750_lux(F.col("bh")),
        "rpr_lux": registers.rpr0521_lux(rpr),
        "rpr_proximity": registers.rpr0521_proximity(rpr),
        "dps_temperature": temperature,
        "dps_pressure": pressure,
        "scd_co2": registers.scd41_co2(scd),
        "scd_temperature": registers.scd41_temperature(scd),
        "scd_humidity": registers.scd41_humidity(scd),
    }
    cycles = with_calibration(validated, blocks).withColumns(decoded_cols)
    return cycles.drop("calibration", "raw_p", "raw_t")
