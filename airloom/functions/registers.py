"""Column expressions that convert raw chip registers to physical units.

Every conversion returns null if the register is null or has an unexpected length.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected byte lengths of a frame's registers and of the pressure chip's calibration block.
REGISTER_BYTES = {"bh": 2, "dps_p": 3, "dps_t": 3, "rpr": 6, "scd": 9}
CALIBRATION_BYTES = 18

BH1750_COUNTS_PER_LUX = 1.2

# RPR0521RS piecewise lux formula: (exclusive upper bound on ch1/ch0, ch0 weight, ch1 weight).
RPR0521_SEGMENTS = (
    (0.45, 1.7743, 0.0),
    (0.64, 4.2785, -1.9548),
    (0.85, 0.5926, 0.1185),
)
RPR0521_LUX_DIVISOR = 2.3

# Bit widths of the DPS310 coefficients, in packing order.
DPS310_COEFFICIENT_BITS = {
    "c0": 12,
    "c1": 12,
    "c00": 20,
    "c10": 20,
    "c01": 16,
    "c11": 16,
    "c20": 16,
    "c21": 16,
    "c30": 16,
}
# DPS310 scale factors for the oversampling settings 0 to 7.
DPS310_PRESSURE_SCALES = (
    524288,
    1572864,
    3670016,
    7864320,
    253952,
    516096,
    1040384,
    2088960,
)
DPS310_TEMPERATURE_SCALES = (
    524288,
    1572864,
    3670016,
    7864320,
    524288,
    1572864,
    3670016,
    7864320,
)

# Maximum number of SCD41 status polls before a board abandons the cycle.
SCD41_POLL_ATTEMPTS = 10
# Parameters of the CRC-8 that follows each SCD41 word.
SCD41_CRC_POLYNOMIAL = 0x31
SCD41_CRC_INITIAL = 0xFF


def has_length(register: Column, length: int) -> Column:
    """Check whether a register has exactly ``length`` bytes. Never null."""
    return F.octet_length(register).eqNullSafe(length)


def has_valid_register_lengths(*names: str) -> Column:
    """Check whether the named registers (all five by default) have their expected lengths."""
    checks = [
        has_length(F.col(name), REGISTER_BYTES[name])
        for name in names or REGISTER_BYTES
    ]
    return reduce(operator.and_, checks)


def _from_hex(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("int")


def _read_unsigned(register: Column, offset: int, length: int = 1) -> Column:
    """Read ``length`` bytes at the zero-based ``offset`` as a big-endian unsigned integer."""
    return _from_hex(F.hex(F.substring(register, offset + 1, length)))


def _little_endian_word(register: Column, offset: int) -> Column:
    swapped = F.concat(
        F.substring(register, offset + 2, 1), F.substring(register, offset + 1, 1)
    )
    return _from_hex(F.hex(swapped))


def _to_signed(field: Column, bits: int) -> Column:
    """Read the low ``bits`` of a 32-bit integer as two's complement."""
    return F.shiftright(F.shiftleft(field, 32 - bits), 32 - bits)


def _when_valid_length(register: Column, name: str, value: Column) -> Column:
    return F.when(has_length(register, REGISTER_BYTES[name]), value)


def bh1750_lux(bh: Column) -> Column:
    """Convert the BH1750 light register to lux."""
    return _when_valid_length(
        bh, "bh", _read_unsigned(bh, 0, 2) / BH1750_COUNTS_PER_LUX
    )


def rpr0521_proximity(rpr: Column) -> Column:
    """Decode the 12-bit proximity count; higher means closer."""
    return _when_valid_length(
        rpr, "rpr", _little_endian_word(rpr, 0).bitwiseAND(0x0FFF)
    )


def rpr0521_lux(rpr: Column, divisor: float = RPR0521_LUX_DIVISOR) -> Column:
    """Compute lux from the two light channels; 0 in darkness or mostly infrared light."""
    ch0 = _little_endian_word(rpr, 2)
    ch1 = _little_endian_word(rpr, 4)
    segments = [
        F.when(F.try_divide(ch1, ch0) < upper_bound, weight0 * ch0 + weight1 * ch1)
        for upper_bound, weight0, weight1 in RPR0521_SEGMENTS
    ]
    return _when_valid_length(rpr, "rpr", F.coalesce(*segments, F.lit(0.0)) / divisor)


def scd41_co2(scd: Column) -> Column:
    """Decode the CO2 concentration in ppm."""
    return _when_valid_length(scd, "scd", _read_unsigned(scd, 0, 2))


def scd41_temperature(scd: Column) -> Column:
    """Decode the temperature in degrees Celsius, without rounding."""
    return _when_valid_length(scd, "scd", -45 + 175 * _read_unsigned(scd, 3, 2) / 65536)


def scd41_humidity(scd: Column) -> Column:
    """Decode the relative humidity in percent, without rounding."""
    return _when_valid_length(scd, "scd", 100 * _read_unsigned(scd, 6, 2) / 65536)


def _crc_of_byte(byte: int) -> int:
    for _ in range(8):
        byte = (byte << 1 & 0xFF) ^ (SCD41_CRC_POLYNOMIAL if byte & 0x80 else 0)
    return byte


def scd41_checksum_fails(scd: Column) -> Column:
    """Check whether a register of valid length has a CRC mismatch in any word. Never null."""
    crc_table = F.expr(
        f"array({', '.join(str(_crc_of_byte(byte)) for byte in range(256))})"
    )

    def has_crc_mismatch(offset: int) -> Column:
        crc = F.lit(SCD41_CRC_INITIAL)
        for position in (offset, offset + 1):
            crc = F.get(crc_table, crc.bitwiseXOR(_read_unsigned(scd, position)))
        return crc != _read_unsigned(scd, offset + 2)

    return has_length(scd, REGISTER_BYTES["scd"]) & (
        has_crc_mismatch(0) | has_crc_mismatch(3) | has_crc_mismatch(6)
    )


def first_ready_poll(polls: Column) -> Column:
    """Return the one-based index of the first "data ready" response, or null if there is none."""
    return F.coalesce(
        *[
            F.when(
                _read_unsigned(F.get(polls, index), 1).bitwiseAND(0x07) != 0, index + 1
            )
            for index in range(SCD41_POLL_ATTEMPTS)
        ]
    )


def oversampling(setting: Column) -> Column:
    """Mask an oversampling setting to the three bits the pressure chip uses; null becomes 0."""
    return F.coalesce(setting, F.lit(0)).bitwiseAND(0x07)


def dps310_coefficients(coef: Column) -> dict[str, Column]:
    """Unpack the nine signed coefficients of an 18-byte calibration block, keyed by name."""
    digits = F.hex(coef)
    first_digit = 1
    coefficients = {}
    for name, bits in DPS310_COEFFICIENT_BITS.items():
        field = _to_signed(_from_hex(F.substring(digits, first_digit, bits // 4)), bits)
        coefficients[name] = F.when(has_length(coef, CALIBRATION_BYTES), field)
        first_digit += bits // 4
    return coefficients


def dps310_scales(osr_p: Column, osr_t: Column) -> dict[str, Column]:
    """Look up ``scale_p`` and ``scale_t`` for a pair of oversampling settings."""
    return {
        "scale_p": F.get(F.lit(list(DPS310_PRESSURE_SCALES)), oversampling(osr_p)),
        "scale_t": F.get(F.lit(list(DPS310_TEMPERATURE_SCALES)), oversampling(osr_t)),
    }


def dps310_raw(register: Column) -> Column:
    """Decode the signed 24-bit count in a pressure or temperature register."""
    return _when_valid_length(
        register, "dps_p", _to_signed(_read_unsigned(register, 0, 3), 24)
    )


def dps310_temperature(raw_t: Column, coeffs: Column, scales: Column) -> Column:
    """Compute degrees Celsius from a raw count and the coefficient and scale structs."""
    return 0.5 * coeffs["c0"] + coeffs["c1"] * (raw_t / scales["scale_t"])


def dps310_pressure(
    raw_p: Column, raw_t: Column, coeffs: Column, scales: Column
) -> Column:
    """Compute pressure in pascals from the raw counts and the coefficient and scale structs."""
    p = raw_p / scales["scale_p"]
    t = raw_t / scales["scale_t"]
    base_pressure = coeffs["c00"] + p * (
        coeffs["c10"] + p * (coeffs["c20"] + p * coeffs["c30"])
    )
    return (
        base_pressure + t * coeffs["c01"] + t * p * (coeffs["c11"] + p * coeffs["c21"])
    )
