"""Sensor series definitions and their alert thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_KEY = ("device_id", "sensor", "metric")

# The eight readings in a polling cycle, mapped from wide-format column to (sensor, metric).
CYCLE_SERIES = {
    "bh_lux": ("BH1750", "illumination"),
    "rpr_lux": ("RPR0521RS", "illumination"),
    "rpr_proximity": ("RPR0521RS", "proximity"),
    "dps_temperature": ("DPS310", "temperature"),
    "dps_pressure": ("DPS310", "air_pressure"),
    "scd_co2": ("SCD41", "co2"),
    "scd_temperature": ("SCD41", "temperature"),
    "scd_humidity": ("SCD41", "humidity"),
}
WHOLE_NUMBER_COLUMNS = ("rpr_proximity", "scd_co2")

LIGHT = CYCLE_SERIES["bh_lux"]
PRESSURE = CYCLE_SERIES["dps_pressure"]
CO2 = CYCLE_SERIES["scd_co2"]
PROXIMITY_METRIC = "proximity"
CO2_METRIC = "co2"

# Readings above these thresholds indicate stale air and a nearby person, respectively.
CO2_LIMIT_PPM = 700.0
PROXIMITY_LIMIT = 5.0
# Flags with hysteresis clear only at or below this level, to prevent flapping.
CO2_CLEAR_PPM = 650.0

OUTDOOR_CO2_PPM = 420.0

# Plausible value ranges (inclusive).
CO2_RANGE_PPM = (300, 5_000)
LIGHT_RANGE_LUX = (0, 50_000)
PRESSURE_RANGE_PA = (30_000, 120_000)
ROOM_TEMPERATURE_RANGE_C = (-30, 60)

YES, NO = "yes", "no"
BLINK, OFF = "blink", "off"


def is_series(series: tuple[str, str]) -> Column:
    """Check whether a reading exactly matches the given sensor and metric."""
    sensor, metric = series
    return (F.col("sensor") == sensor) & (F.col("metric") == metric)


def is_above(value: Column, threshold: float) -> Column:
    """Check ``value > threshold``, excluding NaN, which Spark orders above every number."""
    return (value > threshold) & ~F.isnan(value)


def is_proximity_hit(threshold: float = PROXIMITY_LIMIT) -> Column:
    """Check whether a reading from any sensor is a proximity count above the threshold."""
    return (F.col("metric") == PROXIMITY_METRIC) & is_above(F.col("value"), threshold)


def flag_of(value: Column, threshold: float = CO2_LIMIT_PPM) -> Column:
    """Return ``yes`` if the value is strictly above the threshold, otherwise ``no``."""
    return F.when(is_above(value, threshold), YES).otherwise(NO)


def warning_light_command(payload: Column) -> Column:
    """Return the command ``blink`` if the payload is exactly ``yes``, otherwise ``off``."""
    return F.when(payload.cast("binary") == F.lit(YES.encode()), BLINK).otherwise(OFF)
