"""Time arithmetic in integer microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400


def to_micros(seconds: float) -> int:
    """Convert seconds to integer microseconds."""
    return round(seconds * 1_000_000)


def interval(seconds: float) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(seconds)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def slot_number(ts: Column | str, width_s: float) -> Column:
    """Return the index of the epoch-aligned time slot containing ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(width_s))


def slot_start(ts: Column | str, width_s: float) -> Column:
    """Return the start of the epoch-aligned time slot containing ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(width_s))))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return F.date_from_unix_date(slot_number(ts, DAY_S).cast("int"))


def add_seconds(ts: Column | str, seconds: float) -> Column:
    """Add a fixed number of seconds to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
