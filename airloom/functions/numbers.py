"""Parsing, validation and formatting of numeric payloads."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent and surrounding spaces, tabs or line breaks. Spark's
# cast is more permissive: it accepts "NaN", "1.5d" and hexadecimal. Possessive quantifiers prevent
# backtracking, so matching stays linear on long malformed input.
NUMBER_PATTERN = r"\A[ \t\r\n]*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t\r\n]*+\z"

# At or above this magnitude, a double has no fraction and more digits than it needs to round-trip.
_LARGE_VALUE_THRESHOLD = 1e16


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def all_finite(*names: str) -> Column:
    """Check whether all the named columns are finite."""
    return reduce(
        operator.and_, [is_finite(F.col(name).cast("double")) for name in names]
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def in_range_or_null(name: str, bounds: tuple[float, float]) -> Column:
    """Return the named column with values outside the inclusive bounds set to null."""
    return F.when(F.col(name).between(*bounds), F.col(name))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def to_number(payload: Column) -> Column:
    """Cast a string or binary payload that passes ``is_number`` to double."""
    return payload.cast("string").try_cast("double")


def is_number(payload: Column) -> Column:
    """Check whether a string or binary payload is a single finite decimal number. Never null."""
    well_formed = payload.cast("string").rlike(NUMBER_PATTERN)
    return F.coalesce(well_formed & is_finite(to_number(payload)), F.lit(False))


def format_two_decimals(value: Column | str) -> Column:
    """Format with exactly two decimal places, as in ``21.50``, rounding ties away from zero.

    A mean's last digits depend on summation order. Rounding them off first keeps the output
    deterministic when the mean falls on a tie.
    """
    return F.format_string("%.2f", F.round(value, 9))


def format_short_decimal(value: Column) -> Column:
    """Format a finite double the way the boards do: ``21.5``, ``100.0``, ``2.68``.

    The shortest round-trip decimal is rounded half-even to two places and written in fixed-point
    notation with one or two decimals. Zero has no sign.
    """
    rounded = F.bround(value.try_cast("decimal(38, 21)"), 2).cast("string")
    trimmed = F.regexp_replace(rounded, r"0\z", "")
    return F.when(F.abs(value) < _LARGE_VALUE_THRESHOLD, trimmed).otherwise(
        _format_large_decimal(value)
    )


def _format_large_decimal(value: Column) -> Column:
    """Format ``value`` with the fewest digits that round-trip, zero-padded to the decimal point."""
    magnitude = F.abs(value)
    candidates = [
        F.format_string(f"%.{decimals}e", magnitude) for decimals in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[F.when(text.try_cast("double") == magnitude, text) for text in candidates]
    )
    digits = F.translate(F.substring_index(shortest, "e", 1), ".", "")
    width = F.substring_index(shortest, "e", -1).try_cast("int") + 1
    return F.concat(
        F.when(value < 0, "-").otherwise(""), F.rpad(digits, width, "0"), F.lit(".0")
    )
