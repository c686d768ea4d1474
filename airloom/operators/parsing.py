"""Parse broker records and text lines into typed readings. All operators support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.evaluation import prevent_inlining
from airloom.functions.numbers import is_number, to_number
from airloom.functions.topics import has_series_fields, series_fields

READING_COLUMNS = ("device_id", "sensor", "metric", "ts", "value")

_PARTS = "_parts"


def parse_payloads(records: DataFrame) -> DataFrame:
    """Parse series records with numeric payloads into readings, uppercasing the sensor name."""
    fields = series_fields(F.col("topic"))
    reading_cols = {
        **fields,
        "sensor": F.upper(fields["sensor"]),
        "value": to_number(F.col("payload")),
    }
    return (
        records.where(is_number(F.col("payload")))
        .withColumns(reading_cols)
        .drop("payload")
    )


def get_unparseable_records(records: DataFrame) -> DataFrame:
    """Return the records that ``parse_payloads`` drops, with their raw payloads unchanged."""
    return records.where(~is_number(F.col("payload")))


def format_envelope_line() -> Column:
    """Format a record as unquoted ``topic,epoch_ms,payload``; null if the payload is not UTF-8."""
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    return F.concat(
        "topic", F.lit(","), F.unix_millis("ts").cast("string"), F.lit(","), text
    )


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn(_PARTS, prevent_inlining(F.split("line", ",", 3)))


def _parts() -> list[Column]:
    return [F.get(_PARTS, index) for index in range(3)]


def _validation_error() -> Column:
    """Return the name of the first check that a split line fails, or null if it is valid."""
    topic, epoch_ms, payload = _parts()
    return (
        F.when(payload.isNull(), "fields")
        .when(~epoch_ms.rlike(r"\A[0-9]{1,13}\z"), "timestamp")
        .when(~is_number(payload), "value")
        .when(~has_series_fields(topic), "topic")
    )


def _reading_fields() -> dict[str, Column]:
    topic, epoch_ms, payload = _parts()
    ts = F.timestamp_millis(F.when(F.length(epoch_ms) <= 13, epoch_ms.try_cast("long")))
    return {**series_fields(topic), "ts": ts, "value": to_number(payload)}


def _with_upper_case_reading(split_lines: DataFrame) -> DataFrame:
    fields = _reading_fields()
    parsed = split_lines.withColumns({**fields, "sensor": F.upper(fields["sensor"])})
    return parsed.drop("line", _PARTS)


def parse_readings_lenient(lines: DataFrame) -> DataFrame:
    """Add the parsed reading columns, preserving case, or a validation ``error`` to each line.

    The error names the first failed check: ``fields``, ``timestamp``, ``value`` or ``topic``.
    """
    is_valid = F.col("error").isNull()
    fields = {
        name: F.when(is_valid, column) for name, column in _reading_fields().items()
    }
    validated = _split(lines).withColumn("error", prevent_inlining(_validation_error()))
    return validated.withColumns(fields).drop(_PARTS)


def get_valid_readings(lines: DataFrame) -> DataFrame:
    """Return the readings from lines that pass validation, preserving case."""
    return (
        parse_readings_lenient(lines)
        .where(F.col("error").isNull())
        .drop("line", "error")
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, each with its ``error``."""
    return (
        parse_readings_lenient(lines)
        .where(F.col("error").isNotNull())
        .drop(*READING_COLUMNS)
    )


def parse_readings_unchecked(lines: DataFrame) -> DataFrame:
    """Parse lines already known to be valid into readings, uppercasing the sensor name."""
    return _with_upper_case_reading(_split(lines))


def parse_readings_strict(lines: DataFrame) -> DataFrame:
    """Parse like ``parse_readings_unchecked``, but fail the query on the first invalid line."""
    error_message = F.format_string(
        "line fails the %s check: %s", _validation_error(), "line"
    )
    assert_valid = F.assert_true(_validation_error().isNull(), error_message).isNull()
    return _with_upper_case_reading(_split(lines).where(assert_valid))
