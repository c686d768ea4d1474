"""Helpers for building, matching and parsing topic names.

A reading is identified by its topic: ``<prefix>/sensors/<device>/<sensor>/<metric>`` on MQTT, and
the same fields joined by ``-`` on Kafka (the log broker). Commands are published under
``<prefix>/actuators/<device>``. Fields are positional, so a ``-`` inside a name shifts them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX = "iot"
PUBLISHER_ID = "d1"
MQTT_SEPARATOR = "/"
LOG_SEPARATOR = "-"

SENSORS = "sensors"
ACTUATORS = "actuators"

# Values of the sensor field in the jobs' output topics.
STATISTICS_FIELD = "analytics"
LIGHT_MEAN_FIELD = "BH1750_avg"
CO2_FLAG_FIELD = "co2_threshold"
OUTPUT_FIELDS = (STATISTICS_FIELD, LIGHT_MEAN_FIELD, CO2_FLAG_FIELD)

_MAX_FOLDER_NAME_LENGTH = 160


def topic_name(*fields: Column | str, separator: str = LOG_SEPARATOR) -> Column:
    """Join fields into a topic. Strings are treated as literals, not column names."""
    return F.concat_ws(separator, *[F.lit(field) for field in fields])


def analytics_topic(
    suffix: str, prefix: str = PREFIX, publisher_id: str = PUBLISHER_ID
) -> str:
    """Build the Kafka topic for a fleet-wide result, using the publisher id as the device id."""
    return LOG_SEPARATOR.join((prefix, SENSORS, publisher_id, STATISTICS_FIELD, suffix))


def series_pattern(prefix: str = PREFIX) -> str:
    """Build a regex for Kafka sensor topics, excluding output topics to prevent feedback loops."""
    outputs = "|".join(OUTPUT_FIELDS)
    return rf"{_log_prefix(prefix)}-{SENSORS}-[^-]+-(?!(?:{outputs})-)[^-]+-[^-](?s:.*)"


def output_pattern(prefix: str = PREFIX) -> str:
    """Build a regex for the jobs' Kafka output topics, which share the sensor topic format."""
    return rf"{_log_prefix(prefix)}-{SENSORS}-[^-]+-(?:{'|'.join(OUTPUT_FIELDS)})-[^-](?s:.*)"


def exact_series_pattern(*series: tuple[str, str], prefix: str = PREFIX) -> str:
    """Build a Kafka topic regex for these (sensor, metric) pairs: any device, no extra fields."""
    suffixes = "|".join(
        f"{re.escape(sensor)}-{re.escape(metric)}" for sensor, metric in series
    )
    return rf"{_log_prefix(prefix)}-{SENSORS}-[^-]+-(?:{suffixes})"


def _log_prefix(prefix: str) -> str:
    if LOG_SEPARATOR in prefix:
        raise ValueError(
            f"a '{LOG_SEPARATOR}' in the prefix {prefix!r} would shift topic fields"
        )
    return re.escape(prefix)


def matches_pattern(topic: Column, pattern: str) -> Column:
    """Check whether the full topic name matches, as in a Kafka pattern subscription."""
    return topic.rlike(rf"\A(?:{pattern})\z")


def series_fields(topic: Column) -> dict[str, Column]:
    """Extract ``device_id``, ``sensor`` and ``metric`` from a Kafka topic; null where missing."""
    fields = F.split(topic, LOG_SEPARATOR, 6)
    return {
        "device_id": F.get(fields, 2),
        "sensor": F.get(fields, 3),
        "metric": F.get(fields, 4),
    }


def has_series_fields(topic: Column) -> Column:
    """Check whether the device, sensor and metric fields are present and non-empty."""
    return topic.rlike(r"\A[^-]*+-[^-]*+-[^-]++-[^-]++-[^-]")


def topic_kind(topic: Column, prefix: str = PREFIX) -> Column:
    """Classify a Kafka topic as ``series``, ``output``, ``actuator`` or ``other``."""
    return (
        F.when(matches_pattern(topic, series_pattern(prefix)), "series")
        .when(matches_pattern(topic, output_pattern(prefix)), "output")
        .when(topic.startswith(f"{prefix}-{ACTUATORS}-"), "actuator")
        .otherwise("other")
    )


def is_device_topic(
    topic: Column, category: str, prefix: str = PREFIX, separator: str = MQTT_SEPARATOR
) -> Column:
    """Check whether a topic starts with ``prefix``, ``category`` and a non-empty device id."""
    base = separator.join((prefix, category, ""))
    return (
        topic.startswith(base) & (topic != base) & ~topic.startswith(base + separator)
    )


def topic_device(
    topic: Column, prefix: str = PREFIX, separator: str = MQTT_SEPARATOR
) -> Column:
    """Extract the device id from a topic that passes ``is_device_topic``."""
    device_prefix = F.substring_index(topic, separator, prefix.count(separator) + 3)
    return F.substring_index(device_prefix, separator, -1)


def topic_family(topic: Column) -> Column:
    """Replace the device id in a Kafka topic with ``all``."""
    return F.regexp_replace(topic, r"\A([^-]*-[^-]*-)[^-]*", "$1all")


def folder_name(topic: Column) -> Column:
    """Return the topic if it is a filesystem-safe name, otherwise ``~`` plus its SHA-256 digest."""
    is_safe = topic.rlike(rf"\A[A-Za-z0-9._-]{{1,{_MAX_FOLDER_NAME_LENGTH}}}\z")
    return F.when(is_safe, topic).otherwise(F.concat(F.lit("~"), F.sha2(topic, 256)))
