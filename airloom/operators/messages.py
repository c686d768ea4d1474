"""Format results as messages: rows with a ``topic`` and a ``payload``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions import topics
from airloom.functions.numbers import (
    is_finite,
    format_short_decimal,
    format_two_decimals,
)
from airloom.functions.series import CYCLE_SERIES, WHOLE_NUMBER_COLUMNS
from airloom.functions.topics import LOG_SEPARATOR, PREFIX, PUBLISHER_ID, topic_name

STATS = ("avg", "min", "max")
CSV_TOPIC = topics.analytics_topic("output")

# Format strings for published topics and payloads.
STAT_TOPIC_FORMAT = "%s_%s_%s-%s_new"
STATS_CSV_FORMAT = "%s-%s,%d,%s,%s,%s"
ALERT_FORMAT = "ALERT: student %s detected occupancy at %d"


def with_topic(df: DataFrame, topic: Column | str) -> DataFrame:
    """Add a ``topic`` column from a string literal or a column expression."""
    return df.withColumn("topic", F.lit(topic))


def fan_out(df: DataFrame, target_topics: Sequence[Column | str]) -> DataFrame:
    """Emit one copy of each row per target topic."""
    return df.withColumn("topic", F.explode(F.array(*map(F.lit, target_topics))))


def stats_to_rows(
    stats: DataFrame,
    prefix: str = PREFIX,
    publisher_id: str = PUBLISHER_ID,
    also: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each window's average, minimum and maximum into three messages on separate topics.

    ``also`` lists additional columns to pass through.
    """
    stat_cols = [F.col(f"{stat}_value").alias(stat) for stat in STATS]
    unpivoted = stats.unpivot(
        ["window_end", "sensor", "metric", *also], stat_cols, "stat", "value"
    )
    suffix = F.format_string(
        STAT_TOPIC_FORMAT, F.lit(publisher_id), "sensor", "stat", "metric"
    )
    topic = F.concat(F.lit(topics.analytics_topic("", prefix, publisher_id)), suffix)
    return unpivoted.select(
        topic.alias("topic"), "*", format_two_decimals("value").alias("payload")
    )


def split_by_stat(stat_rows: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``stats_to_rows`` by statistic so each can be routed separately."""
    return {stat: stat_rows.where(F.col("stat") == stat) for stat in STATS}


def format_stats_csv() -> Column:
    """Format window statistics as ``<sensor>-<metric>,<end in epoch ms>,<avg>,<min>,<max>``."""
    values = [format_two_decimals(f"{stat}_value") for stat in STATS]
    return F.format_string(
        STATS_CSV_FORMAT, "sensor", "metric", F.unix_millis("window_end"), *values
    )


def build_csv_messages(stats: DataFrame, topic: str = CSV_TOPIC) -> DataFrame:
    """Build one message per window on a fixed topic, with a ``format_stats_csv`` payload."""
    return with_topic(stats.drop("n", "sum_value"), topic).withColumn(
        "payload", format_stats_csv()
    )


def format_alert(template: str = ALERT_FORMAT) -> Column:
    """Format the alert for a pair of hits from its device id and first hit's timestamp."""
    return F.format_string(template, "device_id", F.unix_millis("first_ts"))


def build_light_mean_messages(means: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Build a message for each ``mean_value`` on its device's mean illumination topic."""
    device = F.col("device_id")
    topic = topic_name(
        prefix, topics.SENSORS, device, topics.LIGHT_MEAN_FIELD, "illumination"
    )
    return with_topic(means, topic).withColumn(
        "payload", format_two_decimals("mean_value")
    )


def build_flag_messages(
    changes: DataFrame, prefix: str = PREFIX, separator: str = LOG_SEPARATOR
) -> DataFrame:
    """Fan out each ``flag`` to the device's sensor topic (for reporting) and actuator topic."""
    suffix = (F.col("device_id"), topics.CO2_FLAG_FIELD, "crossed")
    target_topics = [
        topic_name(prefix, branch, *suffix, separator=separator)
        for branch in (topics.SENSORS, topics.ACTUATORS)
    ]
    return fan_out(changes, target_topics).withColumn("payload", F.col("flag"))


def snapshot_to_messages(
    cycles: DataFrame, prefix: str = PREFIX, separator: str = topics.MQTT_SEPARATOR
) -> DataFrame:
    """Unpivot wide polling cycles into one message per finite value, with ``value`` unrounded."""
    series_cols = [name for name in CYCLE_SERIES if name in cycles.columns]

    def build_message(name: str) -> Column:
        value = F.col(name)
        int_text = (
            value.cast("string")
            if name in WHOLE_NUMBER_COLUMNS
            else F.lit(None).cast("string")
        )
        series = F.lit(separator.join(CYCLE_SERIES[name]))
        return F.struct(
            series.alias("_series"),
            value.cast("double").alias("value"),
            int_text.alias("_whole"),
        )

    passthrough_cols = [name for name in cycles.columns if name not in series_cols]
    unpivoted = cycles.select(
        *passthrough_cols, F.inline(F.array(*map(build_message, series_cols)))
    )
    fields = (prefix, topics.SENSORS, F.col("device_id"), F.col("_series"))
    return unpivoted.where(is_finite("value")).select(
        *passthrough_cols,
        topic_name(*fields, separator=separator).alias("topic"),
        "value",
        F.coalesce("_whole", format_short_decimal(F.col("value"))).alias("payload"),
    )
