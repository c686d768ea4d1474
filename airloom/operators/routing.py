"""Topic-based message routing. All operators except ``match_subscriptions`` support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.evaluation import prevent_inlining
from airloom.functions.series import warning_light_command, is_series
from airloom.functions.topics import (
    ACTUATORS,
    LOG_SEPARATOR,
    MQTT_SEPARATOR,
    PREFIX,
    SENSORS,
    is_device_topic,
    topic_device,
)

# The two message brokers: the local one that devices connect to, and the central one.
LOCAL, REMOTE = "local", "remote"

_MULTI_LEVEL_WILDCARD = "#"


def split_by_topic(readings: DataFrame, *series: tuple[str, str]) -> list[DataFrame]:
    """Return a separate DataFrame of readings for each given (sensor, metric) pair."""
    return [readings.where(is_series(pair)) for pair in series]


def filter_topics(
    messages: DataFrame, topic_filter: str, separator: str = MQTT_SEPARATOR
) -> DataFrame:
    """Return the messages matching a topic filter. ``a/b/#`` matches ``a/b`` and all subtopics."""
    base_topic = topic_filter.removesuffix(separator + _MULTI_LEVEL_WILDCARD)
    topic = F.col("topic")
    if base_topic == topic_filter:
        return messages.where(topic == base_topic)
    return messages.where(
        (topic == base_topic) | topic.startswith(base_topic + separator)
    )


def _with_matching_filters(topics: DataFrame) -> DataFrame:
    """Emit one row per matching ``topic_filter``: the topic itself and each prefix plus ``/#``."""
    topic = F.col("topic")
    depth = F.col("depth")
    suffix = MQTT_SEPARATOR + _MULTI_LEVEL_WILDCARD
    prefix = F.call_function("substring_index", topic, F.lit(MQTT_SEPARATOR), depth)
    topic_filter = F.when(depth > 0, F.concat(prefix, F.lit(suffix))).when(
        ~topic.endswith(suffix), topic
    )
    depths = F.sequence(F.lit(0), F.size(F.split(topic, MQTT_SEPARATOR)))
    return topics.withColumn("depth", F.explode(depths)).withColumn(
        "topic_filter", topic_filter
    )


def match_subscriptions(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per message and subscribed ``client_id``, with the count of matching filters.

    Enumerating the few filters that can match a topic makes this an equi-join. It runs on distinct
    topics, so a fleet-wide filter is matched once per topic rather than once per message.
    """
    distinct_topics = messages.select("origin", "topic").distinct()
    client_filters = subscriptions.select(
        "client_id", F.col("broker").alias("origin"), "topic_filter"
    )
    subscribers = (
        _with_matching_filters(distinct_topics)
        .join(client_filters.distinct(), ["origin", "topic_filter"])
        .groupBy("origin", "topic", "client_id")
        .agg(F.count("*").alias("n_filters"))
    )
    return messages.join(subscribers, ["origin", "topic"])


def route_messages(
    messages: DataFrame, prefix: str = PREFIX, separator: str = MQTT_SEPARATOR
) -> DataFrame:
    """Return the messages that the relay forwards, with their ``destination``.

    Sensor messages go from local to remote and actuator messages the other way, preventing loops.
    """

    def matches_route(origin: str, branch: str) -> Column:
        on_branch = is_device_topic(F.col("topic"), branch, prefix, separator)
        return (F.col("origin") == origin) & on_branch

    forwarded = messages.where(
        matches_route(LOCAL, SENSORS) | matches_route(REMOTE, ACTUATORS)
    )
    return forwarded.withColumn("destination", other_broker(F.col("origin")))


def other_broker(broker: Column) -> Column:
    """Return the broker at the other end of the relay, or null for an unknown broker."""
    return F.when(broker == LOCAL, REMOTE).when(broker == REMOTE, LOCAL)


def parse_actuator_commands(
    messages: DataFrame, prefix: str = PREFIX, separator: str = MQTT_SEPARATOR
) -> DataFrame:
    """Return the messages on actuator topics, with the parsed ``device_id`` and ``command``."""
    topic = F.col("topic")
    return messages.where(
        is_device_topic(topic, ACTUATORS, prefix, separator)
    ).withColumns(
        {
            "device_id": topic_device(topic, prefix, separator),
            "command": warning_light_command(F.col("payload")),
        }
    )


def bridge_topics(messages: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Return sensor messages with their ``kafka_topic``, or an ``error`` if the topic is invalid.

    ``levels``: not exactly five non-empty levels. ``characters``: a level contains a character that
    Kafka does not allow, or ``LOG_SEPARATOR``, which would shift the fields.
    """
    topic = F.col("topic")
    error = F.when(~topic.rlike(r"\A[^/]++(?:/[^/]++){4}\z"), "levels").when(
        topic.rlike(r"[^A-Za-z0-9._/]"), "characters"
    )
    sensor_messages = messages.where(is_device_topic(topic, SENSORS, prefix))
    validated = sensor_messages.withColumn("error", prevent_inlining(error))
    kafka_topic = F.replace(topic, F.lit(MQTT_SEPARATOR), F.lit(LOG_SEPARATOR))
    return validated.withColumn(
        "kafka_topic", F.when(F.col("error").isNull(), kafka_topic)
    )
