"""Audits of archived broker traffic: message delivery, loss and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.numbers import is_number, to_number
from airloom.functions.series import BLINK, CO2, CO2_LIMIT_PPM, NO, YES, flag_of
from airloom.functions.times import seconds_between, add_seconds
from airloom.functions.topics import (
    MQTT_SEPARATOR,
    PREFIX,
    SENSORS,
    is_device_topic,
    topic_device,
    topic_kind,
    topic_name,
)
from airloom.operators import routing
from airloom.operators.lookups import as_of_join
from airloom.operators.sequences import aggregate_active_runs, detect_state_changes
from airloom.operators.timeline import Timeline, previous
from airloom.sources.broker import RECORD_ID
from airloom.sources.folders import checkpoint
from airloom.sources.tables import read_table


def subscriber_log(
    spark: SparkSession,
    data_dir: str,
    *,
    broker: str = routing.REMOTE,
    topic_filter: str = f"{PREFIX}/{SENSORS}/#",
) -> DataFrame:
    """Return a broker's messages that match a topic filter, for debugging a device or relay.

    ``text`` is null if the payload is null or not valid UTF-8.
    """
    messages = read_table(spark, data_dir, "mqtt_messages").where(
        F.col("origin") == broker
    )
    text = F.try_validate_utf8(F.col("payload").cast("string")).alias("text")
    return routing.filter_topics(messages, topic_filter).select(
        "seq", "ts", "topic", text
    )


def subscription_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match archived messages against each client's topic filters to find their recipients."""
    messages = read_table(spark, data_dir, "mqtt_messages")
    subscriptions = read_table(spark, data_dir, "mqtt_subscriptions")
    deliveries = routing.match_subscriptions(messages, subscriptions)
    return deliveries.select("client_id", "seq", "topic", "n_filters")


def topic_inventory(
    spark: SparkSession, data_dir: str, *, prefix: str = PREFIX
) -> DataFrame:
    """Profile each Kafka topic: its kind, traffic volume, duplicates and numeric payloads."""
    grouped_records = read_table(spark, data_dir, "kafka_records").groupBy(
        *RECORD_ID,
        "ts",
        is_number(F.col("payload")).alias("is_number"),
        F.zeroifnull(F.octet_length("payload")).alias("bytes"),
    )
    kind = topic_kind(F.col("topic"), prefix).alias("kind")
    return (
        grouped_records.count()
        .groupBy("topic")
        .agg(
            kind,
            F.count("*").alias("n_records"),
            F.sum(F.col("count") - 1).alias("n_copies"),
            F.count_distinct("partition_no").alias("n_partitions"),
            F.count_if("is_number").alias("n_numbers"),
            F.sum("bytes").alias("payload_bytes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the archive, with the timestamps of the adjacent records."""
    records = read_table(spark, data_dir, "kafka_records").select(*RECORD_ID, "ts")
    lagged_records = (
        Timeline.of(records, ["topic", "partition_no"], ["offset_no"])
        .transform(lambda df: df.distinct())
        .scan(before=previous(F.struct("offset_no", "ts")))
    )
    prev_offset = F.col("before.offset_no")
    offset = F.col("offset_no")
    return (
        lagged_records.to_frame()
        .where(offset - prev_offset > 1)
        .select(
            "topic",
            "partition_no",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("n_missing"),
            F.col("before.ts").alias("before_ts"),
            F.col("ts").alias("after_ts"),
        )
    )


def _reply_ts_within(within_s: float) -> Column:
    """Return ``reply_ts`` if it is at most ``within_s`` seconds after ``ts``, otherwise null."""
    return F.when(F.col("reply_ts") <= add_seconds("ts", within_s), F.col("reply_ts"))


def _with_next_reply(
    requests: DataFrame, replies: DataFrame, by: list[str]
) -> DataFrame:
    reply_columns = {"reply_ts": F.col("ts")}
    return as_of_join(
        requests,
        replies,
        by,
        reply_columns,
        probe_id="seq",
        mark_id="seq",
        forward=True,
    )


def relay_delivery_audit(
    spark: SparkSession, data_dir: str, *, prefix: str = PREFIX, within_s: float = 5.0
) -> DataFrame:
    """Measure relay message loss and latency per device and direction from both brokers' traffic.

    A message counts as delivered if the other broker received the same topic and payload within
    ``within_s`` seconds.
    """
    messages = read_table(spark, data_dir, "mqtt_messages")
    expected = routing.route_messages(messages, prefix).drop("origin")
    # Swap origins to find arrivals: messages that the relay would have routed to this broker had
    # they originated on the other one.
    origin_swapped = messages.withColumn(
        "origin", routing.other_broker(F.col("origin"))
    )
    arrivals = routing.route_messages(origin_swapped, prefix)
    matched = _with_next_reply(expected, arrivals, ["destination", "topic", "payload"])
    delay_s = seconds_between("ts", _reply_ts_within(within_s))
    return matched.groupBy(
        topic_device(F.col("topic"), prefix).alias("device_id"),
        F.when(F.col("destination") == routing.REMOTE, "up")
        .otherwise("down")
        .alias("direction"),
    ).agg(
        F.count("*").alias("n_due"),
        F.count_if(delay_s.isNull()).alias("n_lost"),
        F.avg(delay_s).alias("mean_delay_s"),
        F.max(delay_s).alias("max_delay_s"),
    )


def _read_local_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mqtt_messages").where(
        F.col("origin") == routing.LOCAL
    )


def led_blink_intervals(
    spark: SparkSession, data_dir: str, *, prefix: str = PREFIX
) -> DataFrame:
    """Derive each device's warning LED blink intervals from the commands it received."""
    commands = routing.parse_actuator_commands(
        _read_local_messages(spark, data_dir), prefix
    )
    commands = commands.select("device_id", "ts", "seq", "command")
    timeline = Timeline.of(commands, ["device_id"], ["ts", "seq"])
    n_commands = F.col("n").alias("n_commands")
    return aggregate_active_runs(timeline, F.col("command") == BLINK).select(
        "first_seq", "device_id", "start_ts", "end_ts", "duration_s", n_commands
    )


def actuation_latency(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = PREFIX,
    limit_ppm: float = CO2_LIMIT_PPM,
    within_s: float = 60.0,
) -> DataFrame:
    """Measure control loop latency from a device's CO2 flag change to the matching command.

    The command timestamp and latency are null if no command arrives within ``within_s`` seconds.
    """
    messages = _read_local_messages(spark, data_dir)
    topic, payload = F.col("topic"), F.col("payload")
    device = topic_device(topic, prefix)
    co2_topic = topic_name(prefix, SENSORS, device, *CO2, separator=MQTT_SEPARATOR)
    flags = messages.where(
        is_device_topic(topic, SENSORS, prefix)
        & (topic == co2_topic)
        & is_number(payload)
    ).select(
        "seq",
        device.alias("device_id"),
        "ts",
        flag_of(to_number(payload), limit_ppm).alias("flag"),
    )
    flag_changes = detect_state_changes(
        Timeline.of(flags, ["device_id"], ["ts", "seq"])
    )
    commands = (
        routing.parse_actuator_commands(messages, prefix)
        .withColumn("flag", payload.cast("string"))
        .where(F.col("flag").isin(YES, NO))
    )
    change_events = checkpoint(flag_changes.to_frame().select(*flags.columns))
    command_ts = _reply_ts_within(within_s)
    return _with_next_reply(change_events, commands, ["device_id", "flag"]).select(
        *flags.columns,
        command_ts.alias("command_ts"),
        seconds_between("ts", command_ts).alias("latency_s"),
    )
