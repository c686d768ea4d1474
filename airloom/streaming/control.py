"""Control loop jobs that turn light and CO2 readings into means, flags and warning light commands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions import registers
from airloom.functions.series import (
    CO2,
    CO2_CLEAR_PPM,
    CO2_LIMIT_PPM,
    LIGHT,
    warning_light_command,
    flag_of,
)
from airloom.functions.times import add_seconds
from airloom.functions.topics import (
    ACTUATORS,
    MQTT_SEPARATOR,
    PREFIX,
    exact_series_pattern,
    topic_family,
)
from airloom.operators import decoding, routing
from airloom.operators.lookups import (
    TRAILING_SPAN_S,
    get_latest_rows,
    with_trailing_mean,
)
from airloom.operators.messages import (
    build_flag_messages,
    build_light_mean_messages,
    snapshot_to_messages,
)
from airloom.operators.parsing import parse_payloads
from airloom.operators.sequences import (
    detect_hysteresis_changes,
    hysteresis_action,
    detect_state_changes,
    with_threshold_flag,
)
from airloom.operators.throttle import THROTTLE_GAP_S, find_timer_resets
from airloom.operators.timeline import ScanAggregate, Timeline, overall
from airloom.sources.broker import read_topic_pattern
from airloom.sources.folders import stage_as_parquet
from airloom.sources.tables import finite_readings
from airloom.streaming.job import REPLAY, StreamJob, StreamOptions
from airloom.streaming.landing import upsert_latest
from airloom.streaming.ordered import (
    EventTimeStep,
    add_ordered_query,
    with_event_time_ordering,
)
from airloom.streaming.records import (
    TOPIC_ORDER,
    add_readings_query,
    read_record_stream,
)
from airloom.streaming.steps import Rule, Step

BOARD_MESSAGES = "board_messages"
BOARD_MESSAGES_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, ts timestamp, mean_value double, "
    "flag string, payload string"
)

_DEVICE_KEY = ["device_id"]


def detect_flag_changes(
    step: Step, flags: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the step's flags that differ from the device's previous flag, regardless of its age."""
    ts_col, *tiebreakers = order_by
    new_flags = flags.withColumn("is_new", F.lit(1))
    combined = step.with_recalled("flags", new_flags)
    order_by = [ts_col, "is_new", *tiebreakers]
    step.remember(
        "flags",
        get_latest_rows(combined, _DEVICE_KEY, order_by).withColumn("is_new", F.lit(0)),
    )
    changes = detect_state_changes(Timeline.of(combined, _DEVICE_KEY, order_by))
    return changes.to_frame().where(F.col("is_new") == 1).select(*flags.columns)


def compute_throttled_means(
    step: Step,
    light: DataFrame,
    order_by: Sequence[str],
    watermark: Column,
    span_s: float,
    gap_s: float,
    later_ties: bool = True,
) -> DataFrame:
    """Return the step's light readings that pass the throttle, with their trailing means.

    Later steps must not contain readings earlier than ``watermark``.
    """
    tiebreakers = order_by[1:]
    recent = step.with_recalled("light", light)
    step.remember("light", recent.where(F.col("ts") >= add_seconds(watermark, -span_s)))
    # A reset restored from state sorts first for its device, so it sets the timer without emitting.
    candidates = step.with_recalled("clocks", light.select(*_DEVICE_KEY, *order_by))
    timer_resets = stage_as_parquet(
        find_timer_resets(candidates, _DEVICE_KEY, tiebreakers, gap_s)
    )
    step.remember("clocks", get_latest_rows(timer_resets, _DEVICE_KEY, ["ts"]))
    to_emit = timer_resets.where("emits").drop("emits")
    means = with_trailing_mean(
        to_emit,
        recent,
        _DEVICE_KEY,
        span_s,
        row_id=tiebreakers[0],
        later_ties=later_ties,
    )
    return means.drop("n")


def light_co2_consumer_rule(
    prefix: str = PREFIX,
    span_s: float = TRAILING_SPAN_S,
    gap_s: float = THROTTLE_GAP_S,
    limit_ppm: float = CO2_LIMIT_PPM,
    folder_per_topic: bool = False,
) -> Rule:
    """Build the rule that writes the ``board_messages`` table from light and CO2 readings."""
    family = None if folder_per_topic else topic_family(F.col("topic"))

    def send_messages(step: EventTimeStep) -> None:
        readings = read_topic_pattern(
            step.rows, exact_series_pattern(LIGHT, CO2, prefix=prefix)
        )
        light, co2 = (
            series.drop("topic", "sensor", "metric")
            for series in routing.split_by_topic(readings, LIGHT, CO2)
        )
        means = compute_throttled_means(
            step, light, TOPIC_ORDER, step.until, span_s, gap_s
        )
        changes = detect_flag_changes(
            step, with_threshold_flag(co2, limit_ppm).drop("value"), TOPIC_ORDER
        )
        messages = build_light_mean_messages(means, prefix).unionByName(
            build_flag_messages(changes, prefix), allowMissingColumns=True
        )
        step.job.send(BOARD_MESSAGES, messages, step.batch_id, family)

    return with_event_time_ordering(BOARD_MESSAGES, send_messages, prompt=True)


def light_co2_consumer_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    span_s: float = TRAILING_SPAN_S,
    gap_s: float = THROTTLE_GAP_S,
    limit_ppm: float = CO2_LIMIT_PPM,
    folder_per_topic: bool = False,
) -> DataFrame:
    """Publish each device's throttled five-minute light mean and every change to its CO2 flag.

    ``board_messages`` is partitioned by topic family, which replaces the device ID with ``all``.
    Use ``folder_per_topic`` only for small fleets, as it writes one file per device and batch.
    Non-numeric payloads go to ``quarantine``.
    """
    job = StreamJob(spark, "light_co2_consumer", options)
    records = read_record_stream(
        job, data_dir, exact_series_pattern(LIGHT, CO2, prefix=prefix)
    )
    rule = light_co2_consumer_rule(prefix, span_s, gap_s, limit_ppm, folder_per_topic)
    add_readings_query(job, records, {BOARD_MESSAGES: rule})
    job.run()
    return job.read(BOARD_MESSAGES, BOARD_MESSAGES_SCHEMA)


def stream_co2_hysteresis(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    limit_ppm: float = CO2_LIMIT_PPM,
    clear_ppm: float = CO2_CLEAR_PPM,
) -> DataFrame:
    """Publish CO2 flag changes with hysteresis to prevent the warning lights from flapping.

    A flag is raised above ``limit_ppm`` and cleared at the lower ``clear_ppm`` threshold.
    ``flag_messages`` has a partition for each of the two flag topic families. Non-numeric payloads
    go to ``quarantine``.
    """
    action = hysteresis_action(limit_ppm, clear_ppm)
    job = StreamJob(spark, "co2_hysteresis", options)

    def send_changes(step: EventTimeStep) -> None:
        # Replaying the reading that last changed a device's flag restores that flag.
        combined = step.with_recalled(
            "last_changes", step.rows.select(*_DEVICE_KEY, *TOPIC_ORDER, "value")
        )
        changes = detect_hysteresis_changes(
            Timeline.of(combined, _DEVICE_KEY, TOPIC_ORDER), action
        )
        step.remember(
            "last_changes", get_latest_rows(changes, _DEVICE_KEY, TOPIC_ORDER)
        )
        messages = build_flag_messages(changes.where(F.col("ts") >= step.since), prefix)
        job.send("flag_messages", messages, step.batch_id, topic_family(F.col("topic")))

    records = read_record_stream(
        job, data_dir, exact_series_pattern(CO2, prefix=prefix)
    )
    add_readings_query(
        job,
        records,
        {"flags": with_event_time_ordering("flag_messages", send_changes, prompt=True)},
    )
    job.run()
    return job.read(
        "flag_messages",
        "topic string, partition_no int, offset_no bigint, device_id string, ts timestamp, "
        "value double, flag string",
    )


def warm_start_co2_flags(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    limit_ppm: float = CO2_LIMIT_PPM,
) -> DataFrame:
    """Bootstrap CO2 flag state from historical readings and write live changes to ``changes``.

    Unchanged flags are not re-emitted, and live readings covered by the history are ignored.
    The history is read only on the initial run.
    """
    job = StreamJob(spark, "warm_start_flags", options)
    records = read_record_stream(
        job, data_dir, exact_series_pattern(CO2, prefix=prefix)
    )
    readings = parse_payloads(records).select(*_DEVICE_KEY, *TOPIC_ORDER, "value")
    is_new = F.col("is_new")

    def load_previous_flags(step: EventTimeStep) -> DataFrame:
        if not step.is_first:
            return step.recall("flags", step.rows)
        history = get_latest_rows(
            finite_readings(spark, data_dir, CO2), _DEVICE_KEY, ["ts", "seq"]
        )
        return stage_as_parquet(with_threshold_flag(history, limit_ppm).drop("seq"))

    def write_changes(step: EventTimeStep) -> None:
        combined = step.rows.withColumn("is_new", F.lit(True)).unionByName(
            load_previous_flags(step).withColumn("is_new", F.lit(False)),
            allowMissingColumns=True,
        )
        flags = (
            Timeline.of(combined, _DEVICE_KEY, TOPIC_ORDER)
            .scan(handover=overall(F.when(~is_new, F.col("ts")), ScanAggregate.MAX))
            .where(
                ~is_new | F.col("handover").isNull() | (F.col("ts") > F.col("handover"))
            )
        )
        latest_flags = get_latest_rows(
            flags.to_frame().select(*step.rows.columns), _DEVICE_KEY, TOPIC_ORDER
        )
        step.remember("flags", latest_flags)
        changes = (
            detect_state_changes(flags)
            .where(is_new)
            .to_frame()
            .drop("is_new", "handover")
        )
        step.write("changes", changes)

    flagged = with_threshold_flag(readings, limit_ppm)
    add_ordered_query(
        job, "changes", flagged, write_changes, drop_copies=True, prompt=True
    )
    job.run()
    return job.read(
        "changes",
        "device_id string, partition_no int, offset_no bigint, ts timestamp, value double, "
        "flag string, previous_flag string",
    )


def co2_control_loop_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    limit_ppm: float = CO2_LIMIT_PPM,
) -> DataFrame:
    """Run the full control loop from raw frames to CO2 readings, flag changes and light commands.

    Writes ``co2_messages``, ``flag_messages`` for both flag topics, and ``commands``.
    """
    job = StreamJob(spark, "co2_control_loop", options)
    readings = (
        job.source(data_dir, "sensor_frames")
        .where(registers.has_valid_register_lengths("scd") & decoding.is_ready())
        .select(
            "frame_id",
            "device_id",
            "ts",
            registers.scd41_co2(F.col("scd")).alias("scd_co2"),
        )
    )
    job.append("co2_messages", snapshot_to_messages(readings, prefix))
    actuator_topics = MQTT_SEPARATOR.join((prefix, ACTUATORS, "#"))

    def write_flags_and_commands(step: EventTimeStep) -> None:
        changes = detect_flag_changes(step, step.rows, ["ts", "frame_id"])
        messages = stage_as_parquet(
            build_flag_messages(changes, prefix, MQTT_SEPARATOR)
        )
        step.write("flag_messages", messages)
        commands = routing.filter_topics(messages, actuator_topics).withColumn(
            "command", warning_light_command(F.col("payload"))
        )
        step.write("commands", commands)

    co2 = F.col("scd_co2")
    flags = readings.withColumns({"co2": co2, "flag": flag_of(co2, limit_ppm)}).drop(
        "scd_co2"
    )
    add_ordered_query(job, "commands", flags, write_flags_and_commands, prompt=True)
    job.run()
    return job.read(
        "commands",
        "frame_id bigint, device_id string, ts timestamp, co2 int, flag string, topic string, "
        "command string",
    )


def actuator_command_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
) -> DataFrame:
    """Parse the actuator messages each device receives into warning light commands.

    Appends them to ``commands`` and upserts the latest command per device into ``light_modes``.
    """
    job = StreamJob(spark, "actuator_commands", options)
    messages = job.source(data_dir, "mqtt_messages").where(
        F.col("origin") == routing.LOCAL
    )
    commands = routing.parse_actuator_commands(messages, prefix).select(
        "seq", *_DEVICE_KEY, "ts", "command"
    )
    job.append("commands", commands)
    upsert_latest(job, "light_modes", commands, _DEVICE_KEY, ["ts", "seq"])
    job.run()
    return job.read("commands", commands.schema)
