"""Tests for streaming jobs, covering restarts, crash recovery and late data."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airloom.catalog import JOBS
from airloom.definitions import has_definition
from airloom.functions.series import CO2, LIGHT
from airloom.sources.upserts import UpsertTable
from airloom.streaming import alerts, arrivals, control, landing, relay, stuck, windowed
from airloom.streaming.job import StreamJob, StreamOptions
from airloom.streaming.live import live_broker_job
from tests.odd_fleet import MAX_DELAY_S, odd_tables
from tests.support import (
    DataFolder,
    assert_matches_definition,
    assert_same_rows,
    naive_timestamp,
    utc_timestamp,
    collect_sorted_rows,
    count_rows_read,
    make_series_rows,
    make_topic_records,
)

PROXIMITY_TOPIC = "iot-sensors-d1-RPR0521RS-proximity"
CO2_TOPIC = "iot-sensors-d1-SCD41-co2"
LIGHT_TOPIC = "iot-sensors-d1-BH1750-illumination"

SOURCE_TABLE_BY_JOB = {
    "window_stats_job": "kafka_records",
    "short_window_csv_job": "envelope_lines",
    "stream_approx_co2_spread": "kafka_records",
    "stream_trailing_mean": "sensor_readings",
    "stream_frame_window_stats": "sensor_frames",
    "occupancy_alert_job": "kafka_records",
    "stream_occupancy_sessions": "kafka_records",
    "stream_occupied_high_co2": "kafka_records",
    "stream_silence_alerts": "kafka_records",
    "light_co2_consumer_job": "kafka_records",
    "warm_start_co2_flags": "kafka_records",
    "co2_control_loop_job": "sensor_frames",
    "stream_co2_hysteresis": "kafka_records",
    "stream_stuck_sensor_alerts": "sensor_readings",
    "late_window_stats_job": "kafka_deliveries",
    "arrival_consumer_job": "kafka_deliveries",
    "live_broker_job": "kafka_records",
    "actuator_command_job": "mqtt_messages",
    "ingest_readings_job": "kafka_records",
    "latest_value_upsert": "kafka_records",
    "broker_relay_job": "mqtt_messages",
    "mqtt_kafka_bridge": "mqtt_messages",
}


def assert_matches_batch_result(result, job_name, data_dir):
    if has_definition(job_name):
        assert assert_matches_definition(result, job_name, data_dir) > 0
    else:
        assert_same_rows(result, JOBS[job_name](result.sparkSession, data_dir))


@contextmanager
def running_live(spark, job, *arguments):
    """Run a job in a background thread and yield a function that polls until a path exists."""
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, *arguments)

        def wait_for(directory, pattern):
            deadline = time.monotonic() + 120
            while not any(Path(directory).glob(pattern)):
                assert not future.done(), future.exception()
                assert time.monotonic() < deadline
                time.sleep(0.1)
            return future

        try:
            yield wait_for
        finally:
            for query in spark.streams.active:
                query.stop()


@pytest.fixture
def catch_up(out):
    return StreamOptions(out_dir=out, lateness_s=0)


@pytest.fixture
def drain(catch_up):
    return replace(catch_up, mode="drain")


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_resuming_from_checkpoint_matches_batch_result(side_by_side, tmp_path):
    @side_by_side
    def check(spark, name):
        table = SOURCE_TABLE_BY_JOB[name]
        data = DataFolder(tmp_path / name)
        for static_table in {"calibration_blocks", "sensor_readings"} - {table}:
            data.add(static_table, odd_tables()[static_table][:1_200])
        rows = odd_tables()[table]
        bounds = [0, len(rows) * 3 // 10, len(rows) * 6 // 10, len(rows)]
        # Arrival-order jobs never wait for late rows. Keep their default lateness, since it
        # determines the result of those that use it.
        lateness_kwargs = (
            {} if table == "kafka_deliveries" else {"lateness_s": MAX_DELAY_S}
        )
        for start, end, mode in zip(
            bounds, bounds[1:], ["catch_up"] * 2 + ["drain"], strict=False
        ):
            data.add(table, rows[start:end])
            options = StreamOptions(f"{data.path}/out", mode=mode, **lateness_kwargs)
            result = JOBS[name](spark, data.path, options)
        assert_matches_batch_result(result, name, data.path)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_replay_with_one_file_per_batch_matches_batch_result(side_by_side, tmp_path):
    @side_by_side
    def check(spark, name):
        table = SOURCE_TABLE_BY_JOB[name]
        data = DataFolder(tmp_path / name)
        for static_table in {"calibration_blocks", "sensor_readings"} - {table}:
            data.add(static_table, odd_tables()[static_table][:1_200])
        for part in range(2):
            data.add(table, odd_tables()[table][part::2])
        result = JOBS[name](
            spark, data.path, StreamOptions(mode="drain", files_per_batch=1)
        )
        assert_matches_batch_result(result, name, data.path)


@pytest.mark.parametrize(
    "name", ["window_stats_job", "light_co2_consumer_job", "ingest_readings_job"]
)
def test_crash_before_commit_does_not_duplicate_output(
    spark, data, out, monkeypatch, name
):
    rows = odd_tables()["kafka_records"]
    options = StreamOptions(out, lateness_s=MAX_DELAY_S)
    data.add("kafka_records", rows[:600])
    JOBS[name](spark, data.path, options)
    data.add("kafka_records", rows[600:1_200])
    original_each_batch = StreamJob.each_batch

    def each_batch_until_crash(job, query, stream, handle):
        def handle_then_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("power cut")

        original_each_batch(job, query, stream, handle_then_crash)

    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "each_batch", each_batch_until_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            JOBS[name](spark, data.path, options)
    assert not spark.streams.active
    data.add("kafka_records", rows[1_200:])
    result = JOBS[name](spark, data.path, replace(options, mode="drain"))
    assert_matches_definition(result, name, data.path)


def test_late_line_updates_only_open_windows(spark, data, catch_up, caplog):
    def make_line(seconds, value):
        return (
            0,
            0,
            f"{CO2_TOPIC},{utc_timestamp(seconds).timestamp() * 1000:.0f},{value}",
        )

    for points in ([(1, 1), (11, 2), (35, 4)], [(12, 16), (-40, 32), (200, 64)]):
        data.add("envelope_lines", [make_line(*point) for point in points])
        result = windowed.short_window_csv_job(spark, data.path, catch_up)
    max_by_window = dict(collect_sorted_rows(result, "window_end", "max_value"))
    assert max_by_window == {10: 1, 20: 2, 30: 2, 40: 16, 50: 4, 60: 4}
    assert ("SCD41-co2,1704067220000,1.50,1.00,2.00",) in collect_sorted_rows(
        result, "payload"
    )
    assert caplog.text.count("messages got late rows") == 1


def test_each_statistic_has_its_own_topic_and_partition(spark, data, out, drain):
    records = make_topic_records(
        [(0, -5), (1, -2), (2, "warm")], "lab-sensors-d7-dpß-temperature"
    )
    data.add("kafka_records", [*records, *records])
    result = windowed.window_stats_job(
        spark, data.path, drain, prefix="lab", publisher_id="hub"
    )
    expected = {
        f"lab-sensors-hub-analytics-hub_DPSS_{stat}-temperature_new": payload
        for stat, payload in {"avg": "-3.50", "max": "-2.00", "min": "-5.00"}.items()
    }
    assert collect_sorted_rows(result, "topic", "payload") == sorted(
        10 * list(expected.items())
    )
    partition_dirs = {path.name for path in Path(out, "stat_messages").glob("route=*")}
    assert partition_dirs == {f"route={topic}" for topic in expected}
    assert collect_sorted_rows(spark.read.parquet(f"{out}/quarantine"), "payload") == [
        (b"warm",)
    ]


def test_strict_window_stats_fail_on_first_invalid_payload(spark, data):
    data.add("kafka_records", make_topic_records([(0, 400), (40, " 5e2\n")], CO2_TOPIC))
    result = windowed.window_stats_job(spark, data.path, strict=True)
    assert assert_matches_definition(result, "window_stats_job", data.path) > 0
    data.add("kafka_records", make_topic_records([(50, "high")], CO2_TOPIC, offset=2))
    with pytest.raises(StreamingQueryException, match="fails the value check"):
        windowed.window_stats_job(spark, data.path, strict=True)


def test_occupancy_alert_requires_two_consecutive_hits_in_under_ten_seconds(
    spark, data, capsys
):
    cases = {
        "just_in": [(0, 6), (9.999, 6)],
        "too_slow": [(0, 6), (10, 6)],
        "too_far": [(0, 5), (1, 6)],
        "three": [(0, 6), (1, 7), (2, 8)],
        "interrupted": [(0, 6), (2, 6)],
        "garbled": [(0, 6), (1, "?"), (2, 6)],
    }
    for device, points in cases.items():
        data.add(
            "kafka_records",
            make_topic_records(points, PROXIMITY_TOPIC.replace("d1", device)),
        )
    data.add(
        "kafka_records",
        make_topic_records([(1, 500)], CO2_TOPIC.replace("d1", "interrupted")),
    )
    result = alerts.occupancy_alert_job(spark, data.path, console=True)
    expected = [("garbled", 0), ("just_in", 0), ("three", 0), ("three", 1)]
    assert collect_sorted_rows(result, "device_id", "first_ts") == expected
    stdout_lines = capsys.readouterr().out.splitlines()
    assert len(stdout_lines) == 4
    assert "ALERT: student three detected occupancy at 1704067201000" in stdout_lines


def test_hit_pair_spans_restart_and_late_rows_go_to_side_output(
    spark, data, out, catch_up, drain
):
    other_device_records = make_topic_records([(5, 400)], CO2_TOPIC.replace("d1", "d2"))
    data.add(
        "kafka_records",
        [*make_topic_records([(1, 6)], PROXIMITY_TOPIC), *other_device_records],
    )
    assert alerts.occupancy_alert_job(spark, data.path, catch_up).isEmpty()
    data.add(
        "kafka_records", make_topic_records([(3, 0), (6, 9)], PROXIMITY_TOPIC, offset=1)
    )
    result = alerts.occupancy_alert_job(spark, data.path, drain)
    assert collect_sorted_rows(result, "first_ts", "second_ts") == [(1, 6)]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/alerts_late"), "ts") == [(3,)]


def test_silence_alert_is_emitted_immediately_and_updated_on_recovery(
    spark, data, out, catch_up
):
    def process_records(device, *seconds):
        points = [(second, "?") for second in seconds]
        topic = CO2_TOPIC.replace("d1", device)
        data.add("kafka_records", make_topic_records(points, topic, offset=seconds[0]))
        result = alerts.stream_silence_alerts(spark, data.path, catch_up)
        return collect_sorted_rows(
            result.where("device_id = 'quiet'"), "last_seen", "back_at"
        )

    process_records("quiet", 0)
    assert process_records("busy", 30, 60) == []
    assert process_records("busy", 61) == [(0, None)]
    assert process_records("busy", 90) == [(0, None)]
    assert process_records("quiet", 100, 110) == [(0, 100)]
    assert spark.read.parquet(f"{out}/silences").count() == 2


def test_session_spans_restart_and_gap_of_exactly_two_minutes(
    spark, data, catch_up, drain
):
    data.add("kafka_records", make_topic_records([(0, 6), (120, 9)], PROXIMITY_TOPIC))
    assert alerts.stream_occupancy_sessions(spark, data.path, catch_up).isEmpty()
    data.add(
        "kafka_records",
        make_topic_records([(240, 7), (360.000001, 8)], PROXIMITY_TOPIC, 2),
    )
    sessions = alerts.stream_occupancy_sessions(spark, data.path, drain)
    assert collect_sorted_rows(sessions) == [("d1", 0, 240, 3, 9)]


def test_any_reading_after_session_gap_closes_session(spark, data, catch_up):
    data.add(
        "kafka_records",
        make_topic_records([(0, 6), (15, 9), (200, 0)], PROXIMITY_TOPIC),
    )
    sessions = alerts.stream_occupancy_sessions(spark, data.path, catch_up)
    assert collect_sorted_rows(sessions) == [("d1", 0, 15, 2, 9)]


def test_equal_timestamps_across_restart_are_not_late(spark, data, catch_up, drain):
    data.add("kafka_records", make_topic_records([(10, 400)], CO2_TOPIC))
    windowed.stream_approx_co2_spread(spark, data.path, catch_up)
    data.add("kafka_records", make_topic_records([(10, 400), (10, 500)], CO2_TOPIC))
    assert set(
        collect_sorted_rows(
            windowed.stream_approx_co2_spread(spark, data.path, drain), "n"
        )
    ) == {(2,)}


@pytest.mark.parametrize("apart", [False, True])
def test_consumer_throttles_means_and_publishes_flag_changes_to_two_topics(
    spark, data, out, drain, apart
):
    light = [(0, 10), (15, 20), (30, 30), (31, 40), (61, 50), (62, 60), (400, 70)]
    co2 = [(0, 650), (1, 700), (2, 701), (3, 900), (4, 700)]
    data.add(
        "kafka_records",
        make_topic_records(light, LIGHT_TOPIC) + make_topic_records(co2, CO2_TOPIC),
    )
    result = control.light_co2_consumer_job(
        spark, data.path, drain, folder_per_topic=apart
    )
    flags = [(0, "no"), (2, "yes"), (4, "no")]
    expected = {
        "iot-actuators-d1-co2_threshold-crossed": flags,
        "iot-sensors-d1-BH1750_avg-illumination": [
            (31, "25.00"),
            (62, "35.00"),
            (400, "70.00"),
        ],
        "iot-sensors-d1-co2_threshold-crossed": flags,
    }
    assert collect_sorted_rows(result, "topic", "ts", "payload") == [
        (t, *m) for t in expected for m in expected[t]
    ]
    partition_dirs = {path.name for path in Path(out, "board_messages").glob("route=*")}
    assert partition_dirs == {
        f"route={topic if apart else topic.replace('d1', 'all')}" for topic in expected
    }


def test_warm_start_reads_history_only_once(spark, data, catch_up, drain):
    data.add("sensor_readings", make_series_rows([(0, 400), (10, 900)], CO2))
    live_points = [(10, 400), (20, 800), (30, 400), (40, 400)]
    data.add("kafka_records", make_topic_records(live_points, CO2_TOPIC))
    control.warm_start_co2_flags(spark, data.path, catch_up)
    data.add("sensor_readings", make_series_rows([(45, 900)], CO2, seq=2))
    data.add("kafka_records", make_topic_records([(50, 400), (60, 900)], CO2_TOPIC, 4))
    changes = control.warm_start_co2_flags(spark, data.path, drain)
    assert collect_sorted_rows(changes, "ts", "previous_flag", "flag") == [
        (30, "yes", "no"),
        (60, "no", "yes"),
    ]


def test_control_loop_writes_output_of_each_stage(spark, data, out, drain):
    frames = [
        (
            i,
            "d1",
            naive_timestamp(i),
            None,
            None,
            None,
            None,
            co2.to_bytes(2) + bytes(7),
            [b"\x80\x06"],
        )
        for i, co2 in enumerate([650, 700, 701])
    ]
    data.add("sensor_frames", frames)
    commands = control.co2_control_loop_job(spark, data.path, drain)
    assert collect_sorted_rows(commands, "ts", "command") == [(0, "off"), (2, "blink")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/co2_messages"), "topic", "payload"
    ) == [("iot/sensors/d1/SCD41/co2", payload) for payload in ("650", "700", "701")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/flag_messages"), "topic", "payload"
    ) == [
        (f"iot/{branch}/d1/co2_threshold/crossed", flag)
        for branch in ("actuators", "sensors")
        for flag in ("no", "yes")
    ]


def test_late_command_is_logged_but_does_not_update_light_mode(
    spark, data, out, catch_up
):
    for seq, (seconds, payload) in enumerate([(10, b"yes"), (5, b"no")]):
        data.add(
            "mqtt_messages",
            [(seq, "local", "iot/actuators/d1/led", naive_timestamp(seconds), payload)],
        )
        command_log = control.actuator_command_job(spark, data.path, catch_up)
    assert collect_sorted_rows(command_log, "seq", "command") == [
        (0, "blink"),
        (1, "off"),
    ]
    modes = UpsertTable.open(spark, f"{out}/light_modes").read()
    assert collect_sorted_rows(modes, "device_id", "command") == [("d1", "blink")]


def test_ingestion_deduplicates_records_redelivered_days_later(
    spark, data, out, catch_up
):
    first_batch = make_topic_records([(0, 400), (1, "?"), (300_000, 500)], CO2_TOPIC)
    for rows in (
        first_batch,
        [*first_batch, *make_topic_records([(0, 400)], CO2_TOPIC, 9)],
    ):
        data.add("kafka_records", rows)
        ingested = landing.ingest_readings_job(spark, data.path, catch_up)
    assert collect_sorted_rows(ingested, "offset_no") == [(0,), (2,), (9,)]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/quarantine"), "payload") == [
        (b"?",)
    ]
    assert len(list(Path(out, "readings").glob("reading_date=*"))) == 2


@pytest.mark.parametrize(
    "subscription", [{"topics": [CO2_TOPIC]}, {"pattern": ".*-co2"}]
)
def test_ingestion_subscribes_by_topic_list_or_pattern(spark, data, subscription):
    for topic in (CO2_TOPIC, LIGHT_TOPIC, f"{CO2_TOPIC}-raw"):
        data.add("kafka_records", make_topic_records([(0, 1)], topic))
    ingested = landing.ingest_readings_job(spark, data.path, **subscription)
    assert collect_sorted_rows(ingested, "topic") == [(CO2_TOPIC,)]


def test_relay_runs_in_live_mode_until_stopped(spark, data, out):
    live_options = StreamOptions(out, mode="live", trigger_s=0.1)
    with running_live(
        spark, relay.broker_relay_job, data.path, live_options
    ) as wait_for:
        for seq, (origin, branch) in enumerate(
            [("local", "sensors"), ("remote", "actuators")]
        ):
            data.add(
                "mqtt_messages",
                [(seq, origin, f"iot/{branch}/d1", naive_timestamp(0), b"\xff\x00")],
            )
            future = wait_for(out, f"outbox/_spark_metadata/{seq}")
    assert collect_sorted_rows(future.result(), "seq", "destination") == [
        (0, "remote"),
        (1, "local"),
    ]
    local_messages = spark.read.parquet(f"{out}/outbox/destination=local")
    assert collect_sorted_rows(local_messages, "payload") == [(b"\xff\x00",)]


def test_live_broker_dry_run_matches_standalone_jobs(spark, odd_fleet):
    result = live_broker_job(spark, odd_fleet)
    standalone_jobs = {
        "window_stats": (windowed.window_stats_job, "window_end", "payload"),
        "occupancy_alerts": (alerts.occupancy_alert_job, "second_ts", "alert"),
        "light_co2_consumer": (control.light_co2_consumer_job, "ts", "payload"),
    }
    for name, (job, *columns) in standalone_jobs.items():
        expected = job(spark, odd_fleet).select(*columns)
        assert_same_rows(
            result.where(result.job == name).select("ts", "payload"), expected
        )


def test_run_retains_state_for_last_two_batches_only(spark, data, out, catch_up):
    for seq in range(4):
        data.add(
            "sensor_readings", make_series_rows([(200 * seq, 1.0)], LIGHT, seq=seq)
        )
    live_options = replace(catch_up, mode="live", files_per_batch=1, trigger_s=0.1)
    with running_live(
        spark, windowed.stream_trailing_mean, data.path, live_options
    ) as wait_for:
        wait_for(out, "checkpoints/trailing_mean/means/commits/3")
    state_dir = Path(out, "checkpoints", "trailing_mean", "means_memory")
    assert sorted(path.name for path in state_dir.iterdir()) == ["batch-2", "batch-3"]
    assert collect_sorted_rows(
        spark.read.parquet(str(state_dir / "batch-3" / "recent")), "ts"
    ) == [(400,)]


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mqtt_messages"):
        relay.broker_relay_job(spark, str(tmp_path))


def test_drained_job_cannot_be_resumed(spark, data, catch_up, drain):
    windowed.stream_trailing_mean(spark, data.path, drain)
    with pytest.raises(RuntimeError, match="drained"):
        windowed.stream_trailing_mean(spark, data.path, catch_up)


@pytest.mark.parametrize(
    "wrong", [{"mode": "on"}, {"lateness_s": -1}, {"checkpoint_dir": "c"}]
)
def test_invalid_options_are_rejected(wrong):
    with pytest.raises(ValueError):
        StreamOptions(**wrong)


def test_co2_spread_includes_readings_around_unix_epoch(spark, data):
    readings = [(second - utc_timestamp(0).timestamp(), 500) for second in (-1, 0, 1)]
    data.add("kafka_records", make_topic_records(readings, CO2_TOPIC))
    counts = collect_sorted_rows(
        windowed.stream_approx_co2_spread(spark, data.path), "window_end", "n"
    )
    assert [n for _, n in counts] == [1, *[3] * 9, 2]


def test_late_record_is_counted_once_per_open_window(spark, data, out, catch_up, drain):
    on_time_records = make_topic_records([(0, 400)] * 500 + [(100, 400)], CO2_TOPIC)
    late_records = make_topic_records([(40, 902)], CO2_TOPIC, offset=501)
    for records in (
        on_time_records,
        late_records * 2,
        late_records + on_time_records[:9],
    ):
        data.add("kafka_records", records)
        windowed.window_stats_job(spark, data.path, replace(catch_up, lateness_s=30))
    state_dir = f"{out}/checkpoints/window_stats/records_memory/batch-2"
    assert spark.read.parquet(f"{state_dir}/offsets").count() == 1
    assert spark.read.parquet(f"{state_dir}/stat_messages/panes").count() == 3
    means = windowed.window_stats_job(spark, data.path, drain).where("stat = 'avg'")
    expected = [400, 400, 400 + 502 / 501, *[401] * 7, 651, 400, 400]
    assert [
        mean for _, mean in collect_sorted_rows(means, "window_end", "value")
    ] == pytest.approx(expected)


@pytest.mark.parametrize("alone", [True, False])
def test_future_dated_record_does_not_make_other_devices_late(
    spark, data, catch_up, drain, alone
):
    flapping = make_topic_records(
        [(15 * i, 400 + i % 2 * 500) for i in range(4)], CO2_TOPIC
    )
    future_dated = make_topic_records([(3e7, 900)], CO2_TOPIC.replace("d1", "d2"))
    for records in [
        *([flapping[:2], future_dated] if alone else [flapping[:2] + future_dated]),
        flapping[2:],
    ]:
        data.add("kafka_records", records)
        messages = control.stream_co2_hysteresis(spark, data.path, catch_up)
    assert collect_sorted_rows(messages, "device_id") == [("d1",)] * 8
    assert control.stream_co2_hysteresis(spark, data.path, drain).count() == 10


def test_watermark_advances_after_long_gap_confirmed_by_multiple_devices_or_batches(
    spark, data, catch_up
):
    def run_and_count_flags(seconds, *devices):
        for device in devices:
            topic = CO2_TOPIC.replace("d1", f"{device}_{seconds}")
            data.add("kafka_records", make_topic_records([(seconds, 400)], topic))
        return control.warm_start_co2_flags(spark, data.path, catch_up).count()

    assert run_and_count_flags(0, "a") == 1
    assert run_and_count_flags(100_000, "a", "b") == 3
    assert run_and_count_flags(200_000, "a") == 3
    assert run_and_count_flags(200_015, "a") == 5


def test_normal_readings_advance_watermark_and_emit_pending_warning(spark, data, out):
    co2 = make_topic_records([(10, 900), (100, 450)], CO2_TOPIC)
    data.add("kafka_records", make_topic_records([(0, 9)], PROXIMITY_TOPIC) + co2)
    warnings = alerts.stream_occupied_high_co2(spark, data.path, StreamOptions(out))
    assert collect_sorted_rows(warnings, "ts", "n_hits") == [(10, 1)]


def test_last_flag_is_flushed_after_idle_timeout(spark, data, out):
    data.add("kafka_records", make_topic_records([(0, 400), (15, 900)], CO2_TOPIC))
    live_options = StreamOptions(out, mode="live", idle_s=0.5, trigger_s=0.1)
    with running_live(
        spark, control.light_co2_consumer_job, data.path, live_options
    ) as wait_for:
        future = wait_for(out, "checkpoints/*/records/commits/1")
    assert (
        collect_sorted_rows(future.result(), "ts", "flag")
        == [(0, "no")] * 2 + [(15, "yes")] * 2
    )


def test_catch_up_with_one_file_per_batch_drops_no_rows(spark, data, catch_up):
    for device, seconds in (("a", 500), ("b", 0)):
        data.add(
            "kafka_records",
            make_topic_records([(seconds, 900)], CO2_TOPIC.replace("d1", device)),
        )
    changes = control.warm_start_co2_flags(
        spark, data.path, replace(catch_up, files_per_batch=1)
    )
    assert collect_sorted_rows(changes, "device_id") == [("a",), ("b",)]


def test_repeated_drain_rejects_new_input(spark, data, drain):
    data.add("sensor_readings", make_series_rows([(0, 1.0)], LIGHT))
    for _ in range(2):
        assert windowed.stream_trailing_mean(spark, data.path, drain).count() == 1
    data.add("sensor_readings", make_series_rows([(5, 1.0)], LIGHT, seq=1))
    with pytest.raises(StreamingQueryException, match="was drained"):
        windowed.stream_trailing_mean(spark, data.path, drain)


def test_rows_read_per_ingestion_batch_do_not_grow_with_history(spark, tmp_path):
    def measure_rows_read(history_size):
        data = DataFolder(tmp_path / str(history_size))
        options = StreamOptions(f"{data.path}/out")
        data.add(
            "kafka_records",
            make_topic_records([(i, 400) for i in range(history_size)], CO2_TOPIC),
        )
        landing.ingest_readings_job(spark, data.path, options)
        data.add(
            "kafka_records",
            make_topic_records([(history_size, 5), (0, 5)], CO2_TOPIC, history_size),
        )
        return count_rows_read(
            spark, lambda: landing.ingest_readings_job(spark, data.path, options)
        )

    assert 0 < measure_rows_read(7_200) <= measure_rows_read(10) + 2


def test_stuck_sensor_alert_is_emitted_immediately_and_updated_on_recovery(
    spark, data, out, catch_up
):
    def process_readings(seconds, value):
        points = [(second, value) for second in seconds]
        data.add("sensor_readings", make_series_rows(points, CO2, seq=seconds[0]))
        result = stuck.stream_stuck_sensor_alerts(spark, data.path, catch_up)
        return collect_sorted_rows(result, "start_ts", "alert_ts", "moved_at", "n")

    assert process_readings([0, 0, *range(1, 8)], 500.0) == []
    assert process_readings(range(10, 15), 500.0) == [(0, 13, None, 12)]
    assert process_readings([20, 21], 501.0) == [(0, 13, 20, 13)]
    assert spark.read.parquet(f"{out}/alerts").count() == 1


def test_arrival_consumer_emits_immediately_regardless_of_event_time(
    spark, data, catch_up
):
    def process_delivery(delivery_id, offset, seconds, value):
        record = (CO2_TOPIC, 0, offset, naive_timestamp(seconds), str(value).encode())
        data.add("kafka_deliveries", [(delivery_id, naive_timestamp(0), *record)])
        messages = arrivals.arrival_consumer_job(spark, data.path, catch_up)
        return collect_sorted_rows(messages, "delivery_id", "flag")[::2]

    assert process_delivery(1, 7, 3e7, 900) == [(1, "yes")]
    assert process_delivery(2, 7, 0, 400) == [(1, "yes")]
    assert process_delivery(3, 5, -3e7, 400) == [(1, "yes"), (3, "no")]
