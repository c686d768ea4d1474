"""Tests for batch jobs, covering hand-computed results and written output."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from airloom.catalog import JOBS
from airloom.functions.series import CO2, LIGHT, SERIES_KEY
from airloom.operators import messages, parsing, routing
from airloom.plans import calibration, co2, frames, lateness, lines, quality, statistics
from airloom.sources.folders import Folder
from airloom.sources.upserts import UpsertTable
from tests.odd_fleet import odd_tables
from tests.support import (
    DataFolder,
    assert_matches_definition,
    assert_same_rows,
    naive_timestamp,
    frame,
    collect_sorted_rows,
    make_series_rows,
)

VALID_LINE = "iot-sensors-d1-scd41-co2-extra,1704067200000,1e3"
# Synthetic malformed lines, each mapped to the validation check it fails.
INVALID_LINES = {
    "701": "fields",
    "iot-sensors-d1-SCD41-co2,soon,5": "timestamp",
    "iot-sensors-d1-SCD41-co2,1704067200000,1,5": "value",
    "iot-sensors-d1-co2_threshold-crossed,1704067200000,yes": "value",
    "iot-allsensors,1704067200000,5": "topic",
}


def make_lines_df(spark, *raw_lines):
    return frame(spark, enumerate(raw_lines), "seq long, line string")


def test_lenient_parser_preserves_case_and_reports_failed_check(spark):
    parsed_df = parsing.parse_readings_lenient(
        make_lines_df(spark, VALID_LINE, *INVALID_LINES)
    )
    assert collect_sorted_rows(
        parsed_df, "seq", "sensor", "metric", "ts", "value", "error"
    ) == [
        (0, "scd41", "co2", 0, 1000, None),
        *[
            (seq, None, None, None, None, error)
            for seq, error in enumerate(INVALID_LINES.values(), 1)
        ],
    ]


def test_strict_parser_uppercases_sensor_and_raises_on_invalid_line(spark):
    assert collect_sorted_rows(
        parsing.parse_readings_strict(make_lines_df(spark, VALID_LINE)), "sensor"
    ) == [("SCD41",)]
    for line, check in INVALID_LINES.items():
        with pytest.raises(SparkRuntimeException, match=f"fails the {check} check"):
            parsing.parse_readings_strict(
                make_lines_df(spark, VALID_LINE, line)
            ).count()


def test_invalid_line_rejects_file_or_optionally_fails_run(spark, data, out):
    data.add("envelope_lines", [(1, 1, VALID_LINE)])
    data.add("envelope_lines", [(2, 2, VALID_LINE), (4, 2, None), (3, 2, "a,b,c")])
    with pytest.raises(lines.LoadError):
        lines.parse_lines_strict(spark, data.path, out, fail_run=True)
    assert not Path(out, "readings").exists()
    assert collect_sorted_rows(
        lines.parse_lines_strict(spark, data.path, out), "seq"
    ) == [(1,)]
    report = collect_sorted_rows(
        spark.read.parquet(f"{out}/failed_loads"), "file_id", "n_bad", "line", "error"
    )
    assert report == [(2, 2, "a,b,c", "timestamp")]


def test_sliding_window_end_is_exclusive(spark, data):
    data.add("sensor_readings", make_series_rows([(0, 10), (10, 20), (30, 60)], CO2))
    stats_df = statistics.device_sliding_stats(spark, data.path)
    assert collect_sorted_rows(stats_df, "window_end", "n", "avg_value") == [
        *[(10, 1, 10), (20, 2, 15), (30, 2, 15)],
        *[(40, 2, 40), (50, 1, 60), (60, 1, 60)],
    ]
    messages_by_stat = messages.split_by_stat(
        messages.stats_to_rows(stats_df.where("avg_value = 40"))
    )
    assert {
        stat: collect_sorted_rows(df, "topic", "payload")
        for stat, df in messages_by_stat.items()
    } == {
        stat: [(f"iot-sensors-d1-analytics-d1_SCD41_{stat}-co2_new", payload)]
        for stat, payload in {"avg": "40.00", "min": "20.00", "max": "60.00"}.items()
    }


def test_trailing_mean_includes_reading_exactly_five_minutes_old(spark, data):
    data.add(
        "sensor_readings", make_series_rows([(0, 10), (300, 20), (300.001, 60)], LIGHT)
    )
    means = collect_sorted_rows(
        statistics.trailing_mean(spark, data.path), "mean_value"
    )
    assert means == [(10,), (15,), (40,)]


def test_late_reading_is_dropped_only_from_closed_windows(spark, data):
    data.add(
        "sensor_readings",
        make_series_rows([(11, 2), (30, 4), (12, 16), (-40, 32)], CO2),
    )
    windows = collect_sorted_rows(
        lateness.late_reading_windows(spark, data.path), "window_end", "n", "n_late"
    )
    assert windows == [(20, 1, 1), (30, 1, 1), (40, 3, 0), (50, 1, 0), (60, 1, 0)]


def test_hysteresis_keeps_flag_between_thresholds(spark, data):
    data.add(
        "sensor_readings",
        make_series_rows(enumerate([690, 701, 651, 701, 650, 700]), CO2),
    )
    changes = collect_sorted_rows(
        co2.co2_hysteresis_flags(spark, data.path), "ts", "flag"
    )
    assert changes == [(0, "no"), (1, "yes"), (4, "no")]


def test_exposure_is_split_at_midnight(spark, data):
    data.add("sensor_readings", make_series_rows([(-100, 400), (-20, 900)], CO2))
    exposure_df = co2.co2_daily_exposure(spark, data.path)
    assert collect_sorted_rows(
        exposure_df, "covered_s", "above_s", "weighted_mean"
    ) == [(40, 40, 900), (80, 20, 525)]


def test_topic_filter_matches_whole_levels(spark):
    topics = ["iot/sensors/d1", "iot/sensors/d1/SCD41/co2", "iot/sensors/d10/SCD41/co2"]
    topics_df = frame(spark, zip(topics), "topic string")
    assert collect_sorted_rows(
        routing.filter_topics(topics_df, "iot/sensors/d1/#")
    ) == list(zip(topics[:2]))
    assert collect_sorted_rows(
        routing.filter_topics(topics_df, "iot/sensors/d1")
    ) == list(zip(topics[:1]))


@pytest.mark.parametrize(
    "name",
    [
        "record_envelope",
        "parse_lines_lenient",
        "frames_to_messages_job",
        "calibration_table_upsert",
        "calibration_versions",
        "sliding_stats_backfill",
        "history_compaction",
        "rollup_tiers",
        "hourly_rollup_merge",
    ],
)
def test_rerun_is_idempotent_and_preserves_unrelated_files(
    side_by_side, odd_fleet, tmp_path
):
    @side_by_side
    def check(spark, name):
        out_dir = tmp_path / name
        JOBS[name](spark, odd_fleet, str(out_dir))
        unrelated_files = [
            folder / "_notes.txt" for folder in (out_dir, *out_dir.iterdir())
        ]
        for file in unrelated_files:
            file.write_text("keep")
        assert_matches_definition(
            JOBS[name](spark, odd_fleet, str(out_dir)), name, odd_fleet
        )
        assert all(file.exists() for file in unrelated_files)


def test_compacted_files_are_partitioned_by_date_and_sorted_by_series_and_time(
    spark, odd_fleet, out
):
    JOBS["history_compaction"](spark, odd_fleet, out)
    files = list(Path(out, "readings").glob("date=*/*.parquet"))
    assert sorted(file.parent.name for file in files) == [
        "date=2023-12-31",
        "date=2024-01-01",
    ]
    for rows in map(pq.read_table, files):
        assert rows == rows.sort_by(
            [(name, "ascending") for name in (*SERIES_KEY, "ts")]
        )


def test_every_frame_is_either_published_or_quarantined(spark, odd_fleet, out):
    published_df = frames.frames_to_messages_job(
        spark, odd_fleet, out, prefix="lab", separator="-"
    )
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    combined_df = (
        published_df.select("frame_id")
        .distinct()
        .union(quarantine_df.select("frame_id"))
    )
    assert collect_sorted_rows(combined_df) == [
        row[:1] for row in odd_tables()["sensor_frames"]
    ]
    reasons = {reason for (reason,) in collect_sorted_rows(quarantine_df, "reason")}
    assert reasons == {"not_ready", "bad_length", "no_calibration"}
    assert ("lab-sensors-d1-SCD41-co2",) in collect_sorted_rows(published_df, "topic")


def test_every_reading_is_either_clean_or_quarantined(spark, odd_fleet, out):
    counts_df = (
        quality.validate_readings(spark, odd_fleet, out)
        .groupBy("status")
        .agg(F.sum("n"))
    )
    clean_df = spark.read.parquet(f"{out}/clean").withColumn("status", F.lit("ok"))
    combined_df = clean_df.unionByName(spark.read.parquet(f"{out}/quarantine"))
    assert collect_sorted_rows(combined_df, "seq") == [
        row[:1] for row in odd_tables()["sensor_readings"]
    ]
    assert_same_rows(combined_df.groupBy("status").count(), counts_df)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("hourly_rollup_merge", "sensor_readings"),
        ("calibration_table_upsert", "calibration_blocks"),
    ],
)
def test_merge_resumes_after_crash_and_processes_new_rows(
    spark, data, out, monkeypatch, name, table
):
    rows = odd_tables()[table]
    data.add(table, rows[: len(rows) // 2])
    before = JOBS[name](spark, data.path, out).toArrow()
    data.add(table, rows[len(rows) // 2 :])

    def simulate_crash(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "write_text", simulate_crash)
        with pytest.raises(OSError, match="power cut"):
            JOBS[name](spark, data.path, out)
    after = JOBS[name](spark, data.path, out, loads=2)
    assert assert_matches_definition(after, name, data.path) >= len(before)


def test_recalibration_is_idempotent_and_updates_only_affected_frames(spark, data, out):
    def collect_by_frame_id(df, prefix=""):
        rows = collect_sorted_rows(
            df, "frame_id", f"{prefix}pressure", f"{prefix}temperature"
        )
        return {frame_id: values for frame_id, *values in rows}

    for batch_slice in (slice(0, 100), slice(100, None), slice(0)):
        for name in ("sensor_frames", "calibration_blocks"):
            data.add(name, odd_tables()[name][batch_slice])
        changes = collect_by_frame_id(
            calibration.recalibration_backfill(spark, data.path, out), "new_"
        )
        expected = (
            collect_by_frame_id(frames.compensate_dps310(spark, data.path).dropna())
            | changes
        )
        stored_df = UpsertTable.open(spark, f"{out}/pressure_history").read()
        assert 0 < len(changes) < len(expected) == stored_df.count()
        assert collect_by_frame_id(stored_df) == expected


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("parse_lines_strict", "envelope_lines"),
        ("validate_readings", "sensor_readings"),
        ("frames_to_messages_job", "sensor_frames"),
    ],
)
def test_rerun_on_changed_input_matches_fresh_run(
    spark, odd_fleet, data, tmp_path, name, table
):
    def read_partitions(out_dir):
        partition_dirs = {file.parent for file in out_dir.glob("*/*=*/*.parquet")}
        return {
            path.relative_to(out_dir): sorted(
                map(repr, pq.read_table(path).to_pylist())
            )
            for path in partition_dirs
        }

    for reference_table in ("series_catalog", "calibration_blocks"):
        data.add(reference_table, odd_tables()[reference_table])
    data.add(table, odd_tables()[table][-60:])
    reused_dir = tmp_path / "reused"
    fresh_dir = tmp_path / "fresh"
    JOBS[name](spark, odd_fleet, str(reused_dir))
    initial_partitions = read_partitions(reused_dir)
    assert_same_rows(
        *(
            JOBS[name](spark, data.path, str(out_dir))
            for out_dir in (reused_dir, fresh_dir)
        )
    )
    assert read_partitions(reused_dir) == read_partitions(fresh_dir)
    assert set(read_partitions(fresh_dir)) < set(initial_partitions)


def test_single_date_backfill_preserves_other_partitions(spark, tmp_path, out):
    for day in range(2):
        data = DataFolder(tmp_path / str(day))
        data.add("sensor_readings", make_series_rows([(86_400 * day, 1.0)], CO2))
        stats_df = statistics.sliding_stats_backfill(spark, data.path, out)
    assert stats_df.count() == 20


def test_outage_is_counted_on_every_day_it_spans(spark, data):
    hours = (21, 22, 26, 72)
    data.add(
        "sensor_readings",
        make_series_rows([(3_600 * hour, 1.0) for hour in hours], CO2),
    )
    daily_rows = collect_sorted_rows(
        quality.board_uptime(spark, data.path).drop("device_id")
    )
    assert [row[1:] for row in daily_rows] == [
        (2, 2, 119),
        (1, 2, 1_319),
        (0, 1, 1_440),
        (1, 0, 0),
    ]


def test_backlog_counts_record_from_event_time_until_first_delivery(spark, data):
    deliveries = [
        (0, 10, 180),
        (1, 70, 125),
        (1, 70, 130),
        (2, 200, 190),
        (3, -90_000, 190),
    ]
    data.add(
        "kafka_deliveries",
        [
            (
                seq,
                naive_timestamp(received_s),
                "t",
                0,
                offset,
                naive_timestamp(sent_s),
                None,
            )
            for seq, (offset, sent_s, received_s) in enumerate(deliveries)
        ],
    )
    assert collect_sorted_rows(lateness.consumer_backlog(spark, data.path)) == [
        (0, 0, 0, 0, None, 1, 10),
        (60, 0, 0, 0, None, 2, 10),
        (120, 1, 0, 1, 55, 1, 10),
        (180, 3, 2, 0, 170, 0, None),
    ]
