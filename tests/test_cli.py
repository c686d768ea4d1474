"""Tests for the command-line interface."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from airloom import cli
from airloom.catalog import JOBS
from airloom.functions.series import CO2
from tests.support import collect_sorted_rows, make_series_rows, make_topic_records


@pytest.fixture(autouse=True)
def in_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda *_: spark)


def test_every_job_has_subcommand_and_readme_entry():
    parser = cli.build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    for name in JOBS:
        assert parser.parse_args([name, "tables"]).job == name
        assert f"`{name}`" in readme


def test_naive_timestamp_argument_is_parsed_as_utc():
    args = cli.build_parser().parse_args(
        ["co2_forecast", "tables", "--train-until=2025-01-02"]
    )
    assert args.train_until == datetime(2025, 1, 2, tzinfo=UTC)


def test_batch_job_accepts_parameters_and_saves_result(spark, data, out):
    data.add("sensor_readings", make_series_rows(enumerate([400, 900]), CO2))
    cli.main(
        ["co2_limit_sweep", data.path, "--limits-ppm", "800", "1000", "--save", out]
    )
    assert collect_sorted_rows(spark.read.parquet(out), "limit_ppm", "n_alarms") == [
        (800, 1),
        (1000, 0),
    ]


def test_streaming_job_flushes_pending_output_only_when_drained(data, out, capsys):
    data.add(
        "kafka_records",
        make_topic_records([(0, 3), (20, 3)], "iot-sensors-d1-X-proximity"),
    )
    command = [
        "occupancy_alert_job",
        data.path,
        "--out-dir",
        out,
        "--hit-limit=2",
        "--within-s=30",
    ]
    cli.main(command)
    assert "ALERT" not in capsys.readouterr().out
    cli.main([*command, "--mode", "drain"])
    assert "ALERT: student d1" in capsys.readouterr().out
