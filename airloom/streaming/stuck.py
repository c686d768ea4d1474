"""Streaming alerts for sensors stuck at a constant value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.numbers import is_finite
from airloom.functions.series import SERIES_KEY
from airloom.operators.sequences import deduplicate_by_timestamp
from airloom.operators.timeline import Timeline, following, latest, previous, running
from airloom.sources.folders import stage_as_parquet
from airloom.streaming.job import REPLAY, StreamJob, StreamOptions
from airloom.streaming.ordered import EventTimeStep, add_ordered_query

_RUN_KEY = [*SERIES_KEY, "start_ts"]
_RUNS_SCHEMA = (
    "device_id string, sensor string, metric string, start_ts timestamp, alert_ts timestamp, "
    "n bigint, value double, moved_at timestamp, new_value double"
)


def _find_constant_runs(step: EventTimeStep, min_readings: int) -> DataFrame:
    """Return constant-value runs of at least ``min_readings``, plus each series' open run.

    Each run is represented by its last reading. An open run from the previous step is carried over
    as a single reading with weight ``n``.
    """
    ts = F.col("ts")
    value = F.col("value")
    weight = F.col("n")
    new_readings = step.rows.withColumns(
        {
            "start_ts": ts,
            "alert_ts": F.lit(None).cast("timestamp"),
            "n": F.lit(1).cast("long"),
        }
    )
    timeline = Timeline.of(
        step.with_recalled("open_runs", new_readings), SERIES_KEY, ["ts", "seq"]
    )
    run_start = F.struct("start_ts", (F.col("total") - weight).alias("total"))
    run_length = F.col("total") - F.col("start.total")
    ends_long_run = (F.col("after.value") != value) & (run_length >= min_readings)
    runs = stage_as_parquet(
        deduplicate_by_timestamp(timeline)
        .scan(
            before=previous(value),
            total=running(weight),
            after=following(F.struct(ts, value)),
        )
        .scan(start=latest(F.when(~value.eqNullSafe(F.col("before")), run_start)))
        .scan(
            alerted=latest(
                F.coalesce("alert_ts", F.when(run_length == min_readings, ts))
            )
        )
        .to_frame()
        .where(F.col("after").isNull() | ends_long_run)
        .select(
            *(
                *SERIES_KEY,
                "ts",
                "seq",
                "value",
                "start.start_ts",
                run_length.alias("n"),
            ),
            F.when(run_length >= min_readings, F.col("alerted")).alias("alert_ts"),
            F.col("after.ts").alias("moved_at"),
            F.col("after.value").alias("new_value"),
        )
    )
    step.remember(
        "open_runs",
        runs.where(F.col("moved_at").isNull()).select(*new_readings.columns),
    )
    return runs.drop("ts", "seq")


def stream_stuck_sensor_alerts(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    min_readings: int = 12,
) -> DataFrame:
    """Alert when a series repeats one value ``min_readings`` times, and record when it changes.

    Runs of zeros are ignored because darkness is normal, and a resent reading replaces the
    original. A run is written to ``alerts`` as soon as it reaches the threshold, and to ``endings``
    when the value changes or the input ends. Returns the latest record for each run.
    """
    job = StreamJob(spark, "stuck_sensor_alerts", options)

    def write_alerts(step: EventTimeStep) -> None:
        stuck_runs = _find_constant_runs(step, min_readings).where(
            "alert_ts IS NOT NULL AND value != 0"
        )
        step.write("alerts", stuck_runs.where(F.col("alert_ts") >= step.since))
        step.write(
            "endings",
            stuck_runs.where(F.col("moved_at").isNotNull() | F.lit(step.is_last)),
        )

    readings = job.source(data_dir, "sensor_readings").where(is_finite("value"))
    add_ordered_query(job, "alerts", readings, write_alerts)
    job.run()
    alerts, ended_runs = (
        job.read(table, _RUNS_SCHEMA) for table in ("alerts", "endings")
    )
    return ended_runs.unionByName(alerts.join(ended_runs, _RUN_KEY, "left_anti"))
