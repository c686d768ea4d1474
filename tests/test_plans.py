"""Test the physical plan properties that jobs rely on to scale."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from airloom.catalog import JOBS
from airloom.functions.series import CO2
from airloom.models.linear import TRAIN_UNTIL
from airloom.operators import routing
from airloom.operators.pieces import GROUP_ROWS_SETTING
from airloom.plans import lateness
from airloom.sources import tables
from airloom.sources.broker import read_topics
from airloom.sources.sinks import write_routed
from airloom.sources.tables import SCHEMAS, read_table
from tests.support import (
    SMALL_GROUPS_CONF,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    make_series_rows,
    settings,
)

# Makes a few thousand rows behave like a table that is too large to broadcast.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize(
    ("name", "register"),
    [("decode_bh1750", "bh"), ("decode_rpr0521", "rpr"), ("decode_scd41", "scd")],
)
def test_decoder_uses_single_codegen_stage_and_prunes_columns(
    spark, odd_fleet, name, register
):
    plan = get_physical_plan(JOBS[name](spark, odd_fleet))
    assert plan.startswith("*(1) Project")
    assert "Exchange" not in plan
    assert (
        f"struct<frame_id:bigint,device_id:string,ts:timestamp,{register}:binary>"
        in plan
    )


def test_series_and_topic_filters_are_pushed_down(spark, odd_fleet):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        backfill_plan = get_physical_plan(JOBS["co2_flag_backfill"](spark, odd_fleet))
        topics_plan = get_physical_plan(
            read_topics(read_table(spark, odd_fleet, "kafka_records"), ["a", "b"])
        )
    assert "EqualTo(sensor,SCD41), EqualTo(metric,co2)" in backfill_plan
    assert "PushedFilters: [In(topic, [a,b])]" in topics_plan


@pytest.mark.parametrize(
    "name",
    [
        "trailing_mean",
        "compensate_dps310",
        "hits_with_ambient",
        "co2_episodes",
        "reassemble_cycles",
        "resample_series",
        "stuck_sensor_runs",
        "reading_spikes",
    ],
)
def test_ordered_job_without_hot_keys_shuffles_once_and_stays_in_jvm(
    spark, odd_fleet, name
):
    plan = get_physical_plan(JOBS[name](spark, odd_fleet))
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    [
        "trailing_mean",
        "reassemble_cycles",
        "co2_smoothed",
        "stuck_sensor_runs",
        "resample_series",
        "lateness_profile",
    ],
)
def test_history_is_scanned_at_most_three_times_when_hot_keys_are_split(
    spark, odd_fleet, monkeypatch, name
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    history = read_table(spark, odd_fleet, "sensor_readings")
    instrumented_df = history.mapInArrow(count_rows, history.schema)
    for module in (tables, lateness):
        monkeypatch.setattr(module, "read_table", lambda *_: instrumented_df)
    with settings(spark, SMALL_GROUPS_CONF):
        assert JOBS[name](spark, odd_fleet).collect()
    assert 2 <= rows_read.value / history.count() <= 3


@pytest.fixture
def merged_readings(monkeypatch):
    """Capture the deduplicated DataFrames that jobs would otherwise write or checkpoint."""
    captured_dfs = []

    def capture(df, *_, **__):
        captured_dfs.append(df)
        return df

    monkeypatch.setattr("airloom.plans.history.write_by_date", capture)
    monkeypatch.setattr("airloom.plans.occupancy.checkpoint", capture)
    return captured_dfs


@pytest.mark.parametrize("name", ["history_compaction", "proximity_pairs"])
def test_deduplication_sorts_once_and_does_not_buffer_rows_before_shuffle(
    spark, odd_fleet, merged_readings, name
):
    JOBS[name](spark, odd_fleet)
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(*merged_readings).split(
        "Exchange"
    )
    assert not re.search("Aggregate|Sort", pre_shuffle_plan)
    assert "HashAggregate" not in post_shuffle_plan
    assert post_shuffle_plan.count("Sort [") == 1


@pytest.mark.parametrize("n_times", [600, 2_400])
@pytest.mark.parametrize("name", ["history_compaction", "proximity_pairs"])
def test_deduplication_partition_size_stays_bounded_as_series_grows(
    spark, data, small_pieces, merged_readings, name, n_times
):
    times = range(n_times)
    proximity = ("RPR0521RS", "proximity")
    data.add(
        "sensor_readings",
        make_series_rows([(time, 1) for time in times], proximity, seq=n_times),
    )
    data.add(
        "sensor_readings", make_series_rows([(time, 9) for time in times], proximity)
    )
    JOBS[name](spark, data.path)
    (deduped_df,) = merged_readings
    assert (
        max(n for _, n in deduped_df.groupBy(F.spark_partition_id()).count().collect())
        < 100
    )
    assert collect_sorted_rows(deduped_df, "ts", "seq", "value") == [
        (time, n_times + time, 1) for time in times
    ]


def test_write_parallelism_scales_with_topic_size(spark, out):
    messages = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 10000 = 0, 'quiet', 'busy') AS topic", "string(id) AS payload"
    )
    with settings(spark, LARGE_INPUT_CONF):
        files = write_routed(messages, out).inputFiles()
    assert sum("route=busy" in file for file in files) > 4
    assert sum("route=quiet" in file for file in files) == 1


def test_hot_topic_uses_skew_join_when_subscribers_cannot_be_broadcast(spark):
    topic_expr = "concat('iot/sensors/d', if(id % 3 = 0, 0, id % 3000))"
    messages = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS seq", "if(id < 0, 'remote', 'local') AS origin", f"{topic_expr} AS topic"
    )
    subscriptions = frame(
        spark, [("all", "local", "iot/#")], SCHEMAS["mqtt_subscriptions"]
    )
    with settings(spark, LARGE_INPUT_CONF):
        delivery_stats = routing.match_subscriptions(messages, subscriptions).agg(
            F.count("*"), F.max("seq")
        )
        assert [tuple(row) for row in delivery_stats.collect()] == [(90_000, 89_999)]
        assert "skew=true" in get_physical_plan(delivery_stats)


@pytest.mark.parametrize(
    "name", ["snapshot_anomaly_scores", "temperature_imputation", "co2_smoothed"]
)
def test_hot_device_uses_skew_join_when_fleet_is_too_large_to_broadcast(
    spark, data, name
):
    rng = random.Random(1)
    for part in range(4):
        ids = range(part * 9_000, (part + 1) * 9_000)
        cycles = [
            (
                i,
                "hot" if i % 3 == 0 else f"d{i % 400}",
                TRAIN_UNTIL + timedelta(seconds=i / 9 - 99),
            )
            for i in ids
        ]
        data.add(
            "sensor_readings",
            [(i, device, *CO2, ts, rng.random()) for i, device, ts in cycles],
        )
        measurements = (
            [0, 0, 0, rng.random(), 96e3, 500, rng.random(), 40] for _ in ids
        )
        data.add("cycle_snapshots", [(*cycle, *next(measurements)) for cycle in cycles])
    with settings(spark, LARGE_INPUT_CONF | {GROUP_ROWS_SETTING: "2000"}):
        result = JOBS[name](spark, data.path)
        assert len(result.collect()) > 35_000
        assert "skew=true" in get_physical_plan(result)
