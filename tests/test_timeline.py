"""Tests that splitting skewed keys into chunks changes partitioning but not results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airloom.operators import pieces
from airloom.operators.pieces import (
    GROUP_ROWS_SETTING,
    CHUNK_COLUMN,
    split_large_groups,
)
from airloom.operators.timeline import (
    ScanAggregate,
    Timeline,
    following,
    latest,
    overall,
    previous,
    remaining,
    running,
)
from tests.support import (
    naive_timestamp,
    frame,
    get_physical_plan,
    collect_dicts,
    settings,
)

DDL = "key string, ts timestamp, seq long, value long"


def generate_skewed_rows(num_rows=600):
    """Generate rows with a hot key, a null key, small groups, tied timestamps and long null runs."""
    rng = random.Random(1)
    rows = []
    for seq in range(num_rows):
        seconds = rng.choice([0, 0, rng.randrange(-20, 60)])
        value = (
            None if 10 < seconds < 40 or rng.random() < 0.3 else rng.randrange(-50, 50)
        )
        rows.append(
            (
                rng.choice(["hot"] * 6 + [None] * 2 + [f"k{seq % 9}"]),
                naive_timestamp(seconds),
                seq,
                value,
            )
        )
    return rows


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["ts"], row["seq"])):
        groups[row["key"]].append(row)
    return groups.values()


def fold(agg_func, rows):
    values = [row["value"] for row in rows if row["value"] is not None]
    return agg_func(values) if values else None


def test_scans_match_sequential_reference_per_key(spark, any_pieces):
    scanned = Timeline.of(
        frame(spark, generate_skewed_rows(), DDL), ["key"], ["ts", "seq"]
    ).scan(
        previous=previous("value"),
        latest=latest("value"),
        following=following("seq"),
        sum=running("value"),
        low=running("value", ScanAggregate.MIN),
        high_ahead=remaining("value", ScanAggregate.MAX),
        sum_ahead=remaining("value"),
        total=overall("value"),
    )
    actual = collect_dicts(scanned.to_frame())
    assert len(actual) == len(generate_skewed_rows())
    for rows in group_by_key(actual):
        for i, row in enumerate(rows):
            assert row["previous"] == fold(lambda values: values[-1], rows[:i])
            assert row["latest"] == fold(lambda values: values[-1], rows[: i + 1])
            assert row["following"] == (
                rows[i + 1]["seq"] if i + 1 < len(rows) else None
            )
            assert row["sum"] == fold(sum, rows[: i + 1])
            assert row["low"] == fold(min, rows[: i + 1])
            assert row["high_ahead"] == fold(max, rows[i:])
            assert row["sum_ahead"] == fold(sum, rows[i:])
            assert row["total"] == fold(sum, rows)


def test_chained_scans_handle_chunks_emptied_by_filter(spark, any_pieces):
    chained = (
        Timeline.of(frame(spark, generate_skewed_rows(), DDL), ["key"], ["ts", "seq"])
        .scan(place=running(F.lit(1)))
        .where(F.col("place") % 70 == 1)
        .scan(before=previous("place"), after=following("place"))
    )
    for rows in group_by_key(collect_dicts(chained.to_frame())):
        row_numbers = [row["place"] for row in rows]
        assert [row["before"] for row in rows] == [None, *row_numbers[:-1]]
        assert [row["after"] for row in rows] == [*row_numbers[1:], None]


@pytest.mark.parametrize("reach", [2, 30])
def test_neighbourhoods_span_chunk_boundaries(spark, any_pieces, reach):
    timeline = Timeline.of(
        frame(spark, generate_skewed_rows(), DDL), ["key"], ["ts", "seq"]
    )
    actual = collect_dicts(timeline.neighbourhoods("seq", reach, "around").to_frame())
    assert len(actual) == len(generate_skewed_rows())
    for rows in group_by_key(actual):
        ids = [row["seq"] for row in rows]
        for i, row in enumerate(rows):
            assert row["around"] == ids[max(i - reach, 0) : i + reach + 1]


@pytest.mark.parametrize("hot_time", ["id", "7", "if(id % 10 = 0, id, 7)"])
def test_hot_key_is_split_evenly_regardless_of_timestamp_distribution(spark, hot_time):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key",
        f"timestamp_seconds({hot_time}) AS ts",
        "id AS seq",
    )
    with settings(spark, {GROUP_ROWS_SETTING: "4000"}):
        small_groups, large_groups = split_large_groups(df, ["key"], ["ts", "seq"])
    assert (small_groups.count(), large_groups.count()) == (60_000, 30_000)
    assert (
        large_groups.groupBy(CHUNK_COLUMN).count().agg(F.max("count")).first()[0]
        < 2_000
    )


def test_chunk_size_grows_to_respect_max_chunk_count(spark, small_pieces, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_CUTS", 20)
    chunked_df = split_large_groups(spark.range(20_000), [], ["id"]).long
    assert 15 <= chunked_df.select(CHUNK_COLUMN).distinct().count() <= 21


def test_small_groups_use_plain_window_with_single_shuffle(spark):
    timeline = Timeline.of(
        frame(spark, generate_skewed_rows(), DDL), ["key"], ["ts", "seq"]
    )
    plan = get_physical_plan(
        timeline.scan(a=previous("value")).scan(b=running("a")).to_frame()
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_chained_scans_shuffle_large_groups_once(spark, small_pieces):
    timeline = Timeline.of(
        frame(spark, generate_skewed_rows(), DDL), ["key"], ["ts", "seq"]
    )
    plan = get_physical_plan(
        timeline.scan(a=previous("value")).scan(b=running("a")).long
    )
    main_branch = plan.split("BroadcastExchange")[0]
    assert main_branch.count("Window") == 2
    assert main_branch.count("Exchange") == 1
