"""Throttling: a key's first row starts a timer, and a row more than one gap later resets it.

Each reset depends on the previous one, so window functions cannot compute them. A small group is
scanned sequentially in one task. A large group is split into periods of several gaps. Whatever the
incoming timer state, a period's first reset falls roughly within its first gap, so the period can
be summarised by a few transitions that map the time of its first reset to the final timer state.
Throttling these summaries is a smaller instance of the same problem. It yields each period's
initial timer state, from which the period's own rows are then scanned.

If a key is so dense that even one period is too large for a task, pointer jumping is used instead:
each timestamp points to the reset that would follow it, and self-joins double the jump length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.times import floor_div, to_micros
from airloom.operators.pieces import split_large_groups, max_group_rows
from airloom.operators.tasks import apply_to_groups
from airloom.operators.timeline import Timeline, latest
from airloom.sources.folders import checkpoint, stage_as_parquet

THROTTLE_GAP_S = 30.0

_GAPS_PER_PERIOD = 16


def find_timer_resets(
    rows: DataFrame, by: Sequence[str], ties: Sequence[str], gap_s: float
) -> DataFrame:
    """Return the key, ``ts`` and ``ties`` of the rows that start or reset their key's timer.

    ``ties`` lists tie-breaker columns for equal timestamps. ``emits`` is false for a key's first row.
    """
    gap = to_micros(gap_s)
    if gap <= 0:
        raise ValueError("the gap must be positive")
    ts_micros = F.unix_micros("ts")
    steps = rows.select(*by, *ties, ts_micros.alias("at"), ts_micros.alias("leaves"))
    small_groups, large_groups = split_large_groups(steps, by, [])
    resets = _throttle_groups(_with_unset_timer(small_groups), by, gap, ties)
    if large_groups is not None:
        first_per_ts = large_groups.groupBy(*by, "at", "leaves").agg(
            F.min(F.struct(*ties)).alias("first")
        )
        deduplicated = stage_as_parquet(
            first_per_ts.select(*by, "first.*", "at", "leaves")
        )
        resets = resets.unionByName(
            _throttle_large_groups(deduplicated, by, gap, gap * _GAPS_PER_PERIOD)
        )
    emits = F.col("finds").isNotNull().alias("emits")
    return resets.select(*by, F.timestamp_micros("at").alias("ts"), *ties, emits)


def _with_unset_timer(steps: DataFrame) -> DataFrame:
    return steps.withColumn("finds", F.lit(None).cast("long"))


def _throttle_groups(
    steps: DataFrame, group_cols: Sequence[str], gap: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the steps that reset the timer, given each group's initial timer state in ``finds``.

    The next reset is the first step whose ``at`` is more than ``gap`` after the timer, and it sets
    the timer to ``leaves``. In the result, ``finds`` holds the timer state before each reset.
    """
    return apply_to_groups(
        steps, group_cols, _select_timer_resets, steps.schema, gap=gap, ties=ties
    )


def _find_oversized_groups(
    steps: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    return (
        steps.groupBy(*group_cols)
        .count()
        .where(F.col("count") > max_group_rows(steps.sparkSession))
    )


def _throttle_large_groups(
    steps: DataFrame, by: Sequence[str], gap: int, length: int
) -> DataFrame:
    """Throttle groups of any size and density, like ``_throttle_groups`` with an unset timer."""
    oversized_periods = _find_oversized_groups(
        steps, [*by, floor_div(F.col("at"), length)]
    )
    dense_keys = stage_as_parquet(oversized_periods.select(*by).distinct())
    if dense_keys.isEmpty():
        return _throttle_by_period(steps, by, gap, length)
    sparse_resets = _throttle_by_period(
        steps.join(dense_keys, list(by), "left_anti"), by, gap, length
    )
    return sparse_resets.unionByName(
        _throttle_by_pointer_jumping(
            steps.join(dense_keys, list(by), "left_semi"), by, gap
        )
    )


def _throttle_by_pointer_jumping(
    steps: DataFrame, by: Sequence[str], gap: int
) -> DataFrame:
    """Throttle from an unset timer using joins. Each pass doubles the number of known resets."""
    join_key, ts_micros = [*by, "at"], F.col("at")
    # In reverse time order, a step's successor is the last step seen before its timer's expiry.
    candidates = steps.select(
        *by, (-2 * ts_micros).alias("back"), ts_micros.alias("to")
    )
    expiries = steps.select(
        *join_key, "leaves", (-2 * (F.col("leaves") + gap) - 1).alias("back")
    )
    reverse_timeline = Timeline.of(
        expiries.unionByName(candidates, allowMissingColumns=True), by, ["back"]
    )
    successors = (
        reverse_timeline.scan(to=latest("to")).to_frame().dropna(subset=["at", "to"])
    )
    jumps = stage_as_parquet(
        successors.select(*join_key, "to", F.col("leaves").alias("finds"))
    )

    resets = _with_unset_timer(steps.groupBy(*by).agg(F.min(ts_micros).alias("at")))
    while True:
        new_resets = (
            jumps.join(resets, join_key, "left_semi")
            .drop("at")
            .withColumnRenamed("to", "at")
        )
        if new_resets.isEmpty():
            return steps.join(resets, join_key)
        resets = stage_as_parquet(resets.unionByName(new_resets))
        first_hops = jumps.select(
            *by, ts_micros.alias("origin"), F.col("to").alias("at")
        )
        jumps = stage_as_parquet(
            first_hops.join(jumps, join_key)
            .drop("at")
            .withColumnRenamed("origin", "at")
        )


def _throttle_by_period(
    steps: DataFrame, by: Sequence[str], gap: int, length: int
) -> DataFrame:
    """Throttle from an unset timer, with no task holding more than one period of a key."""
    period = floor_div(F.col("at"), length).alias("period")
    group_cols = [*by, "period"]
    with_period = steps.select("*", period)
    schema = steps.select(*by, "at", "leaves").schema
    summaries = checkpoint(
        apply_to_groups(with_period, group_cols, _summarise_period, schema, gap=gap)
    )

    if _find_oversized_groups(summaries, by).isEmpty():
        summary_resets = _throttle_groups(_with_unset_timer(summaries), by, gap)
    else:
        summary_resets = _throttle_large_groups(
            summaries, by, gap, length * _GAPS_PER_PERIOD
        )
    with_initial_timer = with_period.join(
        summary_resets.select(*by, period, "finds"), group_cols
    )
    return _throttle_groups(with_initial_timer, group_cols, gap).drop("period")


def _summarise_period(steps: pa.Table, gap: int) -> pa.Table:
    """Reduce a period to fewer steps that have the same effect on any incoming timer state."""
    steps = steps.sort_by("at")
    timestamps = steps["at"].to_numpy()
    timer_after = steps["leaves"].to_numpy()
    successor = np.searchsorted(timestamps, timer_after + gap, side="right")
    last_reset = np.where(
        successor < len(timestamps), successor, np.arange(len(timestamps))
    )
    while not np.array_equal(jumped := last_reset[last_reset], last_reset):
        last_reset = jumped
    final_timers = timer_after[
        last_reset[: np.searchsorted(timestamps, timestamps[0] + gap) + 1]
    ]
    run_ends = np.flatnonzero(np.append(final_timers[1:] != final_timers[:-1], True))
    return (
        steps.take(run_ends)
        .drop_columns("leaves")
        .append_column("leaves", [final_timers[run_ends]])
    )


def _select_timer_resets(steps: pa.Table, gap: int, ties: Sequence[str]) -> pa.Table:
    steps = steps.sort_by([(name, "ascending") for name in ("at", *ties)])
    timestamps = steps["at"].to_numpy()
    timer_after = steps["leaves"].to_numpy()
    successor = np.searchsorted(timestamps, timer_after + gap, side="right")
    timer = steps["finds"][0].as_py()
    index = (
        0 if timer is None else np.searchsorted(timestamps, timer + gap, side="right")
    )
    reset_indices, previous_timers = [], []
    while index < len(timestamps):
        reset_indices.append(index)
        previous_timers.append(timer)
        timer = timer_after[index]
        index = successor[index]
    return (
        steps.take(reset_indices)
        .drop_columns("finds")
        .append_column("finds", [previous_timers])
    )
