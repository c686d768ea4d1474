"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal.

Groups that fit in a single task run all their passes there, after one shuffle. The few larger
groups are never collected into one task: each of their passes is a distributed aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.operators.pieces import split_large_groups
from airloom.operators.tasks import apply_to_groups
from airloom.sources.folders import checkpoint, stage_as_parquet

_RESULT_SCHEMA = (
    "n bigint, n_kept bigint, mean_value double, stddev_value double, n_rounds int"
)


def sigma_clip(
    readings: DataFrame, group_cols: Sequence[str], sigmas: float, passes: int
) -> DataFrame:
    """Return the row count and sigma-clipped statistics for each group. Values must be finite.

    Each pass removes values more than ``sigmas`` sample standard deviations from the mean of the
    remaining values. ``n_rounds`` counts the passes that removed any, up to ``passes``.
    """
    small_groups, large_groups = split_large_groups(
        readings.select(*group_cols, "value"), group_cols, []
    )
    schema = StructType(
        [*readings.select(*group_cols).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    small_stats = apply_to_groups(
        small_groups, group_cols, _clip_group, schema, sigmas=sigmas, passes=passes
    )
    if large_groups is None:
        return small_stats
    large_stats = _clip_large_groups(
        stage_as_parquet(large_groups.select(*group_cols, "value")),
        group_cols,
        sigmas,
        passes,
    )
    return small_stats.unionByName(large_stats.select(*schema.names))


def _clip_group(table: pa.Table, sigmas: float, passes: int) -> pa.Table:
    inliers, n_rounds = table["value"].to_numpy(), 0
    while True:
        is_constant = inliers.min() == inliers.max()
        mean, stddev = (
            (inliers[0], 0.0) if is_constant else (inliers.mean(), inliers.std(ddof=1))
        )
        is_outlier = np.abs(inliers - mean) > sigmas * stddev
        if n_rounds == passes or not is_outlier.any():
            break
        inliers = inliers[~is_outlier]
        n_rounds = n_rounds + 1
    stats = {
        "n": len(table),
        "n_kept": len(inliers),
        "mean_value": mean,
        "stddev_value": stddev,
        "n_rounds": n_rounds,
    }
    return pa.Table.from_pylist([table.slice(0, 1).to_pylist()[0] | stats])


def _clip_large_groups(
    df: DataFrame, group_cols: Sequence[str], sigmas: float, passes: int
) -> DataFrame:
    """Sigma-clip large groups with one distributed aggregation per pass.

    Inliers always form a contiguous range, so the state is one row per group. ``pieces`` bounds
    the number of large groups, which makes that state safe to broadcast.
    """
    value = F.col("value")
    is_constant = F.min(value) == F.max(value)
    aggregates = [
        F.count("*").alias("n_kept"),
        F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("mean_value"),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp(value)).alias("stddev_value"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]

    def is_outlier(name: str) -> Column:
        return F.abs(F.col(name) - F.col("mean_value")) > sigmas * F.col("stddev_value")

    initial_state = df.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.lit(0).alias("n_rounds"), *aggregates
    )
    state = checkpoint(initial_state)
    has_outliers = is_outlier("low") | is_outlier("high")
    for _ in range(passes):
        if state.where(has_outliers).isEmpty():
            break
        clipped = (
            df.join(F.broadcast(state.where(has_outliers)), list(group_cols))
            .where(value.between(F.col("low"), F.col("high")) & ~is_outlier("value"))
            .groupBy(*group_cols, "n", (F.col("n_rounds") + 1).alias("n_rounds"))
            .agg(*aggregates)
        )
        state = checkpoint(state.where(~has_outliers).unionByName(clipped))
    return state
