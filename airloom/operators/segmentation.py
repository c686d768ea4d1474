"""Binary segmentation: recursively split a series where that most reduces its squared error.

A series that fits in one task is segmented in memory. Larger series are split across the cluster
using running sums, one level per pass, until the segments fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.functions.times import floor_div
from airloom.operators.pieces import MAX_CUTS, max_group_rows
from airloom.operators.tasks import apply_to_groups
from airloom.operators.timeline import Timeline, running
from airloom.sources.folders import stage_as_parquet

_RESULT_SCHEMA = "first_seq bigint, start_ts timestamp, end_ts timestamp, n bigint, mean_value double"


@dataclass(frozen=True)
class SplitCriteria:
    """A split must leave ``min_rows`` per side and reduce squared error by over ``min_gain``."""

    min_rows: int
    min_gain: float


def _split_gain(n_left, sum_left, n, total):
    """Compute a split's reduction in squared error, for arrays or columns of doubles.

    This formulation makes equally good splits of integer values tie exactly.
    """
    imbalance = n * sum_left - n_left * total
    return imbalance * imbalance / (n * (n_left * (n - n_left)))


def segment(readings: DataFrame, by: Sequence[str], rule: SplitCriteria) -> DataFrame:
    """Segment each group's series, ordered by ``ts`` and ``seq``, returning one row per segment."""
    timeline = Timeline.of(
        readings.select(*by, "ts", "seq", "value"), by, ["ts", "seq"]
    )
    schema = StructType(
        [*readings.select(*by).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )

    def segment_in_memory(df: DataFrame, *group_cols: str) -> DataFrame:
        series = df.select(*group_cols, "ts", "seq", "value")
        return apply_to_groups(series, group_cols, _segment_curve, schema, rule=rule)

    small_group_segments = segment_in_memory(timeline.short, *by)
    if timeline.long is None:
        return small_group_segments
    running_sums = timeline.scan(place=running(F.lit(1)), sum=running("value"))
    segmented_rows = _split_oversized_segments(
        stage_as_parquet(running_sums.long), by, rule
    )
    final_segments = (
        segmented_rows.where(F.col("final"))
        .groupBy(*by, "after")
        .agg(
            F.min_by("seq", "place").alias("first_seq"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n"),
            F.avg("value").alias("mean_value"),
        )
    )
    refined_segments = segment_in_memory(
        segmented_rows.where(~F.col("final")), *by, "after"
    )
    return small_group_segments.unionByName(refined_segments).unionByName(
        final_segments.drop("after")
    )


def _split_oversized_segments(
    df: DataFrame, by: Sequence[str], rule: SplitCriteria
) -> DataFrame:
    """Assign each row a segment: positions (``after``, ``through``], ``final`` if unsplittable."""
    max_rows = max(
        max_group_rows(df.sparkSession), df.count() // MAX_CUTS, 2 * rule.min_rows
    )
    after = F.col("after")
    through = F.col("through")
    position = F.col("place")
    needs_split = ~F.col("final") & (through - after > max_rows)

    def join_segment_rows(segments: DataFrame) -> DataFrame:
        blocks = F.explode(
            F.sequence(floor_div(after + 1, max_rows), floor_div(through, max_rows))
        )
        bucketed = df.withColumn("block", floor_div(position, max_rows))
        joined = bucketed.join(segments.withColumn("block", blocks), [*by, "block"])
        return joined.where(position.between(after + 1, through))

    def build_segment(start_col: str, end_col: str, is_final: bool) -> Column:
        return F.struct(
            F.col(start_col).alias("after"),
            F.col(f"sum_{start_col}").alias("sum_after"),
            F.col(end_col).alias("through"),
            F.col(f"sum_{end_col}").alias("sum_through"),
            F.lit(is_final).alias("final"),
        )

    initial_segments = df.groupBy(*by).agg(
        F.lit(0).cast("long").alias("after"),
        F.lit(0.0).alias("sum_after"),
        F.max(position).alias("through"),
        F.max_by("sum", position).alias("sum_through"),
        F.lit(False).alias("final"),
    )
    gain = _split_gain(
        (position - after).cast("double"),
        F.col("sum") - F.col("sum_after"),
        (through - after).cast("double"),
        F.col("sum_through") - F.col("sum_after"),
    )
    children = F.array(
        build_segment("after", "cut", False), build_segment("cut", "through", False)
    )
    unsplit = F.array(build_segment("after", "through", True))

    segments = stage_as_parquet(initial_segments)
    while not segments.where(needs_split).isEmpty():
        best_splits = (
            join_segment_rows(segments.where(needs_split))
            .where(position.between(after + rule.min_rows, through - rule.min_rows))
            .groupBy(*segments.columns)
            .agg(F.min(F.struct((-gain).alias("loss"), position, "sum")).alias("best"))
            .withColumns({"cut": F.col("best.place"), "sum_cut": F.col("best.sum")})
        )
        next_segments = F.when(-F.col("best.loss") > rule.min_gain, children).otherwise(
            unsplit
        )
        segments = stage_as_parquet(
            segments.where(~needs_split).unionByName(
                best_splits.select(*by, F.inline(next_segments))
            )
        )
    return join_segment_rows(segments)


def _segment_curve(table: pa.Table, rule: SplitCriteria) -> pa.Table:
    table = table.sort_by([("ts", "ascending"), ("seq", "ascending")])
    values = table["value"].to_numpy()
    starts, stack = [], [(0, len(values))]
    while stack:
        start, end = stack.pop()
        sums = np.cumsum(values[start:end])
        n_left = np.arange(rule.min_rows, end - start - rule.min_rows + 1)
        gains = _split_gain(
            n_left.astype(float), sums[n_left - 1], float(end - start), sums[-1]
        )
        if len(gains) and gains.max() > rule.min_gain:
            split_idx = start + n_left[gains.argmax()]
            stack += [(split_idx, end), (start, split_idx)]
        else:
            starts.append(start)
    sizes = np.diff([*starts, len(values)])
    return (
        table.take(starts)
        .rename_columns({"seq": "first_seq", "ts": "start_ts"})
        .append_column("end_ts", table["ts"].take(starts + sizes - 1))
        .append_column("n", pa.array(sizes))
        .append_column("mean_value", pa.array(np.add.reduceat(values, starts) / sizes))
    )
