"""Exact medians and ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from airloom.operators.timeline import (
    Scan,
    Timeline,
    latest,
    overall,
    previous,
    running,
)


def sorted_groups(
    df: DataFrame, by: Sequence[str], value_col: str, row_id: str, **scans: Scan
) -> GroupedData:
    """Group like ``groupBy``, with support for ``exact_median`` on the non-null ``value_col``.

    Spark's built-in median holds a group's values in one task's memory. Here they are ranked by a
    distributed sort, where the numeric ``row_id`` lets even long runs of equal values be split.
    """
    timeline = Timeline.of(df, by, [value_col, row_id])
    ranked = timeline.scan(_rank=running(F.lit(1)), _size=overall(F.lit(1)), **scans)
    return ranked.to_frame().groupBy(*by)


def exact_median(value_col: str) -> Column:
    """Compute the median over ``sorted_groups``, averaging the middle two for even-sized groups."""
    is_middle = F.abs(2 * F.col("_rank") - F.col("_size") - 1) <= 1
    return F.avg(F.when(is_middle, F.col(value_col)))


def with_rank(
    df: DataFrame, by: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank in its group: 1 plus the number of rows with a strictly higher score."""
    keyed = df.withColumns(
        {"_lowness": -F.col(score_col), "_tie": F.xxhash64(*df.columns)}
    )
    numbered = Timeline.of(keyed, by, ["_lowness", "_tie"]).scan(
        _place=running(F.lit(1)), _ahead=previous(score_col)
    )
    is_new_score = ~F.col(score_col).eqNullSafe(F.col("_ahead"))
    ranked = numbered.scan(_rank=latest(F.when(is_new_score, F.col("_place"))))
    return ranked.to_frame().select(
        *df.columns, F.col("_rank").cast("int").alias(rank_col)
    )
