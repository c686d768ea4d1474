"""Count, sum, minimum and maximum over time windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.times import interval, to_micros, slot_start

FLEET_KEY = ("sensor", "metric")
STAT_COLUMNS = ("avg_value", "min_value", "max_value")

# Up to this many windows per reading, replicating it into each is cheaper than a second shuffle.
_MAX_DIRECT_OVERLAP = 3


@dataclass(frozen=True)
class SlidingWindow:
    """End-exclusive windows of ``size_s`` seconds that start at each multiple of ``slide_s``."""

    size_s: float
    slide_s: float

    def of(self, ts_col: str) -> Column:
        """Return the grouping column that assigns a row to each window containing it."""
        return F.window(ts_col, interval(self.size_s), interval(self.slide_s))


FIVE_MINUTES = SlidingWindow(300, 30)
THIRTY_SECONDS = SlidingWindow(30, 10)


def window_end() -> Column:
    """Return the end timestamp that labels a group created with ``SlidingWindow.of``."""
    return F.col("window.end").alias("window_end")


def partial_aggregates(value: Column | str = "value") -> list[Column]:
    """Return count, sum, min and max aggregates that ``merge_partial_aggregates`` can combine."""
    return [
        F.count(value).alias("n"),
        F.sum(value).alias("sum_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return aggregates that merge ``partial_aggregates`` rows, weighting each reading equally."""
    return [
        F.sum("n").alias("n"),
        F.sum("sum_value").alias("sum_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def with_average(summaries: DataFrame) -> DataFrame:
    """Add ``avg_value`` to rows of ``partial_aggregates``."""
    return summaries.withColumn("avg_value", F.try_divide("sum_value", "n"))


def _window_stats(
    df: DataFrame, window: SlidingWindow, by: Sequence[str], aggregates: list[Column]
) -> DataFrame:
    aggregated = df.groupBy(*by, window.of("ts")).agg(*aggregates)
    return with_average(aggregated).select(
        *by, window_end(), "n", "sum_value", *STAT_COLUMNS
    )


def aggregate_panes(
    readings: DataFrame, window: SlidingWindow, by: Sequence[str]
) -> DataFrame:
    """Pre-aggregate into slide-length panes starting at ``ts``. Windows consist of whole panes."""
    return readings.groupBy(*by, slot_start("ts", window.slide_s).alias("ts")).agg(
        *partial_aggregates()
    )


def sliding_stats(
    readings: DataFrame,
    window: SlidingWindow = FIVE_MINUTES,
    by: Sequence[str] = FLEET_KEY,
) -> DataFrame:
    """Compute statistics of ``value`` for each group and non-empty window over ``ts``.

    When windows overlap heavily, readings are pre-aggregated into panes so that only the panes are
    replicated across windows.
    """
    overlap, remainder = divmod(to_micros(window.size_s), to_micros(window.slide_s))
    if remainder or overlap <= _MAX_DIRECT_OVERLAP:
        return _window_stats(readings, window, by, partial_aggregates())
    return _window_stats(
        aggregate_panes(readings, window, by), window, by, merge_partial_aggregates()
    )
