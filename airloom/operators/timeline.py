"""Skew-tolerant window functions that stay parallel regardless of how many rows a key has.

Small groups use an ordinary Spark window. Large groups are split into chunks (see ``pieces``). Each
chunk runs the same window and is joined to one row of aggregates covering the rest of its group::

    changes = (
        Timeline.of(flags, by=["device_id"], order=["ts", "seq"])
        .scan(before=previous("flag"))
        .where(~F.col("flag").eqNullSafe(F.col("before")))
        .to_frame()
    )

Chained scans share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airloom.operators.pieces import CHUNK_COLUMN, split_large_groups
from airloom.sources.folders import stage_as_parquet

Transform = Callable[[DataFrame], DataFrame]


class ScanAggregate(Enum):
    """The aggregate function a scan applies to its frame. Nulls are ignored."""

    NEAREST = auto()
    SUM = auto()
    MIN = auto()
    MAX = auto()


class ScanFrame(Enum):
    """The window frame of a scan, relative to the current row."""

    BEFORE = auto()
    SO_FAR = auto()
    NEXT = auto()
    ONWARD = auto()
    ALL = auto()


@dataclass(frozen=True)
class Scan:
    """Specification of one window column to compute over a timeline."""

    value: Column | str
    fold: ScanAggregate
    reach: ScanFrame


def previous(value: Column | str) -> Scan:
    """The last non-null value before the current row."""
    return Scan(value, ScanAggregate.NEAREST, ScanFrame.BEFORE)


def latest(value: Column | str) -> Scan:
    """The last non-null value up to and including the current row."""
    return Scan(value, ScanAggregate.NEAREST, ScanFrame.SO_FAR)


def following(value: Column | str) -> Scan:
    """The next row's value, which must not be null."""
    return Scan(value, ScanAggregate.NEAREST, ScanFrame.NEXT)


def before(value: Column | str, aggregate: ScanAggregate = ScanAggregate.SUM) -> Scan:
    """The sum, minimum or maximum of all preceding rows."""
    return Scan(value, aggregate, ScanFrame.BEFORE)


def running(value: Column | str, aggregate: ScanAggregate = ScanAggregate.SUM) -> Scan:
    """The sum, minimum or maximum up to and including the current row."""
    return Scan(value, aggregate, ScanFrame.SO_FAR)


def remaining(
    value: Column | str, aggregate: ScanAggregate = ScanAggregate.SUM
) -> Scan:
    """The sum, minimum or maximum from the current row to the end of the group."""
    return Scan(value, aggregate, ScanFrame.ONWARD)


def overall(value: Column | str, aggregate: ScanAggregate = ScanAggregate.SUM) -> Scan:
    """The sum, minimum or maximum over the whole group."""
    return Scan(value, aggregate, ScanFrame.ALL)


def merge_aggregates(
    aggregate: ScanAggregate, nearer: Column, farther: Column
) -> Column:
    """Merge the partial aggregates of two row ranges, either of which may be null."""
    if aggregate is ScanAggregate.SUM:
        return F.coalesce(nearer + farther, nearer, farther)
    return {
        ScanAggregate.NEAREST: F.coalesce,
        ScanAggregate.MIN: F.least,
        ScanAggregate.MAX: F.greatest,
    }[aggregate](nearer, farther)


_AGGREGATES = {
    ScanAggregate.SUM: F.sum,
    ScanAggregate.MIN: F.min,
    ScanAggregate.MAX: F.max,
}


def _to_window_expression(
    scan: Scan, window: WindowSpec, order: Sequence[str], own_row: bool = True
) -> Column:
    """Build a scan's window expression. Frames only grow, so Spark runs them in linear time."""
    if scan.reach is ScanFrame.NEXT:
        return F.lead(scan.value).over(window.orderBy(*order))
    if scan.fold is ScanAggregate.NEAREST:
        agg_expr = F.last(scan.value, ignorenulls=True)
    else:
        agg_expr = _AGGREGATES[scan.fold](scan.value)
    if scan.reach is ScanFrame.ALL:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return agg_expr.over(unbounded_window.orderBy(*order))
    direction = F.desc if scan.reach is ScanFrame.ONWARD else F.asc
    frame_end = (
        Window.currentRow if own_row and scan.reach is not ScanFrame.BEFORE else -1
    )
    ordered_window = window.orderBy(*map(direction, order))
    return agg_expr.over(
        ordered_window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _summarise_chunk(scan: Scan, order: Sequence[str]) -> Column:
    """Return the partial aggregate that a chunk contributes to the scans of other chunks."""
    if scan.fold is not ScanAggregate.NEAREST:
        return _AGGREGATES[scan.fold](scan.value)
    boundary_agg = F.min_by if scan.reach is ScanFrame.NEXT else F.max_by
    return boundary_agg(scan.value, F.when(F.isnotnull(scan.value), F.struct(*order)))


def _scan_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    return df.withColumns(
        {
            name: _to_window_expression(scan, window, order)
            for name, scan in scans.items()
        }
    )


def _scan_within_chunks(
    df: DataFrame, by: Sequence[str], order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    # One key's rows compress so well that size-based partition coalescing would merge the chunks.
    # A fixed partition count prevents that, and adds no shuffle if the partitioning already matches.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _scan_groups(
        df.repartition(num_partitions, CHUNK_COLUMN), [*by, CHUNK_COLUMN], order, scans
    )


def _scan_across_chunks(
    df: DataFrame, by: Sequence[str], order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Scan within each chunk, then merge the result with the same scans over chunk summaries."""
    summaries = df.groupBy(*by, CHUNK_COLUMN).agg(
        *[_summarise_chunk(scan, order).alias(name) for name, scan in scans.items()]
    )
    # Without key columns, an always-true expression avoids Spark's unpartitioned window warning.
    key_window = Window.partitionBy(*by or [F.col(CHUNK_COLUMN) >= 0])
    carryover_cols = [
        _to_window_expression(
            replace(scan, value=name), key_window, [CHUNK_COLUMN], own_row=False
        ).alias(name)
        for name, scan in scans.items()
    ]
    carryover = summaries.select(
        F.struct(*by, CHUNK_COLUMN).alias("_of"),
        F.struct(*carryover_cols).alias("_outside"),
        F.count("*").over(key_window).alias("_pieces"),
    )
    # Only chunks next to a split point remain, so the broadcast has at most 2 * MAX_CUTS rows.
    carryover = F.broadcast(carryover.where(F.col("_pieces") > 1))

    def merge_carryover(name: str, scan: Scan) -> Column:
        local = F.col(name)
        carried = F.col("_outside")[name]
        return (
            F.coalesce(carried, local)
            if scan.reach is ScanFrame.ALL
            else merge_aggregates(scan.fold, local, carried)
        )

    return (
        _scan_within_chunks(df, by, order, scans)
        .join(carryover, F.struct(*by, CHUNK_COLUMN) == F.col("_of"), "left")
        .withColumns(
            {name: merge_carryover(name, scan) for name, scan in scans.items()}
        )
        .drop(*carryover.columns)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by the columns ``by`` and ordered within each group by the columns ``order``."""

    by: tuple[str, ...]
    order: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> Timeline:
        """Build a timeline. This samples ``df`` eagerly, so apply expensive transforms afterwards.

        Large groups are staged because each scan reads them twice. As a result, ``df`` is read at
        most three times, regardless of how many scans follow.
        """
        small_groups, large_groups = split_large_groups(df, by, order)
        return cls(
            tuple(by),
            tuple(order),
            small_groups,
            None if large_groups is None else stage_as_parquet(large_groups),
        )

    def to_frame(self) -> DataFrame:
        """Return all rows as one DataFrame, including any added columns."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(CHUNK_COLUMN))
        )

    def transform(
        self, func: Transform, large_group_func: Transform | None = None
    ) -> Timeline:
        """Apply a column-preserving transform. Large groups use ``large_group_func`` if given."""
        large_groups = (
            None if self.long is None else (large_group_func or func)(self.long)
        )
        return replace(self, short=func(self.short), long=large_groups)

    def where(self, condition: Column) -> Timeline:
        """Filter rows by a condition."""
        return self.transform(lambda df: df.where(condition))

    def within(self, period_col: str) -> Timeline:
        """Restart all scans when ``period_col`` changes. It must be non-decreasing within a key."""
        return replace(self, by=(*self.by, period_col))

    def scan(self, **scans: Scan) -> Timeline:
        """Add one column for each named scan."""
        return self.transform(
            lambda small_groups: _scan_groups(small_groups, self.by, self.order, scans),
            lambda large_groups: _scan_across_chunks(
                large_groups, self.by, self.order, scans
            ),
        )

    def neighbourhoods(self, value_col: str, radius: int, output_col: str) -> Timeline:
        """Add an array of the values from ``radius`` rows before to ``radius`` rows after."""

        def with_neighbourhood(df: DataFrame, *extra_keys: str) -> DataFrame:
            window = Window.partitionBy(*self.by, *extra_keys).orderBy(*self.order)
            neighbourhood = F.collect_list(value_col).over(
                window.rowsBetween(-radius, radius)
            )
            return df.withColumn(output_col, neighbourhood)

        def with_chunked_neighbourhood(df: DataFrame) -> DataFrame:
            """Handle rows near chunk boundaries separately, using only their key's boundary rows."""
            position_scans = {"_rank": running(F.lit(1)), "_size": overall(F.lit(1))}
            ranked = _scan_within_chunks(df, self.by, self.order, position_scans)
            edge_distance = F.least(F.col("_rank") - 1, F.col("_size") - F.col("_rank"))
            interior = with_neighbourhood(ranked, CHUNK_COLUMN).where(
                edge_distance >= radius
            )
            boundary = with_neighbourhood(
                ranked.where(edge_distance < 2 * radius)
            ).where(edge_distance < radius)
            return interior.unionByName(boundary).drop(*position_scans)

        return self.transform(with_neighbourhood, with_chunked_neighbourhood)
