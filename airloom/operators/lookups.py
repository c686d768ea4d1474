"""As-of joins and trailing-window aggregates without a range join.

A range join pairs each row with all rows in its range, which is quadratic for a high-volume device.
These operators instead union both sides into one timeline and scan it, so they cost one sort
regardless of data density. Both sides need the key columns and ``ts``. The id arguments name
numeric columns that break ties between rows with the same timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.times import to_micros, slot_number
from airloom.operators.timeline import (
    ScanAggregate,
    Timeline,
    merge_aggregates,
    latest,
    remaining,
    running,
)

TRAILING_SPAN_S = 300.0

# Sort order at equal timestamps: lookup values, probe rows, then values leaving the window.
_VALUE, _PROBE, _LEAVING = 0, 1, 2


def get_latest_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in by]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")
    return df.groupBy(*by).agg(latest_row).select(*by, "_last.*").select(*df.columns)


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return each labelled snapshot's ``actual`` occupancy, or null if its labels conflict."""
    consensus = F.when(F.min("occupied") == F.max("occupied"), F.min("occupied"))
    return labels.groupBy("snapshot_id").agg(consensus.alias("actual"))


def as_of_join(
    probes: DataFrame,
    lookup_df: DataFrame,
    by: Sequence[str],
    values: Mapping[str, Column],
    *,
    probe_id: str,
    mark_id: str,
    forward: bool = False,
) -> DataFrame:
    """Join each probe to the ``values`` of its key's latest lookup row at or before its timestamp.

    Ties go to the highest ``mark_id``. Each value is looked up independently, ignoring nulls.
    With ``forward``, the earliest lookup row at or after the probe's timestamp is used instead.
    """
    sort_time = -F.unix_micros("ts") if forward else F.unix_micros("ts")

    def sort_columns(side: int, id_col: str) -> list[Column]:
        return [
            sort_time.alias("_at"),
            F.lit(side).alias("_side"),
            F.col(id_col).alias("_tie"),
        ]

    value_cols = [value.alias(name) for name, value in values.items()]
    merged = probes.select("*", *sort_columns(_PROBE, probe_id)).unionByName(
        lookup_df.select(*by, *value_cols, *sort_columns(_VALUE, mark_id)),
        allowMissingColumns=True,
    )
    order = ("_at", "_side", "_tie")
    scanned = Timeline.of(merged, by, order).scan(
        **{name: latest(name) for name in values}
    )
    return scanned.where(F.col("_side") == _PROBE).to_frame().drop(*order)


def with_trailing_aggregates(
    probes: DataFrame,
    samples: DataFrame,
    by: Sequence[str],
    span_s: float,
    aggregates: Mapping[str, tuple[Column, ScanAggregate]],
    *,
    row_id: str,
    later_ties: bool = True,
) -> DataFrame:
    """Aggregate the samples with each probe's key over a trailing window of ``span_s`` seconds.

    Both bounds are inclusive, but samples with the probe's timestamp and a higher id count only if
    ``later_ties`` is set. Aggregates are null for an empty window. Time is bucketed into blocks of
    one span, so a window is a prefix of the probe's block plus a suffix of the previous block. Each
    sample is replicated to cover both cases. Nothing is subtracted, so an outlier cannot reduce the
    precision of windows that exclude it. If ``probes`` is ``samples``, it is scanned only once.
    """
    block = slot_number("ts", span_s)
    sort_cols = [
        F.pmod(F.unix_micros("ts"), F.lit(to_micros(span_s))).alias("_offset"),
        F.col(row_id).alias("_tie"),
    ]
    value_cols = [value.alias(name) for name, (value, _) in aggregates.items()]

    def explode_sides(*sides: int) -> Column:
        copies = [
            F.struct(
                (block + int(side == _LEAVING)).alias("_block"),
                F.lit(side).alias("_side"),
            )
            for side in sides
        ]
        return F.inline(F.array(*copies))

    if probes is samples:
        merged = probes.select(
            "*", *value_cols, *sort_cols, explode_sides(_VALUE, _PROBE, _LEAVING)
        )
    else:
        sample_rows = samples.select(
            *by, *value_cols, *sort_cols, explode_sides(_VALUE, _LEAVING)
        )
        probe_rows = probes.select("*", *sort_cols, explode_sides(_PROBE))
        merged = probe_rows.unionByName(sample_rows, allowMissingColumns=True)
    order = ["_offset", "_side", "_tie"]
    if not later_ties:
        merged = merged.withColumn("_leaves", (F.col("_side") == _LEAVING).cast("int"))
        order = ["_offset", "_leaves", "_tie", "_side"]

    scans, result_cols = {}, []
    for name, (_, aggregate) in aggregates.items():
        prefix_col = f"_own_{name}"
        suffix_col = f"_earlier_{name}"
        scans[prefix_col] = running(
            F.when(F.col("_side") == _VALUE, F.col(name)), aggregate
        )
        scans[suffix_col] = remaining(
            F.when(F.col("_side") == _LEAVING, F.col(name)), aggregate
        )
        result_cols.append(
            merge_aggregates(aggregate, F.col(prefix_col), F.col(suffix_col)).alias(
                name
            )
        )

    scanned = Timeline.of(merged, [*by, "_block"], order).scan(**scans)
    return (
        scanned.where(F.col("_side") == _PROBE)
        .to_frame()
        .select(*probes.columns, *result_cols)
    )


def with_trailing_mean(
    probes: DataFrame,
    readings: DataFrame,
    by: Sequence[str],
    span_s: float = TRAILING_SPAN_S,
    *,
    row_id: str = "seq",
    later_ties: bool = True,
) -> DataFrame:
    """Add the count ``n`` and unweighted ``mean_value`` of the readings in each probe's window."""
    aggregates = {
        "n": (F.lit(1), ScanAggregate.SUM),
        "_sum": (F.col("value"), ScanAggregate.SUM),
    }
    totals = with_trailing_aggregates(
        probes, readings, by, span_s, aggregates, row_id=row_id, later_ties=later_ties
    )
    return totals.withColumn("mean_value", F.col("_sum") / F.col("n")).drop("_sum")
