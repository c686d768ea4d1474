"""Operators over adjacent rows: flags, state changes, consecutive hits, runs and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.series import (
    CO2_LIMIT_PPM,
    PROXIMITY_LIMIT,
    NO,
    SERIES_KEY,
    YES,
    flag_of,
    is_proximity_hit,
)
from airloom.functions.times import seconds_between, add_seconds
from airloom.operators.pieces import repartition_groups
from airloom.operators.timeline import Timeline, following, previous, running
from airloom.sources.broker import RECORD_ID

ARRIVAL_ORDER = ("received_at", "delivery_id")
PAIR_WITHIN_S = 10.0
PAIR_COLUMNS = ("first_ts", "second_ts", "first_value", "second_value")


def with_threshold_flag(
    readings: DataFrame, threshold: float = CO2_LIMIT_PPM
) -> DataFrame:
    """Add ``flag``: ``yes`` where ``value`` is strictly above the threshold, otherwise ``no``."""
    return readings.withColumn("flag", flag_of(F.col("value"), threshold))


def mark_hits(readings: DataFrame, threshold: float = PROXIMITY_LIMIT) -> DataFrame:
    """Add ``hit``. Non-hits are retained because they separate otherwise consecutive hits."""
    return readings.withColumn("hit", is_proximity_hit(threshold))


def detect_state_changes(timeline: Timeline, state_col: str = "flag") -> Timeline:
    """Keep each key's first row and every state change, adding ``previous_<state_col>``."""
    previous_col = f"previous_{state_col}"
    return timeline.scan(**{previous_col: previous(state_col)}).where(
        ~F.col(state_col).eqNullSafe(F.col(previous_col))
    )


def hysteresis_action(set_threshold: float, clear_threshold: float) -> Column:
    """Return ``yes`` if ``value`` sets the flag, ``no`` if it clears it, or null in between."""
    if clear_threshold > set_threshold:
        raise ValueError("the flag cannot clear above the level that raises it")
    return F.when(F.col("value") > set_threshold, YES).when(
        F.col("value") <= clear_threshold, NO
    )


def detect_hysteresis_changes(timeline: Timeline, action: Column) -> DataFrame:
    """Return each key's first row and every change of ``flag``, which is initially cleared."""
    scanned = timeline.scan(_verdict=previous(action), _last_ts=previous("ts"))
    previous_flag = F.coalesce("_verdict", F.lit(NO))
    flags = scanned.to_frame().withColumn("flag", F.coalesce(action, previous_flag))
    changes = flags.where(F.col("_last_ts").isNull() | (F.col("flag") != previous_flag))
    return changes.drop("_verdict", "_last_ts")


def deduplicate_readings(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate by series and ``ts``, keeping the highest ``seq`` and its ``value``.

    ``aggregates`` adds columns computed over all duplicates. Eagerly counts ``readings`` to size
    the partitions.
    """
    # The grouping key is almost unique. A struct aggregate makes Spark use sort aggregation, which
    # needs less memory than hashing, and putting the timestamp first avoids most string comparisons.
    dedup_key = ["ts", *SERIES_KEY]
    deduplicated = (
        repartition_groups(readings, dedup_key)
        .groupBy(*dedup_key)
        .agg(
            F.max_by(F.struct("seq", "value"), "seq").alias("_last"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return deduplicated.select(*SERIES_KEY, "ts", "_last.*", *aggregates)


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery of each broker record, using map-side partial aggregation."""
    non_key_cols = [name for name in deliveries.columns if name not in RECORD_ID]
    earliest = F.min_by(F.struct(*non_key_cols), F.struct(*ARRIVAL_ORDER)).alias(
        "_first"
    )
    return deliveries.groupBy(*RECORD_ID).agg(earliest).select(*RECORD_ID, "_first.*")


def find_consecutive_hits(
    timeline: Timeline, within_s: float = PAIR_WITHIN_S
) -> DataFrame:
    """Return hits whose next row is a hit less than ``within_s`` later. Pairs may overlap.

    Adds ``PAIR_COLUMNS`` and a ``second`` struct that includes the next row's ordering columns.
    """
    with_next = timeline.scan(
        second=following(F.struct("hit", "value", *timeline.order))
    )
    is_within_interval = F.col("second.ts") < add_seconds("ts", within_s)
    pairs = with_next.where(
        F.col("hit") & F.col("second.hit") & is_within_interval
    ).to_frame()
    source_cols = map(F.col, ("ts", "second.ts", "value", "second.value"))
    return pairs.withColumns(dict(zip(PAIR_COLUMNS, source_cols, strict=True)))


def deduplicate_by_timestamp(timeline: Timeline) -> Timeline:
    """Keep the last row per key and ``ts``, so that a resent reading replaces the original."""
    scanned = timeline.scan(_next_ts=following("ts"))
    deduplicated = scanned.where(~F.col("ts").eqNullSafe(F.col("_next_ts")))
    return deduplicated.transform(lambda df: df.drop("_next_ts"))


def assign_run_ids(
    timeline: Timeline, is_run_start: Column, output_col: str = "run"
) -> Timeline:
    """Add a run ID, computed as the cumulative count of run starts within each key."""
    return timeline.scan(**{output_col: running(is_run_start.cast("int"))})


def aggregate_active_runs(
    timeline: Timeline, is_active: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate each maximal run of consecutive active rows in a timeline ordered by ts and seq.

    Returns one row per run with the key, ``first_seq``, ``start_ts``, ``n`` and ``aggregates``.
    ``end_ts`` is the timestamp of the inactive row that ends the run. Both ``end_ts`` and
    ``duration_s`` are null for runs that are still open.
    """
    # Gaps and islands: rows in the same run have the same number of preceding inactive rows.
    scanned = timeline.scan(
        _run=running((~is_active).cast("int")),
        _next=following(F.struct("ts", is_active.alias("active"))),
    )
    runs = scanned.to_frame().where(is_active).groupBy(*timeline.by, "_run")
    run_stats = runs.agg(
        F.min_by("seq", F.struct(*timeline.order)).alias("first_seq"),
        F.min("ts").alias("start_ts"),
        F.max(F.when(~F.col("_next.active"), F.col("_next.ts"))).alias("end_ts"),
        F.count("*").alias("n"),
        *aggregates,
    )
    return run_stats.withColumn(
        "duration_s", seconds_between("start_ts", "end_ts")
    ).drop("_run")
