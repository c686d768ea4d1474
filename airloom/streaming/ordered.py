"""Event-time processing for streams: an outlier-resistant watermark and in-order row delivery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.times import to_micros, slot_start
from airloom.streaming.job import StreamJob
from airloom.streaming.steps import Rule, Step, add_micro_batch_query

# 0001-01-01 and 9999-12-31, at midnight UTC.
MIN_TIMESTAMP_US = -62_135_596_800_000_000
MAX_TIMESTAMP_US = 253_402_214_400_000_000

# A device's event-time progress is this quantile of its new timestamps, which ignores outliers.
_TRUSTED_FRACTION = 0.99


def micros_to_timestamp(time_us: int) -> Column:
    """Convert microseconds since the epoch to a timestamp column."""
    return F.timestamp_micros(F.lit(time_us))


@dataclass(frozen=True)
class WatermarkState:
    """The event-time progress of a stream.

    ``newest_us`` is the latest trusted event time. ``settled_us`` is the watermark: rows that
    arrive with an earlier timestamp are late. ``claimed_us`` is the median device progress in the
    latest non-empty step, and ``greatest_us`` is the maximum event time seen, including outliers.
    """

    newest_us: int = MIN_TIMESTAMP_US
    settled_us: int = MIN_TIMESTAMP_US
    claimed_us: int | None = None
    greatest_us: int = MIN_TIMESTAMP_US


@dataclass(frozen=True)
class EventTimeStep(Step):
    """A step that advanced the watermark from ``before`` to ``after``.

    The final step advances it to the maximum timestamp.
    """

    before: WatermarkState
    after: WatermarkState
    oldest_arrival_us: int

    @property
    def since(self) -> Column:
        """The watermark at the end of the previous step."""
        return micros_to_timestamp(self.before.settled_us)

    @property
    def until(self) -> Column:
        """The current watermark. All on-time rows before it have already arrived."""
        return micros_to_timestamp(self.after.settled_us)

    def set_aside(self, table: str, cutoff_us: int) -> None:
        """Write rows older than ``cutoff_us`` to the job's ``<table>_late`` table."""
        if self.oldest_arrival_us < cutoff_us:
            late_df = self.rows.where(F.col("ts") < micros_to_timestamp(cutoff_us))
            self.job.set_aside_late(table, late_df, self.batch_id)


def advance_watermark(step: Step, *, prompt: bool = False) -> EventTimeStep:
    """Advance the watermark from a step's rows, which must have ``device_id`` and ``ts``.

    Event time follows the latest row, so idle sources do not stall it, but is capped at
    ``max_lead_s`` past a time that half of the step's devices have reached. A device reporting
    alone must reach that time in two consecutive steps. With ``prompt``, rows exactly at the
    lateness threshold are also finalised.
    """
    options = step.job.options
    previous_state = WatermarkState(**step.recall_values("clock"))
    ts_us = F.unix_micros("ts")
    device_stats = step.rows.groupBy("device_id").agg(
        F.min(ts_us).alias("oldest"),
        F.max(ts_us).alias("newest"),
        F.percentile_approx(ts_us, [0.5, _TRUSTED_FRACTION], 1000).alias("reached"),
    )
    medians = [F.percentile_approx(F.col("reached")[index], 0.5) for index in (0, 1)]
    batch_stats = device_stats.agg(
        F.count("*"), F.min("oldest"), F.max("newest"), *medians
    )
    n_devices, min_ts_us, max_ts_us, median_ts_us, progress_us = batch_stats.first()

    state = previous_state
    if n_devices:
        reference_us = (
            median_ts_us
            if previous_state.claimed_us is None
            else previous_state.claimed_us
        )
        confirmed_us = progress_us if n_devices > 1 else min(progress_us, reference_us)
        limit_us = max(confirmed_us, previous_state.newest_us) + to_micros(
            options.max_lead_s
        )
        max_seen_us = max(previous_state.greatest_us, max_ts_us)
        if max_ts_us > limit_us and not step.is_last:
            plausible_ts_us = F.when(ts_us <= limit_us, ts_us).otherwise(
                MIN_TIMESTAMP_US
            )
            (max_ts_us,) = step.rows.agg(F.max(plausible_ts_us)).first()
        state = WatermarkState(
            max(previous_state.newest_us, max_ts_us),
            previous_state.settled_us,
            progress_us,
            max_seen_us,
        )

    if step.is_last:
        new_state = replace(
            state, newest_us=state.greatest_us, settled_us=MAX_TIMESTAMP_US
        )
    else:
        delay_us = 0 if step.is_idle else to_micros(options.lateness_s)
        watermark_us = state.newest_us - delay_us + (1 if prompt or step.is_idle else 0)
        new_state = replace(
            state, settled_us=max(previous_state.settled_us, watermark_us)
        )
    step.remember_values("clock", asdict(new_state))
    min_ts_us = min_ts_us if n_devices else MAX_TIMESTAMP_US
    return EventTimeStep(
        **vars(step),
        before=previous_state,
        after=new_state,
        oldest_arrival_us=min_ts_us,
    )


def with_event_time_ordering(
    table: str,
    rule: Callable[[EventTimeStep], None],
    *,
    drop_copies: bool = False,
    prompt: bool = False,
) -> Rule:
    """Wrap ``rule`` to receive each on-time row once, in the step where ``since <= ts < until``.

    Rows that arrive behind the watermark are written to ``<table>_late``.
    """

    def process_step(step: Step) -> None:
        event_step = advance_watermark(step, prompt=prompt)
        ts = F.col("ts")
        event_step.set_aside(table, event_step.before.settled_us)
        buffered_df = event_step.with_recalled("waiting", event_step.rows).where(
            ts >= event_step.since
        )
        if drop_copies and not event_step.is_first:
            buffered_df = buffered_df.distinct()
        rule(
            replace(
                event_step,
                rows=event_step.remember("waiting", buffered_df).where(
                    ts < event_step.until
                ),
            )
        )

    return process_step


def add_ordered_query(
    job: StreamJob,
    table: str,
    stream: DataFrame,
    rule: Callable[[EventTimeStep], None],
    *,
    drop_copies: bool = False,
    prompt: bool = False,
) -> None:
    """Add a query that runs ``rule`` wrapped in ``with_event_time_ordering``."""
    ordered_rule = with_event_time_ordering(
        table, rule, drop_copies=drop_copies, prompt=prompt
    )
    add_micro_batch_query(
        job,
        table,
        stream,
        ordered_rule,
        lambda df: df.distinct() if drop_copies else df,
    )


def to_heartbeats_unless(df: DataFrame, condition: Column) -> DataFrame:
    """Convert rows that do not match ``condition`` to heartbeats that only advance the watermark.

    A heartbeat keeps ``device_id``, has ``ts`` truncated to the second, and is null elsewhere.
    """
    value_columns = [name for name in df.columns if name not in ("device_id", "ts")]
    ts = F.when(condition, F.col("ts")).otherwise(slot_start("ts", 1))
    return df.withColumns(
        {"ts": ts, **{name: F.when(condition, F.col(name)) for name in value_columns}}
    )
