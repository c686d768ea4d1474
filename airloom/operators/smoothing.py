"""Exponential moving average for irregularly spaced readings, without iterating over rows.

The recurrence ``s = w * s_prev + (1 - w) * value`` with ``w = exp(-gap / tau)`` unrolls to a
weighted sum whose weights decay with age. Decaying every contribution to a common reference time
turns it into a cumulative sum. To stay within the range of a double, time is split into blocks of
``_DECAY_BLOCK_LENGTH`` time constants. Each block has its own reference time and starts from the
decayed totals of the preceding blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airloom.functions.times import to_micros, seconds_between, slot_number
from airloom.operators.timeline import ScanAggregate, Timeline, previous, running
from airloom.sources.folders import stage_as_parquet

_DECAY_BLOCK_LENGTH = 100
# After this many blocks the remaining weight underflows a double.
_LOOKBACK_BLOCKS = 8


def exponential_average(timeline: Timeline, tau_s: float) -> DataFrame:
    """Add ``smoothed`` to readings ordered by ``ts``, seeded with each key's first value."""
    by = timeline.by
    columns = timeline.to_frame().columns
    block_s = tau_s * _DECAY_BLOCK_LENGTH
    scanned = timeline.scan(
        _before=previous("ts"),
        _low=running("value", ScanAggregate.MIN),
        _high=running("value", ScanAggregate.MAX),
    )
    block_id = slot_number("ts", block_s)
    decay_to_block_end = F.exp(
        (F.unix_micros("ts") - (block_id + 1) * to_micros(block_s)) / to_micros(tau_s)
    )
    alpha = F.coalesce(-F.expm1(-seconds_between("_before", "ts") / tau_s), F.lit(1.0))
    contribution_cols = {
        "_era": block_id,
        "_share": alpha * F.col("value") * decay_to_block_end,
    }
    weighted = scanned.transform(lambda df: df.withColumns(contribution_cols))
    running_sums = stage_as_parquet(
        weighted.within("_era").scan(_sum=running("_share")).to_frame()
    )

    block_window = Window.partitionBy(*by).orderBy("_era")
    decayed_totals = [
        F.lag("_total", offset).over(block_window)
        * F.exp(
            _DECAY_BLOCK_LENGTH
            * (F.lag("_era", offset).over(block_window) - F.col("_era"))
        )
        for offset in range(1, _LOOKBACK_BLOCKS + 1)
    ]
    carryover = (
        running_sums.groupBy(*by, "_era")
        .agg(F.sum("_share").alias("_total"))
        .select(
            *by,
            "_era",
            sum(F.zeroifnull(total) for total in decayed_totals).alias("_opening"),
        )
    )
    smoothed = (F.col("_opening") + F.col("_sum")) / decay_to_block_end
    # Clamp so that rounding error cannot push the average outside the range of its inputs.
    clamped = F.least(F.greatest(smoothed, "_low"), "_high")
    return running_sums.join(carryover, [*by, "_era"]).select(
        *columns, clamped.alias("smoothed")
    )
