"""Approximate aggregates whose state stays small regardless of row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error of 0.8 percent in at most 16 kB.
_REGISTER_BITS = 14
# A KLL sketch of this width has a rank error below 0.2 percent and uses about 50 kB.
_QUANTILE_SKETCH_WIDTH = 2000


def quantiles(
    column: str, percentiles: Sequence[int], rank_error: float
) -> list[Column]:
    """Build approximate percentile aggregates with aliases such as ``p05`` and ``p95``.

    ``rank_error`` is the maximum error as a fraction of the row count. All estimates come from
    one sketch, so they are monotonic.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(column, fractions, round(1 / rank_error))
    return [
        estimates[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]


def quantile_sketch(column: str) -> Column:
    """Build a mergeable KLL sketch of a double column, for use with ``estimate_quantile``."""
    return F.kll_sketch_agg_double(column, _QUANTILE_SKETCH_WIDTH)


def estimate_quantile(sketch: str, percentile: int) -> Column:
    """Estimate a percentile as one of the sketch's values, with an alias such as ``p95``."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(percentile / 100)).alias(
        f"p{percentile:02d}"
    )


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column. Hashing first ensures empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(column), _REGISTER_BITS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the number of distinct values in a sketch."""
    return F.hll_sketch_estimate(sketch)
