"""Mitigate data skew by splitting large groups into chunks that fit in one task.

A window or grouped function sends all rows of a key to one task, and one busy device can account
for a third of a table. Fixed time buckets do not help, because the skew comes from a high event
rate rather than a long history. Instead, a small sample identifies the hot keys and their chunk
boundaries.

The sample only affects how work is distributed: a scan gives the same results for any boundaries.
They are embedded in the plan as literals, so a retried task assigns each row to the same chunk.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, TimestampType

from airloom.sources.folders import cached, stage_as_parquet

CHUNK_COLUMN = "_piece"
GROUP_ROWS_SETTING = "spark.airloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 400_000

# Maximum number of chunk boundaries; beyond it, chunks grow instead. Any table with one row per
# chunk or per large group is therefore small enough to broadcast at any scale.
MAX_CUTS = 32_768

# Number of sampled rows and of chunks for a group at the size limit.
_SAMPLES_PER_GROUP = 512
_CHUNKS_PER_GROUP = 4
# A group with fewer sampled rows is faster to process unsplit, whatever its share of the data.
_MIN_SAMPLES = 16
_SAMPLES_PER_BOUNDARY = 32
# Row capacity of a sort-only task, as a multiple of the group size limit.
_GROUPS_PER_TASK = 5


def max_group_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows of one group that a task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def repartition_groups(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition many small groups on ``by``, scaling the partition count with the row count.

    Counts ``rows`` eagerly. An aggregation on ``by`` then runs entirely after this shuffle.
    Otherwise Spark aggregates map-side, where a task holds every group in its input split.
    """
    spark = rows.sparkSession
    n_partitions = math.ceil(rows.count() / (_GROUPS_PER_TASK * max_group_rows(spark)))
    return rows.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *by
    )


class ChunkedGroups(NamedTuple):
    """Rows of the small groups (``short``) and of the large groups (``long``), if any.

    ``long`` has a ``CHUNK_COLUMN`` column, which is non-decreasing in each group's sort order.
    """

    short: DataFrame
    long: DataFrame | None


def split_large_groups(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> ChunkedGroups:
    """Isolate the large groups of ``by`` and chunk them by ``order``. Eagerly reads ``rows`` once.

    A group is large if it is too big for one task or well over one core's share of all rows.
    Boundaries use the leading numeric and timestamp columns of ``order``, so rows that tie on all
    of those stay in the same chunk.
    """
    position_cols = _position(rows, by, order)
    boundaries = _find_chunk_boundaries(rows, position_cols)
    if not boundaries:
        return ChunkedGroups(rows, None)
    positioned = rows.withColumn("_position", F.struct(*position_cols))
    hot_keys = ", ".join(dict.fromkeys(f"{boundary.key}L" for boundary in boundaries))
    is_hot_key = F.expr(f"_position.key IN ({hot_keys})")
    chunked = _assign_chunk_ids(positioned.where(is_hot_key), boundaries)
    return ChunkedGroups(
        positioned.where(~is_hot_key).drop("_position"), chunked.drop("_position")
    )


def _position(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> list[Column]:
    """Build a numeric global sort key: the group key's hash, then the leading order columns."""
    position_cols = [F.xxhash64(*by, F.lit(0)).alias("key")]
    for index, name in enumerate(order):
        data_type = rows.schema[name].dataType
        if not isinstance(data_type, NumericType | TimestampType):
            break
        numeric_col = (
            F.unix_micros(name) if isinstance(data_type, TimestampType) else F.col(name)
        )
        position_cols.append(numeric_col.alias(f"order{index}"))
    return position_cols


def _find_chunk_boundaries(rows: DataFrame, position_cols: list[Column]) -> list[Row]:
    """Return the sorted positions at which a new chunk starts."""
    spark = rows.sparkSession
    max_samples = min(max_group_rows(spark), _SAMPLES_PER_GROUP)
    # PySpark ignores the seed unless the fraction is also passed as a keyword argument.
    sampled_rows = rows.sample(fraction=max_samples / max_group_rows(spark), seed=1)
    with cached(sampled_rows.select(*position_cols).dropna()) as sample:
        key_counts = sample.groupBy("key").count()
        total, max_count = (
            key_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        skew_threshold = int(1.5 * total / spark.sparkContext.defaultParallelism)
        max_samples = min(max_samples, max(skew_threshold, _MIN_SAMPLES))
        if max_count <= max_samples:
            return []
        hot_keys = key_counts.where(F.col("count") > max_samples)
        return _select_boundaries(sample, hot_keys, max_samples // _CHUNKS_PER_GROUP)


def _select_boundaries(
    sample: DataFrame, hot_keys: DataFrame, stride: int
) -> list[Row]:
    """Select every ``stride``-th sampled position per hot key, or fewer to respect ``MAX_CUTS``."""
    (total,) = hot_keys.agg(F.sum("count")).first()
    # Downsample so that even the hottest key's sample is small enough for the window below.
    fraction = min(1.0, MAX_CUTS * _SAMPLES_PER_BOUNDARY / total)
    hot_sample = sample.join(hot_keys, "key", "left_semi")
    if fraction < 1:
        hot_sample = stage_as_parquet(hot_sample.sample(fraction=fraction, seed=2))
        total = hot_sample.count()
    stride = int(max(fraction * stride, total / MAX_CUTS)) + 1
    window = Window.partitionBy("key").orderBy(*sample.columns)
    boundaries = (
        hot_sample.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") % stride == 0)
        .drop("rank")
    )
    return sorted(set(boundaries.collect()))[:MAX_CUTS]


def _assign_chunk_ids(rows: DataFrame, boundaries: list[Row]) -> DataFrame:
    """Assign each row a chunk id: the number of boundaries at or before its position.

    This is a binary search with one projection per step, which Spark compiles through codegen.
    """
    positions = [boundary.asDict() for boundary in boundaries]
    position_type = rows.schema["_position"].dataType.toNullable()
    rows = rows.withColumns(
        {CHUNK_COLUMN: F.lit(0), "_position": F.col("_position").cast(position_type)}
    )
    for bit in reversed(range(len(positions).bit_length())):
        midpoints = F.lit(json.dumps(positions[(1 << bit) - 1 :: 2 << bit]))
        in_upper_half = F.get(
            F.from_json(midpoints, ArrayType(position_type)), CHUNK_COLUMN
        ) <= F.col("_position")
        rows = rows.withColumn(
            CHUNK_COLUMN,
            2 * F.col(CHUNK_COLUMN) + F.when(in_upper_half, 1).otherwise(0),
        )
    return rows
