"""Downsampling that drops readings recoverable by linear interpolation (Douglas-Peucker).

Starting from a series' endpoints, each segment that exceeds the error tolerance is split at the
reading with the largest error. A small series is processed in one task (see ``polylines``). For a
large one, each Spark aggregation pass splits all such segments until they fit into tasks. On a
periodic series each pass would split off only one period, so the passes are capped at the number
that balanced splits would need, and segments that are still too large are downsampled chunk by
chunk. Chunk endpoints are not retained; instead, segments that cross chunk boundaries are checked
and split as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.operators.pieces import CHUNK_COLUMN, max_group_rows
from airloom.operators.polylines import thin_between_ends, thin_series
from airloom.operators.tasks import apply_to_groups
from airloom.operators.timeline import ScanAggregate, Timeline, latest, remaining
from airloom.sources.folders import stage_as_parquet


def downsample(timeline: Timeline, tolerance_col: str) -> DataFrame:
    """Downsample so that each dropped reading's interpolation error is within ``tolerance_col``.

    Timestamps must be unique within a key.
    """
    by = list(timeline.by)
    schema = timeline.to_frame().drop(tolerance_col).schema
    return timeline.transform(
        lambda small_groups: apply_to_groups(
            small_groups, by, thin_series, schema, allowed_error=tolerance_col
        ),
        lambda large_groups: _downsample_large_groups(
            stage_as_parquet(large_groups), by, tolerance_col
        ).select(*schema.names),
    ).to_frame()


def _point() -> Column:
    return F.struct("ts", "value")


def _downsample_large_groups(
    df: DataFrame, by: list[str], tolerance_col: str
) -> DataFrame:
    join_key = [*by, "ts"]
    endpoints = stage_as_parquet(
        df.groupBy(*by).agg(
            F.min(_point()).alias("left"), F.max(_point()).alias("right")
        )
    )
    retained_keys = endpoints.select(
        *by, F.explode(F.array("left.ts", "right.ts")).alias("ts")
    )

    segments = df.join(endpoints, by)
    max_rows = max_group_rows(df.sparkSession)
    for _ in range((df.count() // max_rows).bit_length() + 1):
        split_points, segments = _split(segments, by, tolerance_col)
        retained_keys = retained_keys.union(split_points.select(*by, "worst.ts"))
        if split_points.where(F.col("size") > max_rows).isEmpty():
            break
    chunks = _build_task_chunks(segments, by, tolerance_col, max_rows)
    interior_keys = apply_to_groups(
        chunks,
        [*by, "left", CHUNK_COLUMN],
        thin_between_ends,
        retained_keys.schema,
        allowed_error=tolerance_col,
    )
    retained_keys = stage_as_parquet(retained_keys.union(interior_keys).distinct())

    flagged = df.drop(CHUNK_COLUMN).join(
        retained_keys.withColumn("is_kept", F.lit(True)), join_key, "left"
    )
    retained_point = F.when(F.col("is_kept"), _point())
    with_endpoints = Timeline.of(flagged, by, ["ts"]).scan(
        left=latest(retained_point), right=remaining(retained_point, ScanAggregate.MIN)
    )
    segments = stage_as_parquet(with_endpoints.to_frame().drop("is_kept"))
    while not segments.isEmpty():
        split_points, segments = _split(segments, by, tolerance_col)
        retained_keys = retained_keys.union(split_points.select(*by, "worst.ts"))
    return df.join(retained_keys, join_key, "left_semi")


def _split(
    segments: DataFrame, by: list[str], tolerance_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split each segment (``left`` to ``right``) that exceeds the error tolerance.

    Returns two DataFrames: the maximum-error reading (``worst``) and ``size`` of each such
    segment, and their remaining interior readings.
    """
    ts_micros, start, end = map(F.unix_micros, ("ts", "left.ts", "right.ts"))
    fraction = (ts_micros - start) / (end - start)
    interpolated = (
        F.col("left.value") * (1 - fraction) + F.col("right.value") * fraction
    )
    error = F.abs(F.col("value") - interpolated)
    interior = segments.where((start < ts_micros) & (ts_micros < end))
    split_points = stage_as_parquet(
        interior.groupBy(*by, "left")
        .agg(
            F.max_by(_point(), F.struct(error, -ts_micros)).alias("worst"),
            F.count("*").alias("size"),
            F.max(error > F.col(tolerance_col)).alias("fails"),
        )
        .where("fails")
    )
    is_before_split = F.col("ts") < F.col("worst.ts")
    new_endpoints = {
        "left": F.when(is_before_split, F.col("left")).otherwise(F.col("worst")),
        "right": F.when(is_before_split, F.col("worst")).otherwise(F.col("right")),
    }
    remaining_points = interior.join(split_points, [*by, "left"]).where(
        F.col("ts") != F.col("worst.ts")
    )
    return split_points, stage_as_parquet(
        remaining_points.withColumns(new_endpoints).select(*segments.columns)
    )


def _build_task_chunks(
    segments: DataFrame, by: list[str], tolerance_col: str, max_rows: int
) -> DataFrame:
    """Put each segment that fits into one task in a single chunk, including its endpoints."""
    segment_sizes = stage_as_parquet(
        segments.groupBy(*by, "left", "right", tolerance_col).count()
    )
    fits_in_task = F.col("count") <= max_rows
    endpoints = segment_sizes.where(fits_in_task).select(
        *by, "left", tolerance_col, F.inline(F.array("left", "right"))
    )
    interior = segments.join(segment_sizes.select(*by, "left", "count"), [*by, "left"])
    chunked = interior.select(
        *endpoints.columns,
        F.when(~fits_in_task, F.col(CHUNK_COLUMN)).alias(CHUNK_COLUMN),
    )
    return chunked.unionByName(endpoints, allowMissingColumns=True)
