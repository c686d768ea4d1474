"""Idempotent writers for output tables: rerunning a job never duplicates rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.functions.times import utc_date
from airloom.functions.topics import folder_name
from airloom.sources.folders import Folder

DATE_COLUMN = "date"
ROUTE_COLUMN = "route"
RETIRED = "_retired"

_LANES_PER_DATE = 8


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame with size statistics for the optimiser.

    Naive timestamps are treated as UTC.
    """
    arrow_schema = to_arrow_schema(as_schema(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def read_output_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an output table with ``schema``, or return an empty DataFrame if it does not exist."""
    if not Folder(spark, path).exists():
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*as_schema(schema).names)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    if not partition_by:
        raise ValueError(
            "name a partition column, or the whole folder would be replaced"
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Replace the contents of a partitioned table with ``df`` and return the stored table.

    Stale partitions, which have no rows in ``df``, are not deleted. They are moved to the table's
    ``RETIRED`` subfolder, which readers ignore.
    """
    folder = Folder(df.sparkSession, path)
    existing_partitions = map(
        "/".join, folder.glob("/".join(f"{column}=*" for column in partition_by))
    )
    # File names are unique per write, so a partition that retains an old file was not overwritten.
    sample_files = {
        partition: folder.first_entry(partition) for partition in existing_partitions
    }
    overwrite_partitions(df, path, *partition_by)
    retired_dir = f"{RETIRED}/{uuid.uuid4().hex}"
    for partition, file_name in sample_files.items():
        if file_name and folder.exists(f"{partition}/{file_name}"):
            folder.rename(partition, f"{retired_dir}/{partition}")
    return read_output_table(df.sparkSession, path, df.schema)


def write_by_date(
    df: DataFrame,
    path: str,
    ts_column: str = "ts",
    *,
    cluster_by: Sequence[str] = (),
    keep_other_dates: bool = False,
) -> DataFrame:
    """Write ``df`` like ``write_table``, partitioned by the UTC date of ``ts_column``.

    After a shuffle, every task holds every date and would write a small, unsorted file for each.
    ``cluster_by`` first hashes each date's rows into a few buckets, which Spark splits or coalesces
    by size, and sorts them by those columns and timestamp to improve compression and data skipping.
    ``keep_other_dates`` preserves date partitions absent from ``df``, for tables that are retained
    longer than their input or loaded one date at a time.
    """
    output_df = df.withColumn(DATE_COLUMN, utc_date(ts_column))
    if cluster_by:
        output_df = (
            output_df.withColumn(
                "_lane", F.pmod(F.xxhash64(*cluster_by), F.lit(_LANES_PER_DATE))
            )
            .hint("rebalance", DATE_COLUMN, "_lane")
            .drop("_lane")
            .sortWithinPartitions(DATE_COLUMN, *cluster_by, ts_column)
        )
    if not keep_other_dates:
        return write_table(output_df, path, DATE_COLUMN).drop(DATE_COLUMN)
    overwrite_partitions(output_df, path, DATE_COLUMN)
    return read_output_table(df.sparkSession, path, df.schema)


def with_route(messages: DataFrame, topic_group: Column | None = None) -> DataFrame:
    """Add the partition column ``ROUTE_COLUMN``, with one partition per ``topic`` by default.

    For per-device topics, pass ``topic_group`` to put all topics of one kind in a single partition.
    Rebalancing compacts each small partition into one file and splits large ones across tasks.
    """
    route = folder_name(F.col("topic") if topic_group is None else topic_group)
    return messages.withColumn(ROUTE_COLUMN, route).hint("rebalance", ROUTE_COLUMN)


def write_routed(messages: DataFrame, path: str) -> DataFrame:
    """Write ``messages`` with ``write_table``, partitioned by topic."""
    return write_table(with_route(messages), path, ROUTE_COLUMN).drop(ROUTE_COLUMN)


def write_console(df: DataFrame, column: str) -> None:
    """Print a string column line by line, fetching one partition at a time."""
    for (line,) in df.select(column).toLocalIterator():
        print(line, flush=True)
