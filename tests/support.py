"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.definitions import sql_definition
from airloom.operators.pieces import GROUP_ROWS_SETTING
from airloom.sources.tables import SCHEMAS

EPOCH = datetime(2024, 1, 1)
# Treat keys with a few dozen rows as skewed, so small tests cross many chunk boundaries.
SMALL_GROUPS_CONF = {GROUP_ROWS_SETTING: "24"}


def naive_timestamp(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after ``EPOCH``, which falls on midnight."""
    return EPOCH + timedelta(seconds=seconds)


def utc_timestamp(seconds: float) -> datetime:
    """Return ``naive_timestamp`` as a timezone-aware UTC datetime, for passing to Spark."""
    return naive_timestamp(seconds).replace(tzinfo=UTC)


def to_seconds(ts: datetime) -> float:
    return (ts - EPOCH).total_seconds()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Naive timestamps are treated as UTC."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def make_series_rows(
    points: Iterable[tuple[float, float]],
    sensor_metric: tuple[str, str],
    device: str = "d1",
    seq: int = 0,
) -> list[tuple]:
    """Build ``sensor_readings`` rows for one series from (seconds, value) pairs in arrival order."""
    return [
        (seq + i, device, *sensor_metric, naive_timestamp(seconds), value)
        for i, (seconds, value) in enumerate(points)
    ]


def make_topic_records(
    points: Iterable[tuple[float, object]], topic: str, offset: int = 0
) -> list[tuple]:
    """Build Kafka records for one topic from (seconds, payload) pairs, at consecutive offsets."""
    return [
        (topic, 0, offset + i, naive_timestamp(seconds), str(value).encode())
        for i, (seconds, value) in enumerate(points)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from files and caches."""
    context = spark.sparkContext._jsc.sc()

    def get_records_read() -> int:
        context.listenerBus().waitUntilEmpty()
        source = context.env().metricsSystem().getSourcesByName("executor").head()
        return source.metricRegistry().counter("recordsRead").getCount()

    initial_count = get_records_read()
    action()
    return get_records_read() - initial_count


class DataFolder:
    """A directory of Parquet input tables that a test appends to one file at a time."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)
        for table in SCHEMAS:
            (path / f"{table}.parquet").mkdir(parents=True)

    def add(self, table: str, rows: Iterable[Sequence] | pa.Table) -> None:
        if not isinstance(rows, pa.Table):
            rows = make_arrow_table(rows, SCHEMAS[table])
        table_dir = Path(self.path, f"{table}.parquet")
        file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(rows, table_dir / f".{file_name}")
        (table_dir / f".{file_name}").rename(table_dir / file_name)


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so that rounding error cannot change the order."""
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as naive UTC datetimes."""
    return _strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    ).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns as tuples in ascending order, with timestamps as seconds since ``EPOCH``."""
    sorted_df = df.select(*columns or df.columns).orderBy(*columns or df.columns)
    return [
        tuple(
            to_seconds(value) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in collect_dicts(sorted_df)
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = pq.read_table(f"{data_dir}/{table}.parquet", schema=schema)
            connection.register("source", rows)
            connection.execute(f"CREATE TABLE {table} AS FROM source")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in collect_dicts(result)), key=_sort_key)
        for result in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            value == expected_value
            or isinstance(value, float)
            and isinstance(expected_value, float)
            and math.isclose(value, expected_value, rel_tol=1e-9, abs_tol=1e-9)
            for value, expected_value in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the schema and rows match the named SQL definition, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql_definition(name), data_dir)
    assert actual.column_names == expected.column_names
    assert (
        _strip_timezones(actual).schema.types == _strip_timezones(expected).schema.types
    )
    assert_same_rows(actual, expected)
    return len(actual)
