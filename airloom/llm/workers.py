"""Run Python functions over streams of Arrow batches in bounded memory."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

SLICE_BYTES = 1 << 20


def map_batches(
    df: DataFrame,
    batch_func: Callable[..., Iterator[Columns]],
    schema: StructType | str,
    **kwargs: Any,
) -> DataFrame:
    """Stream each partition through ``batch_func(batches, **kwargs)``, which yields columns.

    Each batch holds about a million bytes or list items, or a single larger row. The code is
    pickled by value, so this package does not need to be installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice for batch in batches for batch_slice in _slice_batch(batch)
        )
        for columns in batch_func(slices, **kwargs):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(row_sizes.cumsum() // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def as_columns(rows: list[dict]) -> Columns:
    """Convert a non-empty list of rows with identical keys to a dict of columns."""
    return {name: [row[name] for row in rows] for name in rows[0]}


class BoundedCache(dict):
    """A cache of ``compute`` results for short string keys, limited to ``most`` entries."""

    LONGEST_KEY = 48

    def __init__(self, compute: Callable[[Any], Any], most: int = 1_200_000) -> None:
        self._compute, self._most = compute, most

    def __missing__(self, key: str | bytes) -> Any:
        if len(self) >= self._most:
            # Frequent keys tend to be inserted early, so evict the newest entries.
            for _ in range(self._most // 4 + 1):
                self.popitem()
        value = self._compute(key)
        if len(key) <= self.LONGEST_KEY:
            self[key] = value
        return value


class WorkerSingleton(Generic[T]):
    """An object built once per worker and reused across tasks, such as a tokenizer and its cache."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], T], source: bytes
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(state["source"])
        return state["built"]
