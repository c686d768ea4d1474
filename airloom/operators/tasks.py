"""Grouped-map helpers for running inherently sequential NumPy routines."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def register_pickle_by_value(routine: Callable[..., Any]) -> None:
    """Pickle the routine's module by value so that executors do not need this package installed.

    The routine may depend only on its own module and third-party libraries.
    """
    cloudpickle.register_pickle_by_value(sys.modules[routine.__module__])


def apply_to_groups(
    rows: DataFrame,
    groups: Sequence[str],
    routine: Callable[..., pa.Table],
    schema: StructType,
    **arguments: Any,
) -> DataFrame:
    """Call ``routine(table, **arguments)`` on each group. Groups must be of bounded size."""
    register_pickle_by_value(routine)
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_group(table: pa.Table) -> pa.Table:
        return routine(table, **arguments).select(arrow_schema.names).cast(arrow_schema)

    return rows.groupBy(*groups).applyInArrow(process_group, schema)
