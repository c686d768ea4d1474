"""Copy-on-write upserts into plain Parquet.

Parquet files are immutable, and overwriting a folder while reading it loses the table if the job
fails midway. Each load therefore writes its affected partitions to a separate ``load=<id>`` folder
and commits by writing a completion marker last. The table consists of the latest committed version
of each partition.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.sources.folders import Folder, WorkFolder
from airloom.sources.sinks import as_schema, create_small_dataframe

_LAYOUT_FILE = "_layout.json"
_COMPLETE_MARKER = "_COMPLETE"


class UpsertTable:
    """A single-writer table that merges each numbered load exactly once.

    ``date_column`` partitions the table, so a load reads and rewrites only the affected dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        date_column: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = WorkFolder(spark, path)
        self._schema = as_schema(schema)
        self._date_column = date_column

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> UpsertTable:
        """Open an existing table with the schema and partitioning recorded by its latest load."""
        last_load_id = cls(spark, path, StructType()).last_load()
        if last_load_id is None:
            raise FileNotFoundError(f"{path} holds no complete load")
        layout = json.loads(
            Folder(spark, path).read_text(f"load={last_load_id}/{_LAYOUT_FILE}")
        )
        return cls(
            spark, path, StructType.fromJson(layout["schema"]), layout["date_column"]
        )

    def last_load(self) -> int | None:
        """Return the ID of the latest committed load, or None if there is none."""
        return max(self._complete_loads(), default=None)

    def next_load(self) -> int:
        """Return the next unused load ID. Use only for loads that are safe to merge twice."""
        return max(self._complete_loads(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read(self._current_partitions())

    def merge(
        self,
        load_id: int,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Write ``merge_fn(existing_df, df)``, unless this or a later load is already committed.

        For a partitioned table, ``df`` is evaluated twice, first to find the affected dates.
        """
        last_load_id = self.last_load()
        if last_load_id is not None and load_id <= last_load_id:
            return
        prev_partitions = self._current_partitions()
        merged_df = merge_fn(self._read(self._touched(prev_partitions, df)), df).select(
            *self._schema.names
        )
        load_dir = f"load={load_id}"
        merged_df.write.parquet(
            self._folder.subfolder(load_dir), "overwrite", self._date_column
        )
        layout = {"schema": self._schema.jsonValue(), "date_column": self._date_column}
        self._folder.write_text(f"{load_dir}/{_LAYOUT_FILE}", json.dumps(layout))
        self._folder.write_text(f"{load_dir}/{_COMPLETE_MARKER}", "")
        # Retain the previous snapshot for queries that are still reading it.
        self._folder.discard_own(keep={load_dir, *prev_partitions.values()})

    def _complete_loads(self) -> list[int]:
        markers = self._folder.glob(f"load=*/{_COMPLETE_MARKER}")
        return sorted(int(load_dir.removeprefix("load=")) for load_dir, _ in markers)

    def _current_partitions(self) -> dict[str, str]:
        """Map each partition folder to the load folder that holds its latest committed version."""
        load_dirs = [f"load={load_id}" for load_id in self._complete_loads()]
        if self._date_column is None:
            return {"": load_dirs[-1]} if load_dirs else {}
        return {
            partition: load_dir
            for load_dir in load_dirs
            for _, partition in self._folder.glob(f"{load_dir}/{self._date_column}=*")
        }

    def _touched(self, partitions: dict[str, str], df: DataFrame) -> dict[str, str]:
        if self._date_column is None or not partitions:
            return partitions
        dates = df.select(F.col(self._date_column).cast("string")).distinct().collect()
        affected = {f"{self._date_column}={date}" for (date,) in dates}
        return {
            name: load_dir for name, load_dir in partitions.items() if name in affected
        }

    def _read(self, partitions: dict[str, str]) -> DataFrame:
        if not partitions:
            return create_small_dataframe(self._spark, [], self._schema)
        root = self._folder.path
        paths = [
            f"{root}/{load_dir}/{partition}"
            for partition, load_dir in partitions.items()
        ]
        reader = self._spark.read.schema(self._schema).option("basePath", root)
        return reader.parquet(*paths).select(*self._schema.names)


def iter_pending_loads(
    df: DataFrame, seq_column: str, table: UpsertTable, n_loads: int
) -> Iterator[tuple[int, DataFrame]]:
    """Split the rows not yet merged into ``table`` into up to ``n_loads`` loads of similar size.

    ``seq_column`` holds IDs that increase in arrival order, and each load's ID is its maximum
    value. The last committed load ID is the high-water mark from which a job resumes after an
    interruption or when new input arrives.
    """
    last_load_id = table.last_load()
    if last_load_id is not None:
        df = df.where(F.col(seq_column) > last_load_id)
    quantiles = [(index + 1) / n_loads for index in range(n_loads)]
    boundaries, max_seq = df.agg(
        F.percentile_approx(seq_column, quantiles, 100), F.max(seq_column)
    ).first()
    if max_seq is None:
        return
    for load_id in sorted({*boundaries[:-1], max_seq}):
        yield load_id, df.where(F.col(seq_column) <= load_id)
        df = df.where(F.col(seq_column) > load_id)
