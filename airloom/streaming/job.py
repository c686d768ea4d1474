"""Shared streaming job support: options, checkpoints, control signals and exactly-once outputs."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from enum import IntEnum
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from airloom.functions.times import interval
from airloom.sources import broker
from airloom.sources.folders import Folder, cached, output_folder
from airloom.sources.sinks import (
    ROUTE_COLUMN,
    read_output_table,
    overwrite_partitions,
    with_route,
)
from airloom.sources.tables import stream_table

logger = logging.getLogger(__name__)

Mode = Literal["live", "catch_up", "drain"]

BATCH_COLUMN = "batch"
SIGNAL_COLUMN = "_signal"

# For checkpoints on a local disk, where renames are atomic and Hadoop keeps its own checksums.
# The defaults would spawn several processes there for every small file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class ControlSignal(IntEnum):
    """An input status signal, sent in-band so that a retried micro-batch receives it again."""

    BACKLOG_READ = 1
    IDLE = 2
    END = 3


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming job. Restarting with the same directories resumes from the checkpoint.

    Attributes:
        out_dir: Directory for output tables; defaults to a new one under the shared directory.
        checkpoint_dir: Directory for progress and state; defaults to one inside ``out_dir``.
        mode: ``live`` runs until stopped. ``catch_up`` processes the available data and stops,
            leaving open windows for the next run. ``drain`` also signals end of input, which
            permanently closes every window.
        lateness_s: Allowed lateness, relative to the maximum event time.
        max_lead_s: Rows further ahead of the fleet than this are buffered and do not advance
            event time.
        idle_s: In ``live`` mode, the idle timeout after which buffered rows stop waiting for
            late data.
        files_per_batch: Maximum files per micro-batch. Outside ``live`` mode, event time does not
            advance until the whole backlog is read, so the limit does not affect results.
        records_per_batch: The equivalent limit for records from a live broker.
        trigger_s: The interval between micro-batches in ``live`` mode.
        servers: The live log broker, as ``host:port``. If set, jobs that read broker records
            subscribe to it instead of reading the archive, and jobs that send messages publish to it.
        starting_offsets: Where the initial subscription starts: ``latest`` or ``earliest``.
    """

    out_dir: str | None = None
    checkpoint_dir: str | None = None
    mode: Mode = "catch_up"
    lateness_s: float = 30.0
    max_lead_s: float = 3600.0
    idle_s: float = 60.0
    files_per_batch: int | None = None
    records_per_batch: int | None = None
    trigger_s: float = 10.0
    servers: str | None = None
    starting_offsets: str = "latest"

    def __post_init__(self) -> None:
        if self.mode not in get_args(Mode):
            raise ValueError(f"mode must be one of {get_args(Mode)}, not {self.mode!r}")
        if min(self.lateness_s, self.max_lead_s, self.idle_s) < 0:
            raise ValueError(
                "the allowed lateness, lead and idle time cannot be negative"
            )
        if self.checkpoint_dir and not self.out_dir:
            raise ValueError(
                "a job can only resume from a checkpoint into the same out_dir"
            )

    @property
    def splits_backlog(self) -> bool:
        """Whether a run splits its backlog into micro-batches, which are not in event-time order."""
        return self.mode != "live" and bool(
            self.files_per_batch or self.records_per_batch
        )


REPLAY = StreamOptions(mode="drain")


class StreamJob:
    """A job's streaming queries. Register them, then call ``run`` to run them concurrently."""

    def __init__(self, spark: SparkSession, name: str, options: StreamOptions) -> None:
        self.spark = spark
        self.options = options
        self.out_dir = output_folder(spark, options.out_dir, name)
        self.checkpoint_dir = (
            f"{options.checkpoint_dir or f'{self.out_dir}/checkpoints'}/{name}"
        )
        self._signals = Folder(spark, f"{self.checkpoint_dir}/signals")
        self._writers: dict[str, DataStreamWriter] = {}
        self._quiet_since: float | None = None

    def source(self, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, data_dir, table, self.options.files_per_batch)

    def with_signals(self, stream: DataFrame) -> DataFrame:
        """Union the stream with one row per ``ControlSignal``, with only ``SIGNAL_COLUMN`` set."""
        self._signals.create()
        lines = self.spark.readStream.text(self._signals.path)
        signals = lines.select(F.col("value").cast("int").alias(SIGNAL_COLUMN))
        return stream.unionByName(signals, allowMissingColumns=True)

    def note_traffic(self) -> None:
        """Reset the idle timer."""
        self._quiet_since = time.monotonic()

    def append(self, table: str, stream: DataFrame, *partition_by: str) -> None:
        """Write each row of a stream exactly once."""
        writer = stream.writeStream.format("parquet").option("path", self.path(table))
        self._add(table, writer.partitionBy(*partition_by) if partition_by else writer)

    def each_batch(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` for each micro-batch. The last batch may be replayed after a restart."""
        self._add(name, stream.writeStream.foreachBatch(handler))

    def write_batch(
        self, table: str, df: DataFrame, batch_id: int, *partition_by: str
    ) -> None:
        """Write a micro-batch idempotently by overwriting the partitions for its batch ID."""
        with_batch_id = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        overwrite_partitions(
            with_batch_id, self.path(table), *partition_by, BATCH_COLUMN
        )

    def set_aside_late(self, table: str, late_rows: DataFrame, batch_id: int) -> None:
        """Write a table's late rows to ``<table>_late`` and log a warning."""
        logger.warning(
            "%s got late rows in batch %d; see %s_late", table, batch_id, table
        )
        self.write_batch(f"{table}_late", late_rows, batch_id)

    def send(
        self,
        table: str,
        messages: DataFrame,
        batch_id: int,
        family: Column | None = None,
    ) -> None:
        """Write a micro-batch's messages partitioned by route, and publish them if a broker is set."""
        with cached(messages) if self.options.servers else nullcontext():
            self.write_batch(
                table, with_route(messages, family), batch_id, ROUTE_COLUMN
            )
            self.publish(messages)

    def publish(self, messages: DataFrame) -> None:
        """Publish messages to the live broker, if one is configured."""
        if self.options.servers:
            broker.publish(messages, self.options.servers)

    def path(self, table: str) -> str:
        """Return the path of an output table."""
        return f"{self.out_dir}/{table}"

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read an output table, including rows written by earlier runs."""
        return read_output_table(self.spark, self.path(table), schema)

    def run(self) -> None:
        """Run the queries in the configured mode. If one fails, stop them all and raise."""
        should_drain = self.options.mode == "drain"
        was_drained = self._signals.exists(ControlSignal.END.name)
        if was_drained and not should_drain:
            raise RuntimeError(
                f"{self.checkpoint_dir} was drained; all new rows would be late"
            )
        if self.options.splits_backlog:
            # Process the backlog first so that a signal cannot arrive before pending files.
            self._run_queries()
        if (should_drain or self.options.splits_backlog) and not was_drained:
            self._signal(
                ControlSignal.END if should_drain else ControlSignal.BACKLOG_READ
            )
        self._run_queries()

    def _signal(self, signal: ControlSignal) -> None:
        name = (
            signal.name
            if signal is ControlSignal.END
            else f"{signal.name}-{uuid.uuid4().hex}"
        )
        # The file source skips hidden files, so it never reads a partially written signal.
        self._signals.write_text(f".{name}", str(signal.value))
        self._signals.rename(f".{name}", name)

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        if name in self._writers:
            raise ValueError(f"the job already has a query named {name!r}")
        if self.options.mode == "live":
            writer = writer.trigger(processingTime=interval(self.options.trigger_s))
        else:
            writer = writer.trigger(availableNow=True)
        self._writers[name] = writer.option(
            "checkpointLocation", f"{self.checkpoint_dir}/{name}"
        )

    def _run_queries(self) -> None:
        is_local = (
            self.spark.sparkContext.master.startswith("local")
            and self._signals.is_local
        )
        active_queries: list[StreamingQuery] = []
        self.note_traffic()
        try:
            with _apply_default_settings(
                self.spark, _LOCAL_DISK_SETTINGS if is_local else {}
            ):
                for writer in self._writers.values():
                    active_queries.append(writer.start())
            while active_queries := [
                query for query in active_queries if not query.awaitTermination(1)
            ]:
                if self._has_gone_idle(active_queries):
                    self._quiet_since = None
                    self._signal(ControlSignal.IDLE)
        finally:
            for query in active_queries:
                query.stop()

    def _has_gone_idle(self, active_queries: list[StreamingQuery]) -> bool:
        idle_since = self._quiet_since
        return (
            self.options.mode == "live"
            and idle_since is not None
            and time.monotonic() - idle_since > self.options.idle_s
            and not any(query.status["isDataAvailable"] for query in active_queries)
        )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. Queries copy them at startup."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
