"""Run batch operators over a stream, keeping their state in small tables.

Keyed state (``applyInPandasWithState``) would send all of a device's rows through one Python task,
which cannot handle the skew when one device produces a third of the traffic. Spark's built-in
window state uses a watermark that starts in 1970 and that a single bad timestamp advances
permanently. Each micro-batch is therefore passed to the batch operators, which split skewed keys. A
rule stores its state, such as each device's last flag, in tables next to the checkpoint. As a
result, streaming and backfills share the same code.

A micro-batch reads only state written by earlier ones and writes only to its own directories, so
replaying it after a restart is idempotent.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.sources.folders import Folder, WorkFolder, staging_in
from airloom.streaming.job import SIGNAL_COLUMN, ControlSignal, StreamJob


@dataclass(frozen=True)
class Step:
    """The ``rows`` received since the previous step. No rows arrive after the last step."""

    job: StreamJob
    batch_id: int
    rows: DataFrame
    is_last: bool
    is_idle: bool
    own_folder: str
    earlier_folder: str | None

    @property
    def is_first(self) -> bool:
        """Whether this is the query's first step."""
        return self.earlier_folder is None

    def part(self, name: str, df: DataFrame) -> Step:
        """Return a copy of this step for one rule, with ``df`` as its rows and separate state."""
        previous_dir = self.earlier_folder and f"{self.earlier_folder}/{name}"
        current_dir = f"{self.own_folder}/{name}"
        return replace(
            self, rows=df, own_folder=current_dir, earlier_folder=previous_dir
        )

    def write(self, table: str, df: DataFrame, *partition_by: str) -> None:
        """Append ``df`` to one of the job's tables."""
        self.job.write_batch(table, df, self.batch_id, *partition_by)

    def remember(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as state for the next step and return it. The last step skips the write."""
        return (
            df if self.is_last else _write_and_reload(df, f"{self.own_folder}/{name}")
        )

    def recall(self, name: str, template_df: DataFrame) -> DataFrame:
        """Load the previous step's state table ``name`` with the schema of ``template_df``."""
        return (
            template_df.limit(0)
            if self.is_first
            else _read_with_schema_of(template_df, f"{self.earlier_folder}/{name}")
        )

    def with_recalled(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous step's state table ``name``."""
        return df.unionByName(self.recall(name, df))

    def remember_values(self, name: str, values: dict) -> None:
        """Save a small dict as JSON state for the next step."""
        Folder(self.job.spark, self.own_folder).write_text(name, json.dumps(values))

    def recall_values(self, name: str) -> dict:
        """Load the dict the previous step saved under ``name``, or ``{}`` in the first step."""
        if self.is_first:
            return {}
        return json.loads(Folder(self.job.spark, self.earlier_folder).read_text(name))


Rule = Callable[[Step], None]
Compactor = Callable[[DataFrame], DataFrame]


def add_micro_batch_query(
    job: StreamJob,
    name: str,
    stream: DataFrame,
    rule: Rule,
    condense: Compactor = lambda df: df,
    *,
    endless: bool = False,
) -> None:
    """Add a query that reads each micro-batch once and calls ``rule`` with it.

    ``condense`` removes redundant rows, such as duplicates, from a step. A backlog that spans
    several micro-batches is processed as one step, unless ``endless`` is set. An ``endless`` rule
    is order-independent and has no final step.
    """
    handler = _MicroBatchHandler(
        job, f"{job.checkpoint_dir}/{name}_memory", rule, condense, endless
    )
    job.each_batch(name, stream if endless else job.with_signals(stream), handler)


@dataclass(frozen=True)
class _Progress:
    """The directories of the latest step and of the micro-batches buffered since (``held``)."""

    last_step: str | None = None
    held: list[str] = field(default_factory=list)
    has_ended: bool = False


class _MicroBatchHandler:
    """Handles the micro-batches of one query."""

    def __init__(
        self,
        job: StreamJob,
        state_dir: str,
        rule: Rule,
        condense: Compactor,
        endless: bool,
    ) -> None:
        self._job = job
        self._rule = rule
        self._condense = condense
        self._endless = endless
        self._memory = WorkFolder(job.spark, state_dir)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        state_store = self._memory
        batch_name = f"batch-{batch_id}"
        previous_batch_name = f"batch-{batch_id - 1}"
        saved_progress = (
            json.loads(state_store.read_text(f"{previous_batch_name}/progress"))
            if batch_id
            else {}
        )
        previous_progress = _Progress(**saved_progress)
        df, signal = (
            (batch_df, None) if self._endless else _split_rows_and_signal(batch_df)
        )
        df = _write_and_reload(
            self._condense(df), f"{state_store.subfolder(batch_name)}/arrivals"
        )
        is_idle = signal == ControlSignal.IDLE and df.isEmpty()

        if previous_progress.has_ended:
            if not df.isEmpty():
                raise RuntimeError(
                    f"{self._job.checkpoint_dir} was drained but has new input"
                )
            new_progress = previous_progress
        elif self._job.options.splits_backlog and not self._endless and signal is None:
            new_progress = replace(
                previous_progress, held=[*previous_progress.held, batch_name]
            )
        else:
            new_progress = _Progress(batch_name, has_ended=signal == ControlSignal.END)
            step_dir = f"{state_store.path}/{batch_name}"
            if previous_progress.held:
                input_paths = [
                    f"{state_store.path}/{name}/arrivals"
                    for name in (*previous_progress.held, batch_name)
                ]
                df = _write_and_reload(
                    self._condense(_read_with_schema_of(df, *input_paths)),
                    f"{step_dir}/backlog",
                )
            previous_step_dir = (
                previous_progress.last_step
                and f"{state_store.path}/{previous_progress.last_step}"
            )
            step = Step(
                self._job,
                batch_id,
                df,
                new_progress.has_ended,
                is_idle,
                step_dir,
                previous_step_dir,
            )
            with staging_in(step_dir):
                self._rule(step)

        state_store.write_text(
            f"{batch_name}/progress", json.dumps(asdict(new_progress))
        )
        state_store.discard_own(
            keep={
                batch_name,
                previous_batch_name,
                previous_progress.last_step,
                *previous_progress.held,
            }
        )
        if not is_idle:
            self._job.note_traffic()


def _split_rows_and_signal(batch_df: DataFrame) -> tuple[DataFrame, int | None]:
    """Return the data rows and the highest-priority control signal.

    Spark finds the signal without scanning any data rows.
    """
    is_data = F.col(SIGNAL_COLUMN).isNull()
    signals = [
        signal for (signal,) in batch_df.where(~is_data).select(SIGNAL_COLUMN).collect()
    ]
    return batch_df.where(is_data).drop(SIGNAL_COLUMN), max(signals, default=None)


def _read_with_schema_of(template_df: DataFrame, *paths: str) -> DataFrame:
    return template_df.sparkSession.read.schema(template_df.schema).parquet(*paths)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, "overwrite")
    return _read_with_schema_of(df, path)
