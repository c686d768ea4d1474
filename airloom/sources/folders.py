"""Folders on the cluster's shared file system, for job outputs and intermediate tables."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary folder, which
    is created here and deleted on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _get_temp_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="airloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _unique_folder_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if set, otherwise a unique path for this run under the shared folder."""
    folder = (
        out_dir.rstrip("/")
        if out_dir
        else _unique_folder_path(shared_folder(spark), job_name)
    )
    logger.info("%s writes its tables to %s", job_name, folder)
    return folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. Blocks lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` like ``checkpoint``, but as Parquet so that Spark has size statistics.

    Use it for the small side of a join: Spark broadcasts that side only if it is below the
    broadcast threshold, and otherwise shuffles both sides and splits skewed partitions.
    """
    spark = rows.sparkSession
    path = _unique_folder_path(_staging_folder.get() or shared_folder(spark), "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_in(folder: str) -> Iterator[None]:
    """Redirect this thread's ``stage_as_parquet`` output to a scratch folder within the context."""
    token = _staging_folder.set(folder)
    try:
        yield
    finally:
        _staging_folder.reset(token)


class Folder:
    """A minimal Hadoop FileSystem wrapper for a folder on any file system Spark supports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def is_local(self) -> bool:
        """Whether the folder is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        path = self._files.makeQualified(self._hadoop_path(self.path))
        return path.toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._resolve(""))

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[list[str]]:
        """Return each matching entry as a list of path components relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._resolve(pattern)) or []
        return [status.getPath().toString().split("/")[-depth:] for status in statuses]

    def first_entry(self, name: str) -> str | None:
        """Return the name of the first entry listed in a subfolder, or None if it is empty."""
        entries = self._files.listStatus(self._resolve(name))
        return entries[0].getPath().getName() if len(entries) else None

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating the destination's parent folders if needed."""
        self._files.mkdirs(self._resolve(new_name).getParent())
        if not self._files.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._resolve(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class WorkFolder(Folder):
    """A folder that tracks the subfolders a run creates, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._made: set[str] = set()

    def subfolder(self, name: str) -> str:
        """Return a subfolder path to write to. Pre-existing subfolders are never cleaned up."""
        if not self.exists(name):
            self._made.add(name)
        return f"{self.path}/{name}"

    def discard_own(self, keep: set[str]) -> None:
        """Delete the subfolders created through this instance, except those in ``keep``."""
        for name in self._made - keep:
            self._files.delete(self._resolve(name), True)
        self._made &= keep
