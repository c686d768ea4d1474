"""Ingest streams into landing tables for downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airloom.functions.series import SERIES_KEY
from airloom.functions.times import utc_date
from airloom.functions.topics import PREFIX, series_pattern
from airloom.operators.lookups import get_latest_rows
from airloom.operators.parsing import (
    READING_COLUMNS,
    parse_payloads,
    get_unparseable_records,
)
from airloom.sources.broker import RECORD_ID, read_topic_pattern
from airloom.sources.upserts import UpsertTable
from airloom.streaming.job import REPLAY, StreamJob, StreamOptions
from airloom.streaming.records import (
    RECORD_ORDER,
    read_record_stream,
    filter_unseen_records,
    without_copies,
)
from airloom.streaming.steps import Step, add_micro_batch_query

_DATE_COLUMN = "reading_date"


def upsert_latest(
    job: StreamJob,
    table: str,
    stream: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
) -> UpsertTable:
    """Add a query that upserts each key's latest row by ``order_by``, regardless of arrival order."""
    target_table = UpsertTable(job.spark, job.path(table), stream.schema)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Keeping the latest row is idempotent, so there is no need to detect replayed batches.
        target_table.merge(
            target_table.next_load(),
            batch_df,
            lambda old, new: get_latest_rows(old.unionByName(new), by, order_by),
        )

    job.each_batch(table, stream, upsert_batch)
    return target_table


def ingest_readings_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
    topics: Sequence[str] = (),
    pattern: str | None = None,
) -> DataFrame:
    """Ingest broker series records exactly once into the typed, date-partitioned ``readings`` table.

    Records are deduplicated by offset, however late they arrive, without scanning the output.
    Records with non-numeric payloads go to ``quarantine`` with their raw bytes. Pass either
    ``topics`` or ``pattern`` to restrict the job to a subset of the series topics.
    """
    if topics and pattern:
        raise ValueError("give either a topic pattern or a list of topics, not both")
    job = StreamJob(spark, "ingest_readings", options)
    subscribed = read_record_stream(
        job, data_dir, topics or pattern or series_pattern(prefix)
    )
    records = read_topic_pattern(subscribed, series_pattern(prefix))
    reading_date = utc_date("ts").alias(_DATE_COLUMN)

    def parse_readings(df: DataFrame) -> DataFrame:
        return parse_payloads(df).select(*RECORD_ID, *READING_COLUMNS, reading_date)

    def ingest_batch(step: Step) -> None:
        new_records = filter_unseen_records(step)
        step.write("readings", parse_readings(new_records), _DATE_COLUMN)
        step.write(
            "quarantine",
            get_unparseable_records(new_records).select("*", reading_date),
            _DATE_COLUMN,
        )

    add_micro_batch_query(
        job, "records", records, ingest_batch, without_copies, endless=True
    )
    job.run()
    return job.read("readings", parse_readings(records).schema)


def latest_value_upsert(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = REPLAY,
    *,
    prefix: str = PREFIX,
) -> DataFrame:
    """Upsert the latest value of each series into the ``latest_values`` table.

    Late-arriving older readings and invalid payloads never overwrite the current value.
    """
    job = StreamJob(spark, "latest_values", options)
    readings = parse_payloads(read_record_stream(job, data_dir, series_pattern(prefix)))
    latest_values = upsert_latest(
        job, "latest_values", readings, SERIES_KEY, RECORD_ORDER
    )
    job.run()
    return latest_values.read().select(*READING_COLUMNS)
