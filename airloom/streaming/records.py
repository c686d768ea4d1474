"""Reading, deduplication and parsing shared by all jobs that consume Kafka records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.operators import parsing
from airloom.operators.timeline import ScanAggregate, Timeline, before, latest
from airloom.sources.broker import RECORD_ID, read_topic_pattern, read_topics, subscribe
from airloom.sources.folders import stage_as_parquet
from airloom.streaming.job import StreamJob
from airloom.streaming.steps import Compactor, Rule, Step, add_micro_batch_query

# Break timestamp ties by the record's position in the Kafka log.
RECORD_ORDER = ("ts", "offset_no", "topic", "partition_no")
TOPIC_ORDER = ("ts", "offset_no", "partition_no")

_TOPIC_PARTITION_KEY = ("topic", "partition_no")


def read_record_stream(
    job: StreamJob, data_dir: str, topics: str | Sequence[str]
) -> DataFrame:
    """Read records for a topic pattern or topic list, live or replayed from the archive."""
    options = job.options
    if options.servers:
        starting_offsets = options.starting_offsets
        max_records = options.records_per_batch
        return subscribe(
            job.spark, options.servers, topics, starting_offsets, max_records
        )
    filter_topics = read_topic_pattern if isinstance(topics, str) else read_topics
    return filter_topics(job.source(data_dir, "kafka_records"), topics)


def without_copies(records: DataFrame) -> DataFrame:
    """Deduplicate records. Partial aggregation collapses duplicate bursts before the shuffle."""
    return records.distinct()


def filter_unseen_records(step: Step) -> DataFrame:
    """Filter a step's already deduplicated records to those not seen in any earlier step.

    Seen records are tracked as ranges of consecutive offsets, so the state holds one row per topic
    partition plus one per offset gap, rather than one per record.
    """
    if step.is_first and step.is_last:
        return step.rows
    first_offset = F.col("offset_no")
    last_offset = F.col("last_offset")
    max_prior_offset = F.col("covered")
    new_records = step.rows.withColumns(
        {"last_offset": first_offset, "is_new": F.lit(True)}
    )
    seen_ranges = step.recall(
        "offsets", new_records.select(*_TOPIC_PARTITION_KEY, first_offset, last_offset)
    )
    # A stored range has a null is_new, so it sorts before a new record at its first offset.
    combined_df = new_records.unionByName(seen_ranges, allowMissingColumns=True)
    scanned_df = stage_as_parquet(
        Timeline.of(combined_df, _TOPIC_PARTITION_KEY, ["offset_no", "is_new"])
        .scan(covered=before(last_offset, ScanAggregate.MAX))
        .scan(
            run=latest(
                F.when(
                    max_prior_offset.isNull()
                    | (first_offset > F.try_add(max_prior_offset, F.lit(1))),
                    first_offset,
                )
            )
        )
        .to_frame()
    )
    grouped_ranges = scanned_df.groupBy(
        *_TOPIC_PARTITION_KEY, F.col("run").alias("offset_no")
    )
    step.remember(
        "offsets", grouped_ranges.agg(F.max(last_offset).alias("last_offset"))
    )
    return scanned_df.where(
        F.col("is_new")
        & (max_prior_offset.isNull() | (first_offset > max_prior_offset))
    ).select(*step.rows.columns)


def add_readings_query(
    job: StreamJob,
    records: DataFrame,
    rules: Mapping[str, Rule],
    *,
    strict: bool = False,
    condense: Compactor = without_copies,
) -> None:
    """Add a query that reads series records once and passes each reading to each rule once.

    A record with a non-numeric payload is written once to the job's ``quarantine`` table. With
    ``strict``, it fails the query instead, and timestamps are truncated to milliseconds.
    """

    def parse_and_dispatch(step: Step) -> None:
        unseen_records = filter_unseen_records(step)
        if strict:
            lines = unseen_records.select(
                *RECORD_ID, parsing.format_envelope_line().alias("line")
            )
            readings = parsing.parse_readings_strict(lines)
        else:
            step.write("quarantine", parsing.get_unparseable_records(unseen_records))
            readings = parsing.parse_payloads(unseen_records)
        readings = stage_as_parquet(readings)
        for name, rule in rules.items():
            rule(step.part(name, readings))

    add_micro_batch_query(job, "records", records, parse_and_dispatch, condense)
