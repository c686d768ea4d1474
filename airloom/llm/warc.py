"""WARC 1.1 archives stored as seekable Zstandard bundles, with an index for random access.

An archive is a directory. ``bundles`` holds files of independent frames, each containing whole
records. The Parquet table ``index`` maps each record to its bundle and frame, and to its offset and
length within that frame.

Each task streams its pages into its own bundles. A bundle is only part of the archive once Spark
commits an index that references it, so orphan files from failed or retried tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.columns import expand_struct, utf8
from airloom.llm.seekable import SeekableReader, SeekableWriter
from airloom.llm.workers import Batches, Columns, as_columns, map_batches
from airloom.sources.folders import Folder, stage_as_parquet

INDEX_SCHEMA = (
    "record_id string, page_id bigint, bundle string, frame int, offset int, length int"
)
RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, refers_to_id string, "
    "payload_digest string, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:invalid"

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 1 << 20,
    frames_per_bundle: int = 1024,
    level: int = 3,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``); return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the others as revisits of it. Records are timestamped with
    ``captured_at``, which defaults to now. ``archive_dir`` must not already contain an index.

    Null HTML is stored as an empty payload. Null ids and URLs read back as null, and spaces and
    control characters in URLs are percent-encoded. Record ids are derived from the page, so
    duplicate rows produce identical records. Empty input produces an empty archive.
    """
    spark = pages.sparkSession
    bundles_dir = Folder(spark, f"{archive_dir}/bundles")
    bundles_dir.create()
    records = _with_identifiers(pages)
    responses = stage_as_parquet(
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("n"),
            F.max(F.struct("page_id", "record_id")).alias("response"),
        )
        .where(F.col("n") > 1)
        .select("content", F.col("response.record_id").alias("response_id"))
    )
    records_to_write = records.join(responses, "content", "left").select(
        *("record_id", "page_id", "url", "payload"),
        F.nullif("response_id", "record_id").alias("refers_to_id"),
    )
    index = map_batches(
        records_to_write,
        _write_bundles,
        INDEX_SCHEMA,
        folder=bundles_dir.uri,
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        frame_bytes=frame_bytes,
        frames_per_bundle=frames_per_bundle,
        level=level,
    )
    index.write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive's index of record locations."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records listed in a full or filtered archive index, loading only their frames.

    A revisit has a null ``payload`` and references its response in ``refers_to_id``. A record id or
    digest mismatch fails the job.
    """
    frame_group = F.floor(F.col("frame") / _FRAMES_PER_READ)
    # Index rows are far smaller than their records, so Spark must not coalesce partitions by size.
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = (
        index.select("bundle", "frame", "offset", "length", "record_id")
        .repartition(n_partitions, "bundle", frame_group)
        .sortWithinPartitions("bundle", "frame")
    )
    folder = Folder(index.sparkSession, f"{archive_dir}/bundles").uri
    return map_batches(locations, _read_indexed_records, RECORDS_SCHEMA, folder=folder)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill the named columns of each revisit, such as ``payload``, from its response.

    Also adds ``refers_to``, the ``page_id`` of that response. ``records`` is read twice.
    """
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop(*columns)
    targets = responses.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    referenced = targets.join(
        revisits.select("refers_to_id").distinct(), "refers_to_id", "left_semi"
    )
    resolved = revisits.join(
        stage_as_parquet(referenced.dropDuplicates(["refers_to_id"])),
        "refers_to_id",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _with_identifiers(pages: DataFrame) -> DataFrame:
    """Add content hashes and record ids, using SHA-256 as WARC's SHA-1 is not collision-resistant."""

    def format_uuid(digest: Column) -> Column:
        pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
        return F.regexp_replace(digest, pattern, "urn:uuid:$1-$2-8$3-8$4-$5")

    payload = utf8("html")
    content_hash = expand_struct(F.struct(F.sha2(payload, 256).alias("content")))
    page_json = F.to_json(F.struct("page_id", "url", "content"))
    return pages.select(
        "page_id", "url", payload.alias("payload"), content_hash
    ).withColumn("record_id", format_uuid(F.sha2(page_json, 256)))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    refers_to_id = page["refers_to_id"]
    block = _HTTP_HEAD % len(payload) + _BLANK_LINE + (b"" if refers_to_id else payload)
    url = UNKNOWN_URL if page["url"] is None else page["url"]
    fields = {
        "WARC-Type": "revisit" if refers_to_id else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Profile": refers_to_id and REVISIT_PROFILE,
        "WARC-Refers-To": refers_to_id and f"<{refers_to_id}>",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1", "".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _parse_record(record: bytes, record_id: str) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if fields["WARC-Record-ID"] != f"<{record_id}>" or (
        is_response and _digest(payload) != digest
    ):
        raise ValueError(
            f"the record {record_id} is damaged or not where the index says"
        )
    return {
        "record_id": record_id,
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == UNKNOWN_URL
            else fields["WARC-Target-URI"]
        ),
        "refers_to_id": None if is_response else fields["WARC-Refers-To"].strip("<>"),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _build_frames(
    batches: Batches, date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Yield the uncompressed content of each frame with the locations of its records."""
    content, locations = bytearray(), []
    for page in _iter_rows(batches):
        record = _format_record(page, date)
        ids = {"record_id": page["record_id"], "page_id": page["page_id"]}
        locations.append({**ids, "offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield content, locations
            content, locations = bytearray(), []
    if locations:
        yield content, locations


def _write_bundles(
    batches: Batches,
    folder: str,
    date: str,
    frame_bytes: int,
    frames_per_bundle: int,
    level: int,
) -> Iterator[Columns]:
    frames = _build_frames(batches, date, frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with closing(SeekableWriter(f"{folder}/{bundle}", level)) as writer:
            for content, locations in chain(
                [first_frame], islice(frames, frames_per_bundle - 1)
            ):
                frame_fields = {"bundle": bundle, "frame": writer.add_frame(content)}
                yield as_columns([location | frame_fields for location in locations])


def _read_indexed_records(batches: Batches, folder: str) -> Iterator[Columns]:
    for bundle, bundle_rows in groupby(_iter_rows(batches), itemgetter("bundle")):
        with closing(SeekableReader(f"{folder}/{bundle}")) as reader:
            for frame, locations in groupby(bundle_rows, itemgetter("frame")):
                content = reader.frame(frame)
                spans = map(itemgetter("offset", "length", "record_id"), locations)
                records = [
                    _parse_record(content[offset : offset + length], record_id)
                    for offset, length, record_id in spans
                ]
                yield as_columns(records)


def _iter_rows(batches: Batches) -> Iterable[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
