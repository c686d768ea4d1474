import base64
import hashlib
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from airloom.llm.seekable import SeekableReader
from airloom.llm.warc import read_index, read_records, resolve_revisits, write_archive
from tests.llm.corpus import collect_multiset, make_pages, prose

URL = "https://site.test/"
PLAIN_PAGES = [(i, f"{URL}{i}", f"<p>{prose(i)}") for i in range(40)]


@pytest.fixture
def archive(tmp_path):
    return str(tmp_path / "an archive")


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, archive):
    # A synthetic payload that mimics the boundary between two WARC records.
    boundary_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n漢\0"
    cases = [
        ((1, URL, "same"), "revisit", 9),
        ((9, URL, "same"), "response", None),
        ((9, URL, "same"), "response", None),
        ((None, None, "same"), "revisit", 9),
        ((2, "", None), "revisit", 3),
        ((3, f"{URL}é", ""), "response", None),
        ((0, URL, boundary_payload), "response", None),
        ((0, URL, prose(1, 400_000)), "response", None),
    ]
    index = write_archive(make_pages(spark, [page for page, _, _ in cases]), archive)
    records = resolve_revisits(read_records(index, archive), "payload")
    expected = Counter()
    for (page_id, url, html), *record_fields in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, url, payload, digest, *record_fields] += 1
    columns = (
        "page_id",
        "url",
        "payload",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert collect_multiset(records, *columns) == expected


def test_small_payloads_skip_deduplication_and_urls_cannot_inject_headers(
    spark, archive
):
    rows = [
        (1, f"{URL}\r\nPage-ID: 7", "ab"),
        (2, URL, "ab"),
        (3, URL, "abc"),
        (4, URL, "abc"),
    ]
    records = read_records(
        write_archive(make_pages(spark, rows), archive, min_revisit_bytes=3), archive
    )
    assert collect_multiset(
        records.where("record_type = 'revisit'"), "page_id", "payload"
    ) == {(3, None): 1}
    assert collect_multiset(records.where("page_id = 1"), "url") == {
        (f"{URL}%0D%0APage-ID:%207",): 1
    }


def test_bundles_conform_to_warc_and_seekable_zstd_formats(spark, archive):
    size_options = {"frame_bytes": 4000, "frames_per_bundle": 4}
    captured_at = datetime(2024, 5, 6, 12, tzinfo=UTC)
    pages_df = make_pages(spark, PLAIN_PAGES).coalesce(1)
    index = write_archive(
        pages_df, archive, captured_at=captured_at, **size_options
    ).collect()
    assert len({entry.bundle for entry in index}) > 1
    assert {entry.frame for entry in index} == {0, 1, 2, 3}
    for entry in index:
        data = Path(archive, "bundles", entry.bundle).read_bytes()
        n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        seek_table = data[-17 - 8 * n_frames : -9]
        header, *sizes = struct.iter_unpack("<II", seek_table)
        assert (header, flags, magic) == ((0x184D2A5E, 8 * n_frames + 9), 0, 0x8F92EAB1)
        assert (
            sum(compressed_size for compressed_size, _ in sizes)
            == len(data) - len(seek_table) - 9
        )
        stream = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        start = (
            sum(decompressed_size for _, decompressed_size in sizes[: entry.frame])
            + entry.offset
        )
        warc_header, block = (
            stream.read()[start : start + entry.length].decode().split("\r\n\r\n", 1)
        )
        assert warc_header.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
        assert f"WARC-Record-ID: <{entry.record_id}>" in warc_header
        assert "WARC-Date: 2024-05-06T12:00:00Z" in warc_header
        assert warc_header.endswith(f"Content-Length: {len(block.encode()) - 4}")
        assert block.endswith(f"\r\n\r\n{PLAIN_PAGES[entry.page_id][2]}\r\n\r\n")


def test_lookup_reads_only_its_frame_and_detects_corruption(spark, archive):
    index = write_archive(
        make_pages(spark, PLAIN_PAGES).coalesce(1), archive, frame_bytes=4000
    )
    for bundle in Path(archive, "bundles").iterdir():
        # Deliberately corrupt the first frame.
        bundle.write_bytes(
            bundle.read_bytes()[:50] + bytes(20) + bundle.read_bytes()[70:]
        )
    lookup_df = index.where("frame = 2")
    expected = {
        (i, PLAIN_PAGES[i][2].encode()): 1
        for (i,) in collect_multiset(lookup_df, "page_id")
    }
    assert (
        collect_multiset(read_records(lookup_df, archive), "page_id", "payload")
        == expected
        != {}
    )
    with pytest.raises(PythonException, match="ZstdError"):
        read_records(index, archive).collect()


def test_orphaned_bundle_from_failed_task_is_ignored(spark, archive):
    write_archive(make_pages(spark, PLAIN_PAGES), archive)
    orphaned_bundle = Path(archive, "bundles", "lost.warc.zst")
    orphaned_bundle.write_bytes(zstandard.compress(b"WARC/1.1\r\n"))
    assert read_records(read_index(spark, archive), archive).count() == len(PLAIN_PAGES)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(orphaned_bundle.as_uri())


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, archive):
    assert read_records(
        write_archive(make_pages(spark, []), archive), archive
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(make_pages(spark, PLAIN_PAGES), archive)
