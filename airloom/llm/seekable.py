"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file. Tasks
access files through Arrow, which supports ``file:``, ``hdfs:``, ``s3:``, ``gs:`` and ``abfs:``.
"""

from __future__ import annotations

import re
import struct
from itertools import accumulate

import zstandard
from pyarrow.fs import FileSystem

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_WITH_CHECKSUMS = 0x80


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class SeekableWriter:
    """Writes frames to a new file. The file is not seekable until the writer is closed."""

    def __init__(self, uri: str, level: int) -> None:
        fs, path = _resolve_filesystem(uri)
        self._stream = fs.open_output_stream(path, compression=None)
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Compress ``content``, append it as a frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def close(self) -> None:
        """Append the seek table and close the file."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        with self._stream:
            self._stream.write(
                struct.pack(_HEADER, SKIPPABLE_MAGIC, len(table)) + table
            )


class SeekableReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, uri: str) -> None:
        fs, path = _resolve_filesystem(uri)
        self._file = fs.open_input_file(path)
        table_end = max(self._file.size() - _FOOTER_BYTES, 0)
        footer = self._file.read_at(_FOOTER_BYTES, table_end).ljust(_FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} does not end in a seek table")
        entry_fmt = f"{_ENTRY}I" if flags & _WITH_CHECKSUMS else _ENTRY
        table_bytes = n_frames * struct.calcsize(entry_fmt)
        table = self._file.read_at(table_bytes, table_end - table_bytes)
        self._starts = [
            0,
            *accumulate(sizes[0] for sizes in struct.iter_unpack(entry_fmt, table)),
        ]

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``, verifying its checksum."""
        start, end = self._starts[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))

    def close(self) -> None:
        """Close the file."""
        self._file.close()
