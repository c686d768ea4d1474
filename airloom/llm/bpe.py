"""Byte-level BPE for whole corpora: encoding, decoding and editing of encoded documents.

Each operation is a single pass with no shuffle. Only the rank file is sent to the workers, each of
which builds its ``PrefixEncoder`` once and keeps a bounded cache of previously seen words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.columns import utf8
from airloom.llm.prefix_bpe import PrefixEncoder
from airloom.llm.workers import Batches, Columns, WorkerSingleton, map_batches

Encoder = WorkerSingleton[PrefixEncoder]

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


def encode_documents(
    docs: DataFrame, rank_file: str | Path, round_trip: bool = False
) -> DataFrame:
    """Encode each row of ``docs`` (``doc_id``, ``text``) as token ``ids``, without special tokens.

    With ``round_trip``, the ids are also decoded in the same pass into a binary ``decoded`` column.
    Null text yields an empty array. Rows with a null or duplicate ``doc_id`` are encoded as usual.
    """
    df = docs.select("doc_id", utf8("text").alias("text"))
    schema = f"{_ENCODED_SCHEMA}, decoded binary" if round_trip else _ENCODED_SCHEMA
    encoder = _load_encoder(docs, rank_file)
    return map_batches(
        df, _encode_batches, schema, encoder=encoder, round_trip=round_trip
    )


def decode_documents(encoded: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode each row (``doc_id``, ``ids``) into a binary ``decoded`` column.

    Null ``ids`` yield empty bytes. A token id missing from the rank file fails the job.
    """
    df = encoded.select("doc_id", "ids")
    schema = "doc_id bigint, decoded binary"
    return map_batches(
        df, _decode_batches, schema, encoder=_load_encoder(encoded, rank_file)
    )


def edit_documents(edits: DataFrame, rank_file: str | Path) -> DataFrame:
    """Apply one edit to each encoded document, producing the same ``ids`` as a full re-encode.

    Each row has ``doc_id``, ``ids``, and the ``text`` that replaces the bytes from ``start`` to
    ``end``. Both offsets must fall on character boundaries and are clamped to the document bounds.
    A null ``start`` appends, a null ``end`` inserts and a null ``text`` deletes.
    """
    start = F.coalesce("start", F.lit(sys.maxsize))
    df = edits.select(
        *("doc_id", "ids", start.alias("start")),
        *(F.coalesce("end", start).alias("end"), utf8("text").alias("text")),
    )
    return map_batches(
        df, _edit_batches, _ENCODED_SCHEMA, encoder=_load_encoder(edits, rank_file)
    )


def _load_encoder(df: DataFrame, rank_file: str | Path) -> Encoder:
    return WorkerSingleton(df.sparkSession, PrefixEncoder, Path(rank_file).read_bytes())


def _encode_batches(
    batches: Batches, encoder: Encoder, round_trip: bool
) -> Iterator[Columns]:
    for batch in batches:
        ids = [encoder.get().encode(text) for text in batch["text"].to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)])
        yield {
            "doc_id": batch["doc_id"],
            "ids": pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(ids), np.int32)
            ),
            "decoded": [
                encoder.get().decode(token_ids) for token_ids in ids if round_trip
            ],
        }


def _decode_batches(batches: Batches, encoder: Encoder) -> Iterator[Columns]:
    for batch in batches:
        decoded = [encoder.get().decode(ids or []) for ids in batch["ids"].to_pylist()]
        yield {"doc_id": batch["doc_id"], "decoded": decoded}


def _edit_batches(batches: Batches, encoder: Encoder) -> Iterator[Columns]:
    for batch in batches:
        ids = [
            encoder.get().splice(
                row["ids"] or [], row["start"], row["end"], row["text"]
            )
            for row in batch.to_pylist()
        ]
        yield {"doc_id": batch["doc_id"], "ids": ids}
