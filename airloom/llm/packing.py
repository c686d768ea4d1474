"""Packing documents into training sequences with bounded-space online best-fit bin packing.

Each incoming piece goes into the open sequence where it leaves the least free space. The number of
open sequences is capped, and the fullest is closed when a new one is needed (Csirik and Johnson,
2001). A task can therefore stream any number of pieces in constant memory.

Best fit wastes the least space when long pieces come first. Pieces are therefore hash-bucketed into
waves, each sized to fill about half of the open sequences and sorted by descending length. Several
waves form a shard, which is packed independently. The result does not depend on input partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.llm.columns import utf8
from airloom.llm.word_encoder import ID_TYPE, CACHE_WORDS, WordEncoder
from airloom.llm.workers import (
    Batches,
    Columns,
    WorkerSingleton,
    as_columns,
    map_batches,
)

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_BYTES_PER_TOKEN = 3
_WAVES_PER_SHARD = 8
_MAX_SHARDS = 100_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int,
    open_bins: int = 1024,
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and assign sequences with ``pack_pieces``."""
    # Use a smaller cache: shuffling token ids fills the executor heap, leaving workers less memory.
    pieces = split_into_pieces(docs, tokenizer_file, end_id, capacity, CACHE_WORDS // 3)
    return pack_pieces(pieces, estimate_tokens(docs), capacity, open_bins)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int,
    memo_words: int = CACHE_WORDS,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``), splitting only those that exceed ``capacity``.

    ``end_id`` is appended to each document's token ids. Each output row has ``doc_id``, the
    ``piece`` index, its ``start`` and ``length`` in tokens, and its ``ids`` as little-endian 32-bit
    integers. Null text yields only ``end_id``. Rows with null or duplicate ids are split normally.
    Each worker caches the ids of ``memo_words`` words, which affects speed but not the result.
    """
    make_encoder = partial(WordEncoder, memo_words=memo_words)
    encoder = WorkerSingleton(
        docs.sparkSession, make_encoder, Path(tokenizer_file).read_bytes()
    )
    texts = docs.select("doc_id", utf8("text").alias("text"))
    return map_batches(
        texts,
        _split_batches,
        PIECES_SCHEMA,
        encoder=encoder,
        end_id=end_id,
        capacity=capacity,
    )


def estimate_tokens(docs: DataFrame) -> int:
    """Estimate the total token count of ``docs``, accurately enough to size the waves."""
    n_docs, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return n_docs + (n_bytes or 0) // _BYTES_PER_TOKEN


def pack_pieces(
    pieces: DataFrame, n_tokens: int, capacity: int, open_bins: int = 1024
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``, ...).

    ``n_tokens`` is their approximate total length. Each sequence is filled contiguously from offset
    0 and holds at most ``capacity`` tokens; a longer piece fails the job. Existing ``sequence_id``
    and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    n_waves = max(math.ceil(2 * n_tokens / (capacity * open_bins)), 1)
    n_shards = min(math.ceil(n_waves / _WAVES_PER_SHARD), _MAX_SHARDS)
    wave = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_waves))
    sorted_df = (
        pieces.drop("sequence_id", "offset")
        .select(F.struct("*").alias("row"), wave.alias("wave"))
        .withColumn("shard", (F.col("wave") % n_shards).cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("wave", F.desc("row.length"), "row.doc_id", "row.piece")
    )
    placement_schema = StructType.fromDDL("sequence_id bigint, offset bigint")
    schema = StructType([sorted_df.schema["row"], *placement_schema])
    packed = map_batches(
        sorted_df, _pack_batches, schema, capacity=capacity, open_bins=open_bins
    )
    return packed.select("row.*", *placement_schema.names)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


class OpenBins:
    """A pool of at most ``limit`` open bins. Bit ``n`` of a bitset marks a bin with ``n`` free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._has_free = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit bin and return the bin id and the item's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(f"a length of {length} is not from 1 to {self._capacity}")
        if candidates := self._has_free >> length << length:
            free_space, bin_id = self._take_fullest(candidates)
        else:
            if self._n_open == self._limit and length < self._capacity:
                self._take_fullest(self._has_free)
            free_space = self._capacity
            bin_id = self._n_opened
            self._n_opened += 1
        if remaining := free_space - length:
            self._by_free[remaining].append(bin_id)
            self._has_free |= 1 << remaining
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, candidates: int) -> tuple[int, int]:
        free_space = (candidates & -candidates).bit_length() - 1
        bin_id = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._has_free ^= 1 << free_space
        self._n_open -= 1
        return free_space, bin_id


def _split_batches(
    batches: Batches, encoder: WorkerSingleton[WordEncoder], end_id: int, capacity: int
) -> Iterator[Columns]:
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    for batch in batches:
        pieces = []
        for doc in batch.to_pylist():
            token_ids = np.frombuffer(
                encoder.get().encode(doc["text"]) + end_bytes, ID_TYPE
            )
            for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
                piece = token_ids[start : start + capacity]
                metadata = {
                    "doc_id": doc["doc_id"],
                    "piece": piece_index,
                    "start": start,
                }
                pieces.append(
                    {**metadata, "length": len(piece), "ids": piece.tobytes()}
                )
        yield as_columns(pieces)


def _pack_batches(batches: Batches, capacity: int, open_bins: int) -> Iterator[Columns]:
    """Pack one partition (a single shard). The shard id forms the upper 32 bits of sequence ids."""
    bins = OpenBins(capacity, open_bins)
    for batch in batches:
        lengths = batch["row"].field("length").to_pylist()
        bin_ids, offsets = np.array([bins.place(length) for length in lengths]).T
        sequence_ids = batch["shard"].to_numpy().astype(np.int64) << 32 | bin_ids
        yield {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
