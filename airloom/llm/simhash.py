"""Near-duplicate detection by SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` blocks, so
candidate pairs are found by joining on each block and then filtered by distance. Oversized buckets
are not joined: their members can only differ in the remaining free bits, so those bits are split
into blocks again. No pair is missed, and no joined bucket exceeds ``bucket_size`` fingerprints.

Exact duplicates collapse to one fingerprint, and clustering never shuffles the document text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airloom.llm.columns import content_hash, utf8
from airloom.llm.workers import Batches, Columns, map_batches
from airloom.operators.components import connected_components
from airloom.sources.folders import stage_as_parquet

SEED = 42
BITS = 64

# Masks are signed to match the Spark longs that store the fingerprints.
_ALL_BITS = -1
_SINGLE_BITS = (*(1 << bit for bit in range(BITS - 1)), -1 << (BITS - 1))
_BUCKET_KEYS = ["free", "fixed"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Return ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest ``doc_id``. Null or blank text has fingerprint zero,
    which is matched like any other. Rows with null or duplicate ids each get their own result,
    distinguished by ``row_hash``; a component with only null ids has a null ``component_id``.
    Empty input returns no rows.
    """
    fingerprints = stage_as_parquet(compute_fingerprints(docs, shingle_words))
    components = stage_as_parquet(
        _find_components(fingerprints, max_distance, bucket_size).select(
            "fingerprint", "first"
        )
    )
    return fingerprints.join(components, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        "row_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_near_duplicates`` component, keeping all columns.

    The row with the smallest id is kept, exactly once even if it is duplicated. The text is only
    shuffled if there are duplicate rows or the set of rows to drop is too large to broadcast.
    """
    fingerprints = stage_as_parquet(compute_fingerprints(docs, shingle_words))
    components = stage_as_parquet(
        _find_components(fingerprints, max_distance, bucket_size)
    )
    row_key = F.struct("doc_id", "row_hash")
    canonical_key = F.struct("first.doc_id", "first.row_hash")
    duplicates = stage_as_parquet(
        fingerprints.join(components, "fingerprint")
        .groupBy(row_key.alias("key"), (row_key == canonical_key).alias("one_stays"))
        .count()
        .where(~F.col("one_stays") | (F.col("count") > 1))
    )
    join_key = F.struct(
        F.col("doc_id").cast("long"), content_hash("text").alias("row_hash")
    )
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    if not duplicates.where(F.col("count") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    return keyed_docs.join(
        duplicates.where(~F.col("one_stays")), "key", "left_anti"
    ).select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's ``doc_id``, ``row_hash`` and 64-bit SimHash ``fingerprint``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words (or
    all words of a shorter text), joined by spaces and hashed with XXH64. Each fingerprint bit is a
    majority vote over the shingle hashes, counting every occurrence of a repeated shingle.
    """
    encoded_docs = docs.select(
        "doc_id", content_hash("text").alias("row_hash"), utf8("text").alias("text")
    )
    schema = "doc_id bigint, row_hash bigint, fingerprint bigint"
    return map_batches(
        encoded_docs, _fingerprint_batches, schema, shingle_words=shingle_words
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    # A bucket of more than 2 ** max_distance values always has enough free bits to be split.
    bucket_size = max(bucket_size, 1 << max_distance)
    rows = fingerprints.select(
        "fingerprint", F.lit(_ALL_BITS).cast("long").alias("free")
    )
    pairs = rows.toDF("a", "b").limit(0)
    masks = [_ALL_BITS]
    while masks:
        bucketed = _explode_buckets(rows, masks, max_distance + 1)
        bucket_counts = bucketed.groupBy(*_BUCKET_KEYS).count()
        oversized = stage_as_parquet(
            bucket_counts.where(F.col("count") > bucket_size).select(*_BUCKET_KEYS)
        )
        pairs = pairs.union(
            _verified(bucketed.join(oversized, _BUCKET_KEYS, "left_anti"), max_distance)
        )
        if masks := [row.free for row in oversized.select("free").distinct().collect()]:
            rows = stage_as_parquet(
                bucketed.join(oversized, _BUCKET_KEYS, "left_semi").distinct()
            )
    return pairs.distinct()


def _explode_buckets(rows: DataFrame, masks: list[int], n_blocks: int) -> DataFrame:
    """Explode each row into one row per block of ``free`` bits, moving that block to ``fixed``."""

    def format_child_masks(mask: int) -> str:
        bits = [bit for bit in _SINGLE_BITS if mask & bit]
        return ", ".join(
            f"{mask - sum(bits[block::n_blocks])}L" for block in range(n_blocks)
        )

    entries = (f"{mask}L, array({format_child_masks(mask)})" for mask in masks)
    free_mask = F.explode(F.expr(f"map({', '.join(entries)})[free]")).alias("free")
    return rows.select("fingerprint", free_mask).withColumn(
        "fixed", F.expr("fingerprint & ~free")
    )


def _verified(placed: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        placed.select(*_BUCKET_KEYS, F.col("fingerprint").alias(name)) for name in "ab"
    )
    is_close = F.expr(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    return left.join(right, _BUCKET_KEYS).where(is_close).select("a", "b")


def _find_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Map each fingerprint in a multi-row component to that component's canonical row, ``first``."""
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_hash")
    distinct = stage_as_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    edges = stage_as_parquet(find_close_pairs(distinct, max_distance, bucket_size))
    components = stage_as_parquet(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    members = stage_as_parquet(
        distinct.join(components, "fingerprint", "left")
        .where(F.col("component").isNotNull() | (F.col("n") > 1))
        .select(
            "fingerprint",
            F.coalesce("component", "fingerprint").alias("component"),
            "first",
        )
    )
    canonical_rows = stage_as_parquet(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    return members.drop("first").join(canonical_rows, "component")


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = b"".join(
            _fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        )
        yield {
            "doc_id": batch["doc_id"],
            "row_hash": batch["row_hash"],
            "fingerprint": np.frombuffer(fingerprints, np.int64),
        }


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
