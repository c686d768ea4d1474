"""Link nodes that share marks on enough distinct occasions, without materializing all pairs.

A self-join on the marks would produce 50 million rows a minute for a room of 10,000 devices.
Instead, nodes with identical shared marks are first collapsed into one weighted equivalence class
(``kind``). Classes are hashed into blocks, and each pair of blocks with a mark in common forms a
tile, processed by one task. Within a tile, the classes that have a mark are stored as a bitset, so
a few bitwise operations compare every class in one block with every class in the other. A tile
emits only link counts and enough edges to preserve connectivity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.operators.pieces import max_group_rows
from airloom.operators.tasks import apply_to_groups
from airloom.sources.folders import stage_as_parquet

_TILE_RESULT_SCHEMA = "kind bigint, n_met bigint, others array<bigint>"
# Limits each bit array that a task holds in memory to 32 MB.
_MAX_BITS_PER_BATCH = 1 << 28


def find_links(marks: DataFrame, needed: int) -> tuple[DataFrame, DataFrame]:
    """Link nodes that share marks on at least ``needed`` distinct occasions. The result is exact.

    ``marks`` has the columns ``node`` and ``mark``, a struct with the field ``occasion``. Returns
    each linked ``node``'s degree (``n_links``) and edges (``a``, ``b``) that preserve connectivity.
    """
    distinct_marks = stage_as_parquet(marks.distinct())
    shared_counts = distinct_marks.groupBy("mark").count().where(F.col("count") > 1)
    mark_ids = stage_as_parquet(
        shared_counts.select("mark", F.monotonically_increasing_id().alias("mark_id"))
    )
    shared_marks = stage_as_parquet(
        distinct_marks.join(mark_ids, "mark").select("node", "mark.occasion", "mark_id")
    )

    signature = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "mark_id")) for seed in range(2))
    )
    nodes = stage_as_parquet(
        shared_marks.groupBy("node")
        .agg(
            signature.cast("struct<a: long, b: long>").alias("signature"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") >= needed)
    )
    classes = stage_as_parquet(
        nodes.groupBy("signature")
        .agg(F.min("node").alias("head"), F.count("*").alias("weight"))
        .withColumn("kind", F.monotonically_increasing_id())
    )
    class_marks = shared_marks.join(classes, F.col("node") == F.col("head"))
    overlaps = _compute_tile_overlaps(
        stage_as_parquet(class_marks.select("kind", "weight", "occasion", "mark_id")),
        needed,
    )

    # A class that matches any other also matches itself, so subtract each node's self-match.
    degrees = (
        overlaps.groupBy("kind")
        .agg((F.sum("n_met") - 1).alias("n_links"))
        .where("n_links > 0")
    )
    linked_nodes = stage_as_parquet(
        nodes.join(stage_as_parquet(classes.join(degrees, "kind")), "signature")
    )
    representatives = classes.select("kind", "head")
    class_edges = (
        overlaps.select("kind", F.explode("others").alias("other"))
        .join(representatives.toDF("kind", "a"), "kind")
        .join(representatives.toDF("other", "b"), "other")
    )
    edges = class_edges.select("a", "b").union(linked_nodes.select("node", "head"))
    return linked_nodes.select("node", "n_links"), stage_as_parquet(
        edges.where("a != b")
    )


def _compute_tile_overlaps(marks: DataFrame, needed: int) -> DataFrame:
    """Return, per tile and ``kind``, the total weight of matching classes and some of their ids."""
    block = F.pmod(F.xxhash64("kind"), F.lit(_choose_block_count(marks)))
    blocks_by_mark = stage_as_parquet(
        marks.groupBy("mark_id").agg(F.collect_set(block).alias("blocks"))
    )
    tiled = (
        marks.join(blocks_by_mark, "mark_id")
        .withColumn("other", F.explode("blocks"))
        .select(
            *marks.columns,
            F.least(block, "other").alias("low"),
            F.greatest(block, "other").alias("high"),
            (block <= F.col("other")).alias("is_low"),
        )
    )
    schema = StructType.fromDDL(_TILE_RESULT_SCHEMA)
    return stage_as_parquet(
        apply_to_groups(tiled, ["low", "high"], _link_tile, schema, needed=needed)
    )


def _choose_block_count(marks: DataFrame) -> int:
    """Choose enough blocks to give each core a tile and keep tiles within the group size limit.

    Each row is replicated to one tile for every block that contains its mark.
    """
    blocks_for_size = 2 * marks.count() / max_group_rows(marks.sparkSession)
    blocks_for_cores = math.sqrt(2 * marks.sparkSession.sparkContext.defaultParallelism)
    return math.ceil(max(blocks_for_size, blocks_for_cores))


def _link_tile(tile: pa.Table, needed: int) -> pa.Table:
    tile = tile.sort_by([("kind", "ascending"), ("occasion", "ascending")])
    is_low = tile["is_low"].to_numpy()
    low = tile.filter(is_low)
    high = tile.filter(~is_low)
    block_pairs = [(low, high), (high, low)] if len(high) else [(low, low)]
    links = [
        link
        for left, right in block_pairs
        for link in _find_block_links(left, right, needed)
    ]
    columns = ("kind", "n_met", "others")
    return pa.table(
        {name: [link[index] for link in links] for index, name in enumerate(columns)}
    )


def _find_block_links(
    left: pa.Table, right: pa.Table, needed: int
) -> list[tuple[int, int, list[int]]]:
    """Return (``left`` class, matched weight, ``right`` classes needed for connectivity) tuples."""
    left_classes, left_class_idx = np.unique(
        left["kind"].to_numpy(), return_inverse=True
    )
    right_classes, first_rows, right_class_idx = np.unique(
        right["kind"].to_numpy(), return_index=True, return_inverse=True
    )
    occasions = left["occasion"].to_numpy()
    weights = right["weight"].to_numpy()[first_rows]
    all_marks = np.r_[left["mark_id"].to_numpy(), right["mark_id"].to_numpy()]
    marks, mark_idx = np.unique(all_marks, return_inverse=True)
    mark_idx, right_mark_idx = np.split(mark_idx, [len(left)])

    links = []
    batch_size = max(64, _MAX_BITS_PER_BATCH // (len(left) + len(marks)))
    for start in range(0, len(right_classes), batch_size):
        batch = slice(start, start + batch_size)
        rows = slice(*right_class_idx.searchsorted([start, start + batch_size]))
        bitsets = _build_bitsets(
            right_mark_idx[rows], right_class_idx[rows] - start, len(marks)
        )
        candidates = np.flatnonzero(bitsets.any(axis=1)[mark_idx])
        matches = _find_frequent_overlaps(
            left_class_idx[candidates],
            occasions[candidates],
            bitsets[mark_idx[candidates]],
            needed,
        )
        bit_planes = _build_bitsets(
            *np.nonzero(weights[batch] >> np.arange(63)[:, None] & 1), 63
        )
        matched_weights = sum(
            np.bitwise_count(matches & bit_planes[bit]).sum(axis=1, dtype=np.int64)
            << bit
            for bit in np.flatnonzero(bit_planes.any(axis=1))
        )
        components = _UnionFind()
        for index in np.flatnonzero(matched_weights):
            roots = components.join(int.from_bytes(matches[index].tobytes(), "little"))
            links.append(
                (
                    left_classes[index],
                    matched_weights[index],
                    right_classes[batch][roots].tolist(),
                )
            )
    return links


def _build_bitsets(row: np.ndarray, bit: np.ndarray, n_rows: int) -> np.ndarray:
    """Build rows of 64-bit words with the given bits set."""
    words = np.zeros((n_rows, bit.max() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        words, (row, bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64)
    )
    return words


def _find_frequent_overlaps(
    class_idx: np.ndarray, occasions: np.ndarray, bitsets: np.ndarray, needed: int
) -> np.ndarray:
    """Return, per class, the bits set in its ``bitsets`` rows on at least ``needed`` occasions."""
    # at_least[k] holds the bits that were set on at least k occasions so far.
    at_least = np.zeros(
        (needed + 1, class_idx.max(initial=-1) + 1, bitsets.shape[1]), np.uint64
    )
    at_least[0] = ~np.uint64(0)
    starts = np.flatnonzero(
        (np.diff(class_idx, prepend=-1) != 0) | (np.diff(occasions, prepend=0) != 0)
    )
    occasion_bits = np.bitwise_or.reduceat(bitsets, starts)
    class_idx = class_idx[starts]
    ranks = np.arange(len(class_idx)) - class_idx.searchsorted(class_idx)
    for rows in np.split(
        np.argsort(ranks, kind="stable"), np.bincount(ranks).cumsum()[:-1]
    ):
        at_least[1:, class_idx[rows]] |= (
            at_least[:-1, class_idx[rows]] & occasion_bits[rows]
        )
    return at_least[needed]


class _UnionFind:
    """Disjoint sets of bit positions. Each position starts as a singleton."""

    def __init__(self) -> None:
        self._members: dict[int, int] = {}
        self._merged_into: dict[int, int] = {}

    def join(self, bits: int) -> list[int]:
        """Merge the sets that intersect ``bits`` and return their roots from before the merge."""
        sets_by_root = {}
        while bits:
            root = bits.bit_length() - 1
            while root in self._merged_into:
                root = self._merged_into[root]
            sets_by_root[root] = self._members.pop(root, 1 << root)
            bits &= ~sets_by_root[root]
        new_root = max(sets_by_root, key=lambda root: sets_by_root[root].bit_count())
        self._members[new_root] = sum(sets_by_root.values())
        self._merged_into |= {
            root: new_root for root in sets_by_root if root != new_root
        }
        return list(sets_by_root)
