"""Find token sequences repeated across pages using a suffix array."""

from __future__ import annotations

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens, which must be small non-negative integers.

    Uses prefix doubling (Manber and Myers, 1993), packing as many ranks as fit into each sort key.
    Returns the start offsets in sorted order and their dense ranks. Suffixes with the same prefix
    share a rank and keep their original order.
    """
    rank, prefix_len = tokens.astype(np.int64) + 1, 1
    while prefix_len < depth:
        rank_bits = int(rank.max(initial=1)).bit_length()
        next_len = min(63 // rank_bits * prefix_len, depth)
        keys = rank
        for offset in [
            *range(prefix_len, next_len - prefix_len, prefix_len),
            next_len - prefix_len,
        ]:
            keys = keys << rank_bits
            keys[:-offset] |= rank[offset:]
        rank = np.unique(keys, return_inverse=True)[1] + 1
        prefix_len = next_len
    sorted_keys = np.sort(rank << 32 | np.arange(len(rank)))
    return sorted_keys & 0xFFFFFFFF, (sorted_keys >> 32) - 1


def find_runs(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Assign an ID to each distinct run (n-gram) of ``length`` tokens in concatenated pages.

    Returns the ID of the run starting at each token, and the number of pages containing each run.
    """
    starts, ranks = suffix_array(tokens, length)
    is_first_in_page = (np.diff(ranks, prepend=-1) != 0) | (
        np.diff(page_ids[starts], prepend=-1) != 0
    )
    run_ids = np.empty(len(tokens), np.int64)
    run_ids[starts] = ranks
    return run_ids, np.bincount(ranks[is_first_in_page])


def run_hashes(
    tokens: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` tokens at each start offset."""
    hashes = np.full(len(starts), seed, np.int64).view(np.uint64)
    for offset in range(length):
        hashes = (hashes ^ tokens[starts + offset].view(np.uint64)) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def coverage_mask(is_start: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the tokens covered by a window of ``length`` from any marked start.

    A longer repeat is the union of its windows, so the mask also covers longer repeats.
    """
    start_counts = np.cumsum(is_start)
    return (
        start_counts
        > np.r_[np.zeros(length, np.int64), start_counts][: len(start_counts)]
    )
