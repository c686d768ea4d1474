import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from airloom.llm import simhash
from airloom.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from airloom.sources.folders import stage_as_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents, prose
from tests.support import frame, get_physical_plan

# Each text in a cluster extends the previous one by a word, forming long near-duplicate chains.
NEAR_DUPLICATE_ROWS = [
    (
        1000 - 40 * cluster - step,
        prose(cluster, 900) + " new" * (step > 0) + prose(99, step),
    )
    for cluster in range(4)
    for step in range(40)
]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) & (2**64 - 1)).bit_count()


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


@pytest.fixture(scope="module")
def by_hand():
    """Return the expected (doc_id, fingerprint, component_id) rows, computed by comparing all pairs."""
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in [*EDGE_CASE_ROWS, *NEAR_DUPLICATE_ROWS]
    ]
    components = {fingerprint: frozenset([fingerprint]) for _, fingerprint in rows}
    for left, right in combinations(list(components), 2):
        if hamming_distance(left, right) <= 2:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    assert max(map(len, components.values())) > 3

    def get_component_id(fingerprint):
        return min(
            (
                i
                for i, candidate in rows
                if candidate in components[fingerprint] and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_component_id(fingerprint))
        for doc_id, fingerprint in rows
    ]


def test_connected_components_match_brute_force(spark, by_hand):
    result_df = find_near_duplicates(
        make_documents(spark, [*EDGE_CASE_ROWS, *NEAR_DUPLICATE_ROWS])
    )
    assert collect_multiset(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == Counter(by_hand)


def test_dedup_keeps_one_full_row_per_component(spark, by_hand):
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, *NEAR_DUPLICATE_ROWS])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (i,) for i, _, component_id in set(by_hand) if i == component_id
    )


def test_filters_distinct_rows_without_shuffling_text(spark, by_hand):
    deduped_df = drop_near_duplicates(
        stage_as_parquet(make_documents(spark, NEAR_DUPLICATE_ROWS))
    )
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    keep_ids = {
        component_id
        for doc_id, _, component_id in by_hand
        if doc_id in dict(NEAR_DUPLICATE_ROWS)
    }
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        row for row in NEAR_DUPLICATE_ROWS if row[0] in keep_ids
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_splits_oversized_buckets_without_losing_pairs(
    spark, monkeypatch, max_distance
):
    rng = random.Random(8)
    base_bits = rng.getrandbits(64)
    flip_masks = [1 << bit for bit in (*range(0, 64, 3), 1, 2, 62)]
    variants = [
        base_bits ^ sum(rng.sample(flip_masks, rng.randrange(4))) for _ in range(500)
    ]
    fingerprints = sorted(
        {to_signed_int64(bits) for bits in [*variants, 0, 1, 2**63, 2**64 - 1]}
    )
    original_verify = simhash._verified
    bucket_sizes = []

    def record_sizes_and_verify(bucketed_df, distance_threshold):
        bucket_sizes.extend(collect_multiset(bucketed_df, "free", "fixed").values())
        return original_verify(bucketed_df, distance_threshold)

    monkeypatch.setattr(simhash, "_verified", record_sizes_and_verify)
    fingerprints_df = frame(
        spark, [(bits,) for bits in fingerprints], "fingerprint bigint"
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert collect_multiset(
        find_close_pairs(fingerprints_df, max_distance, bucket_size=40), "a", "b"
    ) == Counter(expected)
    assert max(bucket_sizes) <= 40


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
