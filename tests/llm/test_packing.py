import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airloom.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from airloom.llm.tables import vocabulary_file
from airloom.llm.word_encoder import WordEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents
from tests.support import frame, collect_sorted_rows

TRICKY_CHARACTERS = "aZsßÉİΣσǅяJ\u030c\u0338 \n\xa0.,!#'<|>=1"


def assert_gapless(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan_of_open_bins(lengths, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    open_loads = []
    loads = Counter()
    for length in lengths:
        candidate_loads = [load for load in open_loads if load + length <= 20]
        if candidate_loads:
            open_loads.remove(max(candidate_loads))
        elif len(open_loads) == max_open_bins and length < 20:
            open_loads.remove(max(open_loads))
        bin_id, offset = bins.place(length)
        assert offset == max(candidate_loads, default=0) == loads[bin_id]
        loads[bin_id] += length
        if loads[bin_id] < 20:
            open_loads.append(loads[bin_id])


@pytest.fixture(scope="module")
def tokenizers():
    vocab_bytes = vocabulary_file("word_bpe_49k.json").read_bytes()
    return WordEncoder(vocab_bytes), Tokenizer.from_buffer(vocab_bytes)


@settings(max_examples=3000, deadline=None)
@given(st.text(TRICKY_CHARACTERS) | st.text(st.characters(max_codepoint=0x530)))
def test_per_word_encoding_matches_full_text_tokenization(tokenizers, text):
    word_encoder, reference_tokenizer = tokenizers
    assert word_encoder.goes_by_word
    ids = np.frombuffer(word_encoder.encode(text.encode()), "<u4")
    assert list(ids) == reference_tokenizer.encode(text, add_special_tokens=False).ids


def test_rejects_item_larger_than_bin_capacity():
    with pytest.raises(ValueError, match="21"):
        OpenBins(20, 2).place(21)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_every_token_of_edge_case_documents_exactly_once(spark, name):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    expected = Counter()
    rows = [*EDGE_CASE_ROWS, *[(200 + n, " a" * n) for n in (510, 511, 512)]]
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            piece_tokens = np.array(ids[start : start + 512], "<u4")
            expected[
                doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    packed_df = pack_documents(
        make_documents(spark, rows), vocabulary_file(name), 1, 512, open_bins=16
    )
    assert (
        collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    assert_gapless(packed_df, 512)
    unpacked = Counter(
        (doc_id, part.tobytes())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, part in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    )
    assert unpacked == Counter((row[0], row[-1]) for row in expected.elements())


def test_sharded_packing_is_efficient_and_independent_of_input_partitioning(spark):
    rng = random.Random(9)
    lengths = [min(math.ceil(rng.lognormvariate(4, 1)), 512) for _ in range(30_000)]
    schema = "doc_id bigint, piece int, length bigint, offset string, wave string"
    pieces_df = frame(
        spark, [(i, 0, n, "old", "mine") for i, n in enumerate(lengths)], schema
    )
    packed_df = pack_pieces(pieces_df, sum(lengths), 512, open_bins=256)
    repacked_df = pack_pieces(
        pieces_df.repartition(7), sum(lengths), 512, open_bins=256
    )
    assert assert_gapless(packed_df, 512) < 1.005 * sum(lengths) / 512
    assert (
        len(
            {
                sequence_id >> 32
                for (sequence_id,) in collect_multiset(packed_df, "sequence_id")
            }
        )
        > 4
    )
    assert collect_multiset(packed_df, *packed_df.columns) == collect_multiset(
        repacked_df, *packed_df.columns
    )
    assert collect_multiset(packed_df, "wave") == {("mine",): len(lengths)}


def test_empty_input_returns_no_sequences(spark):
    packed_df = pack_documents(
        make_documents(spark, []), vocabulary_file("word_bpe_49k.json"), 1, 512
    )
    assert assemble_sequences(packed_df).isEmpty()
