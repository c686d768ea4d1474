import base64
import random
import sys
from collections import Counter
from functools import cache

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airloom.llm.bpe import decode_documents, edit_documents, encode_documents
from airloom.llm.prefix_bpe import PrefixEncoder
from airloom.llm.splitting import SPLIT_PATTERN
from airloom.llm.tables import vocabulary_file
from airloom.llm.workers import BoundedCache
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import frame, collect_sorted_rows

RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
TRICKY_TEXTS = st.text(" \n\t\xa0\u3000aast'le.=-01é漢😀", max_size=40)


@cache
def encoder(name=RANK_FILES[0]):
    return PrefixEncoder(vocabulary_file(name).read_bytes())


@cache
def by_merging(name=RANK_FILES[0], pattern=SPLIT_PATTERN):
    ranks = {token: rank for rank, token in encoder(name).tokens.items()}
    reference_encoder = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoder.encode_ordinary


@pytest.mark.parametrize("name", RANK_FILES)
def test_concatenated_and_repeated_tokens_match_tiktoken(name):
    rng = random.Random(5)
    tokens = list(encoder(name).tokens.values())
    concatenated = [
        b"".join(rng.choices(tokens, k=4)).replace(b" ", b"") for _ in range(20_000)
    ]
    repeated = [token * count for token in tokens[:600] for count in (3, 4, 7, 70)]
    for text in (
        data.decode(errors="ignore") for data in [*tokens, *concatenated, *repeated]
    ):
        assert list(encoder(name).encode(text.encode())) == by_merging(name)(text)


def test_splitting_matches_tiktoken_for_every_code_point():
    surrogates = range(0xD800, 0xE000)
    for start in range(0, sys.maxunicode, 16):
        # An apostrophe starts a contraction only after a letter, number or space.
        code_points = (
            code for code in range(start, start + 16) if code not in surrogates
        )
        text = "".join(f"{chr(code)}'s" for code in code_points)
        assert list(encoder().encode(text.encode())) == by_merging()(
            text
        ), f"near U+{start:X}"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab -=thein", max_size=150), max_size=4))
def test_incremental_encoding_matches_tiktoken_for_every_prefix(chunks):
    prefix_table, data = [], b""
    for chunk in chunks:
        data += chunk.encode()
        encoder().extend(prefix_table, data)
    encode_unsplit = by_merging(pattern=r"(?s).+")
    for length in range(len(data) + 1):
        assert encoder().ids_of_prefix(prefix_table, length) == encode_unsplit(
            data[:length].decode()
        )


@settings(max_examples=2000, deadline=None)
@given(TRICKY_TEXTS, TRICKY_TEXTS, TRICKY_TEXTS, TRICKY_TEXTS)
def test_splice_matches_full_reencoding(prefix, old_text, new_text, suffix):
    start = len(prefix.encode())
    end = len((prefix + old_text).encode())
    spliced_ids = encoder().splice(
        by_merging()(prefix + old_text + suffix), start, end, new_text.encode()
    )
    assert spliced_ids == by_merging()(prefix + new_text + suffix)


def test_splice_reencodes_only_surrounding_words(monkeypatch):
    encode_calls = []
    monkeypatch.setattr(
        encoder(), "encode", lambda text: encode_calls.append(text) or []
    )
    encoder().splice(by_merging()("one two three " * 500), 704, 707, b"2")
    assert encode_calls == [b" one 2"]


def test_edge_case_documents_match_tiktoken_and_round_trip(spark):
    rank_file = vocabulary_file(RANK_FILES[0])
    encoded_df = encode_documents(
        make_documents(spark, EDGE_CASE_ROWS), rank_file, round_trip=True
    )
    expected_texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    actual = Counter(
        (row.doc_id, tuple(row.ids), row.decoded.decode())
        for row in encoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(by_merging()(text)), text) for doc_id, text in expected_texts
    )
    decoded_rows = decode_documents(encoded_df, rank_file).collect()
    assert Counter(
        (row.doc_id, row.decoded.decode()) for row in decoded_rows
    ) == Counter(expected_texts)
    assert encode_documents(make_documents(spark, []), rank_file).isEmpty()


def test_edits_append_insert_delete_and_replace(spark):
    ids = by_merging()("the cat sat")
    edits = {
        "the cat sating": (ids, None, None, "ing"),
        "the tomcat sat": (ids, 4, None, "tom"),
        "the sat": (ids, 3, 7, None),
        "all": (ids, -5, 99, "all"),
        "new": (None, 2, 1, "new"),
    }
    schema = "doc_id bigint, ids array<int>, start int, end int, text string"
    input_df = frame(
        spark, [(i, *edit) for i, edit in enumerate(edits.values())], schema
    )
    edited_df = edit_documents(input_df, vocabulary_file(RANK_FILES[0]))
    assert collect_sorted_rows(edited_df) == list(enumerate(map(by_merging(), edits)))


def test_rejects_vocabulary_with_unmergeable_token_or_missing_byte():
    tokens = [*(bytes([code]) for code in range(256)), b"abc"]
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    ]
    with pytest.raises(ValueError, match="no merge"):
        PrefixEncoder(b"\n".join(lines))
    with pytest.raises(ValueError, match="single bytes"):
        PrefixEncoder(b"\n".join(lines[1:256]))


def test_bounded_cache_limits_size_and_returns_correct_values():
    bounded_cache = BoundedCache(str.upper, most=8)
    words = [*map("w{}".format, range(50)), "long" * 100]
    assert [bounded_cache[word] for word in words * 2] == [
        word.upper() for word in words * 2
    ]
    assert len(bounded_cache) <= 8
    assert words[0] in bounded_cache
    assert words[-1] not in bounded_cache
