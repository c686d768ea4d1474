"""Per-row text statistics computed with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.llm.columns import let, or_empty

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3


def text_counts(text: Column | str) -> Column:
    """Return a struct of five counts, all zero for null or empty text.

    ``n_words`` counts words delimited by ASCII whitespace, and ``word_chars`` their code points.
    ``n_symbols`` counts ``SYMBOL`` matches, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by trigrams that occur more than once.
    """
    text = or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), ""), build_counts)


def _repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, finding the few candidates by hash and verifying by text."""

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _filter_repeated(hashed, lambda packed: F.shiftright(packed, 32))
    repeats = _filter_repeated(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    covered_positions = F.transform(
        repeats,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + (WINDOW_WORDS - 1)),
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def _filter_repeated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``, which must be a prefix of their sort order."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key(item) == key(F.get(sorted_items, index - 1)))
            | (key(item) == key(F.get(sorted_items, index + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
