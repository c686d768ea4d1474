"""A ``tokenizers`` wrapper that produces the same token ids several times faster where possible.

The library spends most of its time on normalization and pre-tokenization, where it tracks every
offset. If a tokenizer discards whitespace, the result can be cached per distinct word. Words of
plain letters skip both steps: each letter's normalized form is precomputed, so the word is passed
directly to the model. A probe string checks whether the tokenizer supports this fast path; if not,
the encoder falls back to tokenizing whole texts.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

from airloom.llm.workers import BoundedCache

ID_TYPE = np.dtype("<u4")
# Each cached word uses about 150 bytes of worker memory.
CACHE_WORDS = 1_200_000

# Latin, Greek and Cyrillic letters, and the punctuation that may follow them in a plain word.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PUNCTUATION = '!"#$%&()*,.:;?'


class WordEncoder:
    """A tokenizer loaded from JSON that encodes without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: bytes, memo_words: int = CACHE_WORDS) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        pretokens = {letter: self._parts(letter) for letter in _LETTERS}
        self._spelling = {
            ord(letter): parts[0]
            for letter, parts in pretokens.items()
            if len(parts) == 1
        }
        letters = "".join(map(chr, self._spelling))
        self._plain_word = re.compile(f"([{letters}]+)([{_PUNCTUATION}]*)").fullmatch
        self._words, self._marks = BoundedCache(
            self._word_ids, memo_words
        ), BoundedCache(self._ids, most=10_000)

        punctuation_cases = "".join(
            f" Up{mark} it{mark}{mark}" for mark in _PUNCTUATION
        )
        probe = f" {letters}  {' '.join(letters)}{punctuation_cases}\n\none\ttwo\x0b3\x0c-\r"
        self.goes_by_word = self._ids(probe) == self._by_word(probe.encode())

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text into token ids packed as ``ID_TYPE``."""
        if self.goes_by_word:
            return self._by_word(text)
        return self._ids(text.decode(errors="replace"))

    def _parts(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, ID_TYPE).tobytes()

    def _by_word(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (match := self._plain_word(text)):
            return self._ids(text)
        tokens = self._model.tokenize(match[1].translate(self._spelling))
        return (
            np.array([token.id for token in tokens], ID_TYPE).tobytes()
            + self._marks[match[2]]
        )
