"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding
(Berglund and van der Merwe, 2023). Among the tokens that end a given prefix, exactly one is
therefore compatible with the last token of the preceding bytes. A table of these last tokens
represents the encoding of every prefix, and appending bytes never changes existing entries.
"""

from __future__ import annotations

import base64
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from airloom.llm.splitting import Splitter
from airloom.llm.workers import BoundedCache

# A space followed by the first byte of a non-whitespace character always starts a new pre-token.
_SAFE_BOUNDARY = regex.compile(rb" [^\x09-\x0D\x20\xC2\xE1\xE2\xE3]")
_NO_MERGE_RANK = float("inf")


class PrefixEncoder:
    """BPE tokenizer built from a rank file with one base64-encoded token and its rank per line."""

    def __init__(self, rank_file: bytes) -> None:
        self.tokens = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, rank_file.strip().splitlines())
        }
        self._ranks = {token: rank for rank, token in self.tokens.items()}
        if any(bytes([code]) not in self._ranks for code in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._longest = max(map(len, self._ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._matcher = ahocorasick.Automaton()
        for rank, token in sorted(self.tokens.items()):
            self._matcher.add_word(token.decode("latin-1"), (rank, len(token)))
            if len(token) > 1:
                self._halves[rank] = self._find_halves(token)
                self._merges[self._halves[rank]] = rank
        self._matcher.make_automaton()
        self._may_follow = lru_cache(1 << 17)(self._stay_apart)
        self._split = Splitter()
        self._by_id = pa.array(
            map(self.tokens.get, range(max(self.tokens) + 1)), pa.binary()
        )
        self._pieces = BoundedCache(self._encode_piece, most=800_000)

    def _find_halves(self, token: bytes) -> tuple[int, int]:
        """Return the pair of token IDs that merges into ``token``, given the merges seen so far."""
        for split_pos in range(1, len(token)):
            pair = self._ranks.get(token[:split_pos]), self._ranks.get(
                token[split_pos:]
            )
            is_known = (
                t in self._halves or len(self.tokens.get(t, b"")) == 1 for t in pair
            )
            if all(is_known) and self._stay_apart(*pair):
                return pair
        raise ValueError(f"the token {token!r} is no merge of two tokens of lower rank")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse to check no cross-boundary merge takes priority."""
        rank_limit = _NO_MERGE_RANK
        while self._merges.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if right in self._halves and (right >= left or left not in self._halves):
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                rank_limit = right + 1
                right = self._halves[right][0]
            elif left in self._halves:
                rank_limit, left = left, self._halves[left][1]
            else:
                return True
        return False

    def extend(self, last_tokens: list[int], data: bytes) -> list[int]:
        """Extend ``last_tokens`` in place with the last token of each prefix of ``data``.

        Existing entries are not revalidated. After appending data, or truncating the table to the
        offset of an edit, only the new bytes need encoding.
        """
        n_encoded = len(last_tokens)
        is_valid_pair = self._may_follow
        scan_start = max(n_encoded - self._longest, 0)
        for end, (token, length) in self._matcher.iter(
            data[scan_start:].decode("latin-1")
        ):
            if scan_start + end == n_encoded and (
                length > n_encoded
                or is_valid_pair(last_tokens[n_encoded - length], token)
            ):
                last_tokens.append(token)
                n_encoded += 1
        return last_tokens

    def ids_of_prefix(self, last_tokens: list[int], length: int) -> list[int]:
        """Backtrack through ``last_tokens`` to get the token IDs of the first ``length`` bytes."""
        ids = []
        while length:
            ids.append(last_tokens[length - 1])
            length -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        return array(
            "i", self.ids_of_prefix(self.extend([], data), len(data))
        ).tobytes()

    def encode(self, text: bytes) -> array:
        """Encode UTF-8 text as token IDs, treating invalid bytes as the replacement character."""
        pieces = self._split(text.decode(errors="replace"))
        return array("i", b"".join(map(self._pieces.__getitem__, pieces)))

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token IDs to bytes."""
        tokens = self._by_id.take(np.asarray(ids, np.int32))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), b"")[
            0
        ].as_py()

    def splice(
        self, ids: list[int], start: int, end: int, replacement: bytes
    ) -> list[int]:
        """Return the token IDs after replacing bytes ``start`` to ``end`` with ``replacement``.

        Only the words around the edit are re-encoded.
        """
        offsets = [0, *accumulate(len(self.tokens[token]) for token in ids)]
        start = min(max(start, 0), offsets[-1])
        end = min(max(end, start), offsets[-1])
        first = max(bisect_right(offsets, start) - 2, 0)
        last = bisect_left(offsets, end)
        while first > 0 and not _SAFE_BOUNDARY.match(self.tokens[ids[first]]):
            first -= 1
        while last < len(ids) and not _SAFE_BOUNDARY.match(self.tokens[ids[last]]):
            last += 1
        original = self.decode(ids[first:last])
        edited = (
            original[: start - offsets[first]]
            + replacement
            + original[end - offsets[first] :]
        )
        return [*ids[:first], *self.encode(edited), *ids[last:]]
