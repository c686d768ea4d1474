"""Pre-tokenization: split text into the pieces that byte-level BPE encodes separately.

The letter and number categories are pinned to Unicode 16, as in ``tiktoken``. With the newer tables
in the ``regex`` package, some texts would get different token ids than a model was trained on.
"""

from __future__ import annotations

import re

import regex

# Contractions, words, numbers, punctuation and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters and numbers added after Unicode 16.
LATER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
LATER_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"


class Splitter:
    """Pre-tokenizer that splits text into ``SPLIT_PATTERN`` matches covering the whole input."""

    def __init__(self) -> None:
        hex_ranges = f"{LATER_LETTERS} {LATER_NUMBERS}"
        excluded = re.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), hex_ranges
        )
        pinned_pattern = re.sub(
            r"\\p\{.\}", lambda match: f"[{match[0]}--[{excluded}]]", SPLIT_PATTERN
        )
        self._plain = regex.compile(SPLIT_PATTERN)
        self._pinned = regex.compile(pinned_pattern, regex.V1)
        # The long exclusion list slows matching, so use it only for the rare texts that need it.
        self._find_later = re.compile(
            f"[{excluded[0]}-\U0010ffff](?<=[{excluded}])"
        ).search

    def __call__(self, text: str) -> list[str]:
        use_default = text.isascii() or not self._find_later(text)
        # Releasing the GIL for each match would cost a third of the runtime.
        return (self._plain if use_default else self._pinned).findall(
            text, concurrent=False
        )
