"""Separate a site's template (boilerplate) from its article text, one shard of pages at a time.

Repetition alone cannot distinguish a one-off ad or reader comment from an article, or a sentence
shared by two articles from a menu, so markup is also used both to include and to exclude blocks.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh64_intdigest

from airloom.llm.html_blocks import FURNITURE, PLAIN, Block
from airloom.llm.repeats import coverage_mask, find_runs, run_hashes

# A block is covered if repeated n-grams span at least this fraction of its words.
COVERED_SHARE = 0.8
# Minimum fraction of a host's pages, and number of distinct articles, for an n-gram to be site-wide.
SITE_WIDE_SHARE = 0.8
SITE_WIDE_PAGES = 6
REPORT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("shard", "run", "n_pages", "n_articles", "lowest", "highest"), pa.int64()
    )
)

# Pages are sharded randomly, so a site-wide n-gram far exceeds this fraction of pages in each shard.
_REPORTED_SHARE = 0.1


def pack_block_texts(blocks: list[Block]) -> bytes:
    """Join and compress a page's block texts into the format ``Shard`` expects."""
    return zstandard.compress("\n".join(block.text for block in blocks).encode(), 1)


def block_hash(text: bytes, slot: int = 0) -> int:
    """Return a signed 64-bit hash of ``text``, seeded with ``slot``."""
    return xxh64_intdigest(text, slot % 2**64) - 2**63


class Shard:
    """Parsed pages of one host as a token stream, with its distinct n-grams (runs) of ``length``.

    Each block is encoded as its slot, its words and an end token. An n-gram is *repeated* if it
    occurs outside the marked articles of pages with different text. Only pages flagged in
    ``distinct_flags`` count as distinct articles.
    """

    def __init__(
        self, pages: pa.Table, length: int, distinct_flags: Iterable[bool]
    ) -> None:
        self._pages, self._length = pages, length
        page_texts = [
            zstandard.decompress(compressed)
            for compressed in pages["texts"].to_pylist()
        ]
        blocks = [text for page in page_texts for text in page.splitlines()]
        self._texts = pa.array(blocks, pa.string())
        self._page = pc.list_parent_indices(pages["slots"]).to_numpy()
        self._slot, region, self._is_link = (
            pc.list_flatten(pages[name]).to_numpy()
            for name in ("slots", "regions", "links")
        )
        best_region = self._page_max(np.where(region == FURNITURE, PLAIN, region))
        self._is_candidate = region == best_region
        self._is_marked = self._is_candidate & (best_region != PLAIN)

        words = pc.split_pattern(self._texts, " ")
        self._n_words = pc.list_value_length(words).to_numpy().astype(np.int64)
        self._closings = np.cumsum(self._n_words + 2) - 1
        self._openings = self._closings - self._n_words - 1
        token_pages = self._page.repeat(self._n_words + 2)
        is_page_end = np.diff(token_pages, append=-1) != 0
        token_ids, self._tokens = self._stream(words.flatten(), is_page_end)
        self._run_of, self._n_pages = find_runs(token_ids, token_pages, length)
        in_duplicate = ~np.fromiter(distinct_flags, bool)[token_pages]
        duplicate_ngrams = (
            np.unique(self._run_of[in_duplicate] << 32 | token_pages[in_duplicate])
            >> 32
        )
        self._n_articles = self._n_pages - np.bincount(
            duplicate_ngrams, minlength=len(self._n_pages)
        )
        self._n_pages[self._run_of[self._reaching(is_page_end)]] = 0

        outside_article = ~self._reaching(
            is_page_end | self._is_marked.repeat(self._n_words + 2)
        )
        page_hashes = _hash_texts(page_texts)[token_pages[outside_article]]
        self._lowest = np.full(len(self._n_pages), np.iinfo(np.int64).max)
        self._highest = np.full(len(self._n_pages), np.iinfo(np.int64).min)
        np.minimum.at(self._lowest, self._run_of[outside_article], page_hashes)
        np.maximum.at(self._highest, self._run_of[outside_article], page_hashes)

    def _stream(
        self, words: pa.Array, is_page_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the tokens as shard-local ids and as hashes that are consistent across shards."""
        encoded = words.dictionary_encode()
        slots, slot_ids = np.unique(self._slot, return_inverse=True)
        is_word = np.ones(len(is_page_end), bool)
        is_word[self._openings] = is_word[self._closings] = False
        # Id 0 ends a block and id 1 ends a page; slot ids come next, followed by word ids.
        token_ids = is_page_end.astype(np.int64)
        token_ids[self._openings] = 2 + slot_ids
        token_ids[is_word] = 2 + len(slots) + encoded.indices.to_numpy()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return token_ids, np.r_[0, 1, ~slots, _hash_texts(vocabulary)][token_ids]

    def _reaching(self, token_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the start positions whose n-gram contains a token in ``token_mask``."""
        return coverage_mask(token_mask[::-1], self._length)[::-1]

    def _open_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and hashes of n-grams that may be repeated or site-wide across shards."""
        is_common = self._n_pages >= _REPORTED_SHARE * len(self._pages)
        ngram_ids = np.flatnonzero(is_common | (self._lowest <= self._highest))
        ngram_starts = np.empty(len(self._n_pages), np.int64)
        ngram_starts[self._run_of] = np.arange(len(self._run_of))
        host = self._pages["host"][0].as_py()
        return ngram_ids, run_hashes(
            self._tokens, ngram_starts[ngram_ids], self._length, host
        )

    def report(self) -> pa.Table:
        """Return the page and distinct article counts of each candidate n-gram (``run``).

        ``lowest`` and ``highest`` are the minimum and maximum text hashes of the pages that contain
        the n-gram outside a marked article.
        """
        ngram_ids, hashes = self._open_runs()
        shard = np.full(len(ngram_ids), self._pages["shard"][0].as_py())
        ngram_stats = (self._n_pages, self._n_articles, self._lowest, self._highest)
        return pa.table(
            [shard, hashes, *(values[ngram_ids] for values in ngram_stats)],
            schema=REPORT_SCHEMA,
        )

    def main_texts(self, host_totals: pa.Table, notice_hashes: set[int]) -> pa.Table:
        """Extract each page's main text using the host's aggregated shard reports and notices."""
        n_pages = self._n_pages.copy()
        is_repeated = self._lowest < self._highest
        ngram_ids, hashes = self._open_runs()
        reported_ids = ngram_ids[
            pc.index_in(host_totals["run"], pa.array(hashes)).to_numpy()
        ]
        n_pages[reported_ids] = host_totals["n_pages"].to_numpy()
        n_articles = self._n_articles.copy()
        n_articles[reported_ids] = host_totals["n_articles"].to_numpy()
        is_repeated[reported_ids] = host_totals["is_repeated"].to_numpy()
        host_pages = self._pages["host_pages"][0].as_py() or len(self._pages)
        is_site_wide = (n_articles >= SITE_WIDE_PAGES) & (
            n_pages >= SITE_WIDE_SHARE * host_pages
        )
        n_repeated, n_site_wide = map(self._words_in, (is_repeated, is_site_wide))
        is_template, is_content = self._classify(
            n_repeated, n_site_wide, self._among(notice_hashes)
        )

        def count_per_page(selector: np.ndarray | slice) -> np.ndarray:
            return np.bincount(self._page[selector], minlength=len(self._pages))

        offsets = np.r_[0, count_per_page(is_content).cumsum()]
        content_texts = pa.ListArray.from_arrays(
            offsets, self._texts.filter(is_content)
        )
        return pa.table(
            {
                "page_id": self._pages["page_id"],
                "url": self._pages["url"],
                "text": pc.binary_join(content_texts, "\n"),
                "n_blocks": count_per_page(slice(None)),
                "n_template_blocks": count_per_page(is_template),
            }
        )

    def _words_in(self, ngram_mask: np.ndarray) -> np.ndarray:
        """Count the words in each block that are covered by the selected n-grams."""
        cumulative = coverage_mask(ngram_mask[self._run_of], self._length).cumsum()
        return cumulative[self._closings - 1] - cumulative[self._openings]

    def _among(self, notice_hashes: set[int]) -> np.ndarray:
        """Flag notice blocks, excluding those shorter than an n-gram, such as typical subheadings."""
        if not notice_hashes:
            return np.zeros(len(self._texts), bool)
        slots = (self._slot ^ self._pages["host"][0].as_py()).tolist()
        hashes = map(block_hash, self._texts.cast(pa.binary()).to_pylist(), slots)
        is_listed = np.array([digest in notice_hashes for digest in hashes])
        return is_listed & (self._n_words + 2 >= self._length)

    def _classify(
        self, n_repeated: np.ndarray, n_site_wide: np.ndarray, is_notice: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return masks of the template blocks and the main content blocks."""
        n_words = self._n_words
        is_prose = self._is_candidate & ~self._is_link
        # Without article markup, pick the slot with the most unique words; break ties by word count.
        page_slot = np.unique(self._page << 32 | self._slot, return_inverse=True)[1]
        score = np.bincount(
            page_slot, is_prose * ((n_words - n_repeated) * n_words.sum() + n_words)
        )[page_slot]
        in_article = self._is_marked | (
            self._is_candidate & (score == self._page_max(score))
        )

        is_covered, is_site_wide = (
            n >= COVERED_SHARE * n_words for n in (n_repeated, n_site_wide)
        )
        article_words, site_wide_words, flagged_words = (
            np.bincount(self._page, n_words * (in_article & mask))[self._page]
            for mask in (True, is_site_wide, is_site_wide | is_notice)
        )
        is_boilerplate = is_site_wide & (
            2 * site_wide_words <= article_words
        ) | is_notice & (2 * flagged_words <= article_words)
        is_template = np.where(in_article, is_boilerplate, is_covered)
        return is_template, ~is_template & (is_prose | self._is_marked)

    def _page_max(self, values: np.ndarray) -> np.ndarray:
        """Return, for each block, the maximum of the non-negative ``values`` on its page."""
        maxima = np.zeros(len(self._pages), values.dtype)
        np.maximum.at(maxima, self._page, values)
        return maxima[self._page]


def _hash_texts(texts: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, texts), np.uint64).view(np.int64)
