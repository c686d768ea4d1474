"""Document grades and web page labels derived from manual document annotations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.llm.columns import expand_struct, let, url_host
from airloom.sources.folders import stage_as_parquet

JUNK, TOXIC, CLEAN = range(3)

# Text that appears on at least this many distinct pages of a host is boilerplate on that host.
_BOILERPLATE_PAGES = 3

_BLOCK_TAG = (
    r"(?i)</?(?:article|aside|blockquote|br|div|footer|h[1-6]|header|li|main|nav|p|section|td)\b"
    r"[^<>]*+>"
)
_INVISIBLE_MARKUP = (
    r"(?is)<(?:(script|style|title)\b.*?(?:</\1\s*+>?|\z)|!--.*?(?:-->|\z))"
)
_ARTICLE = r"(?is)<article\b(?:.*</article\s*+>|.*)"
_TAG = r"<[^<>]*+>"
_NOT_A_LETTER = r"&#?\w++;|[^\p{L}&]++|&"


def derive_grades(labels: DataFrame) -> DataFrame:
    """Grade each ``doc_id`` as junk, toxic (but well written) or clean; null if quality is null."""
    high_quality_grade = F.when(F.col("toxic") > 0, TOXIC).otherwise(CLEAN)
    grade = F.when(F.col("quality") > 0, high_quality_grade).when(
        F.col("quality") <= 0, JUNK
    )
    return labels.select("doc_id", grade.alias("grade"))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``url`` and a ``bad`` flag for each page that contains a labelled document.

    Pages and documents have no join key, so a page's article blocks (or all of its blocks, if it
    has no article element) are matched to document lines, comparing letters only. Among the matches
    repeated least on its host, a page takes the label of the document with the largest overlap (see
    ``_match_pages_to_texts``). Ties are broken by shortest document, then by majority vote.
    """
    labelled_texts = stage_as_parquet(
        docs.select("doc_id", _hash_passages(F.split("text", "\n")))
        .join(derive_grades(labels).dropna(), "doc_id")
        .groupBy(F.xxhash64("passages").alias("text"))
        .agg(
            F.first("passages").alias("passages"),
            F.sum(F.when(F.col("grade") < CLEAN, 1).otherwise(-1)).alias("bad_lead"),
        )
    )
    hashed_pages = stage_as_parquet(
        pages.select(
            "url",
            url_host("url").alias("host"),
            _hash_passages(_extract_blocks("html")),
        )
    ).withColumn("content", F.xxhash64("host", "passages"))
    content_labels = stage_as_parquet(
        _match_pages_to_texts(hashed_pages.dropDuplicates(["content"]), labelled_texts)
        .groupBy("content", "reach", "shared", "size")
        .agg((F.sum("bad_lead") > 0).alias("bad"))
        .groupBy("content")
        .agg(
            F.max_by("bad", F.struct(-F.col("reach"), "shared", -F.col("size"))).alias(
                "bad"
            )
        )
    )
    return hashed_pages.join(content_labels, "content").select("url", "bad")


def _match_pages_to_texts(distinct_pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Match each distinct page to the texts it contains.

    Candidate pairs are joined on the lines unique to a text, or on its rarest line if none is
    unique. A page with all of a text's lines is therefore always a candidate, and a common line
    does not produce a cross join of pages and texts.

    ``shared`` is the overlap and ``size`` the text length, both in letters. The overlap must cover
    more than half of the text and be at least as long as the rest of the page. Blocks that are more
    frequent on the host than the rarest shared block are boilerplate and excluded from that
    remainder. ``reach`` is the number of distinct pages on the host with the rarest shared block.
    """
    blocks = distinct_pages.select("content", "host", F.inline("passages"))
    lines = texts.select("text", F.inline("passages"))
    join_keys = (
        _with_key_count(lines, "hash")
        .withColumn(
            "rarest", F.min(F.struct("spread", "hash")).over(Window.partitionBy("text"))
        )
        .where((F.col("spread") == 1) | (F.col("hash") == F.col("rarest.hash")))
    )
    candidates = blocks.join(
        stage_as_parquet(join_keys.select("text", "hash")), "hash"
    ).select("content", "text")
    min_shared_frequency = F.min(F.when(F.col("is_shared"), F.col("spread")))
    is_unmatched_content = F.isnull("is_shared") & (F.col("spread") <= F.col("reach"))
    text_length = F.aggregate(
        "passages.letters", F.lit(0), lambda acc, n_letters: acc + n_letters
    )
    return (
        _with_key_count(blocks, "host", "hash")
        .join(candidates.distinct(), "content")
        .join(
            lines.drop("letters").withColumn("is_shared", F.lit(True)),
            ["text", "hash"],
            "left",
        )
        .withColumn(
            "reach", min_shared_frequency.over(Window.partitionBy("content", "text"))
        )
        .groupBy("content", "text", "reach")
        .agg(
            F.min("spread").alias("least"),
            F.sum(F.when(F.col("is_shared"), F.col("letters"))).alias("shared"),
            F.sum(F.when(is_unmatched_content, F.col("letters")).otherwise(0)).alias(
                "rest"
            ),
        )
        .where(
            (F.col("reach") == F.col("least")) | (F.col("reach") < _BOILERPLATE_PAGES)
        )
        .join(texts.select("text", "bad_lead", text_length.alias("size")), "text")
        .where(
            (2 * F.col("shared") > F.col("size")) & (F.col("shared") >= F.col("rest"))
        )
    )


def _with_key_count(df: DataFrame, *keys: str) -> DataFrame:
    """Add a ``spread`` column with the number of rows that have the same keys."""
    duplicate_counts = stage_as_parquet(
        df.groupBy(*keys).agg(F.count("*").alias("spread")).where("spread > 1")
    )
    return df.join(duplicate_counts, list(keys), "left").fillna(1, "spread")


def _extract_blocks(html_col: str) -> Column:
    """Extract visible blocks from a page's ``article`` elements, falling back to the whole page."""

    def extract_article(page: Column) -> Column:
        return F.coalesce(
            F.get(F.regexp_extract_all(page, F.lit(_ARTICLE), 0), 0), page
        )

    delimited = F.regexp_replace(
        let(F.regexp_replace(html_col, _INVISIBLE_MARKUP, ""), extract_article),
        _BLOCK_TAG,
        "\0",
    )
    return F.split(F.regexp_replace(delimited, _TAG, ""), "\0")


def _hash_passages(passages: Column) -> Column:
    """Build the ``passages`` column: each distinct passage's ``hash`` and ``letters`` count."""

    def to_struct(text: Column) -> Column:
        return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("letters"))

    normalised = F.transform(
        passages, lambda passage: F.regexp_replace(passage, _NOT_A_LETTER, "")
    )
    deduplicated = F.array_distinct(F.array_remove(normalised, ""))
    return expand_struct(
        F.struct(F.transform(deduplicated, to_struct).alias("passages"))
    )
