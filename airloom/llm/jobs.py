"""Jobs that run the corpus operators on a data directory's full tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm import packing, warc
from airloom.llm.bpe import encode_documents
from airloom.llm.exact_dedup import find_exact_duplicates
from airloom.llm.extraction import extract_main_text
from airloom.llm.host_reputation import UrlRule, classify_urls
from airloom.llm.labels import CLEAN, derive_grades, page_outcomes
from airloom.llm.quality_classifier import grade_documents, train_classifier
from airloom.llm.quality_rules import apply_quality_rules
from airloom.llm.simhash import find_near_duplicates
from airloom.llm.tables import read_table, vocabulary_file
from airloom.sources.folders import output_folder, stage_as_parquet

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
RANK_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096

# DuckDB SQL equivalent of ``copy_groups``.
DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(docs, labels)


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, marking the document with the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is more likely clean than not."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return grade_documents(
        docs, train_classifier(docs, derive_grades(labels)), min_grade=CLEAN
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, vocabulary_file(RANK_FILE, tokenizer_dir), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    pages, docs, labels = (
        read_table(spark, data_dir, t) for t in ("pages", "documents", "labels")
    )
    return classify_urls(pages, page_outcomes(pages, docs, labels), URL_RULES)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    groups = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select("doc_id", hex_fingerprint, "component_id")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's record metadata."""
    archive_dir = output_folder(spark, out_dir, "archive")
    index = warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_records(index, archive_dir)
    with_sizes = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    return warc.resolve_revisits(
        stage_as_parquet(with_sizes.drop("url", "payload")), "payload_bytes"
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        *("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")),
        *("n_blocks", "n_template_blocks"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, without the token ids."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_file = vocabulary_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(digests, packing.estimate_tokens(docs), SEQUENCE_TOKENS)
