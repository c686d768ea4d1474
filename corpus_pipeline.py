"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory, from which the two
quality stages read the labels. The first four stages filter their input and preserve any extra
columns; each documents how it handles nulls and duplicate rows. All five accept texts of any length
and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm import jobs
from airloom.llm.exact_dedup import drop_exact_duplicates
from airloom.llm.labels import CLEAN, derive_grades
from airloom.llm.packing import pack_documents
from airloom.llm.quality_classifier import drop_low_grades, train_classifier
from airloom.llm.quality_rules import drop_rule_failures
from airloom.llm.simhash import drop_near_duplicates
from airloom.llm.tables import read_table, vocabulary_file
from airloom.sources.folders import output_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's certified cutoffs.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    return drop_rule_failures(docs, read_table(spark, sf_dir, "labels"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled ``docs`` and drop documents more likely junk or toxic than clean.

    Each row is scored on its own text, with null treated as empty. If the labels contain only one
    grade, all rows are kept.
    """
    model = train_classifier(docs, derive_grades(read_table(spark, sf_dir, "labels")))
    return drop_low_grades(docs, model, min_grade=CLEAN)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences and return each chunk's token ids, checksum and position."""
    tokenizer = vocabulary_file(jobs.PACKING_TOKENIZER)
    packed_df = pack_documents(
        docs, tokenizer, jobs.END_OF_DOCUMENT, jobs.SEQUENCE_TOKENS
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each writes a table in ``out_dir`` for the next to read."""
    output_root = output_folder(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, run_stage in STAGES:
        result = run_stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs
