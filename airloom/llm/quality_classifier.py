"""Text quality classifier that is trained on ordinal ratings and predicts document grades.

The model (see ``ordinal``) is fitted on a bounded sample of the rated documents. Scoring takes a
single pass over the full texts and requires no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.llm.columns import utf8
from airloom.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from airloom.llm.workers import Batches, Columns, map_batches
from airloom.sources.folders import stage_as_parquet

logger = logging.getLogger(__name__)

STEM_BYTES = (5, 7)
FEATURE_BITS = 20
REDUNDANCY = 1 << FEATURE_BITS
N_FEATURES = REDUNDANCY + 1

# Classifies each byte as whitespace (0), part of a word (1) or punctuation (2).
_BYTE_KINDS = bytes(
    0 if byte.isspace() else 1 if byte.isalnum() or not byte.isascii() else 2
    for byte in (bytes([code]) for code in range(256))
)
_HASH_BASE = 0x9E3779B1
_SCORES_SCHEMA = "expected_grade double, tail_probability double, kept boolean"


def train_classifier(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 10_000,
    ridge: float = 0.03,
    min_z: float = 3.0,
) -> OrdinalModel | None:
    """Fit a model on at most ``max_rows`` of the rated ``docs`` (``doc_id``, ``text``).

    ``ratings`` has ``doc_id`` and an integer ``grade`` (higher is better). Sampling is hash-based
    and therefore deterministic. Duplicates are resolved to the minimum grade and the maximum text
    per ``doc_id``. Null IDs and grades are ignored. Returns ``None`` if fewer than two distinct
    grades remain, since no model can be fitted.
    """
    sample = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rated_docs = (
        docs.select("doc_id", utf8("text").alias("text"))
        .join(F.broadcast(stage_as_parquet(sample)), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
    )
    features, grades = _collect_features(rated_docs.orderBy("doc_id"))
    if len(np.unique(grades)) < 2:
        logger.warning(
            "fewer than two grades are rated, so no quality classifier is fitted"
        )
        return None
    return fit_ordinal(features, grades, N_FEATURES, ridge, min_z)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each input row.

    ``tail_probability`` is the probability of a grade of at least ``min_grade``; ``kept`` is true
    when it is at least ``min_probability``. Null text is scored as an empty string, and rows with
    null or duplicate IDs are scored normally. Without a model, scores are null and all rows pass.
    """
    scored = _score_documents(
        docs, F.struct("doc_id"), model, min_grade, min_probability
    )
    return scored.select("row.doc_id", "expected_grade", "tail_probability", "kept")


def drop_low_grades(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``grade_documents`` keeps, preserving all columns."""
    scored = _score_documents(docs, F.struct("*"), model, min_grade, min_probability)
    return scored.where("kept").select("row.*")


def hashed_features(texts: list[bytes]) -> SparseRows:
    """Compute square-root relative term frequencies, hashing tokens into fixed buckets.

    A token is a lowercased word or a run of punctuation. Long tokens are also counted under their
    ``STEM_BYTES`` prefixes, so word forms unseen in training score like others with the same stem.
    The ``REDUNDANCY`` feature increases from 0 towards 1 with token repetition, which relative
    frequencies alone do not capture.
    """
    joined = b" ".join([b"", *texts, b""]).lower()
    byte_kinds = np.frombuffer(joined.translate(_BYTE_KINDS), np.uint8)
    boundaries = np.flatnonzero(byte_kinds[1:] != byte_kinds[:-1]) + 1
    is_token = byte_kinds[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    n_tokens = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    row_indices = np.arange(len(texts))
    row_offsets = row_indices.repeat(n_tokens) * REDUNDANCY
    hash_spans = _make_span_hasher(joined)
    token_keys = row_offsets + hash_spans(starts, ends)

    def hash_stems(length: int) -> np.ndarray:
        is_long = ends - starts > length
        return row_offsets[is_long] + hash_spans(
            starts[is_long], starts[is_long] + length
        )

    sorted_keys = np.sort(token_keys)
    distinct_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    n_distinct = np.bincount(distinct_keys // REDUNDANCY, minlength=len(texts))
    keys, counts = np.unique(
        np.concatenate([token_keys, *map(hash_stems, STEM_BYTES)]), return_counts=True
    )
    row, feature = np.divmod(keys, REDUNDANCY)
    return SparseRows(
        len(texts),
        np.r_[row, row_indices],
        np.r_[feature, np.full(len(texts), REDUNDANCY)],
        np.r_[
            np.sqrt(counts / n_tokens[row]),
            1 - np.log(2 + n_distinct) / np.log(2 + n_tokens),
        ],
    )


def _make_span_hasher(data: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps (start, end) spans of ``data`` to buckets by polynomial hash."""
    powers, inverse_powers = (
        np.full(len(data), base, np.uint32).cumprod(dtype=np.uint32)
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 32))
    )
    sums = np.r_[
        np.uint32(0), (np.frombuffer(data, np.uint8) * powers).cumsum(dtype=np.uint32)
    ]

    def hash_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (sums[ends] - sums[starts]) * inverse_powers[starts]
        return (hashes ^ (hashes >> 15)) * np.uint32(_HASH_BASE) >> (32 - FEATURE_BITS)

    return hash_spans


def _collect_features(rated_docs: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect a bounded sample's features and grades in row order. Text stays on the executors."""
    schema = "grade bigint, features array<int>, values array<float>"
    texts = rated_docs.select(F.col("grade").cast("long"), "text")
    table = map_batches(texts, _featurise_batches, schema).toArrow()
    row_lengths = pc.list_value_length(table["features"]).to_numpy()
    features = SparseRows(
        len(table),
        np.arange(len(table), dtype=np.int32).repeat(row_lengths),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")),
    )
    return features, table["grade"].to_numpy()


def _featurise_batches(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        rows = hashed_features(batch["text"].to_pylist())
        order = np.argsort(rows.row, kind="stable")
        offsets = np.r_[0, np.bincount(rows.row).cumsum()]
        yield {
            "grade": batch["grade"],
            "features": pa.ListArray.from_arrays(
                offsets, rows.feature[order].astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, rows.value[order].astype(np.float32)
            ),
        }


def _score_documents(
    docs: DataFrame,
    row: Column,
    model: OrdinalModel | None,
    min_grade: int,
    least: float,
) -> DataFrame:
    rows = docs.select(row.alias("row"), utf8("text").alias("text"))
    if model is None:
        null_score = F.lit(None).cast("double")
        scores = {
            "expected_grade": null_score,
            "tail_probability": null_score,
            "kept": F.lit(True),
        }
        return rows.withColumns(scores)
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_SCORES_SCHEMA)])
    return map_batches(
        rows, _score_batches, schema, model=model, min_grade=min_grade, least=least
    )


def _score_batches(
    batches: Batches, model: OrdinalModel, min_grade: int, least: float
) -> Iterator[Columns]:
    for batch in batches:
        tail_probs = model.tail_probabilities(
            hashed_features(batch["text"].to_pylist())
        )
        pass_prob = tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0.0)
        yield {
            "row": batch["row"],
            "expected_grade": model.expected_grades(tail_probs),
            "tail_probability": pass_prob,
            "kept": pass_prob >= least,
        }
