"""Quality rules with thresholds calibrated to bound the false rejection rate.

Calibration uses Learn then Test (Angelopoulos et al., 2021). A fixed sequence of strictness levels
tightens all thresholds together. On each stratum's labelled holdout, an exact binomial test checks
each level against the null hypothesis that its false rejection rate exceeds the limit. The levels
are nested, so they form a fixed-sequence test, and a Bonferroni correction is applied across
strata. The guarantee therefore holds for all certified levels at once, and any can be selected.

Uses only built-in Spark functions and never shuffles text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm.columns import content_hash, expand_struct
from airloom.llm.text_counts import text_counts
from airloom.sources.folders import stage_as_parquet

LEVELS = range(1, 17)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_MOST_BROADCAST_IDS = 2_000_000
_TERMS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Rule:
    """A SQL expression over text counts, with thresholds for the first and last levels."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: int) -> float:
        """Return the threshold for ``level``, interpolated geometrically from lenient to strict."""
        return self.lenient * (self.strict / self.lenient) ** (
            (level - 1) / (len(LEVELS) - 1)
        )

    def failing_level(self) -> Column:
        """Return the first level whose threshold the signal violates, or null if there is none."""
        op = ">" if self.strict < self.lenient else "<"
        cases = (
            f"WHEN ({self.signal}) {op} {self.cutoff(n)!r}D THEN {n}" for n in LEVELS
        )
        return F.expr(f"CASE {' '.join(cases)} END")


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", lenient=1.0, strict=0.02),
    Rule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        lenient=0.6,
        strict=0.25,
    ),
    Rule(
        "repeated_lines", "try_divide(n_dup_lines, n_words)", lenient=0.4, strict=0.04
    ),
    Rule("long_words", "try_divide(word_chars, n_words)", lenient=20.0, strict=8.0),
    Rule("short_words", "try_divide(word_chars, n_words)", lenient=1.5, strict=3.5),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Evaluate the rules on each row of ``docs`` (``doc_id``, ``text`` and ``stratum_col``).

    Returns ``doc_id``, the five ``text_counts``, ``base_failed`` (too short or mostly repeated
    words), ``kept``, ``failed_rule`` (if a rule rejects the text), ``stratum`` and the ``level``
    selected for that stratum.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) must be a random holdout. Then, with probability
    ``confidence``, the false rejection rate among good documents that pass the base check is at
    most ``max_false_rejection`` in every stratum. Strata with too few labels to certify a level get
    only the base check.

    Null text has no words and fails the base check. Null is treated as a separate stratum. Rows
    with null or duplicate IDs are evaluated independently. The holdout is deduplicated, and null or
    conflicting labels are ignored. Empty input returns an empty result.
    """
    counts = stage_as_parquet(
        _compute_text_counts(docs, stratum_col, F.struct("doc_id"))
    )
    levels = _select_levels(counts, labels, rules, max_false_rejection, confidence)
    return _with_verdicts(counts, levels, rules).select(
        *(
            "row.doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rule", "stratum", "level"),
    )


def drop_rule_failures(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``apply_quality_rules`` keeps, preserving all columns.

    The first pass computes counts for the labelled documents, and the second filters all documents.
    If there are too many label IDs to broadcast, the first pass also processes all documents.
    """
    label_ids = labels.select("doc_id")
    calibration_docs = docs
    if label_ids.count() <= _MOST_BROADCAST_IDS:
        calibration_docs = docs.join(F.broadcast(label_ids), "doc_id", "left_semi")
    counts = _compute_text_counts(calibration_docs, stratum_col, F.struct("doc_id"))
    levels = _select_levels(counts, labels, rules, max_false_rejection, confidence)
    results = _with_verdicts(
        _compute_text_counts(docs, stratum_col, F.struct("*")), levels, rules
    )
    return results.where("kept").select("row.*")


def _compute_text_counts(docs: DataFrame, stratum_col: str, row: Column) -> DataFrame:
    return docs.select(
        row.alias("row"),
        F.col(stratum_col).alias("stratum"),
        content_hash("text").alias("text_hash"),
        expand_struct(text_counts("text")),
    )


def _with_failures(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed`` and a ``failure`` struct with the lowest failing level and its rule."""
    n_words = F.col("n_words")
    mostly_repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    failures = [
        F.struct(rule.failing_level().alias("level"), F.lit(rule.name).alias("rule"))
        for rule in rules
    ]
    first_failure = F.array_min(
        F.filter(F.array(*failures), lambda x: x["level"].isNotNull())
    )
    base_failed = (n_words < MIN_WORDS) | mostly_repeated
    return counts.withColumns({"base_failed": base_failed, "failure": first_failure})


def _with_verdicts(
    counts: DataFrame, levels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    failed_rule = F.when(
        F.col("failure.level") <= F.col("level"), F.col("failure.rule")
    )
    passed = ~F.col("base_failed") & failed_rule.isNull()
    return (
        _with_failures(counts, rules)
        .join(levels, F.col("stratum").eqNullSafe(F.col("chosen_for")), "left")
        .withColumns({"kept": passed, "failed_rule": failed_rule})
    )


def _select_levels(
    counts: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Select each stratum's certified level with the fewest errors; ties go to the most lenient."""
    holdout = _build_holdout(_with_failures(counts, rules), labels)
    sort_key = F.struct(F.col("good_lost") - F.col("bad_caught"), "level")
    return stage_as_parquet(
        certify_levels(holdout, max_false_rejection, confidence)
        .where("certified")
        .groupBy(F.col("stratum").alias("chosen_for"))
        .agg(F.min(sort_key)["level"].alias("level"))
    )


def _build_holdout(doc_metrics: DataFrame, labels: DataFrame) -> DataFrame:
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .where(F.col("lowest") == F.col("highest"))
        .select("doc_id", (F.col("lowest") > 0).alias("good"))
    )
    return (
        doc_metrics.where(~F.col("base_failed"))
        .selectExpr(
            "row.doc_id", "text_hash", "stratum", "failure.level AS failing_level"
        )
        .join(consistent_labels, "doc_id")
        .distinct()
    )


def certify_levels(
    holdout: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Test each level in each stratum of a holdout (``stratum``, ``good``, ``failing_level``).

    Returns ``n_good``, ``good_lost``, ``bad_caught``, ``p_value`` and ``certified`` per stratum and
    ``level``. A level is certified if and only if the one-sided Clopper-Pearson bound on its false
    rejection rate, at the Bonferroni-corrected confidence, is at most ``max_false_rejection``.
    """
    is_good = F.col("good")
    failing_level = F.col("failing_level")
    outcomes = [
        F.struct(
            F.lit(level).alias("level"),
            F.count_if(is_good & (failing_level <= level)).alias("good_lost"),
            F.count_if(~is_good & (failing_level <= level)).alias("bad_caught"),
        )
        for level in LEVELS
    ]
    strata = stage_as_parquet(
        holdout.groupBy("stratum").agg(
            F.count_if(is_good).alias("n_good"), F.array(*outcomes).alias("outcomes")
        )
    )
    alpha_per_stratum = (1 - confidence) / max(strata.count(), 1)
    p_value = binomial_cdf(F.col("good_lost"), F.col("n_good"), max_false_rejection)
    return (
        strata.select("stratum", "n_good", F.inline("outcomes"))
        .withColumn("p_value", p_value)
        .withColumn("certified", F.col("p_value") <= alpha_per_stratum)
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``successes``, computing each term in log space."""

    def make_state(total: Column, log_term: Column) -> Column:
        return F.struct(total.alias("total"), log_term.alias("log_term"))

    def add_term(acc: Column, k: Column) -> Column:
        log_ratio = F.log((trials - k) / (k + 1) * (rate / (1 - rate)))
        return make_state(
            acc["total"] + F.exp(acc["log_term"]), acc["log_term"] + log_ratio
        )

    def add_chunk(acc: Column, start: Column) -> Column:
        end = F.least(start + (_TERMS_PER_CHUNK - 1), successes)
        return F.aggregate(F.sequence(start, end), acc, add_term)

    chunk_starts = F.sequence(F.lit(0), successes, F.lit(_TERMS_PER_CHUNK))
    return F.aggregate(
        chunk_starts, make_state(F.lit(0.0), trials * math.log1p(-rate)), add_chunk
    )["total"]
