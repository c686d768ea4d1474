import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from airloom.llm import quality_rules
from airloom.llm.quality_rules import (
    binomial_cdf,
    certify_levels,
    drop_rule_failures,
    apply_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    no_python_in_plans,
    prose,
)
from tests.support import frame

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
HOLDOUT_SCHEMA = "stratum int, good boolean, failing_level int"


def make_labels(spark, rows):
    return frame(spark, rows, "doc_id bigint, quality int")


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def junk(seed):
    return prose(seed).replace(" ", " | ")


def test_counts_match_reference_without_python_udfs(spark):
    rng = random.Random(1)
    random_texts = [
        " ".join(rng.choices("abcd\n", k=rng.randrange(90))) for _ in range(150)
    ]
    half_repeated = " ".join([*"abc" * 10, *map(str, range(30))])
    boundary_texts = [prose(1, 49), prose(1, 50), half_repeated, half_repeated[:-3]]
    rows = [*EDGE_CASE_ROWS, *enumerate(random_texts + boundary_texts, 200)]
    with no_python_in_plans(spark):
        result_df = apply_quality_rules(
            make_documents(spark, rows), make_labels(spark, [])
        )
        actual = collect_multiset(result_df, "doc_id", *COUNT_COLUMNS, "kept")
    expected_counts = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert actual == Counter((*row, not row[-1]) for row in expected_counts)


@pytest.mark.parametrize("most_ids", [0, 10_000], ids=["many labels", "few labels"])
def test_rules_apply_only_to_strata_with_enough_labels(spark, monkeypatch, most_ids):
    monkeypatch.setattr(quality_rules, "_MOST_BROADCAST_IDS", most_ids)
    rows, label_rows = [], []
    for lang, n_good in (("en", 150), (None, 150), ("rare", 20)):
        for quality, make_text in (
            [(1, prose)] * n_good + [(0, junk)] * 10 + [(None, junk)]
        ):
            label_rows.append((len(rows), quality))
            rows.append((len(rows), make_text(len(rows)), lang))
    rows += [
        (doc_id, make_text(0), "en")
        for doc_id in (None, 999)
        for make_text in (junk, prose)
    ]
    docs_df = make_documents(spark, rows)
    labels_df = make_labels(spark, [*label_rows, *label_rows[:5], (1, 0), (None, 0)])
    expected = Counter(row for row in rows if "|" not in row[1] or row[2] == "rare")
    filtered_df = drop_rule_failures(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "doc_id", "text", "lang") == expected
    assert set(
        collect_multiset(
            apply_quality_rules(docs_df, labels_df).where("NOT kept"), "failed_rule"
        )
    ) == {("symbols",)}


def test_skips_rule_that_exceeds_max_false_rejection_rate(spark):
    rows = [(i, junk(i) if i < 130 else prose(i), "tables") for i in range(300)]
    labels_df = make_labels(spark, [(i, int(i >= 100)) for i in range(300)])
    docs_df = make_documents(spark, rows)
    assert apply_quality_rules(docs_df, labels_df).where("kept").count() == 300
    assert (
        apply_quality_rules(docs_df, labels_df, max_false_rejection=0.25)
        .where("kept")
        .count()
        == 170
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (40, 40), (25, 1000)]
    cdf_col = binomial_cdf(F.col("k"), F.col("n"), 0.05)
    actual = [
        p
        for (p,) in frame(spark, cases, "k bigint, n bigint").select(cdf_col).collect()
    ]
    rate = Fraction(1, 20)
    for (k, n), probability in zip(cases, actual, strict=True):
        terms = (
            math.comb(n, j) * rate**j * (1 - rate) ** (n - j) for j in range(k + 1)
        )
        assert probability == pytest.approx(float(sum(terms)))
    median_df = frame(spark, [(10_000, 20_001)], "k bigint, n bigint")
    assert median_df.select(binomial_cdf(F.col("k"), F.col("n"), 0.5)).first()[
        0
    ] == pytest.approx(0.5)


@pytest.mark.parametrize(("n_strata", "needed"), [(1, 59), (10, 104)])
def test_required_sample_size_per_stratum_grows_with_stratum_count(
    spark, n_strata, needed
):
    for n_good in (needed - 1, needed):
        holdout_df = frame(
            spark, [(s, True, None) for s in range(n_strata)] * n_good, HOLDOUT_SCHEMA
        )
        assert set(
            collect_multiset(certify_levels(holdout_df, 0.05, 0.95), "certified")
        ) == {(n_good == needed,)}


def test_level_just_above_rejection_limit_is_not_certified_in_any_stratum(spark):
    rng = random.Random(2)
    failing_levels = rng.choices([3, 9, None], [0.005, 0.05, 0.945], k=200_000)
    holdout_df = frame(
        spark,
        [(i % 200, True, level) for i, level in enumerate(failing_levels)],
        HOLDOUT_SCHEMA,
    )
    certified = collect_multiset(
        certify_levels(holdout_df, 0.05, 0.95).where("certified"), "level"
    )
    assert certified == {(level,): 200 for level in range(1, 9)}


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(
        make_documents(spark, []), make_labels(spark, [(1, 1)])
    ).isEmpty()
