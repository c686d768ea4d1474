import random
from collections import Counter

import numpy as np
import pytest

from airloom.llm.labels import CLEAN, JUNK, TOXIC, derive_grades
from airloom.llm.ordinal import SparseRows, fit_ordinal
from airloom.llm.quality_classifier import (
    N_FEATURES,
    REDUNDANCY,
    drop_low_grades,
    grade_documents,
    hashed_features,
    train_classifier,
)
from airloom.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents, prose
from tests.support import frame


def make_ratings(spark, rows):
    return frame(spark, rows, "doc_id bigint, grade int")


def make_graded_text(grade, seed):
    """Generate text in which lower grades have more words replaced by a placeholder spam word."""
    rng = random.Random(seed)
    spam_fraction = {1: 0.5, 3: 0.15, 4: 0}[grade]
    return " ".join(
        "Spam" if rng.random() < spam_fraction else word for word in prose(seed).split()
    )


def test_ordinal_fit_recovers_true_parameters():
    rng, n = np.random.default_rng(4), 20_000
    values = rng.random((n, 3))
    weights = np.array([3.0, -2.0, 0.0])
    thresholds = [-1.0, 0.5, 2.0]
    grades = np.searchsorted(thresholds, values @ weights + rng.logistic(size=n))
    rows = SparseRows(
        n, np.arange(n).repeat(3), np.tile(np.arange(3), n), values.ravel()
    )
    model = fit_ordinal(rows, grades, n_features=3, ridge=1e-6, min_z=3)
    assert model.weights == pytest.approx(weights, abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)
    tail_probs = model.tail_probabilities(rows)
    assert (np.diff(tail_probs) < 0).all()
    assert model.expected_grades(tail_probs).mean() == pytest.approx(
        grades.mean(), abs=0.01
    )


def test_token_hashes_to_same_feature_regardless_of_position():
    rows = hashed_features([b"Tea, tea tea", b"", b"\n,TEA"])
    first, empty, last = (
        dict(
            zip(
                rows.feature[rows.row == i], rows.value[rows.row == i] ** 2, strict=True
            )
        )
        for i in range(3)
    )
    assert first.pop(REDUNDANCY) > 0 == last.pop(REDUNDANCY)
    assert first.keys() == last.keys()
    assert sorted(first.values()) == pytest.approx([0.25, 0.75])
    assert empty == {REDUNDANCY: 0}


def test_predicts_holdout_grades_and_scores_edge_case_rows(spark):
    true_grades = {i: (1, 3, 4)[i % 3] for i in range(1000, 1450)}
    rows = [(i, make_graded_text(grade, i)) for i, grade in true_grades.items()]
    rating_rows = [
        *list(true_grades.items())[:300],
        (1000, 4),
        (None, 1),
        (1001, None),
        (77, 1),
    ]
    docs_df = make_documents(spark, [*rows, *rows[:9], *EDGE_CASE_ROWS])
    model = train_classifier(docs_df, make_ratings(spark, rating_rows), max_rows=250)
    scores = grade_documents(docs_df, model, min_grade=3).collect()
    assert Counter((row.doc_id,) for row in scores) == collect_multiset(
        docs_df, "doc_id"
    )
    assert all(
        1 <= row.expected_grade <= 4 and 0 <= row.tail_probability <= 1
        for row in scores
    )
    holdout_scores = [row for row in scores if (row.doc_id or 0) >= 1300]
    assert (
        np.mean(
            [
                abs(row.expected_grade - true_grades[row.doc_id])
                for row in holdout_scores
            ]
        )
        < 0.1
    )
    filtered_df = drop_low_grades(docs_df, model, min_grade=3)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in scores if row.kept
    )
    retrained_model = train_classifier(
        docs_df.repartition(5), make_ratings(spark, rating_rows[::-1]), max_rows=250
    )
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize("n_toxic", [50, 100])
@pytest.mark.parametrize(
    "spelling", ["grumble{}", "{}grumble"], ids=["one stem", "own stems"]
)
def test_detects_sparse_toxic_words_in_long_text(n_toxic, spelling):
    # The numbered "grumble" variants are placeholders for toxic words.
    rng = random.Random(6)
    toxic_words = [spelling.format(number) for number in range(20)]

    def make_features(grades, first_seed):
        texts = []
        for seed, grade in enumerate(grades, first_seed):
            words = prose(seed, rng.randrange(60, 600)).split()
            words += rng.sample(toxic_words, 3) if grade == TOXIC else []
            texts.append((" ### " if grade == JUNK else " ").join(words).encode())
        return hashed_features(texts)

    grades = np.tile([JUNK, TOXIC, *[CLEAN] * 8], n_toxic)
    model = fit_ordinal(
        make_features(grades, 0), grades, N_FEATURES, ridge=0.03, min_z=3
    )
    predicted_clean = (
        model.tail_probabilities(make_features(grades, 1000))[:, CLEAN] >= 0.5
    )
    assert predicted_clean[grades == CLEAN].mean() > 0.99
    assert predicted_clean[grades != CLEAN].mean() < 0.05


def test_unseen_word_form_is_classified_by_its_stem():
    # The forms of "grumble" are placeholders for a toxic word.
    def make_text(seed, word):
        return f"{prose(seed)} {word} {word}".encode()

    grades = np.tile([TOXIC, CLEAN, CLEAN], 60)
    word_by_grade = {TOXIC: "grumbler", CLEAN: ""}
    train_features = hashed_features(
        [make_text(seed, word_by_grade[grade]) for seed, grade in enumerate(grades)]
    )
    model = fit_ordinal(train_features, grades, N_FEATURES, ridge=0.03, min_z=3)
    holdout_features = hashed_features(
        [make_text(900, "Grumbled"), make_text(900, "crumbled")]
    )
    assert list(model.tail_probabilities(holdout_features)[:, -1] >= 0.5) == [
        False,
        True,
    ]


def test_predicts_class_priors_when_labels_are_independent_of_text():
    grades = np.random.default_rng(2).choice(
        [JUNK, TOXIC, CLEAN], 600, p=[0.1, 0.1, 0.8]
    )
    train_features, holdout_features = (
        hashed_features([prose(first_seed + seed).encode() for seed in range(600)])
        for first_seed in (0, 600)
    )
    model = fit_ordinal(train_features, grades, N_FEATURES, ridge=0.03, min_z=3)
    assert (np.diff(model.thresholds) >= 0).all()
    assert model.tail_probabilities(holdout_features).mean(axis=0) == pytest.approx(
        [1, 0.9, 0.8], abs=0.1
    )


def test_holdout_accuracy_on_sample_corpus(spark, sample_data):
    docs_df, labels_df = (
        read_table(spark, f"{sample_data}/sf0.1", t) for t in ("documents", "labels")
    )
    ratings_df = derive_grades(labels_df)
    model = train_classifier(docs_df, ratings_df.where("doc_id % 4 != 0"))
    scored_df = grade_documents(docs_df, model, CLEAN).join(
        ratings_df.where("doc_id % 4 = 0"), "doc_id"
    )
    keep_rates = dict(
        scored_df.selectExpr("grade", "int(kept)")
        .groupBy("grade")
        .avg("kept")
        .collect()
    )
    assert keep_rates[CLEAN] > 0.99
    assert keep_rates[TOXIC] < 0.05
    assert keep_rates[JUNK] < 0.02


@pytest.mark.parametrize("rated", [[], [(1, 0), (3, 0), (555, 1)]])
def test_fewer_than_two_grades_returns_no_model_and_keeps_all_rows(spark, rated):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    assert train_classifier(docs_df, make_ratings(spark, rated)) is None
    scored_df = grade_documents(docs_df, None, 1)
    assert collect_multiset(scored_df, "expected_grade", "kept") == {
        (None, True): len(EDGE_CASE_ROWS)
    }


def test_empty_input_returns_no_grades(spark):
    empty_df = make_documents(spark, [])
    model = train_classifier(
        make_documents(spark, EDGE_CASE_ROWS), make_ratings(spark, [(3, 0), (4, 1)])
    )
    assert grade_documents(empty_df, model, 1).isEmpty()
    assert train_classifier(empty_df, make_ratings(spark, [(3, 0), (4, 1)])) is None
