"""Test both quality filters: metrics against a brute-force reference, and held-out predictions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tableferry.llm import queries
from tableferry.llm.hashed_linear import HashedNgrams, LinearScorer, calibrate
from tableferry.llm.quality_classifier import (
    LabelModel,
    classify_quality,
    train_quality_classifier,
)
from tableferry.llm.quality_rules import apply_quality_rules, train_quality_model
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, junk, make_prose
from tests.support import collect_row_counts, make_row_counts, make_df

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_SCORER = LinearScorer(HashedNgrams(), np.zeros(1 << HashedNgrams().bits), 0.0)


def compute_reference_metrics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = (text or "").split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(
            bool(word_pattern.search(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    good_accuracy = np.array([0.95, 0.9, 0.8, 0.6, 0.55])
    bad_accuracy = np.array([0.9, 0.6, 0.8, 0.7, 0.5])
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((60_000, 5)) < np.where(
        true_labels > 0, good_accuracy, bad_accuracy
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((60_000, 5)) < 0.8
    )

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(good_accuracy, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(bad_accuracy, abs=0.02)
    is_good = true_labels.ravel() > 0
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy + 0.03
    )


@pytest.mark.parametrize("exact", [True, False], ids=["copies", "near_copies"])
@pytest.mark.parametrize("kind", range(4))
def test_classifier_rejects_all_junk_when_one_junk_text_is_heavily_duplicated(
    spark, kind, exact
):
    clean = [(n, make_prose(n)) for n in range(200)]
    varied_junk = [(-n, junk(n)) for n in range(1, 41)]
    duplicated_junk = [
        (-n, junk(kind) + ("" if exact else f" {n}")) for n in range(100, 220)
    ]
    corpus = make_documents_df(spark, clean + varied_junk + duplicated_junk)

    classified_df = classify_quality(corpus, train_quality_classifier(corpus))

    assert collect_row_counts(
        classified_df.filter("kept"), "doc_id", "text"
    ) == make_row_counts(*clean)


def test_calibration_corrects_overconfident_margins():
    rng = np.random.default_rng(2)
    log_odds = rng.normal(1, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-log_odds))).astype(float)

    assert calibrate(4 * log_odds + 2, labels) == pytest.approx((0.25, -0.5), abs=0.04)


def test_classifier_agrees_with_unseen_labels(spark, corpus_dir, corpus_column):
    predictions = dict(
        collect_row_counts(
            queries.weak_label_quality(spark, corpus_dir), "doc_id", "kept"
        ).keys()
    )

    confusion = Counter(
        (label, predictions[n])
        for n, label in corpus_column("labels", "quality").items()
    )

    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, True] <= 0.05 * confusion[0, False]


def test_rule_model_is_accurate_and_calibrated_on_held_out_labels(spark, corpus_dir):
    corpus, labels = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0

    scorer = train_quality_model(corpus, labels.filter(~is_held_out))

    scored_df = apply_quality_rules(
        corpus.join(labels.filter(is_held_out), "doc_id"), scorer
    )
    label, probability = np.array(
        scored_df.select("quality", "quality_probability").collect()
    ).T
    assert np.mean((probability >= 0.5) == label) >= 0.97
    assert probability.mean() == pytest.approx(label.mean(), abs=0.04)


@pytest.mark.parametrize(
    ("text", "label"), [(make_prose(999), 0), (junk(1000), 1)], ids=["bad", "good"]
)
def test_rule_model_is_robust_to_duplicated_outlier(spark, text, label):
    typical_rows = [
        (n, make_prose(n) if n % 5 else junk(n), int(n % 5 > 0)) for n in range(200)
    ]
    duplicates = [(n, text, label) for n in range(200, 400)]
    labelled_df = make_df(
        spark, "doc_id long, text string, quality int", *typical_rows, *duplicates
    )

    scorer = train_quality_model(labelled_df, labelled_df)

    assert all(
        scorer.probability(make_prose(n).encode()) > 0.5 for n in range(500, 540)
    )
    assert all(scorer.probability(junk(n).encode()) < 0.5 for n in range(500, 540))


def test_corpus_metrics_match_brute_force(spark, corpus_dir, corpus_column):
    texts = corpus_column("documents", "text")

    report = queries.quality_rule_report(spark, corpus_dir).collect()

    actual = {row.doc_id: tuple(row[name] for name in METRIC_COLUMNS) for row in report}
    assert actual == {
        doc_id: compute_reference_metrics(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in report)


def test_metrics_match_brute_force_for_edge_cases_and_threshold_boundaries(spark):
    distinct = [f"w{n}" for n in range(50)]
    boundary_cases = [
        distinct,
        distinct[:49],
        distinct[:25] + ["a"] * 25,
        distinct[:24] + ["a"] * 26,
    ]
    multiline_text = "a b c\n \n \na b c\na b c\r\n<x> 5% | é\n\na b c"
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(map(" ".join, boundary_cases)),
        (9, multiline_text),
    ]

    scored_df = apply_quality_rules(
        make_documents_df(spark, rows, "N_WORDS", "kept", "a.b"), NEUTRAL_SCORER
    )

    metrics = [(doc_id, *compute_reference_metrics(text)) for doc_id, text in rows]
    expected = ((*row, not row[-1], "theirs") for row in metrics)
    assert collect_row_counts(
        scored_df, "doc_id", *METRIC_COLUMNS, "kept", "a.b"
    ) == make_row_counts(*expected)


def test_both_models_train_on_edge_cases_and_classify_unseen_texts(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (n, make_prose(n) if n % 5 else junk(n)) for n in range(200)
    ]
    corpus = make_documents_df(spark, rows, "draw", "label", "pattern", "kept")
    edge_case_labels = [(1, 1), (2, None), (3, 7), (None, 0), (-1, 0), (999, 0)]
    labels = [(n, int(n % 5 > 0)) for n in range(200)] + edge_case_labels

    weakly_supervised = train_quality_classifier(corpus, max_examples=150)
    supervised = train_quality_model(
        corpus, make_df(spark, "doc_id long, quality int", *labels)
    )

    for scorer in (weakly_supervised, supervised):
        assert all(
            scorer.probability(make_prose(n).encode()) > 0.5 for n in range(500, 540)
        )
        assert all(scorer.probability(junk(n).encode()) < 0.5 for n in range(500, 540))
    predictions = collect_row_counts(
        classify_quality(corpus, weakly_supervised), "doc_id", "kept"
    )
    assert predictions >= make_row_counts(
        (-1, False), (-2, False), (-3, False), (-6, True), *[(-8, True)] * 3
    )
    assert predictions.total() == len(rows)


def test_clean_corpus_is_fully_retained_regardless_of_partitioning(spark):
    corpus = make_documents_df(
        spark, [(n, make_prose(n, 20 + 5 * n)) for n in range(60)]
    )

    scorer = train_quality_classifier(corpus)

    assert collect_row_counts(classify_quality(corpus, scorer), "kept") == {(True,): 60}
    assert train_quality_classifier(corpus.repartition(2)).bias == scorer.bias


def test_empty_input_produces_neutral_models_and_empty_output(spark):
    empty_df = make_documents_df(spark, [])
    labels = make_df(spark, "doc_id long, quality int")

    weakly_supervised = train_quality_classifier(empty_df)
    supervised = train_quality_model(empty_df, labels)

    assert (
        weakly_supervised.probability(b"any text")
        == supervised.probability(b"any text")
        == 0.5
    )
    assert classify_quality(empty_df, weakly_supervised).isEmpty()
    assert apply_quality_rules(empty_df, supervised).isEmpty()
