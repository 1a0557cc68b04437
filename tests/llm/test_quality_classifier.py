"""Tests for unsupervised accuracy estimation and the scorer's agreement with held-out labels."""

import numpy as np
import pytest

from kerbstone.llm import queries
from kerbstone.llm.label_model import expectation_maximisation
from kerbstone.llm.quality_classifier import (
    filter_by_score,
    score_quality,
    train_scorer,
)
from kerbstone.llm.tables import read_labels
from tests.llm.corpus import by_id, documents, junk, edge_case_rows, prose
from tests.support.compare import row_multiset


@pytest.fixture(scope="module")
def mixed(spark):
    return documents(spark, [prose(n) if n % 5 else junk(n // 5) for n in range(400)])


@pytest.fixture(scope="module")
def scorer(mixed):
    return train_scorer(mixed, max_examples=300)


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random((50_000, 5)) < 0.6
    estimates = expectation_maximisation(
        *np.unique(votes, axis=0, return_counts=True), good_share=0.7
    )
    assert estimates == pytest.approx(accuracies, abs=0.02)


def test_scorer_separates_junk_from_prose_on_unseen_documents(spark, scorer):
    texts = [prose(n, n - 950) for n in range(1000, 1100)] + [
        junk(n) for n in range(1000, 1040)
    ]
    assert by_id(filter_by_score(documents(spark, texts), scorer)).keys() == set(
        range(100)
    )


def test_classification_is_robust_to_document_length(spark):
    lengths = [1_999, 2_001, 300_000, *range(10_000, 90_000, 10_000), *range(100, 200)]
    junk_texts = [junk(seed, 40_000 if seed < 4 else 120) for seed in range(24)]
    docs_df = documents(
        spark, [prose(n_words, n_words) for n_words in lengths] + junk_texts
    )
    assert by_id(filter_by_score(docs_df, train_scorer(docs_df))).keys() == set(
        range(len(lengths))
    )


def test_filters_out_menus_embedded_in_prose(spark):
    menus = [
        f"{prose(n, 8)}\n{junk(4 * n + 1, 20 + n)}\n{prose(-n, 40)}"
        for n in range(1, 60)
    ]
    docs_df = documents(spark, [*map(prose, range(200)), *menus])
    assert by_id(filter_by_score(docs_df, train_scorer(docs_df))).keys() == set(
        range(200)
    )


def test_training_does_not_depend_on_partitioning(mixed, scorer):
    assert (
        train_scorer(mixed.repartition(7), max_examples=300).weights == scorer.weights
    ).all()


def test_retains_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, [prose(n, 3 + n) for n in range(150)])
    assert filter_by_score(docs_df, train_scorer(docs_df)).count() == 150


def test_empty_training_set_gives_neutral_scores_and_retains_all_documents(mixed):
    scored_df = score_quality(mixed, train_scorer(mixed, max_example_bytes=10))
    assert row_multiset(scored_df, "quality_score", "kept") == {(0.5, True): 400}


def test_scores_every_edge_case_row(odd_docs, scorer):
    rows = score_quality(odd_docs, scorer).collect()
    assert len(rows) == len(edge_case_rows())
    assert {row.quality_score for row in rows if row.doc_id in (1, 2, 3)} == {0}
    assert [row.kept for row in rows if row.doc_id in (4, 5, None)] == [True] * 6


def test_query_agrees_with_labels(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir)
    confusion_matrix = row_multiset(
        scored_df.join(read_labels(spark, sample_dir), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
