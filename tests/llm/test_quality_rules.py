"""Tests that base counts match a Python reference and learned rules generalize to held-out data."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kerbstone.llm import decision_lists, queries
from kerbstone.llm.decision_lists import Condition, DecisionList
from kerbstone.llm.quality_rules import (
    BASE_COUNTS,
    apply_quality_rules,
    filter_by_rules,
    learn_rules,
)
from kerbstone.llm.tables import read_documents, read_labels
from tests.llm.corpus import WORD, documents, junk, edge_case_rows, prose, table
from tests.support.compare import physical_plan, row_multiset

BASE_COLUMNS = ("doc_id", *BASE_COUNTS, "base_failed")
LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(doc_id, text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    counts = len(words), len("".join(words)), len(symbols), len(lines) - len(set(lines))
    return doc_id, *counts, len(repeated), failed


def test_base_counts_match_reference_on_fuzzed_text(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "b\n", "A\r\n", "\n", " ", "😀#", "\u00a0"]
    texts = ["".join(rng.choices(parts, k=n % 120)) for n in range(600)]
    unique_prefix = " ".join(map(str, range(25)))
    texts += [unique_prefix + " x" * 25, unique_prefix + " x" * 26, "a a a", "a a a a"]
    actual = row_multiset(
        apply_quality_rules(documents(spark, texts), DecisionList()), *BASE_COLUMNS
    )
    assert actual == Counter(reference_counts(*doc) for doc in enumerate(texts))


def test_base_counts_match_reference_on_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = table(
        spark,
        [(4, 1), (4, 1), (5, 0), (5, 1), (9, None), (None, 0), (77, 0)],
        LABEL_SCHEMA,
    )
    rules = learn_rules(odd_docs, labels_df)
    assert rules == DecisionList()
    actual = row_multiset(apply_quality_rules(odd_docs, rules), *BASE_COLUMNS)
    assert actual == Counter(reference_counts(*row[:2]) for row in edge_case_rows())


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in ("x", "y", "z", "noise")}
    is_bad = ((features["x"] > 0.6) & (features["y"] <= 0.3)) | (features["z"] > 0.9)
    decision_list = decision_lists.learn_decision_list(
        features, is_bad ^ (rng.random(4000) < 0.02)
    )
    normalized_rules = {
        frozenset((c.statistic, c.above, round(c.threshold, 1)) for c in rule)
        for rule in decision_list.rules
    }
    assert normalized_rules == {
        frozenset([("x", True, 0.6), ("y", False, 0.3)]),
        frozenset([("z", True, 0.9)]),
    }


def test_reports_first_matching_rule(spark):
    symbol_heavy = Condition("symbols_per_word", True, 0.1)
    too_long = Condition("n_words", True, 100.0)
    rules = DecisionList(((symbol_heavy, too_long), (too_long,)))
    docs_df = documents(spark, [junk(0), prose(1), prose(2, 100)])
    assert row_multiset(
        apply_quality_rules(docs_df, rules), "doc_id", "rule"
    ) == Counter(
        [
            (0, "symbols_per_word > 0.1 AND n_words > 100.0"),
            (1, "n_words > 100.0"),
            (2, None),
        ]
    )
    assert row_multiset(filter_by_rules(docs_df, rules), "doc_id") == {(2,): 1}


def test_rules_from_bounded_sample_generalize_to_held_out_labels(spark, large_dir):
    docs_df = read_documents(spark, large_dir)
    labels_df = read_labels(spark, large_dir)
    is_held_out = F.col("doc_id") % 2 == 0
    rules = learn_rules(docs_df, labels_df.filter(~is_held_out), max_examples=800)
    result_df = apply_quality_rules(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), rules
    ).join(labels_df, "doc_id")
    confusion_matrix = row_multiset(
        result_df.filter(~F.col("base_failed")), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]


def test_query_matches_reference_without_shuffle_or_python_udfs(spark, sample_dir):
    result_df = queries.rule_verdicts(spark, sample_dir)
    docs = read_documents(spark, sample_dir).collect()
    assert row_multiset(result_df, *BASE_COLUMNS) == Counter(
        reference_counts(*doc[:2]) for doc in docs
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert not re.search("Exchange|Python|Arrow", physical_plan(result_df))
