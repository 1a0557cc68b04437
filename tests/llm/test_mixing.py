"""Test that source mixing meets each source's target as closely as whole documents allow."""

from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm import queries, recipe
from kerbstone.llm.mixing import fit_budget, mix_sources, plan_mix
from kerbstone.llm.tables import read_documents
from tests.llm.corpus import WORD, edge_case_rows, table
from tests.support.compare import row_multiset

SCHEMA = "doc_id bigint, text string, source string"


def sum_by_key(pairs):
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


def exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([3, 1, 2]))), {}
    while weights:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_targets = {
            s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        targets |= capped_targets or shares
        weights = {source: w for source, w in weights.items() if source not in targets}
    return {source: pytest.approx(float(target)) for source, target in targets.items()}


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4), st.floats(0, 1)
)
def test_knapsack_matches_brute_force_optimum(size_counts, budget_share):
    sizes = np.array(list(size_counts), int)
    counts = np.array(list(size_counts.values()), int)
    budget = budget_share * (sizes @ counts)
    selected = fit_budget(sizes, counts, budget)
    candidates = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(sizes @ selected - budget) == min(
        abs(sizes @ np.array(c) - budget) for c in candidates
    )


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(1, 20_001)
    counts = 10**9 // sizes
    budget = int(0.37 * (sizes @ counts))
    selected = fit_budget(sizes, counts, budget)
    assert sizes @ selected == budget
    assert np.abs(selected / counts - 0.37).max() < 0.001


def test_query_meets_all_source_targets(spark, large_dir):
    docs = read_documents(spark, large_dir).collect()
    sizes = {doc.doc_id: len(WORD.findall(doc.text)) for doc in docs}
    source_sizes = sum_by_key((doc.source, sizes[doc.doc_id]) for doc in docs)
    plan = queries.source_mix(spark, large_dir).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(sizes.items())
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == exact_targets(source_sizes)
    sampled_sizes = sum_by_key((row.source, row.taken) for row in plan)
    assert all(abs(sampled_sizes[row.source] - row.target) <= 0.5 for row in plan)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)


def test_sampling_equal_size_documents_depends_only_on_seed(spark, as_if_large):
    docs = table(spark, [(n, "one two", "hot") for n in range(900)], SCHEMA)
    weights = table(spark, [("hot", 1)], "source string, weight int")

    def sample_ids(df, seed):
        return row_multiset(
            mix_sources(df, weights, budget_share=0.3, seed=seed), "doc_id"
        )

    baseline = sample_ids(docs, 1)
    assert baseline.total() == len(baseline) == 270
    assert sample_ids(docs.repartition(5), 1) == baseline != sample_ids(docs, 2)


def test_excludes_unweighted_sources_and_caps_upsampling(spark):
    docs = table(
        spark, [(1, "a b", "x"), (2, "c d e f g h", "y"), (3, "i", "z")], SCHEMA
    )
    weights = table(
        spark, [("x", 1), ("z", None), ("absent", 9)], "source string, weight int"
    )
    plan = row_multiset(plan_mix(docs, weights), "doc_id", "target", "copies")
    assert plan == Counter([(1, 4.0, 2), (2, 0.0, 0), (3, 0.0, 0)])


def test_plan_covers_edge_case_rows_and_mix_matches_plan(odd_docs):
    weights = recipe.assign_source_weights(odd_docs)
    assert dict(weights.collect()) == {"a": 3, "b": 1, "c": 2, None: 3}
    plan = plan_mix(odd_docs, weights).collect()
    sizes = sum_by_key(
        (row[3], len(WORD.findall(row[1] or ""))) for row in edge_case_rows()
    )
    assert len(plan) == len(edge_case_rows())
    assert {row.source: row.target for row in plan} == exact_targets(sizes)
    assert all(row.copies == 0 for row in plan if row.size == 0)
    planned_copies = sum_by_key(((row.doc_id, row.source), row.copies) for row in plan)
    assert (
        row_multiset(mix_sources(odd_docs, weights), "doc_id", "source")
        == +planned_copies
    )
