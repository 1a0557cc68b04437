"""Quality filtering by two fixed base rules and a decision list learned from labelled documents.

The statistics and the learned list are built-in expressions, so judging a corpus is one pass with
no shuffle and no Python on the executors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.evaluation import with_pushdown_barrier
from kerbstone.llm import decision_lists
from kerbstone.llm.decision_lists import DecisionList
from kerbstone.llm.text_statistics import with_statistics
from kerbstone.scratch import materialize, materialize_measured, temporary_tables

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULE_STATISTICS = (
    "symbols_per_word",
    "repeat_word_share",
    "capital_share",
    "dup_line_share",
    "exclamations_per_word",
    "mean_word_length",
    "words_per_line",
    "words_per_sentence",
    "n_words",
)


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> DecisionList:
    """Rules that tell the documents whose `quality` in `labels` is 0 from those where it is 1.

    At most `max_examples` labelled documents, chosen by a seeded hash, are measured and brought to
    this process as nine numbers each. Those that the base rules already cover are set aside. Null
    labels, labels of absent documents and ids with conflicting labels are ignored. Without examples
    of both kinds the list is empty.
    """
    agreed = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    with temporary_tables():
        chosen = materialize(_seeded_sample(agreed, max_examples, seed), "examples")
        labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        # Of rows that share an id one is used, which keeps the bound.
        examples = (
            with_statistics(labelled)
            .groupBy("document.doc_id", "document.quality")
            .agg(
                F.min(F.struct(_fails_base_rules(), *RULE_STATISTICS)).alias(
                    "statistics"
                )
            )
            .collect()
        )
    examples = sorted(
        example for example in examples if not example.statistics.base_failed
    )
    return decision_lists.learn_decision_list(
        {
            name: np.array([e.statistics[name] for e in examples], float)
            for name in RULE_STATISTICS
        },
        np.array([example.quality == 0 for example in examples], bool),
        seed=seed,
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """One row per document: `doc_id`, the BASE_COUNTS, `base_failed`, `kept` and `rule`.

    A document fails the base rules with fewer than MIN_WORDS words, or with more than
    MAX_REPEAT_PERCENT of them in repeated three-word windows. `rule` is the first learned rule that
    rejects it, if any. Null and empty texts count 0 throughout and fail, and a text of n words
    takes n log n steps. Repeated rows and null ids pass through, other columns are ignored, and an
    empty table gives an empty result.
    """
    verdicts = _with_rule_results(docs, rules)
    return verdicts.select(
        "document.doc_id", *BASE_COUNTS, "base_failed", "kept", "rule"
    )


def filter_by_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows that `judge` keeps, with all their columns."""
    verdicts = _with_rule_results(docs, rules).withColumn(
        "kept", with_pushdown_barrier(F.col("kept"))
    )
    return verdicts.filter("kept").select("document.*")


def _with_rule_results(docs: DataFrame, rules: DecisionList) -> DataFrame:
    return (
        with_statistics(docs)
        .select("*", _fails_base_rules(), rules.first_match().alias("rule"))
        .withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))
    )


def _fails_base_rules() -> Column:
    words = F.col("n_words")
    repeats_itself = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words
    return ((words < MIN_WORDS) | repeats_itself).alias("base_failed")


def _seeded_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """The `size` rows with the lowest draws. About twice as many are sorted to find them."""
    rows, measured = materialize_measured(rows, "labelled", rows=F.count("*"))
    draw = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    likely = rows.filter(draw * measured["rows"] <= 2 * size)
    return likely.orderBy(draw, "doc_id").limit(size)
