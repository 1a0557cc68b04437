"""Mix sources to target weights by sampling whole documents to fill each source's word budget.

A source whose target exceeds its size is first repeated in full as many times as fits. Filling the
remaining budget only needs the histogram of document sizes, and a source of n words has fewer than
sqrt(2n) distinct sizes. A bounded knapsack over the histogram determines how many documents of each
size get an extra copy, and a seeded hash selects them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.llm.rows import join_decisions, with_row_keys
from kerbstone.llm.text import text_or_empty, word_count
from kerbstone.scratch import materialize, temporary_tables

BUDGET_RATIO = 1.5
MAX_REPEATS = 2
SEED = 0

# Words of each budget left to the knapsack. The rest is allocated proportionally across sizes.
KNAPSACK_WORDS = 100_000

_SIZE_CLASS_KEY = ["source_id", "size"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_RATIO,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `copies` and `source` for each document.

    Sizes are in words. The total budget is `budget_share` times the corpus size, allocated by
    `weights`, a DataFrame of `source` and `weight`. Each target is capped at `max_repeats` times
    the source size, and the excess is redistributed to the other sources. Within a source, `copies`
    differs by at most one between documents; subject to that, the total word count is as close to
    the target as possible. The result is deterministic for the same documents and seed.

    Null is treated as a regular source. Sources without a positive weight get no budget, and
    multiple weights for a source are summed. Null texts and texts without words have size 0 and are
    never sampled. Duplicate rows and rows with null ids count as separate documents. Other columns
    are ignored, and empty input produces an empty result.
    """
    return _build_plan(
        with_row_keys(docs), weights, budget_share, max_repeats, seed
    ).drop("row")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_RATIO,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Replicate each row by its `copies` count from `plan_mix`, preserving all columns."""
    keyed_docs = with_row_keys(docs)
    plan = _build_plan(keyed_docs, weights, budget_share, max_repeats, seed)
    selected = join_decisions(
        keyed_docs, plan.filter(F.col("copies") > 0).select("row", "copies")
    )
    return selected.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def fit_budget(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: float,
    seed: int = SEED,
    knapsack_words: int = KNAPSACK_WORDS,
) -> np.ndarray:
    """Return a quota per positive size, at most `counts`, with total size closest to `budget`."""
    quotas, carry = np.zeros_like(counts), 0.0
    fraction = max(budget - knapsack_words, 0) / max(int(sizes @ counts), 1)
    for size_idx in np.argsort(-sizes):
        carry += fraction * sizes[size_idx] * counts[size_idx]
        quotas[size_idx] = min(carry // sizes[size_idx], counts[size_idx])
        carry -= quotas[size_idx] * sizes[size_idx]
    return quotas + _solve_knapsack(
        sizes, counts - quotas, budget - int(sizes @ quotas), seed
    )


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: float, seed: int
) -> np.ndarray:
    """Solve bounded subset sum for the total closest to `budget`. Ties go to the smaller sum."""
    # Binary splitting: bundles of 1, 2, 4, ... documents can form any quantity up to the count.
    bundles = []
    for size_idx, remaining in enumerate(counts.tolist()):
        for power in range(remaining.bit_length()):
            bundles.append((size_idx, min(2**power, remaining)))
            remaining -= 2**power
    np.random.default_rng(abs(seed)).shuffle(bundles)

    # Track the first bundle to reach each sum. Sums above twice the budget are a worse fit than 0.
    target = max(int(np.ceil(budget - 0.5)), 0)
    reachable = np.arange(2 * target + 2) == 0
    backpointers = np.zeros(len(reachable), np.int32)
    for bundle_idx, (size_idx, count) in enumerate(bundles):
        if reachable[target]:
            break
        n_words = sizes[size_idx] * count
        new_sums = np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    quotas = np.zeros_like(counts)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        size_idx, count = bundles[backpointers[total]]
        quotas[size_idx] += count
        total -= sizes[size_idx] * count
    return quotas


def _build_plan(
    keyed_docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "the budget cannot be negative, and a document must be allowed once"
        )
    text = text_or_empty("document.text")
    doc_sizes = keyed_docs.select(
        "row",
        "document.doc_id",
        _null_safe_key("document.source"),
        word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), "document.doc_id", text).alias("draw"),
    )
    with temporary_tables() as keep:
        doc_sizes = materialize(doc_sizes, "sizes")
        histogram = materialize(doc_sizes.groupBy("key", "size").count(), "size-counts")
        size_classes = histogram.join(
            _compute_source_targets(histogram, weights, budget_share, max_repeats),
            "key",
        )
        quotas = size_classes.groupBy("source_id").applyInArrow(
            lambda source_classes: _with_quotas(source_classes, seed),
            f"{size_classes.schema.toDDL()}, rounds int, quota bigint",
        )
        candidates = doc_sizes.join(materialize(quotas, "quotas"), ["key", "size"])
        plan = _mark_selected(candidates).select(
            "row",
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("rounds") + F.col("chosen").cast("int")).alias("copies"),
            "key.source",
        )
        return keep(materialize(plan, "mix"))


def _null_safe_key(source_col: str) -> Column:
    """Wrap the source column in a struct so that nulls match when it is used as a join key."""
    return F.struct(F.col(source_col).cast("string").alias("source")).alias("key")


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Return `key`, `source_id`, `source_size` and `target` for each source."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    weights = weights.groupBy(_null_safe_key("source")).agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    sources = materialize(
        histogram.groupBy("key")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .join(weights, "key", "left")
        .withColumn("weight", F.greatest(weight, F.lit(0.0)))
        .withColumn("source_id", F.monotonically_increasing_id()),
        "sources",
    )

    # Water-filling: increase the words per unit of weight until no more sources reach their cap.
    words_per_weight, previous_n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        corpus_size, n_capped, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= previous_n_capped or not uncapped_weight:
            target = F.least(words_per_weight * weight, cap).alias("target")
            return sources.select("key", "source_id", "source_size", target)
        words_per_weight = (budget_share * corpus_size - capped_words) / uncapped_weight
        previous_n_capped = n_capped


def _with_quotas(size_classes: pa.Table, seed: int) -> pa.Table:
    """Add `rounds` (full repeats) and `quota` (extra documents) to one source's size classes."""
    size_classes = size_classes.sort_by("size")
    sizes = size_classes["size"].to_numpy()
    counts = size_classes["count"].to_numpy()
    full_repeats, remaining = divmod(
        size_classes["target"][0].as_py(), max(int(sizes @ counts), 1)
    )
    has_words = sizes > 0
    quotas = np.zeros_like(counts)
    quotas[has_words] = fit_budget(sizes[has_words], counts[has_words], remaining, seed)
    size_classes = size_classes.append_column(
        "rounds", pa.array(int(full_repeats) * has_words, pa.int32())
    )
    return size_classes.append_column("quota", pa.array(quotas))


def _mark_selected(candidates: DataFrame) -> DataFrame:
    """Flag the first `quota` of the `count` documents in each (source, size) class as `chosen`.

    Each class is hashed into sqrt(count) buckets, which fill the quota in order. This limits both
    windows to about sqrt(count) rows per partition, even if one class holds a third of all rows.
    """
    bucket = F.pmod("draw", F.ceil(F.sqrt("count")))
    candidates = materialize(candidates.withColumn("part", bucket), "classes")
    preceding_window = (
        Window.partitionBy(*_SIZE_CLASS_KEY)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        candidates.groupBy(*_SIZE_CLASS_KEY, "part")
        .count()
        .select(
            *_SIZE_CLASS_KEY,
            "part",
            F.zeroifnull(F.sum("count").over(preceding_window)).alias("before"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*_SIZE_CLASS_KEY, "part").orderBy("draw", "row")
    )
    joined = candidates.join(bucket_offsets, [*_SIZE_CLASS_KEY, "part"])
    return joined.withColumn("chosen", F.col("before") + rank <= F.col("quota"))
