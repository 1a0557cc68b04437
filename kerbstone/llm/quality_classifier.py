"""A weakly supervised quality classifier that needs no labelled documents.

The label model combines heuristic votes into the probability that a document is high quality. These
soft labels train a linear model over hashed features: the document's words and its thresholded text
statistics. The model can therefore score documents on which every heuristic abstains.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.evaluation import with_pushdown_barrier
from kerbstone.llm.batches import limit_arrow_batch_size
from kerbstone.llm.label_model import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    fit_label_model,
    sigmoid,
)
from kerbstone.llm.text import text_or_empty
from kerbstone.llm.text_statistics import with_statistics

THRESHOLD = 0.5
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 32 * 2**20

_HASH_BUCKETS = 2**17
_SAMPLE_BANDS_PER_HALVING = 16
_MIN_UPDATES = 40_000
_MIN_EPOCHS = 4
_MAX_EPOCHS = 200
_LEARNING_RATE = 0.2

# Each threshold yields one of two indicator features, depending on whether the document's
# statistic exceeds it.
_FEATURE_THRESHOLDS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.5),
    "exclamations_per_word": (0.05, 0.1, 0.2, 0.5),
    "capital_share": (0.1, 0.2, 0.4, 0.5),
    "word_variety": (0.5, 0.6, 0.7, 0.75, 0.8, 0.85),
    "dup_line_share": (0.1, 0.3, 0.5, 0.7),
    "mean_word_length": (3, 4, 6, 7, 10),
    "words_per_sentence": (3, 40, 100),
    "n_words": (5, 10, 20, 50),
}


@dataclass(frozen=True)
class QualityScorer:
    """A logistic regression model with one weight per feature hash bucket."""

    weights: np.ndarray

    def score(self, words: pa.Array, indicators: pa.Array) -> pa.Array:
        """Return P(high quality) from the mean word weight plus the sum of indicator weights."""
        (word_sums, word_counts), (indicator_sums, _) = self._sums(words), self._sums(
            indicators
        )
        return pa.array(
            sigmoid(word_sums / np.maximum(word_counts, 1) + indicator_sums)
        )

    def _sums(self, buckets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts = buckets.value_lengths().to_numpy()
        row_ids = np.repeat(np.arange(len(counts)), counts)
        return (
            np.bincount(
                row_ids, self.weights[buckets.flatten().to_numpy()], len(counts)
            ),
            counts,
        )


def train_scorer(
    docs: DataFrame,
    labelling_functions: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 0,
) -> QualityScorer:
    """Fit the label model on all documents, then train the scorer on a sample of its soft labels.

    The sample is selected by a seeded hash and capped at `max_examples` documents and
    `max_example_bytes` of text in total. Its hashed features are collected to the driver. If there
    are no examples, all weights are 0.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    has_words = F.col("text").rlike(r"\S")
    label_model = fit_label_model(
        with_statistics(docs.filter(has_words)), labelling_functions
    )
    sample = _bounded_sample(
        docs.filter(has_words), max_examples, max_example_bytes, seed
    )
    examples = with_statistics(sample).select(
        "document.draw", label_model.posterior().alias("label"), *_feature_columns()
    )
    return QualityScorer(_fit_sgd(examples.toArrow().sort_by("draw"), seed))


def score_quality(
    docs: DataFrame, scorer: QualityScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document, returning `doc_id`, `quality_score` (0 to 1) and `kept`.

    `threshold` is inclusive. Null and blank texts score 0, and long texts are not truncated.
    Duplicate rows and null ids pass through, other columns are ignored, and empty input gives an
    empty result. Runs in a single pass with no shuffle.
    """
    is_kept = (F.col("quality_score") >= threshold).alias("kept")
    return _with_scores(docs, scorer).select(
        "document.doc_id", "quality_score", is_kept
    )


def filter_by_score(
    docs: DataFrame, scorer: QualityScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with all input columns."""
    scored = _with_scores(docs, scorer)
    return scored.filter(F.col("quality_score") >= threshold).select("document.*")


def _with_scores(docs: DataFrame, scorer: QualityScorer) -> DataFrame:
    @F.arrow_udf("double")
    def score(words: pa.Array, indicators: pa.Array) -> pa.Array:
        return scorer.score(words, indicators)

    # Hash the features first so the raw words are not buffered in memory while the UDF runs.
    features = with_pushdown_barrier(F.struct(*_feature_columns())).alias("features")
    hashed = (
        with_statistics(docs)
        .select("document", features)
        .select("document", "features.*")
    )
    quality = F.when(F.size("words") > 0, score("words", "traits")).otherwise(0.0)
    scored = hashed.select(
        "document", with_pushdown_barrier(quality).alias("quality_score")
    )
    return limit_arrow_batch_size(scored)


def _feature_columns() -> list[Column]:
    def hash_to_bucket(*cols: Column) -> Column:
        return F.pmod(F.hash(*cols), F.lit(_HASH_BUCKETS))

    indicators = (
        hash_to_bucket(F.lit(f"{name} above {threshold}"), F.col(name) > threshold)
        for name, thresholds in _FEATURE_THRESHOLDS.items()
        for threshold in thresholds
    )
    words = F.transform("words", lambda word: hash_to_bucket(word))
    return [words.alias("words"), F.array(*indicators).alias("traits")]


def _bounded_sample(
    docs: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample whole bands of the seeded hash `draw`, lowest first, within the row and byte limits."""
    hashed = docs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "text") / 2.0**64 + 0.5
    )
    # Band widths shrink geometrically, so about a thousand bands cover a corpus of any size.
    band = F.ceil(F.log2(F.col("draw") + 2.0**-64) * _SAMPLE_BANDS_PER_HALVING)
    band_stats = (
        hashed.groupBy(band).agg(F.count("*"), F.sum(F.octet_length("text"))).collect()
    )
    selected_bands = []
    for band_id, n_rows, n_bytes in sorted(band_stats):
        if n_rows <= max_rows and n_bytes <= max_bytes:
            selected_bands.append(band_id)
            max_rows = max_rows - n_rows
            max_bytes = max_bytes - n_bytes
    return hashed.filter(band.isin(selected_bands))


def _fit_sgd(examples: pa.Table, seed: int) -> np.ndarray:
    """Fit logistic regression weights to soft labels using stochastic gradient descent."""
    features = []
    for words, indicators in zip(examples["words"], examples["traits"]):
        raw_values = np.append(
            np.full(len(words), 1 / len(words)), np.ones(len(indicators))
        )
        buckets, inverse = np.unique(
            np.append(words.values, indicators.values), return_inverse=True
        )
        features.append((buckets, np.bincount(inverse, raw_values).astype(np.float32)))

    weights = np.zeros(_HASH_BUCKETS)
    labels = examples["label"].to_numpy()
    rng = np.random.default_rng(abs(seed))
    epochs = np.clip(_MIN_UPDATES // max(len(labels), 1), _MIN_EPOCHS, _MAX_EPOCHS)
    update_order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
    # Decay the learning rate to 0 so the last few examples do not dominate the weights.
    for idx, learning_rate in zip(
        update_order, np.linspace(_LEARNING_RATE, 0, len(update_order))
    ):
        buckets, values = features[idx]
        error = labels[idx] - sigmoid(weights[buckets] @ values)
        weights[buckets] += learning_rate * error * values
    return weights
