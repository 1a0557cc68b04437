"""Heuristic labelling functions for document quality, and a model of their accuracies.

A labelling function (labeller) votes good or bad, or abstains. Each has its own accuracy and is
assumed to err independently of the others. No ground-truth labels are needed: accuracies are
estimated by expectation-maximisation from agreement on overlapping votes (Dawid and Skene, 1979).

The class prior (the fraction of good documents) is fixed, as labellers that only vote one way
cannot identify it. If estimated, it drifts towards 1 and every bad vote is treated as an error.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
GOOD_PRIOR = 0.7

# Each labeller either votes or abstains, so the driver collects at most 65,536 vote patterns.
MAX_LABELLING_FUNCTIONS = 16

# Accuracy prior as pseudo-counts: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_CASES = 8, 10
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that emits `vote` when a SQL `condition` on the text statistics is true."""

    vote: int
    condition: str


# Heuristics for low-quality web text and natural prose. Most defects trigger more than one.
LABELLING_FUNCTIONS = {
    "symbols": LabellingFunction(BAD, "symbols_per_word > 0.1 AND n_symbols > 2"),
    "markup": LabellingFunction(BAD, "n_symbols > 2 * (n_sentences + n_lines)"),
    "capitals": LabellingFunction(BAD, "capital_share > 0.4 AND n_words > 5"),
    "exclamations": LabellingFunction(
        BAD, "exclamations_per_word > 0.2 AND n_exclamations > 2"
    ),
    "odd_words": LabellingFunction(
        BAD, "mean_word_length NOT BETWEEN 3 AND 10 AND n_words > 20"
    ),
    "few_distinct_words": LabellingFunction(BAD, "word_variety < 0.8 AND n_words > 10"),
    "looping": LabellingFunction(BAD, "word_variety < 0.65 AND n_words > 10"),
    "repeated_lines": LabellingFunction(BAD, "dup_line_share > 0.5"),
    "no_sentences": LabellingFunction(BAD, "words_per_sentence > 100"),
    "varied_prose": LabellingFunction(
        GOOD, "word_variety > 0.85 AND symbols_per_word < 0.05 AND capital_share < 0.2"
    ),
    "plain_sentences": LabellingFunction(
        GOOD,
        "words_per_sentence BETWEEN 4 AND 40 AND n_symbols + n_exclamations < n_sentences"
        " AND n_distinct_words > 2 * n_sentences AND word_variety > 0.8",
    ),
    "fresh_paragraphs": LabellingFunction(
        GOOD,
        "n_lines > 2 AND n_dup_lines = 0 AND n_distinct_words > 0.6 * n_words"
        " AND mean_word_length BETWEEN 3.5 AND 6.5 AND n_symbols < n_lines",
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labeller's accuracy when it does not abstain."""

    labellers: Mapping[str, LabellingFunction]
    good_share: float
    accuracies: dict[str, float]

    def posterior(self) -> Column:
        """Return the probability that a document is good, given its statistics columns."""
        log_odds = F.lit(float(_logit(self.good_share))) + sum(
            _vote(labeller) * float(_logit(self.accuracies[name]))
            for name, labeller in self.labellers.items()
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    statistics: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    good_share: float = GOOD_PRIOR,
) -> LabelModel:
    """Count each vote pattern across all documents and fit the model to those counts."""
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    votes = F.array(*map(_vote, labellers.values())).alias("votes")
    pattern_counts = sorted(statistics.groupBy(votes).count().collect())
    accuracies = expectation_maximisation(
        np.array([row["votes"] for row in pattern_counts]).reshape(-1, len(labellers)),
        np.array([row["count"] for row in pattern_counts]),
        good_share,
    )
    return LabelModel(labellers, good_share, dict(zip(labellers, accuracies.tolist())))


def expectation_maximisation(
    votes: np.ndarray, counts: np.ndarray, good_share: float = GOOD_PRIOR
) -> np.ndarray:
    """Return MAP estimates of labeller accuracy, given the count of each pattern in `votes`."""
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_CASES)
    n_votes = counts @ (votes != ABSTAIN)
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts * sigmoid(
            _logit(good_share) + votes @ _logit(accuracies)
        )
        expected_correct = expected_good @ (votes == GOOD) + (
            counts - expected_good
        ) @ (votes == BAD)
        previous_accuracies = accuracies
        # Floor accuracies at chance level to prevent label switching.
        accuracies = np.maximum(
            (expected_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_CASES), 0.5
        )
        if np.abs(accuracies - previous_accuracies).max() < _TOLERANCE:
            break
    return accuracies


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _vote(labeller: LabellingFunction) -> Column:
    return F.when(F.expr(labeller.condition), labeller.vote).otherwise(ABSTAIN)
