"""Decision lists learned by sequential covering, based on Cohen's "Fast Effective Rule Induction".

A rule is a conjunction of threshold conditions on statistics. It is grown on two thirds of the
remaining examples by greedily adding the condition with the highest information gain, then pruned
on the other third. The examples it covers are removed before the next rule is learned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 16
MAX_CONDITIONS = 4
MIN_PRECISION = 0.8
MIN_SUPPORT = 2

# Maps each statistic name to its values. All arrays are aligned by example.
Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on a statistic: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Return whether `value` satisfies the condition."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Examples that match no rule are accepted."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first matching rule as text, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            predicates = (
                condition.holds(F.col(condition.statistic)) for condition in rule
            )
            case_expr = case_expr.when(
                reduce(and_, predicates), " AND ".join(map(str, rule))
            )
        return case_expr


def learn_decision_list(
    examples: Examples,
    is_bad: np.ndarray,
    min_precision: float = MIN_PRECISION,
    min_support: int = MIN_SUPPORT,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that each cover at least `min_support` bad examples and meet `min_precision`.

    Ties between conditions are broken by the earlier statistic, then the lower threshold.
    """
    rng = np.random.default_rng(seed)
    rules, remaining = [], np.ones(len(is_bad), bool)
    # A rule can fail just because of an unlucky split, so keep searching after a failed iteration.
    for _ in range(MAX_RULES):
        prune_mask = _sample_stratified_third(remaining, is_bad, rng)
        rule = _prune_rule(
            _grow_rule(examples, is_bad, remaining & ~prune_mask),
            examples,
            is_bad,
            prune_mask,
        )
        covered = _coverage_mask(rule, examples, remaining)
        true_positives = is_bad[covered].sum()
        if rule and true_positives >= max(min_support, min_precision * covered.sum()):
            rules.append(rule)
            remaining &= ~covered
    return DecisionList(tuple(rules))


def _sample_stratified_third(
    mask: np.ndarray, is_bad: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    sample_mask = np.zeros_like(mask)
    for class_mask in (mask & is_bad, mask & ~is_bad):
        sample_mask[rng.permutation(np.flatnonzero(class_mask))[2::3]] = True
    return sample_mask


def _coverage_mask(
    rule: Sequence[Condition], examples: Examples, mask: np.ndarray
) -> np.ndarray:
    return reduce(and_, (c.holds(examples[c.statistic]) for c in rule), mask)


def _grow_rule(examples: Examples, is_bad: np.ndarray, mask: np.ndarray) -> Rule:
    rule = ()
    while len(rule) < MAX_CONDITIONS and 0 < is_bad[mask].sum() < mask.sum():
        candidates = [
            _find_best_condition(name, above, values[mask], is_bad[mask])
            for name, values in examples.items()
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule += (condition,)
        mask = _coverage_mask([condition], examples, mask)
    return rule


def _find_best_condition(
    statistic: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the best FOIL gain and its condition over all splits between adjacent values."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    n_bad = np.bincount(value_indices, is_bad).cumsum()
    n_covered = np.bincount(value_indices).cumsum()
    if above:
        n_bad = n_bad[-1] - n_bad
        n_covered = n_covered[-1] - n_covered
    n_bad, n_covered = n_bad[:-1], n_covered[:-1]
    gains = n_bad * np.log(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
    best = gains.argmax()
    return gains[best], Condition(
        statistic, above, _rounded_midpoint(*unique_values[best : best + 2])
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return the midpoint, rounded for readability while keeping a margin from both bounds."""
    return round(float(low + high) / 2, 1 - math.floor(math.log10(high - low)))


def _prune_rule(
    rule: Rule, examples: Examples, is_bad: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule with the best score on the pruning set.

    Return an empty rule if no prefix has a positive score. If the pruning set has no bad examples,
    the rule cannot be evaluated and is returned unchanged.
    """

    def score_prefix(prefix: Rule) -> int:
        covered = _coverage_mask(prefix, examples, mask)
        return 2 * is_bad[covered].sum() - covered.sum()

    if not rule or not is_bad[mask].any():
        return rule
    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix
    )
    return best_prefix if score_prefix(best_prefix) > 0 else ()
