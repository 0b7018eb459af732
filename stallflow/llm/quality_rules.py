"""Quality filtering with a learned decision list.

Sequential covering (Cohen, "Fast Effective Rule Induction", 1995) grows a conjunction of thresholds on two thirds of
the examples, prunes it on the remaining third, removes the covered examples and repeats. The list compiles to one
``CASE WHEN`` over the text statistics, so applying it takes a single pass inside the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stallflow.llm.text_statistics import (
    FEATURES,
    feature,
    labelled_statistics,
    collect_quality_examples,
    with_statistics,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BASE_RULE = (
    f"n_words < {MIN_WORDS} or repeated_word_share > {MAX_REPEATED_PERCENT / 100}"
)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](self, values: Values) -> Values:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents matching all of its conditions."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        return reduce(
            and_,
            (
                condition.holds(feature(condition.feature))
                for condition in self.conditions
            ),
        )

    def covers(self, examples: np.ndarray) -> np.ndarray:
        feature_values = dict(zip(FEATURES, examples.T))
        masks = (
            condition.holds(feature_values[condition.feature])
            for condition in self.conditions
        )
        return reduce(and_, masks, np.ones(len(examples), bool))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rejection rules beyond the base rule from at most ``max_examples`` documents with a ``quality`` label.

    If there are no low-quality examples, the list is empty and only the base rule applies.
    """
    examples = labelled_statistics(docs, labels, max_examples).filter(
        ~_fails_base_rule()
    )
    features, is_high_quality = collect_quality_examples(examples, max_examples)
    return sequential_covering(features, ~is_high_quality)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``kept`` and ``rejected_by``, which describes the first matching rule.

    Each row is evaluated independently. Null and empty texts fail the base rule's minimum word count.
    """
    rejection_reason = when(col("base_failed"), BASE_RULE)
    for rule in rules:
        rejection_reason = rejection_reason.when(rule.column(), str(rule))
    docs_with_stats = with_statistics(docs).withColumn(
        "base_failed", _fails_base_rule()
    )
    return docs_with_stats.withColumns(
        {"kept": rejection_reason.isNull(), "rejected_by": rejection_reason}
    )


def sequential_covering(
    examples: np.ndarray,
    is_low_quality: np.ndarray,
    min_precision: float = 0.8,
    min_covered: int = 2,
) -> list[Rule]:
    """Add rules while each covers at least ``min_covered`` remaining low-quality examples and meets ``min_precision``."""
    rules = []
    while is_low_quality.any():
        # Stratified split: holding out every third example of each class preserves the class balance in both sets.
        holdout = (
            np.where(
                is_low_quality, np.cumsum(is_low_quality), np.cumsum(~is_low_quality)
            )
            % 3
            == 0
        )
        rule = _prune_rule(
            _grow_rule(examples[~holdout], is_low_quality[~holdout]),
            examples[holdout],
            is_low_quality[holdout],
        )
        covered = rule.covers(examples)
        covered_holdout = covered & holdout
        precision = is_low_quality[
            covered_holdout if covered_holdout.any() else covered
        ].mean()
        if (
            not rule.conditions
            or is_low_quality[covered].sum() < min_covered
            or precision < min_precision
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_low_quality = is_low_quality[~covered]
    return rules


def _fails_base_rule() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _grow_rule(examples: np.ndarray, is_low_quality: np.ndarray) -> Rule:
    """Greedily add the best condition until its information gain no longer exceeds its description length in bits."""
    conditions = ()
    while is_low_quality.any() and not is_low_quality.all():
        splits = (
            _best_split(feature_name, values, is_low_quality)
            for feature_name, values in zip(FEATURES, examples.T)
        )
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= np.log2(examples.size):
            break
        conditions += (condition,)
        covered = Rule((condition,)).covers(examples)
        examples, is_low_quality = examples[covered], is_low_quality[covered]
    return Rule(conditions)


def _best_split(
    feature_name: str, values: np.ndarray, is_low_quality: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL information gain for one feature and the condition that achieves it.

    The threshold is the midpoint between two adjacent distinct values.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    n_below, positives_below = (
        np.cumsum(np.bincount(value_indices, weights))[:-1]
        for weights in (None, is_low_quality)
    )
    n_covered = np.stack([n_below, len(is_low_quality) - n_below])
    true_positives = np.stack([positives_below, is_low_quality.sum() - positives_below])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / is_low_quality.mean()
    )
    above, split_index = np.unravel_index(gains.argmax(), gains.shape)
    return gains.max(), Condition(
        feature_name,
        bool(above),
        float(unique_values[split_index : split_index + 2].mean()),
    )


def _prune_rule(rule: Rule, examples: np.ndarray, is_low_quality: np.ndarray) -> Rule:
    """Return the rule prefix with the highest smoothed precision on held-out examples, preferring the shortest."""

    def smoothed_precision(candidate: Rule) -> float:
        covered = candidate.covers(examples)
        return (is_low_quality[covered].sum() + 1) / (covered.sum() + 2)

    prefixes = (
        Rule(rule.conditions[: index + 1]) for index in range(len(rule.conditions))
    )
    return max(prefixes, key=smoothed_precision, default=rule)
