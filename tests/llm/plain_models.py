"""In-memory reference implementations of the model-based and rule-based corpus operators."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations
from statistics import fmean

import numpy as np

from stallflow.llm.license_catalog import LicenseRule
from stallflow.llm.mixing import LEVELS, Mixture
from tests.llm.brute_force import sliding_windows


def prior_strength(page_probs: list[tuple[tuple, float]], depth: int) -> float:
    """Return the ratio of within-site variance to variance between sibling sites at the given hierarchy depth."""
    groups = defaultdict(list)
    parents = defaultdict(list)
    for site, prob in page_probs:
        groups[site[:depth]].append(prob)
        parents[site[: depth - 1]].append(prob)
    within_var = sum(
        (prob - fmean(groups[site[:depth]])) ** 2 for site, prob in page_probs
    ) / (len(page_probs) - len(groups))
    excess = weight = 0
    for site, probs in groups.items():
        sibling_fraction = 1 - len(probs) / len(parents[site[:-1]])
        excess += (
            len(probs) * (fmean(probs) - fmean(parents[site[:-1]])) ** 2
            - within_var * sibling_fraction
        )
        weight += len(probs) * sibling_fraction
    return max(within_var * weight / excess, 1) if excess > 0 else 1e15


def site_posteriors(page_probs: list[tuple[tuple, float]]) -> list[list[float]]:
    """Return each page's leave-one-out posterior means at the host and path levels."""
    strengths = {depth: prior_strength(page_probs, depth) for depth in (1, 2)}
    results = []
    for index, (site, _) in enumerate(page_probs):
        means = [fmean(prob for _, prob in page_probs)]
        for depth, strength in strengths.items():
            other_probs = [
                p
                for i, (other, p) in enumerate(page_probs)
                if i != index and other[:depth] == site[:depth]
            ]
            means.append(
                (strength * means[-1] + sum(other_probs))
                / (strength + len(other_probs))
            )
        results.append(means[1:])
    return results


def allocate_leaf_budgets(
    tokens: dict[tuple, int], mixture: Mixture, budget: float, depth: int = 0
) -> dict[tuple, float]:
    """Recursively split the budget among child nodes by weight, redistributing any excess over a child's capacity."""
    if depth == len(LEVELS):
        return dict.fromkeys(tokens, budget)
    capacity = Counter()
    for leaf, count in tokens.items():
        capacity[leaf[depth]] += math.floor(count * mixture.max_epochs)
    weights, allocations = {
        name: mixture.weights.get(LEVELS[depth], {}).get(name, 1) for name in capacity
    }, {}
    while weights:
        targets = {
            name: (budget - sum(allocations.values())) * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        allocations |= {
            name: capacity[name] for name in targets if targets[name] > capacity[name]
        } or targets
        weights = {
            name: weight for name, weight in weights.items() if name not in allocations
        }
    subtrees = {
        name: {leaf: count for leaf, count in tokens.items() if leaf[depth] == name}
        for name in capacity
    }
    return dict(
        item
        for name in capacity
        for item in allocate_leaf_budgets(
            subtrees[name], mixture, allocations[name], depth + 1
        ).items()
    )


def match_licenses(
    sentences: Sequence[str | None], rules: Sequence[LicenseRule]
) -> list[str]:
    """Match each rule by exhaustive search over positions. ``sentences`` are identifiers, or None if unrecognised."""
    tokens = [token for name in sentences for token in ([name, "."] if name else ["."])]
    licenses = []
    for rule in rules:
        spans = []
        for positions in combinations(range(len(tokens)), len(rule.sentences)):
            within_max_gap = rule.max_gap is None or all(
                b - a - 1 <= rule.max_gap for a, b in zip(positions, positions[1:])
            )
            is_disjoint = not spans or positions[0] > spans[-1][1]
            if (
                within_max_gap
                and is_disjoint
                and tuple(tokens[position] for position in positions) == rule.sentences
            ):
                spans.append((positions[0], positions[-1]))
        for first, last in reversed(spans):
            tokens[first : last + 1] = ["."]
        licenses += [rule.license] if spans else []
    return licenses


class _NgramLevel:
    """Per-class counts for one backoff level, split into ``retained`` counts and counts ``passed`` to the next level."""

    def __init__(self, counts: dict, contexts: dict):
        self.totals = np.maximum(sum(counts.values()), 1)
        self.retained = _class_counter()
        self.passed = dict(counts)
        for ngram, class_counts in counts.items():
            if any(
                self._evidence(class_counts, contexts[ngram], label) >= 6.63
                for label in (0, 1)
            ):
                self.retained[ngram], self.passed[ngram] = np.maximum(
                    class_counts - 0.75, 0
                ), np.minimum(class_counts, 1)

    def _evidence(
        self, counts: np.ndarray, contexts: Sequence[int], label: int
    ) -> float:
        odds = self.totals * np.where(np.arange(2) == label, 2, 1)
        expected = counts.sum() * odds / odds.sum()
        if counts[label] <= expected[label]:
            return 0
        return (
            2
            * (counts * np.log(np.maximum(counts, 1) / expected)).sum()
            * contexts[label]
            / counts[label]
        )


def fit_kneser_ney(
    examples: list[tuple[list[str], int]],
) -> Callable[[str | None, str], np.ndarray]:
    """Return a function computing P(word | prev) for both classes. ``prev`` is None at the start of a text."""
    bigram_counts = _class_counter()
    predecessors = defaultdict(lambda: (set(), set()))
    for text, label in examples:
        first_seen = {
            (prev, word): predecessor
            for predecessor, prev, word in reversed(
                sliding_windows([None, None, *text], 3)
            )
        }
        for bigram, predecessor in first_seen.items():
            bigram_counts[bigram][label] += 1
            predecessors[bigram][label].add(predecessor)
    bigrams = _NgramLevel(
        bigram_counts,
        {bigram: list(map(len, by_class)) for bigram, by_class in predecessors.items()},
    )

    word_counts, word_contexts, total_by_prev, retained_by_prev = (
        _class_counter() for _ in range(4)
    )
    for (prev, word), counts in bigram_counts.items():
        word_counts[word] += bigrams.passed[prev, word]
        word_contexts[word] += counts > 0
        total_by_prev[prev] += counts
        retained_by_prev[prev] += bigrams.retained[prev, word]
    words = _NgramLevel(word_counts, word_contexts)

    stem_counts = _class_counter()
    stem_contexts = _class_counter()
    for word, backoff_counts in words.passed.items():
        stem_counts[word[:5]] += backoff_counts
        stem_contexts[word[:5]] += np.minimum(word_contexts[word], backoff_counts)
    stems = _NgramLevel(stem_counts, stem_contexts)

    pooled_counts = {
        word: backoff_counts.sum() for word, backoff_counts in words.passed.items()
    }
    backoff_weight = (1 - sum(words.retained.values()) / words.totals) / stems.totals
    retained_stem_totals = sum(stems.retained.values(), np.zeros(2))
    pooled_weight = (
        backoff_weight
        * (stems.totals - retained_stem_totals)
        / (sum(pooled_counts.values()) + 1 - retained_stem_totals.sum())
    )

    def probability(prev: str | None, word: str) -> np.ndarray:
        stem_shares = stems.retained[word[:5]] / max(stem_counts[word[:5]].sum(), 1)
        stem_prob = (
            stem_shares * backoff_weight + (1 - stem_shares.sum()) * pooled_weight
        ) * pooled_counts.get(word, 2**-20)
        word_prob = words.retained[word] / words.totals + stem_prob
        total = np.maximum(total_by_prev[prev], 1)
        return (
            bigrams.retained[prev, word] / total
            + (1 - retained_by_prev[prev] / total) * word_prob
        )

    return probability


def language_shares(
    examples: dict[str, str], text: str, penalty: float
) -> dict[str, float]:
    """Run expectation-maximisation on every language subset and return the shares with the best penalised likelihood."""

    def extract_ngrams(word: str) -> list[tuple[int, bytes]]:
        padded = f" {word} ".encode()
        return [
            (order, padded[max(end - order, 0) : end])
            for end in range(2, len(padded) + 1)
            for order in (1, 3, 4)
        ]

    counts = [
        Counter(gram for word in example.split() for gram in extract_ngrams(word))
        for example in examples.values()
    ]
    totals = [
        lang_counts.total() + 0.1 * (len(set().union(*counts)) + 1)
        for lang_counts in counts
    ]
    scores = np.array(
        [
            [
                sum(
                    math.log((lang_counts[gram] + 0.1) / total)
                    for gram in extract_ngrams(word)
                )
                for word in text.split()
            ]
            for lang_counts, total in zip(counts, totals)
        ]
    )
    likelihoods = dict(
        zip(examples, np.maximum(np.exp((scores - scores.max(axis=0)) / 3), 1e-3))
    )
    fits = []
    for subset in (
        subset
        for size in range(len(examples))
        for subset in combinations(examples, size + 1)
    ):
        subset_likelihoods = np.array([likelihoods[lang] for lang in subset])
        shares = np.full(len(subset), 1 / len(subset))
        for _ in range(200):
            shares *= (subset_likelihoods / (shares @ subset_likelihoods)).mean(axis=1)
        cost = len(subset) * penalty * math.log(subset_likelihoods.shape[1] + 2)
        fits.append(
            (
                np.log(shares @ subset_likelihoods).sum() - cost,
                dict(zip(subset, shares)),
            )
        )
    return max(fits, key=lambda fit: fit[0])[1]


def _class_counter() -> defaultdict:
    return defaultdict(lambda: np.zeros(2))
