"""Logistic regression for small feature sets, fitted on a bounded sample and applied as a Spark expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, log

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Logistic:
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
    ) -> "Logistic":
        """Fit by Newton's method with L2 regularisation on standardised features.

        With no training examples, the model always predicts 0.5.
        """
        if not len(labels):
            return cls((0.0,) * features.shape[1], 0.0)
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-6)
        design_matrix = np.column_stack(
            [(features - mean) / scale, np.ones(len(labels))]
        )
        coefs = np.zeros(design_matrix.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design_matrix @ coefs / 2)) / 2
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + l2_penalty * np.eye(len(coefs))
            step = np.linalg.solve(
                hessian, design_matrix.T @ (labels - probs) - l2_penalty * coefs
            )
            coefs += step / max(1, np.abs(step).max())
        weights = coefs[:-1] / scale
        return cls(tuple(weights.tolist()), float(coefs[-1] - weights @ mean))

    def log_odds(self, features: Sequence[Column]) -> Column:
        terms = (
            weight * value for weight, value in zip(self.weights, features, strict=True)
        )
        return sum(terms, lit(self.intercept))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def logit(probability: Column, eps: float = 1e-6) -> Column:
    return log((probability + eps) / (1 - probability + eps))
