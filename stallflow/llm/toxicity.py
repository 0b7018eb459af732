"""Toxicity scoring based on the per-word log-likelihood ratio between toxic and ordinary language models."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, xxhash64

from stallflow.llm.corpus import select_labelled_examples
from stallflow.llm.kneser_ney import KneserNey
from stallflow.llm.logistic import Logistic, sigmoid


@dataclass(frozen=True)
class ToxicityModel:
    language_models: KneserNey
    calibration: Logistic

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "ToxicityModel":
        """Train on all documents with a ``toxic`` label. If there are none, every text with words scores 0.5.

        Up to ``max_examples`` of them are used to calibrate the log-likelihood ratio to a probability. The language
        models are stored in an intermediate table, so use the result only within the scratch scope it was fitted in.
        """
        language_models = KneserNey.fit(select_labelled_examples(docs, labels, "toxic"))
        sample_df = language_models.with_likelihoods(
            select_labelled_examples(docs, labels, "toxic", max_examples)
        )
        calibration_df = sample_df.select(
            xxhash64("doc_id").alias("draw"),
            _log_likelihood_ratio().alias("margin"),
            "label",
        )
        matrix = np.array(
            calibration_df.orderBy(*calibration_df.columns)
            .limit(max_examples)
            .collect(),
            float,
        ).reshape(-1, 3)
        return cls(language_models, Logistic.fit(matrix[:, 1:2], matrix[:, 2]))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add per-word ``ordinary_log_likelihood`` and ``toxic_log_likelihood``, and the toxicity probability ``score``.

    Each row is scored independently. Null text and text without words score 0. See
    :mod:`stallflow.llm.corpus` for other edge cases.
    """
    score = when(
        col("ordinary_log_likelihood") != 0,
        sigmoid(model.calibration.log_odds([_log_likelihood_ratio()])),
    )
    return model.language_models.with_likelihoods(docs).withColumn(
        "score", score.otherwise(0.0)
    )


def _log_likelihood_ratio() -> Column:
    return col("toxic_log_likelihood") - col("ordinary_log_likelihood")
