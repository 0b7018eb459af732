"""A bag-of-words text quality feature, learned from labelled documents.

A word's weight is its contribution to the log-odds that a document containing it is high quality. Rare words are
smoothed toward 0, and out-of-vocabulary words have weight 0. Words are lowercased alphanumeric tokens, identified by a
64-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, explode

from stallflow.llm.batches import (
    normalize_and_tokenize,
    group_offsets,
    group_indices,
    run_start_mask,
    group_sums,
)
from stallflow.llm.corpus import map_text_chunks

WORD_EVIDENCE = "word_evidence"

# Smoothing prior: each word starts with a pseudo-count of this many average-quality documents.
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class WordWeights:
    """Parallel arrays of word hashes (``words``, sorted ascending) and their ``weights``."""

    words: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, max_words: int) -> "WordWeights":
        """Fit weights for the top ``max_words`` words by document frequency, breaking ties by hash.

        ``examples`` must have a ``text`` column and a boolean ``label`` column.
        """
        doc_words = map_text_chunks(_distinct_words, "words array<long>", col("text"))[
            "words"
        ]
        exploded_df = examples.select("label", explode(doc_words).alias("word"))
        counts_df = exploded_df.groupBy("word").agg(
            count("*").alias("documents"), count_if("label").alias("good")
        )
        vocabulary = (
            counts_df.orderBy(desc("documents"), "word")
            .limit(max_words)
            .toArrow()
            .sort_by("word")
        )
        words, doc_counts, positive_counts = (
            column.to_numpy() for column in vocabulary.columns
        )
        base_rate = (positive_counts.sum() + 1) / (doc_counts.sum() + 2)
        positive_prior = _PRIOR_DOCUMENTS * base_rate
        negative_prior = _PRIOR_DOCUMENTS * (1 - base_rate)
        return cls(
            words,
            np.log1p(positive_counts / positive_prior)
            - np.log1p((doc_counts - positive_counts) / negative_prior),
        )

    def with_evidence(self, docs: DataFrame) -> DataFrame:
        """Add the ``WORD_EVIDENCE`` column: the mean weight of all words in ``text``, or 0 if it has no words."""
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (self.words, self.weights)
        )

        def compute_mean_weights(texts: pa.Array) -> dict[str, np.ndarray]:
            hashes, word_counts = _hash_words(texts)
            encoded = pa.array(hashes).dictionary_encode()
            weights = _lookup_weights(
                encoded.dictionary.to_numpy(), *broadcast_weights.value
            )[encoded.indices.to_numpy()]
            return {
                "mean": group_sums(weights, word_counts) / np.maximum(word_counts, 1)
            }

        return docs.withColumn(
            WORD_EVIDENCE,
            map_text_chunks(compute_mean_weights, "mean double", col("text"))["mean"],
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized, starts, ends, word_counts = normalize_and_tokenize(texts)
    return normalized.hashes(starts, ends).view(np.int64), word_counts


def _distinct_words(texts: pa.Array) -> dict[str, pa.Array]:
    hashes, word_counts = _hash_words(texts)
    doc_indices = group_indices(word_counts)
    sorted_hashes = hashes[np.lexsort((hashes, doc_indices))]
    is_first = run_start_mask(doc_indices, sorted_hashes)
    return {
        "words": pa.ListArray.from_arrays(
            group_offsets(is_first)[group_offsets(word_counts)], sorted_hashes[is_first]
        )
    }


def _lookup_weights(
    query_hashes: np.ndarray, vocab_hashes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    if not len(vocab_hashes):
        return np.zeros(len(query_hashes))
    indices = np.searchsorted(vocab_hashes, query_hashes).clip(
        max=len(vocab_hashes) - 1
    )
    return np.where(vocab_hashes[indices] == query_hashes, weights[indices], 0.0)
