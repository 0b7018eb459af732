"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, TACL 2014).

Each word gets a per-language likelihood from its byte n-grams. Expectation-maximisation then estimates each document's
language proportions. Each additional language must raise the log-likelihood by more than a penalty, so that an isolated
name or loanword doesn't add a language.

The model counts every n-gram and supports any number of languages. It is broadcast while it is small enough, and
otherwise joined to the documents' distinct words. Both strategies give the same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    create_map,
    get,
    isnotnull,
    length,
    lit,
    log1p,
    map_filter,
    map_from_arrays,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stallflow.llm.batches import (
    SPACE,
    Texts,
    to_binary_array,
    chunk_batches,
    normalize_and_tokenize,
    group_offsets,
    group_indices,
    group_sums,
)
from stallflow.llm.corpus import (
    DOC_KEY,
    join_by_document,
    skew_join_totals,
    key,
    pack_rows,
    map_text_chunks,
    stored,
    unpack_rows,
)
from stallflow.settings import IntSetting

UNDETERMINED = "und"

# Maximum number of cells (languages times n-grams) for which the model is broadcast as a dense matrix.
BROADCAST_CELLS = IntSetting("spark.stallflow.broadcastCells", 8_000_000)

_NGRAM_ORDERS = (1, 3, 4)
_SMOOTHING = 0.1

# EM has converged once the log-likelihood is guaranteed to be within this distance of the optimum.
_TOLERANCE = 0.25

# Caps the likelihood ratio between two languages at 1000 for any single word.
_MIN_LIKELIHOOD = 1e-3

_RESULT_SCHEMA = "struct<shares: array<double>, score: double>"


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram model. An n-gram's log-probability in a language is ``unseen`` plus its ``gain`` in ``gains``, if any.

    ``gains`` is an intermediate table, so use the model within the scratch scope that it was fitted in.
    """

    languages: tuple[str, ...]
    unseen: np.ndarray
    gains: DataFrame
    n_ngrams: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit the model on the n-gram counts of rows with a non-null ``lang`` and at least one letter in ``text``."""
        examples = docs.select("lang", "text").where(
            isnotnull("lang") & col("text").rlike(r"\p{L}")
        )
        partial_counts = examples.mapInArrow(
            _count_ngrams, "lang string, ngram long, n long"
        )
        counts = stored(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        )
        totals = dict(sorted(counts.groupBy("lang").agg(F.sum("n")).collect()))
        n_ngrams = counts.select("ngram").distinct().count()
        unseen = np.log(
            _SMOOTHING / (np.array(list(totals.values())) + _SMOOTHING * (n_ngrams + 1))
        )
        gains = counts.select(
            "lang", "ngram", log1p(col("n") / _SMOOTHING).cast("float").alias("gain")
        )
        return cls(tuple(totals), unseen.astype(np.float32), gains, n_ngrams)


def with_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``language_shares`` (each selected language's share of the words).

    Each language costs ``penalty`` times the log of the word count. ``lang_pred`` is the language with the largest
    share, with ties broken alphabetically. ``score`` is that share, smoothed toward uniform for very short texts. Each
    row is scored independently. If its text is null or has no letters, or the model has no languages, the row gets
    ``und`` with score 0.
    """
    if not model.languages:
        scored = pack_rows(docs, lit(None).cast(_RESULT_SCHEMA).alias("result"))
    elif model.n_ngrams * len(model.languages) <= BROADCAST_CELLS.get(
        docs.sparkSession
    ):
        scored = _infer_by_broadcast(docs, model, penalty)
    else:
        scored = _infer_by_join(docs, model, penalty)
    result = when(col("row.text").rlike(r"\p{L}"), col("result"))
    languages = lit(list(model.languages)).cast("array<string>")
    shares = result["shares"]
    top_language = get(
        languages, array_position(shares, array_max(shares)).cast("int") - 1
    )
    nonzero_shares = map_filter(
        map_from_arrays(languages, shares), lambda _, share: share > 0
    )
    return unpack_rows(
        scored,
        lang_pred=coalesce(top_language, lit(UNDETERMINED)),
        score=zeroifnull(result["score"]),
        language_shares=coalesce(nonzero_shares, create_map()),
    )


def select_languages(
    likelihoods: np.ndarray, n_words: np.ndarray, penalty: float
) -> np.ndarray:
    """Return one column of proportions per text, over the language subset with the best penalised likelihood.

    The candidate subsets are the most likely single language and the top k languages of the unconstrained fit, for
    k >= 2. That fit is an upper bound on the likelihood of every subset, so the search stops for a text once the
    possible improvement no longer exceeds the penalty for another language.
    """
    n_languages = len(likelihoods)
    unconstrained_shares, log_likelihood = _fit_proportions(
        likelihoods, n_words, np.ones((n_languages, len(n_words)), bool)
    )
    ranks = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    best_single_mask = np.arange(n_languages)[:, None] == group_sums(
        np.log(likelihoods), n_words
    ).argmax(axis=0)
    upper_bound = log_likelihood + _TOLERANCE
    cost = penalty * np.log(n_words + 2)
    best_shares = np.zeros_like(unconstrained_shares)
    best_scores = np.full(len(n_words), -np.inf)
    for k in range(1, n_languages + 1):
        is_active = upper_bound - k * cost > best_scores
        if not is_active.any():
            break
        active_indices = np.flatnonzero(is_active)
        active_likelihoods = likelihoods.compress(np.repeat(is_active, n_words), axis=1)
        shares, log_likelihood = _fit_proportions(
            active_likelihoods,
            n_words[active_indices],
            (ranks < k if k > 1 else best_single_mask)[:, active_indices],
        )
        scores = log_likelihood - k * cost[active_indices]
        improved = scores > best_scores[active_indices]
        (
            best_shares[:, active_indices[improved]],
            best_scores[active_indices[improved]],
        ) = (shares[:, improved], scores[improved])
    return best_shares


def _fit_proportions(
    likelihoods: np.ndarray, n_words: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all texts at once and return their shares of the ``allowed`` languages and their log-likelihoods.

    The log-likelihood is concave, so its remaining improvement is at most the word count times the log of the largest
    multiplicative update to a share (Lindsay, 1983). A text has converged when that bound is within the tolerance.
    """
    shares = allowed / allowed.sum(axis=0)
    log_likelihoods = np.zeros(len(n_words))
    active_indices = np.flatnonzero(n_words)
    while len(active_indices):
        word_counts = n_words[active_indices]
        mixture = np.einsum(
            "lw,lw->w",
            likelihoods,
            np.repeat(shares[:, active_indices], word_counts, axis=1),
        )
        update_factors = (
            group_sums(likelihoods / mixture, word_counts)
            / word_counts
            * allowed[:, active_indices]
        )
        log_likelihoods[active_indices] = group_sums(np.log(mixture), word_counts)
        shares[:, active_indices] *= update_factors
        unconverged = word_counts * np.log(update_factors.max(axis=0)) > _TOLERANCE
        active_indices = active_indices[unconverged]
        likelihoods = likelihoods.compress(np.repeat(unconverged, word_counts), axis=1)
    return shares, log_likelihoods


def _infer_by_broadcast(
    docs: DataFrame, model: LanguageModel, penalty: float
) -> DataFrame:
    entries = model.gains.toArrow()
    unseen = model.unseen
    ngram_codes, ngrams = pd.factorize(entries["ngram"].to_numpy())
    # The last column is reserved for out-of-vocabulary n-grams.
    gain_matrix = np.zeros((len(model.languages), len(ngrams) + 1), np.float32)
    gain_matrix[
        pc.index_in(entries["lang"], pa.array(model.languages)).to_numpy(), ngram_codes
    ] = entries["gain"].to_numpy()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(ngrams), gain_matrix)
    )

    def infer(texts: pa.Array) -> dict[str, object]:
        (ngram_index, gains), (words, n_words) = broadcast_model.value, _words(texts)
        encoded_words = words.dictionary_encode()
        word_ngrams, ngram_counts = _extract_ngrams(encoded_words.dictionary)
        columns = ngram_index.get_indexer(word_ngrams)
        likelihoods = _word_likelihoods(
            np.stack([group_sums(row[columns], ngram_counts) for row in gains]),
            ngram_counts,
            unseen,
        )
        return _build_result(
            likelihoods.take(encoded_words.indices.to_numpy(), axis=1), n_words, penalty
        )

    return pack_rows(
        docs, map_text_chunks(infer, _RESULT_SCHEMA, col("text")).alias("result")
    )


def _infer_by_join(docs: DataFrame, model: LanguageModel, penalty: float) -> DataFrame:
    languages = pa.array(model.languages)
    unseen = model.unseen

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words, n_words = _words(chunk["text"])
            yield chunk.select(DOC_KEY).take(group_indices(n_words)).append_column(
                "word", words
            )

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "word"):
            ngrams, ngram_counts = _extract_ngrams(chunk["word"])
            yield pa.record_batch(
                {"id": chunk["id"].take(group_indices(ngram_counts)), "ngram": ngrams}
            )

    def infer(doc_key: tuple[pa.Scalar, ...], words: pa.Table) -> pa.Table:
        gain_lists = words["found"].combine_chunks()
        counts = words["count"].to_numpy()
        word_indices, (lang, gain) = (
            pc.list_parent_indices(gain_lists).to_numpy(),
            gain_lists.flatten().flatten(),
        )
        gains = np.zeros((len(languages), len(words)), np.float32)
        gains[pc.index_in(lang, languages).to_numpy(), word_indices] = gain.to_numpy()
        likelihoods = _word_likelihoods(gains, words["size"].to_numpy(), unseen).repeat(
            counts, axis=1
        )
        keys = {name: pa.array([value]) for name, value in zip(DOC_KEY, doc_key)}
        return pa.table(
            keys | _build_result(likelihoods, counts.sum(keepdims=True), penalty)
        )

    texts = docs.select(*key(), "text").dropDuplicates(DOC_KEY)
    word_counts = (
        texts.mapInArrow(explode_words, "doc long, version long, word binary")
        .groupBy(*DOC_KEY, "word")
        .count()
    )
    words = stored(word_counts).withColumns(
        {"id": xxhash64("word"), "size": (length("word") + 1) * len(_NGRAM_ORDERS)}
    )
    ngrams = (
        words.select("id", "word")
        .distinct()
        .mapInArrow(explode_ngrams, "id long, ngram long")
    )
    gain_sums = (
        skew_join_totals(ngrams, model.gains, "ngram")
        .groupBy("id", "lang")
        .agg(F.sum("gain").alias("gain"))
    )
    gains_by_word = gain_sums.groupBy("id").agg(
        collect_list(struct("lang", "gain")).alias("found")
    )
    words_by_doc = skew_join_totals(
        words.drop("word"), gains_by_word, "id", "left"
    ).groupBy(*DOC_KEY)
    results = words_by_doc.applyInArrow(
        infer, "doc long, version long, shares array<double>, score double"
    )
    return join_by_document(
        pack_rows(docs, *key()),
        results.select(*DOC_KEY, struct("shares", "score").alias("result")),
    )


def _word_likelihoods(
    gains: np.ndarray, ngram_counts: np.ndarray, unseen: np.ndarray
) -> np.ndarray:
    """Convert summed n-gram gains to a language-by-word likelihood matrix, relative to each word's best language."""
    scores = gains + unseen[:, None] * ngram_counts
    # The n-grams overlap, so their sum overstates the evidence.
    return np.maximum(
        np.exp((scores - scores.max(axis=0)) / len(_NGRAM_ORDERS)), _MIN_LIKELIHOOD
    )


def _build_result(
    likelihoods: np.ndarray, n_words: np.ndarray, penalty: float
) -> dict[str, object]:
    shares = select_languages(likelihoods, n_words, penalty)
    share_lists = pa.ListArray.from_arrays(
        np.arange(len(n_words) + 1) * len(shares), shares.T.ravel()
    )
    return {
        "shares": share_lists,
        "score": (shares.max(axis=0).clip(0, 1) * n_words + 1 / len(shares))
        / (n_words + 1),
    }


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the n-gram counts per language for each batch."""
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_chunks = chunk_batches([batch.filter(pc.equal(batch["lang"], lang))])
            chunk_counts = pa.chunked_array(
                [
                    pc.value_counts(_extract_ngrams(_words(chunk["text"])[0])[0])
                    for chunk in lang_chunks
                ]
            )
            by_ngram = pa.Table.from_struct_array(chunk_counts).group_by(
                "values", use_threads=False
            )
            totals = by_ngram.aggregate([("counts", "sum")])
            columns = {
                "lang": pa.repeat(lang, len(totals)),
                "ngram": totals["values"],
                "n": totals["counts_sum"],
            }
            yield from pa.table(columns).to_batches()


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words as lowercased bytes, and the word count of each text."""
    normalized, starts, ends, n_words = normalize_and_tokenize(texts)
    return (
        to_binary_array(normalized.data[normalized.data != SPACE], ends - starts),
        n_words,
    )


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte of each word and at its trailing space, and the n-gram count per word.

    An n-gram is encoded as an integer with its bytes in the low 32 bits and its order above them. No n-gram extends
    past the space before its word.
    """
    word_buffer = Texts.of(words)
    padded_lengths = np.diff(word_buffer.offsets) + 1
    offsets = group_offsets(padded_lengths)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    padded = np.full(3 + offsets[-1], SPACE, np.uint8)
    padded[3:][is_word_byte] = word_buffer.data
    # The last byte of each window is the most significant, so shifting right shortens the n-gram.
    windows = np.ndarray(offsets[-1], "<u4", padded, strides=(1,)).astype(np.int64)
    windows[offsets[:-1]] &= 0xFFFF0000
    windows[offsets[:-1] + 1] &= 0xFFFFFF00
    ngrams = np.column_stack(
        [windows >> 8 * (4 - order) | order << 32 for order in _NGRAM_ORDERS]
    )
    return ngrams.ravel(), padded_lengths * len(_NGRAM_ORDERS)
