"""Kneser-Ney language models of ordinary and toxic text that back off to shared counts.

Each class backs off from bigrams to words, then to stems, and finally to the shared counts. At every level, a class
keeps only the terms that discriminate between the classes. Terms that are too rare or too evenly distributed are pruned
and become equally likely in both classes, so they add no noise to the comparison, while rare forms of the same stem
pool their evidence. A kept term contributes one continuation count to the next level and a pruned term contributes its
full count (Siivola, Hirsimäki and Virpioja, 2007).

The models are stored in a table that grows with the training set and is broadcast while it is small enough. Most of its
rows are shared counts of rare words, so above the broadcast limit only those rows are joined, to the few occurrences of
those words. If the kept terms alone exceed the limit, the whole table is joined to the documents' bigrams. All three
strategies give the same result.
"""

from collections.abc import Iterator, Mapping
from contextvars import copy_context
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    shiftleft,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stallflow.llm.batches import (
    chunk_batches,
    normalize_and_tokenize,
    mix64,
    group_offsets,
    group_indices,
    positions_in_group,
    group_sums,
)
from stallflow.llm.corpus import (
    BROADCAST_ROWS,
    DOC_KEY,
    join_by_document,
    skew_join_totals,
    key,
    pack_rows,
    map_text_chunks,
    stored,
    unpack_rows,
    with_struct_fields,
)
from stallflow.operators.sizing import is_small
from stallflow.sources.scratch import scratch_scope

CLASSES = ("ordinary", "toxic")
LIKELIHOODS = tuple(f"{name}_log_likelihood" for name in CLASSES)
DISCOUNT = 0.75

# Truncating words to a fixed-length prefix gives a language-independent stemmer.
STEM_LENGTH = 5

# A term is discriminative if its likelihood ratio in favour of either class significantly exceeds this value.
_MIN_CLASS_RATIO = 2

# Critical value of the G-test for two classes at p = 0.01.
_G_TEST_THRESHOLD = 6.63

# A word is identified by a hash of the full word and a hash of its stem.
_WORD_IDS_DTYPE = np.dtype([("word", "<i8"), ("stem", "<i8")])

# Out-of-vocabulary words share a single count. Each gets this fraction of it, which cancels out between the classes.
_UNSEEN_COUNT = 2.0**-20

# Shuffled tokens use more disk than the source text, so large inputs are shuffled sequentially in this many shards.
_NUM_SHARDS = 3


@dataclass(frozen=True)
class InMemoryModels:
    """The models as arrays. For each level, ``values`` has one column per id in ``ids``, plus a default column."""

    ids: Mapping[str, pd.Index]
    values: Mapping[str, np.ndarray]

    def probabilities(self, prev_words: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each word given the previous word."""
        return _interpolate(self._terms(prev_words, words))

    def log_likelihoods(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words, counts = word_ids(texts)
        sums = group_sums(
            np.log(self.probabilities(_previous_words(words, counts), words)), counts
        )
        return dict(zip(LIKELIHOODS, sums / np.maximum(counts, 1)))

    def partial_sums(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's word ``count``, partial log-probability sums and list of ``rare`` words.

        A word is rare if its shared count is NaN. Its probability is ``factor * (shared count + offset)``. The factor
        is already included in the sum, and the per-class offset is returned with the word in ``rare``.
        """
        words, counts = word_ids(texts)
        terms = self._terms(_previous_words(words, counts), words)
        is_rare = np.isnan(terms["shared"][0])
        factors = terms["first"] * terms["stem"]
        sums = group_sums(
            np.log(np.where(is_rare, factors, _interpolate(terms))), counts
        )
        base_probs = _interpolate(
            {level: values[:, is_rare] for level, values in terms.items()}
            | {"shared": 0}
        )
        rare = pa.record_batch(
            {
                "word": words["word"][is_rare],
                **dict(zip(CLASSES, base_probs / factors[:, is_rare])),
            }
        )
        offsets = group_offsets(is_rare)[group_offsets(counts)].astype(np.int32)
        rare_by_text = pa.ListArray.from_arrays(offsets, rare.to_struct_array())
        return {"count": counts, **dict(zip(CLASSES, sums)), "rare": rare_by_text}

    def _terms(
        self, prev_words: np.ndarray, words: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {
            level: self.values[level].take(self.ids[level].get_indexer(ids), axis=1)
            for level, ids in _ids_by_level(_build_bigrams(prev_words, words)).items()
        }


@dataclass(frozen=True)
class KneserNey:
    """Per-class model parameters: ``entries`` for each ``level`` and kept ``id``, and ``defaults`` for all other ids.

    Levels ``pair`` and ``word`` hold discounted probabilities. ``first`` holds the backoff weight of a bigram's first
    word, and ``stem`` holds the probability per unit of ``shared`` count for the forms of a stem. Level ``shared``
    holds that count for every word in the training set, and is the same for both classes.
    """

    entries: DataFrame
    defaults: Mapping[str, np.ndarray]

    @classmethod
    def fit(cls, examples: DataFrame) -> "KneserNey":
        """Fit both models on the ``text`` column of ``examples``. ``label`` is true for the toxic class."""
        caller_context = copy_context()
        with scratch_scope():
            models = cls._from_counts(examples)
            return cls(caller_context.run(stored, models.entries), models.defaults)

    @classmethod
    def _from_counts(cls, examples: DataFrame) -> "KneserNey":
        """Build the models. Their ``entries`` still depend on the much larger materialised counts."""
        bigrams = _select_bigrams(examples)
        word_contexts = (
            count_if(col(name) > 0).alias(f"{name}_contexts") for name in CLASSES
        )
        by_word = bigrams.groupBy(col("word").alias("id")).agg(
            *_backoff_count_sums(), *word_contexts
        )
        words, word_totals = _mark_significant(
            by_word.join(_build_vocabulary(examples), "id")
        )
        stem_contexts = (
            F.sum(least(f"{name}_contexts", _backoff_count(name))).alias(
                f"{name}_contexts"
            )
            for name in CLASSES
        )
        by_stem = words.groupBy(col("stem").alias("id"))
        stems, stem_totals = _mark_significant(
            by_stem.agg(*_backoff_count_sums(), *stem_contexts)
        )

        pooled_count = sum(map(_backoff_count, CLASSES)).cast("double")
        shared = words.select(
            lit("shared").alias("level"),
            "id",
            *(pooled_count.alias(name) for name in CLASSES),
        )
        shared_total = words.agg(zeroifnull(F.sum(pooled_count))).first()[0] + 1

        # A class's backoff mass for stems goes to its retained counts, and the remainder to counts neither retains.
        prob_per_retained = (1 - _retained_totals(words) / word_totals) / stem_totals
        retained = _retained_totals(stems)
        prob_per_shared = (
            prob_per_retained
            * (stem_totals - retained)
            / (shared_total - retained.sum())
        )
        total_count = sum(map(col, CLASSES))
        residual_count = total_count - sum(map(_retained, CLASSES))
        stem_values = [
            (
                _retained(name) * float(retained_prob)
                + residual_count * float(shared_prob)
            )
            / total_count
            for name, retained_prob, shared_prob in zip(
                CLASSES, prob_per_retained, prob_per_shared
            )
        ]
        word_values = [
            _retained(name) / float(total) for name, total in zip(CLASSES, word_totals)
        ]
        levels = [
            *_bigram_entries(bigrams),
            _entries(words, "word", word_values),
            _entries(stems, "stem", stem_values),
        ]
        defaults = {
            "pair": np.zeros(2),
            "first": np.ones(2),
            "word": np.zeros(2),
            "stem": prob_per_shared,
        }
        return cls(
            stored(reduce(DataFrame.union, levels, shared)),
            defaults | {"shared": np.full(2, _UNSEEN_COUNT)},
        )

    @cached_property
    def arrays(self) -> InMemoryModels:
        """The full models, collected to the driver. Check the size of ``entries`` first."""
        return _collect_models(self.entries, self.defaults)

    def with_likelihoods(self, docs: DataFrame) -> DataFrame:
        """Add the ``LIKELIHOODS`` columns: each class's mean log-probability per word, or 0 if there are no words."""
        limit = BROADCAST_ROWS.get(docs.sparkSession)
        n_entries, n_kept = self.entries.agg(
            count("*"), count_if(col("level") != "shared")
        ).first()
        if n_entries <= limit:
            schema = ", ".join(f"{name} double" for name in LIKELIHOODS)
            return with_struct_fields(
                docs, map_text_chunks(self.arrays.log_likelihoods, schema, col("text"))
            )

        # Use half the spare broadcast budget: further words save too few join rows to justify the memory in every task.
        shards = (
            self._sums_by_rare_words(docs, (limit - n_kept) // 2)
            if n_kept <= limit
            else [self._sums_by_pairs(docs)]
        )
        means = [
            try_divide(F.sum(name), F.sum("count")).alias(name) for name in CLASSES
        ]
        doc_means = reduce(
            DataFrame.union,
            (stored(shard.groupBy(*DOC_KEY).agg(*means)) for shard in shards),
        )
        joined = join_by_document(pack_rows(docs, *key()), doc_means)
        return unpack_rows(joined, **dict(zip(LIKELIHOODS, map(zeroifnull, CLASSES))))

    def _sums_by_rare_words(
        self, docs: DataFrame, max_common_words: int
    ) -> Iterator[DataFrame]:
        """Yield partial sums of each document's word ``count`` and log-probabilities, one shard at a time."""
        is_shared = col("level") == "shared"
        shared_count = col(CLASSES[0])
        count_bucket = floor(log(1.25, shared_count))
        histogram = (
            self.entries.where(is_shared).groupBy(count_bucket).count().collect()
        )
        cutoffs = (
            cutoff
            for cutoff, _ in histogram
            if sum(size for bucket, size in histogram if bucket >= cutoff)
            <= max_common_words
        )
        is_rare = is_shared & (count_bucket < min(cutoffs, default=np.inf))
        common_models = _collect_models(
            self.entries.where(~is_rare), self.defaults | {"shared": np.full(2, np.nan)}
        )

        class_fields = ", ".join(f"{name} double" for name in CLASSES)
        schema = (
            f"count long, {class_fields}, rare array<struct<word long, {class_fields}>>"
        )
        partial_sums = stored(
            docs.select(
                *key(),
                inline(
                    array(
                        map_text_chunks(common_models.partial_sums, schema, col("text"))
                    )
                ),
            )
        )
        rare_counts = self.entries.where(is_rare).select(
            col("id").alias("word"), shared_count.alias("shared")
        )
        rare_log_terms = [
            log(col(name) + coalesce("shared", lit(float(unseen_count))))
            for name, unseen_count in zip(CLASSES, self.defaults["shared"])
        ]
        n_shards = _shard_count(docs)
        for shard in (
            partial_sums.where(pmod(xxhash64(*DOC_KEY), n_shards) == shard_id)
            for shard_id in range(n_shards)
        ):
            rare_words = skew_join_totals(
                shard.select(*DOC_KEY, inline("rare")), rare_counts, "word", "left"
            )
            yield shard.drop("rare").union(
                rare_words.select(*DOC_KEY, lit(0), *rare_log_terms)
            )

    def _sums_by_pairs(self, docs: DataFrame) -> DataFrame:
        """Return each bigram's contribution to its document's word ``count`` and log-probabilities."""
        bigram_counts = stored(_count_bigrams(docs))
        probabilities = self._probabilities(
            bigram_counts.select("first", "word", "stem").distinct()
        )
        scored = skew_join_totals(
            bigram_counts.select(*DOC_KEY, "count", _bigram_id().alias("pair")),
            probabilities,
            "pair",
        )
        return scored.select(
            *DOC_KEY,
            "count",
            *((col("count") * log(name)).alias(name) for name in CLASSES),
        )

    def _probabilities(self, bigrams: DataFrame) -> DataFrame:
        """Return the ``pair`` id and per-class probability for distinct rows of ``first``, ``word`` and ``stem``."""

        def class_probability(class_index: int, name: str) -> Column:
            terms = {
                level: coalesce(f"of_{level}.{name}", lit(float(default[class_index])))
                for level, default in self.defaults.items()
            }
            return _interpolate(terms).alias(name)

        joined = bigrams.withColumns({"pair": _bigram_id(), "shared": col("word")})
        for level in self.defaults:
            level_entries = self.entries.where(col("level") == level)
            lookup = level_entries.select(
                col("id").alias(level), struct(*CLASSES).alias(f"of_{level}")
            )
            joined = skew_join_totals(joined, lookup, level, "left")
        return joined.select(
            "pair", *(class_probability(i, name) for i, name in enumerate(CLASSES))
        )


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``word`` and ``stem`` ids of every lowercased word, and the word count of each text."""
    normalized, starts, ends, counts = normalize_and_tokenize(texts)
    # UTF-8 continuation bytes start with the bits 10.
    char_starts = np.append(
        np.flatnonzero(normalized.data >> 6 != 0b10), len(normalized.data)
    )
    stem_ends = np.minimum(
        char_starts.take(
            np.searchsorted(char_starts, starts) + STEM_LENGTH, mode="clip"
        ),
        ends,
    )
    ids = np.empty(len(starts), _WORD_IDS_DTYPE)
    ids["word"] = normalized.hashes(starts, ends).view(np.int64)
    ids["stem"] = normalized.hashes(starts, stem_ends).view(np.int64)
    return ids, counts


def _shard_count(docs: DataFrame) -> int:
    return 1 if is_small(docs) else _NUM_SHARDS


def _collect_models(
    entries: DataFrame, defaults: Mapping[str, np.ndarray]
) -> InMemoryModels:
    entries_pdf = entries.toArrow().to_pandas()
    ids, values = {}, {}
    for level, default in defaults.items():
        level_entries = entries_pdf[entries_pdf["level"] == level]
        ids[level] = pd.Index(level_entries["id"])
        values[level] = np.array(
            [
                np.append(level_entries[name], fallback)
                for name, fallback in zip(CLASSES, default)
            ]
        )
    return InMemoryModels(ids, values)


def _interpolate[Values: (np.ndarray, Column)](terms: Mapping[str, Values]) -> Values:
    return terms["pair"] + terms["first"] * (
        terms["word"] + terms["stem"] * terms["shared"]
    )


def _build_bigrams(prev_words: np.ndarray, words: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "first": prev_words["word"].copy(),
        "word": words["word"].copy(),
        "stem": words["stem"].copy(),
    }


def _ids_by_level(bigrams: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {
        "pair": bigrams["first"] << 1 ^ bigrams["word"],
        **bigrams,
        "shared": bigrams["word"],
    }


def _bigram_id() -> Column:
    """Return the same 64-bit bigram id as :func:`_ids_by_level`. The shift makes the id depend on word order."""
    return shiftleft("first", 1).bitwiseXOR(col("word"))


def _previous_words(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the word preceding each word, or zeros at the start of a text."""
    prev_words = np.roll(words, 1)
    prev_words[positions_in_group(counts) == 0] = 0
    return prev_words


def _count_bigrams(docs: DataFrame) -> DataFrame:
    """Return the per-document ``count`` of each (``first``, ``word``) bigram, with the ``stem`` of its second word."""

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words, counts = word_ids(chunk["text"])
            keys = {name: np.repeat(chunk[name].to_numpy(), counts) for name in DOC_KEY}
            yield pa.record_batch(
                keys | _build_bigrams(_previous_words(words, counts), words)
            )

    bigrams = docs.select(*key(), "text").mapInArrow(
        extract_bigrams, "doc long, version long, first long, word long, stem long"
    )
    return bigrams.groupBy(*bigrams.columns).count()


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Return the ``id`` and ``stem`` of each distinct word."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words, _ = word_ids(chunk["text"])
            ids, first_indices = np.unique(words["word"], return_index=True)
            yield pa.record_batch({"id": ids, "stem": words["stem"][first_indices]})

    words = examples.select("text").mapInArrow(
        extract_distinct_words, "id long, stem long"
    )
    return words.groupBy("id").agg(F.min("stem").alias("stem"))


def _example_bigrams(
    examples: DataFrame, shard_id: int = 0, n_shards: int = 1
) -> DataFrame:
    """Return each example's distinct bigrams, with its ``label`` and the word each bigram first occurs ``after``.

    Bigrams are split into ``n_shards`` by their second word, and only shard ``shard_id`` is returned.
    """

    def extract_distinct_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words, counts = word_ids(chunk["text"])
            prev_words = _previous_words(words, counts)
            labels = np.repeat(chunk["label"].to_numpy(zero_copy_only=False), counts)
            ids = _ids_by_level(_build_bigrams(prev_words, words))
            shard_indices = np.flatnonzero(ids["word"] % n_shards == shard_id)
            dedup_keys = mix64(
                ids["pair"][shard_indices].view(np.uint64)
            ) + group_indices(counts)[shard_indices].view(np.uint64)
            first_indices = shard_indices[np.unique(dedup_keys, return_index=True)[1]]
            context_words = _previous_words(prev_words, counts)["word"]
            columns = {
                "first": ids["first"],
                "word": ids["word"],
                "label": labels,
                "after": context_words,
            }
            yield pa.record_batch(
                {name: values[first_indices] for name, values in columns.items()}
            )

    return examples.select("text", "label").mapInArrow(
        extract_distinct_bigrams, "first long, word long, label boolean, after long"
    )


def _class_counts(suffix: str = "") -> list[Column]:
    return [
        count_if(col("label") == (name == "toxic")).alias(name + suffix)
        for name in CLASSES
    ]


def _select_bigrams(examples: DataFrame) -> DataFrame:
    """Return each bigram's document frequency per class and whether it is ``kept``.

    A bigram's context count is its number of distinct preceding words, which never exceeds its document frequency.
    Contexts are therefore counted only for bigrams that would be kept at that upper bound, which avoids shuffling
    every trigram.
    """
    occurrences = _example_bigrams(examples).withColumn("id", _bigram_id())
    n_shards = _shard_count(examples)
    grouped_shards = (
        _example_bigrams(examples, shard_id, n_shards).groupBy("first", "word")
        for shard_id in range(n_shards)
    )
    counts = reduce(
        DataFrame.union,
        (stored(shard.agg(*_class_counts())) for shard in grouped_shards),
    )
    counts = counts.withColumn("id", _bigram_id())
    totals = _totals(counts)
    candidates = stored(counts.where(_is_significant(totals, at_best=True)))
    can_broadcast = candidates.count() <= BROADCAST_ROWS.get(examples.sparkSession)

    def join_on_id(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return (
            left.join(broadcast(right), "id", how)
            if can_broadcast
            else skew_join_totals(left, right, "id", how)
        )

    trigrams = (
        join_on_id(occurrences, candidates.select("id"), "semi")
        .select("id", "label", "after")
        .distinct()
    )
    context_counts = join_on_id(
        trigrams.groupBy("id").agg(*_class_counts("_contexts")), candidates, "inner"
    )
    kept_ids = stored(
        context_counts.where(_is_significant(totals)).select(
            "id", lit(True).alias("kept")
        )
    )
    return join_on_id(counts, kept_ids, "left").fillna({"kept": False})


def _mark_significant(counts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the counts with discriminative terms flagged as ``kept``, and the total count of each class."""
    counts = stored(counts)
    totals = _totals(counts)
    return counts.withColumn("kept", _is_significant(totals)), totals


def _totals(counts: DataFrame) -> np.ndarray:
    return np.array(
        counts.agg(*(greatest(F.sum(name), lit(1)) for name in CLASSES)).first()
    )


def _is_significant(totals: np.ndarray, at_best: bool = False) -> Column:
    """Return whether a term's counts differ significantly between the classes, using a G-test.

    The effective sample size is the term's number of contexts in the class it favours, so neither duplicate documents
    nor repeated words count as evidence. ``at_best`` gives the upper bound by assuming that every occurrence has a
    distinct context.
    """

    def g_statistic(target: str, other: str, odds: float) -> Column:
        total_count = col(target) + col(other)
        expected_share = odds / (odds + 1)
        statistic = 2 * sum(
            col(name) * log(greatest(name, lit(1)) / (total_count * share))
            for name, share in ((target, expected_share), (other, 1 - expected_share))
        )
        contexts = col(target if at_best else f"{target}_contexts")
        return when(
            col(target) > total_count * expected_share,
            statistic * contexts / col(target),
        )

    size_ratio = float(totals[0] / totals[1])
    max_statistic = greatest(
        g_statistic("ordinary", "toxic", _MIN_CLASS_RATIO * size_ratio),
        g_statistic("toxic", "ordinary", _MIN_CLASS_RATIO / size_ratio),
    )
    return zeroifnull(max_statistic) >= _G_TEST_THRESHOLD


def _retained(name: str) -> Column:
    return when(col("kept"), greatest(col(name) - DISCOUNT, lit(0.0))).otherwise(0.0)


def _retained_totals(counts: DataFrame) -> np.ndarray:
    return np.array(
        counts.agg(*(zeroifnull(F.sum(_retained(name))) for name in CLASSES)).first()
    )


def _backoff_count(name: str) -> Column:
    return when(col("kept"), least(name, lit(1))).otherwise(col(name))


def _backoff_count_sums() -> list[Column]:
    return [F.sum(_backoff_count(name)).alias(name) for name in CLASSES]


def _entries(counts: DataFrame, level: str, values: list[Column]) -> DataFrame:
    class_columns = (value.alias(name) for name, value in zip(CLASSES, values))
    return counts.where("kept").select(lit(level).alias("level"), "id", *class_columns)


def _bigram_entries(bigrams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the discounted probability of each kept bigram and the backoff weight of each of their first words."""
    totals = (greatest(F.sum(name), lit(1)).alias(f"{name}_total") for name in CLASSES)
    retained = (F.sum(_retained(name)).alias(f"{name}_retained") for name in CLASSES)
    first_words = stored(
        bigrams.groupBy("first")
        .agg(*totals, *retained, F.max("kept").alias("kept"))
        .where("kept")
    )
    kept_bigrams = skew_join_totals(
        bigrams.where("kept"), first_words.drop("kept"), "first"
    )
    probabilities = [_retained(name) / col(f"{name}_total") for name in CLASSES]
    backoff_weights = [
        1 - col(f"{name}_retained") / col(f"{name}_total") for name in CLASSES
    ]
    return _entries(kept_bigrams, "pair", probabilities), _entries(
        first_words.withColumnRenamed("first", "id"), "first", backoff_weights
    )
