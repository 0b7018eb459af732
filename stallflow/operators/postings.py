"""Block-max postings (Ding and Suel, SIGIR 2011), and BM25 search over them.

Documents are numbered, and a word has one ``POSTING_BLOCK`` row per block of document numbers in which it occurs. Rows
store counts rather than weights, so they stay valid as the index grows. A block's maximum term frequency and minimum
document length give an upper bound on the weights of its postings.
"""

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from stallflow.functions import json_values as J
from stallflow.functions.columns import with_column_once
from stallflow.functions.text import tokens
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.operators.tiles import (
    MATCHES_PER_CHUNK,
    SHARD_COLUMN,
    PostingLists,
    CandidateMatches,
    pack_keys,
    search_tiles,
    search_all_shards,
)
from stallflow.sources.scratch import materialize

POSTING_BLOCK = """
    word string, segment int, block bigint, holders int, top_frequency int, least_length int, places array<smallint>,
    frequencies array<int>, lengths array<int>"""

TOTALS = "documents bigint, words bigint, last_number bigint"

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION = 1.2
LENGTH_PENALTY = 0.75

SCORE_DECIMALS = 6

# Computes posting weights from IDF, term frequency and document length.
_WeightFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_BLOCK_BITS = 8

# A shard holds at most 2**_SHARD_BITS blocks, and its documents contain at most about _SHARD_WORDS words.
_SHARD_BITS = 9
_SHARD_WORDS = 1 << 22

# Approximate maximum number of queries per task. A set of common words retains its results across shards, so it counts
# as several queries.
_BAND_QUERIES = 1 << 20
_QUERIES_PER_SET = 4

# A word is common if its document frequency exceeds this threshold.
_RARE_HOLDERS = 256

# Weights of common words are first quantized to integers up to this value and summed, to select candidates for scoring.
_COARSE_LEVELS = 1000

# A word in at least 1 / _DENSE_ONE_IN of a shard's documents gets a dense vector of quantized weights. Each task caches
# up to _HELD_WORDS of these vectors.
_DENSE_ONE_IN = 128
_HELD_WORDS = 256

# Scores that differ by more than this margin still differ after rounding.
_MARGIN = 2 * 10**-SCORE_DECIMALS

# Entries sort best first, because ``behind`` is the negated rounded score.
_FOUND = """
    query bigint, hits bigint,
    entries array<struct<behind: double, number: bigint, segment: int, score: double, matched_words: int>>"""


@dataclass(frozen=True)
class IndexStats:
    """The document count, total word count and last assigned number of an index.

    Non-document records are also numbered, so ``last_number`` may exceed ``documents``.
    """

    documents: int = 0
    words: int = 0
    last_number: int = 0

    @property
    def mean_length(self) -> float:
        return self.words / max(self.documents, 1)

    def plus(self, records: DataFrame) -> DataFrame:
        """Return a ``TOTALS`` row updated with new records. Each has a ``number``; documents also have ``words``."""
        return records.agg(
            (count("words") + self.documents).alias("documents"),
            (zeroifnull(F.sum(array_size("words"))) + self.words).alias("words"),
            coalesce(F.max("number"), lit(self.last_number)).alias("last_number"),
        )


def tokenize_document(
    document: Column, text_fields: Sequence[str], array_fields: Sequence[str]
) -> Column:
    """Tokenize a JSON document's ``text_fields`` and the elements of its ``array_fields``, ignoring non-strings."""
    strings = [J.as_string(document, name) for name in text_fields]
    strings += [
        transform(J.items(document, name), lambda item: J.as_string(item))
        for name in array_fields
    ]
    return tokens(concat_ws(" ", *strings))


def build_posting_blocks(documents: DataFrame, segment: int) -> DataFrame:
    """Build posting blocks from documents with ``words`` and a ``number`` that follows id order within a segment."""
    with_length = documents.withColumn("length", F.size("words"))
    occurrences = with_length.select("number", "length", explode("words").alias("word"))
    postings = occurrences.groupBy("word", "number", "length").agg(
        count("*").cast("int").alias("frequency")
    )
    posting = struct(
        pmod("number", 1 << _BLOCK_BITS).alias("place"), "frequency", "length"
    )
    blocks = postings.groupBy("word", shiftright("number", _BLOCK_BITS).alias("block"))
    return blocks.agg(sort_array(collect_list(posting)).alias("listed")).selectExpr(
        *("word", f"{segment:d} AS segment", "block", "size(listed) AS holders"),
        *(
            "array_max(listed.frequency) AS top_frequency",
            "array_min(listed.length) AS least_length",
        ),
        *(
            "listed.place AS places",
            "listed.frequency AS frequencies",
            "listed.length AS lengths",
        ),
    )


def build_term_queries(searches: DataFrame) -> DataFrame:
    """Return each distinct ``search_term`` with its ``words`` and a ``query`` id. Materialize it for stable ids."""
    words = sort_array(array_distinct(tokens("search_term"))).alias("words")
    terms = searches.select("search_term").distinct()
    return terms.select(
        "*", words, monotonically_increasing_id().alias("query")
    ).dropna()


def find_top_documents(
    queries: DataFrame,
    blocks: DataFrame,
    stats: IndexStats,
    limit: int,
    round_weights: bool = False,
    count_hits: bool = True,
) -> DataFrame:
    """Return the ``number``, ``score``, ``matched_words`` and ``rank`` of the top documents per ``query`` of ``words``.

    With ``count_hits``, ``total_hits`` counts the documents containing any query word. Scores are compared to
    ``SCORE_DECIMALS`` decimal places. Breaking ties across segments requires document ids, so all tied documents that
    could qualify are returned with the same rank.

    A query is routed only to shards containing one of its rare words, and scores the documents containing those words.
    Any other result must be a top document for the query's common words alone. Common words are searched only if their
    maximum weights could change the result, and only once for all queries that share the same set of them.

    ``round_weights`` rounds each word's weight up to ``SCORE_DECIMALS``, so ties do not depend on summation order.
    """
    mean_length = stats.mean_length
    last_block = stats.last_number >> _BLOCK_BITS
    cores = queries.sparkSession.sparkContext.defaultParallelism
    max_blocks = min(
        1 << _SHARD_BITS, math.ceil((_SHARD_WORDS >> _BLOCK_BITS) / max(mean_length, 1))
    )
    blocks_per_shard = min(max_blocks, 1 + last_block // cores)
    blocks = blocks.withColumn(SHARD_COLUMN, expr(f"block DIV {blocks_per_shard:d}"))
    vocabulary = materialize(_build_vocabulary(blocks, stats))
    word_idf = vocabulary.select("word", "rarity", "is_common")
    blocks = materialize_if_large(
        blocks.drop("top_frequency", "least_length").join(word_idf, "word")
    )

    def compute_weight(
        idf: np.ndarray, frequency: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        exact = _bm25_weight(idf, frequency, length, mean_length)
        return (
            np.ceil(exact * 10**SCORE_DECIMALS) / 10**SCORE_DECIMALS
            if round_weights
            else exact
        )

    def search_rare_words(postings: pa.Table, band: pa.Table) -> pa.Table:
        return _ShardIndex(postings, compute_weight, limit).by_rare_words(band)

    def search_common_words(postings: pa.Table, band: pa.Table) -> pa.Table:
        return _ShardIndex(postings, compute_weight, limit).by_common_words(
            band, count_hits
        )

    def merge(results: pa.Table) -> pa.Table:
        return _merged(results, limit)

    plans = materialize(_plan_queries(queries, vocabulary))
    shard_queries = plans.select(
        "query", "words", explode("shards").alias(SHARD_COLUMN)
    )
    rare_results = _merge_shard_results(
        search_tiles(blocks, shard_queries, search_rare_words, _FOUND, _BAND_QUERIES),
        limit,
    )
    can_improve = col("ceiling") + _MARGIN >= zeroifnull(
        get("entries", limit - 1)["score"]
    )
    partial_results = materialize(
        plans.join(rare_results, "query", "left").select(
            "query", "common", "hits", "entries", can_improve.alias("is_open")
        )
    )

    pending = partial_results.filter("size(common) > 0" if count_hits else "is_open")
    word_sets = pending.groupBy("common").agg(F.max("is_open").alias("is_open"))
    word_sets = materialize(
        word_sets.withColumn("query", monotonically_increasing_id())
    )
    sets_per_band = math.ceil(_BAND_QUERIES / _QUERIES_PER_SET)
    common_queries = word_sets.withColumnRenamed("common", "words")
    common_results = _merge_shard_results(
        search_all_shards(
            blocks.filter("is_common"),
            common_queries,
            search_common_words,
            merge,
            _FOUND,
            sets_per_band,
        ),
        limit,
    )
    common_results = common_results.join(word_sets, "query").selectExpr(
        "common", "hits AS more_hits", "entries AS more_entries"
    )
    ranked = _rank_results(
        lookup(partial_results, common_results, ["common"], ["query"]), limit
    )
    return ranked if count_hits else ranked.drop("total_hits")


def _bm25_weight[Values: (np.ndarray, Column)](
    idf: Values, frequency: Values, length: Values, mean: float
) -> Values:
    length_norm = SATURATION * (1 - LENGTH_PENALTY + LENGTH_PENALTY * length / mean)
    return idf * frequency * (SATURATION + 1) / (frequency + length_norm)


def _build_vocabulary(blocks: DataFrame, stats: IndexStats) -> DataFrame:
    """Return each word's IDF (``rarity``), plus a weight bound (``ceiling``) if ``is_common``, else its ``shards``."""
    doc_freq = F.sum("holders")
    idf = log1p((stats.documents - doc_freq + 0.5) / (doc_freq + 0.5))
    is_common = doc_freq > _RARE_HOLDERS
    max_tf_weight = F.max(
        _bm25_weight(
            lit(1.0), col("top_frequency"), col("least_length"), stats.mean_length
        )
    )
    return blocks.groupBy("word").agg(
        idf.alias("rarity"),
        is_common.alias("is_common"),
        when(is_common, idf * max_tf_weight + _MARGIN).alias("ceiling"),
        when(~is_common, collect_set(SHARD_COLUMN)).alias("shards"),
    )


def _plan_queries(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each query's indexed ``words``, its ``common`` words and their ``ceiling``, and rare-word ``shards``."""
    query_words = queries.select("query", explode("words").alias("word")).join(
        vocabulary, "word"
    )
    return query_words.groupBy("query").agg(
        sort_array(collect_list("word")).alias("words"),
        sort_array(collect_list(when(col("is_common"), col("word")))).alias("common"),
        F.sum("ceiling").alias("ceiling"),
        array_distinct(F.flatten(collect_list("shards"))).alias("shards"),
    )


def _merge_shard_results(results: DataFrame, limit: int) -> DataFrame:
    """Merge per-shard results into one ``_FOUND`` row per query."""
    entries = F.flatten(collect_list("entries")).alias("entries")
    return _with_top_entries(
        results.groupBy("query").agg(F.sum("hits").alias("hits"), entries),
        col("entries"),
        limit,
    )


def _rank_results(results: DataFrame, limit: int) -> DataFrame:
    """Rank each query's top documents from ``entries`` and ``more_entries``, preferring ``entries`` for duplicates."""
    rare_entries, common_entries = (
        coalesce(name, array()) for name in ("entries", "more_entries")
    )
    new_entries = F.filter(
        common_entries,
        lambda entry: col("is_open")
        & ~array_contains(rare_entries["number"], entry["number"]),
    )
    total_hits = (zeroifnull("hits") + zeroifnull("more_hits")).alias("total_hits")
    merged = _with_top_entries(results, concat(rare_entries, new_entries), limit)
    exploded = merged.select(
        "query", total_hits, col("entries.behind").alias("order"), inline("entries")
    )
    rank = array_position("order", col("behind")).cast("int").alias("rank")
    return exploded.select(
        "query", "number", "score", "matched_words", rank, "total_hits"
    )


def _with_top_entries(df: DataFrame, entries: Column, limit: int) -> DataFrame:
    """Set ``entries`` to the top ``limit`` entries plus ties at the cutoff, keeping up to ``limit`` ties per segment."""

    def is_top_entry(entry: Column, index: Column) -> Column:
        cutoff = get("_sorted", limit - 1)
        earlier = get("_sorted", index - limit)
        is_excess_tie = (earlier["behind"] == entry["behind"]) & (
            earlier["segment"] == entry["segment"]
        )
        return (index < limit) | (entry["behind"] == cutoff["behind"]) & ~is_excess_tie

    with_sorted = with_column_once(df, "_sorted", sort_array(entries))
    return with_sorted.withColumn("entries", F.filter("_sorted", is_top_entry)).drop(
        "_sorted"
    )


def _top_entries_mask(
    queries: np.ndarray, behind: np.ndarray, segments: np.ndarray, limit: int
) -> np.ndarray:
    """Return a mask of the entries :func:`_with_top_entries` would keep. Input is sorted by query, then best first."""
    indices = np.arange(len(queries))
    cutoff = queries.searchsorted(queries) + limit - 1
    earlier = np.maximum(indices - limit, 0)
    is_excess_tie = (behind[earlier] == behind) & (segments[earlier] == segments)
    return (indices <= cutoff) | (
        behind == behind.take(cutoff, mode="clip")
    ) & ~is_excess_tie


def _merged(results: pa.Table, limit: int) -> pa.Table:
    """Merge per-shard results within one task, like :func:`_merge_shard_results`."""
    queries, query_indices = np.unique(results["query"].to_numpy(), return_inverse=True)
    hits = np.zeros(len(queries), np.int64)
    entry_lists = results["entries"].combine_chunks()
    np.add.at(hits, query_indices, results["hits"].to_numpy())
    entries = entry_lists.flatten()
    query_indices = query_indices[entry_lists.value_parent_indices().to_numpy()]
    behind, doc_numbers, segments = (
        entries.field(name).to_numpy() for name in ("behind", "number", "segment")
    )
    order = np.lexsort((doc_numbers, behind, query_indices))
    top_indices = order[
        _top_entries_mask(query_indices[order], behind[order], segments[order], limit)
    ]
    offsets = (
        query_indices[top_indices]
        .searchsorted(np.arange(len(queries) + 1))
        .astype(np.int32)
    )
    top_entries = pa.ListArray.from_arrays(offsets, entries.take(top_indices))
    return pa.table({"query": queries, "hits": hits, "entries": top_entries})


class _ShardIndex:
    """The posting blocks of one tile as flat arrays. An item is a document's offset within the shard."""

    def __init__(self, postings: pa.Table, weight: _WeightFunction, limit: int):
        words = postings["word"].combine_chunks().dictionary_encode()
        order = np.lexsort(
            (
                postings["segment"].to_numpy(),
                postings["block"].to_numpy(),
                words.indices.to_numpy(),
            )
        )
        row_indices = np.repeat(order, postings["holders"].to_numpy()[order])

        def flatten(name: str) -> np.ndarray:
            return pc.list_flatten(postings[name].take(order)).to_numpy()

        self.limit = limit
        self.words = words.dictionary
        self.is_common = np.zeros(len(self.words), bool)
        self.is_common[words.indices.to_numpy()] = postings["is_common"].to_numpy()
        self.weights = weight(
            postings["rarity"].to_numpy()[row_indices],
            flatten("frequencies"),
            flatten("lengths"),
        )
        items = postings["block"].to_numpy()[row_indices] << _BLOCK_BITS | flatten(
            "places"
        )
        self.first_number = items.min()
        items = (items - self.first_number).astype(np.int32)
        self.lists = PostingLists(words.indices.to_numpy()[row_indices], items)
        self.segments = np.zeros(items.max() + 1, np.int32)
        self.segments[items] = postings["segment"].to_numpy()[row_indices]

    def by_rare_words(self, band: pa.Table) -> pa.Table:
        """Return each query's top documents with a rare word. Hit counts exclude those with any of its common words."""
        queries, words = self._asks(band)
        depths = self.lists.lengths[words] * ~self.is_common[words]
        hits = np.zeros(len(band), np.int64)
        top_chunks = []
        for matches in self.lists.matches(queries, words, depths, self.lists.items):
            top_chunks.append(self._leading(matches))
            np.add.at(
                hits,
                matches.queries[
                    np.bincount(matches.candidates, self.is_common[words[matches.asks]])
                    == 0
                ],
                1,
            )
        return self._found(band, hits, top_chunks)

    def by_common_words(self, band: pa.Table, count_hits: bool) -> pa.Table:
        """Return the hit count of each word set, and its top documents if ``is_open`` is set."""
        queries, words = self._asks(band)
        step = self.weights.max() / (_COARSE_LEVELS - 1)
        quantized = (self.weights / step).astype(np.uint16) + 1
        margin = math.ceil(_MARGIN / step)
        needs_scoring = band["is_open"].to_numpy()
        size = _DENSE_ONE_IN * math.ceil(len(self.segments) / _DENSE_ONE_IN)
        slices = [
            slice(start, start + length)
            for start, length in zip(self.lists.starts, self.lists.lengths)
        ]

        def add_weights(sums: np.ndarray, word: int) -> np.ndarray:
            np.add.at(sums, self.lists.items[slices[word]], quantized[slices[word]])
            return sums

        dense_weights = lru_cache(_HELD_WORDS)(
            lambda word: add_weights(np.zeros(size, np.uint16), word)
        )
        is_dense = self.lists.lengths * _DENSE_ONE_IN >= size
        hits = np.zeros(len(band), np.int64)
        top_chunks = []
        pending = []
        cost = 0
        for query, (start, end) in enumerate(
            pairwise(queries.searchsorted(np.arange(len(band) + 1)).tolist())
        ):
            sums = np.zeros(
                size,
                np.uint16 if (end - start) * _COARSE_LEVELS < 1 << 16 else np.uint64,
            )
            for word in words[start:end].tolist():
                sums = (
                    np.add(sums, dense_weights(word), out=sums)
                    if is_dense[word]
                    else add_weights(sums, word)
                )
            if count_hits:
                hits[query] = np.count_nonzero(sums)
            if needs_scoring[query]:
                # Each quantized weight overestimates by at most one step.
                items = _find_top_candidates(sums, self.limit, end - start + margin)
                pending.append(
                    (pack_keys(np.int64(query), items), np.arange(start, end))
                )
                cost += len(items) * (end - start)
            if pending and (cost >= MATCHES_PER_CHUNK or query == len(band) - 1):
                keys, term_indices = map(np.concatenate, zip(*pending))
                top_chunks.append(
                    self._leading(
                        self.lists.matches_of(keys, term_indices, queries, words)
                    )
                )
                pending, cost = [], 0
        return self._found(band, hits, top_chunks)

    def _asks(self, band: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the band row index and the word id of each query word present in the shard."""
        query_words = band["words"].combine_chunks()
        word_ids = (
            pc.index_in(query_words.flatten(), self.words).fill_null(-1).to_numpy()
        )
        return (
            query_words.value_parent_indices().to_numpy()[word_ids >= 0],
            word_ids[word_ids >= 0],
        )

    def _leading(self, matches: CandidateMatches) -> tuple[np.ndarray, ...]:
        """Return the query, item, score and match count of the candidates that :func:`_with_top_entries` would keep."""
        queries, items = matches.queries, matches.items
        scores = np.bincount(matches.candidates, self.weights[matches.postings])
        match_counts = np.bincount(matches.candidates)
        behind = -scores.round(SCORE_DECIMALS)
        order = np.lexsort((behind, queries))
        top_indices = order[
            _top_entries_mask(
                queries, behind[order], self.segments[items[order]], self.limit
            )
        ]
        return (
            queries[top_indices],
            items[top_indices],
            scores[top_indices],
            match_counts[top_indices],
        )

    def _found(
        self, band: pa.Table, hits: np.ndarray, top_chunks: list[tuple[np.ndarray, ...]]
    ) -> pa.Table:
        empty_chunk = [np.empty(0, dtype) for dtype in (int, int, float, int)]
        queries, items, scores, match_counts = map(
            np.concatenate, zip(empty_chunk, *top_chunks)
        )
        fields = {
            "behind": -scores.round(SCORE_DECIMALS),
            "number": items + self.first_number,
            "segment": self.segments[items],
            "score": scores,
            "matched_words": match_counts.astype(np.int32),
        }
        offsets = queries.searchsorted(np.arange(len(band) + 1)).astype(np.int32)
        entries = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        return pa.table({"query": band["query"], "hits": hits, "entries": entries})


def _find_top_candidates(sums: np.ndarray, n: int, slack: int) -> np.ndarray:
    """Return the indices of the positive sums that are at most ``slack`` below the nth largest.

    Per-chunk maxima give an initial lower bound, which avoids sorting the whole array.
    """

    def get_threshold(values: np.ndarray) -> int:
        return (
            max(int(np.partition(values, -n)[-n]) - slack, 1)
            if len(values) >= n > 0
            else 1
        )

    indices = np.flatnonzero(
        sums >= get_threshold(sums.reshape(_DENSE_ONE_IN, -1).max(axis=1))
    )
    return indices[sums[indices] >= get_threshold(sums[indices])]


# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
