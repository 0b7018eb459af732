"""Match keywords in the same tasks that aggregate the matches, so that only the texts are shuffled.

Products are sharded by name. Each task matches the words routed to its shard and returns only aggregated results.
"""

import math
import sys

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    explode,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stallflow.operators.ordered import top_n_per_key
from stallflow.operators.tiles import (
    SHARD_COLUMN,
    PostingLists,
    pack_keys,
    unpack_keys,
    search_tiles,
)
from stallflow.operators.top_matches import HEAD_RESULTS, QueryTerms, find_top_postings
from stallflow.settings import MIN_SLICE_ROWS
from stallflow.sources.scratch import materialize

# Target text bytes per shard and maximum routed query terms per band, both as multiples of MIN_SLICE_ROWS.
_TEXT_BYTES_PER_ROW = 128
_VISITS_PER_ROW = 4


def estimate_shard_count(texts: DataFrame) -> int:
    """Return the number of shards :class:`TextShards` would use for ``texts``."""
    (total_bytes,) = texts.agg(zeroifnull(F.sum(_text_bytes()))).first()
    return _shard_count_for_size(texts, total_bytes)


class TextShards:
    """Rows of ``product_name``, ``description`` and ``tags``, hash-partitioned into shards by name.

    ``is_crowded`` flags names whose text exceeds the target shard size. They are excluded from the shards, and the
    caller must match them separately. There are fewer such names than shards.
    """

    def __init__(self, texts: DataFrame):
        name_hash = xxhash64("product_name")
        size = col("size")
        name_sizes = texts.groupBy(name_hash.alias("key")).agg(
            F.sum(_text_bytes()).alias("size")
        )
        oversized_agg = collect_list(
            when(size > _target_shard_bytes(texts), col("key"))
        )
        total_bytes, oversized_hashes = name_sizes.agg(
            zeroifnull(F.sum(size)), oversized_agg
        ).first()
        num_shards = _shard_count_for_size(texts, total_bytes)
        self.is_crowded = name_hash.isin(oversized_hashes)
        self._shard = pmod(name_hash, num_shards).cast("int")
        self._all_shards = sequence(lit(0), lit(num_shards - 1))
        sharded_texts = lowercase_texts(texts.filter(~self.is_crowded)).withColumn(
            SHARD_COLUMN, self._shard
        )
        self._texts = sharded_texts.select(
            "product_name", "description", "tags", SHARD_COLUMN
        )
        self._band_rows = _VISITS_PER_ROW * MIN_SLICE_ROWS.get(texts.sparkSession)

    def best_matches(
        self, query_terms: DataFrame, known_matches: DataFrame, limit: int
    ) -> DataFrame:
        """Return the ``match_count`` per broad ``word`` and ``product_name``, for each query's top ``limit`` names.

        ``query_terms`` has a ``factor`` per ``query`` and ``word``. Words flagged ``is_broad`` are routed to every
        shard, and other words only to the shards of their ``known_matches``.
        """
        schema = f"""
            query {query_terms.schema["query"].dataType.simpleString()}, product_name string, score bigint,
            matches array<struct<word: string, match_count: bigint>>"""

        def search(shard: pa.Table, band: pa.Table) -> pa.Table:
            return _find_top_names(shard, band, limit)

        shard_results = search_tiles(
            self._texts,
            self._visits(query_terms, known_matches),
            search,
            schema,
            self._band_rows,
        )
        top_names = top_n_per_key(
            shard_results,
            ["query"],
            [desc("score"), asc_nulls_last("product_name")],
            limit,
        )
        return top_names.select("product_name", inline("matches")).distinct()

    def reach(self, query_terms: DataFrame, known_matches: DataFrame) -> DataFrame:
        """Return partial ``clients`` counts that sum, per ``product_name``, to the number of matching queries."""
        schema = "product_name string, clients bigint"
        return search_tiles(
            self._texts,
            self._visits(query_terms, known_matches),
            _count_clients_per_name,
            schema,
            self._band_rows,
        )

    def _visits(self, query_terms: DataFrame, known_matches: DataFrame) -> DataFrame:
        word_shards = materialize(
            known_matches.groupBy("word").agg(collect_set(self._shard).alias("shards"))
        )
        target_shards = when(col("is_broad"), self._all_shards).otherwise(col("shards"))
        routed_terms = materialize(
            query_terms.join(word_shards, "word", "left").withColumn(
                "shards", target_shards
            )
        )
        return routed_terms.withColumn(SHARD_COLUMN, explode("shards")).drop("shards")


def lowercase_texts(texts: DataFrame) -> DataFrame:
    """Lowercase the ``description`` and ``tags`` columns."""
    return texts.withColumns(
        {
            "description": lower("description"),
            "tags": transform("tags", lambda tag: lower(tag)),
        }
    )


def _text_bytes() -> Column:
    return octet_length(concat_ws(" ", "product_name", "description", "tags"))


def _target_shard_bytes(texts: DataFrame) -> int:
    return _TEXT_BYTES_PER_ROW * MIN_SLICE_ROWS.get(texts.sparkSession)


def _shard_count_for_size(texts: DataFrame, total_bytes: int) -> int:
    return max(
        math.ceil(total_bytes / _target_shard_bytes(texts)),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


class _ShardPostings:
    """Inverted index of the given words in one shard. Item ids index into ``names``, sorted ascending, nulls last."""

    def __init__(self, shard: pa.Table, words: pa.ChunkedArray):
        unique_words = words.unique()
        automaton = ahocorasick.Automaton()
        for word_id, word in enumerate(unique_words.to_pylist()):
            automaton.add_word(word, word_id)
        automaton.make_automaton()

        def find_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            encoded = texts.dictionary_encode()
            hits = [
                [*{word_id for _, word_id in automaton.iter(text)}]
                for text in encoded.dictionary.to_pylist()
            ]
            hits_per_text = pa.array(hits, pa.list_(pa.int32())).take(encoded.indices)
            return (
                hits_per_text.value_parent_indices().to_numpy(),
                hits_per_text.flatten().to_numpy(),
            )

        self.names = shard["product_name"].unique().sort()
        item_ids = pc.index_in(shard["product_name"], self.names).to_numpy()
        tags = shard["tags"].combine_chunks()
        description_rows, description_word_ids = find_words(
            shard["description"].combine_chunks()
        )
        tag_indices, tag_word_ids = find_words(tags.flatten())
        tag_rows = tags.value_parent_indices().to_numpy()[tag_indices]

        # A description match counts once per tag, regardless of which tags also contain the word.
        tag_counts = tags.value_lengths().to_numpy()
        name_order = np.argsort(item_ids)
        keys = pack_keys(
            np.append(description_word_ids, tag_word_ids),
            np.argsort(name_order)[np.append(description_rows, tag_rows)],
        )
        word_ids, product_rows, match_counts = _summed(
            keys,
            np.append(tag_counts[description_rows], np.ones(len(tag_rows), np.int64)),
        )
        product_rows = name_order[product_rows]
        word_ids, posting_items, self.weights = _summed(
            pack_keys(word_ids, item_ids[product_rows]),
            match_counts.clip(max=tag_counts[product_rows]),
        )

        is_list_start = np.diff(word_ids, prepend=-1) != 0
        self.lists = PostingLists(is_list_start.cumsum() - 1, posting_items)
        self.asked = (
            pc.index_in(words, unique_words.take(word_ids[is_list_start]))
            .fill_null(-1)
            .to_numpy()
        )


def _summed(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum ``values`` by packed key. Return both components of each distinct key and its sum, in ascending key order."""
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return *unpack_keys(keys[order[group_starts]]), np.add.reduceat(
        values[order], group_starts
    )


def _find_top_names(shard: pa.Table, band: pa.Table, limit: int) -> pa.Table | None:
    index = _ShardPostings(shard, band["word"])
    if not len(index.weights):
        return None
    encoded_queries = band["query"].combine_chunks().dictionary_encode("encode")
    factors = band["factor"].to_numpy()
    thresholds = np.zeros_like(factors)
    head_lengths = np.minimum(index.lists.lengths[index.asked], HEAD_RESULTS * limit)
    terms = QueryTerms(
        encoded_queries.indices.to_numpy(),
        index.asked,
        factors,
        thresholds,
        head_lengths,
    )
    posting_indices, term_indices = find_top_postings(
        index.lists, index.weights, terms, limit
    )

    keys = pack_keys(terms.queries[term_indices], index.lists.items[posting_indices])
    weights = index.weights[posting_indices]
    query_ids, item_ids, scores = _summed(keys, factors[term_indices] * weights)
    order = np.argsort(keys)
    broad_indices = order[band["is_broad"].to_numpy()[term_indices[order]]]
    offsets = np.append(
        keys[broad_indices].searchsorted(pack_keys(query_ids, item_ids)),
        len(broad_indices),
    ).astype(np.int32)
    words = band["word"].combine_chunks().take(term_indices[broad_indices])
    matches = pa.record_batch({"word": words, "match_count": weights[broad_indices]})
    return pa.table(
        {
            "query": encoded_queries.dictionary.take(query_ids),
            "product_name": index.names.take(item_ids),
            "score": scores,
            "matches": pa.ListArray.from_arrays(offsets, matches.to_struct_array()),
        }
    )


def _count_clients_per_name(shard: pa.Table, band: pa.Table) -> pa.Table:
    index = _ShardPostings(shard, band["word"])
    posting_lists = np.split(index.lists.items, index.lists.starts[1:])
    client_counts = np.zeros(len(index.names), np.int64)
    terms = pa.table({"query": band["query"], "word": index.asked}).filter(
        index.asked >= 0
    )
    for word_ids in (
        terms.group_by("query", use_threads=False)
        .aggregate([("word", "list")])["word_list"]
        .to_pylist()
    ):
        # NumPy increments a repeated index only once, so each query counts once per name.
        client_counts[
            np.concatenate([posting_lists[word_id] for word_id in word_ids])
        ] += 1
    return pa.table({"product_name": index.names, "clients": client_counts}).filter(
        client_counts > 0
    )


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
