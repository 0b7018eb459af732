"""Exact top-k retrieval over word postings without joining every query to every posting of its words.

Postings are sharded by item. The heads of a query's posting lists give a score threshold for its top items and determine
which shards to search. Within a shard, lists are scanned only as deep as the threshold requires (based on Cao and Wang,
PODC 2004), and each task emits only the matches of its top items.

No sampling is used. Both sides of each join come directly from a shuffle unless a materialized table is small enough to
broadcast, so adaptive query execution handles skew from hot words or queries.
"""

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_remove,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    explode,
    expr,
    flatten,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from stallflow.functions.columns import with_column_once
from stallflow.operators.ordered import top_n_per_key
from stallflow.operators.sizing import is_small
from stallflow.operators.skew import fan_out
from stallflow.operators.tiles import (
    SHARD_COLUMN,
    PostingLists,
    pack_keys,
    search_tiles,
)
from stallflow.settings import MIN_SLICE_ROWS
from stallflow.sources.scratch import materialize

# Length of a posting list's head, as a multiple of the result limit. The rest of the list is its tail.
HEAD_RESULTS = 4

# Maximum number of posting lists used to plan a query, so that its plan fits in one row.
_MAX_PLANNED = 64

# Target postings per shard, as a multiple of MIN_SLICE_ROWS. A band of routed terms has at most twice as many rows.
_SLICES_PER_SHARD = 10


class QueryTerms(NamedTuple):
    """A shard's query terms as parallel arrays: query id, posting list id (-1 if missing) and weight multiplier.

    ``floors`` holds the score threshold for the query's top items, and ``heads`` the number of postings always scanned.
    """

    queries: np.ndarray
    words: np.ndarray
    factors: np.ndarray
    floors: np.ndarray
    heads: np.ndarray


def contending_matches(
    query_terms: DataFrame,
    postings: DataFrame,
    *,
    query: str,
    item: str,
    factor: str,
    weight: str,
    limit: int,
    is_large: bool = False,
) -> DataFrame:
    """Join ``query_terms`` to ``postings`` on ``word``, pruning items that can't be in a query's top ``limit``.

    ``query_terms`` has one row per ``query`` and word, and ``postings`` one per word and ``item``. An item's score must
    be the sum of ``factor`` times ``weight``, both positive integers, with ties broken by ascending item, nulls last.

    Words shared by many queries and many items would make the join quadratic, so for large inputs each item shard
    returns at most ``limit`` items per query. Every returned item includes all of its matches.
    Set ``is_large`` for a subset of a large input, whose stored size is a poor predictor of the join size.
    """
    if not is_large and is_small(query_terms) and is_small(postings):
        return fan_out(query_terms, postings, "word", query, item)
    spark = query_terms.sparkSession
    query_terms = materialize(query_terms)
    postings = materialize(postings.dropna(subset="word"))
    rows_per_shard = _SLICES_PER_SHARD * MIN_SLICE_ROWS.get(spark)
    num_shards = max(
        math.ceil(postings.count() / rows_per_shard),
        spark.sparkContext.defaultParallelism,
    )
    sharded_postings = postings.withColumn(
        SHARD_COLUMN, pmod(xxhash64(item), num_shards).cast("int")
    )

    terms = query_terms.select(
        col(query).alias("query"), "word", col(factor).cast("long").alias("factor")
    )
    term_summaries = materialize(
        terms.join(
            materialize(
                _summarize_posting_lists(sharded_postings, item, weight, limit)
            ),
            "word",
        )
    )
    routed_terms = _visits(
        term_summaries, materialize(_plan_queries(term_summaries, num_shards, limit))
    )
    posting_columns = postings.columns

    def search(shard: pa.Table, band: pa.Table) -> pa.Table:
        return _find_top_matches(
            shard.select(posting_columns), band, item, weight, limit
        )

    fields = [
        *postings.schema,
        StructField("_query", query_terms.schema[query].dataType),
    ]
    top_postings = search_tiles(
        sharded_postings, routed_terms, search, StructType(fields), 2 * rows_per_shard
    )
    join_condition = equal_null(query, "_query") & (col("word") == col("_word"))
    matches = query_terms.join(
        top_postings.withColumnRenamed("word", "_word"), join_condition
    )
    # Even a hot query has few matches after pruning, so one shuffle can serve both aggregation and ranking.
    return matches.select(
        *dict.fromkeys(["word", *query_terms.columns, *posting_columns])
    ).repartition(query)


def _summarize_posting_lists(
    sharded_postings: DataFrame, item: str, weight: str, limit: int
) -> DataFrame:
    """Return, per word, the shard of each ``head`` posting and the maximum tail weight, if any, as ``ceiling``.

    ``weights`` and ``hashes`` hold the weights and item hashes of the word's top ``limit`` postings.
    """
    head_length = HEAD_RESULTS * limit
    rank = col("rank")
    ranked_postings = top_n_per_key(
        sharded_postings,
        ["word"],
        [desc(weight), asc_nulls_last(item)],
        head_length + 1,
    )
    top_postings = collect_list(
        when(
            rank <= limit,
            struct(col(weight).alias("weight"), F.hash(item).alias("hash")),
        )
    )
    return ranked_postings.groupBy("word").agg(
        collect_list(when(rank <= head_length, col(SHARD_COLUMN))).alias("head"),
        F.max(when(rank > head_length, col(weight))).alias("ceiling"),
        top_postings["weight"].alias("weights"),
        top_postings["hash"].alias("hashes"),
    )


def _plan_queries(term_summaries: DataFrame, num_shards: int, limit: int) -> DataFrame:
    """Return, per ``planned`` query, the ``shards`` to search and a threshold (``floor``) met by ``limit`` items, or 0.

    Items with colliding hashes count once, which can only lower the threshold. An item found only in one list's tail is
    outranked by that list's head, so the heads' shards suffice unless several tails combined can reach the threshold.
    """
    factor = col("factor")
    top_terms = top_n_per_key(
        term_summaries, ["query"], [desc(factor * array_max("weights"))], _MAX_PLANNED
    )
    partial_scores = arrays_zip(
        transform("weights", lambda weight: weight * factor).alias("scores"), "hashes"
    )
    query_stats = top_terms.withColumn("offers", partial_scores).groupBy("query")
    query_stats = query_stats.agg(
        sort_array(flatten(collect_list("offers")), asc=False).alias("offers"),
        array_distinct(flatten(collect_list("head"))).alias("heads"),
        count("*").alias("lists"),
        count("ceiling").alias("tails"),
        F.sum(factor * col("ceiling")).alias("ceiling"),
    )
    kth_position = array_position(
        "offers.hashes", get(array_distinct("offers.hashes"), limit - 1)
    ).cast("int")
    with_threshold = with_column_once(
        query_stats, "floor", zeroifnull(get("offers.scores", kth_position - 1))
    )
    needs_all_shards = expr("tails > 1 AND ceiling >= floor") | (
        col("lists") == _MAX_PLANNED
    )
    target_shards = when(
        needs_all_shards, sequence(lit(0), lit(num_shards - 1))
    ).otherwise(col("heads"))
    return with_threshold.select(
        col("query").alias("planned"), "floor", target_shards.alias("shards")
    )


def _visits(term_summaries: DataFrame, plans: DataFrame) -> DataFrame:
    """Route each term to the shards where it may affect the result. ``depth`` counts its head postings in each shard."""
    target_shards = (
        when(isnull("ceiling"), array_distinct("head"))
        .otherwise(col("shards"))
        .alias("shards")
    )
    term_columns = ["query", "word", "factor", "floor"]
    routed_terms = materialize(
        term_summaries.join(plans, equal_null("query", "planned")).select(
            *term_columns, "head", target_shards
        )
    )
    depth = size("head") - size(array_remove("head", col(SHARD_COLUMN)))
    return routed_terms.withColumn(SHARD_COLUMN, explode("shards")).select(
        *term_columns, SHARD_COLUMN, depth.alias("depth")
    )


def _find_top_matches(
    shard: pa.Table, band: pa.Table, item: str, weight: str, limit: int
) -> pa.Table:
    """Return the matching postings for each ``_query``'s top items in a shard, excluding items below its threshold."""
    encoded_words, encoded_items = (
        shard[name].combine_chunks().dictionary_encode("encode")
        for name in ("word", item)
    )
    word_ids = encoded_words.indices.to_numpy()
    item_ids = np.argsort(pc.sort_indices(encoded_items.dictionary).to_numpy())[
        encoded_items.indices.to_numpy()
    ]
    row_order = np.argsort(pack_keys(word_ids, item_ids))
    posting_lists = PostingLists(word_ids[row_order], item_ids[row_order])
    weights = shard[weight].to_numpy()[row_order]

    term_word_ids = (
        pc.index_in(band["word"], encoded_words.dictionary).fill_null(-1).to_numpy()
    )
    query_ids = (
        band["query"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    terms = QueryTerms(
        query_ids,
        term_word_ids,
        *(band[name].to_numpy() for name in ("factor", "floor", "depth")),
    )
    posting_indices, term_indices = find_top_postings(
        posting_lists, weights, terms, limit
    )
    return shard.take(row_order[posting_indices]).append_column(
        "_query", band["query"].take(term_indices)
    )


def find_top_postings(
    posting_lists: PostingLists, weights: np.ndarray, terms: QueryTerms, limit: int
) -> np.ndarray:
    """Return the posting and term indices for all matches of each query's top items that meet its score threshold."""
    term_indices = np.lexsort(
        (terms.heads - posting_lists.lengths[terms.words], terms.queries)
    )
    term_indices = term_indices[terms.words[term_indices] >= 0]
    query_ids, word_ids, factors, thresholds, head_lengths = (
        values[term_indices] for values in terms
    )

    negated_weights, weight_ranks = np.unique(-weights, return_inverse=True)
    sort_keys = pack_keys(
        np.repeat(np.arange(len(posting_lists.lengths)), posting_lists.lengths),
        weight_ranks,
    )
    by_weight_desc = np.argsort(sort_keys, kind="stable")

    # Any list with at least ``limit`` postings also gives a lower bound on the scores of the top items.
    kth_weights = weights[
        by_weight_desc.take(posting_lists.starts[word_ids] + limit - 1, mode="clip")
    ] * (posting_lists.lengths[word_ids] >= limit)
    lower_bounds = np.zeros(len(terms.queries), np.int64)
    np.maximum.at(lower_bounds, query_ids, factors * kth_weights)
    thresholds = np.maximum(thresholds, lower_bounds[query_ids])

    # A query's longest tail sorts first and is never scanned. An item in no head becomes a candidate through the last
    # tail containing it, where its score plus the upper bounds of the preceding tails must reach the threshold.
    max_tail_weights = weights[
        by_weight_desc.take(posting_lists.starts[word_ids] + head_lengths, mode="clip")
    ]
    upper_bounds = (
        factors * max_tail_weights * (head_lengths < posting_lists.lengths[word_ids])
    )
    prefix_bounds = upper_bounds.cumsum() - upper_bounds
    prefix_bounds -= prefix_bounds[np.searchsorted(query_ids, query_ids)]
    cutoff_ranks = np.searchsorted(
        negated_weights, (prefix_bounds - thresholds) // factors, "right"
    )
    cutoff_depths = (
        np.searchsorted(sort_keys[by_weight_desc], pack_keys(word_ids, cutoff_ranks))
        - posting_lists.starts[word_ids]
    )
    depths = np.maximum(head_lengths, cutoff_depths * (prefix_bounds > 0))

    results = [np.empty((2, 0), np.int64)]
    for matches in posting_lists.matches(
        query_ids, word_ids, depths, posting_lists.items[by_weight_desc]
    ):
        scores = np.zeros(len(matches.items), np.int64)
        np.add.at(
            scores,
            matches.candidates,
            factors[matches.asks] * weights[matches.postings],
        )
        order = np.lexsort((-scores, matches.queries))
        is_top_k = np.empty(len(order), bool)
        is_top_k[order] = (
            np.arange(len(order)) - np.searchsorted(matches.queries, matches.queries)
            < limit
        )
        keep_mask = is_top_k[matches.candidates] & (
            scores[matches.candidates] >= thresholds[matches.asks]
        )
        results.append(
            [matches.postings[keep_mask], term_indices[matches.asks[keep_mask]]]
        )
    return np.hstack(results)


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
