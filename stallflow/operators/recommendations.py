"""Keyword recommendations.

A match is one combination of search, word, product and tag in which the tag or the product's description contains the
word, ignoring case. A description hit therefore counts once per tag, and a product without tags never matches. Matches
are never enumerated: they are counted per client and word, and per word and product name, and then multiplied.

A broad (high-fanout) word, such as a syllable, occurs in a fraction of all products, and the number of such words grows
with the number of searches. Even their per-name counts would exceed the input size, so they are computed only inside
the tasks that use them.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    concat_ws,
    contains,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    desc,
    equal_null,
    exists,
    explode,
    expr,
    inline,
    lower,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from stallflow.functions.columns import empty_dataframe
from stallflow.functions.json_values import to_json_record
from stallflow.operators.ordered import top_n, top_n_per_key
from stallflow.operators.sizing import (
    input_bytes,
    is_file_scan,
    is_small,
    materialize_if_large,
    repartition_if_needed,
)
from stallflow.operators.skew import (
    TASK_COLUMN,
    fan_out,
    join_in_bands,
    lookup,
    slice_count,
)
from stallflow.operators.substring import with_occurrences
from stallflow.operators.text_shards import (
    TextShards,
    lowercase_texts,
    estimate_shard_count,
)
from stallflow.operators.top_matches import contending_matches
from stallflow.sources.scratch import materialize
from stallflow.sources.topics import to_producer_records

LIST_LENGTH = 10

ENTRY = "rank int, product_name string, match_count bigint, matched_words array<string>"

# Broad words are detected on a 1 / _SAMPLE_ONE_IN sample of product names and must match at least _LEAST_SIGHTINGS.
_SAMPLE_ONE_IN = 64
_LEAST_SIGHTINGS = 4

# Routing a client to a text shard costs about as much as precomputing this many matches.
_MATCHES_PER_VISIT = 4

# Each band of product names is sorted by one task, so use at least one band per this many bytes of stored matches.
_BAND_BYTES = 4 << 20

_MATCH = ("word", "product_name", "match_count")


def word_counts(searches: DataFrame) -> DataFrame:
    """Count how many ``times`` each client searched for each ``spelling`` of a word."""
    spellings = searches.select("client_id", explode("search_words").alias("spelling"))
    return spellings.groupBy("client_id", "spelling").agg(count("*").alias("times"))


def keyword_matches(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Count the matching tag positions and products per lowercased search word and product name."""
    return _find_keyword_matches(counts, _texts(products))


def find_high_fanout_words(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Return each lowercased ``spelling`` that costs more to precompute than to search in every shard per client.

    Costs are estimated from a sample of product names. This only selects the matching strategy and never affects results.
    """
    empty_df = empty_dataframe(counts.sparkSession, "spelling string")
    if is_small(counts) and is_small(products):
        return empty_df
    texts = _texts(products)
    sampled = _find_keyword_matches(
        counts, texts.filter(F.hash("product_name") % _SAMPLE_ONE_IN == 0)
    )
    candidates = materialize(
        sampled.groupBy("word").count().filter(col("count") >= _LEAST_SIGHTINGS)
    )
    if candidates.isEmpty():
        return empty_df
    by_word = counts.join(candidates, lower("spelling") == col("word")).groupBy(
        "word", "count"
    )
    costs = by_word.agg(
        (
            count_distinct("client_id")
            * estimate_shard_count(texts)
            * _MATCHES_PER_VISIT
        ).alias("cost")
    )
    return materialize(
        costs.filter(col("count") * _SAMPLE_ONE_IN > col("cost")).selectExpr(
            "word AS spelling"
        )
    )


def exclude_words(counts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Lowercase ``spelling`` in ``counts`` and drop the rows whose spelling appears in ``excluded``."""
    return counts.withColumn("spelling", lower("spelling")).join(
        excluded, "spelling", "left_anti"
    )


@dataclass(frozen=True)
class KeywordMatches:
    """Precomputed :func:`keyword_matches` (``listed``), plus ``broad`` words matched against ``products`` on demand.

    ``name`` is ``product_name`` wrapped in a struct, which makes it a null-safe join key.
    """

    listed: DataFrame
    broad: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, counts: DataFrame, products: DataFrame) -> Self:
        broad = find_high_fanout_words(counts, products)
        return cls(
            keyword_matches(exclude_words(counts, broad), products), broad, products
        )

    def best(self, counts: DataFrame, limit: int = LIST_LENGTH) -> DataFrame:
        """Compute :func:`recommend_per_client`, expanding each broad word only for its clients' top product names."""
        if self._shards is None:
            return recommend_from_matches(counts, self.listed, limit)
        precomputed = self.listed.select(*_MATCH)
        precomputed = (
            precomputed if is_file_scan(precomputed) else materialize(precomputed)
        )
        top_matches = self._shards.best_matches(self._asks(counts), precomputed, limit)
        return recommend_from_matches(
            counts,
            precomputed.unionByName(top_matches).union(self._crowded()),
            limit,
            is_large=True,
        )

    def in_names(self, names: DataFrame) -> DataFrame:
        """Return all matches for each ``name`` in ``names``."""
        names = materialize(names.select("name"))
        precomputed = _filter_by_names(self.listed, names).select(*_MATCH)
        if self._shards is None:
            return precomputed
        return precomputed.union(
            _find_keyword_matches(
                self.broad, _filter_by_names(_texts(self.products), names)
            ).select(*_MATCH)
        )

    def finds(self, candidates: DataFrame) -> DataFrame:
        """Return matching ``word`` and ``name`` pairs, including at least every pair in ``candidates`` that matches."""
        precomputed = self.listed.select("word", _name_key())
        if self._shards is None:
            return precomputed
        pairs = candidates.join(self.broad.toDF("word"), "word", "left_semi").select(
            "word", "name"
        )
        pairs = materialize(pairs.distinct())
        joined = lookup(
            lowercase_texts(_filter_by_names(_texts(self.products), pairs)),
            pairs,
            ["name"],
            ["seq"],
            "inner",
        )
        contains_word = contains("description", "word") | exists(
            "tags", lambda tag: contains(tag, "word")
        )
        return precomputed.union(
            joined.filter(contains_word).select("word", "name").distinct()
        )

    def reach(self, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return partial counts, per ``product_name``, of the ``clients`` with a broad word who match it on any word.

        Also return the ``counts`` of the remaining clients, whose matches are all precomputed.
        """
        if self._shards is None:
            return (
                empty_dataframe(
                    counts.sparkSession, "product_name string, clients bigint"
                ),
                counts,
            )
        query_words = materialize(self._asks(counts))
        crowded_matches = (
            self.listed.filter(self._shards.is_crowded)
            .select(*_MATCH)
            .union(self._crowded())
        )
        crowded_reach = (
            query_words.join(crowded_matches, "word")
            .groupBy("product_name")
            .agg(count_distinct("query"))
        )
        remaining_counts = counts.join(
            materialize(query_words.selectExpr("query AS client_id").distinct()),
            "client_id",
            "left_anti",
        )
        return (
            self._shards.reach(query_words, self.listed).union(crowded_reach),
            remaining_counts,
        )

    def _asks(self, counts: DataFrame) -> DataFrame:
        """Return all words of the clients who searched for a broad word, in the schema :class:`TextShards` expects."""
        broad = self.broad.selectExpr("spelling AS word", "true AS is_broad")
        broad_clients = counts.join(broad, lower("spelling") == col("word")).selectExpr(
            "client_id AS query"
        )
        client_counts = counts.join(
            materialize(broad_clients.distinct()), equal_null("client_id", "query")
        )
        query_words = client_counts.groupBy(
            "query", lower("spelling").alias("word")
        ).agg(F.sum("times").alias("factor"))
        return query_words.join(broad, "word", "left").fillna({"is_broad": False})

    @cached_property
    def _shards(self) -> TextShards | None:
        return None if self.broad.isEmpty() else TextShards(_texts(self.products))

    def _crowded(self) -> DataFrame:
        return _find_keyword_matches(
            self.broad, _texts(self.products).filter(self._shards.is_crowded)
        ).select(*_MATCH)


def scores(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each client's score for every matching product name, from the output of :func:`word_counts`.

    Hits per client, word and name outnumber both inputs, so for large inputs they are aggregated in the task that
    produces them. Names are hash-partitioned into bands, and a client's word is routed only to bands where it matches.
    """
    counts = materialize_if_large(counts)
    client_words = materialize_if_large(_aggregate_by_word(counts))
    matches = materialize_if_large(keyword_matches(counts, products))
    if is_small(client_words) and is_small(matches):
        return _summed(
            fan_out(client_words, matches, "word", "client_id", "product_name")
        )

    num_bands = max(
        slice_count(counts.sparkSession), input_bytes(matches) // _BAND_BYTES
    )
    banded = matches.select(
        *_MATCH, pmod(F.hash("product_name"), num_bands).alias("band")
    )
    word_bands = materialize_if_large(
        banded.groupBy("word").agg(collect_set("band").alias("bands"))
    )
    routed = fan_out(client_words, word_bands, "word", "client_id", "bands").select(
        "client_id", "word", "spellings", "bands"
    )
    exploded = materialize(routed).withColumn("band", explode("bands")).drop("bands")
    return _summed(
        join_in_bands(exploded, banded, "word", "band", "client_id", num_bands),
        TASK_COLUMN,
    ).drop(TASK_COLUMN)


def recommend_per_client(
    counts: DataFrame, products: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return each client's top rows of :func:`scores`, with their ``rank``."""
    counts = materialize_if_large(counts)
    return KeywordMatches.of(counts, products).best(counts, limit)


def recommend_from_matches(
    counts: DataFrame,
    matches: DataFrame,
    limit: int = LIST_LENGTH,
    is_large: bool = False,
) -> DataFrame:
    """Compute :func:`recommend_per_client` from precomputed :func:`keyword_matches`."""
    candidates = contending_matches(
        _aggregate_by_word(counts),
        matches.select(*_MATCH),
        query="client_id",
        item="product_name",
        factor="searches",
        weight="match_count",
        limit=limit,
        is_large=is_large,
    )
    ranked = top_n_per_key(_summed(candidates), ["client_id"], _ranking_order(), limit)
    return ranked.select(
        "client_id", "rank", "product_name", "match_count", "matched_words", "word_hits"
    )


def get_top_scores_global(
    counts: DataFrame, products: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the first rows of :func:`scores`, ordered by client and then by score, with their ``position``.

    Every client with a match has at least one row, so only the first ``limit`` such clients need scoring.
    """
    counts = materialize_if_large(counts)
    client_words = _aggregate_by_word(counts)
    matches = materialize(keyword_matches(counts, products))
    matching = lookup(
        client_words,
        matches.select("word").distinct(),
        ["word"],
        ["client_id"],
        "left_semi",
    )
    first_clients = (
        matching.select("client_id").distinct().orderBy("client_id").limit(limit)
    )
    scored = _summed(
        fan_out(
            client_words.join(first_clients, "client_id"),
            matches,
            "word",
            "client_id",
            "product_name",
        )
    )
    return top_n(scored, ["client_id", *_ranking_order()], limit).select(
        "position", *scored.columns
    )


def build_recommendation_records(recommendations: DataFrame, topic: str) -> DataFrame:
    """Build one JSON record per recommendation, keyed by client for serving."""
    value = to_json_record(
        "client_id", "rank", "product_name", "match_count", "matched_words"
    )
    sorted_df = recommendations.sortWithinPartitions("client_id", "rank")
    return to_producer_records(
        sorted_df, topic, "client_id", value, order=None, ts=current_timestamp()
    )


def _texts(products: DataFrame) -> DataFrame:
    return products.filter("size(tags) > 0").select(
        "seq", col("name").alias("product_name"), "description", "tags"
    )


def _find_keyword_matches(counts: DataFrame, texts: DataFrame) -> DataFrame:
    words = counts.select(lower("spelling").alias("needle")).distinct()
    occurrences = with_occurrences(
        lowercase_texts(repartition_if_needed(texts)),
        concat_ws(" ", "description", "tags"),
        words,
        "seq",
    )
    tag_match_count = size(F.filter("tags", lambda tag: contains(tag, "needle")))
    positions = when(contains("description", "needle"), size("tags")).otherwise(
        col("in_tags")
    )
    return (
        occurrences.select("product_name", "description", "tags", inline("occurrences"))
        .withColumn("in_tags", tag_match_count)
        .withColumn("positions", positions)
        .groupBy(col("needle").alias("word"), "product_name")
        .agg(
            F.sum("positions").alias("match_count"),
            F.sum("in_tags").alias("tag_matches"),
            count_if(col("positions") > 0).alias("product_rows"),
        )
        .filter("match_count > 0")
    )


def _name_key() -> Column:
    return struct("product_name").alias("name")


def _filter_by_names(df: DataFrame, names: DataFrame) -> DataFrame:
    return df.select("*", _name_key()).join(names.select("name"), "name", "left_semi")


def _aggregate_by_word(counts: DataFrame) -> DataFrame:
    spellings = sort_array(collect_list(struct("spelling", "times")))
    by_word = counts.groupBy("client_id", lower("spelling").alias("word"))
    return by_word.agg(spellings.alias("spellings"), F.sum("times").alias("searches"))


def _summed(matches: DataFrame, *within: str) -> DataFrame:
    hits = matches.select("*", inline("spellings")).withColumn(
        "hits", expr("times * match_count")
    )
    by_spelling = sort_array(collect_list(struct("spelling", "hits")))
    return hits.groupBy("client_id", "product_name", *within).agg(
        F.sum("hits").alias("match_count"),
        by_spelling["spelling"].alias("matched_words"),
        by_spelling["hits"].alias("word_hits"),
    )


def _ranking_order() -> list[Column]:
    return [desc("match_count"), asc_nulls_last("product_name")]
