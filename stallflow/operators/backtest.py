"""Backtest keyword recommendations against subsequent searches."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
    lower,
    struct,
    zeroifnull,
)

from stallflow.operators.recommendations import LIST_LENGTH, KeywordMatches, word_counts
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import fan_out, lookup
from stallflow.sources.scratch import materialize


def outcomes(
    searches: DataFrame,
    products: DataFrame,
    split_time: datetime,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Evaluate recommendations built from data before ``split_time``, for each client who searched at or after it.

    ``hits`` counts the client's recommended product names that match one of its ``later_words``. ``popular_hits`` is
    the same count for the popularity baseline: the names that match the most clients. ``covered_words`` counts the
    later words that match one of the client's recommended names.
    """
    is_train = col("ts") < lit(split_time)
    train_counts_df = materialize(word_counts(searches.filter(is_train)))
    test_words_df = materialize(
        _distinct_words(word_counts(searches.filter(~is_train)))
    )
    all_words_df = train_counts_df.select("client_id", "spelling").union(test_words_df)
    matches = KeywordMatches.of(all_words_df, products.filter(is_train))
    matches = replace(matches, listed=materialize(matches.listed))
    recommendations_df = materialize(
        matches.best(train_counts_df, limit).select("client_id", "rank", "product_name")
    )

    # Wrap the name in a struct to make the join key null-safe.
    name_key = struct("product_name").alias("name")
    pairs_df = materialize_if_large(
        lookup(
            test_words_df,
            recommendations_df.select("client_id", "rank", name_key),
            ["client_id"],
            ["word"],
            "inner",
        )
    )
    client_hits = lookup(
        pairs_df, matches.finds(pairs_df), ["word", "name"], ["client_id"], "left_semi"
    ).groupBy("client_id")
    client_hits = client_hits.agg(
        count_distinct("rank").alias("hits"),
        F.min("rank").alias("first_hit_rank"),
        count_distinct("word").alias("covered_words"),
    )
    popular_matches_df = matches.in_names(
        _top_product_names(train_counts_df, matches, limit)
    )
    popular_hits_df = lookup(
        test_words_df,
        materialize(popular_matches_df.select("word", name_key)),
        ["word"],
        ["client_id"],
        "inner",
    )
    count_cols = ("recommended", "hits", "popular_hits")
    return (
        test_words_df.groupBy("client_id")
        .agg(count("*").alias("later_words"))
        .join(
            recommendations_df.groupBy("client_id").agg(
                count("*").alias("recommended")
            ),
            "client_id",
            "left",
        )
        .join(client_hits, "client_id", "left")
        .join(
            popular_hits_df.groupBy("client_id").agg(
                count_distinct("name").alias("popular_hits")
            ),
            "client_id",
            "left",
        )
        .select(
            *("client_id", "later_words"),
            *(
                zeroifnull(col_name).cast("int").alias(col_name)
                for col_name in count_cols
            ),
            "first_hit_rank",
            zeroifnull("covered_words").alias("covered_words"),
        )
    )


def compute_hit_rates(client_outcomes: DataFrame) -> DataFrame:
    """Compute the share of clients in :func:`outcomes` with a hit, for the recommendations and for the baseline."""
    return client_outcomes.selectExpr(
        "count(*) AS clients",
        "avg(int(hits > 0)) AS hit_rate",
        "avg(int(popular_hits > 0)) AS popular_hit_rate",
    )


def _distinct_words(counts: DataFrame) -> DataFrame:
    return counts.select("client_id", lower("spelling").alias("word")).distinct()


def _top_product_names(
    counts: DataFrame, matches: KeywordMatches, limit: int
) -> DataFrame:
    """Return the top ``limit`` product names (``name``) by number of matching clients.

    Clients with a broad word are counted exactly in ``known``. For the remaining clients, the sum of a name's per-word
    client counts is an upper bound. The top names by this bound are counted exactly, and the minimum of those counts
    prunes every name with a smaller bound, so most client-name pairs are never generated.
    """
    name_key = struct("product_name").alias("name")
    known_reach_df, remaining_counts_df = matches.reach(counts)
    client_words_df = materialize_if_large(_distinct_words(remaining_counts_df))

    def count_clients(names_df: DataFrame) -> DataFrame:
        names_df = materialize(names_df)
        name_words_df = materialize_if_large(
            matches.listed.select("word", name_key).join(names_df, "name", "left_semi")
        )
        clients_by_name = fan_out(
            client_words_df, name_words_df, "word", "client_id", "name"
        ).groupBy("name")
        client_counts_df = names_df.join(
            clients_by_name.agg(count_distinct("client_id").alias("more")),
            "name",
            "left",
        )
        return client_counts_df.select(
            "name", (col("known") + zeroifnull("more")).alias("clients")
        )

    word_reach_df = lookup(
        matches.listed,
        client_words_df.groupBy("word").count(),
        ["word"],
        ["product_name"],
        "inner",
    )
    partial_counts_df = word_reach_df.select(
        name_key, lit(0).alias("known"), "count"
    ).union(known_reach_df.select(name_key, "clients", "clients"))
    upper_bounds_df = materialize(
        partial_counts_df.groupBy("name").agg(
            F.sum("known").alias("known"), F.sum("count").alias("bound")
        )
    )
    (min_clients,) = (
        count_clients(upper_bounds_df.orderBy(desc("bound"), "name").limit(limit))
        .agg(F.min("clients"))
        .first()
    )
    candidates_df = count_clients(
        upper_bounds_df.filter(col("bound") >= lit(min_clients))
    )
    return candidates_df.orderBy(
        desc("clients"), asc_nulls_last("name.product_name")
    ).limit(limit)
