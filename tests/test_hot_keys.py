"""Tests that skew-aware operators split hot keys and return the same rows as plain windows and joins."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    inline,
    last,
    lead,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from stallflow.operators import ordered
from stallflow.operators.components import with_components
from stallflow.operators.skew import SLICE_COLUMN, fan_out, find_hot_keys, lookup
from stallflow.operators.substring import with_occurrences
from stallflow.operators.top_matches import contending_matches
from stallflow.settings import MIN_SLICE_ROWS, SMALL_INPUT_BYTES
from tests.expected import JOBS, assert_job_result
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    frame,
    collect_rows,
    spark_settings,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: about a third of the rows share one key, a third have a null key, and most tie on time."""
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"key{seq % 300}"]),
            rng.choice([5, 5, 5, seq]),
            seq,
            rng.choice([None] * 40 + [seq]),
        )
        for seq in range(3000)
    ]
    return frame(spark, "key string, time int, seq int, value int", rows)


def test_hot_key_is_split_into_balanced_slices_despite_tied_times(skewed, as_if_huge):
    sliced = find_hot_keys(skewed, ["key"], ["time", "seq"]).sliced(skewed)
    groups = collect_rows(sliced.groupBy("key", SLICE_COLUMN).count())
    assert max(group["count"] for group in groups) < 400
    assert {group["key"] for group in groups if group[SLICE_COLUMN] is not None} == {
        "hot",
        None,
    }


def test_small_inputs_are_not_sampled(skewed):
    assert find_hot_keys(skewed, ["key"], ["seq"]) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_plain_window_functions(skewed, as_if_huge, keys):
    window = Window.partitionBy(*keys).orderBy("time", "seq")
    result = ordered.running(
        skewed,
        keys,
        ["time", "seq"],
        total=ordered.total("value"),
        number=ordered.running_count(),
        greatest=ordered.greatest("value"),
        latest=ordered.latest("value"),
        previous=ordered.previous("value"),
        following=ordered.following("seq"),
    )
    expected = skewed.withColumns(
        {
            "total": zeroifnull(F.sum("value").over(window)),
            "number": row_number().over(window),
            "greatest": F.max("value").over(window),
            "latest": last("value", True).over(window),
            "previous": last("value", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "following": lead("seq").over(window),
        }
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = frame(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("key7", "c"), (None, "d")],
    )
    assert_same_rows(
        lookup(skewed, lookup_df, ["key"], ["seq"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_many_to_many_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    left = frame(
        spark,
        "key string, a int",
        [("hot" if i % 2 else str(i), i) for i in range(200)],
    )
    right = left.withColumnRenamed("a", "b")
    joined = fan_out(left, right, "key", "a", "b")
    assert_same_rows(joined, left.join(right, "key"))
    assert (
        max(
            row["count"]
            for row in collect_rows(joined.groupBy(spark_partition_id()).count())
        )
        < 2000
    )


def test_small_aggregate_of_large_input_is_broadcast(spark, skewed):
    key_counts = skewed.groupBy("key").count()
    with spark_settings(spark, LARGE_INPUT_CONF):
        joined = lookup(skewed, key_counts, ["key"], ["seq"])
    assert (
        "Exchange hashpartitioning"
        not in joined._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(joined, skewed.join(key_counts, "key", "left"))


def best(matches):
    scores = matches.groupBy("query", "item").agg(expr("sum(times * weight) AS score"))
    return ordered.top_n_per_key(
        scores, ["query"], [desc("score"), asc_nulls_last("item")], 4
    )


def get_top_k_candidates(query_terms, postings):
    return contending_matches(
        query_terms,
        postings,
        query="query",
        item="item",
        factor="times",
        weight="weight",
        limit=4,
    )


def test_queries_with_two_common_words_are_pruned_unless_posting_lists_are_disjoint(
    spark,
):
    rng = Random(4)
    weight_samplers = {"flat": lambda: 1, "steep": lambda: int(rng.paretovariate(1))}
    postings = [
        (f"{distribution}{i}", item, sample_weight())
        for distribution, sample_weight in weight_samplers.items()
        for i in range(2)
        for item in rng.sample(range(2000), 1800)
    ] + [(f"disjoint{item % 2}", item, 1) for item in range(2000)]
    distributions = [*weight_samplers, "disjoint"]
    query_terms = [
        (query, f"{distributions[query % 3]}{i}", rng.randint(1, 3))
        for query in range(60)
        for i in range(2)
    ]
    query_terms = frame(spark, "query int, word string, times int", query_terms)
    postings = frame(spark, "word string, item int, weight int", postings)

    with spark_settings(spark, {**LARGE_INPUT_CONF, MIN_SLICE_ROWS.name: 500}):
        pruned = get_top_k_candidates(query_terms, postings)
    assert_same_rows(best(pruned), best(query_terms.join(postings, "word")))
    for row in collect_rows(pruned.groupBy("query").count()):
        assert row["count"] <= (
            1004 if distributions[row["query"] % 3] == "disjoint" else 360
        )


def test_pruning_preserves_top_k_items_and_full_scores(spark, as_if_huge):
    rng = Random(2)
    items = [None, *map(str, range(60))]
    doc_freqs = {"common": 61, "frequent": 40, **{f"rare{i}": 3 for i in range(8)}}
    postings = [
        (word, item, rng.randint(1, 3))
        for word, doc_freq in doc_freqs.items()
        for item in rng.sample(items, doc_freq)
    ]
    query_terms = [
        (query, word, rng.randint(1, 3))
        for query in range(40)
        for word in set(rng.choices([*doc_freqs, "common", "common", "unknown"], k=3))
    ]
    query_terms = frame(spark, "query int, word string, times int", query_terms)
    postings = frame(spark, "word string, item string, weight int", postings)

    pruned = get_top_k_candidates(query_terms, postings)
    all_matches = query_terms.join(postings, "word")
    assert_same_rows(best(pruned), best(all_matches))
    assert pruned.count() < 0.75 * all_matches.count()


def test_prunes_many_medium_length_posting_lists(spark):
    rng = Random(5)
    items = [None, *(f"é{i}" for i in range(1500))]
    words = [f"word{i}" for i in range(60)]
    postings = [
        (word, item, int(rng.paretovariate(2)))
        for word in words
        for item in rng.sample(items, rng.choice([2, 16, 17, 100, 600]))
    ]
    query_terms = [
        (query, word, rng.randint(1, 3))
        for query in [None, *range(300)]
        for word in rng.sample([*words, "unknown", None], rng.choice([1, 2, 3, 6, 40]))
    ]
    query_terms = frame(spark, "query int, word string, times int", query_terms)
    postings = frame(
        spark, "word string, item string, weight int", [*postings, (None, "é1", 99)]
    )

    with spark_settings(
        spark, {SMALL_INPUT_BYTES.name: 0, MIN_SLICE_ROWS.name: MIN_SLICE_ROWS.default}
    ):
        pruned_few_shards = get_top_k_candidates(query_terms, postings)
    with spark_settings(spark, {SMALL_INPUT_BYTES.name: 0, MIN_SLICE_ROWS.name: 30}):
        pruned_many_shards = get_top_k_candidates(query_terms, postings)
    all_matches = query_terms.join(postings, "word")
    for pruned in (pruned_few_shards, pruned_many_shards):
        assert_same_rows(best(pruned), best(all_matches))
    assert pruned_few_shards.count() < 0.05 * all_matches.count()


@pytest.mark.parametrize("queries", [0, 30])
def test_returns_all_matches_when_posting_lists_are_short(spark, as_if_huge, queries):
    query_terms = frame(
        spark,
        "query int, word string, times int",
        [(query, "short", 1) for query in range(queries)],
    )
    postings = frame(
        spark,
        "word string, item int, weight int",
        [("short", item, 1) for item in range(queries // 10)],
    )
    assert_same_rows(
        get_top_k_candidates(query_terms, postings), query_terms.join(postings, "word")
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_recommender_spark_job_count_is_bounded_for_large_inputs(
    spark, tables, broadcast_limit
):
    sc = spark.sparkContext
    job_group = f"recommender {broadcast_limit}"
    conf = {SMALL_INPUT_BYTES.name: 0, MIN_SLICE_ROWS.name: 20}
    sc.setJobGroup(job_group, job_group)
    try:
        with spark_settings(
            spark, {**conf, "spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ):
            assert_job_result(
                "recommend_top_per_client",
                JOBS["recommend_top_per_client"](spark, tables.path),
                tables,
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) <= 45


def test_substring_search_matches_brute_force(spark, either_size):
    rng = Random(3)
    texts = [
        "".join(rng.choices("aб🙂 \n", [9, 9, 3, 1, 1], k=rng.randrange(60)))
        for _ in range(80)
    ]
    substrings = {
        text[start : start + rng.randint(1, 25)]
        for text in texts
        for start in range(0, len(text), 15)
    }
    needles = [
        needle
        for needle in substrings | {substring + "a" for substring in substrings}
        if needle.strip(" ")
    ]
    texts_df = frame(spark, "id int, text string", [*enumerate(texts), (-1, None)])
    result = with_occurrences(
        texts_df, col("text"), frame(spark, "needle string", zip(needles)), "id"
    )
    expected = [
        (text_id, needle)
        for text_id, text in enumerate(texts)
        for needle in needles
        if needle in text
    ]
    assert_same_rows(result.select("id", inline("occurrences")), expected)


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = [(node, node + 1) for node in range(299)] + [
        (300, node) for node in range(300, 400)
    ]
    labelled = with_components(
        frame(spark, "node int", zip(range(401))), frame(spark, "a int, b int", edges)
    )
    components = (
        labelled.groupBy("component").agg(F.min("node"), count("*")).drop("component")
    )
    assert_same_rows(components, [(0, 300), (300, 100), (400, 1)])


@pytest.mark.parametrize(
    "name",
    [
        "alert_group_messages",
        "allowed_products_per_search",
        "cdc_order_history",
        "chat_block_check",
        "chat_moderation_stream",
        "chat_release_on_unblock",
        "chat_word_commands",
        "moderation_report",
        "recommend_top_per_client",
        "search_feed_stream",
        "word_command_replay",
    ],
)
def test_job_results_on_large_input_code_path(spark, tables, as_if_huge, name):
    assert_job_result(name, JOBS[name](spark, tables.path), tables)
