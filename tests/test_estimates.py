"""Tests that sketches, rankings and ML models stay within their documented error bounds."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import numpy as np
import pytest

from stallflow.models.preferences import PreferenceModel
from stallflow.models.product_categories import CategoryModel, build_examples
from stallflow.models.segments import Segmentation
from stallflow.operators.search_sketches import (
    find_frequent_words,
    estimate_reach_between,
)
from stallflow.operators.word_graph import rank_words
from stallflow.plans import catalog, cdc, clients, recommendations, search
from tests.brute_force import cdc as cdc_model
from tests.brute_force import clients as client_model
from tests.brute_force.formats import sort_events
from tests.brute_force.moderation import allowed_products
from tests.support import assert_same_rows, events, frame, collect_rows, collect_values

SPLIT_TIME = datetime(2025, 1, 4, tzinfo=UTC)
INTERACTIONS_SCHEMA = "client_id string, category string, searches bigint"


def test_lag_percentiles_are_observed_values_within_rank_error(spark, tables):
    groups = cdc_model.compute_capture_lags(tables)
    result = collect_rows(cdc.cdc_lag_quantiles_approx(spark, tables.path))
    assert {(row["topic"], row["day"]) for row in result} == groups.keys()
    for row in result:
        lags = groups[row["topic"], row["day"]]
        assert (row["changes"], row["max_lag"]) == (len(lags), lags[-1])
        for column, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            ranks = [rank for rank, lag in enumerate(lags, 1) if lag == row[column]]
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= 0.005 * len(lags) + 1
            )


def test_reach_approximates_distinct_client_count(spark, larger_tables, workspace):
    groups = defaultdict(list)
    clients_in_range = defaultdict(set)
    for client, term, ts in client_model.accepted_searches(larger_tables):
        for key in ((ts.date(), term), (None, term), (ts.date(), None), (None, None)):
            groups[key].append(client)
        if date(2024, 12, 30) <= ts.date() <= date(2025, 1, 2):
            clients_in_range[term].add(client)
    result = collect_rows(
        search.search_reach_approx(spark, larger_tables.path, workspace)
    )
    assert len(result) == len(groups)
    for row in result:
        client_ids = groups[row["day"], row["search_term"]]
        assert row["searches"] == len(client_ids)
        assert row["reach"] == pytest.approx(len(set(client_ids)), rel=0.05, abs=1)

    estimates = collect_rows(
        estimate_reach_between(
            workspace.load("search_reach_sketches"),
            date(2024, 12, 30),
            date(2025, 1, 2),
        )
    )
    exact_reach = {
        term: len(client_ids) for term, client_ids in clients_in_range.items()
    }
    assert {row["search_term"]: row["reach"] for row in estimates} == pytest.approx(
        exact_reach, rel=0.05, abs=1
    )


def assert_frequency_estimates(result, searches):
    counts = Counter(word for words in searches for word in words)
    total, rows = counts.total(), collect_rows(result)
    assert {row["word"] for row in rows} >= {
        word for word, count in counts.items() if count >= 0.002 * total
    }
    for row in rows:
        assert row["total_words"] == total
        assert (
            counts[row["word"]]
            >= 0.001 * total
            >= abs(row["estimate"] - counts[row["word"]])
        )


def test_frequent_search_words(spark, tables):
    assert_frequency_estimates(
        recommendations.frequent_search_words_approx(spark, tables.path),
        client_model.searched_words(tables),
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_size(spark):
    searches = [
        [f"rare{i}", f"word{int(math.sqrt(i % 40_000))}"] for i in range(80_000)
    ]
    assert_frequency_estimates(
        find_frequent_words(frame(spark, "search_words array<string>", zip(searches))),
        searches,
    )


def test_word_pagerank_matches_reference_power_iteration(spark, tables):
    expected = client_model.compute_word_pagerank(tables)
    result = collect_rows(recommendations.search_word_rank(spark, tables.path))
    assert {row["word"]: row["neighbours"] for row in result} == {
        word: count for word, (count, _) in expected.items()
    }
    expected_scores = {word: score for word, (_, score) in expected.items()}
    assert {row["word"]: row["score"] for row in result} == pytest.approx(
        expected_scores, rel=0.001
    )


def test_neighbour_counts_are_exact_when_long_searches_overlap(spark):
    baskets = [
        range(0, 300),
        range(200, 450),
        range(0, 500, 3),
        range(440, 510),
        range(600, 601),
    ]
    searches = frame(
        spark,
        "seq bigint, search_words array<string>",
        enumerate([*map(str, basket)] for basket in baskets),
    )
    cooccurrences = {
        word: set().union(*(basket for basket in baskets if word in basket))
        for word in set().union(*baskets)
    }
    expected = [
        (str(word), len(cooccurring) - 1) for word, cooccurring in cooccurrences.items()
    ]
    assert_same_rows(
        rank_words(searches, damping=0.1).select("word", "neighbours"), expected
    )


def test_ranked_search_matches_brute_force_bm25(spark, tables, either_size):
    def tokenize(*texts):
        return re.findall(r"[^\W_]+", " ".join(filter(None, texts)).lower())

    latest_products = {
        (
            row["store_id"],
            row["seq"] if row["product_id"] is None else row["product_id"],
        ): row
        for row in sort_events(allowed_products(tables))
    }
    term_freqs = {
        row["seq"]: Counter(
            tokenize(row["name"]) * 3
            + tokenize(*row["tags"] or []) * 2
            + tokenize(row["description"])
        )
        for row in latest_products.values()
    }
    avg_doc_length = np.mean([freqs.total() for freqs in term_freqs.values()])
    postings = defaultdict(list)
    for seq, freqs in term_freqs.items():
        for word in freqs:
            postings[word].append(seq)

    expected = []
    for term in {term for _, term, _ in client_model.accepted_searches(tables)}:
        scores = Counter()
        for word in set(tokenize(term)):
            idf = math.log(
                1
                + (len(term_freqs) - len(postings[word]) + 0.5)
                / (len(postings[word]) + 0.5)
            )
            for seq in postings[word]:
                tf = term_freqs[seq][word]
                length_ratio = term_freqs[seq].total() / avg_doc_length
                scores[seq] += math.ceil(
                    1e6 * idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length_ratio))
                )
        top_seqs = sorted(scores, key=lambda seq: (-scores[seq], seq))[:10]
        expected += [
            (term, rank, seq, scores[seq] / 1e6) for rank, seq in enumerate(top_seqs, 1)
        ]
    assert_same_rows(
        search.product_search_ranked(spark, tables.path).select(
            "search_term", "rank", "seq", "score"
        ),
        expected,
    )


def test_preference_model_beats_popularity_baseline_on_holdout(
    spark, larger_tables, inbox, workspace
):
    seen, holdout_pairs = defaultdict(set), set()
    for client, category, ts in client_model.category_searches(larger_tables):
        if ts < SPLIT_TIME:
            seen[client].add(category)
        else:
            holdout_pairs.add((client, category))
    popularity = Counter(
        category for categories in seen.values() for category in categories
    )
    by_popularity = sorted(
        popularity, key=lambda category: (-popularity[category], category)
    )
    unseen = {
        client: [category for category in by_popularity if category not in seen[client]]
        for client in seen
    }
    test_pairs = {
        (client, category)
        for client, category in holdout_pairs
        if category in unseen.get(client, ())
    }
    popularity_hits = sum(
        category in unseen[client][:5] for client, category in test_pairs
    )

    result = collect_rows(
        clients.client_preference_model(spark, larger_tables.path, workspace)
    )
    recs_by_client = defaultdict(list)
    for row in sorted(result, key=lambda row: row["rank"]):
        recs_by_client[row["client_id"]].append(row)
    for client, candidates in unseen.items():
        assert [row["rank"] for row in recs_by_client[client]] == [1, 2, 3, 4, 5][
            : len(candidates)
        ]
        assert len(
            {row["category"] for row in recs_by_client[client]} & set(candidates)
        ) == len(recs_by_client[client])
        assert recs_by_client[client] == sorted(
            recs_by_client[client], key=lambda row: -row["score"]
        )
    model_hits = len(
        test_pairs & {(row["client_id"], row["category"]) for row in result}
    )
    assert model_hits >= 1.2 * popularity_hits
    assert_same_rows(
        workspace.load("preference_model_test"),
        [(len(test_pairs), model_hits, popularity_hits)],
    )

    assert_same_rows(
        PreferenceModel.load(workspace, "preference_model").recommend(page_size=25),
        result,
    )

    # Recommendations must not depend on holdout searches, row order or file layout.
    training_rows = [
        row
        for row in reversed(larger_tables.rows("search_requests"))
        if row["ts"] < SPLIT_TIME
    ]
    inbox.add("product_events", larger_tables.rows("product_events"))
    inbox.add("search_requests", training_rows[::2])
    inbox.add("search_requests", training_rows[1::2])
    assert_same_rows(clients.client_preference_model(spark, inbox.path), result)


def test_segments_are_compact_and_deterministic(spark, larger_tables, inbox, workspace):
    search_counts = defaultdict(Counter)
    for client, category, _ in client_model.category_searches(larger_tables):
        search_counts[client][category] += 1
    result = collect_rows(clients.client_segments(spark, larger_tables.path, workspace))
    totals = {
        client: counts.total()
        for client, counts in search_counts.items()
        if counts.total() >= 3
    }
    assert {row["client_id"]: row["searches"] for row in result} == totals

    categories = sorted(set().union(*search_counts.values()))
    profiles = np.array(
        [
            [
                search_counts[row["client_id"]][name] / row["searches"]
                for name in categories
            ]
            for row in result
        ]
    )
    segment_ids, labels = np.unique(
        [row["segment"] for row in result], return_inverse=True
    )
    centroids = np.array(
        [profiles[labels == index].mean(axis=0) for index in range(len(segment_ids))]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(labels)), labels]
    assert set(segment_ids) <= set(range(8))
    assert [row["distance"] for row in result] == pytest.approx(
        assigned_sq_distances, abs=1e-9
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.9
    assert (
        assigned_sq_distances.sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    segment_sizes = (
        workspace.load("segment_centres").select("segment", "clients").distinct()
    )
    assert_same_rows(segment_sizes, Counter(row["segment"] for row in result).items())

    inbox.add("product_events", larger_tables.rows("product_events"))
    inbox.add("search_requests", larger_tables.rows("search_requests")[::-1])
    assert_same_rows(clients.client_segments(spark, inbox.path), result)


def test_segmentation_distinguishes_high_cardinality_categories(spark):
    rows = [("browser", f"{i:04}", 1) for i in range(8192)]
    rows += [
        (f"{group}-{client}", f"{1024 * group:04}", 5)
        for group in range(8)
        for client in range(20)
    ]
    rows += [(f"{group}-0", "0001", 1) for group in range(8)]
    assignments = (
        Segmentation.fit(frame(spark, INTERACTIONS_SCHEMA, rows))
        .assignments()
        .filter("client_id != 'browser'")
    )
    assert (
        len(
            {(row["client_id"][0], row["segment"]) for row in collect_rows(assignments)}
        )
        == 8
    )
    assert len({row["segment"] for row in collect_rows(assignments)}) == 8


@pytest.mark.parametrize("categories", ["a", "aab"])
def test_one_segment_per_distinct_profile_when_fewer_profiles_than_segments(
    spark, categories
):
    rows = [(str(client), category, 3) for client, category in enumerate(categories)]
    assignments = Segmentation.fit(
        frame(spark, INTERACTIONS_SCHEMA, rows)
    ).assignments()
    assert set(
        collect_values(assignments, "segment", "distance", order_by="client_id")
    ) == {(segment, 0.0) for segment in range(len(set(categories)))}


def test_category_model_meets_accuracy_threshold_on_holdout(
    spark, larger_tables, workspace
):
    products = larger_tables.rows("product_events")
    labels = {
        row["seq"]: (row["category"] or "").strip().lower() or None for row in products
    }
    held_out = {
        row["seq"]: labels[row["seq"]]
        for row in products
        if row["ts"] >= SPLIT_TIME or not labels[row["seq"]]
    }
    result = collect_rows(
        catalog.product_category_model(spark, larger_tables.path, workspace)
    )
    assert {row["seq"]: row["label"] for row in result} == held_out
    assert {row["predicted"] for row in result} <= {
        label for seq, label in labels.items() if seq not in held_out
    }
    assert all(0 < row["confidence"] <= 1 for row in result)
    is_correct = [row["predicted"] == row["label"] for row in result if row["label"]]
    assert np.mean(is_correct) >= 0.9
    assert_same_rows(
        workspace.load("category_model_test"),
        [(len(is_correct), sum(is_correct) / len(is_correct))],
    )


def test_category_model_predicts_majority_class_for_unknown_words_and_null_when_untrained(
    spark,
):
    labelled_products = [
        {"name": "lamp", "category": " Home"},
        {"name": "sofa", "category": "home"},
        {"tags": ["Ball"], "category": "Toys"},
    ]
    training = build_examples(frame(spark, "product_events", events(labelled_products)))
    unlabelled = build_examples(
        frame(
            spark,
            "product_events",
            events([{"description": "a BALL"}, {"name": "kettle"}, {}]),
        )
    )
    assert collect_values(
        CategoryModel.fit(training).predict(unlabelled), "predicted"
    ) == ["toys", "home", "home"]
    untrained_model = CategoryModel.fit(training.limit(0))
    assert (
        collect_values(untrained_model.predict(unlabelled), "predicted", "confidence")
        == [(None, None)] * 3
    )
