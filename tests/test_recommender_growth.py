"""Tests for recommender scaling when all clients search for a word that all products contain. Data is synthetic."""

import pytest

from stallflow.operators import recommendations
from stallflow.operators.top_matches import contending_matches
from stallflow.settings import MIN_SLICE_ROWS, SMALL_INPUT_BYTES
from tests.expected import JOBS, assert_job_result
from tests.support import at, events, spark_settings

CLIENTS, PRODUCTS = 50, 400


@pytest.mark.parametrize(
    "name", ["recommendations_stream", "recommendation_backtest", "lake_recommender"]
)
def test_avoids_cartesian_product_of_clients_and_products(
    spark, inbox, monkeypatch, name
):
    searches = (
        {
            "endpoint": "/search",
            "body_client_id": str(client),
            "search_words": ["lamp", f"m{client}x"],
            "ts": at(time),
        }
        for client in range(CLIENTS)
        for time in (0, 5 * 86_400)
    )
    products = (
        {"name": f"Lamp {n}", "description": f"m{n}x", "tags": ["lamp"] * (1 + n % 3)}
        for n in range(PRODUCTS)
    )
    inbox.add("api_requests", events(searches))
    inbox.add("product_events", events(products))
    inbox.add("word_updates", [])
    row_counts = []

    def matches_spy(*args, **kwargs):
        matches = contending_matches(*args, **kwargs)
        row_counts.append(matches.count())
        return matches

    monkeypatch.setattr(recommendations, "contending_matches", matches_spy)
    with spark_settings(
        spark, {SMALL_INPUT_BYTES.name: 0, MIN_SLICE_ROWS.name: MIN_SLICE_ROWS.default}
    ):
        assert_job_result(name, JOBS[name](spark, inbox.path), inbox)
    assert 0 < sum(row_counts) < CLIENTS * PRODUCTS / 5
