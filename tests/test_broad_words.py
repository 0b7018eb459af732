"""Tests for recommendations with low-selectivity search terms (syllables matching many products). Data is synthetic."""

from collections.abc import Iterator
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stallflow.settings import MIN_SLICE_ROWS, SMALL_INPUT_BYTES
from tests.expected import JOBS, assert_job_result
from tests.support import at, events, spark_settings

SYLLABLES = list(map("".join, product("bdkжл", "aeioяю")))
NUM_PRODUCTS = 3000
SEARCH_OFFSET_SECONDS = 5 * 86_400

# Materializing the syllable matches would produce about ten times this many (word, name) pairs.
MAX_ROWS = NUM_PRODUCTS


def make_skewed_catalog() -> list[dict]:
    """Generate products where a third have a null name, creating a hot key too large for a single shard."""
    random = Random(0)

    def random_text(num_syllables: int) -> str | None:
        return (
            "".join(random.choices(SYLLABLES, k=num_syllables)).title()
            if random.random() < 0.9
            else None
        )

    return events(
        {
            "name": f"Lamp {random.randrange(2500)}" if i % 3 else None,
            "description": random_text(20),
            "tags": random.sample(
                [random_text(2), random_text(3), random_text(1), f"m{i % 300}x"],
                random.randint(0, 4),
            ),
        }
        for i in range(NUM_PRODUCTS)
    )


def searches(seconds: int, first_seq: int) -> list[dict]:
    random = Random(first_seq)

    def random_search_words() -> list[str]:
        syllables = random.choices([*SYLLABLES, "BA", "Ля"], k=random.randint(0, 3))
        return syllables + [f"m{random.randrange(330)}x"] * random.randint(1, 9)

    requests = (
        {
            "body_client_id": str(random.randrange(25)),
            "search_words": random_search_words(),
        }
        for _ in range(40)
    )
    return events(
        ({"endpoint": "/search", "ts": at(seconds), **request} for request in requests),
        first_seq,
    )


@pytest.fixture
def written_rows(spark, monkeypatch) -> Iterator[list[int]]:
    """Force the large-input code paths and record the row count of every table written.

    The n-gram index is excluded because its size depends only on the indexed text, not on the search terms.
    """
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if "product_index" not in Path(path).parts:
            row_counts.append(
                sum(
                    pq.read_metadata(file).num_rows
                    for file in Path(path).rglob("*.parquet")
                )
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    with spark_settings(spark, {SMALL_INPUT_BYTES.name: 0, MIN_SLICE_ROWS.name: 300}):
        yield row_counts


def test_stream_does_not_materialize_syllable_matches_until_many_clients_search(
    spark, inbox, workspace, written_rows
):
    products = make_skewed_catalog()
    trending_searches = (
        {
            "endpoint": "/search",
            "body_client_id": str(client_id),
            "search_words": ["ba"],
        }
        for client_id in range(90)
    )
    for product_batch, request_batch in (products[:2400], searches(0, 1)), (
        products[2400:],
        events(trending_searches, 100),
    ):
        inbox.add("product_events", product_batch)
        inbox.add("api_requests", request_batch)
        assert_job_result(
            "recommendations_stream",
            JOBS["recommendations_stream"](spark, inbox.path, workspace),
            inbox,
        )
    assert 0 < max(written_rows) <= MAX_ROWS


def test_backtest_does_not_materialize_syllable_matches(spark, inbox, written_rows):
    inbox.add("product_events", make_skewed_catalog())
    inbox.add("api_requests", searches(0, 1) + searches(SEARCH_OFFSET_SECONDS, 100))
    assert_job_result(
        "recommendation_backtest",
        JOBS["recommendation_backtest"](spark, inbox.path),
        inbox,
    )
    assert 0 < max(written_rows) <= MAX_ROWS


def test_lake_recommender_does_not_materialize_syllable_matches(
    spark, inbox, written_rows
):
    inbox.add("product_events", make_skewed_catalog())
    inbox.add("api_requests", searches(0, 1))
    inbox.add("word_updates", [])
    assert_job_result(
        "lake_recommender", JOBS["lake_recommender"](spark, inbox.path), inbox
    )
    assert 0 < max(written_rows) <= MAX_ROWS
