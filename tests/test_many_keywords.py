"""Tests for text search when the keywords exceed the broadcast limit. Texts and keywords are synthetic."""

from pathlib import Path
from random import Random
from string import ascii_lowercase
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, inline

from stallflow.operators import substring
from stallflow.settings import MAX_BROADCAST_CHARS, SMALL_INPUT_BYTES
from tests.expected import JOBS, assert_job_result
from tests.support import Tables, assert_same_rows, events, frame, spark_settings

NUM_PRODUCTS = 200


@pytest.fixture
def shop(inbox: Tables) -> Tables:
    """Create products that each have a unique keyword among short filler words, and one client search per keyword."""
    rng = Random(0)

    def make_random_word(length: int) -> str:
        return "".join(rng.choices(ascii_lowercase, k=length))

    keywords = [make_random_word(9) for _ in range(NUM_PRODUCTS)]
    products = (
        {
            "name": keyword,
            "description": " ".join(
                [keyword, *(make_random_word(5) for _ in range(20))]
            ),
            "tags": [make_random_word(4)],
        }
        for keyword in keywords
    )
    searches = (
        {
            "endpoint": "/search",
            "body_client_id": str(client),
            "search_words": [keyword, keyword[1:].upper(), make_random_word(2)],
        }
        for client, keyword in enumerate(keywords)
    )
    inbox.add("product_events", events(products))
    inbox.add("api_requests", events(searches))
    inbox.add("word_updates", [])
    return inbox


def test_short_words_and_fragments_are_excluded_from_join(spark, shop):
    row_counts, original_lookup = [], substring.lookup

    def lookup_spy(df, *args):
        row_counts.append(df.count())
        return original_lookup(df, *args)

    with (
        patch.object(substring, "lookup", lookup_spy),
        spark_settings(spark, {MAX_BROADCAST_CHARS.name: 500}),
    ):
        assert_job_result(
            "lake_recommender", JOBS["lake_recommender"](spark, shop.path), shop
        )
    assert 0 < sum(row_counts) <= 5 * NUM_PRODUCTS


def test_initial_lake_load_writes_products_without_intermediate_copy(spark, shop):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        file_metadata = map(pq.read_metadata, Path(path).rglob("*.parquet"))
        row_counts.extend(
            metadata.num_rows
            for metadata in file_metadata
            if "description" in metadata.schema.names
        )

    with (
        patch.object(DataFrameWriter, "parquet", write_spy),
        spark_settings(spark, {SMALL_INPUT_BYTES.name: 0}),
    ):
        result = JOBS["lake_recommender"](spark, shop.path)
    assert_job_result("lake_recommender", result, shop)
    assert sum(row_counts) == NUM_PRODUCTS


@pytest.mark.parametrize("characters", [20, 300, 1500])
def test_all_matches_are_found_regardless_of_broadcast_limit(spark, characters):
    rng = Random(characters)
    texts = [
        "".join(rng.choices("aб🙂 \n", [9, 9, 3, 1, 1], k=rng.randrange(60)))
        for _ in range(80)
    ]
    substrings = sorted(
        {
            text[start : start + rng.randint(1, 25)]
            for text in texts
            for start in range(0, 60, 15)
        }
    )
    needles = [
        needle
        for needle in substrings
        + substrings[::7]
        + [substr + "a" for substr in substrings]
        if needle.strip(" ")
    ]
    texts_df = frame(spark, "id int, text string", [*enumerate(texts), (-1, None)])
    with (
        patch.object(
            substring, "_automaton_search", wraps=substring._automaton_search
        ) as search_spy,
        spark_settings(spark, {MAX_BROADCAST_CHARS.name: characters}),
    ):
        result = substring.with_occurrences(
            texts_df, col("text"), frame(spark, "needle string", zip(needles)), "id"
        )
    expected = [
        (text_id, needle)
        for text_id, text in enumerate(texts)
        for needle in needles
        if needle in text
    ]
    assert_same_rows(result.select("id", inline("occurrences")), expected)
    assert_same_rows(result.drop("occurrences"), texts_df)
    assert (
        0
        < sum(map(len, search_spy.call_args.args[1]["needle"].to_pylist()))
        <= characters
        < sum(map(len, needles))
    )
