"""Tests for the persisted full-text index, using synthetic products with some deliberately malformed values."""

import json
from itertools import combinations
from pathlib import Path
from random import Random

import pytest

from stallflow.operators import postings
from stallflow.sources.tables import read_table_stream
from stallflow.streaming.text_index import TextIndex
from tests.brute_force.products import rank_top_hits
from tests.support import assert_same_rows, at, frame, intermediate_rows, power_cut


def records(products: list, first_offset: int = 0) -> list[tuple]:
    values = (
        json.dumps(product).encode() if isinstance(product, dict) else product
        for product in products
    )
    return [
        ("shop", 0, offset, at(0), 1, None, value)
        for offset, value in enumerate(values, first_offset)
    ]


def by_id(products: list) -> dict[str, dict]:
    return {
        f"shop+0+{offset}": product
        for offset, product in enumerate(products)
        if isinstance(product, dict)
    }


def search(spark, workspace, terms: list, limit: int = 10):
    return TextIndex(workspace).search(
        frame(spark, "search_term string", zip(terms)), limit
    )


def test_tiled_search_with_block_skipping_matches_brute_force(
    spark, inbox, workspace, as_if_huge, monkeypatch
):
    for name, value in {
        "_BLOCK_BITS": 2,
        "_SHARD_BITS": 5,
        "_BAND_QUERIES": 20,
    }.items():
        monkeypatch.setattr(postings, name, value)
    rng = Random(0)
    words = [f"слово{rank}" for rank in range(1, 40)]

    def make_text(max_words: int) -> str:
        return " ".join(
            rng.choices(
                words, [1 / rank for rank in range(1, 40)], k=rng.randint(0, max_words)
            )
        )

    products = [
        {
            "name": make_text(3).upper(),
            "tags": [make_text(1), 5, None],
            "brand": make_text(25),
        }
        for _ in range(300)
    ]
    products += [{"name": "same слово1", "product_id": "p"}] * 90 + [
        {},
        {"name": 7, "tags": "same"},
        b"{",
        b"",
        None,
    ]
    rng.shuffle(products)
    terms = [
        *(make_text(4) for _ in range(60)),
        "same",
        "Same, same!",
        "unknown",
        "?",
        None,
    ]
    for batch_idx in range(3):
        inbox.add(
            "topic_records", records(products)[batch_idx::3] + records(products)[:20]
        )
    index = TextIndex(workspace).run(
        read_table_stream(spark, inbox.path, "topic_records", batch_bytes=1)
    )
    assert_same_rows(
        search(spark, workspace, terms, 3), rank_top_hits(by_id(products), terms, 3)
    )
    assert_same_rows(index.quarantine().select("record_value"), [(b"{",), (b"",)])


def test_load_adds_only_new_postings_and_handles_crashes_and_replays(spark, workspace):
    products = [{"name": "red lamp"}, {"name": "red red chair"}, {"name": "lamp"}]
    first_df, second_df, third_df = (
        frame(spark, "topic_records", [record]) for record in records(products)
    )
    assert search(spark, workspace, ["red"]).isEmpty()
    TextIndex(workspace).load(first_df)
    with power_cut(after_writes=3):
        TextIndex(workspace).load(second_df)
    assert_same_rows(
        search(spark, workspace, ["red"]), rank_top_hits(by_id(products[:1]), ["red"])
    )

    index = TextIndex(workspace)
    index.load(third_df.union(first_df))
    files = set(Path(index.tables.path).rglob("*.parquet"))
    index.load(second_df)
    assert (
        set(Path(index.tables.path).rglob("*.parquet")) == files
        and index.documents().count() == 3
    )
    assert_same_rows(
        index.postings.read_batch(2).select("word", "holders"), [("lamp", 1)]
    )
    assert_same_rows(
        search(spark, workspace, ["red lamp"]),
        rank_top_hits(by_id(products), ["red lamp"]),
    )


def test_search_reads_only_buckets_containing_query_words(spark, workspace, as_if_huge):
    products = [{"name": f"lamp word{i}"} for i in range(30)]
    index = TextIndex(workspace)
    index.load(frame(spark, "topic_records", records(products)))
    (lamp_file,) = (
        index.postings.read()
        .filter("word = 'lamp'")
        .selectExpr("input_file_name()")
        .first()
    )
    other_files = [
        file
        for file in Path(index.postings.folder.path).rglob("*.parquet")
        if not lamp_file.endswith(str(file))
    ]
    # Corrupt the other files so the search fails unless they are pruned.
    for file in other_files:
        file.write_text("not Parquet")
    assert other_files
    assert_same_rows(
        search(spark, workspace, ["lamp"]), rank_top_hits(by_id(products), ["lamp"])
    )


def test_search_finds_documents_after_full_shards_of_malformed_records(
    spark, workspace, monkeypatch
):
    for name in ("_BLOCK_BITS", "_SHARD_BITS"):
        monkeypatch.setattr(postings, name, 2)
    TextIndex(workspace).load(
        frame(spark, "topic_records", records([*[b"{"] * 99, {"name": "lamp"}]))
    )
    assert_same_rows(
        search(spark, workspace, ["lamp"]).select("doc_id", "total_hits"),
        [("shop+0+99", 1)],
    )


@pytest.mark.parametrize("rare_holders", [0, 12])
def test_hits_and_ranks_are_exact_for_mixed_rare_and_common_words(
    spark, workspace, monkeypatch, rare_holders
):
    for name, value in {
        "_BLOCK_BITS": 2,
        "_SHARD_BITS": 4,
        "_RARE_HOLDERS": rare_holders,
    }.items():
        monkeypatch.setattr(postings, name, value)
    rng, ranks = Random(1), range(1, 120)

    def make_text(max_words: int) -> str:
        sampled_ranks = rng.choices(
            ranks, [1 / rank for rank in ranks], k=rng.randint(1, max_words)
        )
        return " ".join(f"word{rank}" for rank in sampled_ranks)

    products = [{"name": make_text(6)} for _ in range(400)]
    terms = [make_text(n) for n in (2, 4, 30) * 100]
    for batch_idx in range(2):
        TextIndex(workspace).load(
            frame(spark, "topic_records", records(products)[batch_idx::2])
        )
    assert_same_rows(
        search(spark, workspace, terms, 3), rank_top_hits(by_id(products), terms, 3)
    )


def test_common_word_hits_are_counted_once_across_queries(
    spark, workspace, monkeypatch
):
    for name in ("_BLOCK_BITS", "_SHARD_BITS"):
        monkeypatch.setattr(postings, name, 2)
    products = [{"name": f"{'lamp' if i % 9 else 'sofa'} model{i}"} for i in range(320)]
    terms = [f"lamp model{i}" for i in range(320)]
    TextIndex(workspace).load(frame(spark, "topic_records", records(products)))
    with intermediate_rows(spark) as row_counts:
        assert_same_rows(
            search(spark, workspace, terms, 2), rank_top_hits(by_id(products), terms, 2)
        )
    assert max(row_counts) <= 2 * len(terms)


def test_common_word_queries_do_not_materialize_results_per_shard(
    spark, workspace, monkeypatch
):
    for name, value in {"_BLOCK_BITS": 2, "_SHARD_BITS": 2, "_RARE_HOLDERS": 0}.items():
        monkeypatch.setattr(postings, name, value)
    rng = Random(2)
    words = [f"word{i}" for i in range(20)]
    products = [
        {"name": " ".join(rng.choices(words, k=rng.randint(1, 3)))} for _ in range(320)
    ]
    terms = list(map(" ".join, combinations(words, 2)))
    for batch_idx in range(2):
        TextIndex(workspace).load(
            frame(spark, "topic_records", records(products)[batch_idx::2])
        )
    with intermediate_rows(spark) as row_counts:
        assert_same_rows(
            search(spark, workspace, terms, 2), rank_top_hits(by_id(products), terms, 2)
        )
    assert max(row_counts) <= spark.sparkContext.defaultParallelism * len(terms)
