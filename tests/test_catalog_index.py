"""Tests for the persisted catalog index, using synthetic products."""

import pytest

from stallflow.operators import postings
from stallflow.plans.search import product_search_ranked
from stallflow.sources.catalog_index import CatalogIndex
from tests.support import assert_same_rows, events, frame, intermediate_rows, power_cut

PRODUCTS = [
    {"product_id": "a", "name": "old lamp", "description": ""},
    {"product_id": "a", "name": "Red Lamp", "description": ""},
    {
        "product_id": "b",
        "name": "sofa",
        "tags": ["red", None],
        "description": "goes with a lamp",
    },
    {"name": "rod", "description": "a rod"},
    {"name": "rod", "description": "a rod"},
    {"product_id": "c"},
]


def test_interrupted_build_is_not_searchable_until_rerun(spark, workspace):
    index = CatalogIndex(workspace.tables / "index")
    products = frame(spark, "product_events", events(PRODUCTS))
    terms = frame(
        spark, "search_term string", zip(["red LAMP red", "old", "rod sofa", "?", None])
    )
    with power_cut(after_writes=2):
        index.build(products)
    with pytest.raises(FileNotFoundError):
        index.search(terms)
    result = (
        index.build(products)
        .search(terms, limit=2)
        .select("search_term", "rank", "seq", "matched_words")
    )
    lamp_hits = [("red LAMP red", 1, 2, 2), ("red LAMP red", 2, 3, 2)]
    rod_hits = [("rod sofa", 1, 3, 1), ("rod sofa", 2, 4, 1)]
    assert_same_rows(result, lamp_hits + rod_hits)


def test_index_is_reused_for_new_searches_and_rebuilt_for_new_banned_word(
    spark, inbox, workspace, tmp_path
):
    def run_search():
        return product_search_ranked(spark, inbox.path, workspace, limit=1).select(
            "search_term", "seq"
        )

    inbox.add("product_events", events(PRODUCTS))
    inbox.add("word_updates", [])
    inbox.add("search_requests", events([{"id_client": "ann", "word_search": "rod"}]))
    assert_same_rows(run_search(), [("rod", 4)])

    files_before = set((tmp_path / "workspace").rglob("*"))
    inbox.add(
        "search_requests", events([{"id_client": "ann", "word_search": "lamp"}], 2)
    )
    assert_same_rows(run_search(), [("rod", 4), ("lamp", 2)])
    assert set((tmp_path / "workspace").rglob("*")) == files_before

    inbox.add(
        "word_updates", events([{"word_list": "shop", "action": "ADD", "word": "rod"}])
    )
    assert_same_rows(run_search(), [("lamp", 2)])


def test_common_word_does_not_fan_out_every_term_to_every_shard(
    spark, workspace, monkeypatch
):
    for name, value in {"_BLOCK_BITS": 2, "_SHARD_BITS": 2}.items():
        monkeypatch.setattr(postings, name, value)
    names = {seq: f"lamp model{seq}" for seq in range(1, 321)}
    products = frame(
        spark, "product_events", events({"name": name} for name in names.values())
    )
    index = CatalogIndex(workspace.tables / "index").build(products)
    with intermediate_rows(spark) as row_counts:
        result = index.search(
            frame(spark, "search_term string", zip(names.values())), limit=2
        )
    expected = [
        row
        for seq, name in names.items()
        for row in [(name, 1, seq, 2), (name, 2, 1 + (seq == 1), 1)]
    ]
    assert_same_rows(
        result.select("search_term", "rank", "seq", "matched_words"), expected
    )
    assert max(row_counts) <= len(expected)
