import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from stallflow.llm import near_duplicates
from stallflow.llm.batches import to_binary_array
from stallflow.llm.chosen_path import ChosenPathForest
from stallflow.llm.linking import local_connected_components, connected_components
from stallflow.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_groups,
    remove_near_duplicates,
)
from stallflow.llm.shingles import ShingleSets
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    preserves_extra_columns,
    collect_rows,
    table,
)

TIGHT_LIMITS = {"leaf_size": 4, "block_shingles": 5_000, "links_per_task": 150}


def make_duplicate_clusters() -> list:
    """Build edited copies above and below the threshold, including a skewed cluster (a third of the rows) and a chain."""
    generator, texts = TextGenerator(), []
    for cluster_size in (90, 20, 8, *[2] * 40):
        base_text = generator.words(120)
        texts += [
            generator.edited(base_text, generator.random.randint(0, 5))
            for _ in range(cluster_size)
        ]
    texts.append(generator.words(120))
    for _ in range(25):
        texts.append(generator.edited(texts[-1], 2))
    long_text = generator.words(60_000)
    texts += [long_text, generator.edited(long_text, 50).upper().replace("É", "é")]
    # These share exactly 17 of 20 shingles.
    texts += [" ".join(f"w{index}" for index in range(count)) for count in (19, 22)]
    generator.random.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_DOCS,
        (9100, texts[0]),
        (9100, texts[1]),
        (None, texts[2]),
        (9101, None),
    ]


@pytest.mark.parametrize("limits", [{}, TIGHT_LIMITS], ids=["roomy", "crowded"])
def test_duplicate_groups_match_brute_force(spark, limits):
    docs = make_duplicate_clusters()
    groups_df = find_duplicate_groups(
        make_corpus_df(spark, docs),
        SimilarityConfig(shingle_words=3, percent=85, **limits),
    )
    component_ids = brute_force.components(docs, 3, 85)
    shingle_counts = [
        (doc_id, len(brute_force.shingle_set(text, 3))) for doc_id, text in docs
    ]
    expected = [
        (doc_id, count, component_ids.get(doc_id), component_ids.get(doc_id) == doc_id)
        for doc_id, count in shingle_counts
    ]
    assert sorted(map(tuple, groups_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_templated_pages_avoid_all_pairs_comparison_without_missing_duplicates(spark):
    generator = TextGenerator()
    template = generator.words(130)
    pages = [f"{template} {generator.words(20)}" for _ in range(400)]
    docs = list(enumerate([*pages, *(f"{page} more" for page in pages[:5])]))
    with patch.object(
        near_duplicates, "_confirm", wraps=near_duplicates._confirm
    ) as confirm_spy:
        groups_df = find_duplicate_groups(
            make_corpus_df(spark, docs),
            SimilarityConfig(3, 85, leaf_size=16, block_shingles=5_000),
        )
    assert {
        row.doc_id: row.component_id for row in groups_df.collect()
    } == brute_force.components(docs, 3, 85)
    # With about 40 blocks, comparing all block pairs would shuffle each page 40 times.
    assert confirm_spy.call_count == 2 and confirm_spy.call_args.args[
        0
    ].count() <= 2 * len(docs)


def test_default_forest_finds_all_pairs_at_threshold(spark):
    texts = [
        " ".join(f"{pair}.{word}" for word in range(size))
        for pair in range(1500)
        for size in (44, 54)
    ]
    groups_df = find_duplicate_groups(make_corpus_df(spark, list(enumerate(texts))))
    assert all(row.component_id == row.doc_id // 2 * 2 for row in groups_df.collect())


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    generator = TextGenerator()
    text = generator.words(200)
    docs = [
        (3, generator.edited(text, 1)),
        (2, text),
        (4, generator.edited(text, 40)),
        *EDGE_CASE_DOCS,
        (None, text),
    ]
    rows = collect_rows(remove_near_duplicates(make_corpus_df(spark, docs)))
    expected = {doc for doc in docs if doc[0] not in (3, 9005)}
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert preserves_extra_columns(rows)


def test_pairs_at_threshold_share_max_depth_node_with_target_recall():
    forest = ChosenPathForest(similarity=0.8, sets=300_000, recall=0.95)
    n_pairs = 400
    word_ranges = range(90), range(10, 100)
    texts = [
        " ".join(f"{pair}.{word}" for word in word_range)
        for pair in range(n_pairs)
        for word_range in word_ranges
    ]
    signatures = to_binary_array(ShingleSets.of(pa.array(texts), 1).signatures())
    roots = [list(range(forest.trees()))] * len(texts)
    sets = pa.record_batch(
        {"set": range(2 * n_pairs), "signature": signatures, "nodes": roots}
    )
    *_, deepest_level = forest.descendants(sets, forest.depth())
    memberships = set(
        zip(deepest_level["set"].to_pylist(), deepest_level["node"].to_pylist())
    )
    assert (
        len(
            {
                set_id // 2
                for set_id, node in memberships
                if (set_id ^ 1, node) in memberships
            }
        )
        >= 0.9 * n_pairs
    )


def test_connected_components_label_chains_and_stars_with_min_id(spark):
    ids = random.Random(2).sample(range(120), 120)
    edges = [
        *zip(ids[:40], ids[1:41]),
        *((ids[41], leaf) for leaf in ids[42:100]),
        (ids[100], ids[101]),
    ]
    expected = {
        doc: min(group)
        for group in (ids[:41], ids[41:100], ids[100:102])
        for doc in group
    }
    edges_df = table(
        spark,
        [(max(edge), min(edge)) for edge in edges * 2],
        doc="int64",
        parent="int64",
    )
    parents = connected_components(edges_df, links_per_task=20).collect()
    assert sorted(map(tuple, parents)) == sorted(
        (doc, min_id) for doc, min_id in expected.items() if doc != min_id
    )
    assert local_connected_components(120, *np.array(edges).T).tolist() == [
        expected.get(doc, doc) for doc in range(120)
    ]
