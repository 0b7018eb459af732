from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallflow.llm import substring_dedup
from stallflow.llm.batches import Texts
from stallflow.llm.bwt import merge, transform
from stallflow.llm.substring_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    sort_in_corpus_order,
    preserves_extra_columns,
    collect_rows,
)

SHARDS = st.lists(
    st.lists(st.text("ab\0", min_size=1, max_size=12), min_size=1, max_size=4),
    min_size=1,
    max_size=4,
)


@settings(deadline=None, database=None, derandomize=True)
@given(SHARDS, st.integers(1, 9), st.sampled_from([1, 4]))
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards, depth, stride):
    transforms, suffix_by_row = [], {}
    for strings in shards:
        bwt, rows = transform(Texts.of(pa.array(strings)))
        suffixes = [
            string[start : start + depth]
            for string in strings
            for start in range(len(string) + 1)
        ]
        suffix_by_row |= zip(
            (rows + sum(map(len, transforms))).tolist(), suffixes, strict=True
        )
        transforms.append(bwt)

    interleave, lcp = merge(transforms, depth, stride=stride)
    merged = [suffix_by_row[row] for row in interleave]
    assert np.array_equal(
        np.sort(interleave), np.arange(len(merged))
    ) and merged == sorted(merged)
    for previous, current, actual_lcp in zip(merged, merged[1:], lcp[1:]):
        expected_lcp = len(commonprefix([previous, current]))
        if previous != current or expected_lcp == depth:
            assert actual_lcp == expected_lcp


def make_docs_with_duplicate_passages() -> list:
    generator = TextGenerator()
    passage = generator.words(60)
    footer = generator.words(15)
    base_text = generator.words(300)
    texts = [
        f"{generator.words(20)} {passage} {generator.words(20)}" for _ in range(10)
    ]
    texts += [
        f"{generator.words(12)} {footer} {generator.words(12)}" for _ in range(120)
    ]
    texts += [generator.edited(base_text, edits) for edits in (0, 0, 1, 5, 20)]
    texts += [
        "a" * 5000,
        "a" * 99,
        "ab" * 70 + "c" + "ab" * 70,
        base_text[:60],
        base_text[60:120],
    ]
    texts += ["é" * 60, "è" + "é" * 49 + "è"]
    hundred_digits = "".join(map(str, range(10, 60)))
    texts += [f"<{hundred_digits}<", f">{hundred_digits}>", f"|{hundred_digits[:99]}|"]
    texts += [
        "".join(generator.random.choices("ab", [12, 1], k=600)) for _ in range(10)
    ]
    generator.random.shuffle(texts)
    duplicate_or_null_id_docs = [
        (9100, passage),
        (9100, f"{passage}!"),
        (None, base_text),
        *[(9101, generator.words(50))] * 9,
    ]
    return [*enumerate(texts), *EDGE_CASE_DOCS, *duplicate_or_null_id_docs]


def assert_equals_brute_force(spark, docs, window, **limits):
    rows = collect_rows(
        remove_repeated_substrings(make_corpus_df(spark, docs), window, **limits)
    )
    expected = brute_force.remove_duplicate_substrings(
        sort_in_corpus_order(make_corpus_df(spark, docs)), window
    )
    assert len(rows) == len(docs) and preserves_extra_columns(rows)
    for row in rows:
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        assert (row["kept_bytes"], spans) == expected[row["doc_id"], row["text"]]
        assert row["kept_text"] == row["kept_bytes"].decode(errors="replace")


@pytest.mark.parametrize("window", [100, 20])
def test_deduplication_matches_brute_force_with_skewed_anchors(spark, window):
    assert_equals_brute_force(
        spark, make_docs_with_duplicate_passages(), window, group_bytes=600
    )


def test_finds_duplicates_across_chunks_of_long_text(spark):
    long_text = TextGenerator(syllables="ba de ki lo mu ne ra so ti vu").words(170_000)
    chunk_boundary = 1 << 20
    assert_equals_brute_force(
        spark,
        [
            (1, long_text[chunk_boundary - 80 : chunk_boundary + 80]),
            (2, long_text + long_text[500:900]),
        ],
        100,
    )


def test_near_duplicate_among_exact_duplicates_matches_original_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_BUCKET_BYTES", 500)
    generator = TextGenerator()
    originals = [generator.words(400) for _ in range(3)]
    texts_by_partition = [
        originals,
        *([*[text] * 8, generator.edited(text, 10)] for text in originals),
    ]
    partitions = [
        list(enumerate(texts, 100 * partition_id))
        for partition_id, texts in enumerate(texts_by_partition)
    ]
    docs_df = (
        spark.sparkContext.parallelize(partitions, len(partitions))
        .flatMap(list)
        .toDF("doc_id long, text string")
    )

    rows = collect_rows(remove_repeated_substrings(docs_df))
    expected = brute_force.remove_duplicate_substrings(
        sort_in_corpus_order(docs_df), 100
    )
    assert len(rows) == len(expected)
    for row in rows:
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        assert (row["kept_bytes"], spans) == expected[row["doc_id"], row["text"]]
