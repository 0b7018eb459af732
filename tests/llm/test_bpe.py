import random
import struct
from hashlib import sha256

import pytest

from stallflow.llm import bpe, queries
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    preserves_extra_columns,
    collect_rows,
)
from tests.support import assert_same_rows, frame, spark_settings

# Fragments with context-dependent tokenization: contractions, combining marks, whitespace, casing and special tokens.
EDGE_CASE_FRAGMENTS = [
    *(
        "it",
        "Word",
        "'s",
        "'LL",
        "'",
        ".",
        ",",
        "?!",
        "7",
        "42",
        "²",
        "e",
        "\u0301",
        "\u0338",
        "<",
        "=",
        "İ",
        "ΟΔΟΣ",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u180e",
        "\u2000",
        "\u200b",
        "\u3000",
    ),
    *(
        "\x00",
        "😀",
        "漢字",
        "하",
        "\u11ab",
        "слово",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def make_edge_case_docs() -> list[tuple]:
    rng, generator = random.Random(0), TextGenerator()
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(1500)
    ]
    texts += [generator.words(300_000), "ab" * 20_000, *[generator.words(40)] * 50]
    return [*enumerate(texts), *EDGE_CASE_DOCS, (9004, "another text under a used id")]


@pytest.mark.parametrize(
    ("name", "common_bytes"),
    [
        ("word_bpe_49k.json", 0),
        ("word_bpe_49k.json", 1 << 24),
        ("byte_bpe_50k.json", 40_000),
    ],
)
def test_encode_and_decode_match_reference_tokenizer(spark, name, common_bytes):
    vocabulary = bpe.Vocabulary.load(name)
    docs = make_edge_case_docs()
    with spark_settings(spark, {bpe.COMMON_WORD_BYTES.name: common_bytes}):
        encoded_df = bpe.encode(
            make_corpus_df(spark, docs).selectExpr("*", "text AS copy"), vocabulary
        )
        rows = collect_rows(
            bpe.decode(encoded_df, vocabulary).withColumnRenamed("copy", "text")
        )
    tokenizer = vocabulary.tokenizer
    assert_same_rows([(row["doc_id"], row["text"]) for row in rows], docs)
    assert preserves_extra_columns(rows)
    for row in rows:
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)
        assert name.startswith("word") or row["decoded"] == (row["text"] or "")


def test_each_distinct_word_has_one_row(spark):
    words_df = bpe.build_word_table(
        make_corpus_df(spark, [(1, "a cat, a cat"), (2, "a cat")]),
        bpe.Vocabulary.load("word_bpe_49k.json"),
    )
    assert_same_rows(words_df.drop("ids"), [("a", 2), (" cat", 3), (",", 1), (" a", 1)])


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    vocabulary = bpe.Vocabulary.load("byte_bpe_50k.json")
    partial_emoji_ids = vocabulary.tokenizer.encode("😀").ids[:1]
    df = frame(
        spark,
        "ids array<int>",
        [([64, None, -3, 10**6, 65],), (None,), ([],), (partial_emoji_ids,)],
    )
    assert [row["decoded"] for row in collect_rows(bpe.decode(df, vocabulary))] == [
        "ab",
        "",
        "",
        "\ufffd",
    ]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, docs):
    vocabulary = bpe.Vocabulary.load("word_bpe_49k.json")
    decoded_df = bpe.decode(
        bpe.encode(make_corpus_df(spark, docs), vocabulary), vocabulary
    )
    assert_same_rows(decoded_df.select("ids", "decoded"), [([], "")] * len(docs))
    round_trip_df = bpe.round_trip(make_corpus_df(spark, docs), vocabulary)
    assert_same_rows(
        round_trip_df.select("token_bytes", "decoded", "result"),
        [(b"", "", "extra")] * len(docs),
    )


def test_round_trip_job_digests_match_reference_tokenizer(spark, larger_tables):
    tokenizer = bpe.Vocabulary.load("word_bpe_49k.json").tokenizer
    expected = []
    for row in larger_tables.rows("documents"):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, larger_tables.path), expected)
