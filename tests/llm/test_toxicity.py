"""Tests for the toxicity model. All insults used here are invented words."""

import numpy as np
import pyarrow as pa
import pytest

from stallflow.llm import kneser_ney, queries
from stallflow.llm.corpus import BROADCAST_ROWS
from stallflow.llm.kneser_ney import LIKELIHOODS, KneserNey, word_ids
from stallflow.llm.toxicity import ToxicityModel, with_toxicity
from stallflow.settings import SMALL_INPUT_BYTES
from tests.conftest import sample_tables
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    preserves_extra_columns,
    collect_rows,
    table,
)
from tests.support import assert_same_rows, intermediate_rows, spark_settings


def test_learns_toxic_words_and_phrases_but_ignores_duplicated_text(spark):
    generator = TextGenerator()
    duplicated_text = generator.words(40)

    def make_text(*phrases: str) -> str:
        return " ".join(f"{generator.words(15)} {phrase}" for phrase in phrases)

    toxic = [
        make_text(insult, insult) for insult in ["Grumph!", "soggy turnip"] * 30
    ] + [f"{duplicated_text} grumph grumph"] * 20
    non_toxic = [make_text(*words) for words in [("soggy", "turnip"), ("", "")] * 100]
    docs_df = make_corpus_df(spark, list(enumerate(toxic + non_toxic)))
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(280)] + [
        (0, None),
        (None, 1),
        (1, 1),
    ]
    model = ToxicityModel.fit(
        docs_df, table(spark, labels, doc_id="int64", toxic="int32")
    )

    texts = [
        make_text("“GRUMPH”"),
        make_text("soggy turnip"),
        make_text("turnip soggy"),
        duplicated_text,
        generator.words(50_000),
    ]
    rows = collect_rows(
        with_toxicity(
            make_corpus_df(spark, [*enumerate(texts), *EDGE_CASE_DOCS]), model
        )
    )
    assert [row["score"] >= 0.5 for row in rows] == [
        True,
        True,
        *[False] * (3 + len(EDGE_CASE_DOCS)),
    ]
    assert [row["score"] for row in rows[5:8]] == [0, 0, 0] and preserves_extra_columns(
        rows, "score"
    )

    vocabulary, _ = word_ids(
        pa.array([" ".join([*generator.vocabulary, "grumph soggy turnip"])])
    )
    for context_id in vocabulary[-4:]:
        totals = model.language_models.arrays.probabilities(
            np.full(len(vocabulary), context_id), vocabulary
        ).sum(axis=1)
        assert totals == pytest.approx([1, 1], abs=0.01)


@pytest.fixture(scope="module")
def inflected_model(spark):
    """Fit a model on toxic texts that each use a different inflection of one insult. Half also share a phrase."""
    generator = TextGenerator()
    suffixes = [f"{i} soggy turnip" if i % 2 else str(i) for i in range(60)]
    toxic = [
        f"{generator.words(10)} брюмф{suffix} {generator.words(10)}"
        for suffix in suffixes
    ]
    docs_df = make_corpus_df(
        spark, list(enumerate(toxic + [generator.words(20) for _ in range(200)]))
    )
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(260)]
    return ToxicityModel.fit(
        docs_df, table(spark, labels, doc_id="int64", toxic="int32")
    )


def test_detects_unseen_inflection_by_stem(spark, inflected_model):
    generator = TextGenerator(1)
    texts = [
        f"{generator.words(8)} {word} {generator.words(8)}"
        for word in ("Брюмфами", "брюмами", "unheard")
    ]
    rows = collect_rows(
        with_toxicity(make_corpus_df(spark, list(enumerate(texts))), inflected_model)
    )
    assert [row["score"] >= 0.5 for row in rows] == [True, False, False]


def test_join_fallback_matches_broadcast_scores(spark, inflected_model):
    generator = TextGenerator(2)
    texts = [
        f"{generator.words(size)} брюмфы soggy turnip {generator.words(5)}"
        for size in (0, 3, 40, 5000)
    ]
    docs_df = make_corpus_df(spark, [*enumerate(texts), *EDGE_CASE_DOCS])
    levels = collect_rows(
        inflected_model.language_models.entries.select("level").distinct()
    )
    assert {row["level"] for row in levels} == {
        "pair",
        "first",
        "word",
        "stem",
        "shared",
    }

    def to_score_matrix(rows: list[dict]) -> np.ndarray:
        sorted_rows = sorted(rows, key=lambda row: str(row["doc_id"]))
        return np.array(
            [[row[name] for name in (*LIKELIHOODS, "score")] for row in sorted_rows]
        )

    with spark_settings(spark, {BROADCAST_ROWS.name: 0}):
        joined_rows = collect_rows(with_toxicity(docs_df, inflected_model))
        assert with_toxicity(docs_df.limit(0), inflected_model).isEmpty()
    assert to_score_matrix(joined_rows) == pytest.approx(
        to_score_matrix(collect_rows(with_toxicity(docs_df, inflected_model)))
    )
    assert preserves_extra_columns(joined_rows, "score")


def test_vocabulary_over_broadcast_limit_does_not_materialize_bigram_rows(
    spark, inflected_model
):
    generator = TextGenerator(2)
    entries_df = inflected_model.language_models.entries
    texts = [
        f"{generator.words(size)} брюмфы soggy turnip {generator.words(5)}"
        for size in (0, 3, 40, 5000)
    ]
    docs_df = make_corpus_df(spark, [*enumerate(texts), *EDGE_CASE_DOCS])
    columns = ["doc_id", *LIKELIHOODS, "score"]
    expected = collect_rows(with_toxicity(docs_df, inflected_model).select(columns))
    for limit in (
        entries_df.count() - 1,
        entries_df.filter("level != 'shared'").count(),
    ):
        limits = {BROADCAST_ROWS.name: limit, SMALL_INPUT_BYTES.name: 0}
        with spark_settings(spark, limits), intermediate_rows(spark) as row_counts:
            assert_same_rows(
                with_toxicity(docs_df, inflected_model).select(columns), expected
            )
        assert max(row_counts) <= docs_df.count()


def test_partitioned_bigram_counting_fits_same_models_without_leaving_counts_on_disk(
    spark,
):
    generator = TextGenerator()
    rows = [
        (f"{generator.words(200)} {'soggy turnip' * (i < 30)}", i < 30)
        for i in range(150)
    ]
    train_df = table(spark, rows, text="string", label="bool")
    with spark_settings(spark, {SMALL_INPUT_BYTES.name: 1 << 30}):
        expected = collect_rows(KneserNey.fit(train_df).entries)
    with spark_settings(spark, {SMALL_INPUT_BYTES.name: 0}), intermediate_rows(
        spark
    ) as row_counts:
        assert_same_rows(KneserNey.fit(train_df).entries, expected)
    assert row_counts == [len(expected)]


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark):
    tables = sample_tables("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in tables.rows("labels")}
    rows = [
        row
        for row in collect_rows(queries.toxicity_scores(spark, tables.path))
        if row["held_out"]
    ]
    toxic_preds, non_toxic_preds = (
        [row["predicted"] for row in rows if labels.get(row["doc_id"]) == label]
        for label in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.85 and np.mean(non_toxic_preds) <= 0.01


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_ROWS.name: 0}], ids=["broadcast", "joined"]
)
def test_learns_benign_phrase_containing_insult_despite_class_imbalance(spark, limits):
    generator = TextGenerator()
    phrases = ["grumph"] * 100 + ["garden grumph"] * 150 + [""] * 650
    rows = [
        (f"{generator.words(10)} {phrase} {generator.words(10)}", phrase == "grumph")
        for phrase in phrases
    ]
    rows += [
        (f"{generator.words(10)} copied grumph {generator.words(10)}", False)
    ] * 150
    with spark_settings(spark, limits):
        models = KneserNey.fit(table(spark, rows, text="string", label="bool"))

    ids, _ = word_ids(pa.array(["garden grumph copied grumph"]))
    (benign_prob, duplicated_prob), (toxic_prob, _) = models.arrays.probabilities(
        ids[::2], ids[1::2]
    )
    assert benign_prob > 0.9 and duplicated_prob < 0.1 and toxic_prob < 0.1


def test_unseen_words_do_not_collide_with_known_words(inflected_model):
    ids, _ = word_ids(pa.array([f"{i:05x}q" for i in range(200_000)]))
    probabilities = inflected_model.language_models.arrays.probabilities(ids, ids)
    assert np.unique(probabilities, axis=1).shape == (2, 1) and probabilities.min() > 0


def test_words_with_same_stem_have_unique_ids():
    ids, _ = word_ids(pa.array([f"grumph{i}" for i in range(100_000)]))
    assert len(np.unique(ids)) == len(ids)
