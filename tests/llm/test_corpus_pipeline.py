import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from stallflow.llm import queries
from stallflow.llm.corpus import stored
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    preserves_extra_columns,
    collect_rows,
)


def test_each_stage_removes_only_expected_documents(spark, inbox):
    generator = TextGenerator()
    original = generator.words(300)
    footer = generator.words(12)
    question = generator.words(15)
    clean = [(doc_id, f"{generator.words(80)}\n{footer}") for doc_id in range(20)] + [
        (20, original),
        (20, original),
    ]
    low_quality = [
        (doc_id, generator.words(80).replace(" ", " ### "))
        for doc_id in range(100, 120)
    ]
    duplicate_or_contaminated = [
        (200, original),
        (201, generator.edited(original, 2)),
        (202, f"{generator.words(80)} {question}"),
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 100)}
        for doc_id, _ in clean + low_quality[:-2]
    ]
    inbox.add("labels", pa.Table.from_pylist(labels))
    inbox.add("benchmark", pa.table({"item_id": [1], "text": [question]}))
    docs_df = make_corpus_df(
        spark, clean + low_quality + duplicate_or_contaminated + EDGE_CASE_DOCS
    ).withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("web"),
            "n_chars": length("text").cast("long"),
        }
    )

    clean_ids = list(range(21))
    expected_ids_by_stage = [
        [*clean_ids, 20, 200, 201, 202],
        [*clean_ids, 20, 201, 202],
        [*clean_ids, 202],
        clean_ids,
        clean_ids,
    ]
    input_dtypes = docs_df.dtypes
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_dtypes
        rows = collect_rows(docs_df := stored(stage(spark, docs_df, inbox.path)))
        assert sorted(
            row["doc_id"] for row in rows
        ) == expected and preserves_extra_columns(rows)
    assert [row["doc_id"] for row in rows if footer in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_line_dedup_drops_near_duplicates_with_too_few_remaining_words(spark):
    generator = TextGenerator()
    lines = [generator.words(30) for _ in range(20)]
    texts = [
        lines,
        [f"{lines[0]} more", *lines[1:]],
        [f"{lines[0]} {lines[1]}", *lines[2:]],
    ]
    texts += [
        [lines[0], generator.words(49)],
        [lines[0], generator.words(50)],
        ["short from the start"],
    ]
    docs_df = make_corpus_df(spark, list(enumerate(map("\n".join, texts))))
    assert sorted(
        row["doc_id"]
        for row in collect_rows(
            corpus_pipeline.delete_repeated_lines(spark, docs_df, "")
        )
    ) == [0, 4, 5]


def test_downstream_stages_handle_null_empty_and_very_long_texts(spark, inbox):
    inbox.add(
        "benchmark",
        pa.table({"item_id": [1], "text": ["a question that no text holds"]}),
    )
    texts = [None, "", TextGenerator().words(200_000)]
    docs_df = make_corpus_df(spark, list(enumerate(texts))).selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source"
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert {
            row["text"] for row in collect_rows(stage(spark, docs_df, inbox.path))
        } == set(texts)
    assert texts[2] in {
        row["text"]
        for row in collect_rows(corpus_pipeline.mix_sources(spark, docs_df, inbox.path))
    }


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.benchmark_contamination,
        queries.document_languages,
        queries.document_licenses,
        queries.document_quality_scores,
        queries.documents_without_repeated_lines,
        queries.near_duplicate_groups,
        queries.quality_rule_verdicts,
        queries.repeated_substring_report,
        queries.toxicity_scores,
        queries.training_mixture,
    ],
)
def test_empty_tables_give_empty_results(spark, larger_tables, inbox, job):
    for name in ("documents", "labels", "benchmark"):
        inbox.add(name, larger_tables.arrow(name)[:0])
    assert job(spark, inbox.path).collect() == []
