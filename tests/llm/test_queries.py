"""Check jobs that produce exact results against brute-force implementations on the sample tables."""

from hashlib import sha256

from stallflow.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import Doc
from tests.support import Tables, assert_same_rows


def read_docs(
    tables: Tables, table_name: str = "documents", id_column: str = "doc_id"
) -> list[Doc]:
    return sorted((row[id_column], row["text"]) for row in tables.rows(table_name))


def test_near_duplicate_groups(spark, larger_tables):
    docs = read_docs(larger_tables)
    component_ids = brute_force.components(docs, 3, 85)
    expected = [
        (
            doc_id,
            len(brute_force.shingle_set(text, 3)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in docs
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, larger_tables.path), expected)


def test_repeated_substring_report(spark, larger_tables):
    expected = [
        (
            doc_id,
            n_bytes := len((text or "").encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (
            kept_bytes,
            spans,
        ) in brute_force.remove_duplicate_substrings(
            read_docs(larger_tables), 100
        ).items()
    ]
    assert_same_rows(
        queries.repeated_substring_report(spark, larger_tables.path), expected
    )


def test_benchmark_contamination(spark, larger_tables):
    docs = read_docs(larger_tables)
    contamination = brute_force.compute_contamination(
        [text for _, text in docs], read_docs(larger_tables, "benchmark", "item_id"), 10
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            sha256(",".join(items).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, text in docs
        for n_words, n_hit, items in [contamination[text]]
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, larger_tables.path), expected
    )
