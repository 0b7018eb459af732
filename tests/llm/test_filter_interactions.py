import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from stallflow.llm import filter_interactions, queries, queries_sql
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_DOCS, TextGenerator, table
from tests.support import assert_same_rows


def run_audit(spark, rows, labels=(), **options):
    docs_df = table(spark, rows, doc_id="int64", source="string", text="string")
    extra_columns = (
        lit("extra").alias(name)
        for name in (*CONFLICTING_COLUMNS, "part", "failed", "good")
    )
    labels_df = table(spark, labels, doc_id="int64", quality="int32", toxic="int32")
    return filter_interactions.audit(
        docs_df.select("*", *extra_columns), labels_df, **options
    )


def apply_filter_permutations(
    rows: list[tuple], labels: list[tuple]
) -> Iterator[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} - {None} for index in (1, 2)
    )
    docs = [
        (math.inf if doc_id is None else doc_id, source or "", text or "")
        for doc_id, source, text in rows
    ]

    def get_failed_filters(doc_id: int, text: str) -> set[str]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": any(
                other_id < doc_id and other_text == text
                for other_id, _, other_text in docs
            ),
        }
        return {name for name, failed in checks.items() if failed}

    for partition in {source for _, source, _ in docs}:
        partition_docs = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, source, text in docs
            if source == partition
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = partition_docs
            for step, name in enumerate(order, 1):
                removed_ids = [
                    doc_id
                    for doc_id, failed_filters in remaining
                    if name in failed_filters
                ]
                remaining = [doc for doc in remaining if name not in doc[1]]
                failure_sets = [
                    failed_filters
                    for _, failed_filters in partition_docs
                    if name in failed_filters
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                )
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (name, (partition, order, step, *counts, *removed_by_label))
                )
                shapley[name] += len(removed_ids)
        yield from ((*row, shapley[name], name) for name, row in steps)


def test_audit_matches_brute_force_over_all_filter_orders(spark, either_size):
    generator, rows = TextGenerator(), []
    for bitmask in generator.random.choices(range(16), k=60):
        text = " ".join(
            [generator.words(20 if bitmask & 1 else 80)] * (2 if bitmask & 2 else 1)
        )
        text = (text.upper() if bitmask & 4 else text) + (" #" if bitmask & 8 else "")
        rows += [
            (len(rows) + i, generator.random.choice(["a", "b", None]), text)
            for i in range(1 + bitmask % 3)
        ]
    rows += [(500, "clean", generator.words(70)), (501, "", generator.words(100_000))]
    rows += [(doc_id, "odd", text) for doc_id, text in EDGE_CASE_DOCS] + [
        (None, "odd", "one"),
        (9007, "a", EDGE_CASE_DOCS[6][1]),
    ]
    labels = [
        (doc_id, doc_id % 2, [0, 1, None][doc_id % 3]) for doc_id in range(0, 100)
    ]
    labels += [
        (2, 1, 1),
        (2, 1, 1),
        (None, 1, 1),
        (9001, 1, None),
        (9007, None, 1),
        (77777, 1, 1),
    ]
    assert_same_rows(
        run_audit(spark, rows, labels), apply_filter_permutations(rows, labels)
    )


def test_supports_custom_filters_and_orders(spark):
    rows = [(1, "a", "x"), (2, "a", "x y"), (3, "a", "y"), (4, "a", "y"), (5, "a", "z")]
    filters = {"X": "array_contains(words, 'x')", "Y": "contains(text, 'y')"}
    steps_df = run_audit(spark, rows, filters=filters, orders=["YX"]).select(
        "filter", "kept", "redundant", "shapley"
    )
    assert_same_rows(steps_df, [("Y", 2, 0, 5), ("X", 1, 1, 3)])
    with pytest.raises(ValueError, match="no order"):
        run_audit(spark, rows, filters=filters, orders=["XX"])


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(run_audit(spark, []), [])


def test_audit_job_matches_reference_sql(spark, larger_tables):
    expected = larger_tables.query(queries_sql.FILTER_INTERACTION_AUDIT)
    assert_same_rows(
        queries.filter_interaction_audit(spark, larger_tables.path), expected
    )
