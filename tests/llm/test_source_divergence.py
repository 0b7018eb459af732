import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col, lit

from stallflow.llm import queries, queries_sql, source_divergence
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_DOCS, TextGenerator, table
from tests.support import assert_same_rows


def documents(spark, rows):
    docs_df = table(spark, rows, lang="string", source="string", text="string")
    return docs_df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, "term", "p", "total")
        ),
    )


def brute_force_divergence(
    rows: list[tuple], min_documents: int, top_terms: int
) -> Iterator[tuple]:
    term_counts = defaultdict(Counter)
    doc_freq = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [
            term.encode().lower()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        term_counts[lang or "", source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))

    def compute_smoothed_shares(lang: str, counts: Counter) -> dict[bytes, int]:
        smoothed = {
            term: counts[term] + 2
            for term, n_docs in doc_freq[lang].items()
            if n_docs >= min_documents
        }
        total = sum(smoothed.values())
        return {term: 1 + 10**9 * value // total for term, value in smoothed.items()}

    def compute_term_divergences(p: dict, q: dict) -> dict[bytes, int]:
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    for (lang, source), source_counts in term_counts.items():
        counts_by_source = {
            name: counts
            for (language, name), counts in term_counts.items()
            if language == lang
        }
        p, q = compute_smoothed_shares(lang, source_counts), compute_smoothed_shares(
            lang, sum(counts_by_source.values(), Counter())
        )
        del counts_by_source[source]
        pairs = {
            name.encode(): sum(
                compute_term_divergences(
                    p, compute_smoothed_shares(lang, counts)
                ).values()
            )
            for name, counts in counts_by_source.items()
        }
        terms = {
            term: divergence
            for term, divergence in compute_term_divergences(p, q).items()
            if source_counts[term] and p[term] > q[term]
        }
        for part, values, limit in (("pair", pairs, None), ("term", terms, top_terms)):
            for rank, item in enumerate(
                sorted(values, key=lambda item: (-values[item], item))[:limit], 1
            ):
                yield lang, source, part, item.decode(), values[item], rank


@pytest.mark.parametrize("in_tiles", [False, True])
def test_audit_matches_brute_force(spark, request, monkeypatch, in_tiles):
    if in_tiles:
        request.getfixturevalue("as_if_huge")
        for name, value in {
            "_BAND_SOURCES": 2,
            "_SHARD_TERMS": 40,
            "_HELD_COUNTS": 100,
        }.items():
            monkeypatch.setattr(source_divergence, name, value)
    generators = [
        TextGenerator(seed, syllables)
        for seed, syllables in enumerate(["ba de ki", "ba DE lo né", "ki 😀 ～ lo"])
    ]
    rows = [
        ("xx", f"source{n % 7}", generators[n % 7 % 3].words(5 + n % 40))
        for n in range(150)
    ]
    rows += [
        ("xx", "long", generators[1].words(60_000)),
        ("xx", "no terms", "12 + 3"),
        ("xx", None, "Ba_ba2BA-dede"),
    ]
    rows += [
        ("rare", "a", "each term"),
        ("rare", "b", "occurs once"),
        ("lone", "a", "só Só SÓ"),
    ] + [rows[0]] * 3
    rows += [
        (lang, source, text)
        for _, text in EDGE_CASE_DOCS
        for lang, source in ((None, None), ("", "b"), (None, "b"))
    ]
    audit_df = source_divergence.audit(
        documents(spark, rows), min_documents=3, top_terms=5
    )
    assert_same_rows(audit_df, brute_force_divergence(rows, 3, 5))


def test_smoothed_share_is_exact_beyond_64_bits(spark):
    counts_df = spark.range(1).selectExpr(
        "70000000000001L AS count", "900000000000007L AS total", "1000L AS n_terms"
    )
    (share,) = counts_df.select(
        source_divergence._smoothed_share(col("count"), "total")
    ).first()
    assert share == 1 + 10**9 * 70000000000003 // 900000000002007


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(source_divergence.audit(documents(spark, [])), [])


def test_job_matches_reference_sql(spark, larger_tables):
    expected = larger_tables.query(queries_sql.SOURCE_DIVERGENCE_AUDIT)
    assert_same_rows(
        queries.source_divergence_audit(spark, larger_tables.path), expected
    )
