from collections import Counter
from dataclasses import replace
from itertools import accumulate

from pyspark.sql.functions import col, lit, when

from stallflow.llm.mixing import Mixture, sample_mixture, allocate_source_budgets
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    preserves_extra_columns,
    collect_rows,
    table,
)


def test_reallocates_unused_budget_to_siblings_before_ancestors(spark):
    rows = [
        ("web", "en", "big", 9000),
        ("web", "en", "small", 10),
        ("web", "de", "plenty", 9000),
        ("web", "fr", "scarce", 25),
        ("web", "en", "banned", 9000),
        ("books", "en", "shelf", 300),
    ]
    sources_df = table(
        spark, rows, domain="string", lang="string", source="string", tokens="int64"
    )
    mixture = Mixture({"lang": {"en": 2}, "source": {"banned": 0}}, max_epochs=2)

    def compute_budgets(tokens: int) -> dict[str, int]:
        return dict(
            allocate_source_budgets(sources_df, replace(mixture, tokens=tokens))
            .select("source", "budget")
            .collect()
        )

    assert compute_budgets(1000) == {
        "shelf": 500,
        "scarce": 50,
        "plenty": 150,
        "small": 20,
        "big": 280,
    }
    assert compute_budgets(2001) == {
        "shelf": 600,
        "scarce": 50,
        "plenty": 450,
        "small": 20,
        "big": 881,
    }
    assert compute_budgets(10**9) == {
        source: 2 * tokens for *_, source, tokens in rows if source != "banned"
    }


def test_samples_each_source_in_epoch_order_until_budget_is_met(spark):
    generator = TextGenerator()
    docs = [
        (doc_id, generator.words(generator.random.randint(1, 40)))
        for doc_id in range(300)
    ]
    source_col = when(col("doc_id") % 10 == 1, "rare").when(
        col("doc_id") % 10 != 2, "common"
    )
    docs_df = make_corpus_df(spark, docs + EDGE_CASE_DOCS).withColumns(
        {"source": source_col, "lang": lit(None), "epoch": lit("old")}
    )
    mixture = Mixture({"source": {"unknown": 0.5}}, tokens=3500, max_epochs=3)

    all_rows = collect_rows(
        sample_mixture(docs_df.repartition(7), replace(mixture, tokens=10**9))
    )
    assert Counter(row["epoch"] for row in all_rows) == dict.fromkeys(
        range(3), len(docs + EDGE_CASE_DOCS) - 3
    )
    sampled_rows = collect_rows(sample_mixture(docs_df, mixture))
    for source, budget in {"rare": 1400, "common": 1400, None: 700}.items():
        candidates, selected = (
            sorted(
                (row["epoch"], row["draw"], row["n_tokens"])
                for row in rows
                if row["source"] == source
            )
            for rows in (all_rows, sampled_rows)
        )
        cutoff = next(
            row
            for row, cumulative_tokens in zip(
                candidates, accumulate(row[2] for row in candidates)
            )
            if cumulative_tokens >= budget
        )
        assert selected == [row for row in candidates if row <= cutoff]
    assert (
        preserves_extra_columns(sampled_rows)
        and len({row["draw"] for row in all_rows if row["doc_id"] == 0}) == 3
    )
