import numpy as np
import pytest

from stallflow.llm import queries
from stallflow.llm.language_id import (
    BROADCAST_CELLS,
    LanguageModel,
    select_languages,
    with_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    preserves_extra_columns,
    collect_rows,
    table,
)
from tests.support import spark_settings


def test_estimates_language_shares_and_ignores_single_foreign_word(spark):
    generators = {
        "aa": TextGenerator(),
        "bb": TextGenerator(1, "sch ung eit ber ach"),
        "cc": TextGenerator(2, "да не ко ми ру"),
    }
    examples = [
        *((lang, generator.words(2000)) for lang, generator in generators.items()),
        (None, "unknown"),
        ("dd", None),
    ]
    model = LanguageModel.fit(table(spark, examples, lang="string", text="string"))
    mixtures = [
        {"bb": 30_000},
        {"aa": 70, "cc": 30},
        {"aa": 20, "bb": 30, "cc": 50},
        {"aa": 99, "bb": 1},
    ]
    texts = [
        " ".join(
            generators[lang].words(count).upper() for lang, count in mixture.items()
        )
        for mixture in mixtures
    ]

    rows = collect_rows(
        with_languages(
            make_corpus_df(
                spark, [*enumerate([*texts, "12 + 3 = 15 …"]), *EDGE_CASE_DOCS]
            ),
            model,
        )
    )
    expected_shares = [
        {"bb": 1},
        {"aa": 0.7, "cc": 0.3},
        {"aa": 0.2, "bb": 0.3, "cc": 0.5},
        {"aa": 1},
        {},
        {},
        {},
        {},
    ]
    assert [dict(row["language_shares"]) for row in rows[:8]] == [
        pytest.approx(share, abs=0.03) for share in expected_shares
    ]
    assert [row["lang_pred"] for row in rows[:8]] == [
        "bb",
        "aa",
        "cc",
        "aa",
        *["und"] * 4,
    ]
    assert {row["lang_pred"] for row in rows[8:]} <= generators.keys()
    assert all(
        (0 < row["score"] <= 1) == (row["lang_pred"] != "und") for row in rows
    ) and preserves_extra_columns(rows, "score")


def test_predicts_language_of_held_out_documents(spark, larger_tables):
    languages = {row["doc_id"]: row["lang"] for row in larger_tables.rows("documents")}
    rows = collect_rows(queries.document_languages(spark, larger_tables.path))
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_broadcast_and_join_predictions_match_for_hundreds_of_languages(spark):
    generators = {
        f"l{n:03d}": TextGenerator(n, f"{chr(0x4E00 + n)} {chr(0x6000 + n)}")
        for n in range(300)
    }
    examples = [(lang, generator.words(40)) for lang, generator in generators.items()]
    model = LanguageModel.fit(
        table(
            spark, [*examples, ("twin", examples[7][1])], lang="string", text="string"
        )
    )
    texts = [
        generators["l299"].words(5000),
        f"{generators['l000'].words(30)} {generators['l001'].words(70)}",
    ]
    docs_df = make_corpus_df(
        spark, [*enumerate([*texts, generators["l007"].words(20)]), *EDGE_CASE_DOCS]
    )

    def collect_predictions() -> list[dict]:
        return sorted(
            collect_rows(with_languages(docs_df, model)),
            key=lambda row: str(row["doc_id"]).rjust(9),
        )

    with spark_settings(spark, {BROADCAST_CELLS.name: 0}):
        joined = collect_predictions()
    broadcast = collect_predictions()
    assert [row["lang_pred"] for row in joined[:3]] == [
        "l299",
        "l001",
        "l007",
    ] and preserves_extra_columns(joined, "score")
    assert [row["lang_pred"] for row in joined] == [
        row["lang_pred"] for row in broadcast
    ]
    assert [row["score"] for row in joined] == pytest.approx(
        [row["score"] for row in broadcast], abs=1e-4
    )


def test_selected_shares_match_grid_search_likelihood():
    rng = np.random.default_rng(0)
    grid = np.linspace(0, 1, 1001)
    for n_words, share in [(3, 0.5), (40, 0.05), (200, 0.3), (2000, 0.9), (2000, 1)]:
        is_first_lang = rng.random(n_words) < share
        likelihoods = np.where(
            [is_first_lang, ~is_first_lang], 1, rng.uniform(0.001, 0.5, (2, n_words))
        )
        shares = np.append(
            grid, select_languages(likelihoods, np.array([n_words]), penalty=4)[0]
        )
        log_likelihoods = np.log(
            np.column_stack([shares, 1 - shares]) @ likelihoods
        ).sum(axis=1)
        penalised = log_likelihoods - 4 * np.log(n_words + 2) * (
            np.abs(shares - 0.5) < 0.5 - 1e-9
        )
        assert penalised[-1] >= penalised.max() - 0.25
