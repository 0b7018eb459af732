import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from stallflow.llm import queries
from stallflow.llm.logistic import Logistic
from stallflow.llm.quality_rules import (
    BASE_RULE,
    Condition,
    Rule,
    sequential_covering,
    apply_quality_rules,
)
from stallflow.llm.site_quality import (
    TextClassifier,
    parse_host_and_path,
    compute_quality_scores,
)
from stallflow.llm.text_statistics import FEATURES
from stallflow.llm.word_evidence import WORD_EVIDENCE, WordWeights
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    preserves_extra_columns,
    collect_rows,
    table,
)


def test_statistics_match_brute_force_and_rules_apply_in_order(spark):
    generator = TextGenerator()
    unique_words = [f"w{index}" for index in range(50)]
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[:49]),
        " ".join(["x"] * 25 + unique_words[:25]),
        " ".join(["x"] * 26 + unique_words[:25]),
        "#! ".join(unique_words),
        "! ".join(unique_words),
        "a b c\n\na b c\n \n \na b c \r\nd",
        generator.words(40_000),
    ]
    rules = [
        Rule((Condition(name, True, 0.5),))
        for name in ("symbols_per_word", "exclamations_per_word")
    ]
    rows = collect_rows(
        apply_quality_rules(
            make_corpus_df(spark, [*enumerate(texts), *EDGE_CASE_DOCS]), rules
        )
    )
    assert all(
        row.items() >= brute_force.base_statistics(row["text"]).items() for row in rows
    )
    rejection_reasons = [
        None,
        BASE_RULE,
        None,
        BASE_RULE,
        *map(str, rules),
        BASE_RULE,
        None,
        *[BASE_RULE] * len(EDGE_CASE_DOCS),
    ]
    assert [(row["rejected_by"], row["kept"], row["base_failed"]) for row in rows] == [
        (reason, reason is None, reason == BASE_RULE) for reason in rejection_reasons
    ]
    assert preserves_extra_columns(rows, "kept")


def test_sequential_covering_recovers_conjunction_and_threshold_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = rng.random((6000, len(FEATURES)))
    is_low_quality = (examples[:, 0] > 0.7) & (examples[:, 3] < 0.4) | (
        examples[:, 5] > 0.9
    )
    rules = sequential_covering(
        examples[:3000], (is_low_quality ^ (rng.random(6000) < 0.03))[:3000]
    )
    is_rejected = np.any([rule.covers(examples[3000:]) for rule in rules], axis=0)
    assert np.mean(is_rejected == is_low_quality[3000:]) >= 0.99
    assert sorted(len(rule.conditions) for rule in rules[:2]) == [1, 2]
    assert (
        sequential_covering(examples, np.zeros(6000, bool))
        == sequential_covering(examples, np.ones(6000, bool))
        == []
    )


def test_rules_and_scores_predict_held_out_labels(spark, larger_tables, inbox):
    labels = larger_tables.arrow("labels")
    inbox.add("documents", larger_tables.arrow("documents"))
    inbox.add("labels", labels[: len(labels) // 2])
    held_out_labels = {
        row["doc_id"]: row["quality"] for row in labels[len(labels) // 2 :].to_pylist()
    }
    for job in (queries.quality_rule_verdicts, queries.document_quality_scores):
        predictions = [
            row
            for row in collect_rows(job(spark, inbox.path))
            if not row.get("base_failed")
        ]
        assert (
            np.mean(
                [
                    row["kept"] == held_out_labels[row["doc_id"]]
                    for row in predictions
                    if row["doc_id"] in held_out_labels
                ]
            )
            >= 0.95
        )


def test_word_evidence_matches_brute_force(spark):
    generator = TextGenerator()
    jargon_generator = TextGenerator(1, "ba de zy")
    examples = [
        *((generator.words(30), True) for _ in range(40)),
        *((jargon_generator.words(30), False) for _ in range(20)),
    ]
    examples += [(None, True), ("", False), ("One, one; ONE", False)]
    weights = WordWeights.fit(
        table(spark, examples, text="string", label="bool"), max_words=5000
    )
    docs = [
        *enumerate([generator.words(40_000), jargon_generator.words(9), "unheard of"]),
        *EDGE_CASE_DOCS,
    ]
    rows = collect_rows(weights.with_evidence(make_corpus_df(spark, docs)))

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"\w+", (text or "").lower())

    doc_freq = Counter(word for text, _ in examples for word in set(tokenize(text)))
    positive_doc_freq = Counter(
        word for text, label in examples if label for word in set(tokenize(text))
    )
    prior = (positive_doc_freq.total() + 1) / (doc_freq.total() + 2)

    def compute_log_odds_ratio(word: str) -> float:
        posterior = (positive_doc_freq[word] + 10 * prior) / (doc_freq[word] + 10)
        return np.log(posterior / (1 - posterior)) - np.log(prior / (1 - prior))

    expected = [
        np.mean([*map(compute_log_odds_ratio, tokenize(text))] or 0) for _, text in docs
    ]
    assert [row[WORD_EVIDENCE] for row in rows] == pytest.approx(
        expected, abs=1e-9
    ) and preserves_extra_columns(rows)
    assert (
        len(
            WordWeights.fit(
                table(spark, examples, text="string", label="bool"), max_words=7
            ).words
        )
        == 7
    )


@pytest.mark.parametrize(
    "poor_syllables", ["ab ed ik ol um én ar os it uv", "ba de ki lo mu né ra so ti vu"]
)
def test_classifier_uses_word_evidence_only_when_vocabulary_separates_classes(
    spark, poor_syllables
):
    generators = [TextGenerator(1, poor_syllables), TextGenerator()]
    docs_df = make_corpus_df(
        spark, [(doc_id, generators[doc_id % 2].words(40)) for doc_id in range(800)]
    )
    labels_df = table(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(600)],
        doc_id="int64",
        quality="int32",
    )
    rows = collect_rows(
        TextClassifier.fit(docs_df, labels_df).with_log_odds(
            docs_df.filter("doc_id >= 600")
        )
    )
    if generators[0].vocabulary == generators[1].vocabulary:
        assert np.mean([abs(row["log_odds"]) for row in rows]) < 0.5
    else:
        assert all((row["log_odds"] > 0) == row["doc_id"] % 2 for row in rows)


@pytest.mark.parametrize("docs", [[], EDGE_CASE_DOCS])
def test_non_blank_texts_get_neutral_score_without_labels(spark, docs):
    classifier = TextClassifier.fit(
        make_corpus_df(spark, docs), table(spark, [], doc_id="int64", quality="int32")
    )
    rows = collect_rows(
        compute_quality_scores(
            make_corpus_df(spark, docs), classifier, col("score"), col("kept")
        )
    )
    assert sorted(row["text_score"] for row in rows) == sorted(
        0.5 * bool((text or "").strip()) for _, text in docs
    )


def test_neutral_text_falls_back_to_path_host_or_corpus_prior(spark):
    weights = tuple(-6.0 if name == "symbols_per_word" else 0.0 for name in FEATURES)
    sites = {
        "good.example/a": "a" * 38 + "#" * 2,
        "good.example/ads": "a" * 4 + "#" * 16,
        "spam.example/a": "a" * 2 + "#" * 38,
        "tiny.example/a": "#",
    }
    pages = [
        (f"https://www.{site}/page", text)
        for site, texts in sites.items()
        for text in texts
    ]
    probe_sites = [*sites, "good.example/new", "new.example/a"]
    pages += [
        *((f"http://{site}/probe", "a #") for site in probe_sites),
        (None, "a"),
        ("not a url", None),
    ]
    docs_df = table(
        spark,
        [(None, *page, 1) for page in pages],
        doc_id="int64",
        url="string",
        text="string",
        host="int64",
    )

    scored_rows = collect_rows(
        compute_quality_scores(
            docs_df,
            TextClassifier(Logistic(weights, 3.0), 0.5),
            *parse_host_and_path(col("url")),
        )
    )
    scores = {
        f"{row['host']}/{row['path']}": row["score"]
        for row in scored_rows
        if row["text_score"] == 0.5
    }
    assert (
        scores["spam.example/a"]
        < scores["tiny.example/a"]
        < scores["new.example/a"]
        < scores["good.example/new"]
    )
    assert (
        scores["good.example/ads"]
        < 0.5
        < scores["good.example/new"]
        < scores["good.example/a"]
    )
    assert sorted(row["kept"] for row in scored_rows if not row["host"]) == [
        False,
        True,
    ] and len(scored_rows) == len(pages)
