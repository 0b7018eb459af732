"""Check learned and rule-based operators against reference implementations. The insults and licenses are made up."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from stallflow.llm import queries
from stallflow.llm.corpus import BROADCAST_ROWS
from stallflow.llm.kneser_ney import LIKELIHOODS, KneserNey
from stallflow.llm.language_id import LanguageModel, with_languages
from stallflow.llm.license_catalog import LicenseRule
from stallflow.llm.licenses import with_licenses
from stallflow.llm.logistic import Logistic
from stallflow.llm.site_quality import (
    TextClassifier,
    parse_host_and_path,
    compute_quality_scores,
)
from stallflow.llm.text_statistics import FEATURES
from tests.conftest import sample_tables
from tests.llm import brute_force, plain_models
from tests.llm.corpora import TextGenerator, make_corpus_df, collect_rows, table
from tests.support import spark_settings


def by_id(df) -> list[dict]:
    return sorted(collect_rows(df), key=lambda row: row["doc_id"])


def test_host_and_path_posteriors_match_reference_on_sample_pages(spark):
    pages = sample_tables("sf0.001").rows("pages")
    texts = [*(page["html"] for page in pages), TextGenerator().words(30_000)]
    urls_df = table(
        spark,
        list(enumerate(page["url"] for page in pages)),
        doc_id="int64",
        url="string",
    )
    docs_df = make_corpus_df(spark, list(enumerate(texts))).join(
        urls_df, "doc_id", "left"
    )
    classifier = TextClassifier(
        Logistic(tuple(-3.0 * (name == "symbols_per_word") for name in FEATURES), 2.0),
        0.5,
    )
    rows = [
        row
        for row in by_id(
            compute_quality_scores(
                docs_df, classifier, *parse_host_and_path(col("url"))
            )
        )
        if row["text_score"]
    ]

    doc_stats = [
        stats for stats in map(brute_force.base_statistics, texts) if stats["n_words"]
    ]
    text_probs = 1 / (
        1
        + np.exp([3 * stats["n_symbols"] / stats["n_words"] - 2 for stats in doc_stats])
    )
    sites = [(row["host"], row["path"]) for row in rows]
    host_probs, path_probs = np.transpose(
        plain_models.site_posteriors(list(zip(sites, text_probs, strict=True)))
    )
    scores = (
        text_probs
        * path_probs
        / (text_probs * path_probs + (1 - text_probs) * (1 - path_probs))
    )
    assert len(set(sites)) > len(dict(sites)) > 3
    expected_columns = {
        "text_score": text_probs,
        "host_quality": host_probs,
        "path_quality": path_probs,
        "score": scores,
    }
    for name, expected in expected_columns.items():
        assert [row[name] for row in rows] == pytest.approx(expected, abs=1e-5)


def test_training_mixture_meets_source_budgets_within_one_document(spark):
    tables = sample_tables("sf0.001")
    mixture = queries.TRAINING_MIXTURE
    doc_lengths = defaultdict(list)
    sampled_tokens = Counter()
    for row in tables.rows("documents"):
        if words := brute_force.tokenize(row["text"]):
            doc_lengths[
                mixture.domains.get(row["source"], "web"), row["lang"], row["source"]
            ].append(len(words))
    for row in collect_rows(queries.training_mixture(spark, tables.path)):
        sampled_tokens[row["domain"], row["lang"], row["source"]] += row["n_tokens"]

    available_tokens = {leaf: sum(lengths) for leaf, lengths in doc_lengths.items()}
    assert sampled_tokens.keys() <= available_tokens.keys()
    for leaf, budget in plain_models.allocate_leaf_budgets(
        available_tokens, mixture, sum(available_tokens.values())
    ).items():
        # Each of the three levels rounds to whole tokens.
        assert budget - 3 <= sampled_tokens[leaf] < budget + 3 + max(doc_lengths[leaf])


def test_license_rules_match_exhaustive_search(spark):
    clauses = {
        "grant": "Everyone may borrow",
        "keep": "Always return promptly",
        "blame": "Nobody gets blamed",
    }
    rules = [
        LicenseRule("Full", "permissive", ("grant", "keep", "blame"), max_gap=3),
        LicenseRule("Short", "permissive", ("grant", "blame"), max_gap=None),
        LicenseRule("Strict", "restricted", ("keep", "keep"), max_gap=1),
    ]
    rng = Random(0)
    sequences = [rng.choices([*clauses, None], k=rng.randrange(10)) for _ in range(400)]
    texts = [
        "".join(f"{clauses.get(name, 'Something else')}. " for name in names)
        for names in sequences
    ]
    sentences = {name: [clause] for name, clause in clauses.items()}
    rows = by_id(
        with_licenses(make_corpus_df(spark, list(enumerate(texts))), sentences, rules)
    )
    assert [row["license_sentences"] for row in rows] == [
        list(filter(None, names)) for names in sequences
    ]
    assert [row["licenses"] for row in rows] == [
        plain_models.match_licenses(names, rules) for names in sequences
    ]
    assert {row["license"] for row in rows} == {"Full", "Short", "Strict", None}


def test_class_likelihoods_match_reference_with_and_without_broadcast(spark):
    generator = TextGenerator()
    insults = [
        *(f"брюмф{index}" for index in range(40)),
        *["soggy turnip", "grumph"] * 30,
    ]
    labeled_phrases = [
        *((insult, True) for insult in insults),
        *[("soggy", False), ("garden grumph", False)] * 80,
    ]
    examples = [
        (f"{generator.words(8)} {phrase} {generator.words(8)}", label)
        for phrase, label in labeled_phrases
    ]
    models = KneserNey.fit(table(spark, examples, text="string", label="bool"))
    reference_model = plain_models.fit_kneser_ney(
        [(text.split(), int(label)) for text, label in examples]
    )

    texts = [
        *(text for text, _ in examples[::9]),
        "брюмфами unheard turnip soggy",
        "grumph",
    ]
    expected = [
        np.log([*map(reference_model, [None, *text.split()], text.split())]).mean(
            axis=0
        )
        for text in texts
    ]
    for overrides in ({}, {BROADCAST_ROWS.name: 0}):
        with spark_settings(spark, overrides):
            rows = by_id(
                models.with_likelihoods(make_corpus_df(spark, list(enumerate(texts))))
            )
        assert np.array(
            [[row[name] for name in LIKELIHOODS] for row in rows]
        ) == pytest.approx(np.array(expected))


def test_language_selection_matches_exhaustive_search(spark):
    generators = {
        "aa": TextGenerator(),
        "bb": TextGenerator(1, "sch ung ba de ach"),
        "cc": TextGenerator(2, "да не ко ми ру"),
    }
    examples = {lang: generator.words(500) for lang, generator in generators.items()}
    rng = Random(0)
    texts = [
        " ".join(
            generator.words(rng.choice([1, 2, 20, 90]))
            for generator in generators.values()
        )
        for _ in range(30)
    ]
    model = LanguageModel.fit(
        table(spark, list(examples.items()), lang="string", text="string")
    )
    rows = by_id(
        with_languages(make_corpus_df(spark, list(enumerate(texts))), model, penalty=4)
    )
    expected = [
        plain_models.language_shares(examples, text, penalty=4) for text in texts
    ]
    assert [dict(row["language_shares"]) for row in rows] == [
        pytest.approx(shares, abs=0.01) for shares in expected
    ]
    assert set(map(len, expected)) == {1, 2, 3}
