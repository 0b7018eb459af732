"""Ready-to-run jobs over the ``documents``, ``labels`` and ``benchmark`` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    map_keys,
    map_values,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from stallflow.llm import (
    bpe,
    decontamination,
    filter_interactions,
    language_id,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    quality_rules,
    site_quality,
    source_divergence,
    substring_dedup,
    toxicity,
)
from stallflow.operators.sizing import repartition_if_needed
from stallflow.sources.tables import read_table

# Upweight curated sources relative to their share of the corpus, and give English half of each domain.
TRAINING_MIXTURE = mixing.Mixture(
    domains={
        "src1": "books",
        "src2": "books",
        "src3": "wiki",
        "src4": "wiki",
        "src5": "wiki",
    },
    weights={
        "domain": {"web": 0.6, "wiki": 0.25, "books": 0.15},
        "lang": {"en": 3},
        "source": {"src3": 2},
    },
    max_epochs=2,
)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, using the source as the host and the language as the path."""
    docs = _read_documents(spark, data_dir)
    classifier = site_quality.TextClassifier.fit(
        docs, read_table(spark, data_dir, "labels")
    )
    return site_quality.compute_quality_scores(
        docs, classifier, host=col("source"), path=col("lang")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the runs of lines that already occur earlier in the corpus."""
    deduplicated = line_dedup.remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_runs")


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents sampled in each epoch to meet the target domain, language and source weights."""
    sampled = mixing.sample_mixture(_read_documents(spark, data_dir), TRAINING_MIXTURE)
    return sampled.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "draw"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rule and the rules learned from the quality labels."""
    docs = _read_documents(spark, data_dir)
    evaluated = quality_rules.apply_quality_rules(
        docs, quality_rules.learn_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    annotated = licenses.with_licenses(_read_documents(spark, data_dir))
    return annotated.select(
        "doc_id", "license", "license_category", "licenses", "license_sentences"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the labels are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = toxicity.ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on three-word shingles, marking each group's first as kept."""
    similarity = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.find_duplicate_groups(
        _read_documents(spark, data_dir), similarity
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages. A quarter of the documents are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = language_id.with_languages(
        docs, language_id.LanguageModel.fit(docs.filter(~held_out))
    )
    share_cols = [
        map_keys("language_shares").alias("languages"),
        map_values("language_shares").alias("shares"),
    ]
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", *share_cols
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated substrings of at least 100 bytes, and a digest of the remaining bytes."""
    deduplicated = substring_dedup.remove_repeated_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words in 10-grams shared with benchmark items, and a digest of the matching item ids."""
    annotated = decontamination.with_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return annotated.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank the other sources in its language by divergence and list its ten most distinctive terms."""
    return source_divergence.audit(_read_documents(spark, data_dir))


def filter_interaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what five common filters remove in all 120 orderings, and each filter's Shapley attribution."""
    return filter_interactions.audit(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def token_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer, tokenizer_dir)
    return bpe.round_trip(
        _read_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        expr("length(token_bytes) DIV 4").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
