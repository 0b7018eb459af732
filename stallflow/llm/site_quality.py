"""Document quality classification with site-level priors, using hierarchical empirical Bayes.

A text classifier scores every document. Each host's mean score is shrunk toward the corpus mean, and each path's mean
toward its host's. The shrinkage is estimated from the data at each level: the lower the variance between sites, the
more documents it takes to move a site's estimate. The path posterior then serves as the prior for each document and is
updated with the document's own evidence.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from stallflow.llm.corpus import select_labelled_examples, stored
from stallflow.llm.logistic import Logistic, logit, sigmoid
from stallflow.llm.text_statistics import FEATURES, feature, with_statistics
from stallflow.llm.word_evidence import WORD_EVIDENCE, WordWeights
from stallflow.operators.skew import lookup

# Prior strength, in documents, used when sites differ no more than expected by chance.
_FULL_POOLING_STRENGTH = 1e15


@dataclass(frozen=True)
class TextClassifier:
    """A logistic ``model`` over the text ``FEATURES``, with word evidence as the last feature if ``words`` is set.

    ``base_rate`` is the fraction of high-quality documents in the training set.
    """

    model: Logistic
    base_rate: float
    words: WordWeights | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_words: int = 250_000,
    ) -> "TextClassifier":
        """Train on up to ``max_examples`` documents with a ``quality`` label, using up to ``max_words`` words.

        Word evidence is cross-fitted over two folds, so the model relies on words only as far as they generalize to
        unseen texts. Duplicate texts stay in the same fold. With no examples, the classifier is uninformative.
        """
        examples = stored(
            select_labelled_examples(docs, labels, "quality", max_examples).distinct()
        )
        folds = [examples.filter(pmod(xxhash64("text"), 2) == fold) for fold in (0, 1)]
        first, second = (
            WordWeights.fit(train, max_words).with_evidence(holdout)
            for holdout, train in (folds, folds[::-1])
        )
        feature_columns = (feature(name).alias(name) for name in FEATURES)
        training_df = with_statistics(first.union(second)).select(
            F.hash("doc_id").alias("draw"), "label", *feature_columns, WORD_EVIDENCE
        )
        matrix = np.array(
            training_df.orderBy(*training_df.columns).limit(max_examples).collect(),
            float,
        )
        _, targets, *features = matrix.reshape(-1, len(training_df.columns)).T
        model = Logistic.fit(np.column_stack(features), targets > 0)
        return cls(
            model,
            float(targets.sum() + 1) / (len(targets) + 2),
            WordWeights.fit(examples, max_words),
        )

    def with_log_odds(self, docs: DataFrame) -> DataFrame:
        """Add the model inputs for each ``text`` and its ``log_odds`` of high quality (null if it has no words)."""
        features = [feature(name) for name in FEATURES]
        if self.words is not None:
            docs = self.words.with_evidence(docs)
            features = [*features, col(WORD_EVIDENCE)]
        return with_statistics(docs).withColumn(
            "log_odds", when(col("n_words") > 0, self.model.log_odds(features))
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` or ``m.``, and its first directory. Null if parsing fails."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]+)/", 1)


def compute_quality_scores(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, ``path``, three quality probabilities, final ``score`` and ``kept`` flag.

    ``text_score`` uses only the text. ``host_quality`` and ``path_quality`` are leave-one-out posteriors over the site's
    other rows, including duplicates. A text without words scores 0 and is excluded from the site statistics. Null hosts
    and paths are treated as empty strings. ``kept`` is true when the score is at least 0.5.
    """
    docs_with_site = docs.select(
        "doc_id",
        "text",
        coalesce(host, lit("")).alias("host"),
        coalesce(path, lit("")).alias("path"),
    )
    scored = stored(
        classifier.with_log_odds(docs_with_site).select(
            "doc_id", "host", "path", "log_odds"
        )
    )

    text_score = sigmoid(col("log_odds"))
    moments = [
        count(text_score).alias("n"),
        F.sum(text_score).alias("total"),
        F.sum(text_score * text_score).alias("squares"),
    ]
    path_stats = stored(
        scored.filter(isnotnull("log_odds")).groupBy("host", "path").agg(*moments)
    )
    host_stats = stored(
        path_stats.groupBy("host").agg(
            *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
        )
    )
    n, total = (
        host_stats.agg(F.sum("n"), F.sum("total")).first()
        if not host_stats.isEmpty()
        else (1, classifier.base_rate)
    )
    parent_stats = host_stats.selectExpr(
        "host", "n AS parent_n", "total AS parent_total"
    )
    site_stats = stored(lookup(path_stats, parent_stats, ["host"], ["path"]))
    host_strength = _estimate_prior_strength(
        host_stats.withColumns({"parent_n": lit(n), "parent_total": lit(total)})
    )
    path_strength = _estimate_prior_strength(site_stats)

    def posterior(
        prior: Column, strength: float, count_col: str, sum_col: str
    ) -> Column:
        n_others = zeroifnull(count_col) - isnotnull("log_odds").cast("int")
        return (strength * prior + zeroifnull(sum_col) - zeroifnull(text_score)) / (
            strength + n_others
        )

    evidence = col("log_odds") - logit(lit(classifier.base_rate))
    return (
        lookup(scored, site_stats, ["host", "path"], ["doc_id"])
        .withColumn("text_score", zeroifnull(text_score))
        .withColumn(
            "host_quality",
            posterior(lit(total / n), host_strength, "parent_n", "parent_total"),
        )
        .withColumn(
            "path_quality", posterior(col("host_quality"), path_strength, "n", "total")
        )
        .withColumn("score", zeroifnull(sigmoid(evidence + logit(col("path_quality")))))
        .withColumn("kept", col("score") >= 0.5)
        .select(
            "doc_id",
            "host",
            "path",
            "text_score",
            "host_quality",
            "path_quality",
            "score",
            "kept",
        )
    )


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the weight of the parent mean, in documents, as within-group variance over between-group variance.

    Both are method-of-moments estimates for a random-effects model. The row shares of a parent's groups sum to 1.
    """
    n, mean = col("n"), col("total") / col("n")
    share = n / col("parent_n")
    parent_mean = col("parent_total") / col("parent_n")
    within = try_divide(F.sum(col("squares") - n * mean * mean), F.sum(n - 1))
    excess = F.sum(n * (mean - parent_mean) ** 2) - within * F.sum(1 - share)
    within, between = group_stats.agg(
        within, try_divide(excess, F.sum(n * (1 - share)))
    ).first()
    return (
        min(max(within / between, 1.0), _FULL_POOLING_STRENGTH)
        if between and between > 0
        else _FULL_POOLING_STRENGTH
    )
