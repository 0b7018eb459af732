"""Predict a product's category from the words in its name, description and tags.

Each word votes for a label, weighted by the squared share of its occurrences that have that label. Squaring lets a few
discriminative words outweigh many common ones. The model is a table of votes applied with a join, so the vocabulary
size is not limited.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    ceil,
    col,
    concat_ws,
    explode,
    isnotnull,
    max_by,
    struct,
    when,
)

from stallflow.functions.text import non_empty, normalized, tokens
from stallflow.operators.sizing import materialize_if_large, repartition_if_needed
from stallflow.operators.skew import lookup
from stallflow.sources.workspace import Workspace

# Maximum vote weight, for a word that occurs with only one label. Integer votes make sums independent of row order.
_VOTE_SCALE = 10_000

# Word-label pairs with less than this share of the word's occurrences are dropped as uninformative.
_INFORMATIVE_SHARE = 0.1

# Token added to every product. It votes for the most common label, the fallback when no other word is known.
_BIAS_TOKEN = ""


def build_examples(products: DataFrame) -> DataFrame:
    """Return each product's ``label`` (null if its category is blank) and its distinct ``words``."""
    words = array_distinct(tokens(concat_ws(" ", "name", "description", "tags")))
    return repartition_if_needed(products).select(
        "seq",
        "ts",
        non_empty(normalized("category")).alias("label"),
        array_append(words, _BIAS_TOKEN).alias("words"),
    )


@dataclass(frozen=True)
class CategoryModel:
    """Weighted-vote classifier. ``votes`` holds the ``vote`` weight for each ``word`` and ``label`` pair."""

    votes: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> "CategoryModel":
        counts_df = materialize_if_large(
            training.select("label", explode("words").alias("word"))
            .groupBy("word", "label")
            .count()
        )
        totals_df = counts_df.groupBy("word").agg(
            F.sum("count").alias("total"), F.max("count").alias("most")
        )
        # Add 1 to the denominator as smoothing, so a word seen only once does not get full confidence.
        share = col("count") / (col("total") + 1)
        is_fallback = (col("word") == _BIAS_TOKEN) & (col("count") == col("most"))
        informative_df = lookup(counts_df, totals_df, ["word"], ["label"]).filter(
            (share >= _INFORMATIVE_SHARE) | is_fallback
        )
        return cls(
            informative_df.select(
                "word", "label", ceil(share * share * _VOTE_SCALE).alias("vote")
            )
        )

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "CategoryModel":
        return cls(workspace.load(name))

    def save(self, workspace: Workspace, name: str) -> "CategoryModel":
        """Save the model and return a copy backed by the saved table."""
        return CategoryModel(workspace.save(name, self.votes))

    def predict(self, products: DataFrame) -> DataFrame:
        """Predict the label with the most votes; ``confidence`` is its vote share. Both are null for an empty model."""
        words_df = products.select("seq", "label", explode("words").alias("word"))
        word_votes_df = lookup(
            words_df,
            self.votes.withColumnRenamed("label", "predicted"),
            ["word"],
            ["seq"],
        )
        vote_totals_df = word_votes_df.groupBy("seq", "label", "predicted").agg(
            F.sum("vote").alias("votes")
        )
        sort_key = when(isnotnull("predicted"), struct("votes", "predicted"))
        return vote_totals_df.groupBy("seq", "label").agg(
            max_by("predicted", sort_key).alias("predicted"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of labelled predictions and their accuracy."""
    return predictions.selectExpr(
        "count(label) AS labelled", "avg(double(predicted = label)) AS accuracy"
    )
