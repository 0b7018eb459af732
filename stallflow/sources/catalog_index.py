"""A persistent full-text index of a product catalog snapshot, built once and searched many times."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    isnull,
    max_by,
    struct,
    when,
)

from stallflow.functions.text import tokens
from stallflow.operators import postings
from stallflow.operators.ordered import top_n_per_key, running_count, running
from stallflow.operators.sizing import materialize_if_large, repartition_if_needed
from stallflow.operators.skew import lookup
from stallflow.schemas import EVENT_ORDER_COLUMNS
from stallflow.sources.bucketed import BucketedTable
from stallflow.sources.folder import Folder
from stallflow.sources.scratch import materialize, scratch_scope
from stallflow.sources.stored import AppendTable

# Term frequency multiplier for each indexed field.
FIELD_WEIGHTS = {"name": 3, "tags": 2, "description": 1}

_PRODUCT_SCHEMA = """
    number bigint, seq bigint, store_id string, product_id string, name string, tags array<string>,
    description string"""


class CatalogIndex:
    """Block-max postings bucketed by word, and the products they reference, bucketed by document number.

    The index statistics are written last. Until then the index can't be searched, and :meth:`build` resumes the build.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.postings = BucketedTable(
            folder / "postings", postings.POSTING_BLOCK, ["word"]
        )
        self._products = BucketedTable(folder / "products", _PRODUCT_SCHEMA, ["number"])
        self._totals = AppendTable(folder / "totals", postings.TOTALS)

    def is_built(self) -> bool:
        return bool(self._totals.batches())

    @scratch_scope()
    def build(self, products_df: DataFrame) -> Self:
        """Index the latest version of each product per store. Events without a product ID are not deduplicated."""
        if self.is_built():
            return self
        if not self._products.batches():
            self._products.append(
                running(
                    materialize_if_large(_get_latest_versions(products_df)),
                    [],
                    ["seq"],
                    number=running_count(),
                ),
                0,
            )
        tokenized_df = materialize(
            repartition_if_needed(self._products.read_batch(0)).select(
                "number", _weighted_tokens().alias("words")
            )
        )
        self.postings.append(postings.build_posting_blocks(tokenized_df, segment=0), 0)
        self._totals.append(postings.IndexStats().plus(tokenized_df), 0)
        return self

    def search(self, searches_df: DataFrame, limit: int = 10) -> DataFrame:
        """Return the top products for each distinct ``search_term``, ranked by BM25 with ``FIELD_WEIGHTS``.

        A product is a candidate if it matches any query word, and ties are broken by the lowest ``seq``. Only the
        buckets containing the query words and the top products are read.
        """
        if not self.is_built():
            raise FileNotFoundError(
                f"the index in {self.folder.path} has not been built"
            )
        index_stats = postings.IndexStats(*self._totals.read_batch(0).first())
        queries_df = materialize(postings.build_term_queries(searches_df))
        blocks_df = self.postings.read(
            only=queries_df.select(explode("words").alias("word")).distinct()
        )
        matches_df = postings.find_top_documents(
            queries_df,
            blocks_df,
            index_stats,
            limit,
            round_weights=True,
            count_hits=False,
        )
        top_matches_df = top_n_per_key(matches_df, ["query"], ["rank", "number"], limit)
        results_df = materialize_if_large(
            top_matches_df.join(queries_df.drop("words"), "query")
        )
        products_df = self._products.read_buckets(results_df).drop(
            "tags", "description"
        )
        return lookup(results_df, products_df, ["number"], ["query"]).select(
            *("search_term", "rank", "seq", "store_id", "product_id", "name"),
            F.round("score", postings.SCORE_DECIMALS).alias("score"),
            "matched_words",
        )


def _get_latest_versions(products_df: DataFrame) -> DataFrame:
    fallback_key = when(isnull("product_id"), col("seq"))
    latest = max_by(struct("seq", *FIELD_WEIGHTS), struct(*EVENT_ORDER_COLUMNS)).alias(
        "latest"
    )
    latest_df = products_df.groupBy("store_id", "product_id", fallback_key).agg(latest)
    return latest_df.select("store_id", "product_id", "latest.*")


def _weighted_tokens() -> Column:
    repeated_tokens = (
        array_repeat(tokens(concat_ws(" ", field)), weight)
        for field, weight in FIELD_WEIGHTS.items()
    )
    return flatten(concat(*repeated_tokens))
