"""Match search terms to products by word. Words are case-insensitive alphanumeric tokens."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    count,
    count_distinct,
    explode,
    min_by,
    size,
    struct,
    zeroifnull,
)

from stallflow.functions.text import tokens
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import fan_out, lookup
from stallflow.sources.scratch import materialize


def match_product_names(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Return, for each search term, every product name that contains all of its words.

    Each term is only compared with the names that contain its rarest word.
    """
    products_by_name = products.filter("name IS NOT NULL").groupBy("name")
    names = materialize(
        products_by_name.agg(
            count("*").alias("documents"),
            count_distinct("product_id").alias("products"),
        ).withColumn("name_words", array_distinct(tokens("name")))
    )
    postings = names.withColumn("word", explode("name_words"))
    term_counts = searches.groupBy("search_term").agg(count("*").alias("searches"))
    term_words = materialize_if_large(
        term_counts.withColumn("word", explode(array_distinct(tokens("search_term"))))
    )
    rarest_words = (
        lookup(term_words, postings.groupBy("word").count(), ["word"], ["search_term"])
        .groupBy("search_term", "searches")
        .agg(min_by("word", struct(zeroifnull("count"), "word")).alias("word"))
    )
    return (
        fan_out(
            materialize_if_large(rarest_words), postings, "word", "search_term", "name"
        )
        .filter(size(array_except(tokens("search_term"), "name_words")) == 0)
        .select("search_term", "name", "documents", "products", "searches")
    )
