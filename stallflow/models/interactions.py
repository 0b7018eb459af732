"""Client-category interactions, using category searches as implicit feedback."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from stallflow.operators.ordered import running_count, running
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup


def count_category_interactions(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Count ``searches`` per client and search term, keeping only terms that exactly match a product category."""
    counts_df = searches.groupBy("client_id", col("search_term").alias("category")).agg(
        count("*").alias("searches")
    )
    categories_df = materialize_if_large(products.select("category").distinct())
    return lookup(counts_df, categories_df, ["category"], ["client_id"], "left_semi")


def index_categories(interactions: DataFrame) -> DataFrame:
    """Assign each distinct ``category`` a 1-based index, ``number``, in alphabetical order."""
    categories_df = running(
        materialize_if_large(interactions.select("category").distinct()),
        [],
        ["category"],
        number=running_count(),
    )
    return materialize_if_large(
        categories_df.withColumn("number", col("number").cast("int"))
    )
