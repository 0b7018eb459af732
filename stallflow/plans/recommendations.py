"""Jobs that ingest keyword searches, and compute and serve recommendations from them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from stallflow import topic_names
from stallflow.functions.columns import empty_dataframe
from stallflow.operators import (
    backtest,
    intake,
    recommendations,
    search_sketches,
    serving,
    word_graph,
)
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.topic_logs import filter_topics
from stallflow.plans.moderation import read_allowed_products
from stallflow.sources.folder import Folder
from stallflow.sources.lake import LakeTable
from stallflow.sources.scratch import scratch_scope
from stallflow.sources.tables import (
    compute_input_fingerprint,
    make_table_loader,
    read_table,
    read_table_stream,
)
from stallflow.sources.workspace import Workspace
from stallflow.streaming.search import KeywordSearchIngestion, StreamingRecommender
from stallflow.streaming.stores import LakeSink

__all__ = [
    "frequent_search_words_approx",
    "keyword_product_matches",
    "keyword_search_intake",
    "lake_recommender",
    "recommend_top_global",
    "recommend_top_per_client",
    "recommendation_backtest",
    "recommendation_scores",
    "recommendation_serving",
    "recommendations_stream",
    "search_word_rank",
    "topic_lake_recommender",
    "topic_sample_match",
]

_LAKE_PRODUCT_SCHEMA = "seq bigint, name string, description string, tags array<string>"
_LAKE_SEARCH_SCHEMA = "seq bigint, client_id string, search_words array<string>"


def keyword_search_intake(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    topic: str = topic_names.SEARCHES,
) -> DataFrame:
    """Publish valid keyword searches as framed Avro keyed by client, and return all searches with their status."""
    KeywordSearchIngestion(workspace or Workspace.scratch(spark), topic).run(
        read_table_stream(spark, data_dir, "api_requests")
    )
    validated_df = intake.validate_keyword_searches(
        read_table(spark, data_dir, "api_requests")
    )
    return validated_df.withColumn("frame_hex", lower(F.hex("frame"))).drop(
        "ts", "frame"
    )


def keyword_product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag and description matches per searched keyword and product name."""
    return recommendations.keyword_matches(*_read_counts_and_products(spark, data_dir))


def recommendation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client and product name pair by the number of keyword matches."""
    return recommendations.scores(*_read_counts_and_products(spark, data_dir))


def recommend_top_global(
    spark: SparkSession, data_dir: str, limit: int = recommendations.LIST_LENGTH
) -> DataFrame:
    """Return the first ``limit`` recommendations overall, ordered by client and then by score."""
    return recommendations.get_top_scores_global(
        *_read_counts_and_products(spark, data_dir), limit
    )


def recommend_top_per_client(
    spark: SparkSession, data_dir: str, limit: int = recommendations.LIST_LENGTH
) -> DataFrame:
    """Compute each client's top recommendations directly from the input tables."""
    return recommendations.recommend_per_client(
        *_read_counts_and_products(spark, data_dir), limit
    )


@scratch_scope()
def lake_recommender(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    lake_root: str | None = None,
    topic: str = topic_names.RECOMMENDATIONS,
) -> DataFrame:
    """Load clean products and keyword searches into the lake, and publish each client's top recommendations from it.

    Previously loaded products that fail the current ban list are saved as withdrawn and are not recommended.
    """
    workspace = workspace or Workspace.scratch(spark)
    lake = Folder(spark, lake_root) if lake_root else workspace.lake
    products = LakeTable(lake / "products", _LAKE_PRODUCT_SCHEMA)
    searches = LakeTable(lake / "keyword_searches", _LAKE_SEARCH_SCHEMA)
    allowed_df = read_allowed_products(spark, data_dir)
    existing_keys = empty_dataframe(spark, "seq bigint")
    if products.has_days():
        allowed_df = materialize_if_large(allowed_df)
        existing_keys = products.read().select("seq")
    withdrawn_keys = workspace.save(
        "withdrawn_products", existing_keys.join(allowed_df, "seq", "left_anti")
    )
    products.append_missing(allowed_df, "seq")
    searches.append_missing(_read_keyword_searches(spark, data_dir), "seq")
    version = compute_input_fingerprint(
        searches.read(), products.read(), read_table(spark, data_dir, "word_updates")
    )
    active_products = products.read().join(withdrawn_keys, "seq", "left_anti")
    return _publish_recommendations(
        workspace, searches.read(), active_products, topic, version
    )


@scratch_scope()
def topic_lake_recommender(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    topic: str = topic_names.RECOMMENDATIONS,
) -> DataFrame:
    """Load the clean-product and search topics into the lake, and publish each client's top recommendations from it."""
    workspace = workspace or Workspace.scratch(spark)
    lake = (
        LakeSink(workspace, records_per_file=None)
        .run(read_table_stream(spark, data_dir, "topic_records"))
        .lake
    )
    searches = intake.get_accepted_keyword_records(lake[topic_names.SEARCHES].read())
    product_records = lake[topic_names.CLEAN_PRODUCTS].read()
    products = product_records.selectExpr(
        "struct(partition_id, record_offset) AS seq",
        "name",
        "filtered_description AS description",
        "tags",
    )
    return _publish_recommendations(
        workspace,
        searches,
        products,
        topic,
        compute_input_fingerprint(searches, products),
    )


def recommendations_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Update each client's top recommendations as searches arrive, and return the served recommendations."""
    job = StreamingRecommender(
        workspace or Workspace.scratch(spark),
        make_table_loader(spark, data_dir, "product_events"),
    )
    return (
        job.run(read_table_stream(spark, data_dir, "api_requests"))
        .served()
        .drop("matched_words")
    )


@scratch_scope()
def recommendation_serving(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Serve recommendation requests from the recommendation topic, and save the requests that had no results."""
    workspace = workspace or Workspace.scratch(spark)
    requests = serving.recommendation_requests(
        read_table(spark, data_dir, "api_requests")
    )
    responses = workspace.save(
        "served_recommendations",
        serving.serve(requests, _read_recommendation_log(spark, data_dir)),
    )
    workspace.save(
        "unserved_requests", serving.find_unserved_requests(requests, responses)
    )
    return responses


@scratch_scope()
def recommendation_backtest(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    split: datetime = datetime(2025, 1, 4, tzinfo=UTC),
) -> DataFrame:
    """Evaluate each client's pre-split recommendations on its later searches, against a popularity baseline."""
    workspace = workspace or Workspace.scratch(spark)
    searches = _read_keyword_searches(spark, data_dir)
    products = read_table(spark, data_dir, "product_events")
    outcomes = workspace.save("backtest", backtest.outcomes(searches, products, split))
    workspace.save("backtest_hit_rates", backtest.compute_hit_rates(outcomes))
    return outcomes


def topic_sample_match(
    spark: SparkSession, data_dir: str, client_id: str = "123", limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` records of the recommendation topic, flagging those that match ``client_id``."""
    return serving.match_topic_sample(
        _read_recommendation_log(spark, data_dir), client_id, limit
    )


def frequent_search_words_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent keywords and their approximate counts, using memory independent of vocabulary size."""
    return search_sketches.find_frequent_words(
        _read_keyword_searches(spark, data_dir), min_share
    )


def search_word_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords by centrality in the search co-occurrence graph, to select suggestions and advertising terms."""
    return word_graph.rank_words(_read_keyword_searches(spark, data_dir))


def _publish_recommendations(
    workspace: Workspace,
    searches: DataFrame,
    products: DataFrame,
    topic: str,
    version: str,
) -> DataFrame:
    """Save each client's recommendations, and publish them unless this input version was already published."""
    top_recommendations = recommendations.recommend_per_client(
        recommendations.word_counts(searches), products
    )
    saved_df = workspace.save("recommendations", top_recommendations)
    workspace.topics.publish(
        recommendations.build_recommendation_records(saved_df, topic),
        f"recommendations-{version}",
    )
    return saved_df


def _read_keyword_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.get_accepted_keyword_searches(
        read_table(spark, data_dir, "api_requests")
    )


def _read_counts_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    word_counts = recommendations.word_counts(_read_keyword_searches(spark, data_dir))
    return word_counts, read_table(spark, data_dir, "product_events")


def _read_recommendation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_topics(
        read_table(spark, data_dir, "topic_records"), topic_names.RECOMMENDATIONS
    )
