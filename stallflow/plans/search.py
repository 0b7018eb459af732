"""Jobs that ingest and resolve single-term searches."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from stallflow import topic_names
from stallflow.operators import (
    categories,
    intake,
    moderation,
    search_sketches,
    text_search,
)
from stallflow.operators.ban_list import BanList
from stallflow.operators.decoding import to_event_table
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.topic_logs import (
    deduplicate_records,
    filter_topics,
    apply_cluster_alias,
)
from stallflow.plans.moderation import read_allowed_products
from stallflow.sources.catalog_index import CatalogIndex
from stallflow.sources.scratch import scratch_scope
from stallflow.sources.stored import AppendTable
from stallflow.sources.tables import (
    compute_input_fingerprint,
    make_table_loader,
    read_table,
    read_table_stream,
)
from stallflow.sources.workspace import Workspace
from stallflow.streaming.search import CategoryTable, SearchFeed, SearchIngestion
from stallflow.streaming.text_index import TextIndex

__all__ = [
    "allowed_products_per_search",
    "category_table_stream",
    "client_feed",
    "product_name_search",
    "product_pages_by_category",
    "product_search_ranked",
    "products_by_category",
    "search_feed_stream",
    "search_index_serving",
    "search_intake",
    "search_reach_approx",
    "topic_search_feed",
    "unanswered_search_terms",
]

_STORED_PAGE_SIZE = 10_000

_SERVED_HIT_SCHEMA = """
    period int, search_term string, rank int, doc_id string, product_id string, name string, score double,
    total_hits bigint"""


def read_accepted_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid single-term searches, with surrounding whitespace trimmed."""
    return intake.get_accepted_searches(read_table(spark, data_dir, "search_requests"))


def search_intake(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    topic: str = topic_names.SEARCHES,
) -> DataFrame:
    """Publish the valid search requests as JSON keyed by client, and return every request with its status."""
    SearchIngestion(workspace or Workspace.scratch(spark), topic).run(
        read_table_stream(spark, data_dir, "search_requests")
    )
    return intake.validate_searches(
        read_table(spark, data_dir, "search_requests")
    ).drop("ts")


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and count of allowed products per category."""
    return categories.category_table(
        categories.build_listings(read_allowed_products(spark, data_dir))
    )


def product_pages_by_category(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Return the allowed product names per category, paginated to support categories of any size."""
    named_listings = categories.build_listings(
        read_allowed_products(spark, data_dir)
    ).filter("name IS NOT NULL")
    return categories.category_pages(named_listings, page_size)


@scratch_scope()
def allowed_products_per_search(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Resolve each search to its allowed products: moderate, group by category, and match terms to categories."""
    workspace = workspace or Workspace.scratch(spark)
    listings = categories.build_listings(read_allowed_products(spark, data_dir))
    pages = workspace.save(
        "category_pages", categories.category_pages(listings, _STORED_PAGE_SIZE)
    )
    resolved_searches = categories.resolve_searches(
        read_accepted_searches(spark, data_dir),
        categories.compute_category_digests(pages),
    )
    return workspace.save("answered_searches", resolved_searches)


def category_table_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally update the names and counts per category from the product stream, and return the table."""
    job = CategoryTable(workspace or Workspace.scratch(spark))
    return job.run(read_table_stream(spark, data_dir, "product_events")).table()


def search_feed_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Resolve each streamed search once against its category as of the search time, and return the feed."""
    job = SearchFeed(
        workspace or Workspace.scratch(spark),
        make_table_loader(spark, data_dir, "product_events"),
    )
    return (
        job.run(read_table_stream(spark, data_dir, "search_requests"))
        .feed.read()
        .drop("ts", "last_product_seq")
    )


def topic_search_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the search topic's JSON searches against the clean-product topic as of each search's timestamp."""
    log = deduplicate_records(
        read_table(spark, data_dir, "topic_records"), "ts", "record_value"
    )
    requests = to_event_table(
        filter_topics(log, topic_names.SEARCHES), "id_client string, word_search string"
    )
    products = to_event_table(
        filter_topics(log, topic_names.CLEAN_PRODUCTS), "name string, category string"
    )
    searches = materialize_if_large(intake.get_accepted_searches(requests))
    category_deltas = materialize_if_large(categories.gains(products))
    return categories.resolve_searches_as_of(searches, category_deltas).drop(
        "last_product_seq"
    )


def client_feed(
    spark: SparkSession, data_dir: str, client_id: str = "123", limit: int = 10
) -> DataFrame:
    """Return a client's earliest searches, each with the full list of matching products as of the search time."""
    products = read_table(spark, data_dir, "product_events")
    return categories.client_feed(
        read_accepted_searches(spark, data_dir), products, client_id, limit
    )


def product_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each search term to the allowed products whose name contains all of its words."""
    return text_search.match_product_names(
        read_accepted_searches(spark, data_dir), read_allowed_products(spark, data_dir)
    )


def product_search_ranked(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the top allowed products for each search term, ranked by relevance of name, tags and description.

    The index is persisted in the workspace. Later runs reuse it as long as the names and total size of the product
    and word-list files are unchanged.
    """
    workspace = workspace or Workspace.scratch(spark)
    version = compute_input_fingerprint(
        *(
            read_table(spark, data_dir, name)
            for name in ("product_events", "word_updates")
        )
    )
    index = CatalogIndex(workspace.tables / f"catalog_index/version={version}")
    if not index.is_built():
        index.build(read_allowed_products(spark, data_dir))
    return index.search(read_accepted_searches(spark, data_dir), limit)


def search_index_serving(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    boundaries: Sequence[datetime] = (
        datetime(2024, 12, 28, tzinfo=UTC),
        datetime(2025, 1, 2, tzinfo=UTC),
    ),
    limit: int = 10,
) -> DataFrame:
    """Load the clean products into a persistent full-text index period by period, serving each period's searches.

    ``boundaries`` separate the periods, and records with a null timestamp belong to the last one. Each period is
    processed only once.
    """
    workspace = workspace or Workspace.scratch(spark)
    products = filter_topics(
        read_table(spark, data_dir, "topic_records"), topic_names.CLEAN_PRODUCTS
    )
    index = TextIndex(workspace)
    results_table = AppendTable(
        workspace.tables / "served_searches", _SERVED_HIT_SCHEMA
    )
    for period, (start, end) in enumerate(pairwise([None, *boundaries, None]), 1):
        if period not in results_table.batches():
            at_or_after_start = lit(True) if start is None else col("ts") >= start
            in_period = (
                at_or_after_start | isnull("ts")
                if end is None
                else at_or_after_start & (col("ts") < end)
            )
            index.load(
                apply_cluster_alias(
                    products.filter(in_period), topic_names.SOURCE_ALIAS
                )
            )
            with scratch_scope():
                hits = index.search(
                    read_accepted_searches(spark, data_dir).filter(in_period), limit
                )
                results_table.append(hits.withColumn("period", lit(period)), period)
    return results_table.read()


def unanswered_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search terms that match no allowed product, with their search volume and the cause."""
    ban_list = BanList.current(read_table(spark, data_dir, "word_updates"))
    classified_products = moderation.classify_products(
        read_table(spark, data_dir, "product_events"), ban_list
    )
    searches = read_accepted_searches(spark, data_dir)
    return categories.find_unmatched_terms(
        searches, classified_products, is_allowed=col("outcome") == moderation.CLEAN
    )


def search_reach_approx(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Save daily client sketches per term, and roll them up to estimate distinct clients by day, term and overall."""
    workspace = workspace or Workspace.scratch(spark)
    sketches = search_sketches.build_daily_reach_sketches(
        read_accepted_searches(spark, data_dir)
    )
    return search_sketches.roll_up_reach(
        workspace.save("search_reach_sketches", sketches)
    )
