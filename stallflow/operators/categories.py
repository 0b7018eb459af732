"""Category search: builds per-category product lists and matches search terms to categories.

Terms must match categories exactly. Lists hold product events and are not deduplicated, so versions and resends repeat.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bool_or,
    col,
    collect_list,
    count_distinct,
    exists,
    expr,
    flatten,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from stallflow.functions.text import normalized
from stallflow.functions.times import step_start
from stallflow.operators.ordered import (
    join_as_of,
    top_n,
    greatest,
    latest,
    running_count,
    running,
    total,
)
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.schemas import EVENT_ORDER_COLUMNS

NAME_SEPARATOR = ", "

LISTING_SCHEMA = "category string, ts timestamp, seq bigint, name string"

CATEGORY_DELTA_SCHEMA = """
    category string, ts timestamp, seq bigint, rows bigint, length bigint,
    newest struct<ts: timestamp, seq: bigint, name: string>"""

SEARCH_RESULT_SCHEMA = """
    seq bigint, ts timestamp, client_id string, search_term string, matched_category string, total_products bigint,
    newest_product string, csv_length bigint, last_product_seq bigint"""

# A time page holds a category's listings for one fixed time window.
TIME_PAGE_SCHEMA = "category string, page timestamp, listed array<struct<ts: timestamp, seq: bigint, name: string>>"

_PAGE_SECONDS = 600


def build_listings(products: DataFrame) -> DataFrame:
    """Return one row per categorized product event. This layout supports category lists of any length."""
    return products.filter("category IS NOT NULL").select(
        "category", *EVENT_ORDER_COLUMNS, "name"
    )


def build_time_pages(listings: DataFrame, key: str = "category") -> DataFrame:
    """Group listings by key into ``TIME_PAGE_SCHEMA`` rows, which are sorted in parallel and updatable individually."""
    grouped = listings.groupBy(key, step_start("ts", _PAGE_SECONDS).alias("page"))
    return grouped.agg(
        sort_array(collect_list(struct(*EVENT_ORDER_COLUMNS, "name"))).alias("listed")
    )


def merged_time_pages(pages: DataFrame) -> DataFrame:
    return pages.groupBy("category", "page").agg(
        sort_array(flatten(collect_list("listed"))).alias("listed")
    )


def category_table(listings: DataFrame) -> DataFrame:
    """Aggregate :func:`build_listings` output to one row per category, with its count and all names in event order."""
    return build_table_from_time_pages(build_time_pages(listings))


def build_table_from_time_pages(pages: DataFrame) -> DataFrame:
    table = _collect_name_lists(pages, "category").withColumnsRenamed(
        {"entries": "product_count", "names": "all_products"}
    )
    return table.withColumn("products_csv", array_join("all_products", NAME_SEPARATOR))


def category_pages(listings: DataFrame, page_size: int) -> DataFrame:
    """Paginate product names, including nulls, for categories that are too large for one row."""
    numbered = running(
        materialize_if_large(listings),
        ["category"],
        EVENT_ORDER_COLUMNS,
        number=running_count(),
    )
    grouped = numbered.groupBy(
        "category", expr(f"(number - 1) div {page_size:d}").alias("page")
    )
    return grouped.agg(
        sort_array(collect_list(struct("number", "name")))["name"].alias("products")
    )


def compute_category_digests(pages: DataFrame) -> DataFrame:
    """Compute ``total_products`` and the SHA-256 of the joined names for each category in :func:`category_pages` output.

    Hashing is sequential, but pages are streamed one at a time, so a full list is never held in memory.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for category, page_rows in groupby(rows, itemgetter("category")):
            hasher = hashlib.sha256()
            count = 0
            separator = b""
            for page in page_rows:
                count += page["entries"]
                if page["text"] is not None:
                    hasher.update(separator + page["text"])
                    separator = NAME_SEPARATOR.encode()
            yield pa.record_batch(
                {
                    "category": [category],
                    "total_products": [count],
                    "products_sha256": [hasher.hexdigest()],
                }
            )

    has_names = exists("products", lambda name: name.isNotNull())
    page_bytes = when(has_names, array_join("products", NAME_SEPARATOR).cast("binary"))
    encoded_pages = pages.select(
        "category", "page", size("products").alias("entries"), page_bytes.alias("text")
    )
    sorted_pages = encoded_pages.repartition("category").sortWithinPartitions(
        "category", "page"
    )
    return sorted_pages.mapInArrow(
        hash_partition, "category string, total_products bigint, products_sha256 string"
    )


def resolve_searches(searches: DataFrame, digests: DataFrame) -> DataFrame:
    """Left join searches to the output of :func:`compute_category_digests`. Unmatched searches get nulls.

    Each result holds the digest of its category's list, to avoid copying the list once per search.
    """
    digests_by_term = digests.selectExpr(
        "category AS search_term",
        "category AS matched_category",
        "total_products",
        "products_sha256",
    )
    return lookup(
        searches, materialize_if_large(digests_by_term), ["search_term"], ["seq"]
    ).select("seq", "client_id", *digests_by_term.columns)


def gains(products: DataFrame) -> DataFrame:
    """Return the delta that each product event adds to its category's list, as ``CATEGORY_DELTA_SCHEMA`` rows."""
    return build_listings(products).select(
        *("category", *EVENT_ORDER_COLUMNS),
        lit(1).alias("rows"),
        (length("name") + len(NAME_SEPARATOR)).alias("length"),
        when(isnotnull("name"), struct(*EVENT_ORDER_COLUMNS, "name")).alias("newest"),
    )


def summed_gains(parts: DataFrame) -> DataFrame:
    """Compact deltas to one row per category and timestamp, without changing the results of later searches."""
    return parts.groupBy("category", "ts").agg(
        *(F.max(name).alias(name) for name in ("seq", "newest")),
        *(F.sum(name).alias(name) for name in ("rows", "length")),
    )


def resolve_searches_as_of(
    searches: DataFrame, category_deltas: DataFrame
) -> DataFrame:
    """Join each search to its category's state as of the search time. Searches with no results get nulls.

    The product list itself is not copied. ``ts`` and ``last_product_seq`` identify its snapshot, even if older products
    arrive late, and :func:`with_product_lists` rebuilds it.
    """
    deltas_by_term = category_deltas.selectExpr(
        "category AS search_term",
        *EVENT_ORDER_COLUMNS,
        "rows",
        "length",
        "newest.name",
        "seq AS product_seq",
    )
    joined = join_as_of(
        searches,
        deltas_by_term,
        ["search_term"],
        rows_seen=total("rows"),
        length_seen=total("length"),
        newest_product=latest("name"),
        last_product_seq=greatest("product_seq"),
    )
    has_results = col("rows_seen") > 0
    return joined.select(
        *("seq", "ts", "client_id", "search_term"),
        when(has_results, col("search_term")).alias("matched_category"),
        when(has_results, col("rows_seen")).alias("total_products"),
        "newest_product",
        when(
            has_results, F.greatest(col("length_seen") - len(NAME_SEPARATOR), lit(0))
        ).alias("csv_length"),
        "last_product_seq",
    )


def with_product_lists(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Add the full product list as of each search, as ``all_products_array`` and ``products_in_category``.

    The list is copied for every search, so use this only on small inputs, such as searches about to be displayed.
    """
    has_seq_bound = "last_product_seq" in searches.columns
    listings = build_listings(products).withColumnRenamed("category", "search_term")
    renamed_searches = searches.withColumnsRenamed(
        {"seq": "search_seq", "ts": "search_ts"}
    )
    matched = lookup(
        listings, renamed_searches, ["search_term"], ["seq"], "inner"
    ).filter("ts <= search_ts")
    pages = build_time_pages(
        matched.filter("seq <= last_product_seq") if has_seq_bound else matched,
        "search_seq",
    )
    product_lists = _collect_name_lists(pages, "search_seq").select(
        col("search_seq").alias("seq"),
        array_join("names", NAME_SEPARATOR).alias("products_in_category"),
        col("entries").alias("total_products"),
        col("names").alias("all_products_array"),
    )
    return searches.drop("total_products").join(product_lists, "seq", "left")


def client_feed(
    searches: DataFrame, products: DataFrame, client_id: str, limit: int
) -> DataFrame:
    """Return a client's first ``limit`` searches, each with its full product list as of the search time."""
    first_searches = materialize_if_large(
        top_n(
            searches.filter(col("client_id") == client_id), EVENT_ORDER_COLUMNS, limit
        )
    )
    return with_product_lists(first_searches, products).select(
        *("position", "seq", "client_id", "search_term"),
        when(isnotnull("total_products"), col("search_term")).alias("matched_category"),
        *("products_in_category", "total_products", "all_products_array"),
    )


def find_unmatched_terms(
    searches: DataFrame, products: DataFrame, is_allowed: Column
) -> DataFrame:
    """Return the terms that match no category with an allowed product, with search statistics and the ``cause``."""
    categories = materialize_if_large(
        products.groupBy("category").agg(bool_or(is_allowed).alias("stocked"))
    )
    normalized_categories = (
        categories.filter("stocked")
        .groupBy(normalized("category").alias("spelling"))
        .count()
    )
    term_stats = searches.groupBy("search_term").agg(
        F.count("*").alias("searches"),
        count_distinct("client_id").alias("client_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    cause = (
        when(isnotnull("category"), "all_rejected")
        .when(isnotnull("count"), "case_or_spacing")
        .otherwise("no_category")
    )
    return (
        term_stats.join(categories, col("search_term") == col("category"), "left")
        .filter("stocked IS NOT TRUE")
        .join(
            normalized_categories, normalized("search_term") == col("spelling"), "left"
        )
        .select(*term_stats.columns, cause.alias("cause"))
    )


def _collect_name_lists(pages: DataFrame, key: str) -> DataFrame:
    """Aggregate :func:`build_time_pages` output by key into an ``entries`` count and non-null ``names`` in event order."""
    page = struct("page", array_compact("listed.name").alias("names"))
    return pages.groupBy(key).agg(
        F.sum(size("listed")).alias("entries"),
        flatten(sort_array(collect_list(page))["names"]).alias("names"),
    )
