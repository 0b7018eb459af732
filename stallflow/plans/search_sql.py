"""DuckDB reference queries for the search jobs."""

from stallflow.plans.common_sql import strip_whitespace, utc_table
from stallflow.plans.moderation_sql import ALLOWED_PRODUCTS

_SEARCHES = f"""(
SELECT seq, ts, {strip_whitespace("id_client")} AS client_id, {strip_whitespace("word_search")} AS search_term
FROM {utc_table("search_requests")} WHERE client_id <> '' AND search_term <> '')"""


def _category_table_sql(products: str) -> str:
    return f"""
    SELECT category, count(*) AS product_count,
           coalesce(list(name ORDER BY ts, seq) FILTER (name IS NOT NULL), []) AS all_products,
           coalesce(string_agg(name, ', ' ORDER BY ts, seq), '') AS products_csv
    FROM {products} WHERE category IS NOT NULL GROUP BY category"""


def _with_product_lists_sql(searches: str) -> str:
    return f"""(
    SELECT s.seq, s.ts, client_id, search_term, p.category AS matched_category,
           nullif(count(p.seq), 0) AS total_products,
           if(count(p.seq) > 0, coalesce(list(name ORDER BY p.ts, p.seq) FILTER (name IS NOT NULL), []), NULL) AS names,
           if(count(p.seq) > 0, coalesce(string_agg(name, ', ' ORDER BY p.ts, p.seq), ''), NULL) AS csv
    FROM {searches} s LEFT JOIN {utc_table("product_events")} p ON p.category = s.search_term AND p.ts <= s.ts
    GROUP BY s.seq, s.ts, client_id, search_term, p.category)"""


PRODUCTS_BY_CATEGORY = _category_table_sql(ALLOWED_PRODUCTS)

PRODUCT_PAGES_BY_CATEGORY = f"""
SELECT category, skipped // 100 AS page, all_products[skipped + 1 : skipped + 100] AS products
FROM (SELECT *, unnest(range(0, len(all_products), 100)) AS skipped FROM ({PRODUCTS_BY_CATEGORY}))"""

CATEGORY_TABLE_STREAM = _category_table_sql("product_events")

ALLOWED_PRODUCTS_PER_SEARCH = f"""
SELECT seq, client_id, search_term, category AS matched_category, product_count AS total_products,
       sha256(products_csv) AS products_sha256
FROM {_SEARCHES} LEFT JOIN ({PRODUCTS_BY_CATEGORY}) ON category = search_term"""

SEARCH_FEED_STREAM = f"""
SELECT seq, client_id, search_term, matched_category, total_products, names[-1] AS newest_product,
       length(csv) AS csv_length
FROM {_with_product_lists_sql(_SEARCHES)}"""

_FIRST_CLIENT_SEARCHES = (
    f"(SELECT * FROM {_SEARCHES} WHERE client_id = '123' ORDER BY ts, seq LIMIT 10)"
)

CLIENT_FEED = f"""
SELECT row_number() OVER (ORDER BY ts, seq)::INT AS position, seq, client_id, search_term, matched_category,
       csv AS products_in_category, total_products, names AS all_products_array
FROM {_with_product_lists_sql(_FIRST_CLIENT_SEARCHES)}"""

PRODUCT_NAME_SEARCH = rf"""
WITH terms AS (
    SELECT search_term, count(*) AS searches, regexp_extract_all(lower(search_term), '[\pL\pN]+') AS wanted
    FROM {_SEARCHES} GROUP BY search_term),
named AS (
    SELECT name, count(*) AS documents, count(DISTINCT product_id) AS products,
           regexp_extract_all(lower(name), '[\pL\pN]+') AS held
    FROM {ALLOWED_PRODUCTS} GROUP BY name)
SELECT search_term, name, documents, products, searches
FROM terms JOIN named ON len(wanted) > 0 AND list_has_all(held, wanted)"""

UNANSWERED_SEARCH_TERMS = f"""
WITH stocked AS (SELECT DISTINCT category FROM {ALLOWED_PRODUCTS} WHERE category IS NOT NULL)
SELECT search_term, count(*) AS searches, count(DISTINCT client_id) AS client_count, min(ts) AS first_seen,
       max(ts) AS last_seen,
       CASE WHEN search_term IN (SELECT category FROM product_events) THEN 'all_rejected'
            WHEN lower(search_term) IN (SELECT lower({strip_whitespace("category")}) FROM stocked) THEN 'case_or_spacing'
            ELSE 'no_category' END AS cause
FROM {_SEARCHES} WHERE search_term NOT IN (FROM stocked) GROUP BY search_term"""
