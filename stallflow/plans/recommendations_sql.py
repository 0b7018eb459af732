"""DuckDB reference queries for the recommendation jobs."""

from stallflow.plans.common_sql import RECORDS, strip_whitespace
from stallflow.plans.moderation_sql import ALLOWED_PRODUCTS

_CLIENT_ID = """coalesce(
    nullif(body_client_id, ''), nullif(query_client_id, ''), nullif(header_client_id, ''), 'client_' || seq)"""

_SEARCHED_WORDS = f"""(
SELECT * FROM (
    SELECT ts, {strip_whitespace(_CLIENT_ID)} AS client_id, {strip_whitespace("unnest(search_words)")} AS spelling
    FROM api_requests WHERE endpoint = '/search')
WHERE client_id <> '' AND spelling <> '')"""


def _matching_tags_sql(products: str) -> str:
    return f"""(
    SELECT * FROM (SELECT DISTINCT lower(spelling) AS word FROM {_SEARCHED_WORDS})
    JOIN (SELECT seq, name AS product_name, lower(description) AS text, lower(unnest(tags)) AS tag FROM {products})
      ON contains(tag, word) OR contains(text, word))"""


def _scores_sql(products: str, searched_words: str = _SEARCHED_WORDS) -> str:
    return f"""
    SELECT client_id, product_name, sum(hits)::BIGINT AS match_count, list(spelling ORDER BY spelling) AS matched_words,
           list(hits ORDER BY spelling) AS word_hits
    FROM (SELECT client_id, product_name, spelling, count(*) AS hits
          FROM {searched_words} JOIN {_matching_tags_sql(products)} ON word = lower(spelling) GROUP BY ALL)
    GROUP BY client_id, product_name"""


def _top_ten_sql(products: str) -> str:
    return f"""
    SELECT client_id,
           row_number() OVER (PARTITION BY client_id ORDER BY match_count DESC, product_name NULLS LAST)::INT AS rank,
           product_name, match_count, matched_words, word_hits
    FROM ({_scores_sql(products)}) QUALIFY rank <= 10"""


KEYWORD_PRODUCT_MATCHES = f"""
SELECT word, product_name, count(*) AS match_count, count(*) FILTER (contains(tag, word)) AS tag_matches,
       count(DISTINCT seq) AS product_rows
FROM {_matching_tags_sql("product_events")} GROUP BY word, product_name"""

RECOMMENDATION_SCORES = _scores_sql("product_events")

RECOMMEND_TOP_GLOBAL = f"""
SELECT row_number() OVER (ORDER BY client_id, match_count DESC, product_name NULLS LAST)::INT AS position, *
FROM ({RECOMMENDATION_SCORES}) QUALIFY position <= 10"""

RECOMMEND_TOP_PER_CLIENT = _top_ten_sql("product_events")

RECOMMENDATIONS_STREAM = f"SELECT client_id, rank, product_name, match_count FROM ({RECOMMEND_TOP_PER_CLIENT})"

LAKE_RECOMMENDER = _top_ten_sql(ALLOWED_PRODUCTS)

_IS_BEFORE_CUTOFF = "ts < TIMESTAMP '2025-01-04'"
_PRODUCTS_BEFORE_CUTOFF = f"(SELECT * FROM product_events WHERE {_IS_BEFORE_CUTOFF})"

RECOMMENDATION_BACKTEST = f"""
WITH scores AS ({_scores_sql(_PRODUCTS_BEFORE_CUTOFF, f"(SELECT * FROM {_SEARCHED_WORDS} WHERE {_IS_BEFORE_CUTOFF})")}),
lists AS (
    SELECT client_id, [product_name] AS name,
           row_number() OVER (PARTITION BY client_id ORDER BY match_count DESC, product_name NULLS LAST)::INT AS rank
    FROM scores QUALIFY rank <= 10),
popular AS (
    SELECT [product_name] AS name FROM scores
    GROUP BY product_name ORDER BY count(*) DESC, product_name NULLS LAST LIMIT 10),
later AS (SELECT DISTINCT client_id, lower(spelling) AS word FROM {_SEARCHED_WORDS} WHERE NOT {_IS_BEFORE_CUTOFF}),
found AS (
    SELECT DISTINCT client_id, word, [product_name] AS name
    FROM later JOIN {_matching_tags_sql(_PRODUCTS_BEFORE_CUTOFF)} USING (word))
SELECT client_id, later_words, coalesce(recommended, 0) AS recommended, coalesce(hits, 0) AS hits,
       coalesce(popular_hits, 0) AS popular_hits, first_hit_rank, coalesce(covered_words, 0) AS covered_words
FROM (SELECT client_id, count(*) AS later_words FROM later GROUP BY ALL)
LEFT JOIN (SELECT client_id, max(rank) AS recommended FROM lists GROUP BY ALL) USING (client_id)
LEFT JOIN (SELECT client_id, count(DISTINCT rank)::INT AS hits, min(rank) AS first_hit_rank,
                  count(DISTINCT word) AS covered_words
           FROM found JOIN lists USING (client_id, name) GROUP BY ALL) USING (client_id)
LEFT JOIN (SELECT client_id, count(DISTINCT name)::INT AS popular_hits
           FROM found JOIN popular USING (name) GROUP BY ALL) USING (client_id)"""

TOPIC_SAMPLE_MATCH = f"""
SELECT *, position <= 10 AS in_sample, count(*) OVER () AS total_found,
       count(*) FILTER (is_match) OVER () AS matched_count
FROM (SELECT row_number() OVER (ORDER BY ts NULLS LAST, partition_id, record_offset)::INT AS position, partition_id,
             record_offset, size AS value_length, coalesce(record_key = encode('123'), false) AS is_match
      FROM {RECORDS} WHERE topic = 'client-recommendations' QUALIFY position <= 100)"""
