"""DuckDB reference queries for the product scans and moderation reports."""

from stallflow.plans.common_sql import strip_whitespace, utc_table
from stallflow.plans.word_lists_sql import BANNED_WORD_PERIODS, BANNED_WORDS_CURRENT

# One row per product and matching ban period, flagging whether the ban was active at event time and is active now.
_VIOLATIONS = rf"""(
WITH entries AS (
    SELECT *, if(regexp_matches(word, '^[\pL\pN_]'), '(^|[^\pL\pN_])', '[\pL\pN_]') || regexp_escape(word)
              || if(regexp_matches(word, '[\pL\pN_]$'), '($|[^\pL\pN_])', '[\pL\pN_]') AS pattern
    FROM ({BANNED_WORD_PERIODS}) WHERE word_list = 'shop'),
fields AS (
    SELECT seq, ts, lower(description) AS text, false AS is_tag FROM {utc_table("product_events")}
    UNION ALL
    SELECT seq, ts, lower({strip_whitespace("unnest(tags)")}), true FROM {utc_table("product_events")}),
containing AS MATERIALIZED (SELECT * FROM fields JOIN entries ON contains(text, word))
SELECT DISTINCT seq, word, valid_from <= ts AND coalesce(ts < valid_to, true) AS at_the_time, valid_to IS NULL AS today
FROM containing WHERE is_tag AND text = word OR regexp_matches(text, pattern))"""

_CLASSIFIED_PRODUCTS = f"""(
SELECT *, description IS NOT NULL AND words_then IS NULL AS passed,
       description IS NOT NULL AND words_now IS NULL AS passes
FROM {utc_table("product_events")}
LEFT JOIN (
    SELECT seq, list(word ORDER BY word) FILTER (at_the_time) AS words_then,
           list(word ORDER BY word) FILTER (today) AS words_now
    FROM {_VIOLATIONS} GROUP BY seq) USING (seq))"""

ALLOWED_PRODUCTS = f"(SELECT * FROM {_CLASSIFIED_PRODUCTS} WHERE passes)"

CATALOG_REMODERATION = f"""
SELECT seq, product_id, store_id, if(passed, 'withdraw', 'reinstate') AS change,
       coalesce(words_then, words_now) AS words
FROM {_CLASSIFIED_PRODUCTS} WHERE passed <> passes"""

MODERATION_STATS_STREAM = f"""
SELECT count(*) AS total, count(description) FILTER (NOT passed) AS filtered, count(*) FILTER (passed) AS clean,
       count(*) FILTER (description IS NULL) AS errors,
       (SELECT count(*) FROM ({BANNED_WORDS_CURRENT})) AS banned_words_count
FROM {_CLASSIFIED_PRODUCTS}"""

STORE_MODERATION_DAILY = f"""
WITH judged AS (SELECT *, ts::DATE AS day FROM {_CLASSIFIED_PRODUCTS}),
offences AS (SELECT store_id, day, unnest(words_then) AS word FROM judged WHERE description IS NOT NULL),
days AS (
    SELECT store_id, day, count(*) AS total, count(*) FILTER (passed) AS clean,
           count(description) FILTER (NOT passed) AS filtered, count(*) FILTER (description IS NULL) AS errors
    FROM judged GROUP BY store_id, day)
SELECT *, filtered / total AS filtered_share,
       (SELECT word FROM offences WHERE offences.store_id IS NOT DISTINCT FROM days.store_id AND offences.day = days.day
        GROUP BY word ORDER BY count(*) DESC, word LIMIT 1) AS top_word
FROM days"""


def _mark_word_boundaries(expr: str) -> str:
    """Return SQL that inserts two markers at each word boundary: ``chr(1)`` ends a match and ``chr(2)`` starts one."""
    return rf"regexp_replace({expr}, '[\pL\pN_]+', chr(1) || chr(2) || '\0' || chr(1) || chr(2), 'g')"


# One row per product, field and matching word from the current ban list. Field 0 is the description; the rest are tags.
_HITS = f"""(
WITH entries AS (
    SELECT word, position, chr(2) || trim({_mark_word_boundaries("word")}, chr(1) || chr(2)) || chr(1) AS needle
    FROM ({BANNED_WORDS_CURRENT})),
fields AS (
    SELECT seq, store_id, 0 AS field, lower(description) AS text FROM product_events
    UNION ALL
    SELECT seq, store_id, generate_subscripts(tags, 1), lower({strip_whitespace("unnest(tags)")}) FROM product_events),
containing AS MATERIALIZED (SELECT * FROM fields JOIN entries ON contains(text, word))
SELECT seq, store_id, field, word, position,
       if(field > 0 AND text = word, 1, len(string_split({_mark_word_boundaries("text")}, needle)) - 1) AS hits
FROM containing WHERE hits > 0)"""


def _scan(field_predicate: str) -> str:
    return f"""
    SELECT seq, count(word) > 0 AS has_profanity, coalesce(sum(hits), 0)::INT AS profanity_count,
           coalesce(list(word ORDER BY field, -length(word), position) FILTER (hits > 0), []) AS banned_words_found
    FROM product_events LEFT JOIN (
        SELECT seq, word, position, min(field) AS field, sum(hits) AS hits
        FROM {_HITS} WHERE {field_predicate} GROUP BY seq, word, position) USING (seq)
    GROUP BY seq"""


DESCRIPTION_SCAN = _scan("field = 0")

TAG_SCAN = _scan("field > 0")

BANNED_WORD_IMPACT = f"""
SELECT word, coalesce(sum(hits) FILTER (field = 0), 0)::BIGINT AS description_hits,
       coalesce(sum(hits) FILTER (field > 0), 0)::BIGINT AS tag_hits, count(DISTINCT seq) AS products,
       count(DISTINCT store_id) AS stores, count(DISTINCT seq) FILTER (alone) AS sole_reason
FROM ({BANNED_WORDS_CURRENT})
LEFT JOIN (SELECT *, count(DISTINCT word) OVER (PARTITION BY seq) = 1 AS alone FROM {_HITS}) USING (word)
GROUP BY word"""
