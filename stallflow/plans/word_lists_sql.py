"""DuckDB reference queries for the word-list jobs."""

from stallflow.plans.common_sql import strip_whitespace, utc_table

_PERIODS_SUBQUERY = f"""(
WITH known AS (
    SELECT word_list, lower({strip_whitespace("word")}) AS word, action IN ('ADD', 'add') AS bans, ts, seq, source, request_id
    FROM {utc_table("word_updates")}
    WHERE word_list = 'shop' AND action IN ('ADD', 'REMOVE') OR word_list = 'chat' AND action IN ('add', 'remove')),
switches AS (
    SELECT * FROM known WHERE word <> ''
    QUALIFY bans <> lag(bans, 1, false) OVER (PARTITION BY word_list, word ORDER BY ts, seq))
SELECT word_list, word, seq AS opened_seq, ts AS valid_from, source, request_id,
       lead(ts) OVER (PARTITION BY word_list, word ORDER BY ts, seq) AS valid_to
FROM switches QUALIFY bans)"""

BANNED_WORD_PERIODS = (
    f"SELECT word_list, word, opened_seq, valid_from, valid_to FROM {_PERIODS_SUBQUERY}"
)

BANNED_WORDS_CURRENT = f"""
SELECT word, valid_from AS added_at, source, request_id,
       row_number() OVER (ORDER BY valid_from, opened_seq)::INT AS position
FROM {_PERIODS_SUBQUERY} WHERE word_list = 'shop' AND valid_to IS NULL"""

CHAT_WORD_LIST = f"""
SELECT coalesce(list(word ORDER BY valid_from, opened_seq), []) AS banned_words, count(*)::INT AS word_count
FROM {_PERIODS_SUBQUERY} WHERE word_list = 'chat' AND valid_to IS NULL"""

WORD_LOOKUP = f"""
SELECT seq, asked.word, banned.word IS NOT NULL AS is_banned, added_at, source, request_id
FROM (SELECT seq, {strip_whitespace("word")} AS word FROM word_commands WHERE command = 'check') asked
LEFT JOIN ({BANNED_WORDS_CURRENT}) banned ON lower(asked.word) = banned.word
WHERE asked.word <> ''"""

WORD_BULK_ADD = f"""
WITH items AS (
    SELECT seq, {strip_whitespace("unnest(words)")} AS word, generate_subscripts(words, 1) AS item
    FROM word_commands WHERE command = 'bulk-add'),
judged AS (
    SELECT *, row_number() OVER (PARTITION BY seq, lower(word) ORDER BY item) = 1
              AND lower(word) NOT IN (SELECT word FROM ({BANNED_WORDS_CURRENT})) AS is_new
    FROM items)
SELECT seq,
       coalesce(list(word ORDER BY item) FILTER (word <> '' AND is_new), []) AS added,
       coalesce(list(word ORDER BY item) FILTER (word <> '' AND NOT is_new), []) AS skipped,
       len(added)::INT AS total_added, len(skipped)::INT AS total_skipped
FROM judged GROUP BY seq"""
