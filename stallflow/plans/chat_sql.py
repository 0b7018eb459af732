"""DuckDB reference queries for the chat jobs."""

from stallflow.plans.common_sql import utc_table
from stallflow.plans.word_lists_sql import BANNED_WORD_PERIODS

_EVENTS = (
    f"(SELECT * FROM {utc_table('block_events')} WHERE action IN ('block', 'unblock'))"
)

_MESSAGES = f"""(
SELECT m.seq, m.ts, m.sender, m.receiver,
       coalesce(last(e.action ORDER BY e.ts, e.seq) FILTER (e.ts <= m.ts) = 'block', false) AS held,
       coalesce(last(e.action ORDER BY e.ts, e.seq) = 'block', false) AS held_now,
       min(e.ts) FILTER (e.action = 'unblock' AND e.ts > m.ts) AS next_unblock
FROM {utc_table("chat_messages")} m LEFT JOIN {_EVENTS} e ON e.user_id = m.receiver AND e.blocked_user_id = m.sender
GROUP BY m.seq, m.ts, m.sender, m.receiver)"""

BLOCKLIST_STATE = f"""
SELECT user_id, blocked_user_id, min(ts) AS blocked_since, count(*) OVER (PARTITION BY user_id) AS list_size
FROM {_EVENTS} e
WHERE action = 'block' AND user_id IS NOT NULL AND blocked_user_id IS NOT NULL AND NOT EXISTS (
    FROM {_EVENTS} later
    WHERE later.user_id = e.user_id AND later.blocked_user_id = e.blocked_user_id AND later.action = 'unblock'
      AND (later.ts > e.ts OR later.ts = e.ts AND later.seq > e.seq))
GROUP BY user_id, blocked_user_id"""

BLOCK_PERIODS_STREAM = f"""
WITH switches AS (
    FROM {_EVENTS} WHERE user_id IS NOT NULL AND blocked_user_id IS NOT NULL
    QUALIFY action <> lag(action, 1, 'unblock') OVER (PARTITION BY user_id, blocked_user_id ORDER BY ts, seq))
SELECT seq AS opened_seq, user_id, blocked_user_id, ts AS blocked_from, lead(seq) OVER pair AS closed_seq,
       lead(ts) OVER pair AS blocked_to,
       sum(if(action = 'block', 1, -1)) OVER (PARTITION BY user_id ORDER BY ts, seq)::BIGINT AS list_size
FROM switches WINDOW pair AS (PARTITION BY user_id, blocked_user_id ORDER BY ts, seq) QUALIFY action = 'block'
"""

CHAT_BLOCK_CHECK = f"""
SELECT sender, count(*) AS messages, count(*) FILTER (held) AS blocked_then, count(*) FILTER (held_now) AS blocked_now,
       count(DISTINCT receiver) FILTER (held) AS blocking_receivers, max(ts) FILTER (held) AS last_blocked_at
FROM {_MESSAGES} WHERE sender IS NOT NULL GROUP BY sender"""

CHAT_RELEASE_ON_UNBLOCK = f"""
SELECT seq, sender, receiver,
       CASE WHEN NOT held THEN 'delivered' WHEN next_unblock IS NULL THEN 'withheld' ELSE 'released' END AS status,
       if(held, next_unblock, ts) AS delivered_at
FROM {_MESSAGES}"""


def _censor_sql(validity_predicate: str) -> str:
    """Build the masking query. Words containing ``*`` are always joined, as they may match previously masked text."""
    return f"""
    SELECT seq,
           list_reduce(list_prepend(content, words), lambda text, word:
               regexp_replace(text, regexp_escape(word), repeat('*', length(word)), 'gi')) AS filtered_content,
           was_filtered
    FROM chat_messages JOIN (
        SELECT seq, list(word ORDER BY -length(word), valid_from, opened_seq) FILTER (word IS NOT NULL) AS words,
               coalesce(bool_or(contains(text, word)), false) AS was_filtered
        FROM (SELECT seq, ts, lower(content) AS text FROM {utc_table("chat_messages")})
        LEFT JOIN (SELECT * FROM ({BANNED_WORD_PERIODS}) WHERE word_list = 'chat')
          ON (contains(text, word) OR contains(word, '*')) AND {validity_predicate}
        GROUP BY seq) USING (seq)"""


CHAT_CENSOR = _censor_sql("valid_to IS NULL")

CHAT_MODERATION_STREAM = f"""
SELECT seq, message_id, sender, receiver, content AS original_content,
       if(held, '[BLOCKED]', filtered_content) AS filtered_content, held AS was_blocked,
       was_filtered AND NOT held AS was_filtered, sent_at
FROM chat_messages
JOIN (SELECT seq, held FROM {_MESSAGES}) USING (seq)
JOIN ({_censor_sql("valid_from <= ts AND coalesce(ts < valid_to, true)")}) USING (seq)"""
