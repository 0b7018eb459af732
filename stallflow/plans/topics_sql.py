"""DuckDB reference queries for the jobs that process raw topic logs."""

from stallflow.plans.common_sql import RECORDS, utc_table

TOPIC_OFFSETS = """
SELECT *, count(*) OVER (PARTITION BY topic) AS partition_count,
       sum(messages_available) OVER (PARTITION BY topic)::BIGINT AS total_messages
FROM (SELECT topic, partition_id, min(record_offset) AS low_offset, max(record_offset) + 1 AS high_offset,
             high_offset - low_offset AS messages_available, count(DISTINCT record_offset) AS records
      FROM topic_records GROUP BY topic, partition_id)"""

LOG_COMPACT = f"""
SELECT topic, partition_id, record_offset, record_key, ts, record_value FROM {RECORDS} WHERE record_key IS NOT NULL
QUALIFY record_offset = max(record_offset) OVER (PARTITION BY topic, partition_id, record_key)
    AND record_value IS NOT NULL"""

LOG_RETENTION = f"""
SELECT topic, partition_id, record_offset, ts, size AS size_bytes,
       sum(size) OVER (PARTITION BY topic, partition_id ORDER BY record_offset DESC)::BIGINT AS tail_bytes
FROM {RECORDS} QUALIFY tail_bytes <= 2097152 AND (ts IS NULL OR ts >= TIMESTAMP '2025-01-06')"""

TOPIC_FANOUT_FANIN = f"""
SELECT unnest(['topic-1', 'topic-2']) AS topic, seq, ts, message_id AS record_key, content AS record_value
FROM {utc_table("chat_messages")}"""

CONSUMER_GROUPS_STREAM = f"""
WITH placed AS (
    SELECT *, min(record_offset) FILTER (ts >= TIMESTAMP '2025-01-01') OVER (PARTITION BY topic, partition_id) AS start
    FROM {RECORDS} WHERE NOT starts_with(topic, '__')),
consumed AS (
    SELECT 'earliest' AS group_id, * FROM placed
    UNION ALL
    SELECT 'latest', * FROM placed WHERE record_offset >= start)
SELECT group_id, topic, partition_id, count(*) AS records, sum(size)::BIGINT AS value_bytes,
       min(record_offset) AS first_offset, max(record_offset) + 1 AS committed_offset
FROM consumed GROUP BY group_id, topic, partition_id"""

TOPIC_TRAFFIC_STREAM = f"""
SELECT topic, hour_start, count(*) AS records, sum(size)::BIGINT AS value_bytes, max(size) AS max_bytes,
       count(*) FILTER (record_value IS NULL) AS tombstones, max(in_partition) / count(*) AS busiest_share
FROM (SELECT *, date_trunc('hour', ts) AS hour_start,
             count(*) OVER (PARTITION BY topic, date_trunc('hour', ts), partition_id) AS in_partition
      FROM {RECORDS} WHERE ts IS NOT NULL)
GROUP BY topic, hour_start"""
