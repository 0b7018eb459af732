"""DuckDB reference query for the identity resolution job."""

from stallflow.plans.common_sql import strip_whitespace

CLIENT_IDENTITY_GROUPS = f"""
WITH RECURSIVE carried AS (
    SELECT DISTINCT * FROM (
        SELECT seq, {strip_whitespace("unnest([body_client_id, query_client_id, header_client_id])")} AS id FROM api_requests)
    WHERE id <> ''),
links AS (SELECT DISTINCT a.id, b.id AS other FROM carried a JOIN carried b USING (seq)),
reached AS (
    SELECT id, id AS origin FROM carried
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other),
members AS (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)
SELECT id AS client_id, group_id, group_size, group_requests
FROM members JOIN (
    SELECT group_id, count(DISTINCT id) AS group_size, count(DISTINCT seq) AS group_requests
    FROM members JOIN carried USING (id) GROUP BY group_id) USING (group_id)"""
