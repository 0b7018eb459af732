"""DuckDB reference queries for the monitoring jobs."""

from stallflow.plans.common_sql import step_start, utc_table

_SAMPLES = utc_table("bean_samples")

BROKER_DOWN_ALERTS = f"""
SELECT cluster_name, instance, last_seen, last_seen + INTERVAL 60 SECONDS AS fired_at, back_at,
       (epoch_us(coalesce(back_at, horizon)) - epoch_us(last_seen)) // 1000 AS silent_ms
FROM (SELECT cluster_name, instance, ts AS last_seen,
             lead(ts) OVER (PARTITION BY cluster_name, instance ORDER BY ts) AS back_at
      FROM (SELECT DISTINCT cluster_name, instance, ts FROM {_SAMPLES} WHERE job = 'broker'))
JOIN (SELECT cluster_name, max(ts) AS horizon FROM {_SAMPLES} GROUP BY cluster_name) USING (cluster_name)
WHERE coalesce(back_at, horizon) > fired_at"""

CONNECTOR_STATUS_PERIODS = rf"""
WITH parsed AS (
    SELECT cluster_name, ts, unnest(regexp_extract(
        bean, '(?s)^link\.task<connector=(.+), task=(\d+)><>status: ([a-z]+)$', ['connector', 'task', 'status']))
    FROM {_SAMPLES} WHERE job = 'connect'),
statuses AS (SELECT cluster_name, connector, task, ts, min(status) AS status FROM parsed WHERE task <> '' GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_name, connector, task ORDER BY ts)
              - row_number() OVER (PARTITION BY cluster_name, connector, task, status ORDER BY ts) AS island
    FROM statuses)
SELECT cluster_name, connector, task, min(ts) AS started_at, status,
       lead(min(ts)) OVER (PARTITION BY cluster_name, connector, task ORDER BY min(ts)) AS ended_at, count(*) AS samples
FROM islands GROUP BY cluster_name, connector, task, status, island"""

ALERT_HOLD_STREAM = f"""
WITH readings AS (
    SELECT cluster_name, instance, {step_start(15)} AS step_start, last(reading ORDER BY ts, reading) AS reading
    FROM {_SAMPLES}
    WHERE bean = 'broker.server<type=ReplicaManager, name=UnderReplicatedPartitions><>Value' AND isfinite(reading)
    GROUP BY ALL),
breaches AS (
    SELECT cluster_name, step_start, sum(reading) AS value,
           epoch(step_start) / 15 - row_number() OVER (PARTITION BY cluster_name ORDER BY step_start) AS island
    FROM readings GROUP BY cluster_name, step_start HAVING sum(reading) > 0)
SELECT cluster_name, step_start, value, min(step_start) OVER (PARTITION BY cluster_name, island) AS active_since,
       if(step_start >= active_since + INTERVAL 60 SECONDS, 'firing', 'pending') AS state, 'critical' AS severity
FROM breaches"""


def _render_template(template: str) -> str:
    return rf"""array_to_string([
        if(regexp_matches(piece, '^\$[1-9]'), captured[try_cast(piece[2] AS INT)], piece)
        FOR piece IN regexp_extract_all({template}, '\$[1-9]?|[^$]+')], '')"""


def _sanitize_name(template: str) -> str:
    return f"lower(regexp_replace({_render_template(template)}, '[^A-Za-z0-9:]+', '_', 'g'))"


_CAPTURE_GROUPS = ", ".join(
    f"try(regexp_extract(bean, bean_pattern, {group}))" for group in range(1, 10)
)

METRIC_RELABEL = f"""
WITH matched AS MATERIALIZED (
    SELECT *, [{_CAPTURE_GROUPS}] AS captured
    FROM (SELECT DISTINCT job, bean FROM bean_samples) JOIN exporter_rules USING (job)
    WHERE try(regexp_matches(bean, bean_pattern)) QUALIFY rule_id = min(rule_id) OVER (PARTITION BY job, bean)),
pairs AS (
    SELECT job, bean,
           nullif({_sanitize_name("label.label_name")}, '') || '=' || nullif({_render_template("label.label_value")}, '') AS pair
    FROM (SELECT job, bean, captured, unnest(labels) AS label FROM matched)),
named AS (SELECT * EXCLUDE (labels), {_sanitize_name("name_template")} AS metric_name FROM matched)
SELECT ts, cluster_name, instance, rule_id, metric_name, coalesce(labels, []) AS labels, metric_type,
       coalesce(fixed_value, reading) * coalesce(value_factor, 1) AS value
FROM (SELECT DISTINCT * FROM {_SAMPLES}) JOIN named USING (job, bean)
LEFT JOIN (SELECT job, bean, list(pair ORDER BY pair) AS labels FROM pairs WHERE pair IS NOT NULL GROUP BY ALL)
    USING (job, bean)
WHERE isfinite(value)"""


def _step_sums_sql(metric_predicate: str) -> str:
    return f"""
    SELECT cluster_name, metric_name, step_start, sum(value) AS total, count(*) AS series_count, total > 0 AS breached
    FROM (SELECT cluster_name, metric_name, instance, labels, {step_start(15)} AS step_start,
                 last(value ORDER BY ts, value) AS value
          FROM ({METRIC_RELABEL}) WHERE {metric_predicate} GROUP BY ALL)
    GROUP BY cluster_name, metric_name, step_start"""


METRIC_SUM = _step_sums_sql("metric_type = 'GAUGE'")

METRIC_COUNTER_RATES = f"""
WITH readings AS (
    SELECT cluster_name, metric_name, instance, labels, ts, max(value) AS value
    FROM ({METRIC_RELABEL}) WHERE metric_type = 'COUNTER' GROUP BY ALL),
compared AS (
    SELECT *, value - lag(value) OVER (PARTITION BY cluster_name, metric_name, instance, labels ORDER BY ts) AS change
    FROM readings)
SELECT cluster_name, metric_name, {step_start(900)} AS window_start, sum(if(change < 0, value, change)) AS increase,
       increase / 900 AS rate_per_second, count(*) FILTER (change < 0) AS resets,
       count(DISTINCT (instance, labels)) AS series_count
FROM compared WHERE change IS NOT NULL GROUP BY cluster_name, metric_name, window_start"""

REPLICATION_ALERTING = f"""
WITH sums AS ({_step_sums_sql("metric_name = 'broker_server_replicamanager_underreplicatedpartitions'")}),
runs AS (
    SELECT cluster_name, min(step_start) AS active_since, max(step_start) + INTERVAL 15 SECONDS AS ended_at,
           min(step_start) + INTERVAL 70 SECONDS AS first_at
    FROM (SELECT *, epoch(step_start) / 15 - row_number() OVER (PARTITION BY cluster_name ORDER BY step_start) AS island
          FROM sums WHERE breached)
    GROUP BY cluster_name, island HAVING count(*) >= 5),
reminders AS (SELECT *, unnest(range(first_at, ended_at, INTERVAL 1 HOUR)) AS ts FROM runs),
sent AS (
    SELECT cluster_name, active_since, ts AS notified_at, if(ts = first_at, 'firing', 'repeat') AS kind, total AS value
    FROM (SELECT *, {step_start(15)} AS step_start FROM reminders) JOIN sums USING (cluster_name, step_start)
    UNION ALL
    SELECT cluster_name, active_since, ended_at, 'resolved', NULL FROM runs
    WHERE EXISTS (FROM sums WHERE sums.cluster_name = runs.cluster_name AND step_start >= ended_at))
SELECT *, 'UnderReplicatedPartitions' AS alert_name, 'critical' AS severity FROM sent"""
