"""SQL fragments shared by the DuckDB reference queries, which favour clear correctness over performance."""


def utc_table(table: str) -> str:
    """Return a subquery with ``ts`` as a naive UTC timestamp, so results don't depend on the session time zone."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM {table})"


def strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def step_start(seconds: int) -> str:
    return f"time_bucket(INTERVAL {seconds} SECONDS, ts, TIMESTAMP '1970-01-01')"


RECORDS = f"(SELECT DISTINCT *, coalesce(octet_length(record_value), 0) AS size FROM {utc_table('topic_records')})"
