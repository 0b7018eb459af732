"""DuckDB reference queries for the CDC jobs."""

CDC_SNAPSHOT = """
SELECT 'customers.public.customer' AS topic, c_custkey AS row_id, '{"c_custkey":' || c_custkey || '}' AS record_key,
       'r' AS op, 'customer' AS source_table, c_name AS name, NULL::BIGINT AS user_id, c_acctbal AS amount,
       NULL::BIGINT AS order_date_us
FROM customer
UNION ALL
SELECT 'customers.public.orders', o_orderkey, '{"o_orderkey":' || o_orderkey || '}', 'r', 'orders', NULL, o_custkey,
       o_totalprice, epoch_us(o_orderdate)
FROM orders"""


def _json_string(column: str, path: str) -> str:
    return f"if(json_type({column}, '$.{path}') = 'VARCHAR', json_extract_string({column}, '$.{path}'), NULL)"


def _json_integer(column: str, path: str, sql_type: str = "BIGINT") -> str:
    cast_sql = f"try_cast(json_extract_string({column}, '$.{path}') AS {sql_type})"
    return f"if(json_type({column}, '$.{path}') IN ('BIGINT', 'UBIGINT'), {cast_sql}, NULL)"


_USER_COLUMNS = f"""{_json_string("item", "name")} AS name, {_json_string("item", "email")} AS email,
    make_timestamp({_json_integer("item", "created_at")}) AS created_at"""

_ORDER_COLUMNS = f"""{_json_integer("item", "user_id")} AS user_id, {_json_string("item", "product_name")} AS product_name,
    {_json_integer("item", "quantity", "INT")} AS quantity, make_timestamp({_json_integer("item", "order_date")}) AS order_date"""

# Deduplicated CDC records, with the affected row in the item column.
_EVENTS = f"""(
WITH parsed AS (SELECT *, try_cast(record_value AS JSON) AS value FROM (SELECT DISTINCT * FROM cdc_records)),
unwrapped AS (
    SELECT *, if(list_has_all(json_keys(value), ['schema', 'payload']), json_extract(value, 'payload'), value) AS event
    FROM parsed)
SELECT *, {_json_string("event", "op")} AS op,
       CASE WHEN coalesce(record_value, '') = '' THEN 'tombstone' WHEN op IS NOT NULL THEN 'envelope'
            WHEN json_type(event) = 'OBJECT' THEN 'flat' ELSE 'invalid' END AS kind,
       CASE WHEN op IN ('c', 'u', 'r') THEN json_extract(event, 'after')
            WHEN op = 'd' THEN json_extract(event, 'before') WHEN kind = 'flat' THEN event END AS item
FROM unwrapped)"""

CDC_DECODE = f"""
SELECT topic, partition_id, record_offset, kind,
       CASE op WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' WHEN 'r' THEN 'READ'
               WHEN 't' THEN 'TRUNCATE' ELSE 'Unknown (' || op || ')' END AS operation,
       {_json_string("envelope", "source.table")} AS source_table, {_json_integer("envelope", "source.lsn")} AS lsn,
       make_timestamp({_json_integer("envelope", "ts_ms")} * 1000) AS event_time,
       {_json_integer("envelope", "before.id")} AS before_id,
       if(kind = 'flat', {_json_integer("event", "id")}, {_json_integer("envelope", "after.id")}) AS after_id
FROM (SELECT *, if(kind = 'envelope', event, NULL) AS envelope FROM {_EVENTS})"""

CDC_UNWRAP = f"""
SELECT topic, partition_id, record_offset, record_key,
       CASE kind WHEN 'envelope' THEN op = 'd'
                 WHEN 'flat' THEN coalesce({_json_string("item", "__deleted")} = 'true', false) END::VARCHAR AS deleted,
       {_json_integer("item", "id")} AS id, {_USER_COLUMNS}, {_ORDER_COLUMNS}
FROM {_EVENTS} WHERE kind = 'tombstone' OR json_type(item) = 'OBJECT'"""


def _row_versions_sql(table: str) -> str:
    return f"""(
    WITH changes AS (
        SELECT *, {_json_integer("event", "source.lsn")} AS lsn, {_json_integer("item", "id")} AS id
        FROM {_EVENTS} WHERE topic = 'customers.public.{table}' AND lsn IS NOT NULL),
    standing AS (
        SELECT * FROM changes WHERE kind = 'envelope' AND id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY partition_id DESC, record_offset DESC) = 1),
    linked AS (
        SELECT id, op, item, lsn, lead(lsn) OVER by_id AS next_lsn, lead(op) OVER by_id AS next_op,
               (SELECT min(t.lsn) FROM changes t WHERE t.op = 't' AND t.lsn >= standing.lsn) AS truncated_at
        FROM standing WINDOW by_id AS (PARTITION BY id ORDER BY lsn))
    SELECT *, {_USER_COLUMNS}, {_ORDER_COLUMNS}, least(next_lsn, truncated_at) AS to_lsn FROM linked WHERE op <> 'd')"""


CDC_ORDER_HISTORY = f"""
SELECT id, row_number() OVER (PARTITION BY id ORDER BY lsn)::INT AS version, op, user_id, product_name, quantity,
       lsn AS from_lsn, to_lsn,
       CASE WHEN to_lsn = truncated_at THEN 'truncate' WHEN next_op = 'd' THEN 'delete'
            WHEN next_op IS NOT NULL THEN 'change' END AS ended_by
FROM {_row_versions_sql("orders")}"""

CDC_USERS_CURRENT = f"SELECT id, name, email, created_at, lsn FROM {_row_versions_sql('users')} WHERE to_lsn IS NULL"

CDC_REPLICA_STREAM = f"""
SELECT id, user_id, product_name, quantity, order_date, lsn FROM {_row_versions_sql("orders")} WHERE to_lsn IS NULL"""

CDC_USER_ORDER_TOTALS = f"""
SELECT coalesce(u.id, o.user_id) AS user_id,
       CASE WHEN u.id IS NOT NULL THEN 'known' WHEN o.user_id IS NULL THEN 'unassigned' ELSE 'orphan' END AS status,
       name, email, count(o.id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       count(DISTINCT product_name) AS distinct_products, max(order_date) AS last_order_date
FROM ({CDC_USERS_CURRENT}) u FULL JOIN ({CDC_REPLICA_STREAM}) o ON u.id = o.user_id GROUP BY ALL"""
