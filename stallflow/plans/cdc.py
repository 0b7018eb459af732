"""Change data capture (CDC) jobs that publish database tables as change events and rebuild tables from them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallflow import topic_names
from stallflow.operators import cdc
from stallflow.operators.topic_logs import deduplicate_records, filter_topics
from stallflow.schemas import ORDER_SCHEMA, USER_SCHEMA
from stallflow.sources.database import publish_snapshot
from stallflow.sources.tables import read_table, read_table_stream
from stallflow.sources.topics import with_json_fields
from stallflow.sources.workspace import Workspace
from stallflow.streaming.stores import CdcReplica

__all__ = [
    "cdc_decode",
    "cdc_lag_quantiles_approx",
    "cdc_order_history",
    "cdc_replica_stream",
    "cdc_snapshot",
    "cdc_unwrap",
    "cdc_user_order_totals",
    "cdc_users_current",
]

# Captured tables of the sales database, mapped to their primary keys.
CAPTURED_TABLES = {"customer": "c_custkey", "orders": "o_orderkey"}

_SALES_EVENT_SCHEMA = """
    op string, source struct<table: string>,
    after struct<c_custkey: bigint, c_name: string, c_acctbal: double,
                 o_orderkey: bigint, o_custkey: bigint, o_totalprice: double, o_orderdate: bigint>"""

_USER_OR_ORDER_SCHEMA = f"{USER_SCHEMA}, user_id bigint, product_name string, quantity int, order_date timestamp"


def cdc_snapshot(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    keys: Mapping[str, str] = CAPTURED_TABLES,
    topic_prefix: str = topic_names.CDC_PREFIX,
) -> DataFrame:
    """Publish every row of the tables in ``keys`` as a snapshot read event and return the main sales event fields."""
    workspace = workspace or Workspace.scratch(spark)
    topics = publish_snapshot(
        workspace.topics, partial(read_table, spark, data_dir), keys, topic_prefix
    )
    return with_json_fields(
        workspace.topics.read(*topics), _SALES_EVENT_SCHEMA
    ).selectExpr(
        "topic",
        "coalesce(after.c_custkey, after.o_orderkey) AS row_id",
        "string(record_key) AS record_key",
        "op",
        "source.table AS source_table",
        "after.c_name AS name",
        "after.o_custkey AS user_id",
        "coalesce(after.c_acctbal, after.o_totalprice) AS amount",
        "after.o_orderdate AS order_date_us",
    )


def cdc_decode(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Decode and save the CDC topics, and return each record's operation, source table, LSN and event time."""
    workspace = workspace or Workspace.scratch(spark)
    decoded = workspace.save(
        "decoded_changes",
        cdc.decode(deduplicate_records(_log(spark, data_dir), "record_value")),
    )
    return decoded.drop("before", "after", "raw_hex")


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten change events into rows, rewriting deletes as flagged rows and keeping tombstones."""
    return cdc.unwrap_change_events(
        deduplicate_records(_log(spark, data_dir), "record_key", "record_value"),
        _USER_OR_ORDER_SCHEMA,
    )


def cdc_users_current(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Rebuild the users table from its full change log and overwrite the saved table."""
    workspace = workspace or Workspace.scratch(spark)
    return workspace.save(
        "users",
        cdc.rebuild_current_table(_read_user_changes(spark, data_dir), USER_SCHEMA),
    )


def cdc_replica_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain a replica of the orders table, applying updates, deletes and truncates, and return its rows."""
    job = CdcReplica(
        workspace or Workspace.scratch(spark), topic_names.ORDER_CHANGES, ORDER_SCHEMA
    )
    return job.run(read_table_stream(spark, data_dir, "cdc_records")).rows()


def cdc_order_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Save every version of each order with the LSN range in which it was current (SCD Type 2)."""
    workspace = workspace or Workspace.scratch(spark)
    history = workspace.save(
        "order_history",
        cdc.build_row_history(_read_order_changes(spark, data_dir), ORDER_SCHEMA),
    )
    return history.select(
        "id",
        "version",
        "op",
        "user_id",
        "product_name",
        "quantity",
        "from_lsn",
        "to_lsn",
        "ended_by",
    )


def cdc_user_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current orders per user, including orders with no matching user."""
    users = cdc.rebuild_current_table(_read_user_changes(spark, data_dir), USER_SCHEMA)
    return cdc.aggregate_order_totals(
        users,
        cdc.rebuild_current_table(_read_order_changes(spark, data_dir), ORDER_SCHEMA),
    )


def cdc_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the lag between a database commit and its change event."""
    return cdc.compute_lag_percentiles(_log(spark, data_dir))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdc_records")


def _read_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_topics(_log(spark, data_dir), topic_names.USER_CHANGES)


def _read_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_topics(_log(spark, data_dir), topic_names.ORDER_CHANGES)
