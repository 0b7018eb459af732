"""Initial snapshots of database tables, used to bootstrap change data capture (CDC)."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stallflow.operators.cdc import build_snapshot_records
from stallflow.sources.topics import TopicStore


def publish_snapshot(
    topics: TopicStore,
    read_table: Callable[[str], DataFrame],
    table_keys: Mapping[str, str],
    topic_prefix: str,
) -> list[str]:
    """Publish each table in ``table_keys`` to its own CDC topic and return the topic names.

    ``read_table`` loads a table by name. For stored topics, the snapshot is written only once.
    """
    snapshot_dfs = (
        build_snapshot_records(read_table(table), table, key, topic_prefix)
        for table, key in table_keys.items()
    )
    topics.publish(reduce(DataFrame.unionByName, snapshot_dfs), "snapshot")
    return [f"{topic_prefix}.{table}" for table in table_keys]


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    key_column: str,
    properties: Mapping[str, str],
    connections: int = 8,
) -> DataFrame:
    """Read a table over parallel JDBC connections, range-partitioned on the integer ``key_column``."""
    bounds_query = f"(SELECT min({key_column}) AS low, max({key_column}) AS high FROM {table}) bounds"
    min_key, max_key = spark.read.jdbc(
        url, bounds_query, properties=dict(properties)
    ).first()
    if min_key is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(
        url,
        table,
        key_column,
        min_key,
        max_key + 1,
        connections,
        properties=dict(properties),
    )
