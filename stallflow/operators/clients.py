"""Client sessions and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    sort_array,
)

from stallflow.functions.columns import stable_id
from stallflow.functions.text import non_blank_items
from stallflow.operators.components import with_components
from stallflow.operators.intake import (
    CLIENT_ID_COLUMNS,
    RECOMMENDATIONS_ENDPOINT,
    SEARCH_ENDPOINT,
    resolve_client_id,
)
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.sources.scratch import materialize

# Requests to these endpoints are not attributed to a client.
SERVICE_ENDPOINTS = ("/", "/health", "/debug", "/test_recommendations")

SESSION_SCHEMA = """
    client_id string, created_at timestamp, last_activity timestamp, search_count bigint,
    recommendation_requests bigint, session_id string"""


def sessions(requests: DataFrame) -> DataFrame:
    """Build one session per client, from its first request to its last. The search count includes rejected searches."""
    endpoint = col("endpoint")
    return (
        requests.filter(~endpoint.isin(*SERVICE_ENDPOINTS))
        .groupBy(resolve_client_id().alias("client_id"))
        .agg(
            F.min("ts").alias("created_at"),
            F.max("ts").alias("last_activity"),
            count_if(endpoint == SEARCH_ENDPOINT).alias("search_count"),
            count_if(endpoint == RECOMMENDATIONS_ENDPOINT).alias(
                "recommendation_requests"
            ),
        )
        .withColumn("session_id", stable_id("session", "client_id"))
    )


def resolve_identity_groups(requests: DataFrame) -> DataFrame:
    """Assign each client id to an identity group: all ids linked to it by requests, directly or transitively."""
    ids = sort_array(array_distinct(non_blank_items(array(*CLIENT_ID_COLUMNS))))
    id_set_counts = requests.select(ids.alias("ids")).groupBy("ids").count()
    edges = materialize_if_large(
        id_set_counts.select(
            "count", get("ids", 0).alias("a"), explode("ids").alias("b")
        )
    )
    # Attribute each request to its smallest id only, so it is counted once per group.
    nodes = edges.groupBy(col("b").alias("node")).agg(
        expr("sum(if(a = b, count, 0)) AS requests")
    )
    members = materialize(with_components(nodes, edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("requests").alias("group_requests"),
    )
    return lookup(members, groups, ["component"], ["node"]).selectExpr(
        "node AS client_id", "group_id", "group_size", "group_requests"
    )
