"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.sources.scratch import materialize


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to each ``node``: a representative node shared by its whole connected component.

    ``edges`` has the columns ``a`` and ``b``. Each iteration merges every node into the neighbour with the smallest
    hash. This shrinks the graph by a constant factor, so even a long chain converges in O(log n) iterations.
    """
    mappings = []
    for seed in count():
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        mappings.append(materialize_if_large(_find_min_neighbours(edges, seed)))
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = _relabel_nodes(
                edges, endpoint, mappings[-1], spread_by=other_endpoint
            )

    labelled = nodes.withColumn("component", col("node"))
    if not mappings:
        return labelled
    # Compose the mappings in reverse order, smallest first, so the full node set is joined only once.
    composed_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed_mapping = materialize_if_large(
            _relabel_nodes(mapping, "into", composed_mapping, spread_by="node")
        )
    return _relabel_nodes(labelled, "component", composed_mapping, spread_by="node")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("node"))
            for endpoint in "ab"
        )
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lesser")
    )
    return endpoints.groupBy("node").agg(F.min("lesser")["node"].alias("into"))


def _relabel_nodes(
    df: DataFrame, column_name: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    joined = lookup(df, mapping.toDF(column_name, "_into"), [column_name], [spread_by])
    return joined.withColumn(column_name, coalesce("_into", column_name)).select(
        *df.columns
    )
