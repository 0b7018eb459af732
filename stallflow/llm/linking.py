"""Local and distributed connected components, with each component labelled by its smallest node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    least,
    when,
)

from stallflow.llm.corpus import skew_join_totals, stored


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, given edges from ``left[i]`` to ``right[i]``."""
    labels = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        left, right = labels[left], labels[right]
    return labels


def connected_components(links: DataFrame, links_per_task: int) -> DataFrame:
    """Contract links from ``doc`` to a smaller ``parent`` until each doc has one link, to its component's smallest id.

    Each task first computes the components of its own partition of at most ``links_per_task`` links. With more than one
    task, iterative passes follow: each doc keeps its smallest parent and transfers its other links to that parent, and
    every link is redirected to its grandparent (pointer jumping). Each pass halves the length of chains, stars converge
    immediately, and the number of links never grows. Nothing is grouped by parent, so even a very large component is
    distributed over all tasks.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.concatenate(
            [
                np.empty((2, 0), np.int64),
                *(np.stack(batch.columns) for batch in batches),
            ],
            axis=1,
        )
        doc_ids, node_indices = np.unique(endpoints, return_inverse=True)
        parent_ids = doc_ids[
            local_connected_components(len(doc_ids), *node_indices.reshape(2, -1))
        ]
        yield pa.record_batch({"doc": doc_ids, "parent": parent_ids}).filter(
            doc_ids > parent_ids
        )

    links = stored(links)
    num_tasks = 1 + links.count() // links_per_task
    links = stored(
        links.repartition(num_tasks).mapInArrow(
            resolve_partition, "doc long, parent long"
        )
    )
    converged = num_tasks == 1
    while not converged:
        contracted = stored(_contract_links(links))
        links = contracted.drop("moved")
        converged = contracted.filter("moved").isEmpty()
    return links


def _contract_links(links: DataFrame) -> DataFrame:
    parents = links.groupBy("doc").agg(
        collect_set("parent").alias("parents"), F.min("parent").alias("least")
    )
    distinct_links = parents.select("doc", "least", explode("parents").alias("parent"))
    joined = skew_join_totals(
        distinct_links,
        parents.selectExpr("doc AS parent", "least AS grandparent"),
        "parent",
        "left",
    )
    is_min_parent = col("parent") == col("least")
    endpoints = when(is_min_parent, col("doc")).otherwise(col("least")), coalesce(
        "grandparent", "parent"
    )
    moved = (~is_min_parent | isnotnull("grandparent")).alias("moved")
    return joined.select(
        greatest(*endpoints).alias("doc"), least(*endpoints).alias("parent"), moved
    ).filter("doc != parent")
