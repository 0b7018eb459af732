"""Candidate generation for set similarity joins with chosen-path trees (Christiani, Pagh and Sivertsen, ICDE 2018).

Each tree node samples a few positions of the MinHash signature and routes a set to one child per position, keyed by the
set's token there. A node samples ``1 / similarity`` positions on average, so a pair at the threshold is expected to
share one node per level, while less similar pairs are separated. A sufficiently small node is a leaf, and its sets are
compared pairwise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
    xxhash64,
)

from stallflow.llm.batches import (
    GOLDEN,
    Texts,
    chunk_batches,
    mix64,
    group_indices,
    positions_in_group,
    rebatch_by_group,
)
from stallflow.llm.corpus import repartition_by_keys, skew_join_totals, stored
from stallflow.llm.linking import local_connected_components
from stallflow.llm.shingles import SIGNATURE_TOKENS

# Few sets remain after the first level, so later passes can afford to expand this many levels at once.
_LEVELS_PER_PASS = 5

# Trees are deep enough to split all sets into leaf-sized nodes, provided their similarity does not exceed this value.
_BACKGROUND_SIMILARITY = 0.4

# Prune a pair if its signature match count is more than this many standard deviations below the mean at the threshold.
_NUM_STD_DEVS = 4.5


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find a pair of exactly ``similarity`` with probability ``recall``, even at maximum depth."""

    similarity: float
    sets: int
    recall: float = 0.9999
    leaf_size: int = 256
    seed: int = 0

    def depth(self) -> int:
        return math.ceil(
            math.log(
                self.leaf_size / max(self.sets, self.leaf_size + 1),
                _BACKGROUND_SIMILARITY,
            )
        )

    def trees(self) -> int:
        min_branches, extra_branch_prob = divmod(1 / self.similarity, 1)
        miss_prob = 0.0
        for _ in range(self.depth()):
            child_miss_prob = 1 - self.similarity * (1 - miss_prob)
            miss_prob = child_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * child_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def descendants(
        self, batch: pa.RecordBatch, num_levels: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the nodes that each set reaches in the ``num_levels`` levels below its current ``nodes``."""
        tokens = (
            Texts.of(batch["signature"]).data.view(np.uint32).reshape(len(batch), -1)
        )
        set_indices = group_indices(batch["nodes"].value_lengths().to_numpy())
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        for level in range(1, num_levels + 1):
            branch_counts = (1 / self.similarity + mix64(nodes) / 2.0**64).astype(
                np.int64
            )
            set_indices = np.repeat(set_indices, branch_counts)
            parents = np.repeat(nodes, branch_counts)
            branch_hashes = mix64(
                parents
                + (positions_in_group(branch_counts) + 1).astype(np.uint64) * GOLDEN
            )
            nodes = mix64(
                branch_hashes + tokens[set_indices, branch_hashes % SIGNATURE_TOKENS]
            )
            path = {
                "parent": parents.view(np.int64),
                "node": nodes.view(np.int64),
                "level": np.full(len(nodes), level),
            }
            yield pa.record_batch({"set": batch["set"].take(set_indices), **path})

    def likely_groups(
        self, batch: pa.RecordBatch, leaf_sizes: np.ndarray
    ) -> pa.RecordBatch:
        """Filter all pairs in each leaf by size and sketch, and group the matches into connected components.

        The minimum set id in each component is its ``hub``.
        """
        sketches = Texts.of(batch["sketch"]).data.reshape(len(batch), -1)
        sizes = batch["size"].to_numpy()
        expected_matches = SIGNATURE_TOKENS * self.similarity
        min_matches = expected_matches - _NUM_STD_DEVS * math.sqrt(
            expected_matches * (1 - self.similarity)
        )
        positions = positions_in_group(leaf_sizes)
        right = np.arange(len(batch))
        edges = [np.empty((2, 0), np.int64)]
        for distance in range(1, leaf_sizes.max()):
            right = right[positions[right] >= distance]
            pairs = np.stack([right - distance, right])
            pairs = pairs[
                :,
                sizes[pairs].min(axis=0) + 1
                > self.similarity * sizes[pairs].max(axis=0),
            ]
            edges.append(
                pairs[
                    :,
                    (sketches[pairs[0]] == sketches[pairs[1]]).sum(
                        axis=1, dtype=np.uint8
                    )
                    >= min_matches,
                ]
            )
        hubs = local_connected_components(len(batch), *np.concatenate(edges, axis=1))
        members = batch.select(["set", "size"]).append_column(
            "hub", batch["set"].take(hubs)
        )
        return members.filter(np.bincount(hubs)[hubs] > 1)


def find_candidate_groups(sets_df: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return each ``set`` that may have a match, with its ``size`` and ``hubs`` (candidate group ids).

    Similar sets share a hub with high recall. ``sets_df`` must also hold the MinHash tokens as ``signature`` and one
    byte per token as ``sketch``. Pairs are never shuffled, and leaves of different trees assign the same hub to the
    same group. A node that is still oversized at maximum depth is a cluster of near-duplicates and becomes one group.
    """

    def compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            forest.likely_groups(batch, leaf_sizes)
            for batch, leaf_sizes in rebatch_by_group(batches, "node")
        )

    roots = array(
        *(xxhash64(lit(forest.seed), lit(tree)) for tree in range(forest.trees()))
    )
    frontier_df = sets_df.withColumn("nodes", roots)
    leaf_dfs = []
    depth = 0
    while True:
        num_levels = min(_LEVELS_PER_PASS, forest.depth() - depth) if depth else 1
        expanded_df = stored(_expand_frontier(frontier_df, forest, num_levels))
        depth = depth + num_levels
        leaf_dfs.append(
            expanded_df.select("set", "size", "sketch", explode("leaves").alias("node"))
        )
        frontier_df = expanded_df.filter(size("nodes") > 0)
        if depth == forest.depth() or frontier_df.isEmpty():
            break

    by_leaf_df = repartition_by_keys(
        reduce(DataFrame.union, leaf_dfs), "node"
    ).sortWithinPartitions("node", "set")
    leaf_groups_df = by_leaf_df.mapInArrow(
        compare_leaves, "set long, size long, hub long"
    )
    all_groups_df = leaf_groups_df.union(
        frontier_df.select("set", "size", explode("hubs"))
    )
    return all_groups_df.groupBy("set").agg(
        F.max("size").alias("size"), collect_set("hub").alias("hubs")
    )


def _expand_frontier(
    frontier_df: DataFrame, forest: ChosenPathForest, num_levels: int
) -> DataFrame:
    """Descend ``num_levels`` and return each set's shared ``leaves``, still oversized ``nodes`` and their ``hubs``."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "signature"):
            yield from forest.descendants(chunk, num_levels)

    schema = "set long, parent long, node long, level long"
    paths_df = frontier_df.select("set", "signature", "nodes").mapInArrow(
        descend, schema
    )
    node_stats_df = paths_df.groupBy("node").agg(
        count("*").alias("sets"), F.min("set").alias("hub")
    )
    visit = struct(
        "parent",
        "node",
        "level",
        "hub",
        (col("sets") > forest.leaf_size).alias("is_large"),
    )
    shared_df = skew_join_totals(paths_df, node_stats_df.filter("sets > 1"), "node")
    visits_df = (
        shared_df.groupBy("set")
        .agg(collect_list(visit).alias("visits"))
        .hint("shuffle_hash")
    )
    joined_df = frontier_df.join(visits_df, "set").withColumn(
        "large", expr("filter(visits, v -> v.is_large)")
    )
    return joined_df.withColumn(
        "last", expr(f"filter(large, v -> v.level = {num_levels})")
    ).selectExpr(
        *("set", "size", "sketch", "last.node AS nodes", "last.hub AS hubs"),
        "if(size(last) > 0, signature, NULL) AS signature",
        "filter(visits, v -> NOT v.is_large AND (v.level = 1 OR array_contains(large.node, v.parent))).node AS leaves",
    )
