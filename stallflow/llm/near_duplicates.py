"""MinHash near-deduplication: cluster documents linked by high Jaccard similarity between their shingle sets.

Documents with identical sets are represented by the one with the smallest id. Chosen-path trees over the MinHash
signatures assign the distinct sets to candidate groups, and links are verified on the full sets in tiles of bounded
size. Each tile emits only a spanning forest of its links, so the output is never quadratic in the group size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from stallflow.llm.batches import (
    to_binary_array,
    chunk_batches,
    group_offsets,
    group_indices,
    rebatch_by_group,
)
from stallflow.llm.chosen_path import ChosenPathForest, find_candidate_groups
from stallflow.llm.corpus import (
    repartition_by_keys,
    skew_join_totals,
    pack_rows,
    map_text_chunks,
    stored,
    unpack_rows,
)
from stallflow.llm.linking import local_connected_components, connected_components
from stallflow.llm.shingles import ShingleSets

# Each set counts as at least this many shingles when sizing blocks, which also bounds the number of sets per block.
_LEAST_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and task size limits for near-duplicate detection.

    Two sets of ``shingle_words``-word shingles are linked if their Jaccard similarity is at least ``percent`` percent.
    ``recall`` is the probability of finding a link exactly at the threshold. ``leaf_size``, ``block_shingles`` and
    ``links_per_task`` limit how much data one task processes at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.9999
    leaf_size: int = 256
    block_shingles: int = 1 << 18
    links_per_task: int = 1 << 20


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    A text that is null or has no words has an empty shingle set and matches nothing. Rows with the same id belong to
    the same component. A row with a null id is not matched: it has no component and is kept. Other columns are dropped.
    """

    def compute_signatures(texts: pa.Array) -> dict[str, object]:
        shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
        signatures = shingle_sets.signatures()
        arrays = {
            "fingerprint": shingle_sets.fingerprints(),
            "signature": signatures,
            "sketch": signatures.astype(np.uint8),
        }
        return {"size": shingle_sets.sizes} | {
            name: to_binary_array(values) for name, values in arrays.items()
        }

    texts = docs.select(
        xxhash64("doc_id", "text").alias("set"),
        col("doc_id").cast("long").alias("doc"),
        "text",
    )
    summary = map_text_chunks(
        compute_signatures,
        "size long, fingerprint binary, signature binary, sketch binary",
        col("text"),
    )
    summaries = stored(
        texts.select("set", "doc", summary.alias("summary")).select(
            "set", "doc", "summary.*"
        )
    )

    eligible_docs = summaries.filter("doc IS NOT NULL AND size > 0")
    first_doc = F.min(struct("doc", "set", "size", "signature", "sketch")).alias(
        "first"
    )
    distinct_sets = stored(
        eligible_docs.groupBy("fingerprint")
        .agg(first_doc)
        .select("fingerprint", "first.*")
    )
    representatives = distinct_sets.selectExpr("fingerprint", "doc AS parent").hint(
        "shuffle_hash"
    )
    exact_links = (
        eligible_docs.join(representatives, "fingerprint")
        .filter("doc > parent")
        .select("doc", "parent")
    )

    forest = ChosenPathForest(
        similarity.percent / 100,
        distinct_sets.count(),
        similarity.recall,
        similarity.leaf_size,
    )
    groups = stored(find_candidate_groups(distinct_sets, forest))
    candidates = stored(
        texts.join(groups.hint("shuffle_hash"), "set").dropDuplicates(["set"])
    )
    components = _find_group_components(candidates, exact_links, similarity)
    return summaries.join(components, "doc", "left").selectExpr(
        "doc AS doc_id",
        "size AS n_shingles",
        "coalesce(parent, doc) AS component_id",
        "parent IS NULL AS kept",
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_duplicate_groups`, with all their columns and repeated rows deduplicated."""
    duplicate_keys = (
        find_duplicate_groups(docs, similarity)
        .filter("NOT kept")
        .select(xxhash64("doc_id").alias("place"))
    )
    # Rows with a null id are partitioned by text to avoid skew. Duplicate rows still land in the same partition, so the
    # anti join and the deduplication share one shuffle.
    join_key = xxhash64(coalesce(col("doc_id").cast("long"), xxhash64("text"))).alias(
        "place"
    )
    rows = pack_rows(docs, join_key, xxhash64("text").alias("version"))
    return unpack_rows(
        rows.join(duplicate_keys.hint("shuffle_hash"), "place", "anti").dropDuplicates(
            ["place", "version"]
        )
    )


def _find_group_components(
    candidates: DataFrame, exact_links: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the connected components of the verified links within each group, combined with ``exact_links``.

    A group that fits in one block is a single tile. A larger group is hash-partitioned into blocks in two independent
    ways, which connects most of its near-duplicates at linear cost. Sets left outside the group's largest component
    (``bulk``) are resolved in a second pass, using the tiles from :func:`_assign_tiles`.
    """
    groups = candidates.withColumn("hub", explode("hubs"))
    large_groups = stored(
        groups.groupBy("hub")
        .agg(_block_count(lit(True), similarity).alias("blocks"))
        .filter("blocks > 1")
    )
    salt = explode_outer(when(isnotnull("blocks"), lit([1, 2])))
    tile = xxhash64("hub", "deal", pmod(xxhash64("hub", "deal", "set"), "blocks"))
    links = _confirm(
        groups.join(large_groups, "hub", "left").withColumn("deal", salt),
        tile,
        similarity,
    )
    components = connected_components(
        links.union(exact_links), similarity.links_per_task
    )
    if large_groups.isEmpty():
        return components

    large_group_rows = groups.join(large_groups, "hub", "semi").join(
        components, "doc", "left"
    )
    members = large_group_rows.select(
        "hub", "set", "size", coalesce("parent", "doc").alias("parent")
    )
    largest_component = max_by("parent", struct("count", "parent")).alias("bulk")
    group_stats = (
        members.groupBy("hub", "parent")
        .count()
        .groupBy("hub")
        .agg(largest_component, count("*").alias("parts"))
    )
    unresolved = members.join(stored(group_stats.filter("parts > 1")), "hub")
    unresolved = stored(unresolved.select("set", "size", "bulk", "parent").distinct())
    if unresolved.isEmpty():
        return components
    tiles = _assign_tiles(
        unresolved.join(
            _count_shared_shingles(candidates, unresolved, similarity), "set"
        ),
        similarity,
    )
    links = _confirm(
        candidates.join(tiles.hint("shuffle_hash"), "set"), col("tile"), similarity
    )
    return connected_components(links.union(components), similarity.links_per_task)


def _count_shared_shingles(
    candidates: DataFrame, unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count, for each set in ``unresolved``, the shingles ``shared`` with an unresolved set in another component."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
            repeated_keys = chunk.drop_columns("text").take(
                group_indices(shingle_sets.sizes)
            )
            yield repeated_keys.append_column(
                "shingle", pa.array(shingle_sets.hashes.view(np.int64))
            )

    texts = candidates.join(
        unresolved.select("set", "parent").distinct().hint("shuffle_hash"), "set"
    )
    shingles = texts.select("set", "parent", "text").mapInArrow(
        explode_shingles, "set long, parent long, shingle long"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("parent") < F.max("parent")).alias("is_shared")
    )
    shared_shingles = skew_join_totals(
        shingles.drop("parent"), shingle_flags.filter("is_shared"), "shingle", "semi"
    )
    return shared_shingles.groupBy("set").agg(count("*").alias("shared"))


def _assign_tiles(unresolved: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (``set``, ``tile``) rows such that every pair of sets that could merge two components shares a tile.

    Only ``shared`` shingles can contribute to a new link. Both sets need enough of them to match a subset of
    themselves, and the smaller one needs enough to match a set of its own size; such a set is a probe. Pages that only
    have a template in common are not probes, so they are never paired with each other, however many there are.
    """
    shared = col("shared")
    size = col("size")
    percent = similarity.percent
    is_probe = (100 + percent) * shared >= 2 * percent * size
    is_outside_bulk = col("parent") != col("bulk")
    # In grid 0, the leaders are the probes outside the largest component (bulk) and all other sets are followers.
    # In grid 1, the leaders are the probes inside it and the followers are the non-probes outside it.
    grid = explode(when(is_probe != is_outside_bulk, lit([0, 1])).otherwise(lit([0])))
    is_leader = (is_probe & (is_outside_bulk == (col("grid") == 0))).alias("leads")
    roles = stored(
        unresolved.filter(100 * shared >= percent * size)
        .withColumn("grid", grid)
        .select("*", is_leader)
    )

    sides = {"leaders": col("leads"), "followers": ~col("leads")}
    block_counts = roles.groupBy("bulk", "grid").agg(
        *(_block_count(side, similarity).alias(name) for name, side in sides.items())
    )
    grid_members = roles.join(
        stored(block_counts.filter("leaders > 0 AND followers >= grid")),
        ["bulk", "grid"],
    )
    # Follower blocks have negative ids and are never paired together. Leader blocks are paired together only in grid 0.
    block_id = expr("if(leads, pmod(`set`, leaders), -1 - pmod(`set`, followers))")
    paired_block_ids = expr(
        "if(leads, sequence(-followers, if(grid = 0, leaders, 0) - 1), sequence(0, leaders - 1))"
    )
    tile = xxhash64(
        "bulk", "grid", least(block_id, "other"), greatest(block_id, "other")
    )
    return grid_members.withColumn("other", explode(paired_block_ids)).select(
        "set", tile.alias("tile")
    )


def _block_count(members: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the rows where ``members`` is true."""
    weight = when(members, greatest("size", lit(_LEAST_WEIGHT)))
    return least(ceil(F.sum(weight) / similarity.block_shingles), count(weight))


def _confirm(
    members: DataFrame, tile: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets in each tile and link each document to the smallest id in its local component."""

    def link_within_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tile_sizes in rebatch_by_group(chunk_batches(batches), "tile"):
            tile_sets = ShingleSets.of(batch["text"], similarity.shingle_words).split(
                tile_sizes
            )
            pairs_by_tile = (
                np.stack(shingle_sets.similar_pairs(similarity.percent))
                for shingle_sets in tile_sets
            )
            pairs = [
                offset + tile_pairs
                for offset, tile_pairs in zip(group_offsets(tile_sizes), pairs_by_tile)
            ]
            doc_ids = batch["doc"].to_numpy()
            parent_ids = doc_ids[
                local_connected_components(len(batch), *np.concatenate(pairs, axis=1))
            ]
            yield pa.record_batch({"doc": doc_ids, "parent": parent_ids}).filter(
                doc_ids > parent_ids
            )

    tiles = repartition_by_keys(
        members.select(tile.alias("tile"), "doc", "text"), "tile"
    ).sortWithinPartitions("tile", "doc")
    return tiles.mapInArrow(link_within_tiles, "doc long, parent long")
