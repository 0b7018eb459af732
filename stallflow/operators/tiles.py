"""Search a sharded inverted index, so that a posting list is not shuffled once for every query that uses it.

Postings are sharded by item, so one task can compute an item's full score. Queries are routed to the shards.
"""

import math
import sys
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from stallflow.functions.columns import empty_dataframe
from stallflow.functions.json_values import struct_type
from stallflow.operators.skew import slice_count
from stallflow.sources.scratch import materialize

SHARD_COLUMN = "_shard"
_BAND_COLUMN = "_band"
_LANE_COLUMN = "_lane"

# Approximate number of matches a task processes at a time.
MATCHES_PER_CHUNK = 1 << 17

# Number of low bits of a packed key that hold the item id. The high bits hold the word or query id.
_ITEM_BITS = 32


def search_tiles(
    postings: DataFrame,
    routed_terms: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table | None],
    schema: StructType | str,
    rows_per_band: int,
) -> DataFrame:
    """Apply ``search_fn`` to each shard's postings and each band of its ``routed_terms``, and materialize the result.

    Both inputs must have ``SHARD_COLUMN``. Terms are hashed by ``query`` into bands of up to about ``rows_per_band``
    rows, so a shard is replicated only as often as its own load requires. Shards without postings produce no rows.
    """
    arrow_schema = to_arrow_schema(
        struct_type(schema) if isinstance(schema, str) else schema
    )

    def search_tile(shard: pa.Table, band: pa.Table) -> pa.Table:
        result = search_fn(shard, band) if len(shard) and len(band) else None
        return arrow_schema.empty_table() if result is None else result

    postings, routed_terms = (
        df.withColumn(SHARD_COLUMN, col(SHARD_COLUMN).cast("long"))
        for df in (postings, routed_terms)
    )
    band_counts = broadcast(
        routed_terms.groupBy(SHARD_COLUMN).agg(
            ceil(F.count("*") / rows_per_band).alias(_BAND_COLUMN)
        )
    )
    replicated_postings = postings.join(band_counts, SHARD_COLUMN).withColumn(
        _BAND_COLUMN, explode(sequence(lit(0), col(_BAND_COLUMN) - 1))
    )
    banded_terms = routed_terms.join(band_counts, SHARD_COLUMN).withColumn(
        _BAND_COLUMN, pmod(xxhash64("query"), _BAND_COLUMN)
    )
    num_partitions = slice_count(routed_terms.sparkSession)
    tile_keys = [SHARD_COLUMN, _BAND_COLUMN]
    left, right = (
        df.toDF(*df.columns).repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (replicated_postings, banded_terms)
    )
    return materialize(left.cogroup(right).applyInArrow(search_tile, schema))


def search_all_shards(
    postings: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    merge_fn: Callable[[pa.Table], pa.Table],
    schema: str,
    rows_per_band: int,
) -> DataFrame:
    """Variant of :func:`search_tiles` for materialized ``queries`` that are all routed to every shard.

    Each task holds one band in memory, streams one group of shards (a lane), and reduces results with ``merge_fn`` as it
    goes. There are just enough lanes to use all cores, so the data transferred per query doesn't grow with shard count.
    """
    num_bands = math.ceil(queries.count() / rows_per_band)
    if not num_bands:
        return empty_dataframe(queries.sparkSession, schema)
    num_lanes = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / num_bands
    )
    posting_columns = postings.columns
    query_columns = queries.columns

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = result = None
        for shard_id, shard_batches in groupby(
            _runs(batches), lambda batch: batch[SHARD_COLUMN][0].as_py()
        ):
            rows = pa.Table.from_batches(list(shard_batches))
            if shard_id < 0:
                band = rows.select(query_columns)
            elif band is not None:
                shard_result = search_fn(rows.select(posting_columns), band)
                result = (
                    shard_result
                    if result is None
                    else merge_fn(pa.concat_tables([result, shard_result]))
                )
        if result is not None:
            yield from result.combine_chunks().to_batches()

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    replicated_postings = postings.withColumn(
        _BAND_COLUMN, explode_range(num_bands)
    ).withColumn(_LANE_COLUMN, pmod(SHARD_COLUMN, num_lanes))
    banded_queries = queries.withColumn(
        _LANE_COLUMN, explode_range(num_lanes)
    ).withColumn(_BAND_COLUMN, pmod(xxhash64("query"), num_bands))
    combined = replicated_postings.unionByName(
        banded_queries.withColumn(SHARD_COLUMN, lit(-1)), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(
        num_bands * num_lanes,
        (col(_BAND_COLUMN) * num_lanes + col(_LANE_COLUMN)).cast("int"),
    )
    return materialize(
        partitioned.sortWithinPartitions(SHARD_COLUMN).mapInArrow(
            search_partition, schema
        )
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at shard boundaries. The input must be sorted by shard."""
    for batch in batches:
        _, starts, sizes = np.unique(
            batch[SHARD_COLUMN].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


class CandidateMatches(NamedTuple):
    """Candidates sorted by ``queries`` and ``items``, plus each match's term (``asks``), posting and candidate index."""

    queries: np.ndarray
    items: np.ndarray
    asks: np.ndarray
    postings: np.ndarray
    candidates: np.ndarray


class PostingLists:
    """A shard's postings, sorted by word and then by item. Both are zero-based integer ids."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        self.items = items
        self.lengths = np.bincount(words)
        self.starts = self.lengths.cumsum() - self.lengths
        self._keys = pack_keys(words, items)

    def matches(
        self,
        queries: np.ndarray,
        words: np.ndarray,
        depths: np.ndarray,
        ranked_items: np.ndarray,
    ) -> Iterator[CandidateMatches]:
        """Yield all matches of each query's candidates in term order, in chunks that never split a query.

        A term pairs an entry of ``queries`` (sorted ascending) with the corresponding entry of ``words``. It contributes
        the first ``depths`` items of its posting list as candidates, using the per-list order in ``ranked_items``.
        """
        query_costs = np.bincount(
            queries,
            np.minimum(self.lengths[words], np.bincount(queries, depths)[queries]),
        )
        chunk_ids = ((query_costs.cumsum() - query_costs) // MATCHES_PER_CHUNK)[queries]
        for term_indices in np.split(
            np.arange(len(queries)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            scan_terms, scan_positions = _expand_ranges(
                term_indices, self.starts[words[term_indices]], depths[term_indices]
            )
            if len(scan_positions):
                yield self.matches_of(
                    _sorted_unique(
                        pack_keys(queries[scan_terms], ranked_items[scan_positions])
                    ),
                    term_indices,
                    queries,
                    words,
                )

    def matches_of(
        self,
        candidate_keys: np.ndarray,
        term_indices: np.ndarray,
        queries: np.ndarray,
        words: np.ndarray,
    ) -> CandidateMatches:
        """Match the terms at ``term_indices`` against ``candidate_keys``, which are sorted, packed (query, item) keys.

        Each term's posting list is intersected with its query's candidates by looking up the shorter in the longer.
        """
        query_ids, items = unpack_keys(candidate_keys)
        starts, ends = (
            np.searchsorted(query_ids, queries[term_indices], side)
            for side in ("left", "right")
        )
        list_lengths = self.lengths[words[term_indices]]
        candidate_counts = ends - starts
        scan_terms, scan_postings = _expand_ranges(
            term_indices,
            self.starts[words[term_indices]],
            list_lengths * (list_lengths <= candidate_counts),
        )
        probe_terms, probe_candidates = _expand_ranges(
            term_indices, starts, candidate_counts * (list_lengths > candidate_counts)
        )
        posting_indices = np.append(
            scan_postings,
            _find_sorted_indices(
                self._keys, pack_keys(words[probe_terms], items[probe_candidates])
            ),
        )
        candidate_indices = np.append(
            _find_sorted_indices(
                candidate_keys,
                pack_keys(queries[scan_terms], self.items[scan_postings]),
            ),
            probe_candidates,
        )
        lookup_terms = np.append(scan_terms, probe_terms)
        hits = np.flatnonzero((posting_indices >= 0) & (candidate_indices >= 0))
        hits = hits[np.argsort(lookup_terms[hits], kind="stable")]
        return CandidateMatches(
            query_ids,
            items,
            lookup_terms[hits],
            posting_indices[hits],
            candidate_indices[hits],
        )


def pack_keys(group_ids: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Pack each (group id, item) pair into one int64 key that preserves the pairs' sort order."""
    return group_ids.astype(np.int64) << _ITEM_BITS | items


def unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys created by :func:`pack_keys` into group ids and items."""
    return keys >> _ITEM_BITS, keys & (1 << _ITEM_BITS) - 1


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate an array of non-negative integers."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the non-empty ``sorted_array``, or -1 if it is missing."""
    indices = sorted_array.searchsorted(values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)


def _expand_ranges(
    range_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range id and index, with one entry for each index in each range."""
    return np.repeat(range_ids, sizes), np.arange(sizes.sum()) + np.repeat(
        starts + sizes - sizes.cumsum(), sizes
    )


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
