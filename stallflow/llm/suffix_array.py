"""Distributed suffix array, longest common prefix (LCP) array and repeat detection for sequences of 64-bit symbols.

Input rows have the columns ``DOC_KEY``, ``stretch``, ``place`` and ``symbol``. Rows with the same document and
``stretch`` form a sequence and have consecutive ``place`` values. Suffixes never extend past the end of their sequence.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from stallflow.llm.batches import group_offsets
from stallflow.llm.corpus import DOC_KEY, stored

SEQUENCE_KEY = [*DOC_KEY, "stretch"]
POSITION_KEY = [*DOC_KEY, "place"]
SOURCE_KEY = [f"source_{name}" for name in POSITION_KEY]

_MATCH_COLUMNS = ["slot", "common", *POSITION_KEY, *SOURCE_KEY]
_END_SENTINEL = -(2**63)
_UNLIMITED = 2**63 - 1

# monotonically_increasing_id() stores the partition ID above this many low bits.
_ROW_BITS = 33


def build_suffix_array(symbols: DataFrame, doublings_per_pass: int = 3) -> DataFrame:
    """Return every suffix with its lexicographic index ``slot``, using prefix doubling (Manber and Myers, 1993).

    Ranking the pair of a suffix's rank and the rank one span ahead doubles the span. Each pass costs several shuffles,
    so it performs multiple doublings at once by ranking a longer tuple (Dementiev et al., 2008). Equal tuples are
    aggregated before sorting, so duplicates do not cause skew. A sequence drops out once each of its suffixes is unique
    or fully compared. ``ranks`` holds a suffix's rank at every span, and comparing these arrays orders the suffixes.
    """
    growth_factor = 2**doublings_per_pass
    sequence_window = Window.partitionBy(*SEQUENCE_KEY)
    ordered_window = sequence_window.orderBy("place")

    def build_rank_tuples(ranked: DataFrame, span: int) -> DataFrame:
        rank_tuple = array(
            "rank",
            *(
                lead("rank", step * span, _END_SENTINEL).over(ordered_window)
                for step in range(1, growth_factor)
            ),
        )
        is_unresolved = (
            F.max((col("count") > 1) & (col("length") > span))
            .over(sequence_window)
            .alias("unsettled")
        )
        # Two suffixes with equal ranks at this level but not the next share at most ``reach`` symbols.
        level = struct(
            "rank", lit(span * growth_factor - 1).cast("long").alias("reach")
        )
        ranks = (array_append("ranks", level) if span > 1 else array(level)).alias(
            "ranks"
        )
        return stored(
            ranked.select(
                *SEQUENCE_KEY,
                "place",
                "length",
                "before",
                ranks,
                rank_tuple.alias("tuple"),
                is_unresolved,
            )
        )

    initial_columns = {
        "length": F.max("place").over(sequence_window) - col("place") + 1,
        "before": lag("symbol").over(ordered_window),
        "rank": col("symbol"),
        "count": lit(2),
    }
    suffixes, span = build_rank_tuples(symbols.withColumns(initial_columns), 1), 1
    resolved = suffixes.filter("NOT unsettled")
    while not (active := suffixes.filter("unsettled")).isEmpty():
        tuple_counts = active.groupBy("tuple").count().orderBy(get("tuple", 0), "tuple")
        span *= growth_factor
        suffixes = build_rank_tuples(
            active.join(
                tuple_counts.withColumn("rank", monotonically_increasing_id()), "tuple"
            ),
            span,
        )
        resolved = resolved.union(suffixes.filter("NOT unsettled"))
    with_symbols = resolved.drop("tuple", "unsettled").withColumn(
        "symbol", get("ranks", 0)["rank"]
    )
    return _with_slot_numbers(with_symbols.orderBy("symbol", "ranks", *POSITION_KEY))


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return each suffix's ``slot``, position and ``common``, its LCP length with the suffix in the previous slot.

    If both suffixes are preceded by the same symbol, the LCP is derived from the previous text position. Only the other
    (irreducible) pairs are compared, and only up to the bound given by their equal ranks, which totals O(n log n)
    symbols (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = suffixes.select(
        (col("slot") + 1).alias("slot"), struct("*").alias("other")
    )
    lcp_bounds = zip_with(
        "ranks", "other.ranks", lambda left, right: when(left == right, left["reach"])
    )
    pairs = stored(
        suffixes.join(predecessors, "slot", "left").select(
            "slot",
            *SEQUENCE_KEY,
            "place",
            "length",
            struct(*(f"other.{name}" for name in [*SEQUENCE_KEY, "length"])).alias(
                "other"
            ),
            least("length", "other.length", zeroifnull(array_max(lcp_bounds)))
            .cast("int")
            .alias("reach"),
            coalesce(col("before") == col("other.before"), lit(False)).alias(
                "continues"
            ),
        )
    )

    sequences = suffixes.groupBy(*SEQUENCE_KEY).agg(
        sort_array(collect_list(struct("place", "symbol")))["symbol"].alias("symbols")
    )
    prefix = F.slice("symbols", -col("length"), col("reach"))
    symbols_equal = zip_with("own", prefix, lambda left, right: left == right)
    first_mismatch = array_position(array_append(symbols_equal, False), False)
    compared = (
        pairs.filter("reach > 1 AND NOT continues")
        .join(sequences, SEQUENCE_KEY)
        .select("slot", "reach", prefix.alias("own"), "other.*")
        .join(sequences, SEQUENCE_KEY)
        .select("slot", (first_mismatch - 1).alias("compared"))
    )
    match_end = when(~col("continues"), col("place") + coalesce("compared", "reach"))
    last_match_end = last(match_end, ignorenulls=True).over(
        Window.partitionBy(*SEQUENCE_KEY).orderBy("place")
    )
    return pairs.join(compared, "slot", "left").select(
        "slot", *POSITION_KEY, (last_match_end - col("place")).alias("common")
    )


def find_earlier_matches(
    lcp_entries: DataFrame, n_slots: int, block_bits: int = 15
) -> DataFrame:
    """Return, for each position, the ``length`` and ``SOURCE_KEY`` of its longest match that starts earlier.

    ``lcp_entries`` is the output of :func:`build_lcp_array` and has ``n_slots`` rows. A match is the deepest LCP
    interval in which a suffix is not the earliest. Each block of slots resolves the intervals it fully contains and
    defers one suffix per interval that crosses its boundaries. The few deferred suffixes are regrouped into
    progressively larger blocks.
    """
    matches = None
    for shift in count(block_bits, block_bits):
        is_last = n_slots >> shift == 0

        def resolve_block(block: pa.Table) -> pa.Table:
            return resolve_block_matches(block.sort_by("slot"), is_last)

        blocks = lcp_entries.withColumn("block", shiftright("slot", shift)).groupBy(
            "block"
        )
        results = stored(
            blocks.applyInArrow(
                resolve_block, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
            )
        )
        resolved = results.filter(isnotnull("source_doc"))
        lcp_entries = results.filter(isnull("source_doc"))
        matches = resolved if matches is None else matches.union(resolved)
        if is_last:
            return matches.select(
                *POSITION_KEY, col("common").alias("length"), *SOURCE_KEY
            )


def resolve_block_matches(block: pa.Table, is_final_pass: bool) -> pa.Table:
    """Return the matches resolved within a block of adjacent suffixes, plus deferred rows with a null ``SOURCE_KEY``.

    A suffix is resolved if its LCP with an earlier suffix in the block is at least as long as any possible outside the
    block. The earlier suffix then represents both. For resolved rows, ``common`` holds the match length, and suffixes
    with no match are dropped.
    """
    slots, lcp, *position = (
        block[name].to_numpy().astype(np.int64)
        for name in ["slot", "common", *POSITION_KEY]
    )
    lengths, sources = _longest_previous_factor(
        np.argsort(np.lexsort(position[::-1])), lcp
    )
    left_boundary_lcp = np.minimum.accumulate(lcp)
    right_boundary_lcp = np.minimum.accumulate(
        np.append(lcp[1:], 0 if is_final_pass else _UNLIMITED)[::-1]
    )[::-1]
    is_deferred = lengths < np.maximum(left_boundary_lcp, right_boundary_lcp)
    if is_deferred.any():
        lengths[is_deferred] = np.minimum.reduceat(
            lcp, np.append(0, np.flatnonzero(is_deferred)[:-1] + 1)
        )
    source_columns = (
        pa.array(column[sources], mask=is_deferred) for column in position
    )
    return pa.table(
        [slots, lengths, *position, *source_columns], _MATCH_COLUMNS
    ).filter(is_deferred | (lengths > 0))


def _longest_previous_factor(
    starts: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's maximum LCP with a suffix that starts earlier, and the index of the earliest such match.

    The maximum is attained by the nearest earlier-starting suffix on the left or right (Crochemore and Ilie, 2008).
    """
    left_lcp, left_index = _nearest_earlier_suffix(starts, lcp[1:])
    right_lcp, right_index = (
        result[::-1] for result in _nearest_earlier_suffix(starts[::-1], lcp[:0:-1])
    )
    lengths = np.maximum(left_lcp, right_lcp)
    sources = np.where(left_lcp >= right_lcp, left_index, len(starts) - 1 - right_index)
    active = np.flatnonzero(lengths)
    while len(active := active[lengths[sources[active]] >= lengths[active]]):
        sources[active] = sources[sources[active]]
    return lengths, sources


def _nearest_earlier_suffix(
    starts: np.ndarray, adjacent_lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP with, and index of, the nearest earlier-starting suffix to the left, or 0 and -1 if none exists.

    ``adjacent_lcp`` holds the LCP of neighbouring suffixes. The search is vectorized over all suffixes, using binary
    lifting on a sparse table of range minima.
    """
    # Prepend a sentinel that starts before every suffix and has an LCP of 0 with all of them.
    sparse_table = [np.stack([np.append(-1, starts), np.append([0, 0], adjacent_lcp)])]
    while (stride := 1 << (len(sparse_table) - 1)) < len(starts):
        top_level = sparse_table[-1]
        sparse_table.append(
            np.hstack(
                [
                    top_level[:, :stride],
                    np.minimum(top_level[:, stride:], top_level[:, :-stride]),
                ]
            )
        )
    lcp = np.append(0, adjacent_lcp)
    cursors = np.arange(len(starts))
    for level, (min_start, min_lcp) in reversed(list(enumerate(sparse_table))):
        advancing = np.flatnonzero(min_start[cursors] > starts)
        lcp[advancing] = np.minimum(lcp[advancing], min_lcp[cursors[advancing]])
        cursors[advancing] -= 1 << level
    return lcp, cursors - 1


def _with_slot_numbers(sorted_df: DataFrame) -> DataFrame:
    """Add a zero-based row number, ``slot``, to sorted rows. Only one count per partition is collected to the driver."""
    rows = stored(sorted_df.withColumn("slot", monotonically_increasing_id()))
    rows = rows.withColumn("partition", shiftright("slot", _ROW_BITS))
    sizes = rows.groupBy("partition").count().toArrow().sort_by("partition")
    partition_offsets = pa.table(
        {
            "partition": sizes["partition"],
            "first": group_offsets(sizes["count"].to_numpy())[:-1],
        }
    )
    with_offsets = rows.join(
        broadcast(rows.sparkSession.createDataFrame(partition_offsets)), "partition"
    )
    return with_offsets.withColumn(
        "slot", col("first") + col("slot") % (1 << _ROW_BITS)
    ).drop("partition", "first")
