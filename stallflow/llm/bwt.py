"""Burrows-Wheeler transform (BWT) construction and merging (Holt and McMillan, 2014; Egidi and Manzini, 2017).

Each shard of strings has its own BWT, with one row per suffix in sorted order. A row holds the symbol preceding its
suffix: the byte value plus 1, or 0 for the sentinel that terminates each string.
"""

from collections.abc import Sequence

import numpy as np

from stallflow.llm.batches import Texts, group_offsets, run_start_mask

_SYMBOL_BITS = 9


def transform(strings: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of one shard and its inverse suffix array (the suffix rank at each byte and sentinel)."""
    symbols = np.insert(strings.data.astype(np.uint16) + 1, strings.offsets[1:], 0)
    ranks = _suffix_ranks(symbols)
    bwt = np.empty_like(symbols)
    bwt[ranks] = np.roll(symbols, 1)
    return bwt, ranks.astype(np.int32)


def merge(
    shards: Sequence[np.ndarray],
    depth: int,
    end_rows: np.ndarray | None = None,
    stride: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs by the first ``depth`` symbols of their suffixes, without access to the original strings.

    Returns the global row indices in merged order and the longest common prefix (LCP) of each row with the previous
    one. If ``end_rows`` is given, only the suffixes that start ``depth`` symbols before those rows are merged.

    The interleave starts as the concatenation of the shards. Each pass maps every row to a suffix that starts earlier
    in its string, then stably sorts the rows by the symbols traversed. This extends the prefix length by which the
    interleave is sorted. A pass traverses ``stride`` symbols, by default as many as fit in a machine word.
    """
    bwt = np.concatenate(shards)
    shard_offsets = group_offsets(np.array([len(shard) for shard in shards]))
    lf_map = np.concatenate(
        [offset + _lf_mapping(shard) for offset, shard in zip(shard_offsets, shards)]
    )
    interleave = np.arange(len(bwt)) if end_rows is None else np.sort(end_rows)
    position_bits = len(interleave).bit_length()
    stride = stride or (63 - position_bits) // _SYMBOL_BITS
    widths = [
        min(stride, depth - sorted_depth) for sorted_depth in range(0, depth, stride)
    ]
    jump_tables = {
        width: _walk_backward(bwt, lf_map, width, position_bits)
        for width in set(widths)
    }

    positions, passes = np.arange(len(interleave)), []
    for width in widths:
        packed_symbols, target_rows = jump_tables[width]
        sort_keys = np.sort(packed_symbols.take(interleave) | positions)
        source_positions = (sort_keys & ((1 << position_bits) - 1)).astype(np.int32)
        interleave = target_rows.take(interleave.take(source_positions))
        passes.append((width, sort_keys >> position_bits, source_positions))
    return interleave, _compute_lcp(passes, len(interleave))


def _compute_lcp(
    passes: list[tuple[int, np.ndarray, np.ndarray]], num_rows: int
) -> np.ndarray:
    """Compute the LCP array by tracing each pair of adjacent rows back through the passes to their first mismatch."""
    lcp = np.zeros(num_rows, np.int64)
    active = np.arange(1, num_rows)
    left, right = active - 1, active
    for width, symbols, source_positions in reversed(passes):
        diff = symbols.take(left) ^ symbols.take(right)
        lcp[active] += width - np.searchsorted(
            1 << _SYMBOL_BITS * np.arange(width), diff, side="right"
        )
        equal = diff == 0
        active = active[equal]
        left = source_positions.take(left[equal])
        right = source_positions.take(right[equal])
    return lcp


def _lf_mapping(shard: np.ndarray) -> np.ndarray:
    """Return the last-to-first (LF) mapping from each row to the row of the suffix that starts one symbol earlier."""
    lf_map = np.empty(len(shard), np.int64)
    lf_map[np.argsort(shard, kind="stable")] = np.arange(len(shard))
    return lf_map


def _walk_backward(
    bwt: np.ndarray, lf_map: np.ndarray, width: int, shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the LF mapping ``width`` times to every row.

    Returns the symbols traversed, packed above the low ``shift`` bits, and the rows reached.
    """
    packed_symbols = np.zeros(len(bwt), np.int64)
    rows = np.arange(len(bwt))
    for step in range(width):
        packed_symbols |= bwt.take(rows).astype(np.int64) << (
            shift + _SYMBOL_BITS * step
        )
        rows = lf_map.take(rows)
    return packed_symbols, rows


def _suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank suffixes by prefix doubling, skipping those whose rank is already unique. Sentinels sort by position."""
    suffixes = np.argsort(symbols, kind="stable")
    positions = np.arange(len(symbols))
    is_group_start = run_start_mask(symbols[suffixes]) | (symbols[suffixes] == 0)
    ranks = np.empty(len(symbols), np.int64)
    prefix_len = 1
    while len(suffixes):
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[is_tied]
        positions = positions[is_tied]
        sort_keys = ranks[suffixes] * len(symbols) + ranks[suffixes + prefix_len]
        order = np.argsort(sort_keys, kind="stable")
        suffixes = suffixes[order]
        is_group_start = run_start_mask(sort_keys[order])
        prefix_len = 2 * prefix_len
    return ranks
