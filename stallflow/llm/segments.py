"""Split texts into segments so that identical byte windows share a grouping key (minimizers: Roberts et al., 2004).

A window's anchor is the minimum hash of its fixed-length substrings, so identical windows have the same anchor.
Consecutive windows with the same anchor form a segment. Segments are represented as fixed-size records that do not
include the text bytes.
"""

import numpy as np
import pyarrow as pa

from stallflow.llm.batches import (
    GOLDEN,
    Texts,
    group_offsets,
    positions_in_group,
    run_lengths,
    run_start_mask,
)

# Segment states: no known match, needs window-level comparison, or exact duplicate of an earlier segment.
ALONE, CONTESTED, COPY = range(3)

RECORD_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("content", "<i8"),
        ("doc", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("piece", "<i4"),
        ("length", "<i4"),
        ("state", "i1"),
    ]
)

_SORT_ORDER = ("anchor", "content", "doc", "version", "start")
_NO_POSITION = np.iinfo(np.int64).max

# Maximum windows per segment. Needed because the anchor never changes in text that repeats with a short period.
_MAX_WINDOWS = 1024


def cut(pieces: pa.RecordBatch, window: int, anchor_bytes: int) -> np.ndarray:
    """Return segment records for rows of ``doc``, ``version``, ``piece`` (offset in the document) and ``bytes``."""
    texts = Texts.of(pieces["bytes"])
    if len(texts.data) < window:
        return np.empty(0, RECORD_DTYPE)
    hashes = _rolling_hashes(texts.data, anchor_bytes)
    anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)

    # Windows that cross a text boundary form separate runs, which are then dropped.
    is_run_start = np.append(run_start_mask(anchors), True)
    is_run_start[
        np.concatenate([texts.offsets, texts.offsets - window + 1]).clip(
            0, len(anchors)
        )
    ] = True
    bounds = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(texts.offsets, bounds[:-1], side="right") - 1
    is_within_text = bounds[:-1] + window <= texts.offsets[text_indices + 1]

    # Two windows in a segment can only be equal if an occurrence of the anchor enters or leaves between them.
    anchor_at_edge = (hashes[-len(anchors) :][1:] == anchors[1:]) | (
        hashes[: len(anchors) - 1] == anchors[1:]
    )
    may_repeat = (
        np.diff(
            np.searchsorted(
                np.flatnonzero(anchor_at_edge & ~is_run_start[1:-1]) + 1, bounds
            )
        )
        > 0
    )

    segments_per_run = is_within_text * -(-np.diff(bounds) // _MAX_WINDOWS)
    starts = np.repeat(
        bounds[:-1], segments_per_run
    ) + _MAX_WINDOWS * positions_in_group(segments_per_run)
    ends = (
        np.minimum(np.repeat(bounds[1:], segments_per_run), starts + _MAX_WINDOWS)
        + window
        - 1
    )
    text_indices = np.repeat(text_indices, segments_per_run)

    records = np.empty(len(starts), RECORD_DTYPE)
    for name in ("doc", "version", "piece"):
        records[name] = pieces[name].to_numpy()[text_indices]
    records["start"], records["length"] = (
        records["piece"] + starts - texts.offsets[text_indices],
        ends - starts,
    )
    records["anchor"], records["content"] = anchors[starts].view(
        np.int64
    ), texts.hashes(starts, ends).view(np.int64)
    records["state"] = np.where(
        np.repeat(may_repeat, segments_per_run), CONTESTED, ALONE
    )
    return records


def mark(records: np.ndarray) -> np.ndarray:
    """Compare ``records`` by anchor, update their states in place, and return each record's rank within its anchor.

    Only the earliest record of each distinct content hash is ranked; all other records get ``_NO_POSITION``.
    States only increase, and a match within a subset also holds corpus-wide, so this can run before and after a shuffle.
    """
    order = np.argsort(records["anchor"])
    sizes = run_lengths(records["anchor"][order])
    order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    order = order[np.lexsort([records[name][order] for name in reversed(_SORT_ORDER)])]
    keys = [records[name][order] for name in _SORT_ORDER]
    is_first = run_start_mask(*keys[:2])
    distinct_counts = np.diff(group_offsets(is_first)[group_offsets(sizes)])
    has_multiple_contents = np.repeat(distinct_counts > 1, sizes)
    # Duplicate input rows produce the same segments at the same positions, which must not be marked as copies.
    positions = np.cumsum(run_start_mask(*keys))
    is_earliest = positions == np.maximum.accumulate(positions * is_first)
    states = np.where(
        is_earliest, np.where(has_multiple_contents, CONTESTED, ALONE), COPY
    )
    records["state"][order] = np.maximum(records["state"][order], states)
    ranks = np.zeros(len(records), np.int64)
    ranks[order] = _NO_POSITION
    ranks[order[is_first]] = positions_in_group(distinct_counts)
    return ranks


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    block_hashes = (
        np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
        * GOLDEN
    )
    block_hashes ^= block_hashes >> 32
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes += block_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
