"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A single BWT over the whole corpus would shuffle every byte in each merge pass. Instead, the corpus is partitioned so
that all occurrences of a window land in the same group, and each group's shards are merged independently:

1. Texts are split into anchored segments (:mod:`stallflow.llm.segments`). Identical segments are deduplicated, keeping
   the earliest, and a segment with a unique anchor has no other segment to match.
2. The remaining segments are grouped by anchor, and tasks build a BWT for each shard of each group.
3. Each group's BWTs are merged by interleave refinement (:mod:`stallflow.llm.bwt`). Rows whose common prefix spans a
   full window form an interval, in which all but the earliest are duplicates.

A skewed anchor, whose text exceeds the target group size, is split by re-segmenting with longer anchors.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from stallflow.functions.columns import let
from stallflow.llm.batches import (
    Texts,
    to_binary_array,
    chunk_batches,
    find_marked_runs,
    mix64,
    group_offsets,
    group_indices,
    positions_in_group,
    run_lengths,
)
from stallflow.llm.bwt import merge, transform
from stallflow.llm.corpus import (
    DOC_KEY,
    join_by_document,
    repartition_by_keys,
    key,
    pack_rows,
    stored,
    unpack_rows,
    text_or_empty,
)
from stallflow.llm.segments import ALONE, CONTESTED, COPY, RECORD_DTYPE, cut, mark

# Long texts are split into overlapping pieces of this size.
_PIECE_BYTES = 1 << 20

# Target bytes of text per bucket. A bucket's segment records are sorted together.
_BUCKET_BYTES = 16 << 20

# Number of chunks marked together on the map side, before the shuffle.
_CHUNKS_MARKED_TOGETHER = 32

# Maximum distinct contents per anchor that those chunks send unsalted. Any value of 2 or more gives the same result.
_CONTENTS_PER_ANCHOR = 4

_SHARDS_PER_GROUP = 4
_SEGMENT_LAYOUT = (
    "anchor long, doc long, version long, start int, piece int, length int, state byte"
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 100, group_bytes: int = 1 << 17
) -> DataFrame:
    """Add columns with each text stripped of every run of ``window`` UTF-8 bytes that also occurs earlier.

    The earlier occurrence can be in the same or a preceding document. Windows are matched against the original input,
    may overlap and never cross documents. ``removed_spans`` lists the maximal removed ranges as ``start`` and ``end``,
    and ``kept_bytes`` holds the remaining bytes. ``kept_text`` is the same content with a replacement character wherever
    a removal split a multibyte character. Null text is treated as empty; see :mod:`stallflow.llm.corpus` for other edge
    cases. ``group_bytes`` sets the target size of a merge group and never affects the result.
    """

    def remove_spans(data: Column) -> Column:
        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", length(data))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "")

    joined = join_by_document(
        pack_rows(docs, *key()),
        stored(_merge_ranges(find_repeated_ranges(docs, window, group_bytes))),
    )
    deduplicated_text = let(coalesce("row.text", lit("")).cast("binary"), remove_spans)
    return unpack_rows(
        joined.withColumn("spans", coalesce("spans", F.array())).withColumn(
            "kept", deduplicated_text
        ),
        removed_spans=col("spans"),
        kept_bytes=col("kept").cast("binary"),
        kept_text=make_valid_utf8("kept"),
    )


def find_repeated_ranges(docs: DataFrame, window: int, group_bytes: int) -> DataFrame:
    """Return ``DOC_KEY``, ``start`` and ``end`` rows that together cover exactly the windows that also occur earlier."""
    if window < 8:
        raise ValueError("a window must have at least 8 bytes")
    pieces = _split_into_pieces(docs, window)
    range_dfs = []
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0]
    for anchor_bytes in sorted(
        {max(8, window * percent // 100) for percent in (32, 80, 100)}
    ):
        segments = stored(
            _find_candidate_segments(
                pieces,
                window,
                anchor_bytes,
                _partition_count(text_bytes, _BUCKET_BYTES),
            )
        )
        range_dfs.append(
            segments.filter(col("state") == COPY).selectExpr(
                *DOC_KEY, "start", "start + length AS end"
            )
        )

        candidates = segments.filter(col("state") == CONTESTED)
        is_skewed = (col("load") > group_bytes) & lit(anchor_bytes < window)
        anchor_loads = candidates.groupBy("anchor").agg(F.sum("length").alias("load"))
        with_bytes = stored(
            _with_segment_bytes(
                candidates.join(
                    stored(anchor_loads.filter(is_skewed)), "anchor", "left"
                ),
                pieces,
            )
        )
        sizes = dict(with_bytes.groupBy("is_crowded").agg(F.sum("length")).collect())
        range_dfs.append(
            stored(
                _merged(
                    with_bytes.filter("NOT is_crowded"),
                    window,
                    _partition_count(sizes.get(False), group_bytes),
                )
            )
        )

        pieces = with_bytes.filter("is_crowded").selectExpr(
            *DOC_KEY, "start AS piece", "bytes"
        )
        text_bytes = sizes.get(True)
        if not text_bytes:
            break
    return reduce(DataFrame.union, range_dfs)


def _partition_count(total: int | None, size: int) -> int:
    return math.ceil((total or 1) / size)


def _split_into_pieces(docs: DataFrame, window: int) -> DataFrame:
    def split(data: Column) -> Column:
        def extract_piece(start: Column) -> Column:
            content = substring(data, start + 1, _PIECE_BYTES + window - 1)
            return struct(start.alias("piece"), content.alias("bytes"))

        return F.transform(
            sequence(lit(0), length(data) - window, lit(_PIECE_BYTES)), extract_piece
        )

    eligible_docs = docs.filter(octet_length("text") >= window)
    return eligible_docs.select(
        *key(), inline(let(text_or_empty().cast("binary"), split))
    )


def _find_candidate_segments(
    pieces: DataFrame, window: int, anchor_bytes: int, buckets: int
) -> DataFrame:
    """Return the segments that are exact duplicates (``COPY``) or need window-level comparison (``CONTESTED``).

    Records are packed into one binary value per batch and bucket for the shuffle. Each batch sends the earliest record
    of an anchor's first few distinct contents to that anchor's bucket, so the bucket always detects an anchor shared by
    different contents. The other records are already marked or come from duplicate rows, so they are salted to keep
    frequent anchors from skewing a bucket.
    """

    def bucket_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batched(chunk_batches(batches, "bytes"), _CHUNKS_MARKED_TOGETHER):
            records = np.concatenate(
                [cut(chunk, window, anchor_bytes) for chunk in chunks]
            )
            needs_salt = mark(records) >= _CONTENTS_PER_ANCHOR
            salt = np.where(
                records["state"] == COPY,
                records["doc"] + records["start"],
                records["content"],
            )
            bucket = (
                mix64((records["anchor"] + needs_salt * salt).view(np.uint64)) % buckets
            ).view(np.int64)
            order = np.argsort(bucket, kind="stable")
            sizes = run_lengths(bucket[order])
            packed_records = to_binary_array(records.take(order), sizes)
            yield pa.record_batch(
                {
                    "bucket": bucket[order][group_offsets(sizes)[:-1]],
                    "records": packed_records,
                }
            )

    def select_candidates(bucket: pa.Table) -> pa.Table:
        records = Texts.of(bucket["records"]).data.copy().view(RECORD_DTYPE)
        mark(records)
        candidates = records[records["state"] != ALONE]
        return pa.table(
            {
                name: np.ascontiguousarray(candidates[name])
                for name in RECORD_DTYPE.names
                if name != "content"
            }
        )

    bucketed = pieces.mapInArrow(bucket_segments, "bucket long, records binary")
    return (
        repartition_by_keys(bucketed, "bucket")
        .groupBy("bucket")
        .applyInArrow(select_candidates, _SEGMENT_LAYOUT)
    )


def _with_segment_bytes(segments: DataFrame, pieces: DataFrame) -> DataFrame:
    def extract_segments(data: Column) -> Column:
        def attach_bytes(segment: Column) -> Column:
            content = substring(
                data, segment["start"] - col("piece") + 1, segment["length"]
            )
            return segment.withField("bytes", content)

        return F.transform("segments", attach_bytes)

    segment_struct = struct(
        "anchor", "start", "length", isnotnull("load").alias("is_crowded")
    )
    segments_by_piece = segments.groupBy(*DOC_KEY, "piece").agg(
        collect_set(segment_struct).alias("segments")
    )
    joined = pieces.join(segments_by_piece.hint("shuffle_hash"), [*DOC_KEY, "piece"])
    return (
        joined.select(*DOC_KEY, "piece", inline(let("bytes", extract_segments)))
        .distinct()
        .drop("piece")
    )


def _merged(segments: DataFrame, window: int, n_groups: int) -> DataFrame:
    """Return the ranges of windows that duplicate an earlier one in their group. The merge skips shorter suffixes."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        bwt, rows = transform(Texts.of(shard["bytes"]))
        records = np.zeros(len(shard), RECORD_DTYPE)
        for name in ("doc", "version", "start", "length"):
            records[name] = shard[name].to_numpy()
        window_counts = records["length"] - window + 1
        starts = np.repeat(
            group_offsets(records["length"] + 1)[:-1], window_counts
        ) + positions_in_group(window_counts)
        arrays = {
            "transform": bwt,
            "window_rows": rows[[starts, starts + window]],
            "records": records,
        }
        return pa.table(
            {"group": shard["group"][:1]}
            | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    def find_group_duplicates(group: pa.Table) -> pa.Table:
        transforms = [
            np.frombuffer(shard, np.uint16) for shard in group["transform"].to_pylist()
        ]
        shard_offsets = group_offsets(np.array([len(shard) for shard in transforms]))
        local_rows = (
            np.frombuffer(rows, np.int32).reshape(2, -1)
            for rows in group["window_rows"].to_pylist()
        )
        starts, ends = np.concatenate(
            [offset + rows for offset, rows in zip(shard_offsets, local_rows)], axis=1
        )
        interleave, lcp = merge(transforms, window, ends)
        interval_of_row = np.empty(shard_offsets[-1], np.int64)
        interval_of_row[interleave] = np.cumsum(lcp < window)
        return _find_duplicate_windows(
            Texts.of(group["records"]).data.view(RECORD_DTYPE),
            interval_of_row[starts],
            window,
        )

    sharded = segments.withColumns(
        {
            "group": pmod(xxhash64("anchor"), n_groups),
            "shard": pmod(xxhash64(*DOC_KEY, "start"), _SHARDS_PER_GROUP),
        }
    )
    shards = repartition_by_keys(sharded, "group", "shard").groupBy("group", "shard")
    transforms = shards.applyInArrow(
        build_shard_index,
        "group long, transform binary, window_rows binary, records binary",
    )
    by_group = repartition_by_keys(transforms, "group").groupBy("group")
    return by_group.applyInArrow(
        find_group_duplicates, "doc long, version long, start int, end int"
    )


def _find_duplicate_windows(
    records: np.ndarray, intervals: np.ndarray, window: int
) -> pa.Table:
    """Return the runs of windows that are not the earliest in their interval. Windows are ordered by segment."""
    window_counts = records["length"] - window + 1
    segment_indices = group_indices(window_counts)
    window_offsets = positions_in_group(window_counts)
    segment_ranks = np.argsort(
        np.lexsort([records[name] for name in ("start", "version", "doc")])
    )
    positions = segment_ranks[segment_indices] * window_counts.max() + window_offsets
    earliest = np.full(intervals.max() + 1, positions.max())
    np.minimum.at(earliest, intervals, positions)
    run_starts, run_ends = find_marked_runs(
        positions > earliest[intervals], group_offsets(window_counts)
    )
    segments = records[segment_indices[run_starts]]
    starts = (segments["start"] + window_offsets[run_starts]).astype(np.int32)
    bounds = {
        "start": starts,
        "end": (starts + (run_ends - run_starts) + window - 1).astype(np.int32),
    }
    return pa.table(
        {name: np.ascontiguousarray(segments[name]) for name in ("doc", "version")}
        | bounds
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = col("start") > coalesce("reached", lit(-1))
    bounds = (
        ranges.withColumn("reached", previous_max_end)
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(when(is_span_start, col("start")))).alias("start"),
            array_append(
                sort_array(collect_list(when(is_span_start, col("reached")))),
                F.max("end"),
            ).alias("end"),
        )
    )
    return bounds.select(*DOC_KEY, arrays_zip("start", "end").alias("spans"))
