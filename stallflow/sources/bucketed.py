"""Hash-bucketed tables for state that is much larger than a batch and is looked up by key."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, pmod, when, xxhash64

from stallflow.functions.json_values import struct_type
from stallflow.operators.sizing import is_small, target_task_count
from stallflow.operators.skew import lookup
from stallflow.sources.folder import Folder
from stallflow.sources.stored import BatchedTable, MergeFunction, list_partition_numbers

# Up to this many segments can be listed without a Spark job, to check whether they are too small to be worth pruning.
_SMALL_SEGMENT_COUNT = 32


class _BucketSegment(NamedTuple):
    """One directory of a bucket. It supersedes all earlier segments of that bucket with a lower level."""

    bucket: int
    level: int
    name: str


class BucketedTable(BatchedTable):
    """A table that is appended to in batches, each partitioned into buckets by the hash of ``keys``.

    A key lookup reads only the matching buckets. When a bucket has ``fan_in`` segments at one level, they are compacted
    into one segment at the next level. A batch therefore only rewrites buckets that it changed, and each row is
    rewritten a logarithmic number of times. ``merge`` combines rows as in a ``MergeTable`` and must preserve ``keys``;
    without it, all rows are retained.

    The first write fixes the bucket count, which defaults to the cluster's target task count per stage.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        merge: MergeFunction | None = None,
        buckets: int | None = None,
        fan_in: int = 8,
    ):
        (self.buckets,) = list_partition_numbers(folder, "buckets") or [
            buckets or target_task_count(folder.spark)
        ]
        super().__init__(folder / f"buckets={self.buckets}", schema)
        self.keys = list(keys)
        self.merge = merge or (lambda df: df)
        self.fan_in = fan_in
        self._listed: dict[str, list[_BucketSegment]] = {}

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it already exists, and return the stored batch. ``df`` must already be merged."""
        self.folder.write_once(f"batch={batch_id}", self._in_buckets(df), ["bucket"])
        self._combine(batch_id)
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read_parts(
            [segment.name for segment in self._parts_in(f"batch={batch_id}")]
        )

    def read(
        self, through: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``through`` (default: latest), optionally filtered to the keys in ``only``."""
        segments = self._live_parts(through, only)
        df = self._read_parts([segment.name for segment in segments])
        if only is not None and segments:
            df = lookup(
                df, only.select(self.keys), self.keys, self._plain_columns, "left_semi"
            )
        return self._merged(df, segments)

    def read_buckets(self, keys: DataFrame, through: int | None = None) -> DataFrame:
        """Read all rows of the buckets that ``keys`` hash to. Unlike :meth:`read`, this also finds null keys."""
        segments = self._live_parts(through, keys)
        return self._merged(
            self._read_parts([segment.name for segment in segments]), segments
        )

    @cached_property
    def _plain_columns(self) -> list[str]:
        return [
            field.name
            for field in struct_type(self.schema)
            if "<" not in field.dataType.simpleString()
        ]

    def _bucket(self) -> Column:
        typed_keys = (
            col(name).cast(struct_type(self.schema)[name].dataType)
            for name in self.keys
        )
        return pmod(xxhash64(*typed_keys), self.buckets).alias("bucket")

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        """Rebalance to one file per bucket (several for a hot bucket) and sort so that filters can skip row groups."""
        bucketed_df = self._declared(df).select("*", self._bucket())
        return bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )

    def _merged(self, df: DataFrame, segments: Sequence[_BucketSegment]) -> DataFrame:
        merged_df = (
            self.merge(df)
            if len(segments) > len({segment.bucket for segment in segments})
            else df
        )
        return merged_df.select(struct_type(self.schema).names)

    def _live_parts(
        self, through: int | None, keys: DataFrame | None = None
    ) -> list[_BucketSegment]:
        """Return the segments not yet superseded, pruned to the buckets of any ``keys`` unless the table is small."""
        folders = [
            (n, kind)
            for kind in ("batch", "combined")
            for n in list_partition_numbers(self.folder, kind, through)
        ]
        max_levels, live_segments = Counter(), []
        for batch_id, kind in sorted(folders, reverse=True):
            for segment in self._parts_in(f"{kind}={batch_id}"):
                if segment.level >= max_levels[segment.bucket]:
                    max_levels[segment.bucket] = segment.level
                    live_segments.append(segment)
        if keys is None or not live_segments or self._is_small(live_segments):
            return live_segments
        key_buckets = {
            row.bucket for row in keys.select(self._bucket()).distinct().collect()
        }
        return [segment for segment in live_segments if segment.bucket in key_buckets]

    def _is_small(self, segments: Sequence[_BucketSegment]) -> bool:
        return len(segments) <= _SMALL_SEGMENT_COUNT and is_small(
            self._read_parts([segment.name for segment in segments])
        )

    def _parts_in(self, name: str) -> list[_BucketSegment]:
        """List the segments in a directory. Directories are immutable once written, so the listing is cached."""
        if not self._listed.get(name):
            folder = self.folder / name
            level_paths = {
                level: f"{name}/level={level}"
                for level in list_partition_numbers(folder, "level")
            } or {0: name}
            self._listed[name] = [
                _BucketSegment(bucket, level, f"{path}/bucket={bucket}")
                for level, path in level_paths.items()
                for bucket in list_partition_numbers(self.folder / path, "bucket")
            ]
        return self._listed[name]

    def _combine(self, batch_id: int) -> None:
        live_segments = self._live_parts(batch_id)
        target_levels = self._target_levels(live_segments)
        if paths_to_compact := [
            segment.name
            for segment in live_segments
            if segment.level < target_levels[segment.bucket]
        ]:
            buckets_by_level = defaultdict(list)
            for bucket, level in target_levels.items():
                buckets_by_level[level].append(bucket)
            level = coalesce(
                *(
                    when(col("bucket").isin(buckets), level)
                    for level, buckets in buckets_by_level.items()
                )
            )
            compacted_df = self._in_buckets(
                self.merge(self._read_parts(paths_to_compact))
            ).withColumn("level", level)
            sorted_df = compacted_df.sortWithinPartitions("level", "bucket", *self.keys)
            self.folder.write_once(
                f"combined={batch_id}", sorted_df, ["level", "bucket"]
            )

    def _target_levels(self, live_segments: Iterable[_BucketSegment]) -> Counter:
        """Return each bucket's target compaction level. Compaction cascades when its output fills the next level."""
        segment_counts = Counter(
            (segment.bucket, segment.level) for segment in live_segments
        )
        target_levels = Counter()
        for bucket in {bucket for bucket, _ in segment_counts}:
            while (
                segment_counts[bucket, target_levels[bucket]]
                + (target_levels[bucket] > 0)
                >= self.fan_in
            ):
                target_levels[bucket] += 1
        return target_levels
