"""Parquet tables that persist job state between runs.

Each batch or version is written atomically as one folder. An interrupted write therefore leaves the previous contents
readable, and replaying a batch is a no-op because its folder already exists.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    zeroifnull,
)

from stallflow.functions.columns import (
    BITMAP_BITS,
    bitmap_contains,
    empty_dataframe,
    collect_single_row,
)
from stallflow.functions.json_values import struct_type
from stallflow.operators.sizing import is_small
from stallflow.sources.folder import Folder

MergeFunction = Callable[[DataFrame], DataFrame]


class VersionedTable:
    """A table that is fully replaced on each run. Earlier versions are retained until their owner deletes them."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the current version and return the stored data."""
        name = f"version={max(list_partition_numbers(self.folder, 'version'), default=0) + 1}"
        self.folder.write_once(name, df, partition_by)
        return (
            self.folder.spark.read.schema(df.schema)
            .parquet((self.folder / name).path)
            .select(*df.columns)
        )

    def read(self) -> DataFrame:
        versions = list_partition_numbers(self.folder, "version")
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.folder.spark.read.parquet(
            (self.folder / f"version={versions[-1]}").path
        )


class BatchedTable:
    """A table with a declared schema that is written in numbered batches."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    def batches(self) -> list[int]:
        return list_partition_numbers(self.folder, "batch")

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read_parts([f"batch={batch_id}"])

    def _write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.folder.write_once(f"batch={batch_id}", self._declared(df))

    def _declared(self, df: DataFrame) -> DataFrame:
        casts = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in struct_type(self.schema)
        )
        return df.selectExpr(*casts)

    def _read_parts(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return empty_dataframe(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            *((self.folder / name).path for name in names)
        )


class AppendTable(BatchedTable):
    """An append-only table of numbered batches."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the declared columns of a batch, unless the batch already exists, and return the stored batch."""
        self._write_batch(df, batch_id)
        return self.read_batch(batch_id)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of batch ``through``, by default the latest."""
        return self._read_parts(
            [
                f"batch={number}"
                for number in list_partition_numbers(self.folder, "batch", through)
            ]
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream, regardless of file age."""
        reader = self.folder.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return (
            reader.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.create().path)
        )


class _BatchRange(NamedTuple):
    """A folder that contains batches ``first`` to ``last``, inclusive."""

    first: int
    last: int
    name: str


class MergeTable(BatchedTable):
    """A keyed merge-on-read table, where the cost of a write depends only on the size of its batch.

    ``merge`` combines rows with the same key into one row with the same schema, and must give the same result however
    the rows are pre-aggregated. Every ``fan_in`` batches are compacted into a snapshot of just those batches, every
    ``fan_in`` such snapshots into a larger one, and so on. Read and write amplification are therefore both logarithmic
    in the number of batches.
    """

    def __init__(
        self, folder: Folder, schema: str, merge: MergeFunction, fan_in: int = 8
    ):
        if fan_in < 2:
            raise ValueError("a snapshot must merge at least two folders")
        super().__init__(folder, schema)
        self.merge = merge
        self.fan_in = fan_in

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch with one row per key, unless the batch already exists, and return the stored batch."""
        self._write_batch(df, batch_id)
        if to_compact := self._due(batch_id):
            merged = self.merge(self._read_parts([span.name for span in to_compact]))
            self.folder.write_once(
                f"snapshot={to_compact[-1].first}_{to_compact[0].last}",
                self._declared(merged),
            )
        return self.read_batch(batch_id)

    def read(
        self, through: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``through``, by default the latest, optionally just for the keys in ``only``."""
        parts = [span.name for span in self._live_spans(through)]
        df = self._read_parts(parts)
        if only is not None:
            df = _filter_by_key_range(df, only).join(only, only.columns, "left_semi")
        return self.merge(df) if len(parts) > 1 else df

    def read_unmerged(self, through: int | None = None) -> DataFrame:
        """Read the stored rows without merging them, so that the caller can filter first."""
        return self._read_parts([span.name for span in self._live_spans(through)])

    def _live_spans(self, through: int | None) -> list[_BatchRange]:
        """Return the widest batch ranges that together cover each batch exactly once, newest first."""
        spans = [
            _BatchRange(number, number, f"batch={number}") for number in self.batches()
        ]
        for value in self.folder.partition_values("snapshot"):
            # A snapshot with no first batch in its name covers the whole table.
            first, _, last = value.rpartition("_")
            spans.append(_BatchRange(int(first or 0), int(last), f"snapshot={value}"))
        live = []
        for span in sorted(spans, key=lambda span: (-span.last, span.first)):
            if through is None or span.last <= through:
                live.append(span)
                through = span.first - 1
        return live

    def _due(self, batch_id: int) -> list[_BatchRange]:
        """Return the batch ranges that are due for compaction.

        These are the longest run of the newest ranges with at least ``fan_in`` times as many batches as its oldest one.
        """
        live = self._live_spans(batch_id)
        if len(live) < self.fan_in:
            return []
        batch_ids = self.batches()
        sizes = [
            max(
                bisect_right(batch_ids, span.last) - bisect_left(batch_ids, span.first),
                1,
            )
            for span in live
        ]
        runs = enumerate(zip(sizes, accumulate(sizes)), 1)
        return live[
            : max(
                (
                    length
                    for length, (oldest, total) in runs
                    if total >= self.fan_in * oldest
                ),
                default=0,
            )
        ]


class UpsertTable(MergeTable):
    """A last-write-wins :class:`MergeTable` that keeps the row from the latest batch for each key."""

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], fan_in: int = 8
    ):
        super().__init__(
            folder, f"{schema}, batch_id bigint", merge_by_latest_batch(keys), fan_in
        )

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        return super().upsert(df.withColumn("batch_id", lit(batch_id)), batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        return super().read_batch(batch_id).drop("batch_id")

    def read(
        self, through: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        return super().read(through, only).drop("batch_id")


class ProcessedEventTracker:
    """Tracks which events a job has processed, and in which batch, with one bit per ``seq``.

    Events may arrive in any order. New events are detected by an increased row count in their block of seqs, so
    ``events`` must always include all previously processed events.
    """

    def __init__(self, folder: Folder):
        self._bitmaps = MergeTable(
            folder,
            "_block bigint, _taken binary",
            lambda df: df.groupBy("_block").agg(
                bitmap_or_agg("_taken").alias("_taken")
            ),
        )

    def batches(self) -> list[int]:
        return self._bitmaps.batches()

    def untaken(self, events: DataFrame) -> DataFrame:
        """Return the events not yet assigned to a batch. Before the first changed block, only ``seq`` is read."""
        if not self.batches():
            return events
        bitmaps = self._bitmaps.read()
        block_counts = events.groupBy(_block()).count().join(bitmaps, "_block", "left")
        changed_blocks = block_counts.filter(
            col("count") > zeroifnull(bitmap_count("_taken"))
        )
        with_bitmaps = _filter_from_first_block(events, changed_blocks).join(
            bitmaps, "_block", "left"
        )
        return with_bitmaps.filter(~bitmap_contains("_taken", _bit_position())).select(
            *events.columns
        )

    def take(
        self, events: DataFrame, batch_id: int, condition: Column | str = "true"
    ) -> DataFrame:
        """Assign the unprocessed events that match ``condition`` to a batch and return the batch's events.

        A batch that already exists keeps its original events.
        """
        if batch_id not in self.batches():
            bitmap = bitmap_construct_agg(_bit_position()).alias("_taken")
            self._bitmaps.upsert(
                self.untaken(events).filter(condition).groupBy(_block()).agg(bitmap),
                batch_id,
            )
        return _filter_by_bitmaps(events, self._bitmaps.read_batch(batch_id))

    def taken(self, events: DataFrame, through: int) -> DataFrame:
        """Return the events of all batches up to and including ``through``."""
        with_bitmaps = events.select("*", _block()).join(
            self._bitmaps.read(through), "_block"
        )
        return with_bitmaps.filter(bitmap_contains("_taken", _bit_position())).select(
            *events.columns
        )


def merge_by_latest_batch(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``batch_id`` for each key."""

    def keep_latest(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.drop(*keys).columns), "batch_id").alias("newest")
        return df.groupBy(*keys).agg(latest_row).select(*keys, "newest.*")

    return keep_latest


def _block() -> Column:
    return shiftright("seq", BITMAP_BITS).alias("_block")


def _bit_position() -> Column:
    return pmod("seq", 1 << BITMAP_BITS)


def _filter_from_first_block(events: DataFrame, blocks: DataFrame) -> DataFrame:
    (first_block,) = collect_single_row(blocks.agg(F.min("_block")))
    recent = (
        events.limit(0)
        if first_block is None
        else events.filter(col("seq") >= first_block << BITMAP_BITS)
    )
    return recent.select("*", _block())


def _filter_by_bitmaps(events: DataFrame, bitmaps: DataFrame) -> DataFrame:
    with_bitmaps = _filter_from_first_block(events, bitmaps).join(bitmaps, "_block")
    return with_bitmaps.filter(bitmap_contains("_taken", _bit_position())).select(
        *events.columns
    )


def _filter_by_key_range(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter on each key column's min and max, so Parquet can skip old files when keys are timestamps or offsets."""
    if is_small(df):
        return df
    ranges = collect_single_row(
        keys.agg(*(array(F.min(name), F.max(name)) for name in keys.columns))
    )
    for name, (low, high) in zip(keys.columns, ranges):
        df = df.filter(col(name).between(low, high))
    return df


def list_partition_numbers(
    folder: Folder, partition_column: str, through: int | None = None
) -> list[int]:
    """Return the numbers of the ``<partition_column>=<number>`` subfolders in ascending order."""
    numbers = sorted(map(int, folder.partition_values(partition_column)))
    return [number for number in numbers if through is None or number <= through]
