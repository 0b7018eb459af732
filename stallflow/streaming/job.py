"""Base classes for streaming jobs: checkpointing, batch IDs and exactly-once consumption of topic records.

After a failure, Spark replays a micro-batch with the same batch ID and the same rows. Every write is idempotent on that
ID, so a job can safely stop between any two writes. No job sets a watermark, so late rows are always processed.
"""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from stallflow.functions.columns import bitmap_contains
from stallflow.operators.sizing import is_small, repartition_if_needed
from stallflow.operators.topic_logs import (
    OFFSET_BLOCK_COLUMNS,
    deduplicate_records,
    offset_bit,
    offset_block,
)
from stallflow.schemas import POSITION_COLUMNS
from stallflow.sources.folder import Folder
from stallflow.sources.scratch import scratch_scope
from stallflow.sources.stored import MergeTable
from stallflow.sources.workspace import Workspace

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class for micro-batch jobs. The checkpoint and tables are stored in the workspace under ``name``."""

    output_mode = "append"

    def __init__(self, workspace: Workspace, name: str):
        self.workspace = workspace
        self.name = name
        self.tables = workspace.tables / name

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations in the streaming plan, where filters and projections are pushed down to the source."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(
        self, stream: DataFrame, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without ``every_seconds``, it stops after processing all available data."""
        trigger = (
            {"availableNow": True}
            if every_seconds is None
            else {"processingTime": f"{every_seconds} seconds"}
        )
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(scratch_scope()(self.process))
            .outputMode(self.output_mode)
            .option("checkpointLocation", (self.workspace.checkpoints / self.name).path)
            .trigger(**trigger)
            .start()
        )

    def run(
        self, stream: DataFrame, every_seconds: int | None = None, retries: int = 0
    ) -> Self:
        """Call :meth:`start` and await termination. Retry a failed batch at the next trigger, up to ``retries`` times."""
        for retries_left in range(retries, -1, -1):
            try:
                self.start(stream, every_seconds).awaitTermination()
                break
            except StreamingQueryException:
                if not retries_left:
                    raise
                _log.warning(
                    "a batch of %s failed and will be tried again",
                    self.name,
                    exc_info=True,
                )
                time.sleep(every_seconds or 0)
        return self

    def commit_name(self, batch_id: int) -> str:
        return f"{self.name}-{batch_id}"

    def publish(self, records: DataFrame, batch_id: int) -> None:
        self.workspace.topics.publish(records, self.commit_name(batch_id))


class ConsumedOffsets:
    """Tracks a job's consumed offsets in bitmaps: one bit per record, where ``dropDuplicates`` needs one state row."""

    def __init__(self, folder: Folder):
        self._bitmaps = MergeTable(
            folder,
            "topic string, partition_id int, block bigint, consumed binary, _records bigint",
            lambda rows: rows.groupBy(*OFFSET_BLOCK_COLUMNS).agg(
                bitmap_or_agg("consumed").alias("consumed"),
                F.sum("_records").alias("_records"),
            ),
        )

    def mark(self, log: DataFrame, batch_id: int) -> DataFrame:
        """Mark a batch's records as consumed and return the offset blocks that contain them."""
        records_by_block = log.select("*", offset_block()).groupBy(
            *OFFSET_BLOCK_COLUMNS
        )
        bitmaps = records_by_block.agg(
            bitmap_construct_agg(offset_bit()).alias("consumed"),
            F.count("*").alias("_records"),
        )
        return self._bitmaps.upsert(bitmaps, batch_id).select(*OFFSET_BLOCK_COLUMNS)

    def count(self, batch_id: int) -> tuple[int, int]:
        """Return the distinct offset count and record count marked by a batch. A count that was not stored is 0."""
        sums = (
            zeroifnull(F.sum(column))
            for column in (bitmap_count("consumed"), "_records")
        )
        offset_count, record_count = (
            self._bitmaps.read_batch(batch_id).agg(*sums).first()
        )
        return offset_count, record_count

    def unconsumed(
        self, log: DataFrame, through: int, blocks: DataFrame | None = None
    ) -> DataFrame:
        """Return the records not consumed by any batch up to ``through``. Pass their offset ``blocks`` if known."""
        if through < 0:
            return log
        log_with_blocks = log.select("*", offset_block())
        blocks = (
            log_with_blocks.select(*OFFSET_BLOCK_COLUMNS).distinct()
            if blocks is None
            else blocks
        )
        joined = log_with_blocks.join(
            self._bitmaps.read(through, only=blocks), list(OFFSET_BLOCK_COLUMNS), "left"
        )
        return joined.filter(~bitmap_contains("consumed", offset_bit())).select(
            *log.columns
        )


class LogConsumer(StreamJob):
    """Base class for jobs that consume each topic record exactly once, even if a duplicate arrives many batches later."""

    def __init__(self, workspace: Workspace, name: str):
        super().__init__(workspace, name)
        self._consumed = ConsumedOffsets(self.tables / "consumed_offsets")

    @abstractmethod
    def consume(self, records: DataFrame, batch_id: int) -> None:
        """Process the records of a micro-batch that did not appear in any earlier batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        blocks = self._consumed.mark(batch, batch_id)
        # Equal offset and record counts prove a large batch has no duplicates, which avoids shuffling and sorting its values.
        skip_deduplication = not is_small(batch) and not self._holds_copies(batch_id)
        records = (
            repartition_if_needed(batch, *POSITION_COLUMNS)
            if skip_deduplication
            else deduplicate_records(batch)
        )
        self.consume(self._consumed.unconsumed(records, batch_id - 1, blocks), batch_id)

    def _holds_copies(self, batch_id: int) -> bool:
        offset_count, record_count = self._consumed.count(batch_id)
        return offset_count != record_count


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` while several outputs are written from it. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
