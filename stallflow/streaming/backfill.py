"""Ordered backfill of historical data into a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size

from stallflow.functions.columns import collect_single_row
from stallflow.settings import BACKFILL_ROWS_PER_CORE
from stallflow.sources.stored import list_partition_numbers
from stallflow.sources.tables import file_stream_options, read_table_stream
from stallflow.streaming.job import StreamJob

_UNLIMITED_BYTES = 2**63 - 1


class Backfill[Job: StreamJob](StreamJob):
    """Feeds a table's backlog to ``job`` in at least ``batches`` micro-batches, range-partitioned by column ``order``.

    A file stream orders files by modification time, regardless of their contents, and never splits a file. This job
    splits the files added since the last run at quantiles in a single pass, then releases the parts one at a time.
    """

    def __init__(self, job: Job, order: str, batches: int):
        super().__init__(job.workspace, f"{job.name}_backfill")
        self.job = job
        self.order = order
        self.batches = batches
        self._waiting = self.tables / "waiting"
        self._released = self.tables / "released"

    def feed(self, data_dir: str, table_name: str) -> Job:
        """Run the job on all unprocessed rows of an input table, and return the job."""
        spark = self.workspace.spark
        backlog = read_table_stream(spark, data_dir, table_name, _UNLIMITED_BYTES)
        self.run(backlog)
        reader = spark.readStream.schema(backlog.schema).options(
            **file_stream_options(spark, _UNLIMITED_BYTES)
        )
        released_stream = reader.option("recursiveFileLookup", True).parquet(
            self._released.create().path
        )
        if list_partition_numbers(self._released, "batch"):
            self.job.run(released_stream)
        for batch in (
            f"batch={number}"
            for number in list_partition_numbers(self._waiting, "batch")
        ):
            for part in (
                f"{batch}/part={number}"
                for number in list_partition_numbers(self._waiting / batch, "part")
            ):
                (self._waiting / part).move_to(self._released / part)
                self.job.run(released_stream)
        return self.job

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.workspace.spark
        rows_per_batch = (
            BACKFILL_ROWS_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism
        )
        num_parts = max(self.batches, -(-batch.count() // rows_per_batch))
        (upper_bounds,) = collect_single_row(
            batch.agg(
                percentile_approx(
                    self.order, [n / num_parts for n in range(1, num_parts + 1)]
                )
            )
        )
        part_index = size(
            F.filter(lit(upper_bounds or [None]), lambda bound: bound < col(self.order))
        )
        self._waiting.write_once(
            f"batch={batch_id}", batch.withColumn("part", part_index), ["part"]
        )
