"""Topics: partitioned, append-only logs of keyed records."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    try_element_at,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from stallflow.functions.columns import ColumnOrName, column
from stallflow.operators.skew import lookup
from stallflow.operators.topic_logs import (
    PARTITION_KEY_COLUMNS,
    filter_topics,
    topic_matches,
)
from stallflow.schemas import POSITION_COLUMNS
from stallflow.sources.folder import Folder
from stallflow.sources.scratch import materialize, scratch_scope
from stallflow.sources.tables import file_stream_options

LOG_COLUMNS = (
    *POSITION_COLUMNS,
    "ts",
    "ts_type",
    "record_key",
    "record_value",
    "headers",
)

_STORED_LOG_SCHEMA = """
    partition_id int, send_order bigint, ts timestamp, record_key binary, record_value binary,
    headers map<string, string>, topic string, commit string"""

# Metadata key for a ``send_order`` that has the task ID above the low ``_TASK_ID_SHIFT`` bits, and so has large gaps.
_ARRIVAL_ORDER = "as_they_come"
_TASK_ID_SHIFT = 33


class TopicStore(Protocol):
    """Interface for reading and writing the topics of one cluster."""

    def publish(self, records: DataFrame, commit_id: str) -> None:
        """Append the output of :func:`to_producer_records`. ``commit_id`` identifies the write to detect retries."""

    def read(self, *topics: str) -> DataFrame:
        """Read the given topics as a single log with ``LOG_COLUMNS``."""

    def read_matching(self, pattern: str) -> DataFrame:
        """Read every topic whose name fully matches a regular expression."""

    def stream(self, *topics: str) -> DataFrame:
        """Read the given topics as a stream."""


def to_producer_records(
    df: DataFrame,
    topic: Column | str,
    key: ColumnOrName,
    value: ColumnOrName,
    *,
    order: ColumnOrName | None = "seq",
    ts: ColumnOrName = "ts",
    headers: Sequence[str] | Column = (),
    partition: ColumnOrName | None = None,
) -> DataFrame:
    """Convert rows to producer records for publishing.

    ``order`` is an integer sort key that is unique within a partition; None keeps the arrival order. ``headers`` is a
    map column or the names of the columns to send as headers. The partition is derived from the key unless
    ``partition`` is given.
    """
    if not isinstance(headers, Column):
        headers = create_map(
            *(
                part
                for name in headers
                for part in (lit(name), col(name).cast("string"))
            )
        )
    send_order = monotonically_increasing_id() if order is None else column(order)
    return df.select(
        lit(topic).alias("topic"),
        (lit(None) if partition is None else column(partition))
        .cast("int")
        .alias("partition_id"),
        send_order.cast("bigint").alias(
            "send_order", metadata={_ARRIVAL_ORDER: order is None}
        ),
        column(ts).alias("ts"),
        column(key).cast("binary").alias("record_key"),
        column(value).cast("binary").alias("record_value"),
        headers.cast("map<string, string>").alias("headers"),
    )


def to_forwarded_records(
    log: DataFrame, topic: Column | str, value: ColumnOrName = "record_value"
) -> DataFrame:
    """Convert a log to producer records for another topic, preserving keys, headers, partitions and order."""
    headers = col("headers")
    return to_producer_records(
        log,
        topic,
        "record_key",
        value,
        order="record_offset",
        headers=headers,
        partition="partition_id",
    )


def get_header(name: str, data_type: str = "string") -> Column:
    """Extract a record header as a column with the same name."""
    return try_element_at("headers", lit(name)).try_cast(data_type).alias(name)


def with_json_fields(log: DataFrame, schema: str) -> DataFrame:
    """Parse the record values as JSON and add their fields as columns. Use only for topics with a trusted producer."""
    return log.select(
        "*", inline(array(from_json(col("record_value").cast("string"), schema)))
    )


def partition_for_key(
    key: ColumnOrName, num_partitions: int, fallback_key: ColumnOrName
) -> Column:
    """Hash a key to a partition, consistently across topics. Null keys are distributed by ``fallback_key``."""
    return pmod(
        when(isnull(key), F.hash(fallback_key)).otherwise(F.hash(key)), num_partitions
    )


class ParquetTopics:
    """Topics stored as Parquet under ``topic=<name>/commit=<number>_<shift>_<commit_id>``, with exactly-once commits.

    A record's offset is its ``send_order`` plus the commit's shift, which places it after all earlier records of its
    topic. Records sent in arrival order are numbered consecutively within each partition and commit; an explicit order
    from the producer keeps its gaps. Publishing needs no shuffle, regardless of key skew.
    """

    def __init__(self, folder: Folder, num_partitions: int = 8):
        self.folder = folder
        self.partitions = num_partitions

    @scratch_scope()
    def publish(self, records: DataFrame, commit_id: str) -> None:
        partition = coalesce(
            "partition_id",
            partition_for_key("record_key", self.partitions, "send_order"),
        )
        partitioned = records.withColumn("partition_id", partition)
        if records.schema["send_order"].metadata.get(_ARRIVAL_ORDER):
            partitioned = _assign_consecutive_offsets(partitioned)
        with self.folder.staged(partitioned, ["topic"]) as staging:
            commits_by_topic = {
                topic: self._commits(topic)
                for topic in staging.partition_paths(["topic"])
            }
            pending = {
                topic: commits
                for topic, commits in commits_by_topic.items()
                if commit_id not in commits
            }
            shift = self._shift(
                staging,
                [max(commits.values()) for commits in pending.values() if commits],
            )
            for topic, commits in pending.items():
                (staging / topic).move_to(
                    self.folder
                    / topic
                    / f"commit={len(commits):010d}_{shift}_{commit_id}"
                )

    def read(self, *topics: str) -> DataFrame:
        return filter_topics(self._log(self.folder.spark.read), *topics)

    def read_matching(self, pattern: str) -> DataFrame:
        return self._log(self.folder.spark.read).filter(topic_matches([pattern]))

    def stream(self, *topics: str) -> DataFrame:
        spark = self.folder.spark
        return filter_topics(
            self._log(spark.readStream.options(**file_stream_options(spark))), *topics
        )

    def _log(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return _to_topic_log(
            reader.schema(_STORED_LOG_SCHEMA).parquet(self.folder.create().path)
        )

    def _commits(self, topic: str) -> dict[str, str]:
        """Return the paths of a topic's commits, keyed by commit ID."""
        folder = self.folder / topic
        return {
            name.split("_", 2)[2]: (folder / f"commit={name}").path
            for name in folder.partition_values("commit")
        }

    def _shift(self, staging: Folder, latest_paths: list[str]) -> int:
        if not latest_paths:
            return 0
        spark = self.folder.spark
        latest = _to_topic_log(
            spark.read.schema(_STORED_LOG_SCHEMA)
            .option("basePath", self.folder.path)
            .parquet(*latest_paths)
        )
        min_order = (
            spark.read.schema("send_order bigint")
            .parquet(staging.path)
            .agg(F.min("send_order"))
            .scalar()
        )
        return max(
            0,
            latest.agg(F.max("record_offset").alias("last"))
            .select(col("last") + 1 - min_order)
            .first()[0],
        )


def _assign_consecutive_offsets(records: DataFrame) -> DataFrame:
    """Renumber ``send_order`` consecutively within each topic partition.

    Each task numbers its own run of records, which is then shifted by the cumulative length of the earlier tasks' runs.
    """
    sorted_records = records.sortWithinPartitions(*PARTITION_KEY_COLUMNS, "send_order")
    numbered = materialize(
        sorted_records.withColumn("send_order", monotonically_increasing_id())
    )
    numbered = numbered.withColumn("task", shiftright("send_order", _TASK_ID_SHIFT))
    runs = numbered.groupBy(*PARTITION_KEY_COLUMNS, "task").agg(
        F.min("send_order").alias("first"), count("*").alias("length")
    )
    start_offset = F.sum("length").over(
        Window.partitionBy(*PARTITION_KEY_COLUMNS).orderBy("task")
    ) - col("length")
    shifts = runs.select(
        *PARTITION_KEY_COLUMNS, "task", (start_offset - col("first")).alias("move")
    )
    with_shifts = lookup(
        numbered, shifts, [*PARTITION_KEY_COLUMNS, "task"], ["send_order"]
    )
    return with_shifts.withColumn("send_order", expr("send_order + move")).select(
        *records.columns
    )


def _to_topic_log(stored: DataFrame) -> DataFrame:
    offset = expr("send_order + bigint(split_part(commit, '_', 2))")
    return stored.withColumns(
        {"record_offset": offset, "ts_type": isnotnull("ts").cast("int")}
    ).select(*LOG_COLUMNS)
