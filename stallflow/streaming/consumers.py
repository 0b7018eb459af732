"""Topic log consumers: request handling, consumer groups and traffic metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from stallflow import topic_names
from stallflow.functions.columns import collect_single_row
from stallflow.functions.times import step_start
from stallflow.operators import decoding
from stallflow.operators.topic_logs import (
    PARTITION_KEY_COLUMNS,
    filter_topics,
    topic_matches,
    value_size,
)
from stallflow.schemas import POSITION_COLUMNS
from stallflow.sources.kafka import KafkaConnection, KafkaTopics, StartPosition
from stallflow.sources.stored import AppendTable, MergeTable
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import LogConsumer, cached

_REQUEST_SCHEMA = "partition_id int, record_offset bigint, outcome string, id bigint, content string, sent_at timestamp"


class RequestConsumer(LogConsumer):
    """Decodes requests into ``processed``. Failed and undecodable ones go to ``dead_letters`` and are not retried."""

    def __init__(
        self,
        workspace: Workspace,
        topic: str = topic_names.REQUESTS,
        failure_condition: Column | None = None,
    ):
        super().__init__(workspace, "request_consumer")
        self.topic = topic
        self.fails = failure_condition
        self.processed = AppendTable(self.tables / "processed", _REQUEST_SCHEMA)
        self.dead_letters = AppendTable(
            self.tables / "dead_letters",
            f"{_REQUEST_SCHEMA}, record_key binary, record_value binary",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_topics(stream, self.topic).select(
            *POSITION_COLUMNS, "record_key", "record_value"
        )

    def consume(self, records: DataFrame, batch_id: int) -> None:
        succeeded = col("outcome") == decoding.PROCESSED
        with cached(decoding.with_request(records, self.fails)) as requests:
            self.processed.append(requests.filter(succeeded), batch_id)
            self.dead_letters.append(requests.filter(~succeeded), batch_id)

    def outcomes(self) -> DataFrame:
        return self.processed.read().unionByName(
            self.dead_letters.read().drop("record_key", "record_value")
        )


class ConsumerGroup(LogConsumer):
    """Consumes the topics matching the ``topics`` patterns and tracks its ``progress`` independently of other groups.

    The start position only applies to the first run. Later runs resume where the group stopped.
    """

    def __init__(
        self,
        workspace: Workspace,
        group: str,
        topics: Sequence[str],
        start: StartPosition = "earliest",
    ):
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        super().__init__(workspace, f"consumer_group_{group}")
        self.group = group
        self.topics = topics
        self.start_position = start
        self._joined_at: datetime | None = None
        self._starts = AppendTable(
            self.tables / "starts", "topic string, partition_id int, start bigint"
        )
        self.progress = MergeTable(
            self.tables / "progress",
            """topic string, partition_id int, records bigint, value_bytes bigint, first_offset bigint,
            committed_offset bigint""",
            _merge_progress,
        )

    def join_cluster(
        self, connection: KafkaConnection, max_records_per_batch: int | None = None
    ) -> DataFrame:
        """Return the input stream for topics on a Kafka cluster, which resolves the starting offsets itself."""
        cluster = KafkaTopics(
            self.workspace.spark,
            connection,
            self.group,
            self.start_position,
            max_records_per_batch,
        )
        return cluster.stream_matching("|".join(self.topics))

    def join_log(self, log: DataFrame, joined_at: datetime | None = None) -> None:
        """Resolve the ``latest`` starting offsets in a stored log: at its current end, or at ``joined_at`` if given.

        With ``joined_at``, each partition starts at its lowest offset with a timestamp at or after that time, and is
        skipped until it has one. The join time and the starting offsets never change once stored.
        """
        if self.start_position == "latest":
            join_time_df = log.sparkSession.range(1, numPartitions=1).select(
                lit(joined_at).alias("joined_at")
            )
            stored_join_time_df = AppendTable(
                self.tables / "joined", "joined_at timestamp"
            ).append(join_time_df, 0)
            (self._joined_at,) = collect_single_row(stored_join_time_df)
            if self._joined_at:
                self._fix_starts(log)
            else:
                self._starts.append(
                    log.groupBy(*PARTITION_KEY_COLUMNS).agg(
                        (F.max("record_offset") + 1).alias("start")
                    ),
                    0,
                )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(topic_matches(self.topics)).select(
            *POSITION_COLUMNS, "ts", value_size().alias("value_bytes")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._joined_at:
            self._fix_starts(batch)
        should_consume = coalesce(
            col("record_offset") >= col("start"), lit(self._joined_at is None)
        )
        super().process(
            batch.join(self._starts.read(), list(PARTITION_KEY_COLUMNS), "left")
            .filter(should_consume)
            .drop("start"),
            batch_id,
        )

    def _fix_starts(self, log: DataFrame) -> None:
        records_since_join = log.filter(col("ts") >= lit(self._joined_at))
        start_offsets = records_since_join.groupBy(*PARTITION_KEY_COLUMNS).agg(
            F.min("record_offset").alias("start")
        )
        new_start_offsets = start_offsets.join(
            self._starts.read(), list(PARTITION_KEY_COLUMNS), "left_anti"
        )
        if not new_start_offsets.isEmpty():
            self._starts.append(new_start_offsets, self._starts.next_batch())

    def consume(self, records: DataFrame, batch_id: int) -> None:
        record_progress = records.selectExpr(
            "*",
            "1 AS records",
            "record_offset AS first_offset",
            "record_offset + 1 AS committed_offset",
        )
        self.progress.upsert(_merge_progress(record_progress), batch_id)


class TopicTrafficMonitor(LogConsumer):
    """Maintains hourly traffic metrics per topic. Records with a null timestamp are excluded."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "topic_traffic")
        self._hours = MergeTable(
            self.tables / "hours",
            """topic string, hour_start timestamp, partition_id int, records bigint, value_bytes bigint,
            max_bytes bigint, tombstones bigint""",
            _merge_traffic,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("ts IS NOT NULL").select(
            *POSITION_COLUMNS,
            step_start("ts", 3600).alias("hour_start"),
            value_size().alias("value_bytes"),
            isnull("record_value").cast("int").alias("tombstones"),
        )

    def consume(self, records: DataFrame, batch_id: int) -> None:
        record_metrics = records.selectExpr(
            "*", "1 AS records", "value_bytes AS max_bytes"
        )
        self._hours.upsert(_merge_traffic(record_metrics), batch_id)

    def hours(self) -> DataFrame:
        """Return the metrics per topic and hour, including the share of records in the busiest partition."""
        busiest_share = (F.max("records") / F.sum("records")).alias("busiest_share")
        return (
            self._hours.read()
            .groupBy("topic", "hour_start")
            .agg(*_traffic_aggregates(), busiest_share)
        )


def _merge_progress(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PARTITION_KEY_COLUMNS).agg(
        F.sum("records").alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("committed_offset").alias("committed_offset"),
    )


def _merge_traffic(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic", "hour_start", "partition_id").agg(
        *_traffic_aggregates()
    )


def _traffic_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("max_bytes").alias("max_bytes"),
        F.sum("tombstones").alias("tombstones"),
    ]
