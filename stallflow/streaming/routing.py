"""Jobs that copy records between topics: fan-out, re-keying and mirroring."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    create_map,
    explode,
    lit,
    map_concat,
    map_filter,
)

from stallflow import topic_names
from stallflow.operators.decoding import rekey_records
from stallflow.operators.topic_logs import (
    PARTITION_KEY_COLUMNS,
    filter_topics,
    topic_matches,
    apply_cluster_alias,
    with_headers,
)
from stallflow.schemas import POSITION_COLUMNS
from stallflow.sources.topics import (
    to_forwarded_records,
    get_header,
    to_producer_records,
)
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import LogConsumer, StreamJob

INTERNAL_TOPIC_PATTERNS = ("__.*", "connect-.*")
REKEYED_SUFFIX = "-keyed"


class FanOutPublisher(StreamJob):
    """Publishes every row to multiple topics, using one column as the record key and another as the value."""

    def __init__(
        self, workspace: Workspace, topics: Sequence[str], key: str, value: str
    ):
        super().__init__(workspace, "fan_out")
        self.topics = topics
        self.key = key
        self.value = value

    def prepare(self, stream: DataFrame) -> DataFrame:
        rows_per_topic = stream.withColumn("topic", explode(lit(list(self.topics))))
        return to_producer_records(
            rows_per_topic, col("topic"), self.key, self.value, headers=["seq"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.publish(batch, batch_id)


class TopicRekeyer(LogConsumer):
    """Republishes JSON records to ``<topic>-keyed``, using one JSON member as the key and another as the value.

    ``members`` maps each topic to its key and value member names. The output topics are co-partitioned: equal keys get
    the same partition in all of them.
    """

    def __init__(self, workspace: Workspace, members: Mapping[str, tuple[str, str]]):
        super().__init__(workspace, "rekeying")
        self.members = members

    def prepare(self, stream: DataFrame) -> DataFrame:
        may_be_object = contains("record_value", lit(b"{"))
        return (
            filter_topics(stream, *self.members)
            .filter(may_be_object)
            .select(*POSITION_COLUMNS, "ts", "record_value")
        )

    def consume(self, records: DataFrame, batch_id: int) -> None:
        topic = concat("topic", lit(REKEYED_SUFFIX))
        sorted_df = rekey_records(records, self.members).sortWithinPartitions(
            *POSITION_COLUMNS
        )
        self.publish(
            to_producer_records(
                sorted_df,
                topic,
                "new_key",
                "payload",
                order=None,
                headers=POSITION_COLUMNS,
            ),
            batch_id,
        )

    def rekeyed(self) -> DataFrame:
        """Return the republished records with their source position and their new key, value and partition."""
        return self.workspace.topics.read(
            *(topic + REKEYED_SUFFIX for topic in self.members)
        ).select(
            get_header("topic"),
            get_header("partition_id", "int"),
            get_header("record_offset", "bigint"),
            col("record_key").cast("string").alias("new_key"),
            col("record_value").cast("string").alias("payload"),
            col("partition_id").alias("new_partition"),
        )


class TopicMirror(LogConsumer):
    """Mirrors topics byte for byte into the workspace as ``<alias>.<topic>``.

    A topic is mirrored if its full name matches a pattern in ``allow`` and none in ``deny``. Records keep their
    partition but may get new offsets, so the original offset is stored in the ``source_offset`` header.
    """

    def __init__(
        self,
        workspace: Workspace,
        allow: Sequence[str],
        deny: Sequence[str] = INTERNAL_TOPIC_PATTERNS,
        alias: str = topic_names.SOURCE_ALIAS,
    ):
        super().__init__(workspace, f"mirror_{alias}")
        self.allow = allow
        self.deny = deny
        self.alias = alias

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(topic_matches(self.allow) & ~topic_matches(self.deny))

    def consume(self, records: DataFrame, batch_id: int) -> None:
        other_headers = map_filter("headers", lambda name, _: name != "source_offset")
        headers = map_concat(
            other_headers,
            create_map(lit("source_offset"), col("record_offset").cast("string")),
        )
        mirrored_records = apply_cluster_alias(
            with_headers(records), self.alias
        ).withColumn("headers", headers)
        self.publish(to_forwarded_records(mirrored_records, col("topic")), batch_id)

    def mirrored(self) -> DataFrame:
        """Return all mirrored records with their source and target offsets."""
        log = self.workspace.topics.read_matching(rf"{re.escape(self.alias)}\..*")
        return log.select(
            *PARTITION_KEY_COLUMNS,
            get_header("source_offset", "bigint"),
            col("record_offset").alias("target_offset"),
            *("ts", "record_key", "record_value"),
        )
