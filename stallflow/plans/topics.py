"""Jobs that process captured topic logs."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, size

from stallflow import topic_names
from stallflow.operators import decoding, topic_logs
from stallflow.operators.topic_logs import deduplicate_records, filter_topics
from stallflow.schemas import POSITION_COLUMNS, TOPIC_SCHEMAS
from stallflow.sources.kafka import KafkaConnection, StartPosition
from stallflow.sources.lake import DATE_PARTITION_COLUMNS
from stallflow.sources.tables import read_table, read_table_stream
from stallflow.sources.topics import get_header
from stallflow.sources.workspace import Workspace
from stallflow.streaming.consumers import (
    ConsumerGroup,
    RequestConsumer,
    TopicTrafficMonitor,
)
from stallflow.streaming.routing import (
    INTERNAL_TOPIC_PATTERNS,
    FanOutPublisher,
    TopicRekeyer,
    TopicMirror,
)
from stallflow.streaming.stores import LakeSink

__all__ = [
    "avro_search_decode",
    "batch_outcome_counts",
    "consumer_groups_stream",
    "json_schema_violations",
    "lake_landing_stream",
    "lenient_decode",
    "log_compact",
    "log_retention",
    "record_inspect",
    "request_consumer_stream",
    "topic_fanout_fanin",
    "topic_mirror",
    "topic_offsets",
    "topic_rekey",
    "topic_schema_audit",
    "topic_traffic_stream",
]

MIRRORED_TOPICS = (
    topic_names.CLEAN_PRODUCTS,
    topic_names.SEARCHES,
    topic_names.RECOMMENDATIONS,
)

# Per topic, the JSON field that becomes the new key and the field that is retained with it.
REKEY_FIELDS = {
    topic_names.CLEAN_PRODUCTS: ("category", "name"),
    topic_names.SEARCHES: ("word_search", "id_client"),
}


def lenient_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the records of all topics as JSON, falling back to text or hexadecimal."""
    return decoding.decode_with_fallback(
        deduplicate_records(_log(spark, data_dir), "record_value")
    )


def avro_search_decode(
    spark: SparkSession, data_dir: str, topic: str = topic_names.SEARCHES
) -> DataFrame:
    """Decode the search topic's framed Avro keyword searches, with an error status for undecodable records."""
    decoded = decoding.with_avro_search(
        deduplicate_records(filter_topics(_log(spark, data_dir), topic), "record_value")
    )
    return decoded.select(
        "partition_id", "record_offset", "status", "schema_id", "search.*"
    )


def json_schema_violations(
    spark: SparkSession, data_dir: str, topic: str = "test-topic"
) -> DataFrame:
    """Return the records of a topic that lack an integer id or have a non-string name."""
    return (
        decoding.find_id_and_name_violations(
            filter_topics(_log(spark, data_dir), topic)
        )
        .drop("topic")
        .distinct()
    )


def topic_schema_audit(
    spark: SparkSession, data_dir: str, schemas: Mapping[str, Mapping] = TOPIC_SCHEMAS
) -> DataFrame:
    """Validate each record against its topic's JSON Schema and return the field-level violations."""
    return decoding.audit_record_schemas(_log(spark, data_dir), schemas)


def record_inspect(spark: SparkSession, data_dir: str, width: int = 500) -> DataFrame:
    """Return a readable preview of every record: position, key, timestamp, size and truncated value."""
    return topic_logs.preview_records(_log(spark, data_dir), width)


def topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low and high offsets and available message count per partition, with topic totals."""
    return topic_logs.compute_offset_ranges(_log(spark, data_dir))


def batch_outcome_counts(
    spark: SparkSession, data_dir: str, batch_size: int = 10
) -> DataFrame:
    """Count processed, failed and undecodable requests per consumed batch and partition, with the offset to commit."""
    return decoding.summarize_batch_outcomes(
        filter_topics(_log(spark, data_dir), topic_names.REQUESTS), batch_size
    ).drop("topic")


def log_compact(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compact the logs to the latest record per key and save them. A tombstone (null value) deletes its key."""
    workspace = workspace or Workspace.scratch(spark)
    compacted = workspace.save(
        "compacted_log", topic_logs.compact_log(_log(spark, data_dir)), ["topic"]
    )
    return compacted.select(*POSITION_COLUMNS, "record_key", "ts", "record_value")


def log_retention(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    now: datetime = datetime(2025, 1, 7, tzinfo=UTC),
    max_age_ms: int = 86_400_000,
    max_bytes: int = 2_097_152,
) -> DataFrame:
    """Apply time- and size-based retention to each partition, then save and return the retained records."""
    workspace = workspace or Workspace.scratch(spark)
    retained = topic_logs.apply_retention(
        _log(spark, data_dir), now, max_age_ms, max_bytes
    )
    return workspace.save("retained_log", retained, ["topic"]).select(
        *POSITION_COLUMNS, "ts", "size_bytes", "tail_bytes"
    )


def topic_rekey(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish products keyed by category and searches keyed by term, so that equal keys share a partition."""
    job = TopicRekeyer(workspace or Workspace.scratch(spark), REKEY_FIELDS)
    return job.run(read_table_stream(spark, data_dir, "topic_records")).rekeyed()


def topic_fanout_fanin(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    topics: Sequence[str] = ("topic-1", "topic-2"),
) -> DataFrame:
    """Fan out each chat message to several topics, then read them back together, preserving the topic name."""
    workspace = workspace or Workspace.scratch(spark)
    FanOutPublisher(workspace, topics, key="message_id", value="content").run(
        read_table_stream(spark, data_dir, "chat_messages")
    )
    return workspace.topics.read(*topics).select(
        "topic",
        get_header("seq", "bigint"),
        "ts",
        *(col(name).cast("string") for name in ("record_key", "record_value")),
    )


def topic_mirror(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    allow: Sequence[str] = MIRRORED_TOPICS,
    deny: Sequence[str] = INTERNAL_TOPIC_PATTERNS,
    alias: str = topic_names.SOURCE_ALIAS,
) -> DataFrame:
    """Mirror the allowed topics into the workspace under the source cluster alias, and return the mirrored records."""
    job = TopicMirror(workspace or Workspace.scratch(spark), allow, deny, alias)
    return job.run(read_table_stream(spark, data_dir, "topic_records")).mirrored()


def request_consumer_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Consume the request topic in bounded batches without failing on bad records, and return every outcome."""
    job = RequestConsumer(workspace or Workspace.scratch(spark))
    return job.run(
        read_table_stream(spark, data_dir, "topic_records", batch_bytes)
    ).outcomes()


def consumer_groups_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    topics: Sequence[str] = ("(?s)(?!__).*",),
    joined_at: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Run two consumer groups, one from the earliest offsets and one from ``joined_at``, and return their progress."""
    workspace = workspace or Workspace.scratch(spark)
    progress_dfs = (
        run_consumer_group(
            spark,
            data_dir,
            workspace,
            topics,
            group=start,
            start=start,
            joined_at=joined_at,
        )
        for start in ("earliest", "latest")
    )
    return reduce(DataFrame.unionByName, progress_dfs)


def run_consumer_group(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    topics: Sequence[str],
    group: str,
    start: StartPosition = "earliest",
    joined_at: datetime | None = None,
    connection: KafkaConnection | None = None,
) -> DataFrame:
    """Run a consumer group until caught up, on the captured log or over ``connection``, and return its progress."""
    job = ConsumerGroup(workspace, group, topics, start)
    if connection:
        job.run(job.join_cluster(connection))
    else:
        job.join_log(_log(spark, data_dir), joined_at)
        job.run(read_table_stream(spark, data_dir, "topic_records"))
    return job.progress.read().select(lit(group).alias("group_id"), "*")


def topic_traffic_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally update and return hourly metrics per topic: records, bytes, tombstones and partition skew."""
    job = TopicTrafficMonitor(workspace or Workspace.scratch(spark))
    return job.run(read_table_stream(spark, data_dir, "topic_records")).hours()


def lake_landing_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    records_per_file: int = 1000,
) -> DataFrame:
    """Write the clean-product and search topics to the data lake, and return statistics per topic and date partition."""
    job = LakeSink(
        workspace or Workspace.scratch(spark), records_per_file=records_per_file
    )
    job.run(read_table_stream(spark, data_dir, "topic_records"))
    word_count_exprs = {
        topic_names.CLEAN_PRODUCTS: lit(0),
        topic_names.SEARCHES: size("search_words"),
    }
    topic_dfs = (
        table.read().select(
            "topic",
            *DATE_PARTITION_COLUMNS,
            "ts",
            word_count_exprs[topic].alias("words"),
            "_metadata.file_path",
        )
        for topic, table in job.lake.items()
    )
    return (
        reduce(DataFrame.unionByName, topic_dfs)
        .groupBy("topic", *DATE_PARTITION_COLUMNS)
        .agg(
            count("*").alias("records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("words").alias("words"),
            count_distinct("file_path").alias("files"),
        )
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")
