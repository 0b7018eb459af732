"""Jobs that sync a store with a log: the data lake, the search index, the catalog and database replicas."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from stallflow import topic_names
from stallflow.functions.json_values import struct_type
from stallflow.operators import catalog, cdc, decoding
from stallflow.operators.topic_logs import (
    deduplicate_records,
    filter_topics,
    with_headers,
)
from stallflow.schemas import CLEAN_PRODUCT_SCHEMA, POSITION_COLUMNS, TABLE_SCHEMAS
from stallflow.sources.bucketed import BucketedTable
from stallflow.sources.lake import LakeTable
from stallflow.sources.stored import AppendTable, ProcessedEventTracker, UpsertTable
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import LogConsumer, StreamJob, cached

_POSITION_SCHEMA = "topic string, partition_id int, record_offset bigint"
_QUARANTINE_SCHEMA = f"{_POSITION_SCHEMA}, ts timestamp, record_key binary, record_value binary, problem string"
_DOCUMENT_SCHEMA = """
    doc_id string, product_id string, name string, category string, document string, record_key binary,
    headers map<string, string>"""


@dataclass(frozen=True)
class TopicFormat:
    """A topic's schema and decoder. ``decode`` adds a ``decoded`` column holding a struct of ``schema``, or null."""

    schema: str
    decode: Callable[[DataFrame], DataFrame]


LAKE_TOPICS = {
    topic_names.CLEAN_PRODUCTS: TopicFormat(
        CLEAN_PRODUCT_SCHEMA, decoding.with_clean_product
    ),
    topic_names.SEARCHES: TopicFormat(decoding.SEARCH_SCHEMA, decoding.with_search),
}


class LakeSink(LogConsumer):
    """Writes topics to the data lake as typed rows, partitioned by the UTC date of the record timestamp.

    Records that have no timestamp or can't be decoded go to ``quarantine``. For high-volume topics, raise or remove the
    ``records_per_file`` limit.
    """

    def __init__(
        self,
        workspace: Workspace,
        formats: Mapping[str, TopicFormat] = LAKE_TOPICS,
        records_per_file: int | None = 1000,
    ):
        super().__init__(workspace, "lake_landing")
        self.formats = formats
        self.quarantine = AppendTable(self.tables / "quarantine", _QUARANTINE_SCHEMA)
        self.lake = {
            topic: LakeTable(
                workspace.lake / topic,
                f"{_POSITION_SCHEMA}, ts timestamp, {topic_format.schema}",
                records_per_file,
            )
            for topic, topic_format in formats.items()
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_topics(stream, *self.formats)

    def consume(self, records: DataFrame, batch_id: int) -> None:
        error_reason = when(isnull("decoded"), "undecodable").when(
            isnull("ts"), "no_time"
        )
        with ExitStack() as stack:
            invalid_dfs = []
            for topic, topic_format in self.formats.items():
                decoded = stack.enter_context(
                    cached(topic_format.decode(filter_topics(records, topic)))
                )
                valid_df = decoded.filter(isnull(error_reason)).select(
                    *POSITION_COLUMNS, "ts", "decoded.*"
                )
                self.lake[topic].append(valid_df, self.commit_name(batch_id))
                invalid_dfs.append(
                    decoded.withColumn("problem", error_reason)
                    .filter("problem IS NOT NULL")
                    .drop("decoded")
                )
            self.quarantine.append(reduce(DataFrame.unionByName, invalid_dfs), batch_id)


class SearchIndex(StreamJob):
    """Loads a product topic into the ``documents`` search table.

    The document ID is the record's position, so replays overwrite documents instead of duplicating them. Keys and headers
    are stored only for lineage, and nothing is deleted. Values that are not JSON objects go to ``quarantine``.
    """

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "search_index")
        self.documents = UpsertTable(
            self.tables / "documents", _DOCUMENT_SCHEMA, ["doc_id"]
        )
        self.quarantine = UpsertTable(
            self.tables / "quarantine", _QUARANTINE_SCHEMA, POSITION_COLUMNS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.load(batch)

    def load(self, log: DataFrame) -> None:
        """Upsert any offset range of the topic, whether or not it was loaded before."""
        records = deduplicate_records(log.filter("record_value IS NOT NULL"))
        with cached(decoding.with_document(with_headers(records))) as decoded:
            self.documents.upsert(
                decoded.filter("document IS NOT NULL"), self.documents.next_batch()
            )
            invalid_df = decoded.filter("document IS NULL").withColumn(
                "problem", lit("undecodable")
            )
            self.quarantine.upsert(invalid_df, self.quarantine.next_batch())


class ProductCatalog:
    """Merges product events into ``entries``. Events without a store ID or a product ID go to ``quarantine``.

    Each batch first records which events it contains. This ensures that an event is merged exactly once, however late
    it arrives, and that an interrupted batch is retried with the same events.
    """

    def __init__(self, workspace: Workspace):
        self.entries = BucketedTable(
            workspace.tables / "catalog/entries",
            catalog.CATALOG_ENTRY_SCHEMA,
            ["store_id", "product_id"],
            catalog.newest_entries,
        )
        self.quarantine = AppendTable(
            workspace.tables / "catalog/quarantine", TABLE_SCHEMAS["product_events"]
        )
        self._taken = ProcessedEventTracker(workspace.tables / "catalog/taken")

    def catch_up(self, events: DataFrame, num_batches: int = 1) -> Self:
        """Merge all unprocessed events in ``seq`` order, split into batches of roughly equal size."""
        if self.entries.next_batch() in self._taken.batches():
            self.merge(events)
        min_seq, max_seq = (
            self._taken.untaken(events).agg(F.min("seq"), F.max("seq")).first()
        )
        if min_seq is not None:
            for end_seq in sorted(
                {
                    min_seq + (max_seq - min_seq) * i // num_batches
                    for i in range(1, num_batches + 1)
                }
            ):
                self.merge(events, col("seq") <= end_seq)
        return self

    def merge(self, events: DataFrame, condition: Column | str = "true") -> None:
        """Merge the unprocessed events matching ``condition`` as one batch. ``events`` is the full event log."""
        batch_id = self.entries.next_batch()
        batch = self._taken.take(events, batch_id, condition)
        self.quarantine.append(batch.filter(~catalog.has_key()), batch_id)
        self.entries.append(
            catalog.newest_entries(catalog.to_catalog_entries(batch)), batch_id
        )


class CdcReplica(StreamJob):
    """Maintains a replica of a database table from its CDC topic. Invalid records go to ``quarantine``.

    The latest change per key is stored in that key's bucket, so a batch only writes to the buckets of its own keys.
    """

    def __init__(
        self, workspace: Workspace, topic: str, row_schema: str, key: str = "id"
    ):
        super().__init__(workspace, f"replica_{topic}")
        self.topic = topic
        self.row_schema = row_schema
        self.key = key
        self.quarantine = UpsertTable(
            self.tables / "quarantine", _QUARANTINE_SCHEMA, POSITION_COLUMNS
        )
        self._changes = BucketedTable(
            self.tables / "changes",
            f"""key {struct_type(row_schema)[key].dataType.simpleString()}, lsn bigint, partition_id int,
            record_offset bigint, op string, row struct<{row_schema}>""",
            ["key"],
            cdc.latest_changes,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_topics(stream, self.topic)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            cdc.with_change_fields(batch, self.row_schema, self.key)
        ) as records:
            self._changes.append(
                cdc.latest_changes(cdc.filter_valid_changes(records)), batch_id
            )
            self.quarantine.upsert(
                deduplicate_records(records.filter("problem IS NOT NULL")), batch_id
            )

    def rows(self) -> DataFrame:
        """Return the current state of the table, with the ``lsn`` of each row."""
        return cdc.get_live_rows(self._changes.read())

    def rows_with(self, keys: DataFrame) -> DataFrame:
        """Return the :meth:`rows` whose key is in ``keys``, reading only their buckets and the truncate events' bucket."""
        truncate_key = self.workspace.spark.range(1).select(lit(None))
        lookup_keys = keys.select(col(self.key).alias("key")).union(truncate_key)
        return cdc.get_live_rows(self._changes.read_buckets(lookup_keys)).join(
            keys, self.key, "left_semi"
        )
