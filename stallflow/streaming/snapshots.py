"""Incremental snapshots of live database tables, read in chunks between watermarks in their change log.

A chunk is read after the log reaches its low watermark and before it passes its high watermark. If a row changed in
that window, it is unknown which version was read, but the log has the newer one. Such rows are dropped from the chunk,
and the rest are known to be current at the high watermark (Andreakis and Papapanagiotou, 2020). No table is ever locked.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    when,
)

from stallflow import topic_names
from stallflow.functions.json_values import to_json_record, struct_type
from stallflow.operators import cdc
from stallflow.operators.topic_logs import filter_topics
from stallflow.sources.scratch import materialize, scratch_scope
from stallflow.sources.stored import AppendTable
from stallflow.sources.topics import to_producer_records
from stallflow.sources.workspace import Workspace

_EVENT_KEYS = ["topic", "record_key", "lsn"]
_EVENT_SCHEMA = (
    "topic string, record_key string, lsn bigint, origin string, record_value string"
)


@dataclass(frozen=True)
class CapturedTable:
    name: str
    row_schema: str
    key: str = "id"


@dataclass(frozen=True)
class SnapshotChunk:
    """The ``rows`` for a subset of keys, by table name, read between two LSNs. ``number`` identifies the chunk."""

    number: int
    low: int
    high: int
    rows: Mapping[str, DataFrame]


class IncrementalSnapshot:
    """Interleaves chunks with the changes after ``start_lsn`` into one change log per table, sufficient to rebuild it.

    Each step is persisted before it is published. After a restart the persisted version is published, even if the chunk
    has since been re-read with different watermarks.
    """

    def __init__(
        self,
        workspace: Workspace,
        tables: Sequence[CapturedTable],
        start_lsn: int,
        source_prefix: str = topic_names.CDC_PREFIX,
        target_prefix: str = topic_names.SNAPSHOT_PREFIX,
    ):
        self.workspace = workspace
        self.tables = {table.name: table for table in tables}
        self.start_lsn = start_lsn
        self.source_prefix = source_prefix
        self.target_prefix = target_prefix
        self._folder = workspace.tables / f"snapshot_{target_prefix}"
        self._steps = {
            kind: AppendTable(self._folder / kind, _EVENT_SCHEMA)
            for kind in ("chunk", "changes")
        }

    @scratch_scope()
    def run(self, chunks: Iterable[SnapshotChunk], log: DataFrame) -> Self:
        """Emit each pending chunk after the changes up to its high watermark, then emit all remaining changes.

        ``log`` must extend to the chunks' high watermarks. Can be called again at any time with more chunks or a longer log.
        """
        for kind, step_table in self._steps.items():
            for batch_id in step_table.batches():
                self._publish(kind, batch_id)
        changes = materialize(self._changes(log))
        unsent = changes.filter("NOT is_sent").drop("is_sent")
        completed_chunks = self._steps["chunk"].batches()
        last_sent_lsn = self.start_lsn
        for chunk in (
            chunk for chunk in chunks if chunk.number not in completed_chunks
        ):
            if not self.start_lsn <= chunk.low <= chunk.high:
                raise ValueError(
                    f"the marks of chunk {chunk.number} must rise from position {self.start_lsn} on"
                )
            pending_changes = unsent.filter(
                col("lsn").between(last_sent_lsn + 1, chunk.high)
            )
            self._emit(
                "chunk",
                chunk.number,
                pending_changes.unionByName(self._current_rows(chunk, changes)),
            )
            last_sent_lsn = max(last_sent_lsn, chunk.high)
        if not (
            remaining_changes := unsent.filter(col("lsn") > last_sent_lsn)
        ).isEmpty():
            self._emit(
                "changes", self._steps["changes"].next_batch(), remaining_changes
            )
        return self

    def log_of(self, table_name: str) -> DataFrame:
        """Return a table's output change log. The ``origin`` header marks each record as from the snapshot or the log."""
        return self.workspace.topics.read(f"{self.target_prefix}.{table_name}")

    def rebuilt(self, table_name: str) -> DataFrame:
        """Rebuild a table from its output change log alone."""
        return cdc.rebuild_current_table(
            self.log_of(table_name),
            self.tables[table_name].row_schema,
            self.tables[table_name].key,
        )

    def _changes(self, log: DataFrame) -> DataFrame:
        """Return change events deduplicated by key and LSN, with ``is_sent`` flagging those already emitted."""
        events = []
        for name, table in self.tables.items():
            records = cdc.with_change_fields(
                filter_topics(log, f"{self.source_prefix}.{name}"),
                table.row_schema,
                table.key,
            )
            valid_changes = cdc.filter_valid_changes(records).filter(
                col("lsn") > self.start_lsn
            )
            events.append(
                self._events(cdc.deduplicate_changes(valid_changes), table, "log")
            )
        stored_events = reduce(
            DataFrame.union, (step_table.read() for step_table in self._steps.values())
        )
        sent_keys = stored_events.filter("origin = 'log'").select(
            struct(*_EVENT_KEYS).alias("sent")
        )
        joined = reduce(DataFrame.union, events).join(
            sent_keys, struct(*_EVENT_KEYS) == col("sent"), "left"
        )
        return joined.withColumn("is_sent", isnotnull("sent")).drop("sent")

    def _current_rows(self, chunk: SnapshotChunk, changes: DataFrame) -> DataFrame:
        """Return snapshot read events for the chunk's rows that were not changed or truncated between its watermarks."""
        events = []
        for name, rows in chunk.rows.items():
            table = self.tables[name]
            schema = struct_type(self.tables[name].row_schema)
            row = struct(*schema.names).cast(schema).alias("row")
            reads = rows.select(row, lit(chunk.high).alias("lsn"), lit("r").alias("op"))
            events.append(self._events(reads, table, "snapshot"))
        concurrent_changes = changes.filter(
            col("lsn").between(chunk.low + 1, chunk.high)
        )
        truncated_topics = (
            concurrent_changes.filter("record_key IS NULL")
            .agg(collect_set("topic"))
            .scalar()
        )
        unchanged = reduce(DataFrame.union, events).join(
            concurrent_changes, ["topic", "record_key"], "left_anti"
        )
        return unchanged.filter(~array_contains(truncated_topics, col("topic")))

    def _events(
        self, changes: DataFrame, table: CapturedTable, origin: str
    ) -> DataFrame:
        return changes.select(
            lit(f"{self.target_prefix}.{table.name}").alias("topic"),
            when(
                col("op") != "t", to_json_record(col("row")[table.key].alias(table.key))
            ).alias("record_key"),
            "lsn",
            lit(origin).alias("origin"),
            cdc.build_change_event(table.name, table.row_schema).alias("record_value"),
        )

    def _emit(self, kind: str, batch_id: int, events: DataFrame) -> None:
        self._steps[kind].append(events, batch_id)
        self._publish(kind, batch_id)

    def _publish(self, kind: str, batch_id: int) -> None:
        published_marker = self._folder / f"published/{kind}={batch_id}"
        if not published_marker.exists():
            events = (
                self._steps[kind]
                .read_batch(batch_id)
                .orderBy("lsn", "origin", "record_key")
            )
            fields = col("topic"), "record_key", "record_value"
            records = to_producer_records(
                events, *fields, order=None, ts=current_timestamp(), headers=["origin"]
            )
            self.workspace.topics.publish(records, f"snapshot-{kind}-{batch_id}")
            published_marker.create()
