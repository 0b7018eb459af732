"""Per-user chat block lists and their history, updated incrementally from the stream of block events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    lit,
    sort_array,
    timestamp_micros,
    unix_micros,
)

from stallflow.functions.times import step_start
from stallflow.operators import chat
from stallflow.operators.chat import BLOCK_KEY_COLUMNS
from stallflow.operators.ordered import build_active_periods
from stallflow.operators.sizing import is_small, materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.sources.bucketed import BucketedTable
from stallflow.sources.stored import merge_by_latest_batch
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import StreamJob

# Each event is encoded as [timestamp in epoch microseconds, seq, 1 for block or 0 for unblock].
_EVENTS_TYPE = "array<array<bigint>>"
_PAGE_KEY_SCHEMA = "receiver string, sender string, page bigint"
_PERIOD_COLUMNS = (
    "receiver",
    "sender",
    "opened_seq",
    "valid_from",
    "closed_seq",
    "valid_to",
)
_STORED_PERIOD_SCHEMA = """
    receiver string, sender string, opened_seq bigint, valid_from timestamp, closed_seq bigint, valid_to timestamp,
    is_void boolean, batch_id bigint"""


class BlockListTracker(StreamJob):
    """Maintains the block periods of each (receiver, sender) pair, so readers don't have to rescan the block log.

    Spark's state store holds all of a pair's events, including no-ops, because a late event can turn a no-op into a
    state transition. State is keyed by pair and page (a time window of ``page_seconds``) to spread a hot pair over many
    keys. An updated page emits only its state transitions. The pair's periods are then recomputed from that page
    onward, and only the changed ones are written to ``changes``. Deleted periods are marked ``is_void``.
    """

    output_mode = "update"

    def __init__(
        self,
        workspace: Workspace,
        name: str = "block_lists",
        page_seconds: int = 86_400,
    ):
        super().__init__(workspace, name)
        self.page_seconds = page_seconds
        self.changes = BucketedTable(
            self.tables / "periods",
            _STORED_PERIOD_SCHEMA,
            BLOCK_KEY_COLUMNS,
            merge_by_latest_batch([*BLOCK_KEY_COLUMNS, "opened_seq"]),
        )
        self._pages = BucketedTable(
            self.tables / "switches",
            f"{_PAGE_KEY_SCHEMA}, switches {_EVENTS_TYPE}, batch_id bigint",
            BLOCK_KEY_COLUMNS,
            merge_by_latest_batch([*BLOCK_KEY_COLUMNS, "page"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        page = unix_micros(step_start("ts", self.page_seconds)).alias("page")
        event = array(unix_micros("ts"), "seq", col("blocks").cast("bigint")).alias(
            "event"
        )
        events_by_page = (
            chat.parse_block_events(stream)
            .select(*BLOCK_KEY_COLUMNS, page, event)
            .groupBy(*BLOCK_KEY_COLUMNS, "page")
        )
        updated_pages = events_by_page.agg(
            sort_array(collect_list("event")).alias("events")
        )
        return updated_pages.select(
            *BLOCK_KEY_COLUMNS,
            "page",
            F.filter("events", _differs_from_previous).alias("switches"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pages = self._store_pages(batch, batch_id)
        changes = (
            self._revised(pages, batch_id)
            if batch_id
            else _build_block_periods(_unpack_block_events(pages))
        )
        self.changes.append(changes.withColumn("batch_id", lit(batch_id)), batch_id)

    def periods(
        self, pairs: DataFrame | None = None, through: int | None = None
    ) -> DataFrame:
        """Return the periods of all pairs or only ``pairs``, matching ``chat.build_block_periods`` on the log."""
        return (
            self.changes.read(through, only=pairs)
            .filter("NOT is_void")
            .select(*_PERIOD_COLUMNS)
        )

    def periods_for(self, messages: DataFrame) -> DataFrame:
        """Return the block periods needed to moderate ``messages``, including late-arriving messages."""
        all_periods = self.periods()
        return (
            all_periods
            if is_small(all_periods)
            else materialize_if_large(
                self.periods(
                    materialize_if_large(messages[list(BLOCK_KEY_COLUMNS)].distinct())
                )
            )
        )

    def _store_pages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the updated pages through the workspace's session, which coalesces each bucket into a few files.

        A stateful query's session has AQE disabled and ignores rebalance hints, so every task would write a file to
        every bucket. Replayed batches are read too, because Spark only commits its state when the batch is consumed.
        """
        with self.tables.staged(batch) as staging:
            pages = self.workspace.spark.read.schema(batch.schema).parquet(staging.path)
            return self._pages.append(
                pages.withColumn("batch_id", lit(batch_id)), batch_id
            )

    def _revised(self, pages: DataFrame, batch_id: int) -> DataFrame:
        recompute_from = materialize_if_large(
            pages.groupBy(*BLOCK_KEY_COLUMNS).agg(
                timestamp_micros(F.min("page")).alias("since")
            )
        )
        stored_pages = lookup(
            self._pages.read(batch_id, only=recompute_from),
            recompute_from,
            BLOCK_KEY_COLUMNS,
            ["page"],
        )
        stored_periods = lookup(
            self.periods(recompute_from, batch_id - 1),
            recompute_from,
            BLOCK_KEY_COLUMNS,
            ["opened_seq"],
        )
        old_periods = materialize_if_large(
            stored_periods.filter("valid_to IS NULL OR valid_to >= since")
        )
        seed_events = old_periods.filter("valid_from < since").selectExpr(
            *BLOCK_KEY_COLUMNS, "valid_from", "opened_seq", "true"
        )
        new_periods = _build_block_periods(
            materialize_if_large(
                _unpack_block_events(
                    stored_pages.filter("page >= unix_micros(since)")
                ).union(seed_events)
            )
        )

        # A period is unchanged if it has the same opening and closing events.
        old_ends = old_periods.selectExpr(
            *BLOCK_KEY_COLUMNS, "opened_seq", "array(closed_seq) AS known_end"
        )
        joined = new_periods.join(
            old_ends, [*BLOCK_KEY_COLUMNS, "opened_seq"], "full"
        ).fillna(True, "is_void")
        return joined.filter("is_void OR NOT known_end <=> array(closed_seq)")


def _unpack_block_events(pages: DataFrame) -> DataFrame:
    exploded = pages.select(*BLOCK_KEY_COLUMNS, explode("switches").alias("event"))
    return exploded.selectExpr(
        *BLOCK_KEY_COLUMNS,
        "timestamp_micros(event[0]) AS ts",
        "event[1] AS seq",
        "event[2] = 1 AS blocks",
    )


def _build_block_periods(transitions: DataFrame) -> DataFrame:
    return build_active_periods(transitions, BLOCK_KEY_COLUMNS, on="blocks").select(
        *_PERIOD_COLUMNS, lit(False).alias("is_void")
    )


def _differs_from_previous(event: Column, place: Column) -> Column:
    return ~event[2].eqNullSafe(get("events", place - 1)[2])
