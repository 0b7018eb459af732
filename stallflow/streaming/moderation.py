"""Streaming moderation of products and chat messages.

Word lists and block lists are reloaded for every batch, and each row is evaluated as of its event time. Results are
independent of batch boundaries as long as a list update is stored before the rows it applies to are read.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, to_json, zeroifnull

from stallflow import topic_names
from stallflow.functions import json_values as J
from stallflow.functions.text import decode_utf8_lossy
from stallflow.operators import chat, moderation
from stallflow.operators.ban_list import BanList
from stallflow.operators.decoding import with_json
from stallflow.operators.word_lists import CHAT
from stallflow.schemas import EVENT_ORDER_COLUMNS, POSITION_COLUMNS
from stallflow.sources.stored import AppendTable, MergeTable
from stallflow.sources.tables import TableLoader
from stallflow.sources.topics import to_forwarded_records, to_producer_records
from stallflow.sources.workspace import Workspace
from stallflow.streaming.block_lists import BlockListTracker
from stallflow.streaming.job import StreamJob, cached


class ProductFilter(StreamJob):
    """Publishes allowed product events to the clean topic and writes the rest to ``rejected`` with the reason.

    The running :meth:`totals` are collected as observed metrics, so counting needs no extra pass over the products.
    """

    def __init__(
        self,
        workspace: Workspace,
        word_updates: TableLoader,
        topic: str = topic_names.CLEAN_PRODUCTS,
    ):
        super().__init__(workspace, "product_gate")
        self.word_updates = word_updates
        self.topic = topic
        self.rejected = AppendTable(
            self.tables / "rejected",
            f"seq bigint, {moderation.REJECTED_PRODUCT_SCHEMA}",
        )
        self._counters = MergeTable(
            self.tables / "counters",
            "total bigint, filtered bigint, clean bigint, errors bigint",
            _summed,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            moderation.classify_products(batch, BanList.over_time(self.word_updates()))
        ) as classified:
            clean_products = moderation.to_clean_products(
                moderation.passed(classified)
            ).withColumnRenamed("index_name", "index")
            value = J.to_json_record(*clean_products.drop(*EVENT_ORDER_COLUMNS).columns)
            self.publish(
                to_producer_records(
                    clean_products, self.topic, "product_id", value, headers=["seq"]
                ),
                batch_id,
            )
            self.report(classified, batch_id)

    def report(self, classified: DataFrame, batch_id: int) -> None:
        if batch_id in self.rejected.batches():
            # A replayed batch skips the observed write, so aggregate the counts directly.
            counts = classified.agg(*moderation.outcome_counts())
        else:
            observation = Observation()
            observed = classified.observe(observation, *moderation.outcome_counts())
            self.rejected.append(moderation.rejected(observed, "seq"), batch_id)
            single_row_df = self.workspace.spark.range(1, numPartitions=1)
            counts = single_row_df.select(
                *(lit(count).alias(name) for name, count in observation.get.items())
            )
        self._counters.upsert(counts, batch_id)

    def totals(self) -> DataFrame:
        """Return the running total, filtered, clean and error counts as one row, all 0 before the first product."""
        return _summed(self._counters.read_unmerged())


class RawProductFilter(StreamJob):
    """Applies the ``ProductFilter`` rules to the JSON records of the raw topic. Unknown fields pass through."""

    def __init__(
        self,
        workspace: Workspace,
        word_updates: TableLoader,
        topic: str = topic_names.CLEAN_PRODUCTS,
    ):
        super().__init__(workspace, "product_record_gate")
        self.word_updates = word_updates
        self.topic = topic
        self.rejected = AppendTable(
            self.tables / "rejected",
            f"record string, headers map<string, string>, {moderation.REJECTED_PRODUCT_SCHEMA}",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        products = with_json(batch).select(
            *(*POSITION_COLUMNS, "ts", "record_key", "headers", "json"),
            concat_ws("+", *POSITION_COLUMNS).alias("record"),
            decode_utf8_lossy("record_key").alias("product_id"),
            *J.extract_typed_members(
                "json", "store_id string, description string, tags array<string>"
            ),
        )
        moderation_fields = {
            name: value.cast("variant")
            for name, value in moderation.clean_product_columns().items()
        }
        value = to_json(
            J.with_members("json", {"description": lit(None), **moderation_fields})
        )
        with cached(
            moderation.classify_products(
                products, BanList.over_time(self.word_updates()), row_id="record"
            )
        ) as classified:
            self.publish(
                to_forwarded_records(moderation.passed(classified), self.topic, value),
                batch_id,
            )
            self.rejected.append(
                moderation.rejected(classified, "record", "headers"), batch_id
            )


class ChatModerator(StreamJob):
    """Publishes every chat message with blocked senders hidden and banned words masked.

    ``block_lists`` runs as a separate streaming query. Each batch requests only the block periods of its own user pairs.
    """

    def __init__(
        self,
        workspace: Workspace,
        block_lists: BlockListTracker,
        word_updates: TableLoader,
        topic: str = topic_names.MODERATED_CHAT,
        drop_blocked: bool = False,
    ):
        super().__init__(workspace, "chat_moderator")
        self.block_lists = block_lists
        self.word_updates = word_updates
        self.topic = topic
        self.drop_blocked = drop_blocked

    def process(self, batch: DataFrame, batch_id: int) -> None:
        periods = self.block_lists.periods_for(batch)
        moderated = chat.moderate_messages(
            batch,
            periods,
            BanList.over_time(self.word_updates(), CHAT),
            self.drop_blocked,
        )
        value = J.to_json_record(*J.struct_type(chat.MODERATED_MESSAGE_SCHEMA).names)
        self.publish(
            to_producer_records(
                moderated, self.topic, "message_id", value, headers=["seq"]
            ),
            batch_id,
        )


def _summed(counters: DataFrame) -> DataFrame:
    return counters.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counters.columns)
    )
