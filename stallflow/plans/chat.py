"""Jobs that moderate chat messages."""

from pyspark.sql import DataFrame, SparkSession

from stallflow.operators import chat
from stallflow.operators.ban_list import BanList
from stallflow.operators.sizing import repartition_if_needed
from stallflow.operators.word_lists import CHAT
from stallflow.sources.tables import make_table_loader, read_table, read_table_stream
from stallflow.sources.topics import LOG_COLUMNS, get_header, with_json_fields
from stallflow.sources.workspace import Workspace
from stallflow.streaming.backfill import Backfill
from stallflow.streaming.block_lists import BlockListTracker
from stallflow.streaming.moderation import ChatModerator

__all__ = [
    "block_periods_stream",
    "blocklist_state",
    "chat_block_check",
    "chat_censor",
    "chat_moderation_stream",
    "chat_release_on_unblock",
]


def chat_censor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Censor all chat messages with the current banned-word list, including substring matches."""
    ban_list = BanList.current(read_table(spark, data_dir, "word_updates"), CHAT)
    censored = chat.censor_messages(
        repartition_if_needed(read_table(spark, data_dir, "chat_messages")), ban_list
    )
    return censored.select("seq", "filtered_content", "was_filtered")


def blocklist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active blocks between users, with their start times."""
    return chat.get_current_blocks(_read_block_periods(spark, data_dir))


def block_periods_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Maintain each user's block list from streaming block events and return all active and past block periods."""
    job = BlockListTracker(workspace or Workspace.scratch(spark))
    return chat.build_block_history(
        Backfill(job, "seq", num_batches).feed(data_dir, "block_events").periods()
    )


def chat_block_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per sender, the messages that were blocked at send time and those that would be blocked now."""
    return chat.count_blocked_by_sender(
        _read_message_metadata(spark, data_dir), _read_block_periods(spark, data_dir)
    )


def chat_release_on_unblock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's delivery time, holding messages from blocked senders until they are unblocked."""
    return chat.compute_delivery_times(
        _read_message_metadata(spark, data_dir), _read_block_periods(spark, data_dir)
    )


def chat_moderation_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    drop_blocked: bool = False,
) -> DataFrame:
    """Moderate streaming messages against changing block and banned-word lists, and return the output topic's records."""
    workspace = workspace or Workspace.scratch(spark)
    block_tracker = BlockListTracker(workspace, "chat_block_lists").run(
        read_table_stream(spark, data_dir, "block_events")
    )
    job = ChatModerator(
        workspace,
        block_tracker,
        make_table_loader(spark, data_dir, "word_updates"),
        drop_blocked=drop_blocked,
    )
    job.run(read_table_stream(spark, data_dir, "chat_messages"))
    published = with_json_fields(
        workspace.topics.read(job.topic), chat.MODERATED_MESSAGE_SCHEMA
    )
    return published.select(get_header("seq", "bigint"), "*").drop(*LOG_COLUMNS)


def _read_block_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.build_block_periods(read_table(spark, data_dir, "block_events"))


def _read_message_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages").select(
        "seq", "ts", "sender", "receiver"
    )
