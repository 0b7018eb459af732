"""Jobs that query and update the banned-word lists."""

from pyspark.sql import DataFrame, SparkSession

from stallflow import topic_names
from stallflow.operators import word_commands, word_lists
from stallflow.sources.tables import (
    compute_input_fingerprint,
    read_table,
    read_table_stream,
)
from stallflow.sources.workspace import Workspace
from stallflow.streaming.word_lists import (
    DynamicProductFilter,
    WordListService,
    WordListTopic,
)

__all__ = [
    "banned_word_periods",
    "banned_words_current",
    "chat_word_commands",
    "chat_word_list",
    "word_bulk_add",
    "word_command_replay",
    "word_commands_to_gate",
    "word_list_clear",
    "word_lookup",
]


def banned_words_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words currently banned in products, with the source that added each."""
    return word_lists.get_current_words(read_table(spark, data_dir, "word_updates"))


def banned_word_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each product or chat word ban, for point-in-time moderation."""
    periods = word_lists.build_ban_periods(read_table(spark, data_dir, "word_updates"))
    return periods.select("word_list", "word", "opened_seq", "valid_from", "valid_to")


def chat_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words currently banned in chat as a single array, in insertion order."""
    updates = read_table(spark, data_dir, "word_updates")
    return word_lists.collect_word_list(
        word_lists.get_current_words(updates, word_lists.CHAT)
    )


def word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each word in a ``check`` command is currently banned, and if so, since when and by whom."""
    return word_commands.check_words(
        read_table(spark, data_dir, "word_commands"),
        banned_words_current(spark, data_dir),
    )


def word_bulk_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each bulk-add request against the current list, returning the words it would add and skip."""
    commands = read_table(spark, data_dir, "word_commands")
    return word_commands.preview_bulk_adds(
        commands, banned_words_current(spark, data_dir)
    )


def word_list_clear(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    confirm: bool = False,
) -> DataFrame:
    """Write a copy of the update log with a removal appended for every banned product word, and return the removals.

    Requires ``confirm=True``.
    """
    updates = read_table(spark, data_dir, "word_updates")
    removals = word_commands.build_clear_updates(updates, confirm=confirm)
    workspace = workspace or Workspace.scratch(spark)
    workspace.save("word_updates", updates.unionByName(removals.drop("removed_count")))
    return removals


def rehearse_word_list_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run :func:`word_list_clear` in a scratch workspace, returning the removals without affecting other jobs."""
    return word_list_clear(spark, data_dir, Workspace.scratch(spark), confirm=True)


def word_command_replay(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    topic: str = topic_names.WORD_UPDATES,
) -> DataFrame:
    """Replay the moderators' commands in order, reconcile the update topic, and return each command's response."""
    workspace = workspace or Workspace.scratch(spark)
    commands = read_table(spark, data_dir, "word_commands")
    word_list_topic = WordListTopic(
        workspace.topics, topic, word_lists.SHOP, banned_words_current(spark, data_dir)
    )
    replay = word_commands.replay_commands(commands, word_list_topic.initial_words)
    word_list_topic.reconcile(
        replay.updates, f"word_command_replay-{compute_input_fingerprint(commands)}"
    )
    workspace.save("banned_words", replay.words)
    return replay.answers.drop("ts")


def word_commands_to_gate(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Propagate the moderators' commands through the update topic to the product filter, and return its verdicts."""
    workspace = workspace or Workspace.scratch(spark)
    service = WordListService(workspace, banned_words_current(spark, data_dir))
    service.run(read_table_stream(spark, data_dir, "word_commands"))
    return (
        DynamicProductFilter(workspace, service)
        .run(read_table_stream(spark, data_dir, "product_events"))
        .verdicts.read()
    )


def chat_word_commands(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    topic: str = topic_names.CHAT_WORD_UPDATES,
) -> DataFrame:
    """Publish new chat word-list commands, save the resulting list, and return each command's effect."""
    workspace = workspace or Workspace.scratch(spark)
    commands = word_commands.parse_chat_calls(
        read_table(spark, data_dir, "word_commands")
    )
    initial_words = word_lists.get_current_words(
        read_table(spark, data_dir, "word_updates"), word_lists.CHAT
    )
    word_list_topic = WordListTopic(
        workspace.topics, topic, word_lists.CHAT, initial_words
    )
    word_list_topic.reconcile(
        commands.filter("action IS NOT NULL"),
        f"chat_word_commands-{compute_input_fingerprint(commands)}",
    )
    workspace.save(
        "chat_words",
        word_lists.get_current_words(word_list_topic.word_updates(), word_lists.CHAT),
    )
    return word_commands.with_chat_effects(commands, initial_words).drop(
        "ts", "source", "request_id"
    )
