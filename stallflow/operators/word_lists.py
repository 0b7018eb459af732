"""Banned-word lists, reconstructed from their update log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, isnull, sort_array, struct

from stallflow.functions.columns import translated
from stallflow.functions.text import normalized
from stallflow.operators.ordered import running_count, running, build_active_periods

SHOP = "shop"
CHAT = "chat"

# Case-sensitive action values for each list. Updates with any other action are ignored.
ADD_ACTIONS = {SHOP: "ADD", CHAT: "add"}
REMOVE_ACTIONS = {SHOP: "REMOVE", CHAT: "remove"}


def build_ban_periods(updates: DataFrame) -> DataFrame:
    """Return one row per ban period of each word, with the ``source`` and ``request_id`` of the update that started it.

    A ban applies from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    """
    is_add = col("action") == translated("word_list", ADD_ACTIONS)
    is_remove = col("action") == translated("word_list", REMOVE_ACTIONS)
    ban_events = updates.filter(is_add | is_remove).select(
        "word_list",
        normalized("word").alias("word"),
        is_add.alias("bans"),
        "ts",
        "seq",
        "source",
        "request_id",
    )
    return build_active_periods(
        ban_events.filter("word != ''"), ["word_list", "word"], on="bans"
    )


def get_periods_for_list(updates: DataFrame, word_list: str) -> DataFrame:
    return build_ban_periods(updates.filter(col("word_list") == word_list))


def get_open_periods(updates: DataFrame, word_list: str) -> DataFrame:
    return get_periods_for_list(updates, word_list).filter(isnull("valid_to"))


def get_current_words(updates: DataFrame, word_list: str = SHOP) -> DataFrame:
    """Return the currently banned words, each with its ``source`` and its ``position`` in insertion order."""
    numbered = running(
        get_open_periods(updates, word_list),
        [],
        ["valid_from", "opened_seq"],
        position=running_count(),
    )
    return numbered.select(
        "word",
        col("valid_from").alias("added_at"),
        "source",
        "request_id",
        col("position").cast("int"),
    )


def collect_word_list(words: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`get_current_words` into a single row for display."""
    return words.agg(
        sort_array(collect_list(struct("position", "word")))["word"].alias(
            "banned_words"
        ),
        count("*").cast("int").alias("word_count"),
    )
