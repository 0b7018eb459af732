"""Chat moderation: block lists and censoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    nvl2,
    when,
)

from stallflow.functions.columns import with_column_once
from stallflow.functions.text import mask_words
from stallflow.operators.ban_list import BanList
from stallflow.operators.ordered import (
    join_as_of,
    latest,
    running,
    build_active_periods,
    total,
)
from stallflow.operators.sizing import is_small, materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.schemas import EVENT_ORDER_COLUMNS

BLOCKED_CONTENT = "[BLOCKED]"

MODERATED_MESSAGE_SCHEMA = """
    message_id string, sender string, receiver string, original_content string, filtered_content string,
    was_blocked boolean, was_filtered boolean, sent_at string"""

BLOCK_KEY_COLUMNS = ("receiver", "sender")


def parse_block_events(events: DataFrame) -> DataFrame:
    """Parse block and unblock events into ``receiver``, ``sender`` and a ``blocks`` flag.

    Ids are compared exactly, and events with a null id are dropped.
    """
    block_events = events.filter("action IN ('block', 'unblock')").selectExpr(
        "user_id AS receiver",
        "blocked_user_id AS sender",
        "action = 'block' AS blocks",
        "ts",
        "seq",
    )
    return block_events.dropna(subset=BLOCK_KEY_COLUMNS)


def build_block_periods(events: DataFrame) -> DataFrame:
    """Build the periods during which a ``receiver`` blocked a ``sender``."""
    return materialize_if_large(
        build_active_periods(parse_block_events(events), BLOCK_KEY_COLUMNS, on="blocks")
    )


def build_block_history(periods: DataFrame) -> DataFrame:
    """Return every block period with ``list_size``, the size of the user's block list just after the period started."""
    periods = materialize_if_large(periods)
    period_starts = periods.selectExpr(
        "*", "valid_from AS ts", "opened_seq AS seq", "1 AS growth"
    )
    period_ends = periods.dropna().selectExpr(
        "receiver", "valid_to AS ts", "closed_seq AS seq", "-1 AS growth"
    )
    size_deltas = period_starts.unionByName(period_ends, allowMissingColumns=True)
    starts_with_size = running(
        size_deltas, ["receiver"], EVENT_ORDER_COLUMNS, list_size=total("growth")
    ).filter("growth > 0")
    return starts_with_size.selectExpr(
        *(
            "opened_seq",
            "receiver AS user_id",
            "sender AS blocked_user_id",
            "valid_from AS blocked_from",
        ),
        *("closed_seq", "valid_to AS blocked_to", "list_size"),
    )


def get_current_blocks(periods: DataFrame) -> DataFrame:
    """Return the currently blocked pairs, with the size of each user's block list."""
    active_blocks = periods.filter("valid_to IS NULL").selectExpr(
        "receiver AS user_id",
        "sender AS blocked_user_id",
        "valid_from AS blocked_since",
    )
    list_sizes = active_blocks.groupBy("user_id").agg(count("*").alias("list_size"))
    return lookup(active_blocks, list_sizes, ["user_id"], ["blocked_user_id"])


def with_block_state(messages: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``was_blocked`` as of each message's time and, for blocked messages, the block's end as ``unblocked_at``.

    For large inputs, only the join keys and timestamps are sorted. The blocked keys are then joined back to the messages.
    """
    if is_small(messages):
        return _join_block_periods(messages, periods)
    join_keys = [*BLOCK_KEY_COLUMNS, "ts"]
    blocked_keys = _join_block_periods(
        messages.select(*join_keys, "seq").dropna(subset=join_keys), periods
    ).filter("was_blocked")
    flagged = lookup(
        messages, blocked_keys.drop("seq").distinct(), join_keys, ["seq"]
    ).fillna(False, "was_blocked")
    return flagged.select(*messages.columns, "was_blocked", "unblocked_at")


def _join_block_periods(messages: DataFrame, periods: DataFrame) -> DataFrame:
    period_starts = periods.selectExpr(
        *BLOCK_KEY_COLUMNS,
        "valid_from AS ts",
        "opened_seq AS seq",
        "struct(valid_to) AS period",
    )
    joined = join_as_of(
        messages, period_starts, BLOCK_KEY_COLUMNS, last_period=latest("period")
    )
    was_blocked = expr(
        "last_period IS NOT NULL AND (last_period.valid_to IS NULL OR last_period.valid_to > ts)"
    )
    unblocked_at = when(was_blocked, col("last_period.valid_to"))
    return joined.withColumns(
        {"was_blocked": was_blocked, "unblocked_at": unblocked_at}
    ).drop("last_period")


def censor_messages(messages: DataFrame, ban_list: BanList) -> DataFrame:
    """Add ``filtered_content``, in which banned text is masked even inside other words, and ``was_filtered``."""
    with_candidates = ban_list.with_candidates(messages, "content")
    censored = with_column_once(
        with_candidates,
        "filtered_content",
        mask_words("content", "candidates", whole_words=False),
    )
    # The exists() check covers all-asterisk entries, the only ones that match without changing the text.
    has_match = expr(
        "filtered_content != content OR exists(candidates, word -> contains(content, word))"
    )
    return censored.withColumn("was_filtered", coalesce(has_match, lit(False))).drop(
        "candidates"
    )


def moderate_messages(
    messages: DataFrame,
    periods: DataFrame,
    ban_list: BanList,
    drop_blocked: bool = False,
) -> DataFrame:
    """Redact the content of messages from blocked senders, or drop those messages, and censor all others."""
    flagged = with_block_state(messages, periods)
    was_blocked = col("was_blocked")
    delivered = flagged.filter(~was_blocked) if drop_blocked else flagged
    redacted = delivered.withColumns(
        {
            "original_content": col("content"),
            "content": when(~was_blocked, col("content")),
        }
    )
    display_content = when(was_blocked, BLOCKED_CONTENT).otherwise(
        col("filtered_content")
    )
    return (
        censor_messages(redacted, ban_list)
        .withColumn("filtered_content", display_content)
        .drop("content", "unblocked_at")
    )


def compute_delivery_times(messages: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute each message's delivery status and time, assuming blocked messages are held until the block ends."""
    was_blocked = col("was_blocked")
    status = (
        when(~was_blocked, "delivered")
        .when(isnull("unblocked_at"), "withheld")
        .otherwise("released")
    )
    return with_block_state(messages, periods).select(
        "seq",
        "sender",
        "receiver",
        status.alias("status"),
        when(was_blocked, col("unblocked_at"))
        .otherwise(col("ts"))
        .alias("delivered_at"),
    )


def count_blocked_by_sender(messages: DataFrame, periods: DataFrame) -> DataFrame:
    """Count, per sender, the messages that were blocked when sent and those that would be blocked now."""
    pair_counts = (
        with_block_state(messages.filter("sender IS NOT NULL"), periods)
        .groupBy(*BLOCK_KEY_COLUMNS)
        .agg(
            count("*").alias("messages"),
            count_if("was_blocked").alias("blocked_then"),
            F.max(when(col("was_blocked"), col("ts"))).alias("last_blocked_at"),
        )
    )
    active_blocks = periods.filter("valid_to IS NULL").select(
        *BLOCK_KEY_COLUMNS, "valid_from"
    )
    return (
        pair_counts.join(active_blocks, list(BLOCK_KEY_COLUMNS), "left")
        .groupBy("sender")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("blocked_then").alias("blocked_then"),
            F.sum(nvl2("valid_from", "messages", lit(0))).alias("blocked_now"),
            count("last_blocked_at").alias("blocking_receivers"),
            F.max("last_blocked_at").alias("last_blocked_at"),
        )
    )
