"""Moderator commands for the banned-word lists. The product list service responds with HTTP status codes."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from stallflow.functions.columns import stable_id, translated
from stallflow.functions.text import non_blank_items, non_empty, normalized, stripped
from stallflow.operators.ordered import previous, running, total
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.operators.word_lists import (
    ADD_ACTIONS,
    CHAT,
    REMOVE_ACTIONS,
    SHOP,
    get_current_words,
)
from stallflow.schemas import EVENT_ORDER_COLUMNS
from stallflow.settings import MAX_INLINE_ENTRIES
from stallflow.sources.scratch import materialize

OK = 200
BAD_REQUEST = 400
NOT_FOUND = 404
CONFLICT = 409

# Maps each command to the source value of the updates it produces.
UPDATE_SOURCES = {
    "add": "api",
    "remove": "api",
    "bulk-add": "api-bulk",
    "clear": "api-clear",
}

# Action that retracts a previously published update.
RETRACT = "RETRACT"

UPDATE = "seq bigint, ts timestamp, action string, word string, source string, request_id string"
RESPONSE_SCHEMA = """
    seq bigint, ts timestamp, command string, status int, added bigint, removed bigint, skipped bigint,
    is_banned boolean, list_size bigint"""

_UPDATE_KEY_COLUMNS = ["seq", "word"]
_UPDATE_DETAIL_COLUMNS = ("ts", "action", "source", "request_id")
_SINGLE_WORD_COMMANDS = ("add", "remove", "check")
_STEP_ORDER = (*EVENT_ORDER_COLUMNS, "item")


def check_words(commands: DataFrame, words: DataFrame) -> DataFrame:
    """Look up each ``check`` command in the current ``words``. Blank words are rejected and produce no row."""
    checks = (
        commands.filter("command = 'check'")
        .select("seq", stripped("word").alias("word"))
        .filter("word != ''")
    )
    entries = words.withColumnRenamed("word", "entry")
    joined = lookup(
        checks.withColumn("entry", lower("word")), entries, ["entry"], ["seq"]
    )
    return joined.select(
        "seq",
        "word",
        isnotnull("added_at").alias("is_banned"),
        "added_at",
        "source",
        "request_id",
    )


def preview_bulk_adds(commands: DataFrame, words: DataFrame) -> DataFrame:
    """Split the words of each ``bulk-add`` command into those it would add to ``words`` and those it would skip."""
    requests = commands.filter("command = 'bulk-add' AND size(words) > 0")
    items = requests.select(
        "seq", posexplode_outer(non_blank_items("words")).alias("item", "word")
    )
    entries = words.select(col("word").alias("entry"), "added_at")
    joined = lookup(
        items.withColumn("entry", lower("word")), entries, ["entry"], ["seq", "item"]
    )
    with_previous = running(
        joined, ["seq", "entry"], ["item"], earlier_item=previous("item")
    )
    is_new = isnull("added_at") & isnull("earlier_item")
    aggregations = (
        array_compact(
            sort_array(collect_list(when(condition, struct("item", "word"))))["word"]
        ).alias(name)
        for name, condition in (("added", is_new), ("skipped", ~is_new))
    )
    previews = with_previous.groupBy("seq").agg(*aggregations)
    return previews.withColumns(
        {"total_added": size("added"), "total_skipped": size("skipped")}
    )


def build_clear_updates(updates: DataFrame, *, confirm: bool) -> DataFrame:
    """Build a removal for every banned product word, with ``removed_count``, ordered after all existing updates."""
    if not confirm:
        raise ValueError("clearing the word list lifts every ban and must be confirmed")
    words = materialize(get_current_words(updates))
    max_seq, max_ts_micros = updates.agg(F.max("seq"), F.max(unix_micros("ts"))).first()
    next_seq = lit(max_seq).cast("bigint") + 1
    return words.select(
        "word",
        lit(SHOP).alias("word_list"),
        lit(REMOVE_ACTIONS[SHOP]).alias("action"),
        lit(UPDATE_SOURCES["clear"]).alias("source"),
        stable_id("clear", next_seq).alias("request_id"),
        timestamp_micros(lit(max_ts_micros).cast("bigint") + 1).alias("ts"),
        (next_seq + col("position") - 1).alias("seq"),
        lit(words.count()).cast("bigint").alias("removed_count"),
    )


@dataclass(frozen=True)
class ReplayResult:
    """The response to each command, the resulting updates, and the final list of banned words."""

    answers: DataFrame
    updates: DataFrame
    words: DataFrame


def replay_commands(commands: DataFrame, initial_words: DataFrame) -> ReplayResult:
    """Apply all commands in event order, starting from ``initial_words``.

    Commands are not executed sequentially. A confirmed clear starts a new epoch (the ``era`` column), and within an
    epoch a word's state depends only on its latest add or remove. Words are therefore replayed independently, and list
    sizes are computed as running sums.
    """
    calls = materialize_if_large(_parse_commands(commands))
    steps = materialize(_steps(calls, initial_words))
    clears = calls.filter("clears").select(
        "seq", "ts", "command", "request_id", (col("era") - 1).alias("era")
    )
    changes = steps.filter("bans != was_banned")
    last_change = max_by(struct("bans", "seq"), struct(*_STEP_ORDER))
    banned_at_epoch_end = materialize_if_large(
        changes.groupBy("era", "word")
        .agg(last_change.alias("last"))
        .filter("last.bans")
    )
    cleared_words = lookup(
        banned_at_epoch_end.select("era", "word"), clears, ["era"], ["word"], "inner"
    )
    updates = changes.filter(isnotnull("seq")).unionByName(
        cleared_words, allowMissingColumns=True
    )
    return ReplayResult(
        answers=_build_responses(calls, steps),
        updates=updates.select(
            *EVENT_ORDER_COLUMNS,
            when(col("bans"), ADD_ACTIONS[SHOP])
            .otherwise(REMOVE_ACTIONS[SHOP])
            .alias("action"),
            "word",
            translated("command", UPDATE_SOURCES).alias("source"),
            "request_id",
        ),
        words=lookup(
            banned_at_epoch_end, clears.select("era"), ["era"], ["word"], "left_anti"
        ).select("word", col("last.seq").alias("added_by_command")),
    )


def compute_corrections(active_updates: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``updates`` not yet in ``active_updates``, plus a retraction for each active one not in ``updates``."""
    old, new = (
        df.select(*_UPDATE_KEY_COLUMNS, struct(*_UPDATE_DETAIL_COLUMNS).alias(name))
        for name, df in (("old", active_updates), ("new", updates))
    )
    unmatched = old.join(new, _UPDATE_KEY_COLUMNS, "full").filter(
        "old IS NULL OR new IS NULL"
    )
    record = coalesce("new", col("old").withField("action", lit(RETRACT)))
    return unmatched.withColumn("record", record).select(
        *_UPDATE_KEY_COLUMNS, "record.*"
    )


def get_active_updates(records: DataFrame, order_by: str) -> DataFrame:
    """Return updates whose latest record by ``order_by`` is not a retraction. Retracted updates may be republished."""
    latest = records.groupBy(*_UPDATE_KEY_COLUMNS).agg(
        max_by(struct(*_UPDATE_DETAIL_COLUMNS), order_by).alias("record")
    )
    return latest.select(*_UPDATE_KEY_COLUMNS, "record.*").filter(
        col("action") != RETRACT
    )


def apply_word_updates(words: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` to ``words`` and return the resulting banned words."""
    steps = updates.unionByName(words.select("word"), allowMissingColumns=True)
    latest = steps.groupBy("word").agg(
        max_by("action", struct(*EVENT_ORDER_COLUMNS)).alias("action")
    )
    return latest.filter(~col("action").eqNullSafe(REMOVE_ACTIONS[SHOP])).select("word")


def parse_chat_calls(commands: DataFrame) -> DataFrame:
    """Parse each call to the chat word service into its ``status`` and the ``action`` and ``word`` it publishes, if any.

    An add strips whitespace from its word, but a remove does not. Both publish whether or not the word is in the list.
    """
    command = col("command")
    word = non_empty(
        when(command == "add", stripped("word")).when(command == "remove", col("word"))
    )
    return commands.select(
        *EVENT_ORDER_COLUMNS,
        when(isnotnull(word) | (command == "check"), "success")
        .otherwise("error")
        .alias("status"),
        when(isnotnull(word), command).alias("action"),
        word.alias("word"),
        translated(command, UPDATE_SOURCES).alias("source"),
        "request_id",
    )


def with_chat_effects(calls: DataFrame, initial_words: DataFrame) -> DataFrame:
    """Add a ``changed`` flag and the resulting ``list_size`` to each call from :func:`parse_chat_calls`."""
    is_add = col("action") == ADD_ACTIONS[CHAT]
    keyed_calls = calls.withColumn("entry", non_empty(normalized("word")))
    steps = keyed_calls.withColumn(
        "bans", when(isnotnull("entry"), is_add)
    ).unionByName(
        initial_words.select(col("word").alias("entry"), lit(True).alias("bans")),
        allowMissingColumns=True,
    )
    with_previous = running(
        steps, ["entry"], EVENT_ORDER_COLUMNS, was_banned=previous("bans")
    )
    size_delta = zeroifnull(
        col("bans").cast("int") - zeroifnull(col("was_banned").cast("int"))
    )
    with_size = running(
        materialize_if_large(with_previous),
        [],
        EVENT_ORDER_COLUMNS,
        list_size=total(size_delta),
    ).filter(isnotnull("seq"))
    return with_size.select(
        *calls.columns, (size_delta != 0).alias("changed"), "list_size"
    )


def to_add_updates(words: DataFrame, word_list: str, timestamp: datetime) -> DataFrame:
    """Convert the output of :func:`get_current_words` to add updates at ``timestamp``, preserving list order."""
    fields = {
        "seq": col("position").cast("bigint"),
        "ts": lit(timestamp),
        "action": lit(ADD_ACTIONS[word_list]),
    }
    return words.withColumns(fields).select(*fields, "word", "source", "request_id")


def _parse_commands(commands: DataFrame) -> DataFrame:
    """Parse each command into its words, a ``well_formed`` flag (null for unknown commands) and its resulting epoch."""
    command = col("command")
    is_single_word = command.isin(*_SINGLE_WORD_COMMANDS)
    command_words = non_blank_items(
        when(is_single_word, array("word")).when(command == "bulk-add", col("words"))
    )
    is_confirmed = equal_null("confirm", lit(True))
    is_well_formed = (
        when(is_single_word, size(command_words) > 0)
        .when(command == "bulk-add", zeroifnull(array_size("words")) > 0)
        .when(command == "clear", is_confirmed)
    )
    calls = commands.select(
        "seq",
        "ts",
        "command",
        coalesce(non_empty("request_id"), stable_id("command", "seq")).alias(
            "request_id"
        ),
        command_words.alias("named"),
        is_well_formed.alias("well_formed"),
        ((command == "clear") & is_confirmed).alias("clears"),
    )
    return _with_clear_epoch(calls)


def _with_clear_epoch(calls: DataFrame) -> DataFrame:
    """Add ``era``, the number of clears up to and including each call. Short clear lists are inlined to avoid a shuffle."""
    limit = MAX_INLINE_ENTRIES.get(calls.sparkSession)
    sort_key = array(unix_micros("ts"), "seq")
    clear_keys = [
        row[0] for row in calls.filter("clears").select(sort_key).take(limit + 1)
    ]
    if len(clear_keys) > limit:
        return running(
            calls, [], EVENT_ORDER_COLUMNS, era=total(col("clears").cast("int"))
        )
    applied_clears = F.filter(
        lit(clear_keys).cast("array<array<bigint>>"),
        lambda clear_key: clear_key <= sort_key,
    )
    return calls.withColumn("era", size(applied_clears).cast("bigint"))


def _steps(calls: DataFrame, initial_words: DataFrame) -> DataFrame:
    """Explode commands into one row per word, with its new state ``bans`` (null for a check) and prior ``was_banned``.

    Initial words are included with null ``ts`` and ``seq``, so they sort before all other steps.
    """
    command_steps = calls.select("*", posexplode("named").alias("item", "word")).select(
        *("era", *_STEP_ORDER, "command", "request_id"),
        lower("word").alias("word"),
        translated("command", {"add": True, "bulk-add": True, "remove": False}).alias(
            "bans"
        ),
    )
    initial_steps = initial_words.select(
        "word", lit(0).alias("era"), lit(True).alias("bans")
    )
    steps = command_steps.unionByName(initial_steps, allowMissingColumns=True)
    return running(
        steps, ["era", "word"], _STEP_ORDER, was_banned=previous("bans")
    ).fillna(False, "was_banned")


def _build_responses(calls: DataFrame, steps: DataFrame) -> DataFrame:
    bans = col("bans")
    was_banned = col("was_banned")
    command = col("command")
    counts = steps.groupBy("era", "seq").agg(
        count_if(bans & ~was_banned).alias("added"),
        count_if(~bans & was_banned).alias("removed"),
        count_if(was_banned).alias("known"),
    )
    # Use a full outer join to keep the initial words, which have no matching command.
    with_counts = (
        calls.drop("named")
        .join(counts, ["era", "seq"], "full")
        .fillna(0, ["added", "removed", "known"])
    )
    with_size = running(
        materialize_if_large(with_counts),
        ["era"],
        EVENT_ORDER_COLUMNS,
        list_size=total(col("added") - col("removed")),
    )
    net_added = F.sum(col("added") - col("removed"))
    cleared_counts = materialize_if_large(
        counts.groupBy((col("era") + 1).alias("era")).agg(net_added.alias("cleared"))
    )
    already_banned = col("known") > 0
    status = (
        when(isnull("well_formed"), NOT_FOUND)
        .when(~col("well_formed"), BAD_REQUEST)
        .when((command == "add") & already_banned, CONFLICT)
        .when((command == "remove") & ~already_banned, NOT_FOUND)
        .otherwise(OK)
    )
    return lookup(
        with_size.filter(isnotnull("command")), cleared_counts, ["era"], ["seq"]
    ).select(
        "seq",
        "ts",
        "command",
        status.alias("status"),
        "added",
        when(col("clears"), zeroifnull("cleared"))
        .otherwise(col("removed"))
        .alias("removed"),
        when(command == "bulk-add", col("known")).otherwise(0).alias("skipped"),
        when((command == "check") & col("well_formed"), already_banned).alias(
            "is_banned"
        ),
        "list_size",
    )
