"""Word list services that turn moderator commands into a topic of updates, from which moderation jobs read their lists."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, sort_array, when

from stallflow import topic_names
from stallflow.functions.columns import collect_single_row
from stallflow.functions.json_values import to_json_record
from stallflow.functions.times import format_utc
from stallflow.operators import moderation, word_commands
from stallflow.operators.ordered import join_as_of, latest
from stallflow.operators.word_lists import SHOP
from stallflow.schemas import TABLE_SCHEMAS
from stallflow.sources.stored import AppendTable, UpsertTable
from stallflow.sources.topics import (
    TopicStore,
    get_header,
    with_json_fields,
    to_producer_records,
)
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import StreamJob
from stallflow.streaming.moderation import ProductFilter

_MIN_EVENT_TIME = datetime(1900, 1, 1, tzinfo=UTC)


class WordListTopic:
    """A word list represented by its initial words (rows from ``get_current_words``) and a topic of updates.

    Records are immutable. When a late command supersedes an update, a ``RETRACT`` record identifying that update's
    command and word cancels it. Both records are keyed by the word, which preserves their order.
    """

    def __init__(
        self, topics: TopicStore, topic: str, word_list: str, initial_words: DataFrame
    ):
        self.topics = topics
        self.topic = topic
        self.word_list = word_list
        self.initial_words = initial_words

    def reconcile(self, updates: DataFrame, commit_name: str) -> None:
        """Publish the corrections needed to make the active updates equal ``updates``."""
        self.publish(
            word_commands.compute_corrections(self.standing(), updates), commit_name
        )

    def publish(self, corrections: DataFrame, commit_name: str) -> None:
        """Publish updates and retractions in event order."""
        timestamp = format_utc("ts").alias("timestamp")
        command = col("seq").alias("command")
        value = to_json_record(
            "action", "word", timestamp, "source", "request_id", command
        )
        sorted_df = corrections.orderBy("ts", "seq", "word")
        self.topics.publish(
            to_producer_records(
                sorted_df, self.topic, "word", value, order=None, headers=["seq"]
            ),
            commit_name,
        )

    def standing(self) -> DataFrame:
        """Return the published updates that have not been retracted."""
        fields = ("action", "word", "source", "request_id")
        log = with_json_fields(
            self.topics.read(self.topic), ", ".join(f"{name} string" for name in fields)
        )
        records = log.select(
            get_header("seq", "bigint"), "ts", *fields, "record_offset"
        )
        return word_commands.get_active_updates(records, "record_offset")

    def word_updates(self) -> DataFrame:
        """Return the list's current history in the ``word_updates`` table schema, for use by moderation jobs."""
        initial_updates = word_commands.to_add_updates(
            self.initial_words, self.word_list, _MIN_EVENT_TIME
        )
        return initial_updates.unionByName(self.standing()).withColumn(
            "word_list", lit(self.word_list)
        )


class WordListService(StreamJob):
    """Applies commands to the product word list as they arrive, and keeps the updates topic consistent with them.

    A late command is applied in event-time order and may change the effect of later ones. Each batch therefore rewinds
    to its earliest command, snapshots the list at that point, and replays only from there. A snapshot stays valid until
    a later batch rewinds past it. Each new snapshot is built from the latest valid one plus the updates in between.
    """

    def __init__(
        self,
        workspace: Workspace,
        initial_words: DataFrame,
        topic: str = topic_names.WORD_UPDATES,
    ):
        super().__init__(workspace, "word_list_service")
        schema = "word string, source string, request_id string, position int"
        stored_initial_words = AppendTable(
            self.tables / "initial_words", schema
        ).append(initial_words, 0)
        self.words = WordListTopic(workspace.topics, topic, SHOP, stored_initial_words)
        self.answers = UpsertTable(
            self.tables / "answers", word_commands.RESPONSE_SCHEMA, ["seq"]
        )
        self._commands = AppendTable(
            self.tables / "commands", TABLE_SCHEMAS["word_commands"]
        )
        self._rewinds = AppendTable(
            self.tables / "rewinds", "batch_id bigint, since timestamp"
        )
        self._snapshots = AppendTable(self.tables / "snapshots", "word string")
        self._journal = AppendTable(
            self.tables / "journal", f"{word_commands.UPDATE}, batch_id bigint"
        )
        self._lists = AppendTable(self.tables / "lists", "word string")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        (since,) = collect_single_row(
            self._commands.append(batch, batch_id).agg(F.min("ts"))
        )
        if since is None:
            return
        is_replayed = col("ts") >= since
        replay = word_commands.replay_commands(
            self._commands.read(batch_id).filter(is_replayed),
            self._rewind(since, batch_id),
        )
        corrections = word_commands.compute_corrections(
            self._standing(is_replayed, batch_id - 1), replay.updates
        )
        stored_corrections = self._journal.append(
            corrections.withColumn("batch_id", lit(batch_id)), batch_id
        )
        self.words.publish(stored_corrections, self.commit_name(batch_id))
        self.answers.upsert(replay.answers, batch_id)
        self._lists.append(replay.words, batch_id)

    def banned_words(self) -> DataFrame:
        """Return the current word list, with all active updates applied."""
        batch_ids = self._lists.batches()
        return (
            self._lists.read_batch(batch_ids[-1])
            if batch_ids
            else self.words.initial_words.select("word")
        )

    def _rewind(self, since: datetime, batch_id: int) -> DataFrame:
        """Persist and return a snapshot of the list as of just before ``since``."""
        candidate_rewinds = self._rewinds.read(batch_id - 1).filter(
            col("since") <= since
        )
        base_batch_id, base_ts = collect_single_row(
            candidate_rewinds.agg(F.max("batch_id"), max_by("since", "batch_id"))
        )
        words = self.words.initial_words
        if base_batch_id is not None:
            updates_since_base = self._standing(
                (col("ts") >= base_ts) & (col("ts") < since), batch_id - 1
            )
            words = word_commands.apply_word_updates(
                self._snapshots.read_batch(base_batch_id), updates_since_base
            )
        rewind_marker = self.workspace.spark.range(
            batch_id, batch_id + 1, numPartitions=1
        ).toDF("batch_id")
        self._rewinds.append(rewind_marker.withColumn("since", lit(since)), batch_id)
        return self._snapshots.append(words, batch_id)

    def _standing(self, time_filter: Column, max_batch_id: int) -> DataFrame:
        return word_commands.get_active_updates(
            self._journal.read(max_batch_id).filter(time_filter), "batch_id"
        )


class DynamicProductFilter(ProductFilter):
    """Filters products using the word list from a service's topic. ``verdicts`` records the list version used for each."""

    def __init__(
        self,
        workspace: Workspace,
        service: WordListService,
        topic: str = topic_names.CLEAN_PRODUCTS,
    ):
        super().__init__(workspace, service.words.word_updates, topic)
        self.service = service
        self.verdicts = AppendTable(
            self.tables / "verdicts",
            "seq bigint, product_id string, verdict string, words array<string>, list_size bigint, last_command bigint",
        )

    def report(self, moderated: DataFrame, batch_id: int) -> None:
        super().report(moderated, batch_id)
        matched_words = when(
            col("outcome") == moderation.FILTERED, sort_array("hits.word")
        ).otherwise(array())
        verdicts = moderated.select(
            "seq",
            "ts",
            "product_id",
            col("outcome").alias("verdict"),
            matched_words.alias("words"),
        )
        commands = self.service.answers.read().selectExpr(
            "seq", "ts", "seq AS command", "list_size AS size"
        )
        enriched = join_as_of(
            verdicts,
            commands,
            [],
            last_command=latest("command"),
            list_size=latest("size"),
        )
        self.verdicts.append(
            enriched.fillna(self.service.words.initial_words.count(), "list_size"),
            batch_id,
        )
