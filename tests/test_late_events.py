"""Tests for block lists, word updates and alert messages with late events, incremental input and restarts."""

from random import Random

import pytest
from pyspark.sql.functions import inline

from stallflow.operators import alerts, chat
from stallflow.operators.alert_groups import GroupingConfig
from stallflow.operators.word_lists import get_current_words
from stallflow.plans.word_lists import banned_words_current
from stallflow.sources.tables import make_table_loader, read_table, read_table_stream
from stallflow.sources.topics import with_json_fields
from stallflow.streaming.alert_messages import AlertNotifier
from stallflow.streaming.block_lists import BlockListTracker
from stallflow.streaming.moderation import ProductFilter
from stallflow.streaming.word_lists import WordListService
from tests.brute_force import moderation as model
from tests.expected import JOBS, assert_job_result
from tests.support import assert_same_rows, at, events, power_cut, collect_values


def test_late_block_events_split_and_shift_periods_and_only_changes_are_stored(
    spark, inbox, workspace, either_size
):
    job = BlockListTracker(workspace, page_seconds=25)

    def run_and_get_changes(first_seq: int, *block_events: tuple[str, str, int]):
        rows = (
            {"user_id": "ann", "blocked_user_id": user, "action": action, "ts": at(t)}
            for user, action, t in block_events
        )
        inbox.add("block_events", events(rows, first_seq))
        job.run(read_table_stream(spark, inbox.path, "block_events"))
        return job.changes.read_batch(job.changes.batches()[-1]).select(
            "opened_seq", "closed_seq", "is_void"
        )

    initial_changes = run_and_get_changes(
        1,
        ("bob", "block", 10),
        ("bob", "block", 40),
        ("bob", "unblock", 60),
        ("eve", "block", 0),
    )
    assert_same_rows(initial_changes, [(1, 3, False), (4, None, False)])
    assert_same_rows(
        run_and_get_changes(5, ("bob", "unblock", 30), ("eve", "block", 1)),
        [(1, 5, False), (2, 3, False)],
    )
    assert_same_rows(
        run_and_get_changes(7, ("bob", "block", -50)), [(1, None, True), (7, 5, False)]
    )
    expected_periods = [
        ("bob", at(-50), at(30)),
        ("bob", at(40), at(60)),
        ("eve", at(0), None),
    ]
    assert_same_rows(
        job.periods().select("sender", "valid_from", "valid_to"), expected_periods
    )


def test_streaming_block_lists_match_batch_result_without_pandas_udf(
    spark, inbox, workspace, capsys
):
    rng = Random(2)
    job = BlockListTracker(workspace, page_seconds=25)
    for first_seq in (0, 500):
        random_events = (
            (rng.randrange(40), rng.choice(["block", "unblock"]), rng.randrange(90))
            for _ in range(500)
        )
        rows = (
            {
                "user_id": "ann",
                "blocked_user_id": str(user),
                "action": action,
                "ts": at(t),
            }
            for user, action, t in random_events
        )
        inbox.add("block_events", events(rows, first_seq))
        query = job.start(read_table_stream(spark, inbox.path, "block_events"))
        query.awaitTermination()
    batch_periods = chat.build_block_periods(
        read_table(spark, inbox.path, "block_events")
    )
    assert_same_rows(job.periods(), batch_periods.select(job.periods().columns))
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_late_message_is_moderated_from_state_without_rereading_block_log(
    spark, inbox, workspace
):
    block_events = (
        {"user_id": "ann", "blocked_user_id": "bob", "action": action}
        for action in ("block", "unblock")
    )
    inbox.add("word_updates", [])
    inbox.add("block_events", events(block_events, 10))
    inbox.add(
        "chat_messages", events([{"receiver": "ann", "sender": "bob", "ts": at(99)}])
    )
    with power_cut(after_writes=1):
        JOBS["chat_moderation_stream"](spark, inbox.path, workspace)
    JOBS["chat_moderation_stream"](spark, inbox.path, workspace)

    # Corrupt the block log so that any batch that rereads it fails.
    (inbox.folder / "block_events.parquet/part-0.parquet").write_text("not Parquet")
    inbox.add(
        "chat_messages",
        events([{"receiver": "ann", "sender": "bob", "ts": at(10.5)}], 2),
    )
    assert collect_values(
        JOBS["chat_moderation_stream"](spark, inbox.path, workspace), "was_blocked"
    ) == [False, True]


@pytest.mark.parametrize("name", ["word_command_replay", "word_commands_to_gate"])
def test_update_is_retracted_when_superseded_and_republished_when_effective_again(
    spark, inbox, workspace, name
):
    for table in ("word_updates", "product_events"):
        inbox.add(table, [])
    for seq, (command, time) in enumerate([("add", 10), ("add", 5), ("remove", 7)]):
        inbox.add(
            "word_commands",
            events([{"command": command, "word": "a", "ts": at(time)}], seq),
        )
        JOBS[name](spark, inbox.path, workspace)
    log = with_json_fields(
        workspace.topics.read("ban-words"), "action string, command bigint"
    )
    expected = [("ADD", 0), ("ADD", 1), ("RETRACT", 0), ("REMOVE", 2), ("ADD", 0)]
    assert (
        collect_values(log, "action", "command", order_by="record_offset") == expected
    )


def test_batches_replay_only_from_their_earliest_command_and_match_full_replay(
    spark, tables, inbox, workspace
):
    commands = sorted(
        tables.rows("word_commands"), key=lambda row: (row["ts"], row["seq"])
    )
    quarter_size = len(commands) // 4
    first, second, third, rest = (
        commands[n * quarter_size : (n + 1) * quarter_size if n < 3 else None]
        for n in range(4)
    )
    # The third batch replays from before the second batch's snapshot, so the last batch must not use that snapshot.
    batches = [
        first + second[::2] + third[::2],
        rest[::2],
        second[1::2] + third[1::2],
        [],
        rest[1::2],
    ]
    service = WordListService(workspace, banned_words_current(spark, tables.path))
    for batch_id, batch in enumerate(batches):
        inbox.add("word_commands", batch)
        if batch_id == 2:
            with power_cut(after_writes=4):
                service.run(read_table_stream(spark, inbox.path, "word_commands"))
        service.run(read_table_stream(spark, inbox.path, "word_commands"))

    responses, updates, word_lists = model.replay_word_commands(tables)
    assert_same_rows(
        service.words.standing().select("action", "word", "source", "seq"), updates
    )
    assert_same_rows(service.answers.read().drop("ts"), responses)
    for banned_words in (
        service.banned_words(),
        get_current_words(service.words.word_updates()).select("word"),
    ):
        assert_same_rows(banned_words, zip(word_lists[-1]))
    assert service.answers.read_batch(4).count() == sum(
        row["ts"] >= rest[1]["ts"] for row in commands
    )


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_product_filter_counts_each_product_once_when_batch_is_replayed(
    spark, inbox, workspace, writes
):
    inbox.add(
        "word_updates",
        events([{"word_list": "shop", "action": "ADD", "word": "rod"}], 0),
    )
    inbox.add(
        "product_events",
        events({"description": text} for text in ("a rod", "fine", "good", None)),
    )
    product_filter = ProductFilter(
        workspace, make_table_loader(spark, inbox.path, "word_updates")
    )
    with power_cut(after_writes=writes):
        product_filter.run(read_table_stream(spark, inbox.path, "product_events"))
    assert_same_rows(
        product_filter.run(
            read_table_stream(spark, inbox.path, "product_events")
        ).totals(),
        [(4, 1, 2, 1)],
    )


def test_streaming_alerts_match_batch_result_with_long_timers_and_crash(
    spark, tables, inbox, workspace
):
    rng = Random(1)
    samples = [
        (
            at(step * 15 + rng.random() * 15),
            cluster,
            "i",
            "broker",
            alerts.UNDER_REPLICATION_BEAN,
            reading,
        )
        for step in range(60)
        for cluster in "abc"
        for reading in rng.choice(
            [[1.0, 2.0], [3.0]] * (40 if cluster == "a" else 4) + [[0.0], []]
        )
    ]
    inbox.add("bean_samples", samples)
    inbox.add("exporter_rules", tables.rows("exporter_rules"))
    options = {
        "rule": alerts.AlertRule(
            "Slow", alerts.UNDER_REPLICATION_RULE.metric, hold_seconds=30
        ),
        "grouping": GroupingConfig(
            ("cluster_name",), wait_seconds=20, interval_seconds=40, repeat_seconds=200
        ),
    }
    with power_cut(after_writes=12):
        JOBS["alert_messages_stream"](
            spark, inbox.path, workspace, batches=7, **options
        )
    JOBS["alert_messages_stream"](spark, inbox.path, workspace, batches=7, **options)

    job = AlertNotifier(
        workspace, make_table_loader(spark, inbox.path, "exporter_rules"), **options
    )
    streamed_alerts = (
        job.sent.read()
        .select("sent_at", inline("alerts"))
        .drop("labels", "annotations")
    )
    assert streamed_alerts.count() > 10
    assert_same_rows(
        streamed_alerts,
        JOBS["alert_group_messages"](spark, inbox.path, **options).select(
            streamed_alerts.columns
        ),
    )


def test_alert_message_is_emitted_with_confirming_sample_and_is_immutable(
    spark, tables, inbox, workspace
):
    inbox.add("exporter_rules", tables.rows("exporter_rules"))
    job = AlertNotifier(
        workspace, make_table_loader(spark, inbox.path, "exporter_rules")
    )

    def run_and_get_messages(*readings: tuple[int, float]) -> list:
        inbox.add(
            "bean_samples",
            [
                (at(t), "c", "i", "broker", alerts.UNDER_REPLICATION_BEAN, n)
                for t, n in readings
            ],
        )
        job.run(read_table_stream(spark, inbox.path, "bean_samples"))
        return collect_values(
            job.log(), "sent_at", "total_value", "released_by", order_by="sent_at"
        )

    assert run_and_get_messages(*((time, 1.0) for time in range(0, 61, 15))) == []
    assert run_and_get_messages((74, 5.0), (76, 0.0)) == [(at(70), 5.0, at(76))]
    with power_cut(after_writes=4):
        job.finish()
    assert_job_result("alert_messages_stream", job.log().drop("group_key"), inbox)
    assert run_and_get_messages((31, 0.0), (77, 9.0)) == [
        (at(70), 5.0, at(76)),
        (at(80), 0.0, None),
    ]
    assert_same_rows(job.late_readings().select("ts"), [(at(31),), (at(77),)])
