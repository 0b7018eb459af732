"""Tests that block list state is stored in a small number of files. All events are synthetic."""

from collections import Counter
from pathlib import Path

from stallflow.operators import chat
from stallflow.sources.tables import read_table, read_table_stream
from stallflow.streaming.block_lists import BlockListTracker
from tests.support import assert_same_rows, at, events


def make_block_event(
    user_id: str | None,
    blocked_user_id: str | None,
    action: str | None,
    seconds: int = 0,
) -> dict:
    return {
        "user_id": user_id,
        "blocked_user_id": blocked_user_id,
        "action": action,
        "ts": at(seconds),
    }


def test_batch_writes_one_file_per_bucket(spark, inbox, workspace):
    inbox.add(
        "block_events",
        events(make_block_event("ann", str(i), "block") for i in range(200)),
    )
    job = BlockListTracker(workspace).run(
        read_table_stream(spark, inbox.path, "block_events")
    )
    files_per_bucket = Counter(
        file.parent for file in Path(job.tables.path).rglob("*.parquet")
    )
    assert list(files_per_bucket.values()) == [1] * (2 * job.changes.buckets)
    assert job.periods().count() == 200


def test_handles_null_ids_duplicates_and_batches_without_valid_events(
    spark, inbox, workspace
):
    job = BlockListTracker(workspace)
    invalid_events = [
        make_block_event(None, "bo", "block"),
        make_block_event("ann", None, "block"),
        make_block_event("ann", "bo", None),
    ]
    duplicate_events = 2 * events(
        [make_block_event("", "", "block", 1), make_block_event("", "", "unblock", 2)],
        10,
    )
    for rows in (events(invalid_events), duplicate_events, []):
        inbox.add("block_events", rows)
        job.run(read_table_stream(spark, inbox.path, "block_events"))
    assert_same_rows(job.periods(), [("", "", 10, at(1), 11, at(2))])
    expected_df = chat.build_block_periods(
        read_table(spark, inbox.path, "block_events")
    )
    assert_same_rows(job.periods(), expected_df.select(job.periods().columns))
