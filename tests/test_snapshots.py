"""Tests for chunked incremental snapshots of a table with concurrent changes."""

import json

import pytest

from stallflow.sources.topics import get_header
from stallflow.streaming.snapshots import (
    CapturedTable,
    SnapshotChunk,
    IncrementalSnapshot,
)
from tests.support import assert_same_rows, at, frame, power_cut

ITEM_SCHEMA = "id bigint, name string"


def make_change_log(spark, *changes: tuple):
    def make_cdc_event(
        lsn: int, op: str, key: int | None, name: str | None = None
    ) -> str:
        row = {"before" if op == "d" else "after": {"id": key, "name": name}}
        return json.dumps({**row, "op": op, "source": {"lsn": lsn}})

    records = [
        ("db.items", 0, offset, at(0), None, make_cdc_event(*change))
        for offset, change in enumerate(changes)
    ]
    return frame(spark, "cdc_records", records)


def chunk(
    spark, chunk_id: int, low_watermark: int, high_watermark: int, *rows: tuple
) -> SnapshotChunk:
    return SnapshotChunk(
        chunk_id,
        low_watermark,
        high_watermark,
        {"items": frame(spark, ITEM_SCHEMA, rows)},
    )


def make_incremental_snapshot(workspace) -> IncrementalSnapshot:
    return IncrementalSnapshot(
        workspace,
        [CapturedTable("items", ITEM_SCHEMA)],
        start_lsn=10,
        source_prefix="db",
    )


@pytest.mark.parametrize("writes", [1, 2])
def test_concurrent_changes_are_not_lost_or_overwritten_after_crash(
    spark, workspace, writes
):
    changes = [
        (9, "c", 1, "old"),
        (11, "u", 1, "new"),
        (12, "d", 2),
        (12, "d", 2),
        (25, "u", 3, "later"),
    ]
    first_chunk = chunk(spark, 0, 10, 20, (1, "old"), (2, "deleted"), (3, "kept"))
    with power_cut(after_writes=writes):
        make_incremental_snapshot(workspace).run(
            [first_chunk], make_change_log(spark, *changes)
        )

    # The first chunk is reread at a later LSN and resubmitted, and one change arrives in the log out of order.
    chunks = [
        chunk(spark, 0, 30, 30, (1, "new"), (3, "later")),
        chunk(spark, 1, 30, 40, (4, None)),
    ]
    log = make_change_log(spark, *changes, (50, "c", 6, "last"))
    job = (
        make_incremental_snapshot(workspace)
        .run(chunks, log)
        .run(chunks, log.union(make_change_log(spark, (15, "c", 5, "slow"))))
    )
    assert_same_rows(
        job.rebuilt("items").drop("lsn"),
        [(1, "new"), (3, "later"), (4, None), (5, "slow"), (6, "last")],
    )
    assert_same_rows(
        job.log_of("items").groupBy(get_header("origin")).count(),
        [("snapshot", 2), ("log", 5)],
    )


def test_truncate_between_watermarks_invalidates_chunk(spark, workspace):
    log = make_change_log(spark, (15, "t", None), (16, "c", 2, "after"))
    job = (
        make_incremental_snapshot(workspace)
        .run([chunk(spark, 0, 10, 20, (1, "before"))], log)
        .run([], log)
    )
    assert_same_rows(job.rebuilt("items"), [(2, "after", 16)])
    assert job.log_of("items").count() == 2
    with pytest.raises(ValueError, match="marks of chunk 1"):
        job.run([chunk(spark, 1, 5, 20)], log)
