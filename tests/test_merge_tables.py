"""Tests for merge-on-read tables and their tiered snapshot compaction."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallflow.sources.stored import MergeTable
from tests.support import assert_same_rows, frame, power_cut

COUNTER = "key string, n bigint"


def counters(workspace, fan_in: int) -> MergeTable:
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergeTable(workspace.tables / "counters", COUNTER, sum_by_key, fan_in)


def get_scanned_folders(df: DataFrame) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def test_batches_are_compacted_only_when_tier_is_full(spark, workspace):
    table = counters(workspace, fan_in=3)
    for batch_id in range(0, 100, 10):
        table.upsert(
            frame(spark, COUNTER, [(None, 1), (f"only in {batch_id}", batch_id)]),
            batch_id,
        )

    assert table.folder.partition_values("snapshot") == ["0_20", "0_80", "30_50"]
    assert get_scanned_folders(table.read()) == {"snapshot=0_80", "batch=90"}
    assert get_scanned_folders(table.read(75)) == {
        "snapshot=0_20",
        "snapshot=30_50",
        "batch=60",
        "batch=70",
    }
    assert get_scanned_folders(table.read(40)) == {
        "snapshot=0_20",
        "batch=30",
        "batch=40",
    }
    assert table.read(-1).isEmpty()
    for max_batch_id in (0, 20, 40, 75, 80, 90):
        batch_ids = range(0, max_batch_id + 1, 10)
        assert_same_rows(
            table.read(max_batch_id),
            [(None, len(batch_ids)), *((f"only in {n}", n) for n in batch_ids)],
        )


@pytest.mark.parametrize("writes", [1, 2])
def test_crash_around_compaction_does_not_lose_or_duplicate_rows(
    spark, workspace, writes
):
    increment_df = frame(spark, COUNTER, [("a", 1)])
    counters(workspace, fan_in=2).upsert(increment_df, 0)
    with power_cut(after_writes=writes):
        counters(workspace, fan_in=2).upsert(increment_df, 1)
    table = counters(workspace, fan_in=2)
    assert_same_rows(table.read(), [("a", 2)])
    for batch_id in (1, 2):
        table.upsert(increment_df, batch_id)
    assert_same_rows(table.read(), [("a", 3)])
    assert get_scanned_folders(table.read()) == {"snapshot=0_1", "batch=2"}


def test_table_resumes_from_full_snapshot_without_source_batches(spark, workspace):
    table = counters(workspace, fan_in=2)
    for last_batch_id in (16, 32):
        table.folder.write_once(
            f"snapshot={last_batch_id}", frame(spark, COUNTER, [("a", last_batch_id)])
        )
    assert_same_rows(table.read(), [("a", 32)])
    table.upsert(frame(spark, COUNTER, [("a", 1)]), 33)
    assert_same_rows(table.read(), [("a", 33)])
    assert_same_rows(table.read(20), [("a", 16)])
