"""Tests for hash-bucketed tables and for the CDC replica and n-gram index built on them."""

import json
import re
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stallflow.sources.bucketed import BucketedTable
from stallflow.sources.substring_index import SubstringIndex
from stallflow.streaming.stores import CdcReplica
from tests.support import assert_same_rows, at, frame, power_cut

COUNTER = "key string, n bigint"


def counters(workspace, **options) -> BucketedTable:
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return BucketedTable(
        workspace.tables / "counters", COUNTER, ["key"], sum_by_key, **options
    )


def get_scanned_segments(df: DataFrame) -> set[str]:
    return {
        match[1]
        for file in df.inputFiles()
        if (match := re.search(r"/buckets=\d+/(.*)/bucket=", file))
    }


def test_compacts_only_changed_buckets_and_prunes_buckets_on_read(
    spark, workspace, as_if_huge
):
    table = counters(workspace, buckets=64, fan_in=2)
    table.append(frame(spark, COUNTER, [("busy", 1), ("quiet", 7), (None, 3)]), 0)
    for batch_id in (1, 2, 2, 3, 4):
        table.append(frame(spark, COUNTER, [("busy", 1)]), batch_id)

    reopened = counters(workspace, buckets=5)
    hot_key_df, cold_key_df = (
        frame(spark, "key string", [(key,)]) for key in ("busy", "quiet")
    )
    assert get_scanned_segments(reopened.read(only=hot_key_df)) == {
        "combined=3/level=2",
        "batch=4",
    }
    assert get_scanned_segments(reopened.read(2, only=hot_key_df)) == {
        "combined=1/level=1",
        "batch=2",
    }
    assert get_scanned_segments(reopened.read(only=cold_key_df)) == {"batch=0"}
    assert_same_rows(reopened.read(), [("busy", 5), ("quiet", 7), (None, 3)])
    assert_same_rows(reopened.read(2, only=hot_key_df), [("busy", 3)])


@pytest.mark.parametrize("writes", [1, 2])
def test_crash_around_compaction_does_not_lose_or_duplicate_rows(
    spark, workspace, writes
):
    table = counters(workspace, fan_in=2)
    increment_df = frame(spark, COUNTER, [("a", 1)])
    assert table.read().isEmpty() and table.append(increment_df.limit(0), 0).isEmpty()
    table.append(increment_df, 1)
    with power_cut(after_writes=writes):
        table.append(increment_df, 2)
    assert_same_rows(table.read(), [("a", 2)])
    table.append(increment_df, 2)
    assert_same_rows(table.read(), [("a", 2)])
    assert get_scanned_segments(table.read()) == {"combined=2/level=1"}


def test_replica_key_lookup_respects_truncates(spark, workspace, as_if_huge):
    replica = CdcReplica(workspace, "db.items", "id bigint")
    for lsn, (op, key) in enumerate([("c", 1), ("t", None), ("c", 2), ("c", 3)]):
        event = json.dumps({"op": op, "after": {"id": key}, "source": {"lsn": lsn}})
        replica.process(
            frame(spark, "cdc_records", [("db.items", 0, lsn, at(0), None, event)]), lsn
        )
    assert_same_rows(
        replica.rows_with(frame(spark, "id int", [(1,), (2,), (9,)])), [(2, 2)]
    )


def test_substring_index_returns_all_matches_with_few_false_positives(
    spark, workspace, either_size
):
    random = Random(0)
    schema = "seq bigint, text string"
    texts = [
        "".join(random.choices("abcdeё😀.\n  ", k=random.randrange(40)))
        for _ in range(300)
    ] + [None, "x"]
    index = SubstringIndex(workspace.tables / "index", schema, col("text"))
    for batch_id in range(2):
        index.add(frame(spark, schema, list(enumerate(texts))[batch_id::2]), batch_id)

    search_terms = ["x", "ab😀", "c.\ne", "e dёd a", "abcabc", "zz"]
    candidates = {
        row.seq
        for row in index.candidates(
            frame(spark, "needle string", zip(search_terms))
        ).collect()
    }
    matches = {
        seq
        for seq, text in enumerate(texts)
        if any(term in (text or "") for term in search_terms)
    }
    assert len(matches) > 2 and matches <= candidates and len(candidates) < 20
