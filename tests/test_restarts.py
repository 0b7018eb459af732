"""Tests that incremental jobs produce the same result when input is split into batches and they crash mid-batch."""

from random import Random

import pytest

from stallflow.plans import topics
from stallflow.sources.topics import with_json_fields
from stallflow.streaming.stores import ProductCatalog
from tests.expected import JOBS, assert_job_result
from tests.support import BASE_TIME, Tables, assert_same_rows, power_cut, collect_rows

STREAMED_TABLES = {
    "alert_hold_stream": "bean_samples",
    "block_periods_stream": "block_events",
    "category_table_stream": "product_events",
    "cdc_replica_stream": "cdc_records",
    "chat_moderation_stream": "chat_messages",
    "client_sessions_stream": "api_requests",
    "lake_landing_stream": "topic_records",
    "moderation_stats_stream": "product_events",
    "product_gate_stream": "product_events",
    "recommendations_stream": "api_requests",
    "request_consumer_stream": "topic_records",
    "search_feed_stream": "search_requests",
    "search_index_stream": "topic_records",
    "topic_fanout_fanin": "chat_messages",
    "topic_mirror": "topic_records",
    "topic_rekey": "topic_records",
    "topic_traffic_stream": "topic_records",
    "word_commands_to_gate": "product_events",
}


def symlink_static_tables(source: Tables, inbox: Tables, streamed_table: str) -> None:
    inbox.folder.mkdir()
    for table in source.folder.glob("*.parquet"):
        if table.stem != streamed_table:
            (inbox.folder / table.name).symlink_to(table)


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_job_recovers_from_crash_with_out_of_order_input(
    spark, tables, inbox, workspace, name, streamed
):
    """Randomizing the row order makes most rows arrive late and spreads duplicates across batches."""
    symlink_static_tables(tables, inbox, streamed)
    rows = Random(0).sample(tables.rows(streamed), k=len(tables.rows(streamed)))
    inbox.add(streamed, rows[0::3])
    JOBS[name](spark, inbox.path, workspace)
    inbox.add(streamed, rows[1::3])
    with power_cut(after_writes=2 if streamed == "topic_records" else 1):
        JOBS[name](spark, inbox.path, workspace)
    inbox.add(streamed, rows[2::3])
    assert_job_result(name, JOBS[name](spark, inbox.path, workspace), tables)


def test_consumer_group_resumes_from_saved_progress_instead_of_start_position(
    spark, tables, inbox, workspace
):
    rows = tables.rows("topic_records")
    inbox.add(
        "topic_records", [row for row in rows if row["ts"] and row["ts"] < BASE_TIME]
    )
    topics.consumer_groups_stream(spark, inbox.path, workspace)
    inbox.add("topic_records", rows)
    resumed = topics.consumer_groups_stream(
        spark, inbox.path, workspace, joined_at=BASE_TIME.replace(year=2030)
    )
    assert_job_result("consumer_groups_stream", resumed, tables)


def test_catalog_upsert_recovers_from_crash_and_is_idempotent(
    spark, tables, inbox, workspace
):
    rows = sorted(tables.rows("product_events"), key=lambda row: row["seq"])
    inbox.add("product_events", rows[:100])
    JOBS["catalog_upsert"](spark, inbox.path, workspace, batches=1)
    entries_before_crash = collect_rows(ProductCatalog(workspace).entries.read())
    inbox.add("product_events", rows[100:-50])
    with power_cut(after_writes=1):
        JOBS["catalog_upsert"](spark, inbox.path, workspace, batches=1)
    assert_same_rows(ProductCatalog(workspace).entries.read(), entries_before_crash)

    inbox.add("product_events", rows[-50:])
    for _ in range(2):
        assert_job_result(
            "catalog_upsert",
            JOBS["catalog_upsert"](spark, inbox.path, workspace),
            tables,
        )
    null_key_seqs = [
        (row["seq"],) for row in rows if None in (row["store_id"], row["product_id"])
    ]
    assert_same_rows(
        ProductCatalog(workspace).quarantine.read().select("seq"), null_key_seqs
    )


def test_alerting_rerun_does_not_duplicate_notifications(spark, tables, workspace):
    JOBS["replication_alerting"](spark, tables.path, workspace)
    assert_job_result(
        "replication_alerting",
        JOBS["replication_alerting"](spark, tables.path, workspace),
        tables,
    )


def test_lake_recommender_ingests_and_publishes_exactly_once(spark, tables, workspace):
    with power_cut(after_writes=3):
        JOBS["lake_recommender"](spark, tables.path, workspace)
    for _ in range(2):
        result = JOBS["lake_recommender"](spark, tables.path, workspace)
    assert_job_result("lake_recommender", result, tables)
    published = with_json_fields(
        workspace.topics.read("client-recommendations"), "rank int, match_count bigint"
    )
    assert_same_rows(
        published.selectExpr("string(record_key) AS client_id", "rank", "match_count"),
        result.select("client_id", "rank", "match_count"),
    )
