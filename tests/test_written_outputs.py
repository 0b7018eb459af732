"""Tests for job side outputs and columns with job-assigned values."""

import json
from collections import defaultdict

from stallflow.operators.cdc import get_state_at_lsn
from stallflow.operators.decoding import with_search
from stallflow.plans import cdc, recommendations, search, topics
from stallflow.schemas import ORDER_SCHEMA, POSITION_COLUMNS
from stallflow.sources.tables import make_table_loader
from stallflow.sources.topics import with_json_fields
from stallflow.streaming.consumers import RequestConsumer
from stallflow.streaming.search import CategoryTable, SearchFeed
from stallflow.streaming.stores import LakeSink, CdcReplica
from tests.brute_force import cdc as cdc_model
from tests.brute_force import clients as client_model
from tests.brute_force import topics as topic_model
from tests.support import assert_same_rows, at, events, collect_rows, collect_values


def test_both_search_types_round_trip_through_shared_topic(spark, tables, workspace):
    accepted = collect_rows(
        search.search_intake(spark, tables.path, workspace).filter(
            "status = 'accepted'"
        )
    )
    recommendations.keyword_search_intake(spark, tables.path, workspace)
    assert len({row["message_id"] for row in accepted}) == len(accepted)

    topic_df = with_search(
        workspace.topics.read("client-searches").dropDuplicates(POSITION_COLUMNS)
    )
    sent = [
        (row["id_client"], [row["word_search"]], row["message_id"]) for row in accepted
    ]
    sent += [
        (client, words, None)
        for _, _, client, words, *_ in client_model.keyword_search_intake(tables)
        if words
    ]
    client_keyed_df = topic_df.filter("string(record_key) = decoded.client_id")
    assert_same_rows(
        client_keyed_df.select(
            "decoded.client_id", "decoded.search_words", "decoded.message_id"
        ),
        sent,
    )


def test_batch_emits_only_changed_categories(spark, inbox, workspace):
    inbox.add(
        "product_events",
        events(
            [{"category": "Toys", "name": "B"}, {"category": "Home", "name": "C"}], 5
        ),
    )
    search.category_table_stream(spark, inbox.path, workspace)
    inbox.add(
        "product_events", events([{"category": "Toys", "name": "A", "ts": at(0)}], 7)
    )
    search.category_table_stream(spark, inbox.path, workspace)
    job = CategoryTable(workspace)
    assert_same_rows(job.changes(1), [("Toys", 2, ["A", "B"], "A, B")])
    assert_same_rows(
        job.pages.read_batch(1).select("category", "listed.name"), [("Toys", ["A"])]
    )
    assert_same_rows(
        job.table().select("category", "product_count"), [("Toys", 2), ("Home", 1)]
    )


def test_late_arriving_products_do_not_change_earlier_search_results(
    spark, inbox, workspace, either_size
):
    request = {"id_client": "ann", "word_search": "Toys", "ts": at(9)}
    for seq, (name, seconds) in enumerate([("B", 5), ("A", -9000)]):
        inbox.add(
            "product_events",
            events([{"category": "Toys", "name": name, "ts": at(seconds)}], seq),
        )
        inbox.add("search_requests", events([request], seq))
        feed_df = search.search_feed_stream(spark, inbox.path, workspace)
    assert collect_values(
        feed_df, "total_products", "newest_product", "csv_length"
    ) == [(1, "B", 1), (2, "B", 4)]
    job = SearchFeed(workspace, make_table_loader(spark, inbox.path, "product_events"))
    assert collect_values(job.lists_of("ann"), "products_in_category") == ["B", "A, B"]


def test_only_changed_recommendation_lists_are_published(spark, inbox, workspace):
    inbox.add(
        "product_events",
        events(
            [{"name": "Lamp", "description": "warm light", "tags": ["a", "b", None]}]
        ),
    )
    for first_seq, words in (
        (1, {"ann": "light", "bob": "light"}),
        (3, {"ann": "WARM", "bob": "unknown"}),
    ):
        requests = (
            {"endpoint": "/search", "body_client_id": client, "search_words": [word]}
            for client, word in words.items()
        )
        inbox.add("api_requests", events(requests, first_seq))
        recommendations.recommendations_stream(spark, inbox.path, workspace)
    published_df = with_json_fields(
        workspace.topics.read("client-recommendations"),
        "client_id string, match_count bigint",
    )
    assert_same_rows(
        published_df.select("client_id", "match_count"),
        [("ann", 3), ("bob", 3), ("ann", 6)],
    )


def test_every_recommendation_request_is_either_served_or_reported(
    spark, tables, workspace
):
    served_df = (
        recommendations.recommendation_serving(spark, tables.path, workspace)
        .select("seq")
        .distinct()
    )
    unserved_df = workspace.load("unserved_requests")
    request_seqs = [
        (row["seq"],)
        for row in tables.rows("api_requests")
        if row["endpoint"] == "/recommendations"
    ]
    assert_same_rows(served_df.union(unserved_df.select("seq")), request_seqs)
    assert set(collect_values(unserved_df, "reason")) == {
        "no_client",
        "limit_out_of_range",
        "no_data",
    }


def test_mirrored_records_get_unique_offsets_in_source_order(spark, tables):
    mirrored_df = topics.topic_mirror(
        spark, tables.path, allow=["shop-.*", "connect-status"], alias="east"
    )
    offsets_by_partition = defaultdict(list)
    for *partition, offset in collect_values(
        mirrored_df, "topic", "partition_id", "target_offset", order_by="source_offset"
    ):
        offsets_by_partition[tuple(partition)].append(offset)
    assert {topic for topic, _ in offsets_by_partition} == {
        "east.shop-clear",
        "east.shop-clear-retry",
    }
    assert all(
        offsets == sorted(set(offsets)) for offsets in offsets_by_partition.values()
    )


def test_rekeyed_topics_are_copartitioned(spark, tables):
    assignments = collect_rows(
        topics.topic_rekey(spark, tables.path)
        .select("new_key", "new_partition")
        .dropna()
        .distinct()
    )
    assert len(assignments) == len({row["new_key"] for row in assignments})
    assert len({row["new_partition"] for row in assignments}) > 1


def test_dead_letters_preserve_raw_bytes(spark, tables, workspace):
    topics.request_consumer_stream(spark, tables.path, workspace)
    outcomes = zip(
        topic_model.records(tables, "requests"),
        topic_model.request_consumer_stream(tables),
    )
    failed = [
        (record["record_offset"], record["record_value"])
        for record, result in outcomes
        if result[2] != "processed"
    ]
    assert_same_rows(
        RequestConsumer(workspace)
        .dead_letters.read()
        .select("record_offset", "record_value"),
        failed,
    )


def test_every_record_is_written_within_file_row_limit_or_quarantined(
    spark, tables, workspace
):
    daily_stats = collect_rows(
        topics.lake_landing_stream(spark, tables.path, workspace, records_per_file=20)
    )
    assert all(stats["files"] * 20 >= stats["records"] for stats in daily_stats)
    job = LakeSink(workspace)
    output_dfs = [job.quarantine.read(), *(table.read() for table in job.lake.values())]
    stored_positions = [
        row for df in output_dfs for row in collect_rows(df.select(*POSITION_COLUMNS))
    ]
    assert_same_rows(
        stored_positions,
        map(topic_model.position, topic_model.records(tables, *job.lake)),
    )


def test_cdc_replica_quarantines_invalid_records(spark, tables, workspace):
    cdc.cdc_replica_stream(spark, tables.path, workspace)
    quarantine_df = CdcReplica(
        workspace, "customers.public.orders", ORDER_SCHEMA
    ).quarantine.read()
    assert_same_rows(
        quarantine_df.select(*POSITION_COLUMNS), cdc_model.changes(tables, "orders")[2]
    )


def test_cdc_history_final_state_matches_replica(spark, tables):
    final_state_df = get_state_at_lsn(
        cdc.cdc_order_history(spark, tables.path), lsn=2**63 - 1
    )
    assert_same_rows(
        final_state_df.select("id", "from_lsn"),
        [(row[0], row[-1]) for row in cdc_model.cdc_replica_stream(tables)],
    )


def test_cdc_snapshot_serializes_null_fields_and_can_be_replicated(
    spark, tables, workspace
):
    cdc.cdc_snapshot(
        spark, tables.path, workspace, keys={"customer": "c_custkey"}, topic_prefix="db"
    )
    sent = [
        json.loads(row["record_value"])
        for row in collect_rows(workspace.topics.read_matching(".*"))
    ]
    assert {(event["before"], *event["after"]) for event in sent} == {
        (None, *tables.arrow("customer").column_names)
    }
    replica = CdcReplica(
        workspace,
        "db.customer",
        "c_custkey bigint, c_name string, c_acctbal double",
        key="c_custkey",
    )
    replica_df = replica.run(workspace.topics.stream("db.customer")).rows().drop("lsn")
    assert_same_rows(
        replica_df, tables.arrow("customer").select(replica_df.columns).to_pylist()
    )
