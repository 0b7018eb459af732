"""Tests for stored tables, topics, the data lake and the Kafka adapter."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from stallflow.sources.database import read_database_table
from stallflow.sources.kafka import (
    KafkaConnection,
    KafkaTopics,
    SaslConfig,
    TlsConfig,
    from_kafka_rows,
    to_kafka_rows,
)
from stallflow.sources.lake import LakeTable
from stallflow.sources.scratch import materialize, new_scratch_folder, scratch_scope
from stallflow.sources.stored import UpsertTable
from stallflow.sources.topics import to_producer_records
from tests.support import assert_same_rows, at, events, frame, collect_values

SECONDS_PER_DAY = 86_400


def test_failed_write_leaves_previous_version_readable(spark, workspace):
    workspace.save("numbers", spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        workspace.save(
            "numbers",
            spark.range(9).select(
                expr("if(id = 8, raise_error('disk full'), id) AS id")
            ),
        )
    assert_same_rows(workspace.load("numbers"), [(0,), (1,)])
    workspace.save("numbers", spark.range(1))
    assert_same_rows(workspace.load("numbers"), [(0,)])


def test_partition_values_are_listed_verbatim(workspace):
    values = ["", "10", "9", "a b, c", "a%2Fb=", "line\nbreak", "товары"]
    folder = workspace.tables / "listed"
    assert (
        folder.partition_values("day") == folder.create().partition_values("day") == []
    )
    for name in ["_staging", "days=1", *(f"day={value}" for value in values)]:
        (folder / name).create()
    assert folder.partition_values("day") == values


def test_upsert_handles_replays_and_compaction(spark, workspace):
    table = UpsertTable(
        workspace.tables / "prices", "key string, price int", ["key"], fan_in=3
    )
    assert table.read().isEmpty()
    for batch_id, row in [
        (0, ("a", 1)),
        (1, ("b", 2)),
        (1, ("b", 99)),
        (2, ("a", None)),
        (3, ("c", 4)),
    ]:
        table.upsert(frame(spark, "key string, price int", [row]), batch_id)
    assert_same_rows(table.read(), [("a", None), ("b", 2), ("c", 4)])
    assert_same_rows(table.read(through=1), [("a", 1), ("b", 2)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot=0_2",
        "batch=3",
    }


def test_publish_preserves_partition_and_order_per_key_across_commits(spark, workspace):
    for commit, first_seq in (("first", 10), ("second", 20), ("first", 30)):
        messages_df = frame(
            spark,
            "chat_messages",
            events(({"message_id": key} for key in "abab"), first_seq)[::-1],
        )
        workspace.topics.publish(
            to_producer_records(messages_df, "odd/name=", "message_id", "content"),
            commit,
        )
    topic_df = workspace.topics.read("odd/name=")
    assert topic_df.select("partition_id", "record_offset").distinct().count() == 8
    key_records = collect_values(
        topic_df.filter("record_key = 'a'"),
        "partition_id",
        "ts",
        order_by="record_offset",
    )
    assert key_records == [
        (key_records[0][0], at(seconds)) for seconds in (10, 12, 20, 22)
    ]


def test_unordered_records_get_consecutive_offsets(spark, workspace):
    numbers_df = spark.range(0, 60, 1, 5).selectExpr(
        "string(id % 3) AS key", "string(id) AS value", "now() AS ts"
    )
    workspace.topics.publish(
        to_producer_records(numbers_df, "numbers", "key", "value", order=None), "only"
    )
    topic_df = workspace.topics.read("numbers").selectExpr(
        "*", "int(string(record_value)) AS seq"
    )
    positions = collect_values(topic_df, "partition_id", "record_offset")
    partitions = [partition for partition, _ in positions]
    assert [offset for _, offset in positions] == [
        partitions[:i].count(partitions[i]) for i in range(60)
    ]


def test_lake_read_applies_latest_schema_and_prunes_date_partitions(spark, workspace):
    lake = LakeTable(
        workspace.lake / "products",
        "ts timestamp, stock struct<available: int, reserved: int>",
        2,
    )
    old_rows = [(at(-SECONDS_PER_DAY - 1), "gone", {"available": 1})] + [
        (at(-1), "gone", {"available": 2})
    ] * 5
    lake.append(
        frame(
            spark, "ts timestamp, sku string, stock struct<available: int>", old_rows
        ),
        "older",
    )
    for _ in range(2):
        lake.append(
            frame(spark, lake.schema, [(at(0), {"available": 3, "reserved": 4})]),
            "newer",
        )
    assert (
        len(list(Path(lake.folder.path).glob("year=2024/month=12/day=31/*/*.parquet")))
        >= 3
    )

    # Corrupt this partition so the read fails unless it is pruned.
    next(
        Path(lake.folder.path).glob("year=2024/month=12/day=30/*/*.parquet")
    ).write_text("not Parquet")
    result_df = lake.read(first_day=date(2024, 12, 31)).select("day", "stock.*")
    assert_same_rows(result_df, [(31, 2, None)] * 5 + [(1, 3, 4)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        files = [
            Path(urlparse(file).path) for file in materialize(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_jdbc_read_is_partitioned_by_key_range():
    session = Mock()
    session.read.jdbc.return_value.first.return_value = (5, 90)
    read_database_table(session, "jdbc:example", "orders", "id", {}, connections=4)
    session.read.jdbc.assert_called_with(
        "jdbc:example", "orders", "id", 5, 91, 4, properties={}
    )


def test_connection_options(spark):
    # The host and passwords are dummy test values.
    tls = TlsConfig("trust.jks", "made-up")
    sasl = SaslConfig("reader", 'made"up')
    protocols = [
        KafkaConnection("broker:9092", *security).options()["kafka.security.protocol"]
        for security in ((), (tls,), (None, sasl), (tls, sasl))
    ]
    assert protocols == ["PLAINTEXT", "SSL", "SASL_PLAINTEXT", "SASL_SSL"]
    connection = KafkaConnection("broker:9092", tls, sasl)
    options = KafkaTopics(spark, connection, "audit", "latest", 10).stream_options()
    assert options["kafka.sasl.jaas.config"].endswith(
        'ScramLoginModule required username="reader" password="made\\"up";'
    )
    assert (
        options["kafka.group.id"],
        options["startingOffsets"],
        options["maxOffsetsPerTrigger"],
    ) == ("audit", "latest", "10")
    assert "kafka.ssl.keystore.type" not in options
    assert "made" not in repr(connection)


def test_converts_records_to_and_from_kafka_connector_schema(spark):
    message_df = frame(
        spark, "chat_messages", events([{"message_id": "k", "content": "v"}])
    )
    sent_df = to_kafka_rows(
        to_producer_records(message_df, "t", "message_id", "content", headers=["seq"]),
        "c-1",
    )
    assert_same_rows(
        sent_df, [("t", None, b"k", b"v", [("seq", b"1"), ("commit", b"c-1")])]
    )
    received_df = sent_df.selectExpr(
        *(
            "topic",
            "key",
            "value",
            "2 AS partition",
            "7 AS offset",
            "timestamp_millis(-1) AS timestamp",
        ),
        *(
            "-1 AS timestampType",
            "array_append(headers, struct('seq' AS key, binary('2') AS value)) AS headers",
        ),
    )
    assert_same_rows(
        from_kafka_rows(received_df),
        [("t", 2, 7, None, 0, b"k", b"v", [("seq", "2"), ("commit", "c-1")])],
    )
