"""Tests that the client feed stages avoid redundant computation, using synthetic records."""

import pytest
from pyspark.sql.functions import bitmap_construct_agg

from stallflow.operators import intake
from stallflow.operators.topic_logs import (
    OFFSET_BLOCK_COLUMNS,
    offset_bit,
    offset_block,
)
from stallflow.settings import SMALL_INPUT_BYTES
from stallflow.sources.tables import read_table
from stallflow.streaming.client_feed import CategoryChangelogPublisher, FeedPublisher
from stallflow.streaming.routing import TopicMirror
from tests.support import assert_same_rows, at, events, frame, spark_settings


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("copies", [0, 1])
def test_mirror_shuffles_large_batch_only_if_it_has_duplicates(
    spark, inbox, workspace, copies
):
    records = [
        ("shop", offset % 2, offset, at(0), 1, None, b"same") for offset in range(6)
    ]
    plans = []

    class PlanCapturingMirror(TopicMirror):
        def consume(self, records, batch_id):
            plans.append(get_optimized_plan(records))
            super().consume(records, batch_id)

    inbox.add("topic_records", records + records[:copies])
    mirror = PlanCapturingMirror(workspace, ["shop"])
    with spark_settings(spark, {SMALL_INPUT_BYTES.name: 0}):
        for batch_id in (0, 0, 1):
            mirror.process(read_table(spark, inbox.path, "topic_records"), batch_id)
    assert_same_rows(mirror.mirrored().select("source_offset"), list(zip(range(6))))
    assert ("Aggregate" in plans[0]) == bool(copies)


def test_each_search_field_is_trimmed_once(spark, inbox):
    requests = [(" ann\t", "\xa0lamp "), (None, "lamp"), ("bo", " ")]
    inbox.add(
        "search_requests",
        events({"id_client": client, "word_search": term} for client, term in requests),
    )
    validated = intake.validate_searches(
        read_table(spark, inbox.path, "search_requests")
    )
    expected = [
        ("accepted", "ann", "lamp"),
        ("no_client", None, None),
        ("no_term", None, None),
    ]
    assert_same_rows(validated.select("status", "id_client", "word_search"), expected)
    assert (
        get_optimized_plan(intake.build_search_records(validated, "searches")).count(
            "trim("
        )
        == 2
    )


def test_mirror_scans_large_batch_only_to_record_offsets_and_copy_records(
    spark, inbox, workspace
):
    inbox.add(
        "topic_records",
        [("shop", 0, offset, None, 0, None, None) for offset in range(6)],
    )
    records_df = read_table(spark, inbox.path, "topic_records")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with spark_settings(spark, {SMALL_INPUT_BYTES.name: 0}):
        TopicMirror(workspace, ["shop"]).process(
            records_df.mapInArrow(count_rows, records_df.schema), 0
        )
    assert rows_read.value == 2 * 6


def test_mirror_deduplicates_when_offsets_were_recorded_without_batch_size(
    spark, inbox, workspace
):
    inbox.add("topic_records", 2 * [("shop", 0, 7, at(0), 1, None, b"same")])
    records_df = read_table(spark, inbox.path, "topic_records")
    mirror = TopicMirror(workspace, ["shop"])
    blocks = records_df.select("*", offset_block()).groupBy(*OFFSET_BLOCK_COLUMNS)
    bitmaps = blocks.agg(bitmap_construct_agg(offset_bit()).alias("consumed"))
    (mirror.tables / "consumed_offsets").write_once("batch=0", bitmaps)
    with spark_settings(spark, {SMALL_INPUT_BYTES.name: 0}):
        mirror.process(records_df, 0)
    assert_same_rows(mirror.mirrored().select("source_offset"), [(7,)])


def test_feed_gets_search_time_range_without_file_scan(spark, workspace):
    class ScanCheckingChangelog(CategoryChangelogPublisher):
        def gains_for(self, searches):
            assert not searches.inputFiles()
            return super().gains_for(searches)

    changelog = ScanCheckingChangelog(workspace)
    schema = "ts timestamp, file_path string, item_no int, category string, name string"
    products = [
        (at(time), "a.json", 0, "lamps", name)
        for time, name in ((-9000, "old"), (10, None), (8000, "new"))
    ]
    changelog.process(frame(spark, schema, products), 0)
    feed = FeedPublisher(workspace, changelog)
    searches = [
        *2 * [(1, at(10), "ann", "lamps")],
        (2, at(8000), "ann", "lamps"),
        (3, at(20), "bo", None),
    ]
    for batch_id, rows in enumerate([[], searches]):
        feed.process(
            frame(
                spark,
                "seq bigint, ts timestamp, client_id string, search_term string",
                rows,
            ),
            batch_id,
        )
    served = feed.serve(at(9000)).select("seq", "total_products", "newest_product")
    assert_same_rows(
        served, [(1, 2, "old"), (1, 2, "old"), (2, 3, "new"), (3, None, None)]
    )
