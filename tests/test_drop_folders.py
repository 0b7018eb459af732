"""Tests for publishing from on-disk drop folders, using synthetic files, some deliberately malformed."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from stallflow import Workspace
from stallflow.operators.shop_files import audit
from stallflow.sources.drop_folder import DropFolder
from stallflow.sources.folder import Folder
from stallflow.sources.tables import make_table_loader, read_table_stream
from stallflow.streaming.client_feed import run_shop_feed_pipeline
from stallflow.streaming.files import (
    CsvPublisher,
    ShopPublisher,
    run_shop_index_pipeline,
)
from stallflow.streaming.moderation import RawProductFilter
from stallflow.streaming.search import SearchIngestion
from tests.brute_force import shop_files as model
from tests.support import (
    assert_same_rows,
    at,
    events,
    power_cut,
    collect_rows,
    spark_settings,
)


@pytest.fixture
def shop(tmp_path):
    folder = tmp_path / "drop zone" / "shop"
    folder.mkdir(parents=True)
    return folder


def drop(
    folder: Path, file_name: str, *product_ids: str, description: str = "fine"
) -> None:
    (folder / file_name).write_text(
        json.dumps(
            [{"product_id": key, "description": description} for key in product_ids]
        )
    )


def list_files(folder: Path) -> set[str]:
    return {
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    }


def read_published_keys(workspace: Workspace) -> list[str]:
    return sorted(
        row["record_key"].decode()
        for row in collect_rows(workspace.topics.read("shop-raw"))
    )


def test_publishes_repaired_products_and_preserves_other_fields(
    tables, shop, workspace
):
    for file, status, _ in model.audit_files(tables):
        if status != "ignored":
            (shop.parent / file["file_path"]).write_bytes(file["content"].encode())
    ShopPublisher(workspace, str(shop), now=at(6 * 86_400)).publish_folder()
    published = {
        tuple(value for _, value in row["headers"]): (
            row["record_key"].decode(),
            json.loads(row["record_value"]),
        )
        for row in collect_rows(workspace.topics.read("shop-raw"))
    }
    assert published == {
        (file["file_path"], str(item_no)): (
            model.record_key(product),
            model.repair_product(product),
        )
        for file, item_no, product in model.products(tables)
    }


def test_archives_only_published_files_and_reruns_incrementally(shop, workspace):
    drop(shop, "a.json", "1", "2")
    drop(shop, "old_done.json", "9")
    drop(shop, "note.txt", "9")
    (shop / "cut.json").write_text('[{"product_id": "3"')
    (shop / "latin.json").write_bytes(b'{"name": "\xe9"}')
    publisher = ShopPublisher(
        workspace, str(shop), processed_suffix="_done"
    ).publish_folder()
    assert list_files(shop) == {
        "processed/a_done.json",
        "old_done.json",
        "note.txt",
        "cut.json",
        "latin.json",
    }
    assert_same_rows(
        publisher.invalid_files().select("file_name"), [("cut.json",), ("latin.json",)]
    )

    drop(shop, "cut.json", "3")
    drop(shop, "a.json", "4")
    publisher.publish_folder().publish_folder()
    assert read_published_keys(workspace) == ["1", "2", "3", "4"]
    archived = [
        ("processed/a_done.json", 2),
        ("processed/a_done_1.json", 1),
        ("processed/cut_done.json", 1),
    ]
    assert_same_rows(
        publisher.manifest.read().select("archived_as", "records_published"), archived
    )
    assert list_files(shop) == {
        "old_done.json",
        "note.txt",
        "latin.json",
        *dict(archived),
    }


@pytest.mark.parametrize("writes", [2, 4])
def test_interrupted_publish_resumes_on_next_run(shop, workspace, writes):
    drop(shop, "a.json", "1", "2")
    with power_cut(after_writes=writes):
        ShopPublisher(workspace, str(shop)).publish_folder()
    assert list_files(shop) == {"a.json"}
    drop(shop, "b.json", "3")
    ShopPublisher(workspace, str(shop)).publish_folder()
    assert read_published_keys(workspace) == ["1", "2", "3"]
    assert list_files(shop) == {
        "processed/a_processed.json",
        "processed/b_processed.json",
    }


def test_watcher_retries_failed_batch_and_ingests_files_with_old_mtime(shop, workspace):
    class FailOncePublisher(ShopPublisher):
        failed = False

        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if not self.failed:
                self.failed = True
                raise ConnectionError("stopped before the checkpoint was written")

    drop(shop, "a.json", "1", "2")
    FailOncePublisher(workspace, str(shop)).watch(every_seconds=None)
    drop(shop, "b.json", "3")
    os.utime(shop / "b.json", (1000, 1000))
    manifest = (
        ShopPublisher(workspace, str(shop)).watch(every_seconds=None).manifest.read()
    )
    assert read_published_keys(workspace) == ["1", "2", "3"]
    assert_same_rows(
        manifest.select("original_file", "records_published"),
        [("a.json", 2), ("b.json", 1)],
    )


def test_partially_uploaded_file_is_published_once_complete(shop, workspace):
    (shop / "slow.json").write_text('[{"product_id": "1"')
    (shop / "zero.json").touch()
    publisher = ShopPublisher(workspace, str(shop)).watch(every_seconds=None)
    assert_same_rows(
        publisher.invalid_files(), [("slow.json", "invalid"), ("zero.json", "invalid")]
    )
    drop(shop, "slow.json", "1")
    assert_same_rows(
        publisher.watch(every_seconds=None).invalid_files(), [("zero.json", "invalid")]
    )
    assert read_published_keys(workspace) == ["1"]


def test_exceeding_variant_limits_does_not_mark_file_invalid(spark):
    product_sql = """concat('{"description":"', repeat('x', size), '"}')"""
    files_df = spark.sql(f"""
        SELECT file_name, concat('[', array_join(array_repeat({product_sql}, copies), ','), ending) AS content
        FROM range(0, 1, 1, 1) LATERAL VIEW inline(array(
            ('many.json', 1000000, 140, ']'), ('long.json', 21000000, 1, ']'),
            ('cut.json', 21000000, 1, ''), ('mixed.json', 21000000, 1, ',"{{}}"]')
        )) AS file_name, size, copies, ending""")
    expected = [
        ("published", 140),
        ("too_large", None),
        ("invalid", None),
        ("invalid", None),
    ]
    assert_same_rows(
        audit(files_df).selectExpr("status", "array_size(items)"), expected
    )


def test_special_file_names_and_subfolders_cause_no_duplicates_or_missed_files(
    shop, workspace
):
    drop(shop, "plain.json", "1")
    for product_id, file_name in enumerate(
        ["copy [1].json", "_b.json", ".c.json", "export 12:30.json"], 2
    ):
        drop(shop, file_name, str(product_id))
    for subfolder in ("day=1", "folder.json"):
        (shop / subfolder).mkdir()
        drop(shop / subfolder, "inner.json", "9")
    publisher = ShopPublisher(workspace, str(shop))
    publisher.batch_bytes = 200_000
    assert len(publisher.watch(every_seconds=None, retries=0).manifest.batches()) == 2
    assert read_published_keys(workspace) == ["1", "2", "3", "4", "5"]


def test_files_are_indexed_exactly_once_despite_failure_between_stages(
    spark, shop, inbox, workspace
):
    inbox.add(
        "word_updates", events([{"word_list": "shop", "action": "ADD", "word": "rod"}])
    )
    load_updates = make_table_loader(spark, inbox.path, "word_updates")
    drop(shop, "a.json", "1", "1")
    drop(shop, "before_the_ban.json", "2", description="a rod")
    drop(shop, "after_the_ban.json", "3", description="a rod")
    os.utime(shop / "before_the_ban.json", (1000, 1000))
    with power_cut(after_writes=5):
        run_shop_index_pipeline(workspace, str(shop), load_updates)
    drop(shop, "b.json", "1")
    documents = run_shop_index_pipeline(
        workspace, str(shop), load_updates
    ).documents.read()
    assert_same_rows(documents.select("product_id"), zip("1112"))
    rejected = RawProductFilter(workspace, load_updates).rejected.read()
    assert_same_rows(
        rejected.select("product_id", "banned_words_found"), [("3", ["rod"])]
    )


def test_feed_preserves_point_in_time_product_lists_across_restarts_and_new_files(
    spark, shop, inbox, workspace
):
    def run_pipeline():
        load_updates = make_table_loader(spark, inbox.path, "word_updates")
        return run_shop_feed_pipeline(
            workspace,
            str(shop),
            load_updates,
            read_table_stream(spark, inbox.path, "search_requests"),
        )

    def add_inputs(
        file_name: str, product_names: list, first_seq: int, *searches: tuple
    ):
        (shop / file_name).write_text(
            json.dumps(
                [
                    {"name": name, "category": "Toys", "description": ""}
                    for name in product_names
                ]
            )
        )
        os.utime(shop / file_name, (0, at(0).timestamp()))
        requests = (
            {"id_client": client, "word_search": "Toys", "ts": at(time)}
            for client, time in searches
        )
        inbox.add("search_requests", events(requests, first_seq))

    inbox.add("word_updates", [])
    add_inputs(
        "b.json",
        ["Ball", None],
        1,
        ("ann", -1),
        ("ann", 0),
        ("bob", -9 * 86_400),
        (" ", 5),
    )
    run_pipeline()
    add_inputs("a.json", ["Ark"], 5, ("ann", 9000), ("ann", 9001))
    with power_cut(after_writes=12):
        run_pipeline()
    feed = run_pipeline()
    served = feed.serve(at(0), limit=3)
    expected_feed = [
        (1, 1, None, None, None),
        (2, 2, 2, "Ball", 4),
        (3, 5, 3, "Ball", 9),
    ]
    assert_same_rows(
        served.select(
            "position", "seq", "total_products", "newest_product", "csv_length"
        ),
        expected_feed,
    )
    expected_products = [(2, "Ball"), (2, None), (5, "Ark"), (5, "Ball"), (5, None)]
    assert_same_rows(
        feed.products_seen(served).select("seq", "name"), expected_products
    )
    assert_same_rows(feed.serve(at(-3 * 86_400), client_id="bob").select("seq"), [(3,)])
    assert_same_rows(
        SearchIngestion(workspace).refused.read(), [(4, at(5), "no_client")]
    )
    assert workspace.topics.read(feed.topic).count() == 5


def test_publishes_valid_csv_rows_once_and_quarantines_invalid_rows(shop, workspace):
    (shop / "a+b [1].csv").write_bytes(
        'id,name\r\n 1 ,"Ёж, ""A""\r\nB"\r\n\r\n2,\n,nobody\n3\n4.5,x\n'.encode()
    )
    (shop / "_plain 1:2.csv").write_text("id,name\n5,E\n5,E")
    publisher = CsvPublisher(
        workspace, str(shop), "id bigint NOT NULL, name string", "people"
    )
    publisher.watch(every_seconds=None).watch(every_seconds=None)
    values = [
        json.loads(row["record_value"])
        for row in collect_rows(workspace.topics.read("people"))
    ]
    assert_same_rows(values, [(1, 'Ёж, "A"\r\nB'), (2, None), (5, "E"), (5, "E")])
    expected_errors = [(",nobody", "bad_id"), ("3", "field_count"), ("4.5,x", "bad_id")]
    assert_same_rows(
        publisher.quarantine.read(),
        [("shop/a+b [1].csv", *error) for error in expected_errors],
    )


def test_large_folder_listing_is_distributed_across_tasks(spark, shop):
    drop_folder = DropFolder(Folder(spark, str(shop)), ".json")
    assert drop_folder.listing().isEmpty()
    files = [shop / f"{i}.json" for i in range(600)]
    for size, file in enumerate(files):
        file.write_bytes(b" " * size)
    (shop / "folder.json").mkdir()
    (shop / "dangling.json").symlink_to(shop / "gone")
    (shop / "other.txt").touch()
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    ):
        listing = collect_rows(
            drop_folder.listing().withColumn("task", spark_partition_id())
        )
    assert len({row.pop("task") for row in listing}) > 1
    assert_same_rows(
        listing,
        [(file.name, file.stat().st_mtime_ns, size) for size, file in enumerate(files)],
    )
