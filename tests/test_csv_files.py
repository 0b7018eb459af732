"""Tests for parsing a CSV file across multiple tasks, using synthetic files with some deliberately malformed records."""

import csv
import io
import json
from itertools import pairwise
from random import Random

import pytest

from stallflow.settings import CSV_SPLIT_BYTES
from stallflow.sources.csv_files import parse_csv_records, compute_record_ranges
from stallflow.sources.drop_folder import DropFolder
from stallflow.sources.folder import Folder
from stallflow.sources.scratch import materialize
from stallflow.streaming.files import CsvPublisher
from tests.support import assert_same_rows, collect_rows, spark_settings, collect_values


@pytest.fixture
def people(tmp_path):
    (tmp_path / "people").mkdir()
    return tmp_path / "people"


def test_parsed_records_are_independent_of_split_size(spark, people):
    rng = Random(0)
    drop_folder = DropFolder(Folder(spark, str(people)), ".csv")
    for i in range(40):
        text = "".join(
            rng.choices(['"', '"', '""', ",", ",", "\n", "\r\n", "a", "ж"], k=80)
        )
        (people / f"{i}.csv").write_bytes(("\r\n" * (i % 9) + text).encode())
    files_df = materialize(drop_folder.listing())
    results = []
    for split_bytes in (10**6, 1, 7):
        with spark_settings(spark, {CSV_SPLIT_BYTES.name: split_bytes}):
            results.append(
                collect_rows(
                    parse_csv_records(
                        drop_folder.read_ranges(
                            compute_record_ranges(drop_folder, files_df)
                        ),
                        ["a", "b"],
                    )
                )
            )
    assert len(results[0]) > 100
    for split_result in results[1:]:
        assert_same_rows(split_result, results[0])


def test_publishes_large_file_with_quoted_newlines_from_multiple_splits(
    spark, people, workspace
):
    rows = [
        (key, f'Ёж, "{key}"\n{key},looks like a record\r\n' * (key % 7) + ".")
        for key in range(2000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "name"), *rows])
    (people / "all.csv").write_bytes(buffer.getvalue().encode() + b"7,caf\xe9\n")
    publisher = CsvPublisher(
        workspace, str(people), "id bigint NOT NULL, name string", "people"
    )
    with spark_settings(spark, {CSV_SPLIT_BYTES.name: 5000}):
        ranges = collect_values(
            compute_record_ranges(publisher.drop, publisher.drop.listing()),
            "start",
            "end",
            order_by="start",
        )
        publisher.watch(every_seconds=None)
    assert len(ranges) > 40 and all(
        end == start for (_, end), (start, _) in pairwise(ranges)
    )
    assert_same_rows(
        [
            json.loads(row["record_value"])
            for row in collect_rows(workspace.topics.read("people"))
        ],
        rows,
    )
    assert_same_rows(
        publisher.quarantine.read(), [("people/all.csv", "7,caf\ufffd", "encoding")]
    )


def test_file_modified_after_listing_is_deferred_to_next_scan(spark, people, workspace):
    class FileModifyingPublisher(CsvPublisher):
        def process(self, batch, batch_id):
            if batch_id == 0:
                (people / "a.csv").write_text("id\n3\n")
            super().process(batch, batch_id)

    (people / "a.csv").write_text("id\n1111\n2222\n")
    publisher = FileModifyingPublisher(workspace, str(people), "id bigint", "people")
    with spark_settings(spark, {CSV_SPLIT_BYTES.name: 4}):
        publisher.watch(every_seconds=None, retries=0).watch(
            every_seconds=None, retries=0
        )
    assert_same_rows(
        workspace.topics.read("people").select("record_value"), [(b'{"id":3}',)]
    )
