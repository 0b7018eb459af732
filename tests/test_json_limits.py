"""Tests for valid JSON that Spark's parser rejects. Values are synthetic, and some are deliberately malformed."""

import json

from stallflow.functions import json_values as J
from stallflow.operators import decoding, shop_files
from tests.support import at, frame, collect_rows, collect_values

LONG_NUMBER = "1" * 1001
DEEP = '[{"a]":' * 3000 + "true" + "}]" * 3000
LONG_NAME = f'{{"{"k" * 60_000}":1}}'


def test_valid_json_is_detected_regardless_of_size_and_depth(spark):
    valid = [
        LONG_NUMBER,
        f"-0.{LONG_NUMBER}e5",
        DEEP,
        f'{{"id":1,"x":{DEEP},"name":{LONG_NUMBER}}}',
        LONG_NAME,
    ]
    malformed = [
        f"0{LONG_NUMBER}",
        DEEP[:-1],
        DEEP + "]",
        DEEP.replace("true", "tru"),
        f"{DEEP},1",
        f'{DEEP},"b":1',
    ]
    values = enumerate(
        [*valid, *malformed, LONG_NAME.replace('":', '\\x":'), " " * 2000]
    )
    log = frame(
        spark,
        "topic_records",
        [("t", 0, offset, at(0), 1, None, text.encode()) for offset, text in values],
    )
    assert (
        collect_values(
            decoding.decode_with_fallback(log), "kind", order_by="record_offset"
        )
        == ["json"] * 5 + ["text"] * 8
    )
    violations = collect_values(
        decoding.find_id_and_name_violations(log), "problems", order_by="record_offset"
    )
    assert violations == [["name_type"], ["too_large"]] + [["not_json"]] * 8


def test_only_values_exceeding_parser_limits_are_rewritten(spark):
    unchanged = f'"{LONG_NUMBER}", "\\"[[", 1.50, false'
    texts = [f"[{unchanged}, 0.{'5' * 1200}]", "[" * 502 + '"x"' + "]" * 502]
    result = frame(spark, "text string", zip(texts)).select(
        J.fit_parser_limits("text").alias("text")
    )
    assert [row["text"] for row in collect_rows(result)] == [
        f"[{unchanged}, {5 / 9}]",
        "[" * 500 + '"[[\\"x\\"]]"' + "]" * 500,
    ]


def test_all_products_in_file_are_published_when_one_exceeds_parser_limits(spark):
    contents = [
        f'[{{"product_id":"odd","x":{value}}}, {{"product_id":{10**30}}}]'
        for value in (LONG_NUMBER, DEEP)
    ]
    files = frame(
        spark,
        "file_name string, content string",
        [("a.json", content) for content in contents],
    )
    products = shop_files.products(shop_files.audit(files))
    published = collect_rows(
        products.select(
            shop_files.record_key().alias("key"),
            shop_files.build_repaired_json().alias("value"),
        )
    )
    assert [row["key"] for row in published] == ["odd", str(10**30)] * 2
    assert [json.loads(row["value"])["product_id"] for row in published] == [
        "odd",
        10**30,
    ] * 2
