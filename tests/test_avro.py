"""Tests for Avro serialization with caller-supplied schemas. Frames are synthetic; some are deliberately corrupt."""

import json
from random import Random

import pytest
from pyspark.sql.functions import col

from stallflow.functions.avro_records import decode_frame, encode_frame
from stallflow.functions.avro_schemas import (
    AvroType,
    IncompatibleSchemaError,
    parse_schema_versions,
)
from stallflow.streaming.avro_topics import AvroConsumer, AvroPublisher
from tests.brute_force.formats import encode_avro_long, avro_string
from tests.brute_force.products import encode_avro
from tests.support import assert_same_rows, at, frame, collect_rows, collect_values


def record(*fields: tuple, name: str = "Row") -> dict:
    """Build an Avro record schema from ``(name, type)`` or ``(name, type, attributes)`` tuples."""
    field_defs = [
        {"name": field_name, "type": field_type, **dict(*attrs)}
        for field_name, field_type, *attrs in fields
    ]
    return {"type": "record", "name": name, "fields": field_defs}


def array(items: object) -> dict:
    return {"type": "array", "items": items}


ALL_TYPES_SCHEMA = record(
    *(
        (type_name, type_name)
        for type_name in (
            "boolean",
            "int",
            "long",
            "float",
            "double",
            "bytes",
            "string",
        )
    ),
    (
        "optional",
        [record(("inner", ["null", "long"]), ("text", "string"), name="Part"), "null"],
    ),
    ("nested", array(["null", array("string")])),
)


def random_avro_value(random: Random, schema: object) -> object:
    match schema:
        case list():
            return random_avro_value(random, random.choice(schema))
        case {"fields": fields}:
            return {
                field["name"]: random_avro_value(random, field["type"])
                for field in fields
            }
        case {"items": items}:
            return [
                random_avro_value(random, items)
                for _ in range(random.choice([0, 1, 2, 5]))
            ]
    choices = {
        "null": [None],
        "boolean": [False, True],
        "int": [0, -1, 63, 64, 2**31 - 1, -(2**31)],
        "long": [0, -65, 2**40, 2**63 - 1, -(2**63)],
        "float": [0.5, -2.0],
        "double": [0.1, -0.0, float("inf"), 5e-324],
        "bytes": [b"", b"\0\xff"],
        "string": ["", "Ёж😀", "x" * 200],
    }
    return random.choice(choices[schema])


def test_all_types_encode_per_spec_and_round_trip(spark):
    random = Random(0)
    schema = AvroType.parse(json.dumps(ALL_TYPES_SCHEMA))
    values = [random_avro_value(random, ALL_TYPES_SCHEMA) for _ in range(200)]
    df = frame(
        spark, f"value {schema.spark_type().simpleString()}", zip([*values, None])
    )
    encoded_df = df.withColumn("frame", encode_frame(col("value"), schema, 7))
    rows = collect_rows(
        encoded_df.withColumn("read", decode_frame(col("frame"), schema))
    )
    assert [row["frame"] for row in rows] == [
        *(b"\0\0\0\0\7" + encode_avro(value, ALL_TYPES_SCHEMA) for value in values),
        None,
    ]
    assert [row["read"] for row in rows] == [*values, None]


def test_consumer_applies_schema_evolution_and_quarantines_invalid_frames(
    spark, workspace
):
    old_schema = record(
        ("size", "int"), ("tags", array("string")), ("gone", ["null", "boolean"])
    )
    new_schema = record(
        ("labels", ["null", array("string")], {"aliases": ["tags"]}),
        ("size", "double"),
        ("mark", "bytes", {"default": "ÿ"}),
        (
            "extra",
            record(("note", ["null", "string"]), name="Extra"),
            {"default": {"note": None}},
        ),
    )
    prefix = b"\0\0\0\0\1\6"
    two_blocks = b"\1\4" + avro_string("a") + b"\2" + avro_string("b") + b"\0"
    errors_by_frame = {
        prefix + two_blocks + b"\2\1": None,
        prefix + two_blocks + b"\2\1\0": "corrupt",
        prefix + two_blocks + b"\2\2": "corrupt",
        prefix + two_blocks + b"\4\1": "corrupt",
        prefix + two_blocks: "corrupt",
        prefix + b"\2\2\xff\0\0": "corrupt",
        prefix + encode_avro_long(2**62) + encode_avro_long(2**62): "corrupt",
        prefix[:5] + encode_avro_long(2**31) + b"\0\0": "corrupt",
        b"\0\0\0\0\x09": "unknown_schema",
        b"{}": "not_framed",
        None: "empty",
    }
    consumer = AvroConsumer(
        workspace, "readers", {1: old_schema, 2: new_schema}, new_schema
    )
    consumer.process(
        frame(
            spark,
            "topic_records",
            [("t", 0, n, at(0), 1, None, v) for n, v in enumerate(errors_by_frame)],
        ),
        0,
    )
    assert_same_rows(
        consumer.records.read().select("record.*"),
        [(["a", "b"], 3.0, b"\xff", (None,))],
    )
    assert (
        collect_values(consumer.quarantine.read(), "problem", order_by="record_offset")
        == list(errors_by_frame.values())[1:]
    )


def test_publisher_quarantines_schema_violations_with_field_name(spark, workspace):
    avro_schema = record(
        ("id", "string"),
        ("sizes", array(["null", "int"])),
        ("unit", "string", {"default": "cm"}),
    )
    rows = [("a", [1, None], 4), (None, None, 4), ("c", [2**31], 4), ("d", [], 5)]
    input_schema = (
        "seq bigint, ts timestamp, id string, sizes array<bigint>, version int"
    )
    publisher = AvroPublisher(
        workspace, "sizes", {4: avro_schema}, "id", col("version")
    )
    publisher.process(
        frame(
            spark, input_schema, [(seq, at(0), *row) for seq, row in enumerate(rows)]
        ),
        0,
    )
    expected_frame = b"\0\0\0\0\4" + encode_avro(
        {"id": "a", "sizes": [1, None], "unit": "cm"}, avro_schema
    )
    assert_same_rows(
        workspace.topics.read("sizes").select("record_key", "record_value"),
        [(b"a", expected_frame)],
    )
    assert collect_values(publisher.quarantine.read(), "bad_field") == [
        "id",
        "sizes",
        "schema_id",
    ]


@pytest.mark.parametrize(
    ("field", "reason"),
    [
        (("a", "long"), "null"),
        (("a", ["null", "int"]), "cannot be read as int"),
        (("b", "long"), "no default"),
    ],
)
def test_rejects_backward_incompatible_schema(spark, field, reason):
    with pytest.raises(IncompatibleSchemaError, match=reason):
        parse_schema_versions({1: record(("a", ["null", "long"])), 2: record(field)})


def test_parses_named_and_logical_types_and_rejects_unsupported_unions():
    point_schema = record(
        ("at", {"type": "long", "logicalType": "timestamp-millis"}), name="geo.Point"
    )
    line_type = AvroType.parse(record(("start", point_schema), ("end", "geo.Point")))
    assert (
        line_type.spark_type().simpleString()
        == "struct<start:struct<at:bigint>,end:struct<at:bigint>>"
    )
    with pytest.raises(ValueError, match="not supported"):
        AvroType.parse(record(("either", ["int", "string"])))
