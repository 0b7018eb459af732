"""Avro schema parsing, Spark type mapping, and expressions for casting, validation and schema resolution."""

import json
import sys
from base64 import b64encode
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import col, forall, from_json, lit, struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_PRIMITIVES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}

# Type promotions allowed by the Avro specification, from writer type to reader types.
_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}


class IncompatibleSchemaError(ValueError):
    """Raised when the reader schema cannot read every record allowed by the writer schema."""


@dataclass(frozen=True)
class AvroField:
    """A field of an Avro record. ``default`` is a JSON string, or None if the field has no default."""

    name: str
    type: "AvroType"
    default: str | None
    aliases: tuple[str, ...]

    def default_value(self) -> Column:
        wrapper_schema = StructType([StructField("value", self.type.spark_type())])
        return from_json(
            lit(f'{{"value": {self.default}}}'), wrapper_schema, {"mode": "FAILFAST"}
        )["value"]


@dataclass(frozen=True)
class AvroType:
    """An Avro type: a primitive, an ``array`` of ``items`` or a ``record`` of ``fields``.

    For a nullable union, ``null_branch`` is the index of null. Logical types are read as their underlying types.
    """

    kind: str
    items: "AvroType | None" = None
    fields: tuple[AvroField, ...] = ()
    null_branch: int | None = None

    @classmethod
    def parse(cls, definition: str | Mapping) -> "AvroType":
        """Parse a record schema from a JSON string or an already parsed mapping."""
        parsed = _parse_type(
            json.loads(definition) if isinstance(definition, str) else definition, {}
        )
        if parsed.kind != "record" or parsed.is_nullable:
            raise ValueError("a schema document must describe a record")
        return parsed

    @property
    def is_nullable(self) -> bool:
        return self.null_branch is not None

    def spark_type(self) -> DataType:
        if self.kind == "record":
            return StructType(
                [
                    StructField(field.name, field.type.spark_type())
                    for field in self.fields
                ]
            )
        return (
            ArrayType(self.items.spark_type())
            if self.kind == "array"
            else _PRIMITIVES[self.kind]
        )


def cast_to_schema(value: Column, schema: AvroType) -> Column:
    """Cast a value to the schema, matching fields by name. Any field or item that can't be cast becomes null."""
    if schema.kind == "record":
        fields = (
            cast_to_schema(value[field.name], field.type).alias(field.name)
            for field in schema.fields
        )
        return when(value.isNotNull(), struct(*fields))
    if schema.kind == "array":
        return transform(value, lambda item: cast_to_schema(item, schema.items))
    return value.try_cast(schema.spark_type().simpleString())


def conforms_to_schema(value: Column, schema: AvroType) -> Column:
    """Check recursively that the value can be cast to the schema and satisfies its nullability constraints."""
    if schema.kind == "record":
        is_valid = reduce(
            and_,
            (
                conforms_to_schema(value[field.name], field.type)
                for field in schema.fields
            ),
        )
    elif schema.kind == "array":
        is_valid = forall(value, lambda item: conforms_to_schema(item, schema.items))
    else:
        is_valid = cast_to_schema(value, schema).isNotNull()
    return when(value.isNull(), schema.is_nullable).otherwise(is_valid)


def resolved(
    value: Column, writer: AvroType, reader: AvroType, path: str = "record"
) -> Column:
    """Convert a value from the writer schema to the reader schema using Avro's schema resolution rules.

    Fields are matched by name or alias, missing fields use their defaults, and numeric types are promoted.
    """
    if writer.is_nullable and not reader.is_nullable:
        raise IncompatibleSchemaError(f"{path} may have been written as null")
    if reader.kind not in (writer.kind, *_PROMOTIONS.get(writer.kind, ())):
        raise IncompatibleSchemaError(
            f"{path} was written as {writer.kind} and cannot be read as {reader.kind}"
        )
    if writer == reader:
        return value
    if reader.kind == "array":
        return transform(
            value, lambda item: resolved(item, writer.items, reader.items, f"{path}[]")
        )
    if reader.kind != "record":
        return value.cast(reader.spark_type())

    writer_types = {field.name: field.type for field in writer.fields}

    def resolve_field(field: AvroField) -> Column:
        for name in (field.name, *field.aliases):
            if name in writer_types:
                return resolved(
                    value[name], writer_types[name], field.type, f"{path}.{field.name}"
                )
        if field.default is None:
            raise IncompatibleSchemaError(
                f"{path}.{field.name} was not written and has no default"
            )
        return field.default_value()

    return when(
        value.isNotNull(),
        struct(*(resolve_field(field).alias(field.name) for field in reader.fields)),
    )


def parse_schema_versions(
    definitions: Mapping[int, str | Mapping],
) -> dict[int, AvroType]:
    """Parse a topic's schema versions, keyed by ID. Each must be backward compatible with the previous version."""
    schemas = {
        schema_id: AvroType.parse(definitions[schema_id])
        for schema_id in sorted(definitions)
    }
    for older_id, newer_id in pairwise(schemas):
        resolved(
            col("record"),
            schemas[older_id],
            schemas[newer_id],
            f"in schema {newer_id}, record",
        )
    return schemas


def _parse_type(node: object, named_types: dict[str, AvroType]) -> AvroType:
    match node:
        case str() if node in _PRIMITIVES:
            return AvroType(node)
        case str() if node.rpartition(".")[2] in named_types:
            return named_types[node.rpartition(".")[2]]
        case ["null", value_type] | [value_type, "null"]:
            return replace(
                _parse_type(value_type, named_types), null_branch=node.index("null")
            )
        case {"type": "array", "items": items}:
            return AvroType("array", items=_parse_type(items, named_types))
        case {"type": "record", "name": name, "fields": [_, *_] as fields}:
            record = AvroType(
                "record",
                fields=tuple(_parse_field(field, named_types) for field in fields),
            )
            named_types[name.rpartition(".")[2]] = record
            return record
        case {"type": inner_type}:
            return _parse_type(inner_type, named_types)
    raise ValueError(
        f"{node!r} is not supported; use primitives, records, arrays and unions of one type with null"
    )


def _parse_field(field: Mapping, named_types: dict[str, AvroType]) -> AvroField:
    field_type = _parse_type(field["type"], named_types)
    default = (
        json.dumps(_to_spark_json(field["default"], field_type))
        if "default" in field
        else None
    )
    return AvroField(
        field["name"], field_type, default, tuple(field.get("aliases", ()))
    )


def _to_spark_json(default: object, schema: AvroType) -> object:
    """Convert a default value to Spark's JSON encoding, which represents bytes as Base64 where Avro uses Latin-1."""
    match schema.kind, default:
        case "bytes", str():
            return b64encode(default.encode("latin-1")).decode()
        case "array", list():
            return [_to_spark_json(item, schema.items) for item in default]
        case "record", dict():
            return {
                field.name: _to_spark_json(default.get(field.name), field.type)
                for field in schema.fields
            }
    return default


# The codec UDFs capture schemas, so pickle this module by value to avoid requiring this package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
