"""Normalization of product fields that shops send in inconsistent formats.

Each function takes the field as a variant. A missing field stays SQL null; a JSON null gets the default value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    forall,
    from_json,
    isnotnull,
    lit,
    map_entries,
    map_values,
    regexp_extract,
    rpad,
    schema_of_variant,
    sort_array,
    transform,
    try_multiply,
    unix_millis,
    when,
    zeroifnull,
)

from stallflow.functions import json_values as J
from stallflow.functions.columns import let
from stallflow.functions.text import stripped
from stallflow.functions.times import parse_iso

DEFAULT_CURRENCY = "USD"

# Epoch values below this are treated as seconds, all others as milliseconds.
EPOCH_SECONDS_LIMIT = 10_000_000_000

_EPOCH_PATTERN = r"\A(?=\.?[0-9])([0-9]*)\.?([0-9]*)\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_epoch_millis(value: Column, now_ms: Column) -> Column:
    """Convert epoch seconds or milliseconds (number or string), or an ISO 8601 string, to epoch milliseconds.

    Any other string falls back to ``now_ms``.
    """

    def to_millis(integer_part: Column, millis: Column) -> Column:
        return when(
            integer_part < EPOCH_SECONDS_LIMIT,
            try_multiply(integer_part, lit(1000)) + millis,
        ).otherwise(integer_part)

    def parse_string(text: Column) -> Column:
        integer_part = concat(
            lit("0"), regexp_extract(text, _EPOCH_PATTERN, 1)
        ).try_cast("bigint")
        millis = rpad(regexp_extract(text, _EPOCH_PATTERN, 2), 3, "0").cast("int")
        from_iso = coalesce(unix_millis(parse_iso(stripped(text))), now_ms)
        return when(
            text.rlike(_EPOCH_PATTERN), to_millis(integer_part, millis)
        ).otherwise(from_iso)

    from_number = to_millis(J.try_convert(value, "bigint"), lit(0))
    return when(
        J.is_string(value), let(J.try_convert(value, "string"), parse_string)
    ).otherwise(from_number)


def amount(price: Column) -> Column:
    """Extract the amount from a price given as an object or a scalar. Non-numeric values default to 0."""
    return _parse_number(
        when(J.is_object(price), J.get_member(price, "amount")).otherwise(price),
        "double",
        _DECIMAL_PATTERN,
    )


def currency(price: Column) -> Column:
    raw_currency = J.get_member(price, "currency")
    return when(isnotnull(raw_currency), J.as_string(raw_currency)).when(
        isnotnull(price), DEFAULT_CURRENCY
    )


def available(stock: Column) -> Column:
    """Extract the available count from a stock field given as an object or a scalar."""
    return _parse_stock_count(
        stock,
        when(J.is_object(stock), J.get_member(stock, "available")).otherwise(stock),
    )


def reserved(stock: Column) -> Column:
    return _parse_stock_count(stock, J.get_member(stock, "reserved"))


def parse_tags(tags: Column, product_json: Column) -> Column:
    """Parse tags into a string array. A single string becomes one tag; other non-array values give an empty array."""
    tag_array = when(
        forall(J.items(tags), _preserves_source_text),
        J.try_convert(tags, "array<string>"),
    ).otherwise(from_json(product_json, "tags array<string>")["tags"])
    return (
        when(J.is_array(tags), tag_array)
        .when(J.is_string(tags), array(J.try_convert(tags, "string")))
        .when(isnotnull(tags), array())
    )


def image_urls(images: Column) -> Column:
    urls = transform(J.items(images), lambda image: J.as_string(image, "url"))
    return when(isnotnull(images), coalesce(urls, array()))


def parse_specifications(specifications: Column, product_json: Column) -> Column:
    """Parse specifications into sorted ``name=value`` strings. A null value yields just the name."""
    is_lossless = forall(map_values(J.members(specifications)), _preserves_source_text)
    spec_map = when(
        is_lossless, J.try_convert(specifications, "map<string, string>")
    ).otherwise(
        from_json(product_json, "specifications map<string, string>")["specifications"]
    )
    spec_strings = transform(
        map_entries(spec_map),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
    return when(J.is_object(specifications), sort_array(spec_strings)).when(
        isnotnull(specifications), array()
    )


def _preserves_source_text(value: Column) -> Column:
    """Return false for types whose source formatting a variant loses, such as ``2.0`` or an object's member order."""
    return schema_of_variant(value).isin("STRING", "VOID", "BIGINT", "BOOLEAN")


def _parse_stock_count(stock: Column, value: Column) -> Column:
    return when(
        isnotnull(stock), zeroifnull(_parse_number(value, "bigint", _INTEGER_PATTERN))
    )


def _parse_number(value: Column, data_type: str, text_pattern: str) -> Column:
    def parse(variant: Column) -> Column:
        text = stripped(J.try_convert(variant, "string"))
        from_text = when(text.rlike(text_pattern), text.try_cast(data_type))
        number = when(J.is_string(variant), from_text).otherwise(
            J.try_convert(variant, data_type)
        )
        return when(isnotnull(variant), zeroifnull(number))

    return let(value, parse)
