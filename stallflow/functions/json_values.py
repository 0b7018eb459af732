"""Strict JSON parsing and validation on top of Spark's variant type.

Spark's readers are lenient: they ignore trailing text after the first value and coerce between numbers and strings.
These helpers don't. A missing member is SQL null and a JSON ``null`` is a variant null, so the two are distinguishable.
Helpers that take a ``path`` of member names operate on that member without copying it out first.
"""

from collections.abc import Mapping
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    concat,
    equal_null,
    expr,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    named_struct,
    octet_length,
    rlike,
    schema_of_variant,
    struct,
    timestamp_micros,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from stallflow.functions.columns import ColumnOrName, let
from stallflow.functions.text import try_decode_utf8

# JSON cannot represent non-finite numbers, so Spark serializes them as these strings.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")

_JSON_PARSER_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

# Maximum length of a member name in a variant. Any JSON text shorter than this therefore fits in a variant.
MAX_FIELD_NAME_LENGTH = 50_000

# Half the nesting depth, and half the number length, at which Spark's parser fails.
_PARSER_LIMIT = 500

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_PARSER_OPTIONS_SQL = ", ".join(
    f"'{name}', '{value}'" for name, value in _JSON_PARSER_OPTIONS.items()
)

# Only a single value is valid both as an object member and inside an array. Strings are replaced with empty ones,
# since member names have a length limit too.
_IS_JSON_SQL = f"""json_text -> forall(array('%s', '[%s]'), place -> get(from_json(
    format_string(
        concat('[{{"value":', place, ',"seal":%d}}]'), regexp_replace(json_text, r'{_STRING_PATTERN}', '""'), hash(json_text)),
    'array<struct<seal: int>>', map({_PARSER_OPTIONS_SQL})), 0).seal <=> hash(json_text))"""

# Tokenize JSON text into brackets, oversized numbers, and the spans between them.
_LONG_NUMBER_PATTERN = f"[-+.eE0-9]{{{_PARSER_LIMIT + 1},}}+"
_TOKEN_PATTERN = rf'[\[\]{{}}]|{_LONG_NUMBER_PATTERN}|(?:{_STRING_PATTERN}|[^-+.eE0-9"\[\]{{}}]++|(?!{_LONG_NUMBER_PATTERN})[-+.eE0-9]++)++'

# `cuts` holds the token offsets at which the nesting depth crosses the limit.
_FIT_PARSER_LIMITS_SQL = f"""json_text -> transform(array(regexp_extract_all(json_text, r'{_TOKEN_PATTERN}', 0)), pieces -> aggregate(
    transform(pieces, piece -> int(piece IN ('[', '{{')) - int(piece IN (']', '}}'))),
    named_struct('seen', 0, 'depth', 0, 'cuts', array(0)),
    (scan, step) -> named_struct(
        'seen', scan.seen + 1,
        'depth', scan.depth + step,
        'cuts', if(2 * scan.depth + step = {2 * _PARSER_LIMIT + 1}, scan.cuts || array(scan.seen + int(step < 0)), scan.cuts)),
    scan -> array_join(transform(
        transform(scan.cuts, (cut, n) -> slice(pieces, cut + 1, coalesce(get(scan.cuts, n + 1), scan.seen) - cut)),
        (part, n) -> if(
            n % 2 = 1,
            to_json(CAST(array_join(part, '') AS variant)),
            array_join(transform(part, piece -> if(
                piece RLIKE r'\\A{_LONG_NUMBER_PATTERN}', replace(string(double(piece)), 'Infinity', '1e999'), piece)), ''))),
        '')))[0]"""


def parse_strict(text: ColumnOrName) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value.

    The text is parsed as the first element of a two-element array, followed by its own hash as a sentinel. Trailing
    content either makes that array invalid or displaces the sentinel. Text that is rejected only for nesting depth or
    number length is retried via :func:`fit_parser_limits`. Values too large for a variant return null even though
    :func:`is_json` accepts them: 128 MB in total, a string of 20 million characters, or a member name of 50,000.
    """

    def parse(json_text: Column) -> Column:
        sentinel = xxhash64(json_text)
        pair = try_parse_json(concat(lit("["), json_text, lit(","), sentinel, lit("]")))
        parsed = let(
            pair,
            lambda elements: when(
                try_variant_get(elements, "$[1]", "bigint") == sentinel,
                try_variant_get(elements, "$[0]", "variant"),
            ),
        )
        may_exceed_limits = (octet_length(json_text) > _PARSER_LIMIT) & is_json(
            json_text
        )
        return coalesce(
            parsed,
            when(may_exceed_limits, try_parse_json(fit_parser_limits(json_text))),
        )

    return let(text, parse)


def is_json(text: ColumnOrName) -> Column:
    """Check whether text is exactly one JSON value, of any size and depth, without materializing the value."""
    return isnotnull(text) & _apply_sql_lambda(_IS_JSON_SQL, text)


def fit_parser_limits(text: ColumnOrName) -> Column:
    """Rewrite valid JSON to fit the nesting depth and number length limits of Spark's parser.

    Values nested deeper than ``_PARSER_LIMIT`` become JSON-encoded strings. Numbers longer than that limit are
    rounded to the nearest double, as a variant does for any number with more than 38 digits.
    """
    return _apply_sql_lambda(_FIT_PARSER_LIMITS_SQL, text)


def split_json_objects(text: ColumnOrName) -> Column:
    """Split one JSON object or array of objects, of any size, into a JSON string per object; null for other input."""

    def split(json_text: Column) -> Column:
        sentinel = xxhash64(json_text)
        is_json_array = json_text.rlike(r"\A\s*\[")
        array_text = when(is_json_array, json_text).otherwise(
            concat(lit("["), json_text, lit("]"))
        )
        with_sentinel = concat(
            lit("["), array_text, lit(',[{"seal":'), sentinel, lit("}]]")
        )

        def validate(pair: Column) -> Column:
            objects = get(pair, 0)
            parsed_sentinel = get(get(pair, 1), 0)["seal"]
            has_valid_shape = forall(objects, lambda item: isnotnull(item)) & (
                is_json_array | (array_size(objects) == 1)
            )
            return has_valid_shape & (parsed_sentinel == sentinel.cast("string"))

        is_valid = let(
            from_json(
                with_sentinel,
                "array<array<struct<seal: string>>>",
                _JSON_PARSER_OPTIONS,
            ),
            validate,
        )
        return when(
            is_valid, from_json(array_text, "array<string>", _JSON_PARSER_OPTIONS)
        )

    return let(text, split)


def parse_bytes(value: ColumnOrName) -> Column:
    """Parse a binary record value with :func:`parse_strict`, returning null if it is not valid UTF-8."""
    return parse_strict(try_decode_utf8(value))


def get_member(value: ColumnOrName, *path: str) -> Column:
    """Return the member at ``path``, or null if it is missing."""
    return try_convert(value, "variant", *path)


def try_convert(value: ColumnOrName, data_type: str, *path: str) -> Column:
    """Cast a variant using Spark's lenient conversion rules, returning null on failure."""
    return try_variant_get(
        value, "$" + "".join(f'["{name}"]' for name in path), data_type
    )


def items(value: ColumnOrName, *path: str) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return try_convert(value, "array<variant>", *path)


def members(value: ColumnOrName, *path: str) -> Column:
    """Return the members of a JSON object as a map, or null for any other value."""
    return try_convert(value, "map<string, variant>", *path)


def is_object(value: ColumnOrName, *path: str) -> Column:
    return isnotnull(try_convert(value, "struct<>", *path))


def is_array(value: ColumnOrName) -> Column:
    return isnotnull(items(value))


def is_string(value: ColumnOrName) -> Column:
    return isnotnull(as_string(value))


def is_integer(value: ColumnOrName, *path: str) -> Column:
    """Check whether the value is an integer of at most 64 bits, written without a fraction or exponent."""
    return equal_null(_variant_type(value, *path), lit("BIGINT"))


def is_integral(value: ColumnOrName) -> Column:
    """Check whether the value is a whole number, regardless of notation."""
    is_whole_double = (_variant_type(value) == "DOUBLE") & (
        try_convert(value, "double") % 1 == 0
    )
    return _variant_type(value).rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$") | is_whole_double


def is_number(value: ColumnOrName, *path: str) -> Column:
    return coalesce(
        rlike(_variant_type(value, *path), lit("^(BIGINT|DECIMAL|DOUBLE)")), lit(False)
    )


def as_string(value: ColumnOrName, *path: str) -> Column:
    """Return a JSON string's value, else null. Any variant casts to string, but only strings cast to binary."""
    return call_function("string", try_convert(value, "binary", *path))


def as_long(value: ColumnOrName, *path: str) -> Column:
    return as_type(value, LongType(), *path)


def as_type(value: ColumnOrName, data_type: DataType, *path: str) -> Column:
    """Cast to ``data_type``, with null wherever the JSON type doesn't match. Timestamps are epoch microseconds."""
    match data_type:
        case StringType():
            return as_string(value, *path)
        case IntegralType():
            return when(
                is_integer(value, *path),
                try_convert(value, data_type.simpleString(), *path),
            )
        case FractionalType():
            is_numeric = is_number(value, *path) | as_string(value, *path).isin(
                *_NON_FINITE
            )
            return when(is_numeric, try_convert(value, data_type.simpleString(), *path))
        case BooleanType():
            return when(
                _variant_type(value, *path) == "BOOLEAN",
                try_convert(value, "boolean", *path),
            )
        case TimestampType():
            return timestamp_micros(as_long(value, *path))
        case ArrayType():
            return transform(
                items(value, *path), lambda item: as_type(item, data_type.elementType)
            )
        case MapType():
            return transform_values(
                members(value, *path),
                lambda _, item: as_type(item, data_type.valueType),
            )
        case StructType():
            return when(
                is_object(value, *path),
                struct(*extract_typed_members(value, data_type, *path)),
            )
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}")


@cache
def struct_type(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def extract_typed_members(
    value: ColumnOrName, schema: StructType | str, *path: str
) -> list[Column]:
    """Return one column per field of ``schema``, with null for missing members and type mismatches."""
    fields = struct_type(schema) if isinstance(schema, str) else schema
    return [
        as_type(value, field.dataType, *path, field.name).alias(field.name)
        for field in fields
    ]


def with_members(value: ColumnOrName, replacements: Mapping[str, Column]) -> Column:
    """Return an object's members as a map, with the given variants added or replaced. SQL null removes a member."""
    return replace_entries(members(value), replacements)


def replace_entries(entries: Column, replacements: Mapping[str, Column]) -> Column:
    """Like :func:`with_members`, but for a map already extracted with :func:`members`."""
    names = lit(list(replacements))
    # Inside a lambda, plain comparisons are far cheaper than array_contains.
    unchanged = map_filter(
        entries,
        lambda name, _: reduce(
            and_, (name != replaced_name for replaced_name in replacements)
        ),
    )
    updates = map_filter(
        map_from_arrays(names, array(*replacements.values())),
        lambda _, item: isnotnull(item),
    )
    return map_concat(unchanged, updates)


def to_json_record(*fields: ColumnOrName) -> Column:
    """Serialize the fields as one JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"})


def schema_violations(
    value: ColumnOrName, schema: StructType, prefix: Column | None = None
) -> Column:
    """Validate an object against a schema with all fields required, returning an array of ``(field, problem)``.

    ``problem`` is ``missing``, ``null`` or ``wrong_type``. Fields nested under an invalid member are not reported.
    """

    def field_path(name: str) -> Column:
        return lit(name) if prefix is None else concat(prefix, lit(f".{name}"))

    return concat(
        *(
            _find_violations(
                get_member(value, field.name), field.dataType, field_path(field.name)
            )
            for field in schema
        )
    )


def json_schema_violations(
    value: ColumnOrName, schema: Mapping, path: Column, required: bool = True
) -> Column:
    """Validate a value against a JSON Schema's ``type``, ``properties``, ``required`` and ``items`` keywords.

    Returns an array of ``(field, problem)``, where ``problem`` is ``missing`` or ``wrong_type``. Fields nested under
    an invalid field are not reported.
    """
    type_checks = {
        "object": is_object,
        "array": is_array,
        "string": is_string,
        "integer": is_integral,
        "number": is_number,
        "boolean": lambda node: _variant_type(node) == "BOOLEAN",
        "null": is_variant_null,
    }
    allowed_types = schema.get("type", list(type_checks))
    required_fields = schema.get("required", [])
    no_violations = array().cast("array<struct<field: string, problem: string>>")

    def make_violation(problem: str) -> Column:
        return array(struct(path.alias("field"), lit(problem).alias("problem")))

    def validate_item(item: Column, index: Column) -> Column:
        return json_schema_violations(
            item, schema["items"], format_string("%s[%d]", path, index)
        )

    def validate(node: Column) -> Column:
        type_matches = reduce(
            or_,
            (
                type_checks[name](node)
                for name in (
                    [allowed_types] if isinstance(allowed_types, str) else allowed_types
                )
            ),
        )
        violations = when(
            isnull(node), make_violation("missing") if required else no_violations
        ).when(~type_matches, make_violation("wrong_type"))
        member_violations = [
            json_schema_violations(
                get_member(node, name),
                subschema,
                concat(path, lit(f".{name}")),
                name in required_fields,
            )
            for name, subschema in (
                dict.fromkeys(required_fields, {}) | schema.get("properties", {})
            ).items()
        ]
        if member_violations:
            violations = violations.when(is_object(node), concat(*member_violations))
        if "items" in schema:
            violations = violations.when(
                is_array(node), flatten(transform(items(node), validate_item))
            )
        return violations.otherwise(no_violations)

    return let(value, validate)


def _find_violations(value: Column, data_type: DataType, path: Column) -> Column:
    def validate(node: Column) -> Column:
        if isinstance(data_type, StructType):
            nested_violations = when(
                is_object(node), schema_violations(node, data_type, path)
            )
        elif isinstance(data_type, ArrayType):
            nested_violations = flatten(
                transform(
                    items(node),
                    lambda item, index: _find_violations(
                        item,
                        data_type.elementType,
                        format_string("%s[%d]", path, index),
                    ),
                )
            )
        elif isinstance(data_type, FractionalType):
            nested_violations = when(is_number(node), array())
        else:
            nested_violations = when(isnotnull(as_type(node, data_type)), array())
        problem = (
            when(isnull(node), "missing")
            .when(is_variant_null(node), "null")
            .otherwise("wrong_type")
        )
        return coalesce(
            nested_violations,
            array(named_struct(lit("field"), path, lit("problem"), problem)),
        )

    return let(value, validate)


def _variant_type(value: ColumnOrName, *path: str) -> Column:
    return schema_of_variant(get_member(value, *path) if path else value)


def _apply_sql_lambda(sql_lambda: str, value: ColumnOrName) -> Column:
    return get(call_function("transform", array(value), expr(sql_lambda)), 0)
