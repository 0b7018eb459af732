"""Decoders for topic records. Malformed values never raise an error: they are flagged and passed downstream."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    contains,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    ltrim,
    raise_error,
    struct,
    substring,
    timestamp_micros,
    try_multiply,
    when,
)

from stallflow.functions import json_values as J
from stallflow.functions.avro import (
    SEARCH_EVENT_SCHEMA_ID,
    decode_search,
    frame_schema_id,
)
from stallflow.functions.columns import let, translated, with_column_once
from stallflow.functions.text import try_decode_utf8
from stallflow.functions.times import parse_iso
from stallflow.operators.ordered import running_count, running
from stallflow.operators.sizing import materialize_if_large, repartition_if_needed
from stallflow.operators.skew import lookup
from stallflow.operators.topic_logs import (
    PARTITION_KEY_COLUMNS,
    filter_topics,
    compute_offset_ranges,
    value_size,
)
from stallflow.schemas import CLEAN_PRODUCT_SCHEMA, POSITION_COLUMNS

PROCESSED = "processed"
FAILED = "failed"
UNDECODABLE = "undecodable"

SEARCH_SCHEMA = "client_id string, search_words array<string>, searched_at timestamp, message_id string, encoding string"

_MAX_PARTITIONS = 4096

# Maps the first character of a JSON value to its type. Any other character starts a number.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_json(log: DataFrame) -> DataFrame:
    """Add ``json``: the value parsed as a variant, or null unless it is exactly one UTF-8 encoded JSON value."""
    return with_column_once(log, "json", J.parse_bytes("record_value"))


def to_event_table(log: DataFrame, schema: str) -> DataFrame:
    """Convert one topic's JSON objects to an event table, so that any event table job can run on a topic.

    ``ts`` is the record timestamp, ``seq`` is derived from the offset and partition, and ``schema`` lists the fields to
    extract. Records without a timestamp can't be ordered as events and are dropped.
    """
    partition = col("partition_id")
    checked_partition = when(
        partition.between(0, _MAX_PARTITIONS - 1), partition
    ).otherwise(
        raise_error(
            f"a topic read as events may have at most {_MAX_PARTITIONS} partitions"
        )
    )
    seq = col("record_offset") * _MAX_PARTITIONS + checked_partition
    objects_df = with_json(log.filter("ts IS NOT NULL")).filter(J.is_object("json"))
    return objects_df.select(
        seq.alias("seq"), "ts", *J.extract_typed_members("json", schema)
    )


def decode_with_fallback(log: DataFrame) -> DataFrame:
    """Decode each value as JSON, falling back to text or hexadecimal so that the original bytes can be restored."""
    text = try_decode_utf8("record_value")
    kind = (
        when(value_size() == 0, "empty")
        .when(col("is_json"), "json")
        .when(isnotnull(text), "text")
        .otherwise("binary")
    )
    json_type = coalesce(
        translated(substring(ltrim(text, lit(" \t\r\n")), 1, 1), _JSON_TYPES),
        lit("number"),
    )
    return with_column_once(
        with_json(log), "is_json", isnotnull("json") | _is_too_large()
    ).select(
        *POSITION_COLUMNS,
        kind.alias("kind"),
        when(col("is_json"), json_type).alias("json_type"),
        when(value_size() > 0, text).alias("value_text"),
        when(kind.isin("text", "binary"), lower(F.hex("record_value"))).alias(
            "raw_hex"
        ),
    )


def with_avro_search(
    log: DataFrame, schema_id: int = SEARCH_EVENT_SCHEMA_ID
) -> DataFrame:
    """Add the frame's ``schema_id``, the decoded ``search``, and a ``status`` giving the reason if decoding failed."""
    is_known_schema = col("schema_id") == schema_id
    status = (
        when(value_size() == 0, "empty")
        .when(isnull("schema_id"), "not_framed")
        .when(~is_known_schema, "unknown_schema")
        .when(isnull("search"), "corrupt")
        .otherwise("ok")
    )
    framed_df = log.withColumn("schema_id", frame_schema_id("record_value"))
    decoded_df = with_column_once(
        framed_df, "search", decode_search(when(is_known_schema, col("record_value")))
    )
    return decoded_df.withColumn("status", status)


def with_search(log: DataFrame) -> DataFrame:
    """Add ``decoded``: the JSON or Avro search as a ``SEARCH_SCHEMA`` struct, or null if the value is neither."""
    json_search = struct(
        J.as_string("json", "id_client"),
        array_compact(array(J.as_string("json", "word_search"))),
        parse_iso(J.as_string("json", "timestamp")),
        J.as_string("json", "message_id"),
        lit("json"),
    )
    searched_at = timestamp_micros(try_multiply("search.timestamp_ms", lit(1000)))
    avro_search = struct(
        "search.client_id", "search.search_words", searched_at, lit(None), lit("avro")
    )
    decoded = when(
        J.is_object("json"), json_search.cast(J.struct_type(SEARCH_SCHEMA))
    ).when(isnotnull("search"), avro_search.cast(J.struct_type(SEARCH_SCHEMA)))
    return with_json(with_avro_search(log)).select(
        *log.columns, decoded.alias("decoded")
    )


def with_clean_product(log: DataFrame) -> DataFrame:
    """Add ``decoded``: the product, or null if the value is not a JSON object. Missing or mistyped fields are null."""
    return with_json(log).select(
        *log.columns,
        J.as_type("json", J.struct_type(CLEAN_PRODUCT_SCHEMA)).alias("decoded"),
    )


def with_document(log: DataFrame) -> DataFrame:
    """Add the fields of a search document. ``document`` is null unless the value is a JSON object.

    The id is built from the record's topic, partition and offset, so reloading a record is idempotent.
    """
    return with_json(log).select(
        *log.columns,
        concat_ws("+", *POSITION_COLUMNS).alias("doc_id"),
        *J.extract_typed_members(
            "json", "product_id string, name string, category string"
        ),
        when(J.is_object("json"), col("record_value").cast("string")).alias("document"),
    )


def rekey_records(
    log: DataFrame, fields_by_topic: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Extract two string fields, configured per topic, from each JSON object as ``new_key`` and ``payload``."""
    key_payload_pairs = (
        when(
            col("topic") == topic,
            array(*(J.as_string("json", name) for name in field_names)),
        )
        for topic, field_names in fields_by_topic.items()
    )
    objects_df = (
        with_json(log)
        .filter(J.is_object("json"))
        .withColumn("pair", coalesce(*key_payload_pairs))
    )
    return objects_df.selectExpr(
        *POSITION_COLUMNS, "ts", "pair[0] AS new_key", "pair[1] AS payload"
    )


def find_id_and_name_violations(log: DataFrame) -> DataFrame:
    """Return records that violate the schema "required integer id, optional string name", with their ``problems``.

    Following JSON Schema, 7.0 is an integer and non-object values are valid. Tombstones (null values) are skipped.
    """
    identifier = J.get_member("json", "id")
    name = J.get_member("json", "name")
    problems = array(
        when(isnull("json"), _parse_failure_reason()),
        when(J.is_object("json") & isnull(identifier), "id_missing"),
        when(~J.is_integral(identifier), "id_type"),
        when(isnotnull(name) & ~J.is_string(name), "name_type"),
    )
    validated_df = with_column_once(
        with_json(log.filter("record_value IS NOT NULL")),
        "problems",
        array_compact(problems),
    )
    return validated_df.filter("size(problems) > 0").select(
        *POSITION_COLUMNS, "problems"
    )


def audit_record_schemas(log: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per record and ``field`` that violates the topic's JSON Schema. Skips tombstones and other topics."""
    violations = when(
        isnull("json"),
        array(
            struct(lit("$").alias("field"), _parse_failure_reason().alias("problem"))
        ),
    )
    for topic, schema in schemas.items():
        violations = violations.when(
            col("topic") == topic, J.json_schema_violations("json", schema, lit("$"))
        )
    records_df = repartition_if_needed(
        filter_topics(log, *schemas).filter("record_value IS NOT NULL")
    )
    return (
        with_json(records_df).select(*POSITION_COLUMNS, inline(violations)).distinct()
    )


def mentions_error() -> Column:
    """Return the default failure condition for a request: ``content`` contains "error", ignoring case."""
    return contains(lower("content"), lit("error"))


def with_request(log: DataFrame, failure_condition: Column | None = None) -> DataFrame:
    """Add a request's required fields (``id``, ``content`` and ``sent_at``) and its ``outcome``.

    ``failure_condition`` is a predicate on those fields that marks a decoded request as failed.
    """
    sent_at = let(
        J.as_string("json", "timestamp"),
        lambda text: when(text.rlike("[T ]"), parse_iso(text)),
    )
    request = struct(
        *J.extract_typed_members("json", "id bigint, content string"),
        sent_at.alias("sent_at"),
    )
    is_complete = expr(
        "request.id IS NOT NULL AND request.content IS NOT NULL AND request.sent_at IS NOT NULL"
    )
    outcome = (
        when(isnull("id"), UNDECODABLE)
        .when(
            mentions_error() if failure_condition is None else failure_condition, FAILED
        )
        .otherwise(PROCESSED)
    )
    return (
        with_column_once(with_json(log), "request", request)
        .withColumn("request", when(is_complete, col("request")))
        .select(*log.columns, "request.*")
        .withColumn("outcome", outcome)
    )


def summarize_batch_outcomes(log: DataFrame, batch_size: int = 10) -> DataFrame:
    """Count outcomes per partition and batch of consecutive requests, with the offset to commit after each batch."""
    outcomes_df = materialize_if_large(
        with_request(repartition_if_needed(log))
        .select(*POSITION_COLUMNS, "outcome")
        .distinct()
    )
    numbered_df = running(
        outcomes_df, PARTITION_KEY_COLUMNS, ["record_offset"], number=running_count()
    )
    batches_df = numbered_df.groupBy(
        *PARTITION_KEY_COLUMNS,
        expr(f"(number - 1) div {batch_size:d}").alias("batch_no"),
    ).agg(
        count("*").alias("records"),
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in (PROCESSED, FAILED, UNDECODABLE)
        ),
        F.min("record_offset").alias("first_offset"),
        (F.max("record_offset") + 1).alias("commit_offset"),
    )
    partition_sizes_df = compute_offset_ranges(log).select(
        *PARTITION_KEY_COLUMNS, col("records").alias("partition_records")
    )
    return lookup(
        batches_df,
        materialize_if_large(partition_sizes_df),
        PARTITION_KEY_COLUMNS,
        ["batch_no"],
    )


def _is_too_large() -> Column:
    """Check whether a value that failed to parse as a variant is valid JSON that exceeds the size limits."""
    return (value_size() > J.MAX_FIELD_NAME_LENGTH) & J.is_json(
        try_decode_utf8("record_value")
    )


def _parse_failure_reason() -> Column:
    return when(_is_too_large(), "too_large").otherwise("not_json")
