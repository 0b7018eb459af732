"""Validate client requests and convert the accepted ones to producer records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    unix_millis,
    when,
)

from stallflow.functions.avro import encode_search
from stallflow.functions.columns import stable_id, with_column_once
from stallflow.functions.json_values import to_json_record
from stallflow.functions.text import non_blank_items, non_empty, stripped
from stallflow.functions.times import format_utc
from stallflow.sources.topics import to_producer_records

ACCEPTED = "accepted"

SEARCH_ENDPOINT = "/search"
RECOMMENDATIONS_ENDPOINT = "/recommendations"

# Columns that may hold a request's client id, in order of precedence.
CLIENT_ID_COLUMNS = ("body_client_id", "query_client_id", "header_client_id")


def provided_client_id() -> Column:
    """Return the request's first client id that is neither null nor empty, unmodified."""
    return coalesce(*map(non_empty, CLIENT_ID_COLUMNS))


def resolve_client_id() -> Column:
    """Return the provided client id, falling back to an anonymous id generated from ``seq``."""
    return coalesce(provided_client_id(), concat(lit("client_"), "seq"))


def validate_searches(requests_df: DataFrame) -> DataFrame:
    """Return every single-term search with its ``status``. The record fields are null unless it is accepted."""
    requests_df = with_column_once(
        requests_df, "_stated", array(stripped("id_client"), stripped("word_search"))
    )
    client_id, term = (non_empty(get("_stated", index)) for index in range(2))
    status = (
        when(isnull(client_id), "no_client")
        .when(isnull(term), "no_term")
        .otherwise(ACCEPTED)
    )
    fields = {
        "message_id": stable_id("search", "seq"),
        "id_client": client_id,
        "word_search": term,
        "record_key": client_id,
        "sent_at": format_utc("ts"),
    }
    return _with_fields_if_accepted(requests_df.withColumn("status", status), fields)


def get_accepted_searches(requests_df: DataFrame) -> DataFrame:
    """Return the valid single-term searches: ``seq``, ``ts`` and the stripped ``client_id`` and ``search_term``."""
    client_id = stripped("id_client").alias("client_id")
    term = stripped("word_search").alias("search_term")
    return requests_df.select("seq", "ts", client_id, term).filter(
        "client_id != '' AND search_term != ''"
    )


def build_search_records(validated_df: DataFrame, topic: str) -> DataFrame:
    value = to_json_record(
        "message_id", "id_client", "word_search", col("sent_at").alias("timestamp")
    )
    return to_producer_records(
        _filter_accepted(validated_df), topic, "record_key", value, headers=["seq"]
    )


def validate_keyword_searches(requests_df: DataFrame) -> DataFrame:
    """Return every keyword search with its ``status``. Its fields and ``frame`` are null unless it is accepted."""
    timestamp_ms = unix_millis("ts")
    fields = {
        "client_id": col("client_id"),
        "search_words": col("search_words"),
        "timestamp_ms": timestamp_ms,
        "frame": encode_search("client_id", "search_words", timestamp_ms),
    }
    return _with_fields_if_accepted(_extract_keyword_searches(requests_df), fields)


def get_accepted_keyword_searches(requests_df: DataFrame) -> DataFrame:
    """Return the valid keyword searches. Words are stripped; case, order and duplicates are preserved."""
    return _filter_accepted(_extract_keyword_searches(requests_df)).drop("status")


def get_accepted_keyword_records(searches_df: DataFrame) -> DataFrame:
    """Return the valid keyword searches among decoded search topic records, which producers may not have validated."""
    return _filter_accepted(_with_keyword_status(searches_df)).drop("status")


def build_keyword_search_records(validated_df: DataFrame, topic: str) -> DataFrame:
    return to_producer_records(
        _filter_accepted(validated_df), topic, "client_id", "frame"
    )


def _extract_keyword_searches(requests_df: DataFrame) -> DataFrame:
    searches_df = requests_df.filter(col("endpoint") == SEARCH_ENDPOINT)
    return _with_keyword_status(
        searches_df.select(
            "seq", "ts", resolve_client_id().alias("client_id"), "search_words"
        )
    )


def _with_keyword_status(searches_df: DataFrame) -> DataFrame:
    status = (
        when(col("client_id") == "", "no_client")
        .when(array_size("search_words") > 0, ACCEPTED)
        .otherwise("no_words")
    )
    cleaned_df = with_column_once(
        searches_df, "search_words", non_blank_items("search_words")
    )
    return cleaned_df.withColumn("client_id", stripped("client_id")).withColumn(
        "status", status
    )


def _filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("status") == ACCEPTED)


def _with_fields_if_accepted(
    requests_df: DataFrame, fields: dict[str, Column]
) -> DataFrame:
    is_accepted = col("status") == ACCEPTED
    field_columns = (
        when(is_accepted, value).alias(name) for name, value in fields.items()
    )
    return requests_df.select("seq", "ts", "status", *field_columns)
