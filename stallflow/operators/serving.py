"""Serve recommendation requests from the recommendation topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from stallflow.functions.columns import with_column_once
from stallflow.functions.json_values import as_string, parse_bytes
from stallflow.functions.times import add_seconds
from stallflow.operators.intake import RECOMMENDATIONS_ENDPOINT, provided_client_id
from stallflow.operators.ordered import (
    join_as_of,
    top_n,
    greatest,
    running_count,
    running,
)
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.operators.topic_logs import deduplicate_records, value_size

DEFAULT_LIMIT = 10
MAX_LIMIT = 100
WAIT_SECONDS = 3

_RECORD_ORDER = ("ts", "partition_id", "record_offset")


def recommendation_requests(requests: DataFrame) -> DataFrame:
    """Return each recommendation request with its client, record limit (``wanted``) and ``refusal`` reason if invalid."""
    client_id = provided_client_id()
    limit = coalesce("max_messages", lit(DEFAULT_LIMIT))
    rejection_reason = when(isnull(client_id), "no_client").when(
        ~limit.between(1, MAX_LIMIT), "limit_out_of_range"
    )
    return requests.filter(col("endpoint") == RECOMMENDATIONS_ENDPOINT).select(
        "seq",
        "ts",
        client_id.alias("client_id"),
        limit.alias("wanted"),
        "read_all",
        rejection_reason.alias("refusal"),
    )


def serve(
    requests: DataFrame, log: DataFrame, wait_seconds: int = WAIT_SECONDS
) -> DataFrame:
    """Return, for each request, the first records keyed by its client that arrive by its deadline.

    Unless ``read_all`` is set, a request sees only records newer than itself. Each client's records are numbered and
    split into pages of ``MAX_LIMIT``, so a request joins at most two pages, however many records its client has.
    """
    records = materialize_if_large(
        running(
            _parse_serving_records(log),
            ["record_key"],
            _RECORD_ORDER,
            number=running_count(),
        )
    )
    record_struct = struct(
        "number", "partition_id", "record_offset", "ts", "data_kind", "product_name"
    )
    pages = records.groupBy("record_key", _page_index("number").alias("page")).agg(
        collect_list(record_struct).alias("records")
    )

    valid_requests = requests.filter("refusal IS NULL").withColumn(
        "record_key", col("client_id").cast("binary")
    )
    arrivals = records.select("record_key", "ts", "number", col("number").alias("seq"))
    request_pages = (
        join_as_of(valid_requests, arrivals, ["record_key"], older=greatest("number"))
        .withColumn("skipped", when(col("read_all"), 0).otherwise(zeroifnull("older")))
        .withColumn(
            "page",
            explode(
                sequence(_page_index("skipped + 1"), _page_index("skipped + wanted"))
            ),
        )
        .withColumn("deadline", add_seconds("ts", wait_seconds))
        .drop("ts")
    )
    return (
        lookup(
            materialize_if_large(request_pages),
            pages,
            ["record_key", "page"],
            ["seq"],
            "inner",
        )
        .select("*", inline("records"))
        .filter("number - skipped BETWEEN 1 AND wanted AND ts <= deadline")
        .selectExpr(
            *(
                "seq",
                "int(number - skipped) AS position",
                "client_id",
                "partition_id",
                "record_offset",
            ),
            *("ts AS record_ts", "data_kind", "product_name"),
        )
    )


def find_unserved_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests that received no records, with the ``reason``."""
    reason = coalesce("refusal", lit("no_data")).alias("reason")
    return requests.join(responses.filter("position = 1"), "seq", "left_anti").select(
        "seq", "ts", "client_id", reason
    )


def match_topic_sample(
    log: DataFrame,
    client_id: str,
    limit: int = MAX_LIMIT,
    sample_size: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` records of a topic regardless of key, flagging those that belong to the client."""
    is_match = equal_null("record_key", lit(client_id.encode()))
    records = log.select(
        *_RECORD_ORDER, value_size().alias("value_length"), is_match.alias("is_match")
    ).distinct()
    global_window = Window.partitionBy()
    return top_n(
        records, [asc_nulls_last(name) for name in _RECORD_ORDER], limit
    ).select(
        *("position", "partition_id", "record_offset", "value_length", "is_match"),
        (col("position") <= sample_size).alias("in_sample"),
        count("*").over(global_window).alias("total_found"),
        count_if("is_match").over(global_window).alias("matched_count"),
    )


def _page_index(number_expr: str) -> Column:
    return expr(f"({number_expr}) div {MAX_LIMIT}")


def _parse_serving_records(log: DataFrame) -> DataFrame:
    records = deduplicate_records(
        log.filter("record_key IS NOT NULL AND ts IS NOT NULL"),
        "ts",
        "record_key",
        "record_value",
    )
    data_kind = (
        when(value_size() == 0, "empty").when(isnull("json"), "raw").otherwise("json")
    )
    return with_column_once(records, "json", parse_bytes("record_value")).select(
        "record_key",
        *_RECORD_ORDER,
        data_kind.alias("data_kind"),
        as_string("json", "product_name").alias("product_name"),
    )
