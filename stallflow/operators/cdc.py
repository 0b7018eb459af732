"""Change data capture: encodes database rows as change events and rebuilds tables from those events.

Changes are ordered by the database's log sequence number (``lsn``). Offsets only break ties, because an old change may
be replayed under a new offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    max_by,
    percentile_approx,
    struct,
    timestamp_micros,
    to_json,
    try_multiply,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from stallflow.functions import json_values as J
from stallflow.functions.columns import let, translated, with_column_once
from stallflow.functions.times import utc_date
from stallflow.operators.ordered import following, latest, running, total
from stallflow.operators.sizing import materialize_if_large, repartition_if_needed
from stallflow.operators.topic_logs import value_size
from stallflow.schemas import POSITION_COLUMNS
from stallflow.settings import MAX_INLINE_ENTRIES
from stallflow.sources.scratch import materialize
from stallflow.sources.topics import to_producer_records

OPERATIONS = {"c": "CREATE", "u": "UPDATE", "d": "DELETE", "r": "READ", "t": "TRUNCATE"}

_IS_UPSERT_SQL = "op IN ('c', 'u', 'r')"
_CHANGE_ORDER = ("lsn", "partition_id", "record_offset")
_LAG_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_snapshot_records(
    table: DataFrame, table_name: str, key: str, topic_prefix: str
) -> DataFrame:
    """Build one snapshot read event per table row, for the topic ``<topic_prefix>.<table_name>``."""
    now_ms = unix_millis(current_timestamp()).alias("ts_ms")
    event = J.to_json_record(
        lit(None).cast("string").alias("before"),
        struct(
            *(_encode_field(col(f"`{field.name}`"), field) for field in table.schema)
        ).alias("after"),
        struct(lit(table_name).alias("table"), lit(0).alias("lsn"), now_ms).alias(
            "source"
        ),
        lit("r").alias("op"),
        now_ms,
    )
    topic = f"{topic_prefix}.{table_name}"
    return to_producer_records(
        repartition_if_needed(table),
        topic,
        J.to_json_record(key),
        event,
        order=None,
        ts=current_timestamp(),
    )


def build_change_event(table_name: str, row_schema: str) -> Column:
    """Build the JSON change event for ``table_name`` from the columns ``op``, ``lsn`` and ``row``."""
    row = struct(
        *(
            _encode_field(col("row")[field.name], field)
            for field in J.struct_type(row_schema)
        )
    )
    return J.to_json_record(
        when(col("op") == "d", row).alias("before"),
        when(expr(_IS_UPSERT_SQL), row).alias("after"),
        struct(lit(table_name).alias("table"), "lsn").alias("source"),
        "op",
    )


def with_event(log: DataFrame) -> DataFrame:
    """Add ``event`` (the value as a variant, without any schema wrapper), its ``kind`` and, for envelopes, ``op``."""

    def unwrap_payload(value: Column) -> Column:
        return coalesce(
            when(
                isnotnull(J.get_member(value, "schema")), J.get_member(value, "payload")
            ),
            value,
        )

    kind = (
        when(value_size() == 0, "tombstone")
        .when(isnotnull("op"), "envelope")
        .when(J.is_object("event"), "flat")
        .otherwise("invalid")
    )
    events = with_column_once(
        log, "event", let(J.parse_bytes("record_value"), unwrap_payload)
    )
    return with_column_once(events, "op", J.as_string("event", "op")).withColumn(
        "kind", kind
    )


def decode(log: DataFrame) -> DataFrame:
    """Decode each record, with row images as JSON and invalid values as hex. A flat row is treated as ``after``."""
    kind = col("kind")
    envelope = when(isnotnull("op"), col("event"))
    before = J.get_member(envelope, "before")
    after = when(kind == "flat", col("event")).otherwise(
        J.get_member(envelope, "after")
    )
    unknown_op_label = concat(lit("Unknown ("), "op", lit(")"))
    return with_event(log).select(
        *POSITION_COLUMNS,
        "kind",
        coalesce(translated("op", OPERATIONS), unknown_op_label).alias("operation"),
        J.as_string(envelope, "source", "table").alias("source_table"),
        J.as_long(envelope, "source", "lsn").alias("lsn"),
        timestamp_micros(try_multiply(J.as_long(envelope, "ts_ms"), lit(1000))).alias(
            "event_time"
        ),
        J.as_long(before, "id").alias("before_id"),
        J.as_long(after, "id").alias("after_id"),
        when(J.is_object(before), to_json(before)).alias("before"),
        when(J.is_object(after), to_json(after)).alias("after"),
        when(kind == "invalid", lower(F.hex("record_value"))).alias("raw_hex"),
    )


def unwrap_change_events(log: DataFrame, row_schema: str) -> DataFrame:
    """Flatten change events to rows. Deletes yield the old row flagged as ``deleted``, and tombstones yield nulls."""
    is_flat = col("kind") == "flat"
    row = when(is_flat, col("event")).otherwise(_row_image())
    is_deleted = (col("op") == "d") | (
        is_flat & (J.as_string("row", "__deleted") == "true")
    )
    valid_records = with_column_once(with_event(log), "row", row).filter(
        J.is_object("row") | (col("kind") == "tombstone")
    )
    return valid_records.select(
        *POSITION_COLUMNS,
        "record_key",
        when(is_deleted, "true").when(isnotnull("row"), "false").alias("deleted"),
        *J.extract_typed_members("row", row_schema),
    )


def with_change_fields(log: DataFrame, row_schema: str, key: str = "id") -> DataFrame:
    """Add the change fields ``op``, ``lsn``, ``key`` and ``row``, plus ``problem`` for records that fail validation.

    Truncates have a null key. Tombstones count as neither changes nor errors.
    """
    error_reason = (
        when(col("kind") == "tombstone", None)
        .when(col("kind") != "envelope", col("kind"))
        .when(~col("op").isin(*OPERATIONS), "unknown_op")
        .when(isnull("lsn"), "no_lsn")
        .when((col("op") != "t") & isnull("key"), "no_key")
    )
    typed_row = let(_row_image(), lambda row: J.as_type(row, J.struct_type(row_schema)))
    return (
        with_column_once(with_event(repartition_if_needed(log)), "row", typed_row)
        .withColumns(
            {"lsn": J.as_long("event", "source", "lsn"), "key": col("row")[key]}
        )
        .select(*log.columns, "op", "lsn", "key", "row", error_reason.alias("problem"))
    )


def filter_valid_changes(records: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_change_fields` to valid changes."""
    return records.filter("op IS NOT NULL AND problem IS NULL").select(
        "key", *_CHANGE_ORDER, "op", "row"
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by key and ``lsn``, keeping the one logged last."""
    latest_change = max_by(struct("op", "row"), struct(*_CHANGE_ORDER)).alias("change")
    return (
        changes.groupBy("key", "lsn")
        .agg(latest_change)
        .select("key", "lsn", "change.*")
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per key and the latest truncate. Deletes are kept so replays can't restore a row."""
    latest_change = max_by(struct(*_CHANGE_ORDER, "op", "row"), struct(*_CHANGE_ORDER))
    return (
        changes.groupBy("key")
        .agg(latest_change.alias("change"))
        .select("key", "change.*")
    )


def get_live_rows(latest_per_key: DataFrame) -> DataFrame:
    """Return the current table rows, each with its ``lsn``, from the output of :func:`latest_changes`."""
    last_truncate_lsn = latest_per_key.filter("key IS NULL").agg(F.max("lsn")).scalar()
    is_after_truncate = coalesce(col("lsn") > last_truncate_lsn, lit(True))
    return (
        latest_per_key.filter(_IS_UPSERT_SQL)
        .filter(is_after_truncate)
        .select("row.*", "lsn")
    )


def rebuild_current_table(
    log: DataFrame, row_schema: str, key: str = "id"
) -> DataFrame:
    """Rebuild a table's current state from its full change topic."""
    return get_live_rows(
        materialize(
            latest_changes(
                filter_valid_changes(with_change_fields(log, row_schema, key))
            )
        )
    )


def build_row_history(log: DataFrame, row_schema: str, key: str = "id") -> DataFrame:
    """Build an SCD Type 2 history: each row ``version``, valid from ``from_lsn`` until ``to_lsn``, with ``ended_by``."""
    changes = materialize(
        deduplicate_changes(
            filter_valid_changes(with_change_fields(log, row_schema, key))
        )
    )
    versions = running(
        changes.filter("key IS NOT NULL"),
        ["key"],
        ["lsn"],
        version=total(expr(_IS_UPSERT_SQL).cast("int")),
        next=following(struct("lsn", "op")),
    ).filter(_IS_UPSERT_SQL)
    to_lsn = least("next.lsn", "truncated_at")
    ended_by = (
        when(to_lsn == col("truncated_at"), "truncate")
        .when(col("next.op") == "d", "delete")
        .when(isnotnull("next"), "change")
    )
    return _with_next_truncate(
        versions, changes.filter("key IS NULL").select("lsn")
    ).select(
        "row.*",
        col("version").cast("int"),
        "op",
        col("lsn").alias("from_lsn"),
        to_lsn.alias("to_lsn"),
        ended_by.alias("ended_by"),
    )


def get_state_at_lsn(versions: DataFrame, lsn: int) -> DataFrame:
    """Return the versions from :func:`build_row_history` that were valid just after the change at ``lsn``."""
    return versions.filter(
        (col("from_lsn") <= lsn) & (isnull("to_lsn") | (col("to_lsn") > lsn))
    )


def aggregate_order_totals(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders per user. The status is ``orphan`` for an unknown user and ``unassigned`` for a null user id."""
    totals = orders.groupBy("user_id").agg(
        count("*").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        count_distinct("product_name").alias("distinct_products"),
        F.max("order_date").alias("last_order_date"),
    )
    status = (
        when(isnotnull("id"), "known")
        .when(isnull("user_id"), "unassigned")
        .otherwise("orphan")
    )
    return users.join(totals, col("id") == col("user_id"), "full").select(
        coalesce("id", "user_id").alias("user_id"),
        status.alias("status"),
        "name",
        "email",
        *(
            zeroifnull(name).alias(name)
            for name in ("order_count", "total_quantity", "distinct_products")
        ),
        "last_order_date",
    )


def compute_lag_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute commit-to-capture lag percentiles (ms) per topic and UTC day. Rank error is at most ``1 / accuracy``."""
    lag_ms = try_subtract(
        J.as_long("event", "ts_ms"), J.as_long("event", "source", "ts_ms")
    )
    envelopes = with_event(repartition_if_needed(log)).filter("op IS NOT NULL")
    lags = (
        envelopes.select(
            *POSITION_COLUMNS, utc_date("ts").alias("day"), lag_ms.alias("lag")
        )
        .dropna(subset="lag")
        .distinct()
    )
    percentiles = percentile_approx("lag", list(_LAG_PERCENTILES.values()), accuracy)
    return lags.groupBy("topic", "day").agg(
        count("*").alias("changes"),
        F.max("lag").alias("max_lag"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(_LAG_PERCENTILES)
        ),
    )


def _row_image() -> Column:
    return when(expr(_IS_UPSERT_SQL), J.get_member("event", "after")).when(
        col("op") == "d", J.get_member("event", "before")
    )


def _encode_field(value: Column, field: StructField) -> Column:
    """Encode a field for a change event. Timestamps become epoch microseconds, with ``TIMESTAMP_NTZ`` read as UTC."""
    if isinstance(field.dataType, TimestampNTZType):
        seconds = (value - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(20,6)")
        value = (seconds * 1_000_000).cast("bigint")
    return (
        unix_micros(value) if isinstance(field.dataType, TimestampType) else value
    ).alias(field.name)


def _with_next_truncate(versions: DataFrame, truncates: DataFrame) -> DataFrame:
    """Add ``truncated_at``, the first truncate LSN at or after each version. Small lists are inlined to avoid a shuffle."""
    limit = MAX_INLINE_ENTRIES.get(versions.sparkSession)
    truncate_lsns = [row.lsn for row in truncates.take(limit + 1)]
    if len(truncate_lsns) <= limit:
        later_lsns = F.filter(
            lit(truncate_lsns).cast("array<bigint>"), lambda lsn: lsn >= col("lsn")
        )
        return versions.withColumn("truncated_at", array_min(later_lsns))
    truncate_markers = truncates.withColumn("truncate_lsn", col("lsn"))
    combined = materialize_if_large(
        versions.unionByName(truncate_markers, allowMissingColumns=True)
    )
    backward_filled = running(
        combined, [], [bitwise_not("lsn"), "key"], truncated_at=latest("truncate_lsn")
    )
    return backward_filled.filter("key IS NOT NULL")
