"""Operations on raw topic logs: offsets, compaction, retention, mirroring and inspection."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    create_map,
    greatest,
    isnull,
    length,
    lit,
    max_by,
    octet_length,
    pmod,
    shiftright,
    struct,
    substring,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from stallflow.functions.columns import translated
from stallflow.functions.text import decode_utf8_lossy, non_empty
from stallflow.functions.times import format_utc
from stallflow.operators.ordered import running, total
from stallflow.operators.sizing import materialize_if_large, repartition_if_needed
from stallflow.schemas import POSITION_COLUMNS

TIMESTAMP_TYPES = {0: "Unknown", 1: "Create", 2: "LogAppend"}

PARTITION_KEY_COLUMNS = ("topic", "partition_id")
OFFSET_BLOCK_COLUMNS = (*PARTITION_KEY_COLUMNS, "block")

# A Spark bitmap holds 2 ** _BLOCK_BITS offsets.
_BLOCK_BITS = 15


def filter_topics(log: DataFrame, *topics: str) -> DataFrame:
    return log.filter(col("topic").isin(*topics))


def apply_cluster_alias(log: DataFrame, alias: str) -> DataFrame:
    """Prefix topic names with the source cluster alias, as they appear on a mirror cluster."""
    return log.withColumn("topic", concat(lit(f"{alias}."), "topic"))


def topic_matches(patterns: Sequence[str]) -> Column:
    """Return a predicate that checks whether the topic name fully matches any of the regular expressions."""
    if not patterns:
        return lit(False)
    return col("topic").rlike("|".join(rf"\A(?:{pattern})\z" for pattern in patterns))


def deduplicate_records(log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate records by topic, partition and offset. A record resent at a different offset is not a duplicate.

    If ``columns`` are given, only those and the position columns are returned.
    """
    log = repartition_if_needed(
        log.select(*POSITION_COLUMNS, *columns) if columns else log, *POSITION_COLUMNS
    )
    # Duplicates are identical rows, so distinct() works and avoids dropDuplicates' sorts, but it can't compare maps.
    return (
        log.dropDuplicates(POSITION_COLUMNS)
        if "headers" in log.columns
        else log.distinct()
    )


def with_headers(log: DataFrame) -> DataFrame:
    """Ensure every record has a ``headers`` map, defaulting to an empty map if it is null or the column is missing."""
    empty_map = create_map().cast("map<string, string>")
    return log.withColumn(
        "headers",
        coalesce("headers", empty_map) if "headers" in log.columns else empty_map,
    )


def value_size() -> Column:
    """Return the size of the record value in bytes, or 0 if it is null."""
    return zeroifnull(octet_length("record_value")).cast("bigint")


def offset_block() -> Column:
    return shiftright("record_offset", _BLOCK_BITS).alias("block")


def offset_bit() -> Column:
    return pmod("record_offset", 1 << _BLOCK_BITS)


def compute_offset_ranges(log: DataFrame) -> DataFrame:
    """Return the offset range of each partition, with per-topic totals.

    Offset gaps count toward ``messages_available`` but not ``records``. Distinct offsets are counted with bitmaps, so
    only about one bit per record is shuffled.
    """
    block_stats = log.groupBy(*PARTITION_KEY_COLUMNS, offset_block()).agg(
        F.min("record_offset").alias("low"),
        F.max("record_offset").alias("high"),
        bitmap_count(bitmap_construct_agg(offset_bit())).alias("records"),
    )
    partition_stats = block_stats.groupBy(*PARTITION_KEY_COLUMNS).agg(
        F.min("low").alias("low_offset"),
        (F.max("high") + 1).alias("high_offset"),
        (F.max("high") + 1 - F.min("low")).alias("messages_available"),
        F.sum("records").alias("records"),
    )
    by_topic = Window.partitionBy("topic")
    return partition_stats.withColumns(
        {
            "partition_count": count("*").over(by_topic),
            "total_messages": F.sum("messages_available").over(by_topic),
        }
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Keep the latest record per key and partition. Tombstones (null values) delete their key; null keys are dropped."""
    keys = (*PARTITION_KEY_COLUMNS, "record_key")
    payload = struct(*(name for name in log.columns if name not in keys))
    latest = (
        log.filter("record_key IS NOT NULL")
        .groupBy(*keys)
        .agg(max_by(payload, "record_offset").alias("latest"))
    )
    return (
        latest.select(*keys, "latest.*")
        .filter("record_value IS NOT NULL")
        .select(*log.columns)
    )


def apply_retention(
    log: DataFrame, now: datetime, max_age_ms: int, max_bytes: int
) -> DataFrame:
    """Keep records within both the age limit and the per-partition size limit, adding ``size_bytes`` and ``tail_bytes``.

    ``tail_bytes`` is the total size of the record and all later records in its partition, regardless of age. Records
    with a null timestamp never expire by age. Only positions and sizes are sorted; keys and values are joined back
    afterwards for the retained records.
    """
    sizes = materialize_if_large(
        log.select(*POSITION_COLUMNS, value_size().alias("size_bytes")).distinct()
    )
    tail_sizes = running(
        sizes,
        PARTITION_KEY_COLUMNS,
        [bitwise_not("record_offset")],
        tail_bytes=total("size_bytes"),
    )
    within_limit = materialize_if_large(
        tail_sizes.filter(col("tail_bytes") <= max_bytes)
    )
    cutoff = timestamp_micros(unix_micros(lit(now)) - max_age_ms * 1000)
    return deduplicate_records(
        log.filter(isnull("ts") | (col("ts") >= cutoff)).join(
            within_limit, list(POSITION_COLUMNS)
        )
    )


def preview_records(log: DataFrame, width: int = 500) -> DataFrame:
    """Return a human-readable view of each record, with its value truncated to ``width`` characters."""
    value_text = coalesce(decode_utf8_lossy("record_value"), lit(""))
    time_text = when(
        unix_micros("ts") != 0, format_utc("ts", "yyyy-MM-dd HH:mm:ss.SSS")
    ).otherwise("N/A")
    return deduplicate_records(log).select(
        *POSITION_COLUMNS,
        non_empty(decode_utf8_lossy("record_key")).alias("key_text"),
        value_size().alias("size_bytes"),
        time_text.alias("time_text"),
        coalesce(
            translated("ts_type", TIMESTAMP_TYPES), col("ts_type").cast("string")
        ).alias("time_type"),
        substring(value_text, 1, width).alias("preview"),
        greatest(length(value_text) - width, lit(0)).cast("bigint").alias("chars_cut"),
    )
