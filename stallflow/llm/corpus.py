"""Shared helpers for corpus operators.

A corpus is a table with an integer ``doc_id``, a ``text`` and any other columns. Unless an operator states otherwise:

* Null text is treated as empty, and text is never truncated.
* Rows with the same id and text are one document, and each of them receives that document's result.
* Documents are ordered by id, nulls last. Different texts with the same id are ordered by their hash.
* Other columns pass through regardless of name, except that a result column replaces an input column of the same name.
* Empty input produces an empty result with the usual schema.
"""

import string
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from stallflow.llm.batches import chunk_batches
from stallflow.operators.sizing import input_bytes, target_task_count
from stallflow.settings import IntSetting
from stallflow.sources.scratch import materialize

DOC_KEY = ["doc", "version"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of narrow rows (a few numeric columns each) per broadcast.
BROADCAST_ROWS = IntSetting("spark.stallflow.broadcastRows", 2_000_000)

_MAX_ID = 2**63 - 1
_TINY_FILE_BYTES = 1 << 20
_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key() -> list[Column]:
    """Return the non-null ``DOC_KEY`` columns, which identify and order documents."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("doc"),
        xxhash64("text").alias("version"),
    ]


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_rows(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions with working columns, and append ``columns``."""
    return docs_df.select(struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, *names: str, **expressions: Column) -> DataFrame:
    """Reverse :func:`pack_rows` and add the working columns ``names`` and the given ``expressions``.

    An added column replaces any original column of the same name.
    """
    results = {name: col(name) for name in names} | {
        name: expr.alias(name) for name, expr in expressions.items()
    }
    row_cols = [
        results.pop(name.lower(), col("row")[name].alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*row_cols, *results.values())


def with_struct_fields(docs_df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it only once regardless of downstream filters."""
    packed_df = pack_rows(docs_df, inline(array(struct_col)))
    return unpack_rows(packed_df, *packed_df.columns[1:])


def join_by_document(
    rows: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join text rows to narrow results on ``DOC_KEY``, using a shuffle hash join to avoid sorting the text."""
    return rows.join(results_df.hint("shuffle_hash"), DOC_KEY, how)


def skew_join_totals(
    rows: DataFrame, totals_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on the integer column ``join_key``, which may be heavily skewed.

    Spark only splits a skewed partition if both sides come directly from a shuffle. Joining on the bitwise complement
    of the key prevents reuse of the aggregate's partitioning, which forces that shuffle.
    """
    rekeyed_df = (
        totals_df.withColumn("complement", bitwise_not(join_key))
        .drop(join_key)
        .hint("shuffle_hash")
    )
    return rows.join(rekeyed_df, bitwise_not(join_key) == col("complement"), how).drop(
        "complement"
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for expensive work, with an explicit count so that Spark doesn't coalesce by size."""
    return rows.repartition(target_task_count(rows.sparkSession), *keys)


def map_text_chunks(
    func: Callable[[pa.Array], Mapping[str, object]], schema: str, text: Column
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF and return its output arrays as a struct column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.record_batch(func(chunk["text"])).to_struct_array()

    return arrow_udf(apply, schema)(text)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and let Spark clean up the upstream shuffle files.

    If partition coalescing is disabled, a small table is first repartitioned to the core count to avoid tiny files.
    """
    spark = rows.sparkSession
    conf = rows.sparkSession.conf
    cores = spark.sparkContext.defaultParallelism
    tasks = target_task_count(spark)
    if (
        conf.get(_COALESCE_PARTITIONS_CONF) == "false"
        and tasks > cores
        and input_bytes(rows) < tasks * _TINY_FILE_BYTES
    ):
        rows = rows.repartition(cores)
    previous_cleanup = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)


def select_labelled_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for the documents labelled 0 or 1 in ``label_col``.

    Null labels are ignored, and conflicting labels resolve to 1. If ``max_examples`` is set, only that many labels are
    used, chosen by lowest id hash.
    """
    valid_df = (
        labels_df.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("boolean").alias("label"))
    )
    if max_examples is not None:
        valid_df = valid_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    can_broadcast = (max_examples or labels_df.count()) <= BROADCAST_ROWS.get(
        docs_df.sparkSession
    )
    return docs_df.select("doc_id", "text").join(
        broadcast(valid_df) if can_broadcast else valid_df, "doc_id"
    )
