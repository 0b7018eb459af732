"""Planning decisions based on a DataFrame's input size. Sizes come from plan statistics, without running a Spark job."""

from pyspark.sql import DataFrame, SparkSession

from stallflow.settings import SMALL_INPUT_BYTES
from stallflow.sources.scratch import materialize

# Inputs below this size are not worth parallelizing.
_ONE_CORE_BYTES = 400 << 10

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the sources ``rows`` reads. Spark reports a source of unknown size as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    return input_bytes(rows) < SMALL_INPUT_BYTES.get(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's broadcast join threshold."""
    return int(
        rows._jdf.queryExecution().analyzed().stats().sizeInBytes()
    ) <= _broadcast_threshold(rows)


def is_file_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` only filters and projects a file scan, so file size is a good proxy for its size."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` can be broadcast, based on both Spark's estimate and the size of its sources."""
    return fits_broadcast(rows) and (
        is_small(rows)
        or is_file_scan(rows)
        and input_bytes(rows) <= _broadcast_threshold(rows)
    )


def target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_if_needed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive per-row work if the input is worth parallelizing but has fewer splits than cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        _ONE_CORE_BYTES <= input_bytes(rows) < num_cores * _MIN_SPLIT_BYTES
    )
    return rows.repartition(num_cores, *keys) if needs_repartition else rows


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be reused, unless it is small and therefore cheaper to recompute."""
    return rows if is_small(rows) else materialize(rows)


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
