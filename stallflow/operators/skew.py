"""Mitigate data skew by detecting hot keys and splitting them into slices, so that tasks get similar row counts.

Split points are sample quantiles, so they adapt to the data: a burst within one second is split like any other range.
Sampling only determines the split points. Every row is still processed, and keys that are not hot are not split.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stallflow.functions.columns import ColumnOrName, column
from stallflow.operators.sizing import (
    can_broadcast,
    fits_broadcast,
    is_file_scan,
    is_small,
    target_task_count,
)
from stallflow.settings import MIN_SLICE_ROWS
from stallflow.sources.scratch import materialize

SLICE_COLUMN = "_slice"
TASK_COLUMN = "_task"

# Enough samples to keep slice size variation around 25%, and enough slices per task to average that out.
_SAMPLES_PER_SLICE = 16
_SLICES_PER_TASK = 4

# Output row budget for one tile of a many-to-many join, as a multiple of the slice size.
_SLICES_PER_TILE = 16


def to_comparable_struct(columns: Sequence[ColumnOrName]) -> Column:
    """Combine columns into a struct that compares field by field, with nulls first and null-safe equality."""
    return struct(
        *(
            column(col).alias(f"_{index}")
            for index, col in enumerate(columns or [lit(0)])
        )
    )


@dataclass(frozen=True)
class HotKeySplits:
    """Split points for each hot key.

    There are at most a few split points per cluster task regardless of data size, so they can be broadcast. Keys are
    identified by hash: a collision only causes a key to be split unnecessarily.
    """

    key: Column
    position: Column
    cuts: DataFrame
    most_cuts: int

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index, which is non-decreasing in ``position`` and null for keys that are not hot."""

        def search_step(index: Column, stride: Column) -> Column:
            return when(
                get("_cuts", index + stride - 1) <= self.position, index + stride
            ).otherwise(index)

        strides = [1 << power for power in reversed(range(self.most_cuts.bit_length()))]
        slice_index = aggregate(
            lit(strides), lit(0), search_step
        )  # Binary search over the split points.
        return self._with_slice(rows, when(isnotnull("_cuts"), slice_index))

    def replicated(self, rows: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per slice of that key."""
        return self._with_slice(
            rows, explode_outer(sequence(lit(0), array_size("_cuts")))
        )

    def _with_slice(self, rows: DataFrame, slice_index: Column) -> DataFrame:
        with_split_points = rows.withColumn("_key", self.key).join(
            broadcast(self.cuts), "_key", "left"
        )
        return with_split_points.withColumn(SLICE_COLUMN, slice_index).drop(
            "_key", "_cuts"
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> HotKeySplits | None:
    """Return split points along ``order_by`` for keys with too many rows for one task, or None if there are none."""
    if is_small(rows):
        return None
    spark = rows.sparkSession
    key_hash = xxhash64(to_comparable_struct(keys))
    position = to_comparable_struct(order_by)
    sample_hash = xxhash64("_key", "position")
    sample_interval = max(1, MIN_SLICE_ROWS.get(spark) // _SAMPLES_PER_SLICE)
    num_slices = slice_count(spark)

    sample = (
        rows.select(key_hash.alias("_key"), position.alias("position"))
        .filter(sample_hash % sample_interval == 0)
        .distinct()
        .persist()
    )
    try:
        sample_interval *= 1 + sample.count() // (num_slices * _SAMPLES_PER_SLICE)
        split_points = (
            sample.filter(sample_hash % sample_interval == 0)
            .withColumn(
                "number",
                row_number().over(Window.partitionBy("_key").orderBy("position")),
            )
            .filter(F.col("number") % _SAMPLES_PER_SLICE == 0)
            .groupBy("_key")
            .agg(sort_array(collect_list("position")).alias("_cuts"))
            .toArrow()
        )
    finally:
        sample.unpersist()
    if split_points.num_rows == 0:
        return None
    return HotKeySplits(
        key_hash,
        position,
        spark.createDataFrame(split_points),
        max(map(len, split_points["_cuts"])),
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[ColumnOrName],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to ``table``, handling key skew in ``rows``. ``how`` must be an inner or a left join.

    The table is broadcast if it is small enough; a table derived from large data is materialized first to get its size.
    Otherwise hot keys are salted by ``spread_by``, which should vary within a key. Adaptive query execution (AQE) alone
    is not enough here: it doesn't split a skewed join whose other side comes directly from an aggregation.
    """
    # Spark's estimates ignore explode and multiply across joins, so it may mistake ``rows`` for the smaller side.
    may_broadcast_wrong_side = (
        how == "inner" and fits_broadcast(rows) and not fits_broadcast(table)
    )
    if may_broadcast_wrong_side or not (
        is_small(table) or is_small(rows) or is_file_scan(table)
    ):
        table = materialize(table)
    if can_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    splits = find_hot_keys(rows, keys, [xxhash64(*spread_by)])
    if splits is None:
        return rows.join(table, list(keys), how)
    salted, replicated = (
        df.fillna(0, SLICE_COLUMN)
        for df in (splits.sliced(rows), splits.replicated(table))
    )
    return salted.join(replicated, [*keys, SLICE_COLUMN], how).drop(SLICE_COLUMN)


def fan_out(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner join whose output may be much larger than its input.

    Hot keys are detected by counting rows and joined with :func:`join_tiles`.
    """
    spark = left.sparkSession
    if is_small(left) and is_small(right):
        return left.repartition(spark.sparkContext.defaultParallelism, left_id).join(
            right, key
        )

    num_bands = band_count(spark, count("*"))
    left_bands = left.groupBy(key).agg(num_bands.alias("_rows"))
    right_bands = right.groupBy(key).agg(num_bands.alias("_cols"))
    grid_sizes = materialize(
        left_bands.join(right_bands, key).filter("_rows * _cols > 1")
    )
    if grid_sizes.isEmpty():
        return left.repartition(slice_count(spark), key).join(
            right.repartition(slice_count(spark), key), key
        )
    join_sides = lookup(left, grid_sizes, [key], [left_id]), lookup(
        right, grid_sizes, [key], [right_id]
    )
    return join_tiles(*join_sides, [key], left_id, right_id)


def join_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join by hashing each key's rows into bands by id and joining each pair of bands (a tile) independently.

    Both inputs must carry the key's left band count in ``_rows`` and right band count in ``_cols``. Null means one.
    """
    tile_keys = [*keys, "_rows", "_cols"]

    def partition_by_tile(
        df: DataFrame, row_id: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            df.fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, pmod(xxhash64(row_id), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), F.col(replica_col) - 1)))
            .repartition(slice_count(df.sparkSession), *tile_keys)
        )

    # Both sides are already co-partitioned, so a broadcast would only add a job.
    tiled_right = partition_by_tile(right, right_id, "_cols", "_rows").hint("merge")
    return (
        partition_by_tile(left, left_id, "_rows", "_cols")
        .join(tiled_right, tile_keys)
        .drop("_rows", "_cols")
    )


def join_in_bands(
    left: DataFrame, right: DataFrame, key: str, band_col: str, left_id: str, tasks: int
) -> DataFrame:
    """Inner join on ``key`` and ``band_col``, co-locating rows with the same band and ``left_id`` in one task.

    Grouping the result by ``TASK_COLUMN`` and any other columns needs no shuffle. Bands must be in ``range(tasks)``.
    A band over twice the average size in ``left`` is salted by ``left_id``. Materialize ``left``, as it is read twice.
    """
    band_sizes = dict(left.groupBy(band_col).count().collect())
    max_rows = max(
        MIN_SLICE_ROWS.get(left.sparkSession), 2 * sum(band_sizes.values()) / tasks
    )
    num_salts = get(
        lit(
            [
                math.ceil(band_sizes.get(band_id, 1) / max_rows)
                for band_id in range(tasks)
            ]
        ),
        F.col(band_col),
    )

    def partition_by_task(df: DataFrame, salt: Column) -> DataFrame:
        task_id = pmod(F.col(band_col) + F.col("_part"), tasks).cast("int")
        # Inputs that are hash-partitioned on only one of the join keys would be shuffled again.
        return (
            df.withColumn("_part", salt)
            .withColumn(TASK_COLUMN, task_id)
            .drop("_part")
            .repartitionById(tasks, TASK_COLUMN)
        )

    replicated = partition_by_task(
        right, explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    return partition_by_task(left, pmod(xxhash64(left_id), num_salts)).join(
        replicated, [key, band_col, TASK_COLUMN]
    )


def band_count(spark: SparkSession, rows: Column) -> Column:
    """Return the number of bands :func:`join_tiles` should use for a key whose row count is ``rows``."""
    return ceil(rows / math.isqrt(_SLICES_PER_TILE * MIN_SLICE_ROWS.get(spark)))


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices needed to balance skewed work across the cluster's tasks."""
    return _SLICES_PER_TASK * target_task_count(spark)
