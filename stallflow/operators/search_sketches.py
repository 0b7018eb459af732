"""Approximate search statistics from fixed-size sketches."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    zeroifnull,
)

from stallflow.functions.times import utc_date

# A sketch with 2**14 buckets has a standard error of 0.8%.
_HLL_PRECISION = 14

# Sketches are first merged in this many groups, so that no single task has to merge one from every other task.
_MERGE_GROUPS = 64


def build_daily_reach_sketches(searches: DataFrame) -> DataFrame:
    """Return the search count and a HyperLogLog sketch of the clients per UTC day and term."""
    return searches.groupBy(utc_date("ts").alias("day"), "search_term").agg(
        count("*").alias("searches"),
        hll_sketch_agg("client_id", _HLL_PRECISION).alias("clients"),
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Roll up searches and estimated distinct clients by day and term, by term, by day and overall. Null means "all"."""
    grouped = sketches.groupingSets(
        [["day", "search_term"], ["search_term"], ["day"]], "day", "search_term"
    )
    return grouped.agg(*_reach_aggregates()).unionByName(
        sketches.agg(*_reach_aggregates()), allowMissingColumns=True
    )


def estimate_reach_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the search count and estimated distinct clients per term over an inclusive date range."""
    return (
        sketches.filter(col("day").between(first_day, last_day))
        .groupBy("search_term")
        .agg(*_reach_aggregates())
    )


def find_frequent_words(searches: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every lowercased word that makes up at least ``min_share`` of all searched words, and none below half that.

    The frequent-items sketch is sized for an error under a quarter of ``min_share``, and the cutoff lies midway between
    the two bounds.
    """
    max_items_tracked = math.ceil(16 / min_share)
    words = searches.select(
        explode("search_words").alias("word"), spark_partition_id().alias("task")
    )
    partial_sketches = words.groupBy(col("task") % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(lower(word), {max_items_tracked}) AS sketch"),
        count("*").alias("words"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail with no sketches to combine.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("words").alias("total_words"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
            "total_words",
        )
        .filter(col("count") >= 0.75 * min_share * col("total_words"))
        .selectExpr("item AS word", "count AS estimate", "total_words")
    )


def _reach_aggregates() -> list[Column]:
    return [
        zeroifnull(F.sum("searches")).alias("searches"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("reach"),
    ]
