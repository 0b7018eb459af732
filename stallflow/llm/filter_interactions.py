"""Measure what each document filter removes under every filter order, and attribute removals by Shapley value.

Filtering is modelled as a cooperative game in which a coalition's value is the number of documents that fail any of its
filters. Each step of an order removes the difference between two coalition values, and a filter's Shapley value is the
difference between two potentials (Hart and Mas-Colell, Econometrica 1989). The text is therefore scanned only once, and
everything else is derived from the document count for each failure pattern.

A null text or source is treated as empty, and text is never truncated. Every row is counted, including duplicates.
Conflicting labels resolve to 1. Other columns are ignored, and empty input produces an empty result.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    factorial,
    from_json,
    inline,
    lit,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from stallflow.functions.columns import with_column_once
from stallflow.llm.corpus import WORD_PATTERN, key, matches, stored, text_or_empty

# Sentinel for the exact-duplicate filter: a document fails if its text occurs under a smaller id anywhere in the table.
# Null ids sort last.
DUPLICATE_FILTER = "later copy"

# Maps each one-character filter name to the SQL condition, over ``text`` and ``words``, under which a document fails.
STANDARD_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": DUPLICATE_FILTER,
}

# Counts of all documents, those labelled as good quality, and those labelled as toxic.
_COUNT_COLUMNS = ("documents", "good", "toxic")


def evaluate_filters(
    docs_df: DataFrame, filters: Mapping[str, str] = STANDARD_FILTERS
) -> DataFrame:
    """Return each row's ``doc_id``, its source as ``part``, and a ``failed`` bitmask with bit ``n`` for filter ``n``."""
    filter_bits = [
        (condition, 1 << index) for index, condition in enumerate(filters.values())
    ]
    sql_bits = (
        when(expr(condition), bit).otherwise(0)
        for condition, bit in filter_bits
        if condition != DUPLICATE_FILTER
    )
    duplicate_mask = sum(
        bit for condition, bit in filter_bits if condition == DUPLICATE_FILTER
    )

    part = coalesce(col("source").cast("string"), lit("")).alias("part")
    texts_df = docs_df.select("doc_id", key()[0], part, text_or_empty().alias("text"))
    evaluated_df = with_column_once(
        texts_df, "words", matches(col("text"), WORD_PATTERN)
    ).select(
        "doc_id",
        "doc",
        "part",
        sum(sql_bits, lit(0)).alias("failed"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    if not duplicate_mask:
        return evaluated_df.select("doc_id", "part", "failed")
    evaluated_df = stored(evaluated_df)
    canonical_df = evaluated_df.groupBy("digest").agg(
        F.min("doc").alias("doc"), lit(0).alias("copy_bits")
    )
    # Including the id in the join key avoids skew by spreading a heavily duplicated text across all tasks.
    flagged_df = evaluated_df.join(canonical_df, ["digest", "doc"], "left").fillna(
        duplicate_mask, "copy_bits"
    )
    return flagged_df.selectExpr("doc_id", "part", "failed | copy_bits AS failed")


def count_failure_patterns(failures_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Count ``documents``, ``good`` and ``toxic`` per ``part`` and failure pattern from :func:`evaluate_filters`."""
    flags_df = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    counts = (
        F.count("*").alias("documents"),
        count_if("good").alias("good"),
        count_if("toxic").alias("toxic"),
    )
    return (
        failures_df.join(flags_df.filter("good OR toxic"), "doc_id", "left")
        .groupBy("part", "failed")
        .agg(*counts)
    )


def build_coalition_games(patterns_df: DataFrame, num_filters: int) -> DataFrame:
    """Return each ``part`` with its ``total`` document count and per-coalition ``removes`` and ``potential`` arrays.

    The arrays are indexed by the bitmask of a coalition's filters. A coalition's potential is the sum of its value and
    its leave-one-out potentials, divided by its size. It is stored multiplied by the factorial of that size so that it
    remains an integer.
    """
    filter_bits = lit([1 << index for index in range(num_filters)])

    def sum_array(counts: Column) -> Column:
        return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)

    def compute_value(coalition: Column) -> Column:
        matched = F.filter(
            "patterns", lambda pattern: pattern["failed"].bitwiseAND(coalition) != 0
        )
        return struct(
            *(
                sum_array(matched[count_col]).alias(count_col)
                for count_col in _COUNT_COLUMNS
            )
        )

    def append_potential(acc: Column, coalition: Column) -> Column:
        member_bits = F.filter(filter_bits, lambda bit: coalition.bitwiseAND(bit) != 0)
        leave_one_out_sum = sum_array(
            transform(member_bits, lambda bit: acc[coalition - bit])
        )
        scaled_value = (
            factorial(bit_count(coalition) - 1) * col("removes")[coalition]["documents"]
        )
        return array_append(acc, scaled_value + leave_one_out_sum)

    grand_coalition = lit((1 << num_filters) - 1)
    # The collected list is bounded: each part has at most one pattern per coalition.
    grouped_df = patterns_df.groupBy("part").agg(
        F.sum("documents").alias("total"),
        collect_list(struct("failed", *_COUNT_COLUMNS)).alias("patterns"),
    )
    values_df = with_column_once(
        grouped_df,
        "removes",
        transform(sequence(lit(0), grand_coalition), compute_value),
    )
    potentials = aggregate(
        sequence(lit(1), grand_coalition),
        lit([0]).cast("array<long>"),
        append_potential,
    )
    return with_column_once(values_df, "potential", potentials).drop("patterns")


def audit(
    docs_df: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    orders: Iterable[str] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, for the given ``orders`` (default: all).

    Each row counts the documents that are ``kept`` after the step, are ``removed`` by it, fail its ``filter`` but were
    removed earlier (``redundant``), or fail only that filter (``unique_fails``). ``good_lost`` and ``toxic_lost`` count
    the step's removals labelled good and toxic. ``shapley`` is the filter's removals summed over all possible orders.
    """
    filter_names = list(filters)
    grand_coalition = (1 << len(filters)) - 1
    if not filter_names or any(len(name) != 1 for name in filter_names):
        raise ValueError(
            "there must be a filter, and each must be named by one character"
        )
    steps = _steps(
        filter_names,
        map("".join, permutations(filter_names)) if orders is None else orders,
    )
    prior_mask = col("before")
    filter_bit = col("own")
    removes = col("removes")
    potential = col("potential")

    def marginal_gain(coalition: Column, count_col: str = "documents") -> Column:
        return (
            removes[coalition + filter_bit][count_col] - removes[coalition][count_col]
        )

    games_df = build_coalition_games(
        count_failure_patterns(evaluate_filters(docs_df, filters), labels),
        len(filter_names),
    )
    return games_df.select("*", inline(steps)).select(
        *("part", "filter_order", "step"),
        (col("total") - removes[prior_mask + filter_bit]["documents"]).alias("kept"),
        marginal_gain(prior_mask).alias("removed"),
        (removes[filter_bit]["documents"] - marginal_gain(prior_mask)).alias(
            "redundant"
        ),
        marginal_gain(grand_coalition - filter_bit).alias("unique_fails"),
        marginal_gain(prior_mask, "good").alias("good_lost"),
        marginal_gain(prior_mask, "toxic").alias("toxic_lost"),
        (
            potential[grand_coalition]
            - len(filter_names) * potential[grand_coalition - filter_bit]
        ).alias("shapley"),
        "filter",
    )


def _steps(filter_names: Sequence[str], orders: Iterable[str]) -> Column:
    """Build an array of all steps in ``orders``, each with its filter bit (``own``) and prior filters (``before``)."""
    filter_bits = {name: 1 << index for index, name in enumerate(filter_names)}
    steps = []
    for order in orders:
        if sorted(order) != sorted(filter_names):
            raise ValueError(
                f"{order!r} is no order of the filters {''.join(filter_names)!r}"
            )
        for index, name in enumerate(order):
            coalitions = {
                "own": filter_bits[name],
                "before": sum(map(filter_bits.get, order[:index])),
            }
            steps.append(
                {"filter_order": order, "step": index + 1, "filter": name, **coalitions}
            )
    schema = "array<struct<filter_order: string, step: int, filter: string, own: int, before: int>>"
    return from_json(lit(json.dumps(steps)), schema)
