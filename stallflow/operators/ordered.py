"""Ordered window calculations per key that stay parallel under data skew.

A plain window sends all rows of a key to one task. Here a hot key is range-partitioned into slices by its sort order,
the window runs within each slice, and one summary row per slice carries the result across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from stallflow.functions.columns import ColumnOrName
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import SLICE_COLUMN, to_comparable_struct, find_hot_keys
from stallflow.schemas import EVENT_ORDER_COLUMNS


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and then merged.

    ``within`` runs over the ordered rows of one slice. ``summary`` aggregates a slice, given the rows' sort positions.
    ``carried`` runs over the ordered summaries and returns the value carried into each slice. ``combined`` merges the
    within-slice and carried values.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[str, WindowSpec], Column]
    combined: Callable[[str, str], Column] = coalesce


def total(value: ColumnOrName) -> WindowMeasure:
    """Return the running sum of ``value`` up to and including the current row, or 0 if all values so far are null."""
    return WindowMeasure(
        within=lambda row_window: zeroifnull(
            F.sum(value).over(_cumulative_frame(row_window, 0))
        ),
        summary=lambda _: F.sum(value),
        carried=lambda summary, slice_window: F.sum(summary).over(
            _cumulative_frame(slice_window, -1)
        ),
        combined=lambda within_col, carried_col: col(within_col)
        + zeroifnull(carried_col),
    )


def running_count() -> WindowMeasure:
    """Return the 1-based row number within the key, as a 64-bit integer."""
    return total(lit(1))


def greatest(value: ColumnOrName) -> WindowMeasure:
    """Return the running maximum of ``value`` up to and including the current row."""
    return WindowMeasure(
        within=lambda row_window: F.max(value).over(_cumulative_frame(row_window, 0)),
        summary=lambda _: F.max(value),
        carried=lambda summary, slice_window: F.max(summary).over(
            _cumulative_frame(slice_window, -1)
        ),
        combined=F.greatest,
    )


def latest(value: ColumnOrName) -> WindowMeasure:
    """Return the last non-null ``value`` up to and including the current row."""
    return _last_non_null(value, 0)


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return the last non-null ``value`` before the current row."""
    return _last_non_null(value, -1)


def following(value: ColumnOrName) -> WindowMeasure:
    """Return the next row's ``value``, or null for the last row. ``value`` itself must never be null."""
    return WindowMeasure(
        within=lambda row_window: lead(value).over(row_window),
        summary=lambda position: min_by(value, position),
        carried=lambda summary, slice_window: lead(summary).over(slice_window),
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed per key in ascending ``order``. With no keys, the window is global."""
    hot_keys = find_hot_keys(df, keys, order)
    if hot_keys is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )

    sliced_df = hot_keys.sliced(df)
    row_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    slice_id = to_comparable_struct([*keys, SLICE_COLUMN])
    # Only one row per slice of a hot key, so this is small enough to broadcast.
    carried_df = (
        sliced_df.filter(isnotnull(SLICE_COLUMN))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                measure.summary(hot_keys.position).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            slice_id.alias("_slice_id"),
            *(
                measure.carried(name, slice_window).alias(f"_inherited_{name}")
                for name, measure in measures.items()
            ),
        )
    )
    return (
        sliced_df.withColumns(
            {name: measure.within(row_window) for name, measure in measures.items()}
        )
        .join(broadcast(carried_df), slice_id == col("_slice_id"), "left")
        .withColumns(
            {
                name: measure.combined(name, f"_inherited_{name}")
                for name, measure in measures.items()
            }
        )
        .select(*df.columns, *measures)
    )


def join_as_of(
    df: DataFrame, events_df: DataFrame, keys: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add measures to each row, computed over the events with the same key at or before the row's timestamp.

    Both inputs have ``keys``, ``ts`` and ``seq``; the measures read columns that only ``events_df`` has. The inputs are
    unioned and sorted instead of joined, so the cost scales with the sum of their sizes rather than the product.
    """
    union_df = events_df.withColumn("_asks", lit(False)).unionByName(
        df.withColumn("_asks", lit(True)), allowMissingColumns=True
    )
    return (
        running(union_df, keys, ["ts", "_asks", "seq"], **measures)
        .filter("_asks")
        .select(*df.columns, *measures)
    )


def build_active_periods(
    events_df: DataFrame, keys: Sequence[str], on: str
) -> DataFrame:
    """Collapse state events into the periods in which the boolean column ``on`` was true.

    Returns one row per activation event, with its ``ts`` as ``valid_from`` and ``seq`` as ``opened_seq``. ``valid_to``
    and ``closed_seq`` are null while the period is open. Events that repeat the current state are ignored.
    """
    lagged_df = running(events_df, keys, EVENT_ORDER_COLUMNS, _was_on=previous(on))
    transitions_df = materialize_if_large(
        lagged_df.filter(col(on) != coalesce("_was_on", lit(False))).drop("_was_on")
    )
    periods_df = running(
        transitions_df,
        keys,
        EVENT_ORDER_COLUMNS,
        valid_to=following("ts"),
        closed_seq=following("seq"),
    )
    return (
        periods_df.filter(on)
        .drop(on)
        .withColumnsRenamed({"ts": "valid_from", "seq": "opened_seq"})
    )


def top_n(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows of the whole table, with a 1-based ``position``."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so only each task's top rows for a hot key are shuffled.
    """
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col("rank") <= limit)


def _last_non_null(value: ColumnOrName, frame_end: int) -> WindowMeasure:
    return WindowMeasure(
        within=lambda row_window: last(value, ignorenulls=True).over(
            _cumulative_frame(row_window, frame_end)
        ),
        summary=lambda position: max_by(value, when(isnotnull(value), position)),
        carried=lambda summary, slice_window: last(summary, ignorenulls=True).over(
            _cumulative_frame(slice_window, -1)
        ),
    )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
