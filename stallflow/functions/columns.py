"""Small helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    create_map,
    explode,
    get,
    getbit,
    inline,
    lit,
    sha2,
    shiftright,
    substring,
    transform,
    try_element_at,
    zeroifnull,
)

ColumnOrName = Column | str

# Each Spark bitmap holds 2 ** BITMAP_BITS positions.
BITMAP_BITS = 15


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return get(transform(array(value), lambda x: body(x)), 0)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    With a plain ``withColumn``, Catalyst would inline the expression into every downstream filter that references it.
    """
    return df.withColumn(name, explode(array(value)))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one from ``createDataFrame``."""
    return (
        spark.range(0).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )


def collect_single_row(df: DataFrame) -> list:
    """Collect the values of a single-row DataFrame. Unlike with ``first()``, timestamps are timezone-aware."""
    return [values[0].as_py() for values in df.toArrow().columns]


def translated(value: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up ``value`` in a small literal map, returning null if the key is missing."""
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), value
    )


def bitmap_contains(bitmap: ColumnOrName, position: Column) -> Column:
    """Check whether a bit is set in a ``bitmap_construct_agg`` result. A null bitmap is treated as empty."""
    byte = conv(F.hex(substring(bitmap, shiftright(position, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return zeroifnull(getbit(byte, position % 8)) == 1


def stable_id(kind: str, *key_columns: ColumnOrName) -> Column:
    """Hash ``kind`` and the key columns into a deterministic 128-bit ID that is stable across replays."""
    return substring(sha2(concat_ws(":", lit(kind), *key_columns), 256), 1, 32)
