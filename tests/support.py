"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stallflow import settings
from stallflow.functions.json_values import struct_type
from stallflow.schemas import TABLE_SCHEMAS
from stallflow.sources.folder import Folder

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# Thresholds low enough that a few dozen rows exercise the code paths for large inputs, hot keys and long word lists.
LARGE_INPUT_CONF = {
    settings.SMALL_INPUT_BYTES.name: 0,
    settings.MIN_SLICE_ROWS.name: 4,
    settings.MAX_INLINE_ENTRIES.name: 1,
    settings.MAX_BROADCAST_CHARS.name: 0,
}


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys become null). ``schema`` may be an input table name."""
    arrow_schema = to_arrow_schema(struct_type(TABLE_SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def events(rows: Iterable[Mapping], first_seq: int = 1) -> list[dict]:
    """Assign sequence numbers in arrival order, with default timestamps one second apart."""
    return [
        {"seq": seq, "ts": at(seq), **row} for seq, row in enumerate(rows, first_seq)
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_values(df: DataFrame, *columns: str, order_by: str = "seq") -> list:
    """Collect ``columns`` sorted by ``order_by``, as scalars for a single column and as tuples otherwise."""
    sorted_rows = sorted(collect_rows(df), key=lambda row: row[order_by])
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in sorted_rows
    ]


class Tables:
    """A directory of Parquet input tables that tests can read as lists of dicts or query with DuckDB."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def add(self, name: str, rows: Iterable[Mapping] | pa.Table) -> None:
        """Append rows to a table as a new Parquet part file."""
        table_path = self.folder / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        arrow_table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        )
        pq.write_table(
            arrow_table, table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
        )

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return _read_rows(self._files(name))

    def query(self, sql: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table_path in self.folder.glob("*.parquet"):
                connection.read_parquet(list(self._files(table_path.stem))).create_view(
                    table_path.stem
                )
            return connection.sql(sql).to_arrow_table().to_pylist()

    def _files(self, name: str) -> tuple[str, ...]:
        table_path = self.folder / f"{name}.parquet"
        return tuple(
            map(
                str,
                (
                    sorted(table_path.glob("*.parquet"))
                    if table_path.is_dir()
                    else [table_path]
                ),
            )
        )


@contextmanager
def spark_settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def intermediate_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the row count of each intermediate table the block left on disk."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    row_counts = []
    existing_paths = set(checkpoint_dir.glob("table-*"))
    yield row_counts
    for table_path in set(checkpoint_dir.glob("table-*")) - existing_paths:
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows for file in table_path.glob("*.parquet")
            )
        )


class PowerCut(Exception):
    pass


@contextmanager
def power_cut(after_writes: int) -> Iterator[None]:
    """Simulate a crash right after ``after_writes`` directory commits and assert that the block fails with it."""
    original_move_to = Folder.move_to
    write_counter = count(1)

    def move_then_fail(source: Folder, target: Folder) -> None:
        original_move_to(source, target)
        if next(write_counter) == after_writes:
            raise PowerCut("PowerCut")

    with patch.object(Folder, "move_to", move_then_fail), pytest.raises(
        Exception, match="PowerCut"
    ):
        yield


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows (tuples or dicts) match in any order. If both sides hold dicts, keys must match too."""
    left, right = (
        collect_rows(side) if isinstance(side, DataFrame) else list(side)
        for side in (actual, expected)
    )
    if (
        left
        and right
        and isinstance(left[0], Mapping)
        and isinstance(right[0], Mapping)
    ):
        assert list(left[0]) == list(right[0])
    left, right = (
        sorted(map(_normalize_value, side), key=_sort_key) for side in (left, right)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(left) == len(
        right
    ), f"rows on one side only: {(left[len(right):] or right[len(left):])[:3]}"


@cache
def _read_rows(files: tuple[str, ...]) -> list[dict]:
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def _normalize_value(value: object) -> object:
    if isinstance(value, Mapping):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
