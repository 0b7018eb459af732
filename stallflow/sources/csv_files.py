"""Parallel reading of CSV files of any size, including those with line breaks in quoted fields.

Whether a line break ends a record depends on every preceding quote. Each split of a large file is therefore first
parsed speculatively from every possible start state. A prefix scan over the split summaries resolves the actual states,
and the file is split at the resulting record boundaries (Ge, Li, Eilebrecht, Chandramouli and Kossmann, SIGMOD 2019).
"""

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    col,
    decode,
    encode,
    from_csv,
    inline,
    is_valid_utf8,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from stallflow.functions.text import decode_utf8_lossy
from stallflow.settings import CSV_SPLIT_BYTES
from stallflow.sources.drop_folder import FILE_LISTING_SCHEMA, DropFolder

CORRUPT_RECORD_COLUMN = "_corrupt_record"
INVALID_UTF8_COLUMN = "_not_utf8"

# A quote opens a quoted field only at the start of a field. Line breaks inside quotes don't end the record.
_FIELD_PATTERN = r'(?:"[^"]*+"?+)*+[^,\n]*+'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Parser states: where a quote would open, in an unquoted field, or inside quotes. Each prefix leads to its state.
_AT_FIELD_START, _IN_PLAIN_FIELD, _IN_QUOTES = range(3)
_PARSER_STATE_PREFIXES = (b"", b"x", b'"')

_FIRST_RECORD_RE = re.compile(rf"{_RECORD_PATTERN}\n".encode())
_LAST_FIELD_RE = re.compile(
    rf'(?:{_FIELD_PATTERN}[,\n])*+(?:"[^"]*+")*+(?P<rest>.?)'.encode(), re.DOTALL
)

_FILE_COLUMNS = ("file_name", "modified_ns", "size")
_SPLIT_SUMMARY_SCHEMA = "exits array<int>, borders array<bigint>, has_text boolean"


def compute_record_ranges(drop_folder: DropFolder, listing_df: DataFrame) -> DataFrame:
    """Split each listed file into ``[start, end)`` byte ranges aligned to record boundaries.

    The range starting at 0 contains the header. Files within the split size yield one range and are not read here.
    """
    split_bytes = CSV_SPLIT_BYTES.get(listing_df.sparkSession)
    small_files_df = listing_df.filter(col("size") <= split_bytes).selectExpr(
        *_FILE_COLUMNS, "0L AS start", "size AS end"
    )
    large_files_df = listing_df.filter(col("size") > split_bytes)
    if large_files_df.isEmpty():
        return small_files_df
    splits_df = large_files_df.selectExpr(
        *_FILE_COLUMNS, f"explode(sequence(0L, size - 1, {split_bytes:d}L)) AS start"
    )
    contents_df = drop_folder.read_ranges(
        splits_df.withColumn("end", least(col("start") + split_bytes, "size"))
    )
    summaries_df = contents_df.select(
        *_FILE_COLUMNS,
        "start",
        arrow_udf(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)("content").alias("summary"),
    )
    return small_files_df.union(
        summaries_df.groupBy(*_FILE_COLUMNS).applyInArrow(
            _scan, f"{FILE_LISTING_SCHEMA}, start bigint, end bigint"
        )
    )


def parse_csv_records(ranges_df: DataFrame, fields: list[str]) -> DataFrame:
    """Parse the ``content`` of ranges from :func:`compute_record_ranges` into string columns.

    Headers and empty lines are skipped. ``CORRUPT_RECORD_COLUMN`` holds records with too many or too few fields, and
    ``INVALID_UTF8_COLUMN`` flags records that are not valid UTF-8.
    """
    # Latin-1 maps every byte to a character, so an invalid byte affects only its own record.
    lines = regexp_extract_all(decode("content", "ISO-8859-1"), lit(_RECORD_PATTERN), 0)
    records = array_remove(
        transform(lines, lambda line: regexp_replace(line, r"\r\z", "")), ""
    )
    records_df = ranges_df.select(
        "file_path", "start", posexplode(records).alias("number", "record")
    )
    record_bytes = encode("record", "ISO-8859-1")
    schema = ", ".join(f"`{name}` string" for name in [*fields, CORRUPT_RECORD_COLUMN])
    parsed = from_csv(
        decode_utf8_lossy(record_bytes),
        schema,
        {"escape": '"', "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )
    is_invalid_utf8 = ~is_valid_utf8(record_bytes.cast("string"))
    data_df = records_df.filter("start > 0 OR number > 0")
    return data_df.select(
        "file_path", is_invalid_utf8.alias(INVALID_UTF8_COLUMN), inline(array(parsed))
    )


def _summarize_splits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute each split's exit state and first record boundary for every possible start state."""
    summary_type = pa.struct(
        {
            "exits": pa.list_(pa.int32()),
            "borders": pa.list_(pa.int64()),
            "has_text": pa.bool_(),
        }
    )

    def summarize_split(content: bytes) -> tuple[list[int], list[int | None], bool]:
        exit_states, boundaries = [], []
        for prefix in _PARSER_STATE_PREFIXES:
            text = prefix + content
            first_record = _FIRST_RECORD_RE.match(text)
            remainder = _LAST_FIELD_RE.match(text)["rest"]
            exit_states.append(
                {b"": _AT_FIELD_START, b'"': _IN_QUOTES}.get(remainder, _IN_PLAIN_FIELD)
            )
            boundaries.append(first_record and first_record.end() - len(prefix))
        return exit_states, boundaries, bool(content.strip(b"\r\n"))

    for batch in batches:
        yield pa.array(
            [summarize_split(content.as_py() or b"") for content in batch], summary_type
        )


def _scan(splits: pa.Table) -> pa.Table:
    """Compute one file's record ranges with a prefix scan over its split summaries, which are a few bytes each."""
    state = _AT_FIELD_START
    is_past_header = False
    start_offsets = [0]
    for split in splits.sort_by("start").select(["start", "summary"]).to_pylist():
        summary = split["summary"]
        if is_past_header and (boundary := summary["borders"][state]) is not None:
            start_offsets.append(split["start"] + boundary)
        state = summary["exits"][state]
        is_past_header = is_past_header or summary["has_text"]
    file_metadata = splits.select(_FILE_COLUMNS).take([0] * len(start_offsets))
    return file_metadata.append_column("start", [start_offsets]).append_column(
        "end", [[*start_offsets[1:], splits["size"][0].as_py()]]
    )


# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
