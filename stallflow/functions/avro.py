"""The registry-framed Avro record of a keyword search.

A frame is a zero byte, a four-byte schema id, and the fields ``client_id`` (string), ``search_words`` (array of
strings) and ``timestamp`` (long). Encoding is a plain expression. Decoding is a small Arrow function, because
``from_avro`` needs an extra package and accepts both trailing bytes and invalid UTF-8.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    arrow_udf,
    call_function,
    concat,
    conv,
    expr,
    forall,
    get,
    is_valid_utf8,
    length,
    lit,
    lpad,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from stallflow.functions.columns import ColumnOrName, column, let

SEARCH_EVENT_SCHEMA_ID = 1
HEADER_BYTES = 5

_RAW_SEARCH_SCHEMA = "struct<strings: array<binary>, timestamp_ms: bigint>"


def frame_header(schema_id: int) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big", signed=True)


def encode_search(
    client_id: ColumnOrName,
    words: ColumnOrName,
    timestamp_ms: ColumnOrName,
    schema_id: int = SEARCH_EVENT_SCHEMA_ID,
) -> Column:
    """The framed record. The words are written as one block."""
    block = aggregate(
        words,
        _encode_length(array_size(words)),
        lambda encoded, word: concat(encoded, _encode_string(word)),
    )
    return concat(
        lit(frame_header(schema_id)),
        _encode_string(client_id),
        when(array_size(words) > 0, block).otherwise(b""),
        lit(b"\x00"),
        _encode_long(timestamp_ms),
    )


def frame_schema_id(value: ColumnOrName) -> Column:
    """The schema id that a frame names; null if the value is no frame."""
    framed = (length(value) >= HEADER_BYTES) & (substring(value, 1, 1) == b"\x00")
    unsigned = conv(F.hex(substring(value, 2, 4)), 16, 10).cast("bigint")
    return when(framed, shiftright(shiftleft(unsigned, 32), 32).cast("int"))


def decode_search(frame: ColumnOrName) -> Column:
    """The search in a frame; null unless the bytes after the header are exactly one record."""

    def checked(raw: Column) -> Column:
        strings = raw["strings"].cast("array<string>")
        search = struct(
            get(strings, 0).alias("client_id"),
            F.slice(strings, 2, array_size(strings)).alias("search_words"),
            raw["timestamp_ms"].alias("timestamp_ms"),
        )
        return when(forall(strings, lambda text: is_valid_utf8(text)), search)

    return let(arrow_udf(_decode_batch, _RAW_SEARCH_SCHEMA)(frame), checked)


def _encode_long(number: ColumnOrName) -> Column:
    """Zigzag coding in groups of seven bits, lowest first; the eighth bit says that more follow."""

    def groups(bits: Column) -> Column:
        def group(shift: Column) -> Column:
            rest = call_function("shiftrightunsigned", bits, shift)
            byte = rest.bitwiseAND(0x7F) + when(
                shiftrightunsigned(rest, 7) != 0, 0x80
            ).otherwise(0)
            return when((rest != 0) | (shift == 0), lpad(F.hex(byte), 2, "0"))

        return unhex(array_join(transform(expr("sequence(0, 63, 7)"), group), ""))

    signed = column(number).cast("bigint")
    return let(shiftleft(signed, 1).bitwiseXOR(shiftright(signed, 63)), groups)


def _encode_length(count: Column) -> Column:
    """A count, which nearly always fits in one byte."""
    return when(count < 64, unhex(F.hex(count * 2))).otherwise(_encode_long(count))


def _encode_string(text: ColumnOrName) -> Column:
    return concat(_encode_length(octet_length(text)), column(text).cast("binary"))


class FrameReader:
    """Reads a batch of frames side by side: each call takes the next field of the given ``rows``."""

    def __init__(self, frames: pa.Array):
        _, offsets, data = (
            frames.cast(pa.large_binary())
            .fill_null(b"")
            .take(np.arange(len(frames)))
            .buffers()
        )
        offsets = np.frombuffer(offsets, np.int64, len(frames) + 1)
        self.data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
        self.at = offsets[:-1] + HEADER_BYTES
        self.end = offsets[1:]
        self.strings = []

    def sound(self, rows: np.ndarray) -> np.ndarray:
        """A frame that breaks the format is moved beyond its end."""
        return self.at[rows] <= self.end[rows]

    def long(self, rows: np.ndarray) -> np.ndarray:
        bits = np.zeros(len(rows), np.uint64)
        unfinished = np.arange(len(rows))
        for shift in range(0, 64, 7):
            reading = rows[unfinished]
            byte = self.data.take(self.at[reading], mode="clip").astype(np.uint64)
            self.at[reading] += np.where((shift == 63) & (byte > 1), len(self.data), 1)
            bits[unfinished] |= (byte & 0x7F) << shift
            if not len(unfinished := unfinished[byte >= 0x80]):
                break
        return (bits >> 1).astype(np.int64) ^ -(bits & 1).astype(np.int64)

    def string(self, rows: np.ndarray) -> None:
        sizes = self.long(rows)
        self.strings.append(np.stack([rows, self.at[rows], sizes]))
        self.at[rows] += np.where(
            sizes < 0, len(self.data), np.minimum(sizes, len(self.data))
        )

    def string_lists(self, is_whole: np.ndarray) -> pa.Array:
        found = np.concatenate(self.strings, axis=1)
        found = found[:, is_whole[found[0]]]
        rows, starts, sizes = found[:, np.argsort(found[0], kind="stable")]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        content = self.data[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        ]
        strings = pa.Array.from_buffers(
            pa.binary(),
            len(sizes),
            [None, pa.py_buffer(offsets), pa.py_buffer(content)],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(is_whole) + 1)), strings
        )


def _decode_batch(frames: pa.Array) -> pa.Array:
    reader = FrameReader(frames)
    everyone = np.arange(len(frames))
    reader.string(everyone)
    listing = everyone
    left_in_block = np.zeros(len(frames), np.int64)
    while len(listing):
        between_blocks = listing[left_in_block[listing] == 0]
        counts = reader.long(between_blocks)
        # A negative count is followed by the block's size in bytes.
        reader.long(between_blocks[counts < 0])
        left_in_block[between_blocks] = np.abs(counts)
        listing = listing[(left_in_block[listing] != 0) & reader.sound(listing)]
        reader.string(listing)
        left_in_block[listing] -= 1
    times = reader.long(everyone)
    is_whole = reader.at == reader.end
    fields = [reader.string_lists(is_whole), pa.array(times)]
    return pa.StructArray.from_arrays(
        fields, ["strings", "timestamp_ms"], mask=pa.array(~is_whole)
    )


# Send the decoder along with its tasks, so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
