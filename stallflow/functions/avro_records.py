"""Vectorized Arrow encoding and decoding of Avro records of any schema in the Schema Registry wire format."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stallflow.functions.avro import FrameReader, frame_header
from stallflow.functions.avro_schemas import AvroType

_FIXED_WIDTH_DTYPES = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}


def encode_frame(record: Column, schema: AvroType, schema_id: int) -> Column:
    """Encode a struct matching the schema, one block per array. Return null if a non-nullable value is null."""
    header = frame_header(schema_id)

    def encode(records: pa.Array) -> pa.Array:
        return _concat_binary(header, _encode_values(records, schema))

    return arrow_udf(encode, "binary")(record)


def decode_frame(frame: Column, schema: AvroType) -> Column:
    """Decode a frame, or return null unless the payload after the header is exactly one record of the schema."""

    def decode(frames: pa.Array) -> pa.Array:
        reader = _RecordReader(frames)
        records = reader.read(schema, np.arange(len(frames)))
        return records.take(
            pa.array(np.arange(len(frames)), mask=reader.at != reader.end)
        )

    return arrow_udf(decode, schema.spark_type())(frame)


def _encode_values(values: pa.Array, schema: AvroType) -> pa.Array:
    if schema.kind == "record":
        body = _concat_binary(
            *(
                _encode_values(child, field.type)
                for child, field in zip(values.flatten(), schema.fields)
            )
        )
    elif schema.kind == "array":
        sizes = pc.list_value_length(values).fill_null(0)
        items = pa.ListArray.from_arrays(
            _sizes_to_offsets(sizes.to_numpy()),
            _encode_values(values.flatten(), schema.items),
        )
        body = _concat_binary(
            _encode_varints(sizes),
            pc.binary_join(items, b""),
            pc.if_else(pc.greater(sizes, 0), b"\0", b""),
        )
    elif schema.kind in ("string", "bytes"):
        body = _concat_binary(
            _encode_varints(pc.binary_length(values)), values.cast(pa.binary())
        )
    elif schema.kind in ("int", "long"):
        body = _encode_varints(values)
    else:
        numbers = (
            values.cast(pa.from_numpy_dtype(_FIXED_WIDTH_DTYPES[schema.kind]))
            .fill_null(0)
            .to_numpy()
        )
        body = _build_binary_array(
            numbers.view(np.uint8), np.full(len(numbers), numbers.itemsize)
        )
    if schema.is_nullable:
        null_tag, value_tag = (
            bytes([2 * branch])
            for branch in (schema.null_branch, 1 - schema.null_branch)
        )
        return pc.if_else(values.is_valid(), _concat_binary(value_tag, body), null_tag)
    return pc.if_else(values.is_valid(), body, pa.scalar(None, pa.binary()))


def _encode_varints(values: pa.Array) -> pa.Array:
    """Encode integers as zigzag varints: seven bits per byte, least significant first, plus a continuation bit."""
    numbers = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = (numbers << 1 ^ numbers >> 63).view(np.uint64)
    shifts = np.arange(
        0, max(int(zigzag.max(initial=0)).bit_length(), 1), 7, dtype=np.uint64
    )
    shifted = zigzag[:, None] >> shifts
    is_used = (shifted > 0) | (shifts == 0)
    varint_bytes = (shifted & 0x7F).astype(np.uint8) | (shifted > 0x7F).astype(
        np.uint8
    ) << 7
    return _build_binary_array(varint_bytes[is_used], is_used.sum(axis=1))


class _RecordReader(FrameReader):
    def read(self, schema: AvroType, row_indices: np.ndarray) -> pa.Array:
        """Read the next value from each frame at ``row_indices``. Malformed frames yield undefined values."""
        if not schema.is_nullable:
            return self._present(schema, row_indices)
        branches = self.long(row_indices)
        self._refuse(row_indices[(branches < 0) | (branches > 1)])
        is_null = branches == schema.null_branch
        return self._present(schema, row_indices[~is_null]).take(
            pa.array(np.cumsum(~is_null) - 1, mask=is_null)
        )

    def _present(self, schema: AvroType, row_indices: np.ndarray) -> pa.Array:
        if schema.kind == "record":
            columns = {
                field.name: self.read(field.type, row_indices)
                for field in schema.fields
            }
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))
        if schema.kind == "array":
            return self._lists(schema.items, row_indices)
        if schema.kind in ("string", "bytes"):
            return (
                self._texts(row_indices)
                if schema.kind == "string"
                else self._bytes(row_indices)
            )
        if schema.kind in ("int", "long"):
            numbers = self.long(row_indices)
            narrowed = numbers.astype(np.int32 if schema.kind == "int" else np.int64)
            self._refuse(row_indices[narrowed != numbers])
            return pa.array(narrowed)
        dtype = _FIXED_WIDTH_DTYPES[schema.kind]
        numbers = self._take(
            row_indices, np.full(len(row_indices), dtype.itemsize)
        ).view(dtype)
        if schema.kind != "boolean":
            return pa.array(numbers)
        self._refuse(row_indices[numbers > 1])
        return pa.array(numbers == 1)

    def _lists(self, item_schema: AvroType, row_indices: np.ndarray) -> pa.Array:
        """Read one array per frame, consuming one item from every unfinished array in each iteration."""
        pending = np.arange(len(row_indices))
        remaining_in_block = np.zeros(len(row_indices), np.int64)
        parent_chunks = []
        item_chunks = []
        while len(pending) or not item_chunks:
            at_block_start = pending[remaining_in_block[pending] == 0]
            counts = self.long(row_indices[at_block_start])
            # A negative count is followed by the block's size in bytes.
            self.long(row_indices[at_block_start[counts < 0]])
            remaining_in_block[at_block_start] = np.abs(counts)
            pending = pending[
                (remaining_in_block[pending] != 0) & self.sound(row_indices[pending])
            ]
            remaining_in_block[pending] -= 1
            parent_chunks.append(pending)
            item_chunks.append(self.read(item_schema, row_indices[pending]))
        parent_indices = np.concatenate(parent_chunks)
        sorted_items = pa.concat_arrays(item_chunks).take(
            np.argsort(parent_indices, kind="stable")
        )
        return pa.ListArray.from_arrays(
            _sizes_to_offsets(np.bincount(parent_indices, minlength=len(row_indices))),
            sorted_items,
        )

    def _bytes(self, row_indices: np.ndarray) -> pa.Array:
        sizes = self.long(row_indices)
        is_invalid_size = (sizes < 0) | (
            sizes > self.end[row_indices] - self.at[row_indices]
        )
        self._refuse(row_indices[is_invalid_size])
        sizes[is_invalid_size] = 0
        return _build_binary_array(self._take(row_indices, sizes), sizes)

    def _texts(self, row_indices: np.ndarray) -> pa.Array:
        values = self._bytes(row_indices)
        try:
            return values.cast(pa.string())
        except pa.ArrowInvalid:
            strings = pa.array(
                [value.decode(errors="replace") for value in values.to_pylist()]
            )
            self._refuse(
                row_indices[
                    pc.not_equal(strings.cast(pa.binary()), values).to_numpy(
                        zero_copy_only=False
                    )
                ]
            )
            return strings

    def _take(self, row_indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        offsets = _sizes_to_offsets(sizes)
        byte_indices = np.arange(offsets[-1]) + np.repeat(
            self.at[row_indices] - offsets[:-1], sizes
        )
        self.at[row_indices] += sizes
        return self.data.take(byte_indices, mode="clip")

    def _refuse(self, row_indices: np.ndarray) -> None:
        self.at[row_indices] = self.end[row_indices] + 1


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _build_binary_array(content: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(_sizes_to_offsets(sizes)), pa.py_buffer(content)],
    )


# Pickle the codec by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
