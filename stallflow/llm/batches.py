"""Vectorized NumPy helpers for Arrow text batches, so that tasks never loop over words or bytes in Python."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than their chunk. This size keeps them close to the CPU cache size.
CHUNK_BYTES = 256 << 10

SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_FIRST, _MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Texts:
    """Texts stored in one contiguous byte buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create an instance from a string or binary column. Nulls are treated as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def translated(self, table: bytes) -> "Texts":
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end offsets of the space-delimited words, and the word count of each text."""
        starts, ends = find_marked_runs(self.data != SPACE, self.offsets)
        return starts, ends, np.diff(np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = ends - starts
        block_counts = (lengths + 7) >> 3
        block_positions = positions_in_group(block_counts)
        block_offsets = group_offsets(block_counts)
        blocks = uint64_windows[np.repeat(starts, block_counts) + 8 * block_positions]
        blocks[block_offsets[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
        block_hashes = mix64(blocks + (block_positions + 1).astype(np.uint64) * GOLDEN)
        return mix64(group_sums(block_hashes, block_counts) + lengths.astype(np.uint64))


def normalize_and_tokenize(
    column: pa.Array,
) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase texts and replace non-alphanumerics with spaces. Return the texts and their :meth:`Texts.words`."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(column), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )
    normalized = Texts.of(lowercased).translated(_NORMALIZATION_TABLE)
    return normalized, *normalized.words()


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``column``, or one oversized value."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), CHUNK_BYTES
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yield each batch with its group sizes."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        sizes = run_lengths(batch[key].to_numpy())[:-1]
        pending = batch.slice(sizes.sum())
        if len(sizes):
            yield batch.slice(0, sizes.sum()), sizes
    if pending:
        yield pending, np.array([len(pending)])


def to_binary_array(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Pack ``values`` into a binary array with one element per row, or per group of rows if ``sizes`` is given."""
    row_offsets = np.arange(len(values) + 1) if sizes is None else group_offsets(sizes)
    byte_offsets = (row_offsets * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size, excluding the last item, is below ``target_size``."""
    return pairwise(
        group_offsets(run_lengths(group_offsets(sizes)[:-1] // target_size)).tolist()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each item's group index, for consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its group."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each group along the last axis. Empty groups sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(sizes)), values.dtype)
    sums[..., sizes > 0] = np.add.reduceat(
        values, group_offsets(sizes)[:-1][sizes > 0], axis=-1
    )
    return sums


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs of true values in ``mask``, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the items that start a run, i.e. differ from the previous item in any of ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def run_lengths(values: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(run_start_mask(values)), append=len(values))
