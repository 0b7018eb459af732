"""Word shingle sets for a batch of texts, with fingerprints, MinHash signatures and exact Jaccard similarity."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stallflow.llm.batches import (
    Texts,
    mix64,
    group_offsets,
    group_indices,
    positions_in_group,
    run_start_mask,
    group_sums,
)

SIGNATURE_TOKENS = 128

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)

# Maximum number of cells in one chunk of the set-by-shingle incidence matrix.
_MAX_CHUNK_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text, concatenated into a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ``width``-word shingles, ignoring ASCII case. A shorter text with any words yields one shingle."""
        normalized = Texts.of(texts).translated(_NORMALIZATION_TABLE)
        starts, ends, n_words = normalized.words()
        word_hashes = normalized.hashes(starts, ends)
        positions = positions_in_group(n_words)
        remaining = np.repeat(n_words, n_words) - positions
        hashes = word_hashes
        for step in range(1, width):
            hashes = mix64(hashes) + np.roll(word_hashes, -step) * (remaining > step)
        is_shingle_start = (remaining >= width) | (positions == 0)
        hashes = hashes[is_shingle_start]
        text_indices = group_indices(n_words)[is_shingle_start]
        for start, end in pairwise(group_offsets(np.bincount(text_indices)).tolist()):
            hashes[start:end].sort()
        distinct = run_start_mask(text_indices, hashes)
        return cls(
            hashes[distinct], np.bincount(text_indices[distinct], minlength=len(texts))
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set, one row each. Equal sets have equal fingerprints."""
        return np.column_stack(
            [
                group_sums(mix64(self.hashes), self.sizes),
                group_sums(mix64(~self.hashes), self.sizes),
            ]
        )

    def signatures(self) -> np.ndarray:
        """Return a MinHash signature per set: a row with its minimum shingle hash under each permutation."""
        hashes32 = self.hashes.astype(np.uint32)
        starts = group_offsets(self.sizes)[:-1][self.sizes > 0]
        tokens = np.zeros((len(self.sizes), SIGNATURE_TOKENS), np.uint32)
        tokens[self.sizes > 0] = np.column_stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in _PERMUTATIONS
            ]
        )
        return tokens

    def split(self, counts: np.ndarray) -> list["ShingleSets"]:
        """Split the sets into consecutive groups whose sizes are given by ``counts``."""
        bounds = group_offsets(counts)[1:-1]
        return list(
            map(
                ShingleSets,
                np.split(self.hashes, group_offsets(self.sizes)[bounds]),
                np.split(self.sizes, bounds),
            )
        )

    def similar_pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all index pairs with Jaccard similarity of at least ``percent``. Sets must be few and non-empty."""
        _, shingle_ids, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        rows = group_indices(self.sizes)[is_shared]
        columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
        chunk_width = (
            min(_MAX_CHUNK_CELLS // len(self.sizes), np.count_nonzero(doc_freqs > 1))
            or 1
        )
        chunk_ids, columns = np.divmod(columns, chunk_width)
        intersections = np.zeros((len(self.sizes), len(self.sizes)), np.int64)
        for chunk_id in range(chunk_ids.max(initial=0) + 1):
            chunk = np.zeros((len(self.sizes), chunk_width), np.float32)
            chunk[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            intersections += (chunk @ chunk.T).astype(np.int64)
        return np.nonzero(
            np.triu(
                100 * intersections
                >= percent * (self.sizes[:, None] + self.sizes - intersections),
                1,
            )
        )
