"""Word shingle sets for a batch of texts, with MinHash sketches and exact Jaccard similarity."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from changeloom.llm.ragged import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_heads,
)
from changeloom.llm.words import WHITE_SPACE, split_words

SKETCH_SIZE = 128

_SKETCH_FACTORS = (
    splitmix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleSets:
    """Sets of distinct 64-bit shingle hashes. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Self:
        """Build the set of hashed word n-grams for each text.

        A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
        """
        words = split_words(texts, WHITE_SPACE)
        lengths = words.lengths
        counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
        word_hashes = words.hashes()[words.ids]
        starts = concat_ranges(words.offsets[:-1], counts)
        text_lengths = np.repeat(lengths, counts)
        values = np.zeros(len(starts), np.uint64)
        for step in range(shingle_size):
            extended_hashes = splitmix64(
                values + word_hashes.take(starts + step, mode="clip")
            )
            values = np.where(step < text_lengths, extended_hashes, values)
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            values[start:stop].sort()
        is_first = run_heads(values) | run_heads(lengths_to_segment_ids(counts))
        return cls(values[is_first], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def between(self, start: int, stop: int) -> Self:
        """Return the sets in the index range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return ShingleSets(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digests(self) -> np.ndarray:
        """Return a fingerprint of two 64-bit integers per set, identical for equal sets."""
        sums = [
            self._reduced(np.add, values)
            for values in (self.values, splitmix64(self.values))
        ]
        return np.stack(sums, axis=1)

    def sketches(self) -> np.ndarray:
        """Return each set's MinHash sketch: the low 16 bits of ``SKETCH_SIZE`` minimum hashes."""
        hashes32 = self.values.astype(np.uint32)
        min_hashes = [
            self._reduced(np.minimum, hashes32 * factor) for factor in _SKETCH_FACTORS
        ]
        return np.stack(min_hashes, axis=1).astype(np.uint16)

    def intersections(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
        num_sets = len(self.sizes)
        order = np.argsort(self.values)
        is_run_start = run_heads(self.values[order])
        is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
        set_ids = lengths_to_segment_ids(self.sizes)[order[is_shared]]
        col_ids = np.cumsum(is_run_start[is_shared]) - 1
        overlap = np.zeros((num_sets, num_sets), np.int64)
        num_cols = col_ids.max(initial=-1) + 1
        block_width = max(_MATRIX_CELLS // num_sets, 1)
        for start in range(0, num_cols, block_width):
            block = slice(*np.searchsorted(col_ids, [start, start + block_width]))
            incidence = np.zeros(
                (num_sets, min(block_width, num_cols - start)), np.float32
            )
            incidence[set_ids[block], col_ids[block] - start] = 1
            overlap += (incidence @ incidence.T).astype(np.int64)
        return overlap

    def first_linked(self, threshold_pct: int) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Two sets are adjacent if they overlap and their Jaccard similarity is at least
        ``threshold_pct`` percent.
        """
        overlap, sizes = self.intersections(), self.sizes
        adjacency = (
            100 * overlap >= threshold_pct * (sizes + sizes[:, None] - overlap)
        ) & (overlap > 0)
        labels = np.arange(len(sizes))
        while True:
            new_labels = np.minimum(
                labels, np.where(adjacency, labels, len(labels)).min(axis=1)
            )
            if np.array_equal(new_labels, labels):
                return labels
            labels = new_labels[new_labels]

    def _reduced(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        is_nonempty = self.sizes > 0
        reduced = np.zeros(len(self.offsets) - 1, values.dtype)
        reduced[is_nonempty] = ufunc.reduceat(values, self.offsets[:-1][is_nonempty])
        return reduced
