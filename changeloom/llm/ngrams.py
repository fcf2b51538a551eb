"""Columnar NumPy operations and shard partitioning for trigrams of word IDs.

N-grams are stored as three columns in the order ``middle``, ``last``, ``first``, so that sorting
groups trigrams by their suffix bigram. Lower-order n-grams are left-padded with ``NO_WORD``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np

from changeloom.llm.ragged import run_heads
from changeloom.llm.word_ids import END, NO_WORD


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row, ordered by ascending value, and every row's group ID.

    NumPy's sort is several times faster than its argsort, so this radix-sorts the rows, packing
    each row's current position into the low bits of the sort key.
    """
    positions = np.arange(len(columns[0]))
    position_bits = max(len(positions).bit_length(), 1)
    order, sorted_digits = positions, []
    for digit in _pack_radix_digits(columns, 64 - position_bits):
        keys = (digit.take(order) if sorted_digits else digit) << position_bits
        keys |= positions
        keys.view(np.uint64).sort()
        permutation = keys & ((1 << position_bits) - 1)
        order = order.take(permutation) if sorted_digits else permutation
        sorted_digits = [
            *(lower_digit.take(permutation) for lower_digit in sorted_digits),
            keys >> position_bits,
        ]
    is_group_start = reduce(or_, map(run_heads, sorted_digits))
    group_ids = np.empty(len(positions), np.int64)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return order[is_group_start], group_ids


def count_distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct rows as columns, sorted ascending, followed by their occurrence counts."""
    bit_width = max(int(column.max(initial=0)) for column in columns).bit_length()
    if bit_width * len(columns) > 63:
        unique_idx, group_ids = factorize_rows(*columns)
        return [*(column[unique_idx] for column in columns), np.bincount(group_ids)]
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        keys <<= bit_width
        keys |= column
    keys.sort()
    starts = np.flatnonzero(run_heads(keys))
    unique_keys = keys.take(starts)
    mask = (1 << bit_width) - 1
    values = [
        unique_keys >> bit_width * field_idx & mask
        for field_idx in reversed(range(len(columns)))
    ]
    return [*values, np.diff(starts, append=len(keys))]


def find_rows(table: Sequence[np.ndarray], queries: Sequence[np.ndarray]) -> np.ndarray:
    """Return the index of each query row in a sorted two-column table, or -1 if it is missing."""
    if not len(table[0]):
        return np.full(len(queries[0]), -1)
    inputs = (table, queries)
    bounds = [
        max(int(columns[i].max(initial=0)) for columns in inputs) + 1 for i in (0, 1)
    ]
    if bounds[0] * bounds[1] < 2**63:
        table_keys, query_keys = (
            columns[0] * bounds[1] + columns[1] for columns in inputs
        )
    else:
        _, group_ids = factorize_rows(
            np.append(table[0], queries[0]) + 1, np.append(table[1], queries[1])
        )
        table_keys, query_keys = np.split(group_ids, [len(table[0])])
    indices = np.searchsorted(table_keys, query_keys)
    indices[table_keys.take(indices, mode="clip") != query_keys] = -1
    return indices


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    """Return the exact integer sum of the values in each group."""
    sums = np.zeros(max(min_length, group_ids.max(initial=-1) + 1), np.int64)
    np.add.at(sums, group_ids, values)
    return sums


@dataclass(frozen=True)
class NgramPartitioner:
    """Hash-partitions n-grams by their last two words, co-locating trigrams with their suffix bigram.

    A *hot* bigram is one that would fill much of a shard. To avoid skew, its trigrams are
    partitioned by all three words and the bigram gets its own row. There are at most a few hot
    bigrams per shard, so their counts are shipped to every task. Their word IDs are below
    ``frequent``.
    """

    shards: int
    frequent: int
    crowded_keys: np.ndarray
    crowded_counts: np.ndarray

    def crowded_count(self, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return each bigram's count if it is hot, otherwise 0."""
        counts = np.zeros(len(last), np.int64)
        if len(self.crowded_keys):
            candidate_idx = np.flatnonzero(
                (middle < self.frequent) & (last < self.frequent)
            )
            keys = middle[candidate_idx] * self.frequent + last[candidate_idx]
            key_idx = np.searchsorted(self.crowded_keys, keys).clip(
                max=len(self.crowded_keys) - 1
            )
            counts[candidate_idx] = np.where(
                self.crowded_keys[key_idx] == keys, self.crowded_counts[key_idx], 0
            )
        return counts

    def shard(
        self, middle: np.ndarray, last: np.ndarray, first: np.ndarray | int
    ) -> np.ndarray:
        """Return the shard ID of each n-gram."""
        hashes = middle * 0x100000001B3
        hashes += last
        hot_idx = np.flatnonzero(self.crowded_count(middle, last) > 0)
        hashes[hot_idx] += (
            np.broadcast_to(first, hashes.shape)[hot_idx] - NO_WORD
        ) << 20
        hashes = hashes.view(np.uint64)
        for factor in (0x9E3779B97F4A7C15, self.shards):
            hashes *= np.uint64(factor)
            hashes >>= np.uint64(32)
        return hashes.view(np.int64)

    def is_at_home(
        self, middle: np.ndarray, last: np.ndarray, first: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the stored rows that contribute to their suffix bigram's count."""
        return (first == NO_WORD) | (self.crowded_count(middle, last) == 0)

    def ngrams(
        self, tokens: np.ndarray, ids: np.ndarray, with_words: bool
    ) -> list[np.ndarray]:
        """Return the longest n-gram ending at each token, the hot bigrams and optionally all unigrams.

        Tokens and n-grams are indices into ``ids``. The tokens must span whole documents. Each
        document's first word follows ``END`` and has no trigram.
        """
        tokens = tokens.astype(np.int32)
        middle = np.roll(tokens, 1)
        first = np.roll(tokens, 2)
        first[middle == END] = NO_WORD
        hot_idx = np.flatnonzero(
            np.maximum(middle, tokens) < np.searchsorted(ids, self.frequent)
        )
        hot_idx = hot_idx[
            ~self.is_at_home(
                *(ids[column[hot_idx]] for column in (middle, tokens, first))
            )
        ]
        unigrams = np.arange(len(ids) if with_words else 0, dtype=np.int32)
        padding = np.full(len(hot_idx) + len(unigrams), NO_WORD, np.int32)
        return [
            np.concatenate([middle, middle[hot_idx], padding[: len(unigrams)]]),
            np.concatenate([tokens, tokens[hot_idx], unigrams]),
            np.concatenate([first, padding]),
        ]


def _pack_radix_digits(
    columns: Sequence[np.ndarray], digit_bits: int
) -> Iterator[np.ndarray]:
    """Bit-pack the columns, last to first, into as few digits of ``digit_bits`` bits as possible."""
    digit, used_bits = None, 0
    for column in reversed(columns):
        if int(column.max(initial=0)) >> digit_bits:
            column = np.unique(column, return_inverse=True)[1]
        column, bit_width = (
            column.astype(np.int64, copy=False),
            int(column.max(initial=0)).bit_length(),
        )
        if used_bits + bit_width > digit_bits:
            yield digit
            digit, used_bits = None, 0
        digit = column if digit is None else column << used_bits | digit
        used_bits = used_bits + bit_width
    yield digit
