"""Deterministically shuffle rows into shards whose sizes differ by at most one row.

Rows are numbered in key order, and a seeded permutation maps each row number to a shuffled
position. Shard and slot are derived from that position, so the seed and row count are enough to
compute a row's shard and slot, or to find the row in a given slot.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from changeloom.functions.columns import quoted
from changeloom.llm.numbering import add_row_numbers
from changeloom.llm.ragged import splitmix64
from changeloom.llm.tasks import ship_package

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``range(size)``.

    A Feistel network permutes the integers below the next power of four. Out-of-range outputs are
    permuted again until they are in range (cycle walking), on average fewer than four times.
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seeds = splitmix64(np.full(_ROUNDS, self.seed % 2**64, np.uint64))
        return splitmix64(seeds + np.arange(1, _ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"expected numbers in range({self.size})")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` below ``shards`` and a contiguous, zero-based ``slot`` in it.

    The result depends on the rows and the seed, not on row order or partitioning. Null keys sort
    first and ties are broken by a row hash; each duplicate row gets its own slot. Text content has
    no other effect, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there has to be at least one shard")
    ship_package(df.sparkSession)
    df, position_col = df.drop("shard", "slot"), f"place_{uuid.uuid4().hex}"
    row_hash = xxhash64(*(col(quoted(name)).cast("string") for name in df.columns))
    numbered_df, row_count = add_row_numbers(df, [key, row_hash], position_col)
    permutation = FeistelPermutation(row_count, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    permuted_df = numbered_df.withColumn(position_col, permute(position_col))
    shard = (col(position_col) % shards).cast("int")
    slot = expr(f"{position_col} DIV {shards}")
    return permuted_df.withColumns({"shard": shard, "slot": slot}).drop(position_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with slots ascending across files in filename order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
