"""Row numbers and running totals over a sorted table, without an unpartitioned window."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from changeloom.llm.scratch import keep

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def compute_partition_offsets(
    df: DataFrame, partition_id: Column, amount: Column
) -> tuple[Column, int]:
    """Return a column with the sum of ``amount`` over all preceding partitions, and the grand total.

    ``partition_id`` identifies the partition each row was written in, so only one value per
    partition is collected to the driver.
    """
    sums = dict(df.groupBy(partition_id).agg(F.sum(amount)).collect())
    offsets = [0, *accumulate(sums.get(i, 0) for i in range(max(sums, default=0) + 1))]
    offsets_array = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")
    return offsets_array[partition_id], offsets[-1]


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    materialize: Callable[[DataFrame], DataFrame] = keep,
) -> tuple[DataFrame, int]:
    """Return ``df`` with zero-based row numbers by ``order_by`` in column ``name``, and its row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so materialize before counting to keep the partitions stable.
    indexed_df = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    partition_offset, row_count = compute_partition_offsets(
        indexed_df, partition_id, lit(1)
    )
    return (
        indexed_df.withColumn(name, partition_offset + col(name) % (1 << _ROW_BITS)),
        row_count,
    )
