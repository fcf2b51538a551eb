"""Skew-resistant window functions over the ordered rows of each key.

A window partitioned by key sorts all of a key's rows in one task, and one skewed key can account
for much of a log. Skewed keys are therefore split into *chunks* of consecutive rows, and windows
run within each chunk. One aggregate per chunk then carries the result across chunks. Any other key
is a single chunk and costs one shuffle, however many window functions are chained.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from changeloom.functions.columns import quoted
from changeloom.model import position
from changeloom.operators.lookups import (
    get_skew_threshold,
    crowded_keys,
    collect_top_skewed_keys,
)
from changeloom.operators.reuse import materialize, shared
from changeloom.operators.tables import deduplicate_records

CHUNK = "chunk"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def chunk_by_offset(
    log: DataFrame, keys: Sequence[str], skew_threshold: int | None = None
) -> DataFrame:
    """Add a ``chunk`` column in log order, splitting skewed keys every ``skew_threshold`` offsets.

    Rows are counted first, in one pass over keys and positions. Any number of redelivered records
    can share an offset, so the log is deduplicated if the counts reveal an oversized chunk.
    """
    spark = log.sparkSession
    skew_threshold = skew_threshold or get_skew_threshold(spark)
    chunk_exprs = ("log_partition", f"log_offset div {skew_threshold}")
    chunk_sizes = log.groupBy(*keys, *map(expr, chunk_exprs)).count().groupBy(*keys)
    key_counts = chunk_sizes.agg(
        F.sum("count").alias("count"), F.max("count").alias("most")
    )
    skewed_keys = collect_top_skewed_keys(key_counts, skew_threshold)
    if not len(skewed_keys):
        return _with_single_chunk(log)
    if max(skewed_keys["most"].to_pylist()) > 2 * skew_threshold:
        log = deduplicate_records(log, within=keys)
    skewed_keys_df = spark.createDataFrame(skewed_keys.select(keys)).withColumn(
        CHUNK, lit(True)
    )
    chunk = when(col(CHUNK), _chunk_struct(True, *chunk_exprs)).otherwise(
        _chunk_struct(False)
    )
    return log.join(broadcast(skewed_keys_df), list(keys), "left").withColumn(
        CHUNK, chunk
    )


def chunk_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    skew_threshold: int | None = None,
) -> DataFrame:
    """Add a ``chunk`` column for an arbitrary sort order by range-partitioning skewed keys.

    The input is read several times, so it should be cached or materialized.
    """
    if (skewed_keys_df := crowded_keys(rows, keys, skew_threshold)) is None:
        return _with_single_chunk(rows)
    unskewed_df = rows.join(skewed_keys_df, list(keys), "left_anti").withColumn(
        CHUNK, _chunk_struct(False)
    )
    skewed_df = rows.join(skewed_keys_df, list(keys), "left_semi").repartitionByRange(
        *keys, order_by
    )
    # Range boundaries are sampled, so materialize the chunks to keep them stable across reads.
    skewed_df = materialize(
        skewed_df.withColumn(CHUNK, _chunk_struct(True, "spark_partition_id()"))
    )
    return unskewed_df.unionByName(skewed_df)


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be computed per chunk and then merged.

    ``over`` is applied to ``value`` within a chunk, and to each chunk's ``summary`` across
    chunks. ``combine`` merges those two results, in that order.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def alone(self, window: WindowSpec) -> Column:
        """Evaluate the function for a key that has a single chunk."""
        return self.combine(self.over(self.value, window), when(lit(False), self.value))


def sum_before(amount: Column) -> ChunkedWindowFunction:
    """Sum ``amount`` over the key's preceding rows, or return 0 if there are none."""
    return ChunkedWindowFunction(
        amount.cast("bigint"),
        over=lambda value, window: F.sum(value).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=F.sum,
        combine=lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def count_before(condition: Column | bool = True) -> ChunkedWindowFunction:
    """Count the key's preceding rows that satisfy ``condition``."""
    return sum_before(lit(condition))


def count_all() -> ChunkedWindowFunction:
    """Count all rows of the key."""
    return ChunkedWindowFunction(
        lit(1),
        over=lambda value, window: F.sum(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=F.sum,
        combine=lambda local, carry: coalesce(carry, local),
    )


def max_before(value: Column) -> ChunkedWindowFunction:
    """Return the maximum value over the key's preceding rows."""
    return ChunkedWindowFunction(
        value,
        over=lambda value, window: F.max(value).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=F.max,
        combine=greatest,
    )


def max_by_before(value: Column, field: str) -> ChunkedWindowFunction:
    """Return the struct with the maximum ``field`` among the key's preceding rows."""
    return ChunkedWindowFunction(
        value,
        over=lambda value, window: max_by(value, value[field]).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda value: max_by(value, value[field]),
        combine=lambda local, carry: coalesce(
            when(local[field] > carry[field], local), carry, local
        ),
    )


def previous_record(*columns: Column | str) -> ChunkedWindowFunction:
    """Return a struct of ``position`` and ``columns`` from the key's previous record, or null."""
    return ChunkedWindowFunction(
        struct(position().alias("position"), *columns),
        over=lambda record, window: lag(record).over(window),
        summary=lambda record: max_by(record, position()),
        combine=coalesce,
    )


def next_record(*columns: Column | str) -> ChunkedWindowFunction:
    """Return a struct of ``position`` and ``columns`` from the key's next record, or null."""
    return ChunkedWindowFunction(
        struct(position().alias("position"), *columns),
        over=lambda record, window: lead(record).over(window),
        summary=lambda record: min_by(record, position()),
        combine=coalesce,
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column | None = None,
    **window_funcs: ChunkedWindowFunction,
) -> DataFrame:
    """Add a column per window function to chunked rows, sorted by ``order_by`` or log position.

    Keys must not be null.
    """
    chunk_keys = [*keys, CHUNK]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(
        position() if order_by is None else order_by
    )
    if not isinstance(rows.schema[CHUNK].dataType, StructType):
        return rows.withColumns(
            {name: func.alone(chunk_window) for name, func in window_funcs.items()}
        )

    key_window = Window.partitionBy(*keys).orderBy(CHUNK)
    chunk_aggs = []
    carry_columns = {}
    result_columns = {}
    for name, func in window_funcs.items():
        carry_name = f"_carried_{name}"
        chunk_aggs.append(func.summary(func.value).alias(carry_name))
        carry_columns[carry_name] = func.over(col(carry_name), key_window)
        result_columns[name] = func.combine(
            func.over(func.value, chunk_window), col(carry_name)
        )

    # The chunk aggregates reuse the shuffle that the windows need, so the input is computed once.
    partitioned_df = rows.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in chunk_keys)
    )
    partitioned_df = partitioned_df.withColumn(
        "_is_cut", col(CHUNK)["is_cut"]
    ).repartition(*chunk_keys)
    partitioned_df = shared(partitioned_df, keeping=chunk_keys)
    carry_df = (
        partitioned_df.filter("_is_cut")
        .groupBy(chunk_keys)
        .agg(*chunk_aggs)
        .withColumns(carry_columns)
    )
    return (
        partitioned_df.join(carry_df, chunk_keys, "left")
        .withColumns(result_columns)
        .drop("_is_cut", *carry_columns)
    )


def with_previous(
    log: DataFrame,
    keys: Sequence[str],
    value: Column,
    **window_funcs: ChunkedWindowFunction,
) -> DataFrame:
    """Deduplicate a chunked log and add the ``previous`` record's ``value`` and ``window_funcs``.

    A duplicate has the same position as the row before it, so removing it needs no extra shuffle.
    The additional window functions still see duplicates and must not depend on the row count.
    """
    windowed_df = with_window_columns(
        log, keys, previous=previous_record(value.alias("value")), **window_funcs
    )
    deduplicated_df = windowed_df.filter(
        ~col("previous.position").eqNullSafe(position())
    )
    return deduplicated_df.withColumn("previous", col("previous.value"))


def _with_single_chunk(rows: DataFrame) -> DataFrame:
    """Add a constant chunk to unskewed rows. Its non-struct type skips the cross-chunk step."""
    return rows.withColumn(CHUNK, lit(0))


def _chunk_struct(
    is_split: bool, partition_expr: str = "0", bucket_expr: str = "0L"
) -> Column:
    return expr(
        f"struct({is_split} AS is_cut, {partition_expr} AS part, {bucket_expr} AS span)"
    )
