"""Incrementally maintain tables and joins from change streams.

Late data is always accepted: the latest record is determined by position, not by arrival order.
There is no watermark, and state retains a row for every key, including deleted keys. All state is
in Spark's state store, so the cost of a batch depends only on the keys it contains.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_timestamp,
    lit,
    max_by,
    pmod,
    struct,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from changeloom.functions.arrays import bind
from changeloom.functions.columns import named, struct_from_columns
from changeloom.functions.json_text import serialize_struct, deserialize_struct
from changeloom.model import DELETED, KEY
from changeloom.operators.joins import KeyJoin, LogTable, join_tables
from changeloom.operators.reuse import cached
from changeloom.sinks.tables import KeyedTable
from changeloom.streaming.application import MicroBatch, StreamRun
from changeloom.streaming.processors import PlacementProcessor


def table_changes(table: LogTable) -> DataFrame:
    """Return a streaming table's changes for output mode ``update``, one row per key and batch.

    Uses a single built-in aggregation. Each state entry records the batch in which it first
    arrived, which filters out stale and redelivered records. A deleted key emits a tombstone, which
    a later delete may repeat. A key that was never written emits no tombstone.
    """
    # In a streaming query this is the batch timestamp, which is checkpointed and reused on retry.
    current_batch = unix_millis(current_timestamp())
    batch_col = col("batch")
    entry = struct(table["row"], batch_col)
    written_batch = when(table["row"].isNotNull(), batch_col)
    state_df = (
        table.updates.withColumn("batch", current_batch)
        .groupBy(*table.keys)
        .agg(
            max_by(entry, struct(table["position"], -batch_col)).alias("latest"),
            F.min(written_batch).alias("first_written"),
            F.max(written_batch).alias("last_written"),
        )
    )
    is_deleted = col("latest.row").isNull()
    was_written = (col("first_written") != current_batch) | (
        col("last_written") != current_batch
    )
    changes_df = state_df.where(
        (col("latest.batch") == current_batch) & (~is_deleted | was_written)
    )
    return changes_df.select(
        *table.scope, KEY, is_deleted.alias(DELETED), "latest.row.*"
    )


def join_changes(join: KeyJoin, num_buckets: int) -> DataFrame:
    """Return a streaming join's changes: new and updated rows, and tombstones for deleted rows."""
    joined_df = join_tables(*join.tables)
    row = struct(*named(join.columns))
    row_placement = when(join.present, placement("row", col(KEY), row))
    changes_df = track_placements(joined_df, join.scope, [row_placement], num_buckets)
    content = deserialize_struct(col("content"), type_of(joined_df, row))
    parsed_df = restore_key_columns(changes_df, joined_df, join.scope).withColumn(
        "row", content
    )
    return parsed_df.select(
        *join.scope, KEY, col("content").isNull().alias(DELETED), "row.*"
    )


def placement(
    part: str, owner: Column, row: Column, identity: Column | None = None
) -> Column:
    """Build a struct that assigns a record key's ``row`` to the given part of an owner."""
    identity = lit(None).cast("string") if identity is None else identity
    fields = {"part": lit(part), "owner": owner, "identity": identity}
    return bind(
        serialize_struct(row),
        lambda payload: struct(
            *named({**fields, "content": payload, "digest": xxhash64(payload)})
        ),
    )


def track_placements(
    joined_df: DataFrame,
    scope: Sequence[str],
    placements: Sequence[Column],
    num_buckets: int,
) -> DataFrame:
    """Apply ``PlacementProcessor`` to a stream aggregated by record key, ignoring null placements."""
    non_null_placements = array_compact(array(*placements))
    columns = {
        "key": col(KEY),
        "scope": serialize_struct(struct_from_columns(scope)),
        "placements": non_null_placements,
    }
    return apply_processor(
        group_by_key_bucket(joined_df.select(*named(columns)), num_buckets),
        PlacementProcessor(),
    )


def group_by_key_bucket(rows: DataFrame, num_buckets: int) -> GroupedData:
    """Group rows into hash buckets by ``key`` and ``scope`` for a ``KeyedProcessor``."""
    bucket = pmod(xxhash64("key", "scope"), lit(num_buckets))
    return rows.withColumn("key_group", bucket).groupBy("key_group")


def apply_processor(
    rows: GroupedData, processor: StatefulProcessor, output_mode: str = "Update"
) -> DataFrame:
    """Apply a stateful processor, using its ``OUTPUT`` as the output schema."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in processor.OUTPUT.items()
    )
    return rows.transformWithStateInPandas(processor, schema, output_mode, "None")


def restore_key_columns(
    rows: DataFrame, joined_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Restore the record key and the scope columns of ``joined_df`` on a processor's output."""
    if scope:
        scope_struct = deserialize_struct(col("scope"), joined_df.select(*scope).schema)
        rows = rows.withColumns({name: scope_struct[name] for name in scope})
    return rows.withColumnRenamed("key", KEY)


def type_of(rows: DataFrame, column: Column) -> DataType:
    """Return the data type of ``column`` when resolved against ``rows``."""
    return rows.select(column.alias("value")).schema["value"].dataType


@contextmanager
def consumed(batch: MicroBatch) -> Iterator[DataFrame]:
    """Cache and fully materialize a batch. Its state stores commit only after every row is read."""
    with cached(batch.rows) as batch_df:
        batch_df.write.format("noop").mode("append").save()
        yield batch_df


def write_batch(output: KeyedTable, batch: MicroBatch, rows: DataFrame) -> None:
    """Idempotently upsert a batch's rows. An application's first batch overwrites the table."""
    write = output.replace if batch.is_first else output.upsert
    write(rows, batch.token)


def sync_table(run: StreamRun, name: str, table: LogTable) -> KeyedTable:
    """Sync a streaming table to a keyed output table."""
    return _sync_changes(run, name, table_changes(table), table.scope)


def sync_join(run: StreamRun, name: str, join: KeyJoin) -> KeyedTable:
    """Sync a streaming join to a keyed output table."""
    return _sync_changes(
        run, name, join_changes(join, run.key_groups(name)), join.scope
    )


def _sync_changes(
    run: StreamRun, name: str, changes_df: DataFrame, scope: Sequence[str]
) -> KeyedTable:
    output = run.keyed_table(name, [KEY, *scope], partition_by=scope)

    def publish_batch(batch: MicroBatch) -> None:
        if output.has_applied(batch.token):
            # A retried batch must still be read in full so that its state stores commit.
            batch.rows.write.format("noop").mode("append").save()
        else:
            write_batch(output, batch, batch.rows)

    run.for_each_batch(name, changes_df, publish_batch, mode="update")
    return output
