"""Sync encoded topics, decoding each record once without failing the stream on invalid records."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    shiftright,
    transform_values,
    when,
)

from changeloom.functions.arrays import evaluate_once
from changeloom.functions.columns import named, struct_from_columns
from changeloom.functions.json_text import serialize_struct, deserialize_struct
from changeloom.model import DELETED, KEY, POSITION, TOPIC, VALUE, position
from changeloom.operators.faults import (
    FAULT,
    FAULT_TOPIC,
    quarantine_table,
    with_error_details,
)
from changeloom.operators.joins import table_from_log
from changeloom.operators.nesting import Nesting
from changeloom.operators.tables import (
    select_invalid,
    drop_null_keys,
    record_id_columns,
)
from changeloom.sinks.background import background_writes
from changeloom.sinks.destination import QUARANTINE
from changeloom.sinks.tables import KeyedTable
from changeloom.streaming.application import MicroBatch, StreamRun
from changeloom.streaming.lists import sync_nesting
from changeloom.streaming.processors import OffsetDeduplicator, SharedJoinProcessor
from changeloom.streaming.tables import (
    consumed,
    group_by_key_bucket,
    apply_processor,
    table_changes,
    type_of,
    write_batch,
)


def deduplicate_stream(records_df: DataFrame) -> DataFrame:
    """Drop redelivered records, however late they arrive, using one bit of state per offset."""
    block = shiftright("log_offset", OffsetDeduplicator.BLOCK_BITS).alias("block")
    offset_col, *partition_cols = record_id_columns(records_df)
    content = serialize_struct(struct_from_columns(records_df.columns)).alias("content")
    serialized_df = records_df.select(*partition_cols, block, offset_col, content)
    deduped_df = apply_processor(
        serialized_df.groupBy(*partition_cols, "block"), OffsetDeduplicator(), "Append"
    )
    return deduped_df.select(
        inline(array(deserialize_struct(col("content"), records_df.schema)))
    )


def sync_latest(
    run: StreamRun,
    name: str,
    records_df: DataFrame,
    source_col: str,
    forward: Callable[[DataFrame], None] | None = None,
) -> KeyedTable:
    """Sync the latest record per key and ``source_col`` to a table partitioned by topic.

    ``records_df`` must come from ``with_error_details``. Stale and redelivered records produce no
    output, and tombstones pass through unchanged.
    """
    value_cols = [
        column
        for column in records_df.columns
        if column not in (KEY, source_col, FAULT)
    ]
    record = when(col(FAULT).isNull(), struct_from_columns(value_cols)).alias("record")
    latest_table = table_from_log(
        records_df, "latest", [record, FAULT], lit(True), [source_col]
    )

    def select_output(valid_df: DataFrame) -> DataFrame:
        return valid_df.select(
            source_col, KEY, col("record.tombstone").alias(DELETED), "record.*"
        )

    output = run.keyed_table(name, [KEY, source_col], partition_by=[TOPIC])
    _publish_or_quarantine(
        run, name, table_changes(latest_table), select_output, output, forward
    )
    return output


def sync_decoded_nesting(
    run: StreamRun,
    name: str,
    decoded_df: DataFrame,
    build_nesting: Callable[[DataFrame], Nesting],
    page_size: int | None = None,
    forward: Callable[[DataFrame], None] | None = None,
) -> KeyedTable:
    """Run ``sync_nesting`` for a nesting whose tables each filter a single stream by topic."""
    nesting = build_nesting(with_error_details(decoded_df))
    quarantine = quarantine_table(beside=nesting.tables[0])
    return sync_nesting(run, name, nesting, page_size, quarantine, forward=forward)


def sync_shared_join(
    run: StreamRun,
    name: str,
    primary: tuple[DataFrame, Column],
    shared: tuple[DataFrame, Column],
    columns: Mapping[str, Column],
) -> KeyedTable:
    """Join rows from any number of primary topics with rows from shared lookup topics.

    ``primary`` and ``shared`` each pair a decoded stream with the nullable struct to store under a
    record's key. The output ``columns`` can reference the primary struct as ``row`` and the shared
    structs through the ``shared`` map, keyed by topic. The output has one row per primary topic and
    key, and a tombstone when that row is deleted.
    """

    def serialize_records(
        decoded_df: DataFrame, row: Column, is_shared: bool
    ) -> DataFrame:
        records_df = drop_null_keys(with_error_details(decoded_df))
        error = col(FAULT)
        content = (
            when(error.isNull(), serialize_struct(row))
            .otherwise(serialize_struct(error))
            .alias("content")
        )
        shared_flag = (lit(is_shared) & error.isNull()).alias("is_shared")
        return records_df.select(KEY, TOPIC, shared_flag, *POSITION, content)

    records_df = serialize_records(*primary, is_shared=False).union(
        serialize_records(*shared, is_shared=True)
    )
    latest = records_df.groupBy(col(KEY).alias("key"), TOPIC, "is_shared")
    latest = latest.agg(
        max_by("content", position()).alias("content"), lit("").alias("scope")
    )
    changes_df = apply_processor(
        group_by_key_bucket(latest, run.key_groups(name)), SharedJoinProcessor()
    )
    content = col("content")
    primary_type = type_of(*primary)
    shared_type = type_of(*shared)
    error = when(
        col(TOPIC) == FAULT_TOPIC,
        deserialize_struct(content, select_invalid(primary[0], VALUE).schema),
    )

    def select_output(valid_df: DataFrame) -> DataFrame:
        parsed_df = valid_df.withColumn(
            "row", evaluate_once(deserialize_struct(content, primary_type))
        ).withColumn(
            "shared",
            transform_values(
                "shared", lambda _, payload: deserialize_struct(payload, shared_type)
            ),
        )
        output_cols = {
            name: when(content.isNotNull(), value) for name, value in columns.items()
        }
        return parsed_df.select(
            TOPIC, KEY, content.isNull().alias(DELETED), *named(output_cols)
        )

    output = run.keyed_table(name, [KEY, TOPIC], partition_by=[TOPIC])
    changes_df = changes_df.withColumnRenamed("key", KEY).withColumn(FAULT, error)
    _publish_or_quarantine(run, name, changes_df, select_output, output)
    return output


def _publish_or_quarantine(
    run: StreamRun,
    name: str,
    changes_df: DataFrame,
    select_output: Callable[[DataFrame], DataFrame],
    output: KeyedTable,
    forward: Callable[[DataFrame], None] | None = None,
) -> None:
    def publish_batch(batch: MicroBatch) -> None:
        with consumed(batch) as batch_df, background_writes(run.spark) as submit:
            invalid_df = batch_df.filter(col(FAULT).isNotNull()).select(f"{FAULT}.*")
            submit(
                write_batch,
                run.keyed_table(QUARANTINE, record_id_columns(invalid_df)),
                batch,
                invalid_df,
            )
            write_batch(
                output, batch, select_output(batch_df.filter(col(FAULT).isNull()))
            )
        if forward:
            forward(output.last_change())

    run.for_each_batch(name, changes_df, publish_batch, mode="update")
