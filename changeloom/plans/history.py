"""Derive each key's change history by comparing records with their predecessors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from changeloom.functions.cells import CELLS, diff_column_names, to_value_map
from changeloom.functions.columns import struct_from_columns
from changeloom.model import (
    ACTION,
    KEY,
    POSITION,
    TOPIC,
    change_action,
    is_upsert,
    payload_columns,
    position,
)
from changeloom.operators.ordered import (
    CHUNK,
    count_before,
    chunk_by_offset,
    max_before,
    next_record,
    with_previous,
    with_window_columns,
)
from changeloom.operators.records import decode_records
from changeloom.operators.tables import drop_null_keys, filter_valid


def effective_changes(log: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return records that change their key's row, with ``action`` and the new ``row`` (null on delete)."""
    payload = when(is_upsert(), struct_from_columns(payload_columns(log)))
    row, previous = col("row"), col("previous")
    return (
        _with_previous_row(log, payload, *passthrough_columns)
        .filter(~row.eqNullSafe(previous))
        .withColumn(ACTION, change_action(previous.isNotNull(), row.isNotNull()))
        .drop("previous")
    )


def drop_noop_changes(log: DataFrame) -> DataFrame:
    """Drop no-op records from a change log, convert deletes to tombstones and add ``action``."""
    header_columns = ("op", "changed_at", "primary_keys")
    has_row = col("row").isNotNull()
    return effective_changes(log, "logged_at", *header_columns).select(
        *POSITION,
        "logged_at",
        KEY,
        (~has_row).alias("tombstone"),
        *(when(has_row, col(name)).alias(name) for name in header_columns),
        ACTION,
        "row.*",
    )


def version_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and version, valid until the next effective change."""
    is_version = col("row").isNotNull()
    windowed_changes = with_window_columns(
        effective_changes(log, "logged_at"),
        [KEY],
        earlier=count_before(is_version),
        ending=next_record("logged_at"),
    )
    return windowed_changes.filter(is_version).select(
        KEY,
        (col("earlier") + 1).alias("version"),
        col("logged_at").alias("valid_from"),
        col("ending.logged_at").alias("valid_to"),
        "row.*",
    )


def column_changes(records: DataFrame) -> DataFrame:
    """Return the old and new string values of each column changed between consecutive upserts."""
    keys = [KEY, TOPIC]
    decoded = filter_valid(
        decode_records(chunk_by_offset(drop_null_keys(records), keys))
    )
    value_map = when(is_upsert(), to_value_map(col(CELLS)))
    rows = decoded.select(*keys, CHUNK, *POSITION, value_map.alias("row"))
    old = col("previous")
    new = col("row")
    name = col("column_name")
    return (
        with_previous(rows, keys, new)
        .withColumn("column_name", explode(diff_column_names(old, new)))
        .select(
            TOPIC,
            *POSITION,
            name,
            KEY,
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
    )


def retractions(log: DataFrame, group_column: str, *fields: str) -> DataFrame:
    """For each record, retract the previous group member (``sign`` -1) and add the new one (1)."""

    def build_delta(sign: int, member_column: str) -> Column:
        return struct(lit(sign).alias("sign"), col(member_column).alias("member"))

    member = when(
        is_upsert() & col(group_column).isNotNull(), struct(group_column, *fields)
    )
    return (
        _with_previous_row(log, member)
        .select(
            *POSITION,
            KEY,
            inline(array(build_delta(-1, "previous"), build_delta(1, "row"))),
        )
        .filter(col("member").isNotNull())
        .select(*POSITION, "sign", KEY, "member.*")
    )


def find_owner_changes(log: DataFrame, owner_column: str) -> DataFrame:
    """Return upserts whose owner differs from the key's previous non-null owner."""
    upserts = log.filter(is_upsert() & col(owner_column).isNotNull())
    owner_changes = _with_previous_row(upserts, col(owner_column), "logged_at").filter(
        "row != previous"
    )
    return with_window_columns(owner_changes, [KEY], earlier=count_before()).select(
        KEY,
        (col("earlier") + 1).cast("int").alias("move"),
        col("previous").alias(f"from_{owner_column}"),
        col("row").alias(f"to_{owner_column}"),
        "logged_at",
    )


def late_records(log: DataFrame) -> DataFrame:
    """Count late records per key: those with an older event time than a preceding record."""
    event_times = drop_null_keys(log).select(
        KEY, *POSITION, unix_micros("changed_at").alias("at")
    )
    records = chunk_by_offset(event_times.dropna(), [KEY])
    event_time = col("at")
    is_late = coalesce(event_time < col("newest"), lit(False))
    return (
        with_previous(records, [KEY], event_time, newest=max_before(event_time))
        .groupBy(KEY)
        .agg(
            count("*").alias("records"),
            count_if(is_late).alias("late_records"),
            expr("max(newest - at) div 1000").alias("max_lag_ms"),
            max_by(is_late, position()).alias("last_is_late"),
        )
        .filter("late_records > 0")
    )


def _with_previous_row(
    log: DataFrame, row: Column, *passthrough_columns: str
) -> DataFrame:
    projected = drop_null_keys(log).select(
        *POSITION, KEY, *passthrough_columns, row.alias("row")
    )
    return with_previous(chunk_by_offset(projected, [KEY]), [KEY], col("row"))
