"""Read a change log as a table or as a stream of events.

A log with a ``topic`` column holds several logs, with keys and positions scoped to each topic. Key
column lists start with the most selective column, which lets Spark sort on its prefix alone.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from changeloom.functions.columns import struct_from_columns
from changeloom.model import (
    DELETED,
    KEY,
    POSITION,
    REASON,
    TOPIC,
    is_event,
    is_upsert,
    position,
)


def row_key_columns(log: DataFrame) -> list[str]:
    """Return the columns that identify the table row a record applies to."""
    return [KEY, *_topic_columns(log)]


def record_id_columns(log: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a log record."""
    return ["log_offset", "log_partition", *_topic_columns(log)]


def drop_null_keys(log: DataFrame) -> DataFrame:
    """Drop records with a null key, since they cannot map to a table row."""
    return log.filter(f"{KEY} IS NOT NULL")


def deduplicate_records(log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate deliveries. ``within`` lists extra columns that distinguish separate logs."""
    id_columns = list(dict.fromkeys([*record_id_columns(log), *within]))
    # Spark also applies the window group limit before the shuffle and passes whole rows through,
    # whereas dropDuplicates would aggregate every column.
    row_number = F.row_number().over(
        Window.partitionBy(id_columns).orderBy("log_offset")
    )
    return log.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def logged_before(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the records logged strictly before ``cutoff``."""
    return log.filter(col("logged_at") < lit(cutoff))


def logged_since(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the records logged at or after ``cutoff``."""
    return log.filter(col("logged_at") >= lit(cutoff))


def change_events(log: DataFrame) -> DataFrame:
    """Return all data change events, including deletes, using a stateless filter."""
    return drop_null_keys(log).filter(is_event())


def drop_tombstones(published_df: DataFrame) -> DataFrame:
    """Drop the tombstones from a keyed output."""
    return published_df.filter(f"NOT {DELETED}").drop(DELETED)


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return df.filter(f"{REASON} IS NULL").drop(REASON)


def select_invalid(log: DataFrame, *columns: str) -> DataFrame:
    """Select the position, key, rejection reason and ``columns`` of each invalid record."""
    return log.filter(f"{REASON} IS NOT NULL").select(
        *_topic_columns(log), *POSITION, KEY, REASON, *columns
    )


def latest_records(log: DataFrame) -> DataFrame:
    """Return the latest record for each key, regardless of its operation.

    Partial aggregation runs in each task first, so even a heavily skewed key shuffles only one row
    per task.
    """
    keys = row_key_columns(log)
    value_struct = struct_from_columns(name for name in log.columns if name not in keys)
    latest_df = (
        drop_null_keys(log)
        .groupBy(keys)
        .agg(max_by(value_struct, position()).alias("latest"))
    )
    return latest_df.select(*keys, "latest.*")


def live_rows(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` for each key whose latest record is an upsert.

    The latest record is selected before filtering, so a delete or a transaction marker removes
    the row instead of restoring its previous version.
    """
    row = when(is_upsert(), struct(lit(True).alias("_live"), *columns)).alias("row")
    latest_df = latest_records(log.select(*row_key_columns(log), *POSITION, row))
    return (
        latest_df.filter("row IS NOT NULL")
        .select(*row_key_columns(log), "row.*")
        .drop("_live")
    )


def _topic_columns(log: DataFrame) -> list[str]:
    return [TOPIC] if TOPIC in log.columns else []
