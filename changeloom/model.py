"""Column names, operations and predicates of the change log data model.

A *record* has a log position, a key and, unless it is a tombstone, an operation and a payload.
The latest record for a key is the one with the highest position, regardless of timestamps.
Rows with the same position are duplicate deliveries of one record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructField

from changeloom.functions.columns import struct_from_columns

KEY = "record_key"
TOPIC = "topic"
VALUE = "record_value"
POSITION = ("log_partition", "log_offset")

LOG_COLUMNS = ("log_offset", "log_partition", "logged_at", KEY)
HEADER_COLUMNS = ("tombstone", "op", "changed_at", "primary_keys")

# Marks a published row that deletes its key from the destination.
DELETED = "deleted"
# The change type: insert, update or delete.
ACTION = "action"
# The reason a row was quarantined; null for valid rows.
REASON = "reason"

UPDATE = "UPDATE"
DELETE = "DELETE"
COMMIT = "COMMIT"


def payload_columns(log: DataFrame, scope: Sequence[str] = ()) -> list[str]:
    """Return the payload column names of a typed log, excluding metadata and ``scope`` columns."""
    excluded = (TOPIC, *LOG_COLUMNS, *HEADER_COLUMNS, *scope)
    return [name for name in log.columns if name not in excluded]


def payload_fields(log: DataFrame) -> list[StructField]:
    """Return the schema fields of the ``payload_columns``."""
    return [log.schema[name] for name in payload_columns(log)]


def position() -> Column:
    """Return the record's partition and offset as a struct that sorts in log order."""
    return struct_from_columns(POSITION)


def has_op(op: str) -> Column:
    """Return whether the record is not a tombstone and has the given operation. Never null."""
    return ~col("tombstone") & col("op").eqNullSafe(op)


def is_event() -> Column:
    """Return whether the record is a data change rather than a tombstone or transaction marker."""
    return expr(f"NOT (tombstone OR op <=> '{COMMIT}')")


def is_upsert() -> Column:
    """Return whether the record is an upsert. Null and unknown operations count as upserts."""
    return expr(f"NOT (tombstone OR op <=> '{COMMIT}' OR op <=> '{DELETE}')")


def change_action(existed: Column, exists: Column) -> Column:
    """Classify a change as insert, update or delete; null if the row is absent before and after."""
    return (
        when(existed & exists, "update").when(exists, "insert").when(existed, "delete")
    )
