"""Anonymise change records by column type.

Nulls are preserved. Strings become one ``x`` per UTF-16 code unit, so that they still fit the same
database column. Integers become pseudorandom values, timestamps become the run time, and all
other values become null.

The pseudorandom integers are hashes of the record's position and the column name. They are
independent of the original value and deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    encode,
    get,
    lit,
    octet_length,
    repeat,
    shiftright,
    transform_values,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, TimestampType

from changeloom.functions.cells import CELLS, cell
from changeloom.model import KEY, POSITION, REASON, UPDATE, VALUE, payload_columns


def mask_text(text: Column) -> Column:
    """Replace the text with one ``x`` per UTF-16 code unit."""
    return repeat(lit("x"), shiftright(octet_length(encode(text, "UTF-16BE")), 1))


def first_primary_key() -> Column:
    """Return the first primary key's name, the only unmasked column in an anonymised snapshot."""
    return get("primary_keys", 0)


def screen(log: DataFrame, need_primary_key: bool = True) -> DataFrame:
    """Set ``reason`` on records that cannot be anonymised, preserving any existing reason."""
    reason = when(col(KEY).isNull(), "null_key")
    if need_primary_key:
        reason = reason.when(
            ~col("tombstone") & first_primary_key().isNull(), "no_primary_key"
        )
    return log.withColumn(
        REASON, coalesce(REASON, reason) if REASON in log.columns else reason
    )


def mask_typed(log: DataFrame, run_time: Column) -> DataFrame:
    """Mask all payload columns except the first primary key, and reset each record's headers."""
    has_value = ~col("tombstone")
    masked_columns = {}
    for name in payload_columns(log):
        value = col(name)
        data_type = log.schema[name].dataType
        masked_columns[name] = when(
            has_value & value.isNotNull(),
            when(first_primary_key() == name, value).otherwise(
                _mask_value(value, lit(name), data_type, run_time)
            ),
        )
    return reset_headers(log.withColumns(masked_columns), run_time)


def mask_cells(
    decoded_df: DataFrame, unmasked_names: Column, run_time: Column
) -> DataFrame:
    """Mask the cells of decoded records, except ``unmasked_names``, and drop nested records."""

    def mask_cell(name: Column, original_cell: Column) -> Column:
        type_tag = original_cell["type"]
        text = original_cell["value"]
        masked_value = (
            when(text.isNull(), None)
            .when(type_tag == "string", mask_text(text))
            .when(type_tag == "integer", _pseudorandom_int(name).cast("string"))
            .when(type_tag == "long", _pseudorandom_long(name).cast("string"))
            .when(type_tag == "date", unix_millis(run_time).cast("string"))
        )
        masked_cell = cell(type_tag, masked_value, bare=type_tag != "string")
        return when(array_contains("kept_names", name), original_cell).otherwise(
            masked_cell
        )

    prepared_df = decoded_df.withColumn("kept_names", unmasked_names).drop(
        "nested", VALUE
    )
    return prepared_df.withColumn(CELLS, transform_values(CELLS, mask_cell)).drop(
        "kept_names"
    )


def reset_headers(log: DataFrame, run_time: Column) -> DataFrame:
    """Rewrite each non-tombstone record as an UPDATE at the run time with a single primary key."""
    header = {
        "op": lit(UPDATE),
        "changed_at": run_time,
        "primary_keys": array(first_primary_key()),
    }
    has_value = ~col("tombstone")
    header_columns = {name: when(has_value, value) for name, value in header.items()}
    return log.withColumns({**header_columns, "logged_at": run_time})


def primary_keys_and(names: Sequence[str]) -> Column:
    """Return the record's primary key names followed by ``names``."""
    extra_names = lit(list(names)).cast("array<string>")
    return concat(coalesce("primary_keys", array()), extra_names)


def _mask_value(
    value: Column, name: Column, data_type: DataType, run_time: Column
) -> Column:
    match data_type:
        case StringType():
            return mask_text(value)
        case IntegerType():
            return _pseudorandom_int(name)
        case LongType():
            return _pseudorandom_long(name)
        case TimestampType():
            return run_time
    return lit(None).cast(data_type)


def _pseudorandom_int(name: Column) -> Column:
    return F.hash(*POSITION, name)


def _pseudorandom_long(name: Column) -> Column:
    return xxhash64(*POSITION, name)
