"""Convert between encoded logs, whose values are JSON bytes, and decoded logs with columns.

A decoded log has the header columns of a typed log, so every table operator works on it. Its
payload is ``cells`` and ``nested`` (see ``functions.decoding``).
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    exists,
    get,
    lit,
    max_by,
    size,
    when,
)
from pyspark.sql.types import StructField

from changeloom.functions import typed
from changeloom.functions.arrays import evaluate_once
from changeloom.functions.cells import CELLS, sorted_names, value_text
from changeloom.functions.columns import struct_from_columns
from changeloom.functions.decoding import decode_list, decode_record, extract_header
from changeloom.functions.encoding import encode_cells
from changeloom.functions.parsing import Parser
from changeloom.model import (
    HEADER_COLUMNS,
    KEY,
    REASON,
    VALUE,
    is_event,
    is_upsert,
    payload_fields,
    position,
)
from changeloom.operators.tables import row_key_columns

CORRUPT = "corrupt"


def decode_records(log: DataFrame) -> DataFrame:
    """Add the header columns, ``cells``, ``nested`` and, for a corrupt value, a ``reason``."""
    value, envelope = col(VALUE), col("_decoded")
    return _with_decoded(log, _record()).select(
        *log.columns,
        value.isNull().alias("tombstone"),
        "_decoded.*",
        when(value.isNotNull() & envelope.isNull(), CORRUPT).alias(REASON),
    )


def decode_lists(log: DataFrame) -> DataFrame:
    """Add ``elements``, the decoded envelopes of a list, and a ``reason`` for corrupt values."""
    decoded_df = _with_decoded(log, _decode_list_value()).withColumnRenamed(
        "_decoded", "elements"
    )
    return decoded_df.withColumn(REASON, when(col("elements").isNull(), CORRUPT))


def with_encoded_value(decoded_df: DataFrame) -> DataFrame:
    """Re-encode the header and cells; a record without cells gets a null value."""
    return decoded_df.withColumn(VALUE, _encode_record_value())


def quarantined_bytes() -> Column:
    """Return the encoded value for invalid records only; valid records no longer need it."""
    return when(col(REASON).isNotNull(), col(VALUE)).alias(VALUE)


def validate(decoded_df: DataFrame) -> DataFrame:
    """Set ``reason`` on decodable records whose keys would fail a job or corrupt its results."""
    primary_keys = col("primary_keys")
    cells = col(CELLS)
    primary_key_error = (
        when(primary_keys.isNull() | (size(primary_keys) == 0), "no_primary_key")
        .when(
            exists(primary_keys, lambda name: value_text(cells, name).isNull()),
            "null_primary_key",
        )
        .when(
            (size(primary_keys) == 1)
            & (value_text(cells, get(primary_keys, 0)) != col(KEY)),
            "key_mismatch",
        )
    )
    error = when(col(KEY).isNull(), "null_key").when(is_event(), primary_key_error)
    return decoded_df.withColumn(REASON, coalesce(col(REASON), error))


def select_latest_and_invalid(
    decoded_df: DataFrame, last_writes: bool = False
) -> DataFrame:
    """Return the latest valid record per key and all distinct invalid records in one shuffle.

    Each invalid record forms its own group, so it neither supersedes the previous record nor counts
    twice. ``last_writes`` keeps each key's latest upsert and its latest non-upsert record, which
    distinguishes a deleted row from one that never existed.
    """
    is_invalid = col(REASON).isNotNull()
    group_keys = [*row_key_columns(decoded_df), when(is_invalid, position())]
    if last_writes:
        group_keys.append(is_upsert())
    return (
        decoded_df.filter(col(KEY).isNotNull() | is_invalid)
        .withColumn(VALUE, quarantined_bytes())
        .groupBy(group_keys)
        .agg(
            max_by(struct_from_columns(decoded_df.columns), position()).alias("record")
        )
        .select("record.*")
    )


def encode_typed(log: DataFrame) -> DataFrame:
    """Replace a typed log's header and payload with an encoded value, or null for a tombstone."""
    payload = payload_fields(log)
    record_columns = [*HEADER_COLUMNS, *(field.name for field in payload)]
    envelope = typed.encode(col("_record"), payload).cast("binary")
    return (
        log.withColumn("_record", struct_from_columns(record_columns))
        .withColumn(VALUE, when(~col("tombstone"), envelope))
        .drop("_record", *record_columns)
    )


def decode_typed(encoded_df: DataFrame, payload: Sequence[StructField]) -> DataFrame:
    """Restore the header and payload encoded by ``encode_typed``, and add ``column_types``."""
    envelope = col("_decoded")
    return _with_decoded(encoded_df, typed.parse_envelope(col(VALUE), payload)).select(
        *encoded_df.columns,
        col(VALUE).isNull().alias("tombstone"),
        *extract_header(envelope),
        *typed.extract_values(envelope, payload),
        typed.extract_type_tags(envelope, payload).alias("column_types"),
    )


def parse_columns(decoded_df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Add one typed column per parser, ignoring the type tags.

    ``bad_columns`` lists the columns that failed to parse, and ``extra_columns`` lists those
    without a parser.
    """
    cells = col(CELLS)
    raw_values = {name: value_text(cells, name) for name in sorted(parsers)}
    failed_columns = (
        when(col(name).isNull() & raw_values[name].isNotNull(), name)
        for name in raw_values
    )
    parsed_df = decoded_df.withColumns(
        {name: parse(raw_values[name]) for name, parse in parsers.items()}
    )
    return parsed_df.withColumns(
        {
            "bad_columns": when(
                cells.isNotNull(), array_compact(array(*failed_columns))
            ),
            "extra_columns": array_except(sorted_names(cells), lit(list(parsers))),
        }
    )


def _with_decoded(log: DataFrame, decode_expr: Column) -> DataFrame:
    return log.withColumn("_decoded", evaluate_once(decode_expr))


# These expressions are expensive to build and identical for every log.
@cache
def _record() -> Column:
    return decode_record(col(VALUE))


@cache
def _decode_list_value() -> Column:
    return decode_list(col(VALUE))


@cache
def _encode_record_value() -> Column:
    json_text = encode_cells(struct_from_columns(HEADER_COLUMNS), col(CELLS))
    return when(col(CELLS).isNotNull(), json_text.cast("binary"))
