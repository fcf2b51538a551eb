"""Lossless envelope encoding and decoding for rows with a declared schema.

Timestamps are truncated to epoch milliseconds, binary values are base64-encoded, and NaN and
infinities are written as strings. These parsers assume their input was produced by ``encode``,
which makes them several times faster than those in ``decoding``, which handle arbitrary input.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    from_json,
    lit,
    parse_json,
    replace,
    struct,
    timestamp_millis,
    transform,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changeloom.functions.json_text import to_json

# The envelope's type tag for each Spark type.
_TYPE_TAGS = {
    StringType: "string",
    IntegerType: "integer",
    LongType: "long",
    TimestampType: "date",
    FloatType: "float",
    DoubleType: "double",
    DecimalType: "decimal",
    BooleanType: "boolean",
    BinaryType: "binary",
}


def type_tag(data_type: DataType) -> str:
    """Return the envelope type tag for a Spark type."""
    if type(data_type) not in _TYPE_TAGS:
        raise ValueError(
            f"an envelope cannot hold a column of type {data_type.simpleString()}"
        )
    return _TYPE_TAGS[type(data_type)]


def encode(
    record: Column,
    fields: Sequence[StructField],
    keep_nulls: bool = False,
    pretty: bool = False,
) -> Column:
    """Encode a record as a JSON envelope.

    ``record`` is a struct with ``changed_at``, ``op``, ``primary_keys`` and the payload ``fields``.
    Null columns are omitted unless ``keep_nulls`` is set, which writes them with a null ``Value``.
    """

    def encode_field(field: StructField) -> Column:
        value = (
            unix_millis(record[field.name])
            if _is_timestamp(field)
            else record[field.name]
        )
        tag = lit(type_tag(field.dataType)).alias("Type")
        if keep_nulls:
            # The JSON writer omits a SQL null but writes a variant null explicitly.
            variant_value = coalesce(value.cast("variant"), parse_json(lit("null")))
            return struct(tag, variant_value.alias("Value")).alias(field.name)
        return when(value.isNotNull(), struct(tag, value.alias("Value"))).alias(
            field.name
        )

    envelope = struct(
        unix_millis(record["changed_at"]).alias("Timestamp"),
        record["op"].alias("Operation"),
        record["primary_keys"].alias("PrimaryKeys"),
        struct(*map(encode_field, fields)).alias("Columns"),
    )
    return to_json(envelope, pretty)


def encode_element(record: Column, fields: Sequence[StructField]) -> Column:
    """Encode a record, including null columns, as an indented envelope for ``encode_list``."""
    lines = concat(lit("\n"), encode(record, fields, keep_nulls=True, pretty=True))
    return replace(lines, lit("\n"), lit("\n  "))


def encode_list(elements: Column) -> Column:
    """Combine ``encode_element`` results into a pretty-printed JSON array, returned as bytes."""
    return concat(lit("["), array_join(elements, ","), lit("\n]")).cast("binary")


def parse_envelope(value: Column, fields: Sequence[StructField]) -> Column:
    """Parse an envelope from bytes, keeping only the given payload fields."""
    return from_json(value.cast("string"), _envelope_schema(fields))


def parse_envelope_list(value: Column, fields: Sequence[StructField]) -> Column:
    """Parse a JSON array of envelopes into structs of the given payload fields."""
    envelopes = from_json(value.cast("string"), ArrayType(_envelope_schema(fields)))
    return transform(
        envelopes, lambda envelope: struct(*extract_values(envelope, fields))
    )


def extract_values(envelope: Column, fields: Sequence[StructField]) -> list[Column]:
    """Extract the payload columns of a parsed envelope as their declared types."""

    def extract_value(field: StructField) -> Column:
        raw = envelope["Columns"][field.name]["Value"]
        return (timestamp_millis(raw) if _is_timestamp(field) else raw).alias(
            field.name
        )

    return [extract_value(field) for field in fields]


def extract_type_tags(envelope: Column, fields: Sequence[StructField]) -> Column:
    """Return ``name:Type`` for each column present in a parsed envelope, sorted by name."""
    columns = envelope["Columns"]
    names = sorted(field.name for field in fields)
    tags = (concat(lit(f"{name}:"), columns[name]["Type"]) for name in names)
    return when(columns.isNotNull(), array_compact(array(*tags)))


def _is_timestamp(field: StructField) -> bool:
    return field.dataType == TimestampType()


def _envelope_schema(fields: Sequence[StructField]) -> StructType:
    columns = StructType()
    for field in fields:
        encoded_type = LongType() if _is_timestamp(field) else field.dataType
        columns.add(
            field.name, StructType().add("Type", "string").add("Value", encoded_type)
        )
    header = StructType().add("Timestamp", "long").add("Operation", "string")
    return header.add("PrimaryKeys", ArrayType(StringType())).add("Columns", columns)
