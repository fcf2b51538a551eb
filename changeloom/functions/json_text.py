"""Build JSON with dynamic keys and mixed value types, which Spark's ``to_json`` cannot do."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    from_json,
    lit,
    repeat,
    transform,
)
from pyspark.sql.types import DataType

# Lifts the default limits of Spark's JSON parser.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_INDENT = "  "


def to_json(value: Column, pretty: bool = False) -> Column:
    """Serialize a struct or array to JSON with UTC timestamps, omitting null fields."""
    return F.to_json(
        value, {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "true", "pretty": str(pretty)}
    )


def serialize_struct(row: Column) -> Column:
    """Serialize a struct to an opaque pass-through string, readable by ``deserialize_struct``."""
    return to_json(row)


def deserialize_struct(text: Column, data_type: DataType | str) -> Column:
    """Deserialize the output of ``serialize_struct`` into a struct of the given type."""
    return from_json(text, data_type, {**_TIMESTAMP_OPTIONS, **UNLIMITED_JSON_OPTIONS})


def json_string(text: Column) -> Column:
    """Encode text as a JSON string literal. A SQL null becomes the JSON literal ``null``."""
    return btrim(F.to_json(array(text)), lit("[]"))


def json_member(name: Column | str, value: Column) -> Column:
    """Format serialized JSON as ``"name":value``. A null value yields null, omitting the member."""
    quoted_name = lit(json.dumps(name)) if isinstance(name, str) else json_string(name)
    return concat(quoted_name, lit(":"), value)


def json_object(members: Column, depth: Column | None = None) -> Column:
    """Build a JSON object from an array of members, pretty-printed at ``depth`` if given."""
    return _enclose("{", members, "}", depth)


def json_array(elements: Column, depth: Column | None = None) -> Column:
    """Build a JSON array from serialized elements, pretty-printed at ``depth`` if given."""
    return _enclose("[", elements, "]", depth)


def _enclose(opening: str, parts: Column, closing: str, depth: Column | None) -> Column:
    if depth is None:
        return concat(lit(opening), array_join(parts, ","), lit(closing))
    outer_indent = concat(lit("\n"), repeat(lit(_INDENT), depth))
    inner_indent = concat(outer_indent, lit(_INDENT))
    lines = array_join(transform(parts, lambda part: concat(inner_indent, part)), ",")
    return concat(lit(opening), lines, outer_indent, lit(closing))
