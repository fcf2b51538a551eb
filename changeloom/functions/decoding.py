"""Decode self-describing JSON records.

An *envelope* has the following format::

    {"Timestamp": epoch ms, "Operation": op, "PrimaryKeys": [names],
     "Columns": {name: {"Type": tag, "Value": string, number, boolean or null}},
     "SubMessage": {name: envelope}, "SubMessages": {name: [envelopes]}}

Only ``Columns`` is required, and unknown members are ignored. A decoded envelope is
``struct<op, changed_at, primary_keys, cells, nested>``. Spark schemas cannot be recursive, so
``nested`` is a ``struct<singles, lists>`` that stores sub-records as JSON strings for
``decode_sub_record``. It is null when there are no sub-records.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    contains,
    element_at,
    flatten,
    forall,
    format_string,
    from_json,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    struct,
    substr,
    timestamp_millis,
    to_json,
    transform,
    transform_values,
    try_validate_utf8,
    when,
)

from changeloom.functions.arrays import concat_arrays, bind, empty_if_null
from changeloom.functions.cells import CELLS, CELLS_TYPE, cell
from changeloom.functions.deep_json import quote_large_objects
from changeloom.functions.json_text import UNLIMITED_JSON_OPTIONS
from changeloom.functions.parsing import JSON_NUMBER

# For a string field, Spark's JSON parser accepts any value, discards its type and reformats numbers
# (1.50 becomes 1.5). To preserve them, numbers and booleans are first quoted and prefixed with #b.
# Strings that may start with a bracket or # are prefixed with #s, so input cannot be mistaken for a
# marked value, and a leading bracket always indicates an actual object or array.
# The patterns cannot match inside a string, where every quote is escaped with a backslash.
_VALUE_MEMBER = r'"Value"(?<!\\"Value")[ \t\r\n]*+:[ \t\r\n]*+'
_MARK_STRING = (rf'{_VALUE_MEMBER}"(?=[{{\[\\#])', '"Value":"#s')
_MARK_BARE = (f"{_VALUE_MEMBER}({JSON_NUMBER}|true|false)", '"Value":"#b$1"')
_UNMARK_VALUE = (f'{_VALUE_MEMBER}(?:"#b([^"]*)"|(")#s)', '"Value":$1$2')
_ESCAPED_NAME = "".join(
    rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in "Value"
)

_ENVELOPE_SCHEMA = (
    "struct<Timestamp: bigint, Operation: string, PrimaryKeys: array<string>,"
    " Columns: map<string, struct<Type: string, Value: string>>,"
    " SubMessage: map<string, string>, SubMessages: map<string, array<string>>>"
)
_NODE_SCHEMA = (
    "struct<path: string, depth: int, record: struct<op: string, changed_at: timestamp,"
    f" primary_keys: array<string>, {CELLS}: {CELLS_TYPE},"
    " nested: struct<singles: map<string, string>, lists: map<string, array<string>>>>>"
)
# Parsing with this schema fails if a sub-record is a string instead of an object.
_SUB_RECORD_SCHEMA = (
    "struct<SubMessage: map<string, struct<Operation: string>>,"
    " SubMessages: map<string, array<struct<Operation: string>>>>"
)
_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_JSON_OPTIONS,
}
# Sentinel keys, randomized so that input cannot spoof them.
_FIRST, _LAST = (secrets.token_hex(8) for _ in range(2))

_SUB_RECORD_HINT_PATTERN = r"SubMessage|\\u00[4-7]"
_MAX_MILLIS = (2**63 - 1) // 1000


def decode_record(value: Column) -> Column:
    """Decode an envelope from bytes. Return null if the input is null or malformed at any depth."""
    envelope = decode_sub_record(_mark_value_literals(value))
    return bind(envelope, lambda bound: when(_is_valid_envelope(bound), bound))


def decode_list(value: Column) -> Column:
    """Decode an array of envelopes from bytes.

    Return an empty array for null input, and null if any part is malformed.
    """
    envelopes = transform(
        _parse_raw_envelope(_mark_value_literals(value), is_list=True), _to_envelope
    )
    validated = bind(
        envelopes, lambda bound: when(forall(bound, _is_valid_envelope), bound)
    )
    return when(value.isNull(), array()).otherwise(validated)


def decode_sub_record(text: Column) -> Column:
    """Decode a JSON string from ``nested``. Return null if it is not an envelope."""
    return bind(_parse_raw_envelope(text, is_list=False), _to_envelope)


def sub_record_json(text: Column) -> Column:
    """Strip the value markers from JSON built from ``nested``, restoring the original literals."""
    return regexp_replace(text, *_UNMARK_VALUE)


def extract_header(parsed: Column) -> list[Column]:
    """Extract ``op``, ``changed_at`` and ``primary_keys`` from a parsed envelope."""
    millis = parsed["Timestamp"]
    changed_at = timestamp_millis(
        when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), millis)
    )
    return [
        parsed["Operation"].alias("op"),
        changed_at.alias("changed_at"),
        parsed["PrimaryKeys"].alias("primary_keys"),
    ]


def may_have_sub_records(value: Column) -> Column:
    """Check raw bytes for a sub-record key, or a Unicode escape that could be part of one."""
    return value.cast("string").rlike(_SUB_RECORD_HINT_PATTERN)


def direct_sub_records(nested: Column) -> Column:
    """Return a ``struct<step, text>`` for each direct sub-record.

    ``step`` is the path segment: ``name``, or ``name[i]`` for an array element.
    """

    def build_entry(segment: Column, text: Column) -> Column:
        return struct(segment.alias("step"), text.alias("text"))

    def expand_list(entry: Column) -> Column:
        return transform(
            entry["value"],
            lambda text, index: build_entry(
                format_string("%s[%d]", entry["key"], index), text
            ),
        )

    singles = transform(
        map_entries(nested["singles"]),
        lambda entry: build_entry(entry["key"], entry["value"]),
    )
    return concat_arrays(
        singles, flatten(transform(map_entries(nested["lists"]), expand_list))
    )


def depth_sequence(text: Column) -> Column:
    """Return the sequence 1, 2, ... up to an upper bound on the sub-record depth of ``text``.

    Aggregating over it traverses a tree of any depth within one row, avoiding a shuffle per level.
    """
    return sequence(lit(1), regexp_count(text, lit(_SUB_RECORD_HINT_PATTERN)) + 1)


def all_sub_records(nested: Column) -> Column:
    """Return a ``struct<path, depth, record>`` for each sub-record at any depth, breadth-first."""

    def build_node(path: Column, depth: Column, record: Column) -> Column:
        return struct(path, depth, record).cast(_NODE_SCHEMA)

    def get_children(parent: Column) -> Column:
        depth = parent["depth"] + 1
        prefix = when(depth > 1, concat(parent["path"], lit("/"))).otherwise("")
        return transform(
            direct_sub_records(parent["record"]["nested"]),
            lambda child: build_node(
                concat(prefix, child["step"]), depth, decode_sub_record(child["text"])
            ),
        )

    def expand_level(nodes: Column, depth: Column) -> Column:
        children = transform(
            F.filter(nodes, lambda parent: parent["depth"] == depth - 1), get_children
        )
        has_parents = element_at(nodes, -1)["depth"] == depth - 1
        return when(has_parents, concat(nodes, flatten(children))).otherwise(nodes)

    root = build_node(lit(""), lit(0), struct(*[lit(None)] * 4, nested))
    descendants = aggregate(
        depth_sequence(to_json(nested)),
        array(root),
        expand_level,
        lambda nodes: F.slice(nodes, 2, size(nodes)),
    )
    return empty_if_null(when(nested.isNotNull(), descendants))


def _mark_value_literals(value: Column) -> Column:
    text = try_validate_utf8(value.cast("string"))
    has_escapes = contains(value, lit(rb"\u00"))
    unescaped = regexp_replace(text, f'"{_ESCAPED_NAME}"', '"Value"')
    text = when(has_escapes, unescaped).otherwise(text)
    return regexp_replace(regexp_replace(text, *_MARK_STRING), *_MARK_BARE)


def _parse_raw_envelope(text: Column, is_list: bool) -> Column:
    """Parse the raw fields of an envelope or array of envelopes. Return null on schema mismatch."""
    schema_template = "array<{}>" if is_list else "{}"

    def prepare_json(payload: Column) -> Column:
        matches_schema = _parse_strict_json(
            payload, schema_template.format(_SUB_RECORD_SCHEMA)
        ).isNotNull()
        nested_json = when(
            matches_schema, quote_large_objects(payload, level=3 + is_list)
        )
        is_flat = ~(payload.contains("SubMessage") | payload.contains("\\u00"))
        return when(
            is_flat | ~payload.rlike(_SUB_RECORD_HINT_PATTERN), payload
        ).otherwise(nested_json)

    return _parse_strict_json(
        bind(text, prepare_json), schema_template.format(_ENVELOPE_SCHEMA)
    )


def _parse_strict_json(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON value, or return null.

    Spark's parser ignores trailing content, so the text is wrapped in an object as the value of the
    first of two sentinel keys. If it is not exactly one value, the parsed keys will not match.
    """
    wrapped = concat(
        lit(f'{{"members":{{"{_FIRST}":'), text, lit(f',"{_LAST}":null}}}}')
    )
    parsed = from_json(
        wrapped,
        f"members map<string, {schema}>, malformed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_value(row: Column) -> Column:
        keys_match = map_keys(row["members"]) == lit([_FIRST, _LAST])
        return when(
            row["malformed"].isNull() & keys_match, map_values(row["members"])[0]
        )

    return bind(parsed, unwrap_value)


def _to_envelope(raw: Column) -> Column:
    columns = raw["Columns"]
    singles = raw["SubMessage"]
    lists = raw["SubMessages"]
    nested = when(
        singles.isNotNull() | lists.isNotNull(),
        struct(singles.alias("singles"), lists.alias("lists")),
    )
    is_well_formed = (
        _is_valid_object(columns, _is_valid_cell)
        & (singles.isNull() | _is_valid_object(singles, isnotnull))
        & (lists.isNull() | _is_valid_object(lists, isnotnull))
    )
    cells = transform_values(columns, _to_cell).cast(CELLS_TYPE).alias(CELLS)
    return when(
        is_well_formed, struct(*extract_header(raw), cells, nested.alias("nested"))
    )


def _is_valid_object(members: Column, predicate: Callable[[Column], Column]) -> Column:
    """Check that a JSON object has unique keys and that every value satisfies ``predicate``."""
    has_unique_keys = size(array_distinct(map_keys(members))) == size(members)
    return has_unique_keys & forall(map_values(members), predicate)


def _is_valid_cell(member: Column) -> Column:
    is_container = member["Value"].startswith("{") | member["Value"].startswith("[")
    return member.isNotNull() & ~is_container.eqNullSafe(True)


def _to_cell(_: Column, member: Column) -> Column:
    text = member["Value"]
    unmarked = when(text.startswith("#"), substr(text, lit(3))).otherwise(text)
    return cell(member["Type"], unmarked, when(text.startswith("#b"), True))


def _is_valid_envelope(envelope: Column) -> Column:
    sub_records = all_sub_records(envelope["nested"])
    return envelope.isNotNull() & forall(
        sub_records, lambda node: node["record"].isNotNull()
    )
