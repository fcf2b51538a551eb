"""Flatten envelopes into plain JSON documents without headers or type tags.

A document is first built with its sub-records *pending*, i.e. embedded as undecoded JSON strings.
Such documents can be freely nested in one another; ``resolved`` then flattens every pending
sub-record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    concat,
    floor,
    lit,
    map_entries,
    map_keys,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from changeloom.functions.arrays import bind, empty_if_null
from changeloom.functions.cells import cell_json, drop_null_cells
from changeloom.functions.decoding import decode_sub_record, depth_sequence
from changeloom.functions.json_text import json_array, json_member, json_object

# Delimits a pending sub-record. This character never appears unescaped in JSON.
_PENDING_MARKER = "\x1f"


def record_members(cells: Column, nested: Column) -> Column:
    """Return a ``struct<name, json>`` for each column, single sub-record and sub-record list.

    On a name collision, lists override single sub-records, which override columns.
    """

    def mark_pending(text: Column) -> Column:
        return concat(lit(_PENDING_MARKER), text, lit(_PENDING_MARKER))

    def to_members(mapping: Column, to_json) -> Column:
        return transform(
            map_entries(mapping),
            lambda entry: struct(
                entry["key"].alias("name"), to_json(entry["value"]).alias("json")
            ),
        )

    singles = empty_if_null(to_members(nested["singles"], mark_pending))
    lists = to_members(
        nested["lists"], lambda items: json_array(transform(items, mark_pending))
    )
    sub_records = when(nested.isNotNull(), merge_members(lists, singles))
    return merge_members(sub_records, to_members(cells, cell_json))


def merge_members(overrides: Column, base: Column) -> Column:
    """Merge two arrays of members by name. ``overrides`` takes precedence and may be null."""

    def merge(pair: Column) -> Column:
        preferred = pair["winners"]
        fallback = pair["others"]
        retained = F.filter(
            fallback, lambda member: ~array_contains(preferred["name"], member["name"])
        )
        return when(preferred.isNull(), fallback).otherwise(concat(retained, preferred))

    return bind(struct(overrides.alias("winners"), base.alias("others")), merge)


def build_document(
    members: Column, depth: Column | None = None, /, **extra_members: Column
) -> Column:
    """Build a JSON object from ``members`` and the serialized values in ``extra_members``.

    An extra member overrides an existing member with the same name. Null extra members are ignored.
    """
    for name, text in extra_members.items():
        member = struct(lit(name).alias("name"), text.alias("json"))
        overrides = F.filter(array(member), lambda entry: entry["json"].isNotNull())
        members = merge_members(overrides, members)
    encoded = transform(
        members, lambda entry: json_member(entry["name"], entry["json"])
    )
    return json_object(encoded, depth)


def resolved(document: Column) -> Column:
    """Flatten a document's pending sub-records at every depth, keeping null columns."""
    flattened = _resolve_sub_records(
        document, lambda cells, nested, _: build_document(record_members(cells, nested))
    )
    return flattened["document"]


def member_names(cells: Column, nested: Column) -> Column:
    """Return the sorted top-level keys of the document produced by ``flatten_record``."""
    parts = (drop_null_cells(cells), nested["singles"], nested["lists"])
    return sort_array(
        array_distinct(concat(*(empty_if_null(map_keys(part)) for part in parts)))
    )


def flatten_record(cells: Column, nested: Column) -> Column:
    """Return ``struct<document, nested_count>``: pretty-printed JSON and its nested object count.

    Non-null columns become members, sub-records become objects, and sub-record lists become arrays.
    """

    def render_record(cells: Column, nested: Column, depth: Column) -> Column:
        return build_document(record_members(drop_null_cells(cells), nested), depth)

    return _resolve_sub_records(render_record(cells, nested, lit(0)), render_record)


def _resolve_sub_records(document: Column, render_record) -> Column:
    """Replace pending sub-records with their documents, one nesting level per aggregation step."""

    def build_state(text: Column, count: Column) -> Column:
        return struct(text, count).cast("struct<document: string, nested_count: int>")

    def resolve_level(state: Column, depth: Column) -> Column:
        def expand_part(part: Column, index: Column) -> Column:
            record = decode_sub_record(part)
            flattened = bind(
                record, lambda sub: render_record(sub["cells"], sub["nested"], depth)
            )
            return when(index % 2 == 1, flattened).otherwise(part)

        parts = split(state["document"], _PENDING_MARKER)
        next_state = build_state(
            array_join(transform(parts, expand_part), ""),
            state["nested_count"] + floor(size(parts) / 2),
        )
        return when(state["document"].contains(_PENDING_MARKER), next_state).otherwise(
            state
        )

    def resolve_all_levels(initial_state: Column) -> Column:
        text = initial_state["document"]
        final_state = aggregate(depth_sequence(text), initial_state, resolve_level)
        return when(text.contains(_PENDING_MARKER), final_state).otherwise(
            initial_state
        )

    return bind(build_state(document, lit(0)), resolve_all_levels)
