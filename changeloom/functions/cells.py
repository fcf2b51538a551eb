"""Column expressions for schemaless rows.

A schemaless row is a map from column name to a *cell*: ``struct<type, value, bare>``. ``type`` is
the source type tag. ``value`` is the value as a string: strings are unescaped, while numbers and
booleans keep their original text. ``bare`` is true for numbers and booleans, so that they can be
written back unquoted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_zip,
    coalesce,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    sort_array,
    struct,
    transform,
    when,
)

from changeloom.functions.json_text import json_string

CELLS = "cells"
CELLS_TYPE = "map<string, struct<type: string, value: string, bare: boolean>>"


def cell(type_tag: Column, value: Column, bare: Column) -> Column:
    """Build a cell struct."""
    return struct(type_tag.alias("type"), value.alias("value"), bare.alias("bare"))


def value_text(cells: Column, name: Column | str) -> Column:
    """Return a column's value as a string, or null if the column is null or missing."""
    return cells[name]["value"]


def to_value_map(cells: Column) -> Column:
    """Convert a row to a map from column name to string value."""
    return map_from_arrays(map_keys(cells), map_values(cells)["value"])


def drop_null_cells(cells: Column) -> Column:
    """Drop the cells whose value is null."""
    return map_filter(cells, lambda _, found: found["value"].isNotNull())


def sorted_names(cells: Column) -> Column:
    """Return the column names sorted by code point."""
    return sort_array(map_keys(cells))


def sorted_cells(cells: Column, *fields: str) -> Column:
    """Convert a row to an array of ``struct<name, *fields>`` sorted by column name."""
    values = map_values(cells)
    field_arrays = [values[field].alias(field) for field in fields]
    return sort_array(arrays_zip(map_keys(cells).alias("name"), *field_arrays))


def cells_from_fields(fields: Column) -> Column:
    """Build a row from an array of ``struct<name, type, value, bare>``. Names must be unique."""
    return map_from_entries(
        transform(fields, lambda found: struct(found["name"], found.dropFields("name")))
    )


def merge_cells(overrides: Column, base: Column) -> Column:
    """Merge two rows. Columns in ``overrides`` take precedence, even when their value is null."""
    base_only = map_filter(base, lambda name, _: ~map_contains_key(overrides, name))
    return map_concat(overrides, base_only)


def diff_column_names(left: Column, right: Column) -> Column:
    """Return the sorted names of columns that differ between two ``to_value_map`` results.

    Missing columns are treated as null.
    """
    names = array_union(map_keys(left), map_keys(right))
    return sort_array(F.filter(names, lambda name: ~left[name].eqNullSafe(right[name])))


def cell_json(found: Column) -> Column:
    """Serialize a cell's value, preserving its original JSON type."""
    text = found["value"]
    return coalesce(when(found["bare"], text), json_string(text))
