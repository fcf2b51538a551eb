"""Enrich rows with dynamic fields whose names, types and values come from another table's data.

Such a row is a *field list*: ``array<struct<name, type, value>>``. ``string_fields`` builds one
from a typed table, and ``functions.cells.sorted_cells`` from a decoded one.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from changeloom.operators.joins import KeyJoin, LogTable
from changeloom.operators.nesting import ChildList, Nesting


def field(name: Column, type_tag: Column, value: Column) -> Column:
    """Build one ``struct<name, type, value>`` element of a field list."""
    return struct(name.alias("name"), type_tag.alias("type"), value.alias("value"))


def string_fields(columns: Mapping[str, Column]) -> Column:
    """Convert typed string columns to a field list."""
    return array(
        *(field(lit(name), lit("string"), value) for name, value in columns.items())
    )


def join_field(
    base: LogTable, fields: Column, other: LogTable, new_field: Column
) -> KeyJoin:
    """Upsert one ``field`` from the matching row of ``other`` into each base row's ``fields``.

    The name keeps its case and is output as ``added_name``. A null name leaves ``fields`` as is.
    """
    name = when(other.present, new_field["name"])
    merged_fields = _upsert_fields(fields, when(name.isNotNull(), array(new_field)))
    return KeyJoin([base], [other], {"added_name": name, "fields": merged_fields})


def fields_by_owner(
    list_name: str,
    rows: LogTable,
    owner: Column,
    name: Column,
    rank: Column,
    **attributes: Column
) -> ChildList:
    """Collect one struct of ``name`` and ``attributes`` per owner and lowercased name.

    Duplicate names are resolved by keeping the row with the highest ``rank``. Rows with a null name
    are quarantined.
    """
    source = KeyJoin([rows], [], {"name": lower(name), **attributes})
    return ChildList(
        list_name, source, owner, rank, reject=when(name.isNull(), "null_name")
    )


def merge_child_fields(
    base: LogTable, fields: Column, child_fields: ChildList
) -> Nesting:
    """Upsert a ``fields_by_owner`` list of name, type and value into each base row's ``fields``."""
    return Nesting(
        base, [child_fields], {"fields": _upsert_fields(fields, col(child_fields.name))}
    )


def _upsert_fields(fields: Column, updates: Column) -> Column:
    """Upsert ``updates`` into a field list by name, and sort the result by name."""
    unchanged = F.filter(fields, lambda x: ~array_contains(updates["name"], x["name"]))
    return sort_array(
        when(updates.isNull(), fields).otherwise(concat(unchanged, updates))
    )
