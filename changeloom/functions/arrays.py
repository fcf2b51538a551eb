"""Array operations that preserve order and duplicates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    concat,
    explode,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to avoid recomputing it.

    Spark inlines a projected expression into filters that reference it. Generator output is never
    inlined, and filters on other columns are still pushed down to the scan.
    """
    return explode(array(value))


def empty_if_null(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def select_fields(items: Column, fields: Sequence[str]) -> Column:
    """Select the given fields from each struct in an array."""
    return transform(
        items, lambda item: struct(*(item[name].alias(name) for name in fields))
    )


def concat_arrays(left: Column, right: Column) -> Column:
    """Concatenate two arrays, treating a null array as empty."""
    return concat(empty_if_null(left), empty_if_null(right))


def remove_all(
    items: Column,
    to_remove: Column,
    key_func: Callable[[Column], Column] = lambda item: item,
) -> Column:
    """Remove every element of ``items`` whose key matches that of an element in ``to_remove``.

    Unlike ``array_except``, this preserves duplicates among the remaining elements. Keys are
    compared as strings with null-safe equality, and a null array is treated as empty. Both arrays
    are sorted together once to group elements by key, then any group that starts with an element
    of ``to_remove`` is dropped.
    """

    def to_sort_entry(item: Column, position: Column) -> Column:
        key = coalesce(concat(lit("="), key_func(item).cast("string")), lit(""))
        return struct(key.alias("tag"), position.alias("place"))

    def get_retained_positions(entries: Column) -> Column:
        def collect_positions(starts: Column) -> Column:
            stops = array_append(F.slice(starts, 2, size(starts)), size(entries))
            return flatten(array_compact(zip_with(starts, stops, get_group_positions)))

        def get_group_positions(start: Column, stop: Column) -> Column:
            positions = F.slice(entries, start + 1, stop - start)["place"]
            return when(entries[start]["place"] >= 0, positions)

        def mark_group_start(entry: Column, index: Column) -> Column:
            return when(~entry["tag"].eqNullSafe(get(entries, index - 1)["tag"]), index)

        return sort_array(
            bind(array_compact(transform(entries, mark_group_start)), collect_positions)
        )

    def filter_items(source: Column) -> Column:
        markers = transform(
            empty_if_null(to_remove), lambda item: to_sort_entry(item, lit(-1))
        )
        entries = sort_array(concat(markers, transform(source, to_sort_entry)))
        return transform(
            bind(entries, get_retained_positions), lambda position: source[position]
        )

    return bind(empty_if_null(items), filter_items)
