"""Join change logs as tables on their record key.

Selecting each side's latest record and joining the sides both group by the record key, so they run
as one aggregation over the union of the logs: a single shuffle with map-side partial aggregation.
Unlike a join, this also works on streams, where it tracks updates and deletes on every side.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_, or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from changeloom.functions.columns import named, struct_from_columns, quoted
from changeloom.model import KEY, is_upsert, payload_columns, position


@dataclass(frozen=True, eq=False)
class LogTable:
    """A change log read as a table.

    Each ``log`` record that matches ``only`` has an ``entry`` column named after the table:
    ``struct<position, row>``, with a null row if the record deletes its key. After ``join_tables``
    that column holds the current row; ``table["street"]`` selects one of its fields.
    """

    name: str
    scope: tuple[str, ...]
    log: DataFrame
    entry: Column
    only: Column

    def __getitem__(self, field: str) -> Column:
        return expr(f"{quoted(self.name)}.{quoted(field)}")

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row."""
        return [KEY, *self.scope]

    @cached_property
    def updates(self) -> DataFrame:
        """The key columns and the entry of each record."""
        return _select_entries([self])

    @cached_property
    def fields(self) -> tuple[str, ...]:
        """The names of the row's fields."""
        return tuple(self.updates.schema[self.name].dataType["row"].dataType.names)

    @cached_property
    def present(self) -> Column:
        """Whether the table has a row for the key."""
        return col(self.name).isNotNull()

    @cached_property
    def columns(self) -> dict[str, Column]:
        """A mapping from each field name to its column."""
        return {field: self[field] for field in self.fields}


def table_from_log(
    log: DataFrame,
    name: str,
    columns: Sequence[Column | str] | None = None,
    live: Column | None = None,
    scope: Sequence[str] = (),
    only: Column | None = None,
) -> LogTable:
    """Read a batch or streaming log as a table of ``columns``, by default the whole payload.

    A key has a row while its latest record satisfies ``live``, by default ``is_upsert``. ``scope``
    lists additional key columns, such as a tenant. If the log contains several tables, ``only``
    filters it to this table's records.
    """
    row = (
        struct_from_columns(payload_columns(log, scope))
        if columns is None
        else struct(*columns)
    )
    entry = struct(
        position().alias("position"),
        when(is_upsert() if live is None else live, row).alias("row"),
    )
    only = lit(True) if only is None else only
    return LogTable(name, tuple(scope), log, when(only, entry).alias(name), only)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_updates(*tables: LogTable) -> DataFrame:
    """Union the updates of several tables, with one entry column per table.

    A log shared by several tables is read only once.
    """
    tables_by_log = defaultdict(list)
    for table in tables:
        tables_by_log[id(table.log)].append(table)
    return union_all([_select_entries(group) for group in tables_by_log.values()])


def latest_entries(updates_df: DataFrame, *tables: LogTable) -> DataFrame:
    """Return each table's latest entry per key, the only state needed to apply later updates."""
    latest = (
        max_by(table.name, table["position"]).alias(table.name) for table in tables
    )
    return updates_df.groupBy(*tables[0].keys).agg(*latest)


def entries_to_rows(entries_df: DataFrame, *tables: LogTable) -> DataFrame:
    """Replace each table's entry with its row, matching the output schema of ``join_tables``."""
    return entries_df.withColumns({table.name: table["row"] for table in tables})


def join_tables(*tables: LogTable, **aggregates: Column) -> DataFrame:
    """Return each table's current row or null, plus ``aggregates``, for every key in any log."""
    latest_rows = (
        max_by(table["row"], table["position"]).alias(table.name) for table in tables
    )
    return (
        union_updates(*tables)
        .groupBy(*tables[0].keys)
        .agg(*latest_rows, *named(aggregates))
    )


@dataclass(frozen=True)
class KeyJoin:
    """A join that produces one row of ``columns`` per key present in all ``required`` tables."""

    required: Sequence[LogTable]
    optional: Sequence[LogTable]
    columns: Mapping[str, Column]

    @property
    def tables(self) -> list[LogTable]:
        """All joined tables."""
        return [*self.required, *self.optional]

    @property
    def scope(self) -> tuple[str, ...]:
        """The key columns other than the record key."""
        return self.required[0].scope

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row."""
        return self.required[0].keys

    @property
    def present(self) -> Column:
        """Whether the join has a row for the key."""
        return reduce(and_, (table.present for table in self.required))

    def rows(self) -> DataFrame:
        """Compute the joined table in one batch."""
        joined_df = join_tables(*self.tables).filter(self.present)
        return joined_df.select(*self.scope, KEY, *named(self.columns))


def merged_columns(
    left: LogTable, right: LogTable, prefer: Literal["left", "right"] = "left"
) -> dict[str, Column]:
    """Merge both rows' fields. Shared fields come from the preferred row if present, even nulls."""
    preferred, fallback = {"left": (left, right), "right": (right, left)}[prefer]
    shared_columns = {
        field: when(preferred.present, preferred[field]).otherwise(fallback[field])
        for field in left.fields
        if field in right.fields
    }
    return left.columns | right.columns | shared_columns


def single_table(table: LogTable) -> KeyJoin:
    """Wrap a single table for operators that expect a join."""
    return KeyJoin([table], [], table.columns)


def inner_join(
    left: LogTable, right: LogTable, prefer: Literal["left", "right"] = "left"
) -> KeyJoin:
    """Inner join two tables on their key and merge their fields."""
    return KeyJoin([left, right], [], merged_columns(left, right, prefer))


def left_join(
    left: LogTable, right: LogTable, prefer: Literal["left", "right"] = "left"
) -> KeyJoin:
    """Left join two tables on their key and merge their fields. Unmatched rows are unchanged."""
    return KeyJoin([left], [right], merged_columns(left, right, prefer))


def nest_single(
    parent: LogTable,
    child: LogTable,
    fields: Sequence[str],
    replace_if: Column | None = None,
) -> KeyJoin:
    """Nest ``fields`` of the child with the same key as a struct named after the child table.

    A child that satisfies ``replace_if`` is treated as a misrouted parent row and replaces the
    parent. ``outcome`` is plain, nested or replaced.
    """
    is_replaced = (
        lit(False)
        if replace_if is None
        else child.present & replace_if.eqNullSafe(True)
    )
    is_nested = child.present & ~is_replaced
    parent_columns = parent.columns
    child_columns = child.columns
    null = lit(None)
    columns = {
        "outcome": when(is_replaced, "replaced")
        .when(is_nested, "nested")
        .otherwise("plain"),
        **{
            field: when(is_replaced, child_columns.get(field, null)).otherwise(
                parent_columns.get(field, null)
            )
            for field in parent_columns | child_columns
        },
        child.name: when(
            is_nested, struct(*(child[field].alias(field) for field in fields))
        ),
    }
    return KeyJoin([parent], [child], columns)


def _select_entries(tables: Sequence[LogTable]) -> DataFrame:
    log = tables[0].log
    matches_any_table = reduce(or_, (table.only for table in tables))
    records_df = log.filter(col(KEY).isNotNull() & matches_any_table)
    return records_df.select(*tables[0].scope, KEY, *(table.entry for table in tables))
