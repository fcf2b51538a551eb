"""Group the rows of child tables by their owner and nest the lists under a parent table.

A ``Nesting`` defines the input tables and output columns once. ``Nesting.rows`` computes the result
in one batch, ``sinks.stored`` merges new records into it and ``streaming.lists`` keeps it current.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from changeloom.functions.columns import named
from changeloom.functions.json_text import to_json
from changeloom.model import DELETED, KEY, REASON
from changeloom.operators.joins import KeyJoin, LogTable, join_tables, union_all
from changeloom.operators.lists import MEMBER, PAGE_COLUMNS, nest_lists
from changeloom.operators.tables import filter_valid, drop_tombstones

CHILD_KEY = "child_key"
LIST_NAME = "list_name"
# The names of the lists in which an owner has ever had a member. Only populated in streaming.
HAD_MEMBERS = "had_members"


@dataclass(frozen=True)
class ChildList:
    """The rows of a join grouped into one list per ``owner``, sorted by the join's first column.

    With a ``rank``, rows are deduplicated on owner and first column, keeping the highest rank.
    ``reject`` gives a reason to quarantine a row. Rows with a null owner are always quarantined.
    """

    name: str
    source: KeyJoin
    owner: Column
    rank: Column | None = None
    reject: Column | None = None

    @cached_property
    def placement(self) -> Column:
        """``struct<owner, reason, member, rank>`` for a joined row; null if the key has no row."""
        fields = {
            "owner": self.owner,
            REASON: when(self.owner.isNull(), "null_owner").otherwise(self.reject),
            MEMBER: struct(*named(self.source.columns)),
            "rank": lit(0) if self.rank is None else self.rank,
        }
        return when(self.source.present, struct(*named(fields)))

    def children(self, joined_df: DataFrame | None = None) -> DataFrame:
        """Return one row per child, keyed by owner, from ``joined_df`` or else from the logs."""
        joined_df = join_tables(*self.source.tables) if joined_df is None else joined_df
        return self.by_owner(joined_df.filter(self.source.present), self.placement)

    def by_owner(self, df: DataFrame, placement: Column) -> DataFrame:
        """Flatten ``placement`` and rekey each row by owner, keeping its key as ``child_key``."""
        placement_df = df.select(*self.source.keys, placement.alias("placed"))
        return placement_df.selectExpr(
            *self.source.scope, f"{KEY} AS {CHILD_KEY}", "placed.*"
        ).withColumnRenamed("owner", KEY)

    def winners(self, members_df: DataFrame) -> DataFrame:
        """Deduplicate members, keeping the highest ``rank``. No-op if no rank is set."""
        if self.rank is None:
            return members_df
        dedup_key = col(MEMBER)[next(iter(self.source.columns))].alias("identity")
        top_member = max_by(MEMBER, "rank").alias(MEMBER)
        return members_df.groupBy(*self.source.keys, dedup_key).agg(top_member)


def group_children_by(
    name: str, source: KeyJoin, owner: str, fields: Sequence[str] | None = None
) -> ChildList:
    """Group rows by ``owner`` into lists of each row's key and ``fields`` (all by default)."""
    fields = source.columns if fields is None else fields
    columns = {field: source.columns[field] for field in fields}
    projection = KeyJoin(source.required, source.optional, {KEY: col(KEY), **columns})
    return ChildList(name, projection, source.columns[owner])


def list_or_empty_if_cleared(name: str) -> Column:
    """Return a nesting's list column, empty rather than null if all its members were removed."""
    return coalesce(col(name), when(array_contains(HAD_MEMBERS, name), array()))


@dataclass(frozen=True)
class Nesting:
    """A result with one row of ``columns`` per parent, or per owner of its only list if parentless.

    The column expressions can reference the parent row by its table name and each list by its own
    name. A list with no members is null.
    """

    parent: LogTable | None
    lists: Sequence[ChildList]
    columns: Mapping[str, Column]

    def __post_init__(self) -> None:
        names = [component.name for component in (*self.tables, *self.lists)]
        if len(set(names)) != len(names):
            raise ValueError(f"the names of tables and lists must differ: {names}")

    @property
    def tables(self) -> list[LogTable]:
        """Every table that the result depends on."""
        child_tables = [
            table for child_list in self.lists for table in child_list.source.tables
        ]
        return [self.parent, *child_tables] if self.parent else child_tables

    @property
    def keys(self) -> list[str]:
        """The key columns of the result."""
        return self.tables[0].keys

    @property
    def scope(self) -> tuple[str, ...]:
        """The key columns other than the record key."""
        return self.tables[0].scope

    def children(self, joined_df: DataFrame | None = None) -> list[DataFrame]:
        """Return the child rows of each list. The valid ones become its members."""
        return [child_list.children(joined_df) for child_list in self.lists]

    def joined(self, *extra_tables: LogTable) -> DataFrame:
        """Join all tables and ``extra_tables`` in one aggregation for both children and parents."""
        return join_tables(*self.tables, *extra_tables, **self._write_count())

    def parents(self, joined_df: DataFrame | None = None) -> DataFrame | None:
        """Return every parent that ever had a row, marked as deleted if it no longer has one."""
        if (parent := self.parent) is None:
            return None
        joined_df = (
            join_tables(parent, **self._write_count())
            if joined_df is None
            else joined_df
        )
        parents_df = joined_df.filter("writes > 0").select(*self.keys, parent.name)
        return parents_df.withColumn(DELETED, ~parent.present)

    def assemble(
        self,
        parents_df: DataFrame | None,
        member_dfs: Sequence[DataFrame],
        passthrough_columns: Sequence[str] = (),
        page_size: int | None = None,
        all_owned: bool = False,
    ) -> DataFrame:
        """Return the keys, ``deleted``, the parents' ``passthrough_columns`` and output columns.

        Output columns are null for deleted parents and are computed per page with a ``page_size``.
        See ``lists.nest_lists`` for pagination and the orphan check that ``all_owned`` skips.
        """
        members_by_list = {
            child_list.name: child_list.winners(df)
            for child_list, df in zip(self.lists, member_dfs, strict=True)
        }
        page_columns = () if page_size is None else PAGE_COLUMNS
        is_active = expr(f"NOT {DELETED}")
        columns = {
            name: when(is_active, column) for name, column in self.columns.items()
        }
        nested_df = nest_lists(
            parents_df, members_by_list, self.keys, page_size, all_owned
        )
        if HAD_MEMBERS not in nested_df.columns:
            nested_df = nested_df.withColumn(
                HAD_MEMBERS, lit(None).cast("array<string>")
            )
        return nested_df.select(
            *self.scope,
            KEY,
            *page_columns,
            DELETED,
            *passthrough_columns,
            *named(columns),
        )

    def rows(self, page_size: int | None = None) -> DataFrame:
        """Compute the current result in one batch, excluding deleted parents."""
        member_dfs = [filter_valid(df) for df in self.children()]
        return drop_tombstones(
            self.assemble(self.parents(), member_dfs, page_size=page_size)
        )

    def describe(self, child_dfs: Sequence[DataFrame]) -> DataFrame:
        """Union the children of all lists as rows of list name, key, reason and JSON content."""
        return union_all(
            [
                df.select(
                    lit(child_list.name).alias(LIST_NAME),
                    *self.scope,
                    col(CHILD_KEY).alias(KEY),
                    REASON,
                    to_json(col(MEMBER)).alias(MEMBER),
                )
                for child_list, df in zip(self.lists, child_dfs, strict=True)
            ]
        )

    def set_aside(self, child_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the quarantined children, with the same schema as ``describe``."""
        return self.describe(child_dfs).filter(f"{REASON} IS NOT NULL")

    def _write_count(self) -> dict[str, Column]:
        return {"writes": count(self.parent["row"])} if self.parent else {}
