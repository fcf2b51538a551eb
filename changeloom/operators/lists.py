"""Collect rows into sorted lists per owner, with optional pagination.

All lists in the library are built here. An unpaginated list is a single value, so it must fit in
one task; all work before its final merge is partitioned by child. Pagination removes that limit:
no group is larger than a page, and a heavily skewed owner is distributed across most of the tasks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from changeloom.model import DELETED
from changeloom.operators.joins import union_all
from changeloom.operators.lookups import find_unmatched_skewed_keys, salted_join
from changeloom.operators.ordered import (
    count_all,
    count_before,
    chunk_by_range,
    with_window_columns,
)
from changeloom.operators.reuse import materialize

MEMBER = "member"
PAGE = "page"
# The 1-based page number, and the owner's total page and member counts.
PAGE_COLUMNS = (PAGE, "page_count", "total_members")


def nest_lists(
    parents_df: DataFrame | None,
    member_dfs: Mapping[str, DataFrame],
    keys: Sequence[str],
    page_size: int | None = None,
    skip_orphan_check: bool = False,
    crowd: int | None = None,
) -> DataFrame:
    """Add one list column per ``member_dfs`` entry to each parent, null if it has no members.

    Each member DataFrame has the owner's ``keys`` and a ``member`` struct whose first field is a
    string sort key, unique within the list. Parents marked ``deleted`` get no members. Without
    parents, exactly one member DataFrame is required and the result has one row per owner.

    With ``page_size``, the result has one row per page of members, counted across all lists. Each
    row has the parent's columns and the ``PAGE_COLUMNS``.

    Members are first counted by owner, so consider caching them. A placeholder such as an empty id
    can account for much of a log; the count avoids building a huge list that has no parent.
    Set ``skip_orphan_check`` if every member is guaranteed to have a parent.
    """
    keys = list(keys)
    if parents_df is None and len(member_dfs) != 1:
        raise ValueError("without parents there is exactly one list")
    if page_size is not None:
        pages_df = _paginate_members(member_dfs, keys, page_size, crowd).withColumn(
            DELETED, lit(False)
        )
        return (
            pages_df
            if parents_df is None
            else _join_pages_to_parents(parents_df, materialize(pages_df), keys)
        )

    if parents_df is not None and not skip_orphan_check:
        owner_keys_df = union_all([df.select(keys) for df in member_dfs.values()])
        orphan_keys_df = find_unmatched_skewed_keys(
            owner_keys_df, parents_df.filter(f"NOT {DELETED}"), keys, crowd
        )
        if orphan_keys_df is not None:
            member_dfs = {
                name: df.join(orphan_keys_df, keys, "left_anti")
                for name, df in member_dfs.items()
            }
    list_dfs = [
        df.groupBy(keys).agg(_collect_sorted(MEMBER).alias(name))
        for name, df in member_dfs.items()
    ]
    if parents_df is None:
        return list_dfs[0].withColumn(DELETED, lit(False))
    nested_df = reduce(lambda acc, df: acc.join(df, keys, "left"), list_dfs, parents_df)
    return nested_df.withColumns(
        {name: when(~col(DELETED), col(name)) for name in member_dfs}
    )


def _collect_sorted(column_name: str) -> Column:
    return sort_array(collect_list(column_name))


def _paginate_members(
    member_dfs: Mapping[str, DataFrame],
    keys: list[str],
    page_size: int,
    crowd: int | None,
) -> DataFrame:
    if page_size < 1:
        raise ValueError("a page holds at least one member")
    sortable_dfs = []
    for index, (name, df) in enumerate(member_dfs.items()):
        sort_key = col(MEMBER)[df.schema[MEMBER].dataType.names[0]]
        composite_key = struct(lit(index).alias("list"), sort_key.alias("sort_key"))
        sortable_dfs.append(
            df.select(*keys, composite_key.alias("place"), col(MEMBER).alias(name))
        )

    order_by = col("place")
    chunked_df = chunk_by_range(union_all(sortable_dfs), keys, order_by, crowd)
    ranked_df = with_window_columns(
        chunked_df, keys, order_by, earlier=count_before(), total_members=count_all()
    )
    return ranked_df.groupBy(
        *keys,
        expr(f"int(earlier div {page_size} + 1)").alias(PAGE),
        expr(f"int((total_members - 1) div {page_size} + 1)").alias("page_count"),
        "total_members",
    ).agg(
        *(
            when(count(name) > 0, _collect_sorted(name)).alias(name)
            for name in member_dfs
        )
    )


def _join_pages_to_parents(
    parents_df: DataFrame, pages_df: DataFrame, keys: list[str]
) -> DataFrame:
    join_keys = [*keys, DELETED]
    first_pages_df = parents_df.join(pages_df.filter(f"{PAGE} = 1"), join_keys, "left")
    remaining_pages_df = salted_join(
        pages_df.filter(f"{PAGE} > 1"), parents_df, join_keys, [PAGE]
    )
    return first_pages_df.fillna(
        {PAGE: 1, "page_count": 1, "total_members": 0}
    ).unionByName(remaining_pages_df)
