"""Replay logs record by record to build the version history of a parent and its child list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from changeloom.functions.columns import struct_from_columns
from changeloom.model import ACTION, DELETED, KEY, REASON, change_action
from changeloom.operators.joins import LogTable, union_all
from changeloom.operators.lists import MEMBER
from changeloom.operators.nesting import CHILD_KEY, ChildList
from changeloom.operators.ordered import (
    count_before,
    max_by_before,
    chunk_by_range,
    sum_before,
    with_window_columns,
)
from changeloom.operators.reuse import materialize
from changeloom.operators.tables import drop_null_keys

_REPLAY_ORDER = "moment"


def build_version_history(parent: LogTable, child_list: ChildList) -> DataFrame:
    """Return one row for each record that changes a parent row or a member of its child list.

    Records are replayed in order of ``logged_at``, table and position; a record behind its key's
    highest position so far is ignored. Each row has the parent key, a 1-based ``step``,
    ``published_at``, the parent row as of that step, and the ``action``. The action applies to the
    ``member`` identified by ``child_key``, or to the parent if that is null. The list at any step
    is thus the latest member for each child key, and ``member_count`` is its length, which is
    null until the first member is added.

    ``version`` numbers the steps visible to a consumer of the parent: those at which it exists or
    is ``deleted``. Member changes while the parent is absent have a step but no version.

    Rows never repeat the rest of the list, and skewed keys are processed in chunks across tasks.
    """
    replay_order = col(_REPLAY_ORDER)
    is_member = col(CHILD_KEY).isNotNull()
    count_delta = when(
        is_member, col("exists").cast("int") - col("existed").cast("int")
    )
    windowed_df = with_window_columns(
        chunk_by_range(
            materialize(_changes_by_owner(parent, child_list)), [KEY], replay_order
        ),
        [KEY],
        replay_order,
        steps=count_before(),
        member_steps=count_before(is_member),
        members=sum_before(count_delta),
        own=max_by_before(
            when(~is_member, struct_from_columns([_REPLAY_ORDER, parent.name])),
            _REPLAY_ORDER,
        ),
    )
    member_count = col("members") + zeroifnull(count_delta)
    steps_df = windowed_df.withColumns(
        {
            parent.name: when(is_member, col("own")[parent.name]).otherwise(
                col(parent.name)
            ),
            "member_count": when(is_member | (col("member_steps") > 0), member_count),
        }
    ).drop("own")
    is_visible = parent.present | ~is_member
    return with_window_columns(
        steps_df, [KEY], replay_order, versions=count_before(is_visible)
    ).select(
        KEY,
        (col("steps") + 1).alias("step"),
        when(is_visible, col("versions") + 1).alias("version"),
        replay_order["logged_at"].alias("published_at"),
        (~parent.present).alias(DELETED),
        change_action(col("existed"), col("exists")).alias(ACTION),
        parent.name,
        CHILD_KEY,
        MEMBER,
        "member_count",
    )


def _replay_changes(tables: list[LogTable]) -> DataFrame:
    """For each change, return the ``before`` and ``after`` images of its key in every table."""

    def with_replay_order(table_index: int, table: LogTable) -> DataFrame:
        replay_order = struct(
            "logged_at", lit(table_index).alias("table"), "log_partition", "log_offset"
        )
        return drop_null_keys(table.log).select(
            KEY, replay_order.alias(_REPLAY_ORDER), table.entry
        )

    def get_entry_before(table: LogTable) -> Column:
        return col(f"earlier_{table.name}")

    def get_entry_after(table: LogTable) -> Column:
        is_newer = coalesce(
            table["position"] > get_entry_before(table)["position"], table.present
        )
        return when(is_newer, col(table.name)).otherwise(get_entry_before(table))

    records = materialize(
        union_all(
            [with_replay_order(*indexed_table) for indexed_table in enumerate(tables)]
        )
    )
    window_funcs = {
        f"earlier_{t.name}": max_by_before(col(t.name), "position") for t in tables
    }
    replay_order = col(_REPLAY_ORDER)
    row_images = (
        struct(*(get_entry(table)["row"].alias(table.name) for table in tables)).alias(
            image_name
        )
        for image_name, get_entry in (
            ("before", get_entry_before),
            ("after", get_entry_after),
        )
    )
    windowed_df = with_window_columns(
        chunk_by_range(records, [KEY], replay_order),
        [KEY],
        replay_order,
        **window_funcs,
    )
    return windowed_df.select(KEY, _REPLAY_ORDER, *row_images).filter(
        "NOT before <=> after"
    )


def _changes_by_owner(parent: LogTable, child_list: ChildList) -> DataFrame:
    """Re-key each change by its owner; a member that changes owner yields a row for both."""
    placements_df = (
        _replay_changes([parent, *child_list.source.tables])
        .select(KEY, _REPLAY_ORDER, "after", "before.*")
        .withColumns({"was": child_list.placement, "old": col(parent.name)})
        .select(KEY, _REPLAY_ORDER, "was", "old", "after.*")
        .withColumn("now", child_list.placement)
    )
    old_owner, new_owner = (
        expr(f"if({column}.{REASON} IS NULL, {column}.owner, NULL)")
        for column in ("was", "now")
    )
    is_parent_change = ~col("old").eqNullSafe(col(parent.name))
    owner = col("owner")
    affected_owners = when(is_parent_change, array(KEY)).when(
        ~col("was").eqNullSafe(col("now")),
        array_distinct(array_compact(array(old_owner, new_owner))),
    )
    return placements_df.withColumn("owner", explode(affected_owners)).select(
        owner.alias(KEY),
        _REPLAY_ORDER,
        when(is_parent_change, col("old").isNotNull())
        .otherwise(owner.eqNullSafe(old_owner))
        .alias("existed"),
        when(is_parent_change, parent.present)
        .otherwise(owner.eqNullSafe(new_owner))
        .alias("exists"),
        when(is_parent_change, col(parent.name)).alias(parent.name),
        when(~is_parent_change, col(KEY)).alias(CHILD_KEY),
        when(~is_parent_change & (owner == new_owner), col("now")[MEMBER]).alias(
            MEMBER
        ),
    )
