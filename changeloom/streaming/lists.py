"""Incrementally maintain nested lists from change streams, with all state in Spark's state store.

Each micro-batch runs three keyed stages. A built-in aggregation joins the tables on the record key
and pre-aggregates hot keys before the shuffle. ``PlacementProcessor`` routes each changed row to
its owner and retracts it from its previous owner. ``OwnerProcessor`` stores the members and emits
those of changed owners, from which the output is assembled as in a batch job. Each stage reads
state only for the keys in the batch and the few others in the same buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from changeloom.functions.arrays import evaluate_once
from changeloom.functions.json_text import to_json, deserialize_struct
from changeloom.model import ACTION, DELETED, KEY, REASON, change_action
from changeloom.operators.joins import (
    LogTable,
    union_updates,
    entries_to_rows,
    latest_entries,
    union_all,
)
from changeloom.operators.lists import MEMBER, PAGE
from changeloom.operators.nesting import HAD_MEMBERS, LIST_NAME, ChildList, Nesting
from changeloom.operators.tables import record_id_columns
from changeloom.sinks.background import background_writes
from changeloom.sinks.destination import QUARANTINE, REJECTED
from changeloom.sinks.tables import KeyedTable
from changeloom.streaming.application import MicroBatch, StreamRun
from changeloom.streaming.processors import SUMMARY, LargeOwnerProcessor, OwnerProcessor
from changeloom.streaming.tables import (
    consumed,
    group_by_key_bucket,
    track_placements,
    placement,
    apply_processor,
    type_of,
    restore_key_columns,
    write_batch,
)

_SUMMARY_TYPE = (
    "exists boolean, existed boolean, parent string,"
    f" {HAD_MEMBERS} array<string>, members_before long, members long"
)
_REJECTED_TYPE = f"{REASON} string, {MEMBER} string"


def sync_nesting(
    run: StreamRun,
    name: str,
    nesting: Nesting,
    page_size: int | None = None,
    invalid_records: LogTable | None = None,
    further_updates: Sequence[DataFrame] = (),
    forward: Callable[[DataFrame], None] | None = None,
    partition_by: Sequence[str] | None = None,
) -> KeyedTable:
    """Sync a streaming nesting to a keyed table, upserting only the changed owners.

    Deleting a published parent emits a tombstone, and ``action`` distinguishes inserts from
    updates. Without a parent, an owner whose last member is removed is published with no members.
    With ``page_size``, all pages of a changed owner are published, plus tombstones for removed
    pages.

    Rows of ``invalid_records`` are quarantined. ``further_updates`` are additional streams with the
    ``union_updates`` schema. ``forward`` is called with each batch's published rows, and again with
    the same rows on a retry.

    The output is partitioned by ``partition_by``, which defaults to the nesting's scope. Every task
    writes a file to each partition, so these columns should have low cardinality.
    """
    tables = [*nesting.tables, invalid_records] if invalid_records else nesting.tables
    updates_df = union_all([union_updates(*tables), *further_updates])
    joined_df = entries_to_rows(latest_entries(updates_df, *tables), *tables)
    changes = _OwnerChanges(nesting, joined_df, invalid_records, page_size)

    keys = nesting.keys if page_size is None else [*nesting.keys, PAGE]
    output = run.keyed_table(
        name, keys, nesting.scope if partition_by is None else partition_by
    )
    if run.resumes(name) and output.exists() and output.commit().keys != keys:
        raise ValueError(
            f"{output.path} has other keys and has to be rebuilt by a new application"
        )
    rejects = run.keyed_table(REJECTED, [*nesting.keys, LIST_NAME])

    def publish_batch(batch: MicroBatch) -> None:
        with consumed(batch) as batch_df, background_writes(run.spark) as submit:
            batch_df = restore_key_columns(batch_df, joined_df, nesting.scope)
            submit(write_batch, rejects, batch, changes.set_aside(batch_df))
            if invalid_records:
                invalid_df = changes.faults(batch_df)
                submit(
                    write_batch,
                    run.keyed_table(QUARANTINE, record_id_columns(invalid_df)),
                    batch,
                    invalid_df,
                )
            output_df = changes.published(batch_df)
            if batch.is_first and output.exists():
                output_df = _with_tombstones(
                    output_df, _find_stale_keys(output, output_df)
                )
            write_batch(output, batch, output_df)
        if forward:
            forward(output.last_change())

    run.for_each_batch(
        name, changes.stream(run.key_groups(name)), publish_batch, mode="update"
    )
    return output


class _OwnerChanges:
    """Builds a nesting's stream of changed owners and derives each output from its batches."""

    def __init__(
        self,
        nesting: Nesting,
        joined_df: DataFrame,
        invalid_records: LogTable | None,
        page_size: int | None,
    ):
        self._nesting, self._joined = nesting, joined_df
        self._faults = invalid_records
        self._page_size = page_size
        self._types = {field.name: field.dataType for field in joined_df.schema}
        self._types |= {
            child.name: type_of(joined_df, _ranked_member(child))
            for child in nesting.lists
        }

    def stream(self, num_buckets: int) -> DataFrame:
        """Return the output stream of ``OwnerProcessor``, or ``LargeOwnerProcessor`` if paged."""
        nesting = self._nesting
        self_keyed_tables = [table for table in (nesting.parent, self._faults) if table]
        placements = [
            *(
                when(t.present, placement(t.name, col(KEY), col(t.name)))
                for t in self_keyed_tables
            ),
            *map(_child_placement, nesting.lists),
        ]
        routed_df = track_placements(
            self._joined, nesting.scope, placements, num_buckets
        )
        part_names = nesting.parent and nesting.parent.name, [
            child.name for child in nesting.lists
        ]
        if self._page_size is None:
            return apply_processor(
                group_by_key_bucket(routed_df, num_buckets), OwnerProcessor(*part_names)
            )
        return apply_processor(
            routed_df.groupBy("key", "scope"), LargeOwnerProcessor(*part_names)
        )

    def published(self, batch_df: DataFrame) -> DataFrame:
        """Return the nesting's changed rows and tombstones for a batch."""
        nesting = self._nesting
        parent = self._nesting.parent
        action = change_action(col("existed"), col("exists"))
        owners_df = self._part(batch_df, SUMMARY, _SUMMARY_TYPE)
        owners_df = owners_df.withColumns({ACTION: action, DELETED: ~col("exists")})
        if parent:
            parent_struct = deserialize_struct(col("parent"), self._types[parent.name])
            owners_df = owners_df.withColumn(parent.name, evaluate_once(parent_struct))
        member_dfs = [
            self._part(batch_df, child.name, self._types[child.name])
            for child in nesting.lists
        ]
        passthrough_cols = [ACTION] if parent else []
        nested_df = nesting.assemble(
            owners_df, member_dfs, passthrough_cols, self._page_size, all_owned=True
        )
        if self._page_size is None:
            return nested_df
        num_pages, prev_num_pages = (
            expr(f"int(greatest({count_col} - 1, 0) div {self._page_size} + 1)")
            for count_col in ("members", "members_before")
        )
        removed_pages = explode(sequence(num_pages + 1, prev_num_pages)).alias(PAGE)
        return _with_tombstones(
            nested_df,
            owners_df.filter(prev_num_pages > num_pages).select(
                *nesting.keys, removed_pages
            ),
        )

    def set_aside(self, batch_df: DataFrame) -> DataFrame:
        """Return newly rejected child rows, plus tombstones for those no longer rejected."""
        rejected_dfs = [
            self._part(batch_df, _rejected_part_name(child), _REJECTED_TYPE).withColumn(
                LIST_NAME, lit(child.name)
            )
            for child in self._nesting.lists
        ]
        return union_all(rejected_dfs).withColumn(DELETED, col(REASON).isNull())

    def faults(self, batch_df: DataFrame) -> DataFrame:
        """Return the invalid records not seen in earlier batches."""
        name = self._faults.name
        return _explode_contents(batch_df, name, self._types[name]).select("content.*")

    def _part(self, df: DataFrame, part: str, data_type: DataType | str) -> DataFrame:
        return _explode_contents(df, part, data_type).select(
            *self._nesting.keys, "content.*"
        )


def _explode_contents(df: DataFrame, part: str, data_type: DataType | str) -> DataFrame:
    contents = transform("contents", lambda text: deserialize_struct(text, data_type))
    return df.filter(col("part") == part).withColumn("content", explode(contents))


def _ranked_member(listed: ChildList) -> Column:
    return struct(*(listed.placement[field].alias(field) for field in (MEMBER, "rank")))


def _rejected_part_name(listed: ChildList) -> str:
    return f"{listed.name}/{REJECTED}"


def _child_placement(listed: ChildList) -> Column:
    """Route a valid child row to its owner, or report a rejected one under its own key."""
    owner, reason, member = (
        listed.placement[field] for field in ("owner", REASON, MEMBER)
    )
    member_id = (
        None if listed.rank is None else member[next(iter(listed.source.columns))]
    )
    valid_placement = placement(listed.name, owner, _ranked_member(listed), member_id)
    rejection = struct(reason.alias(REASON), to_json(member).alias(MEMBER))
    rejected_placement = placement(_rejected_part_name(listed), col(KEY), rejection)
    return when(
        listed.source.present,
        when(reason.isNull(), valid_placement).otherwise(rejected_placement),
    )


def _find_stale_keys(output: KeyedTable, rebuilt_df: DataFrame) -> DataFrame:
    """Return keys published by a previous application that are missing from ``rebuilt_df``."""
    if output.commit().keys != output.keys:
        return rebuilt_df.select(output.keys).limit(0)
    return output.live().select(output.keys).join(rebuilt_df, output.keys, "left_anti")


def _with_tombstones(df: DataFrame, deleted_keys_df: DataFrame) -> DataFrame:
    tombstones_df = deleted_keys_df.withColumns(
        {DELETED: lit(True), ACTION: lit("delete")}
    )
    return union_all([df, tombstones_df]).select(df.columns)
