"""Incrementally merge new records into stored results without rereading old logs.

The state holds each table's latest entry per key, including deleted keys, so a record at or before
the stored position is ignored. This makes merges idempotent and their result independent of batch
boundaries.

A merge scans the stored tables for the affected keys and owners, and writes only their rows.
This suits daily or weekly runs; use streaming for anything more frequent.
"""

import uuid
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from changeloom.functions.columns import struct_from_columns, quoted
from changeloom.model import ACTION, DELETED, KEY, REASON, change_action
from changeloom.operators.joins import (
    LogTable,
    entries_to_rows,
    latest_entries,
    union_all,
)
from changeloom.operators.lists import MEMBER, PAGE
from changeloom.operators.lookups import KeySet
from changeloom.operators.nesting import CHILD_KEY, LIST_NAME, ChildList, Nesting
from changeloom.operators.reuse import cached, scratch_scope
from changeloom.operators.tables import filter_valid, drop_tombstones
from changeloom.sinks.background import background_writes
from changeloom.sinks.destination import REJECTED, Destination
from changeloom.sinks.tables import KeyedTable


class StoredTables:
    """Persistent state for a set of tables, holding their latest entries in one row per key."""

    def __init__(self, tables: Sequence[LogTable], path: str):
        self._tables = tables
        self._names = [table.name for table in tables]
        self.store = KeyedTable(tables[0].log.sparkSession, path, tables[0].keys)

    def merge(self, updates: DataFrame) -> None:
        """Merge updates in a single commit. They must have the ``union_updates`` output schema."""
        incoming = latest_entries(updates, *self._tables)
        token = uuid.uuid4().hex
        if not self.store.exists():
            self.store.replace(incoming, token)
        else:
            with cached(incoming):
                self.store.upsert(self._advance(incoming), token)

    def rows(self, keys: KeySet | None = None) -> DataFrame:
        """Return each table's current row in ``join_tables`` format, optionally filtered by key."""
        entries = self.store.read() if keys is None else self.store.lookup(keys)
        return entries_to_rows(entries.drop("before"), *self._tables)

    def last_changes(self) -> DataFrame:
        """Return the keys updated by the last merge, with their ``before`` and ``after`` rows."""
        changes = entries_to_rows(self.store.last_change(), *self._tables)
        after = struct_from_columns(self._names)
        before = (
            col("before") if "before" in changes.columns else when(lit(False), after)
        )
        return changes.select(
            *self.store.keys, before.alias("before"), after.alias("after")
        )

    def _advance(self, incoming: DataFrame) -> DataFrame:
        keys = self.store.keys
        stored = self.store.lookup(KeySet(incoming.select(keys)))
        joined = incoming.join(
            stored.select(*keys, struct_from_columns(self._names).alias("known")),
            keys,
            "left",
        )

        is_newer, entries, before = [], [], []
        for new in map(quoted, self._names):
            old = f"known.{new}"
            is_newer.append(
                f"coalesce({new}.position > {old}.position, {new} IS NOT NULL)"
            )
            entries.append(f"if({is_newer[-1]}, {new}, {old}) AS {new}")
            before.append(f"{old}.row AS {new}")
        updated = joined.filter(" OR ".join(is_newer))
        return updated.selectExpr(
            *keys, *entries, f"struct({', '.join(before)}) AS before"
        )


class StoredNesting:
    """A nesting maintained incrementally in a keyed table. A merge rewrites only changed rows.

    Changes propagate from the tables (keyed by record key) to each list's members (keyed by owner)
    and then to the output. Every step commits with the merge's token, so an interrupted merge is
    completed before the next one starts.

    A deleted parent is published as a tombstone, and ``action`` distinguishes inserts from updates.
    Without a parent table, an owner whose last member is removed is published with no members. With
    a ``page_size``, all pages of a changed owner are published, plus tombstones for stale pages.
    """

    def __init__(
        self,
        nesting: Nesting,
        state_path: str,
        destination: Destination,
        name: str,
        page_size: int | None = None,
    ):
        self._nesting = nesting
        self._spark = destination.spark
        self._page_size = page_size
        self._tables = StoredTables(nesting.tables, f"{state_path}/tables")
        self._members = [
            KeyedTable(
                self._spark,
                f"{state_path}/lists/{child_list.name}",
                [*nesting.keys, CHILD_KEY],
            )
            for child_list in nesting.lists
        ]
        self._set_aside = destination.keyed_table(REJECTED, [*nesting.keys, LIST_NAME])
        self._carry = [ACTION] if nesting.parent else []
        output_keys = nesting.keys if page_size is None else [*nesting.keys, PAGE]
        self.output = destination.keyed_table(
            name, output_keys, partition_by=nesting.scope
        )

    def has_state(self) -> bool:
        """Return whether any records have been merged."""
        return self._tables.store.exists()

    def merge(self, updates: DataFrame) -> None:
        """Merge updates into the nesting's tables and publish the resulting changes."""
        if self.has_state():
            self.catch_up()
        self._tables.merge(updates)
        self.catch_up()

    def catch_up(self) -> None:
        """Refresh members and outputs: incrementally if one merge behind, otherwise in full."""
        store = self._tables.store
        last_commit = store.commit()
        prev_token = (
            store.commit(last_commit.number - 1).token
            if last_commit.number > 1
            else None
        )
        derived_tables = (*self._members, self._set_aside, self.output)
        stale_tables = [
            table
            for table in derived_tables
            if not table.has_applied(last_commit.token)
        ]
        with scratch_scope(self._spark):
            if not all(table.has_applied(prev_token) for table in stale_tables):
                self._publish_whole(last_commit.token)
            elif stale_tables:
                self._publish_changes(last_commit.token)

    def _publish_whole(self, token: str) -> None:
        nesting = self._nesting
        children = nesting.children(self._tables.rows())
        members = [filter_valid(df).withColumn(DELETED, lit(False)) for df in children]
        with background_writes(self._spark) as submit:
            submit(
                self._set_aside.replace, _as_upserts(nesting.set_aside(children)), token
            )
            for table, df in zip(self._members, members):
                submit(table.replace, df, token)
            parents = self._all_parents() if nesting.parent else None
            result = nesting.assemble(parents, members, self._carry, self._page_size)
            self.output.replace(result, token)

    def _all_parents(self) -> DataFrame:
        parent = self._nesting.parent
        parent_rows = (
            self._tables.rows().select(*parent.keys, parent.name).filter(parent.present)
        )
        return parent_rows.withColumns({ACTION: lit("insert"), DELETED: lit(False)})

    def _publish_changes(self, token: str) -> None:
        nesting = self._nesting
        changes = self._tables.last_changes()
        moves = [
            _placement_changes(child_list, changes) for child_list in nesting.lists
        ]
        member_changes = list(map(_member_changes, nesting.lists, moves))
        with background_writes(self._spark) as submit, ExitStack() as caches:
            member_futures = [
                submit(table.upsert, changed, token)
                for table, changed in zip(self._members, member_changes)
            ]
            submit(self._update_set_aside, moves, token)

            parents = caches.enter_context(
                cached(self._touched_owners(changes, member_changes))
            )
            if nesting.parent:
                parents = caches.enter_context(cached(self._with_parent_rows(parents)))
            owner_keys = KeySet(drop_tombstones(parents).select(nesting.keys))

            for future in member_futures:
                future.result()
            members = [
                drop_tombstones(table.lookup(owner_keys)) for table in self._members
            ]
            result = nesting.assemble(
                parents, members, self._carry, self._page_size, all_owned=True
            )
            if self._page_size is not None:
                result = self._with_lost_pages(result, parents)
            self.output.upsert(result, token)

    def _with_lost_pages(self, pages: DataFrame, parents: DataFrame) -> DataFrame:
        """Return the parents' new pages, plus tombstones for their pages that no longer exist."""
        published = self.output.lookup(
            KeySet(parents.select(self._nesting.keys)), [DELETED]
        )
        stale_pages = drop_tombstones(published).join(
            pages, self.output.keys, "left_anti"
        )
        tombstones = stale_pages.withColumns(
            {DELETED: lit(True), ACTION: lit("delete")}
        )
        return union_all([pages, tombstones]).select(pages.columns)

    def _update_set_aside(self, moves: list[DataFrame], token: str) -> None:
        """Upsert changed children that are rejected, and delete those no longer rejected."""
        rejected_filter = f"coalesce(before.{REASON}, after.{REASON}) IS NOT NULL"
        children = [
            child_list.by_owner(changed.filter(rejected_filter), col("after"))
            for child_list, changed in zip(self._nesting.lists, moves)
        ]
        self._set_aside.upsert(_as_upserts(self._nesting.describe(children)), token)

    def _touched_owners(
        self, changes: DataFrame, member_changes: list[DataFrame]
    ) -> DataFrame:
        """Return the keys to republish. ``existed`` is set only where the parent row changed."""
        keys = self._nesting.keys
        parent = self._nesting.parent
        affected = [
            df.selectExpr(*keys, "boolean(NULL) AS existed") for df in member_changes
        ]
        if parent:
            old, new = (f"{side}.{quoted(parent.name)}" for side in ("before", "after"))
            changed = changes.filter(f"NOT {old} <=> {new}")
            affected.append(changed.selectExpr(*keys, f"{old} IS NOT NULL AS existed"))
        owners = (
            union_all(affected).groupBy(keys).agg(F.max("existed").alias("existed"))
        )
        return owners.withColumn(DELETED, lit(False))

    def _with_parent_rows(self, owners: DataFrame) -> DataFrame:
        """Return owners whose parent row exists or was just deleted, with their row and action."""
        keys = self._nesting.keys
        parent = self._nesting.parent
        parent_rows = self._tables.rows(KeySet(owners.select(keys))).select(
            *keys, parent.name
        )
        action = change_action(coalesce("existed", parent.present), parent.present)
        return (
            owners.join(parent_rows, keys, "left")
            .withColumns({ACTION: action, DELETED: ~parent.present})
            .filter(f"{ACTION} IS NOT NULL")
        )


def _placement_changes(listed: ChildList, changes: DataFrame) -> DataFrame:
    """Return the children whose placement changed, with its ``before`` and ``after`` values."""
    keys = listed.source.keys
    return (
        changes.select(*keys, "before", "after.*")
        .select(*keys, listed.placement.alias("after"), "before.*")
        .select(*keys, listed.placement.alias("before"), "after")
        .filter("NOT before <=> after")
    )


def _member_changes(listed: ChildList, moves: DataFrame) -> DataFrame:
    """Return upserts under changed children's current owners and tombstones under former ones."""
    old, new = (
        f"if({side}.{REASON} IS NULL, {side}.owner, NULL)"
        for side in ("before", "after")
    )
    owners = expr(f"explode(array_distinct(array_compact(array({old}, {new}))))")
    exploded = moves.withColumn("owner", owners).withColumn(
        "stays", expr(f"owner <=> {new}")
    )
    return exploded.selectExpr(
        *listed.source.scope,
        f"{KEY} AS {CHILD_KEY}",
        f"owner AS {KEY}",
        f"if(stays, after.{MEMBER}, NULL) AS {MEMBER}",
        "if(stays, after.rank, NULL) AS rank",
        f"NOT stays AS {DELETED}",
    )


def _as_upserts(rejections: DataFrame) -> DataFrame:
    return rejections.withColumn(DELETED, col(REASON).isNull())
