"""Stateful processors for streaming logic that Spark's built-in operators cannot express.

Each processor keeps keyed state in Spark's state store and runs only for the keys in the current
batch. Rows pass through as opaque JSON ``content``, so all transformations on them remain built-in
expressions.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator, Sequence
from itertools import batched
from zlib import crc32

import numpy as np
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import (
    MapState,
    StatefulProcessor,
    StatefulProcessorHandle,
)

# Pickle the processors by value so this library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The ``part`` value of the per-owner summary row emitted by ``OwnerProcessor``.
SUMMARY = "/summary"

_MEMBERS_PER_ROW, _ROWS_PER_FRAME = 256, 512
_BUNDLE_BYTES = 32_768
_SMALL_STATE_BYTES = 4_096
_HASH_DIGITS = 10
# Sentinel for a bundle that has been split into child bundles by the next hash digit.
_SPLIT = "split"


class KeyedProcessor(StatefulProcessor):
    """Base processor that calls ``step`` with the previous state of each ``key`` and ``scope``.

    A round trip between Spark and Python costs far more than a step. Spark therefore invokes the
    processor once per bucket of keys, and small states are read and written in size-bounded
    bundles, grouped by hash prefix. Once a state grows large, it permanently gets its own entry.
    """

    OUTPUT: dict[str, str]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._states = handle.getMapState(
            "states", "key string, scope string", "state string"
        )
        self._bundles = handle.getMapState("bundles", "digits string", "states string")

    def handleInputRows(self, key: tuple, rows: Iterator, timerValues) -> Iterator:
        return _iter_frames(self._steps(_iter_rows(rows)), self.OUTPUT)

    def step(
        self, key: tuple, state: object, rows: Sequence
    ) -> Generator[tuple, None, object]:
        """Yield the output rows for one key and return its new state. The initial state is None."""
        raise NotImplementedError

    def _steps(self, rows: Iterator) -> Iterator[tuple]:
        rows_by_key = defaultdict(list)
        for row in rows:
            rows_by_key[row.key, row.scope].append(row)
        groups = {
            json.dumps(key): (key, key_rows) for key, key_rows in rows_by_key.items()
        }
        yield from self._bundle_steps("", groups, self._states.exists())

    def _bundle_steps(
        self, prefix: str, groups: dict, has_large_states: bool
    ) -> Iterator[tuple]:
        (payload,) = self._bundles.getValue((prefix,)) or ("",)
        if payload == _SPLIT:
            for child_prefix, child_groups in _split_by_hash_digit(prefix, groups):
                yield from self._bundle_steps(
                    child_prefix, child_groups, has_large_states
                )
            return
        # Keys and states are ASCII-only JSON, so they never contain raw tabs or line breaks.
        stored_bundle = dict(line.split("\t") for line in payload.splitlines())
        bundle = dict(stored_bundle)
        for key_json, (key, rows) in groups.items():
            large_entry = (
                has_large_states
                and key_json not in bundle
                and self._states.getValue(key)
            )
            (old_state,) = large_entry or (bundle.pop(key_json, "null"),)
            new_state = json.dumps(
                (yield from self.step(key, json.loads(old_state), rows))
            )
            if large_entry or len(key_json) + len(new_state) > _SMALL_STATE_BYTES:
                if new_state != old_state:
                    self._states.updateValue(key, (new_state,))
            elif new_state != "null":
                bundle[key_json] = new_state
        if bundle != stored_bundle:
            self._store(prefix, bundle)

    def _store(self, prefix: str, bundle: dict[str, str]) -> None:
        payload = "\n".join(map("\t".join, bundle.items()))
        if len(payload) > _BUNDLE_BYTES and len(prefix) < _HASH_DIGITS:
            payload = _SPLIT
            for child_prefix, child_bundle in _split_by_hash_digit(prefix, bundle):
                self._store(child_prefix, child_bundle)
        self._bundles.updateValue((prefix,), (payload,))


class PlacementProcessor(KeyedProcessor):
    """Tracks which owners each record key's rows were routed to, so they can be retracted.

    Each key appears once per batch with its ``placements``: an ``owner``, ``identity``, ``content``
    and content ``digest`` for each ``part``. Changed rows are emitted under their owner's key. When
    a row is removed or reassigned, its previous owner receives a retraction with null content.
    """

    OUTPUT = dict.fromkeys(
        ("key", "scope", "part", "child", "identity", "content"), "string"
    )

    def step(self, key: tuple, state: dict | None, rows: Sequence):
        (child, scope), (row,), old_state = key, rows, state or {}
        new_state = {
            entry["part"]: [entry["owner"], entry["digest"]] for entry in row.placements
        }
        for part, (owner, _) in old_state.items():
            if part not in new_state or new_state[part][0] != owner:
                yield owner, scope, part, child, None, None
        for entry in row.placements:
            if new_state[part := entry["part"]] != old_state.get(part):
                yield entry["owner"], scope, part, child, entry["identity"], entry[
                    "content"
                ]
        return new_state or None


class OwnerProcessor(KeyedProcessor):
    """Stores each owner's parent row and list members, and re-emits all of them on any change.

    Consumes the output of ``PlacementProcessor``. A changed owner emits ``contents`` rows for each
    of the ``list_parts`` and one ``SUMMARY`` row, unless its ``parent`` row is missing both before
    and after the change. Rows of any other part pass through. Like the published row, an owner's
    state contains all of its members.
    """

    OUTPUT = {
        "key": "string",
        "scope": "string",
        "part": "string",
        "contents": "array<string>",
    }

    def __init__(self, parent: str | None, list_parts: Sequence[str]):
        self._parent, self._lists = parent, list_parts

    def step(self, key: tuple, state: list | None, rows: Sequence):
        owner_state, entries = state or (None, [])
        members = {tuple(member_key): member for member_key, member in entries}
        owner_state = yield from self._update(key, owner_state, rows, members)
        return owner_state and [owner_state, list(members.items())]

    def _update(
        self, key: tuple, owner_state: list | None, rows: Iterable, members: dict
    ):
        parent, populated_parts, previous_count = owner_state or (None, [], 0)
        existed = parent is not None or previous_count > 0
        is_changed = False
        for row in rows:
            if row.part == self._parent:
                parent = row.content
            elif row.part not in self._lists:
                yield *key, row.part, [row.content]
                continue
            elif row.content is None:
                del members[row.part, row.child]
            else:
                members[row.part, row.child] = row.identity, row.content
                populated_parts = sorted({*populated_parts, row.part})
            is_changed = True
        if not is_changed:
            return owner_state

        exists = parent is not None or self._parent is None
        count = 0
        if exists:
            count = yield from self._all_members(key, members)
        if exists or existed:
            summary = {
                "exists": exists,
                "existed": existed,
                "parent": parent,
                "members": count,
            }
            summary |= {
                "had_members": populated_parts,
                "members_before": previous_count,
            }
            yield *key, SUMMARY, [json.dumps(summary)]
        return [parent, populated_parts, count]

    def _all_members(self, key: tuple, members: dict):
        """Yield all members in chunks and return their count, deduplicated by part and identity."""
        buffers = defaultdict(list)
        identities = set()
        null_identity_count = 0
        for (part, _), (identity, content) in members.items():
            if identity is None:
                null_identity_count += 1
            else:
                identities.add((part, identity))
            buffers[part].append(content)
            if len(buffers[part]) == _MEMBERS_PER_ROW:
                yield *key, part, buffers.pop(part)
        yield from ((*key, part, contents) for part, contents in buffers.items())
        return null_identity_count + len(identities)


class LargeOwnerProcessor(OwnerProcessor):
    """An ``OwnerProcessor`` that handles one key per call and stores one state entry per member.

    It is slower, but supports any number of members.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._own = handle.getValueState("own", "own string")
        self._members = handle.getMapState(
            "members", "part string, child string", "identity string, content string"
        )

    def handleInputRows(self, key: tuple, rows: Iterator, timerValues) -> Iterator:
        return _iter_frames(self._one_owner(key, _iter_rows(rows)), self.OUTPUT)

    def _one_owner(self, key: tuple, rows: Iterator) -> Iterator[tuple]:
        (old_state,) = self._own.get() or ("null",)
        new_state = yield from self._update(
            key, json.loads(old_state), rows, _MapStateDict(self._members)
        )
        if new_state:
            self._own.update((json.dumps(new_state),))


class SharedJoinProcessor(KeyedProcessor):
    """Joins rows from primary topics with rows from ``is_shared`` topics on the record key.

    A changed primary row is emitted with a ``shared`` map of topic to content. A change to a shared
    row re-emits every primary row for that key. A deleted row is emitted once with null content.
    """

    OUTPUT = dict.fromkeys(("key", "topic", "content"), "string") | {
        "shared": "map<string,string>"
    }

    def step(self, key: tuple, state: list | None, rows: Sequence):
        primary, shared = state or ({}, {})
        changed_topics, is_shared_changed = set(), False
        for row in rows:
            content_by_topic = shared if row.is_shared else primary
            if content_by_topic.get(row.topic) != row.content:
                content_by_topic[row.topic] = row.content
                is_shared_changed |= row.is_shared
                changed_topics.add(row.topic)
        for topic, content in primary.items():
            if topic in changed_topics or (is_shared_changed and content is not None):
                yield key[0], topic, content, shared
        return [primary, shared]


class OffsetDeduplicator(StatefulProcessor):
    """Deduplicates a block's records by ``log_offset``, using a bitmap with one bit per offset."""

    OUTPUT = {"content": "string"}
    BLOCK_BITS = 15

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key: tuple, rows: Iterator, timerValues) -> Iterator:
        (bitmap,) = self._seen.get() or (bytes(2**self.BLOCK_BITS // 8),)
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
        for pdf in rows:
            bit_indices, first_indices = np.unique(
                pdf["log_offset"] % len(seen), return_index=True
            )
            unseen_indices = first_indices[seen[bit_indices] == 0]
            seen[bit_indices] = 1
            if len(unseen_indices):
                yield pdf[["content"]].iloc[unseen_indices]
        self._seen.update((np.packbits(seen).tobytes(),))


class _MapStateDict:
    """Adapts a ``MapState`` to the subset of the dict interface that ``OwnerProcessor`` uses."""

    def __init__(self, state: MapState):
        self._state = state

    def __setitem__(self, key: tuple, value: tuple) -> None:
        self._state.updateValue(key, value)

    def __delitem__(self, key: tuple) -> None:
        self._state.removeKey(key)

    def items(self) -> Iterator[tuple[tuple, tuple]]:
        return self._state.iterator()


def _split_by_hash_digit(prefix: str, entries: dict) -> Iterator[tuple[str, dict]]:
    """Partition entries by the octal hash digit after ``prefix``, least significant digit first."""
    buckets = defaultdict(dict)
    shift = 3 * len(prefix)
    for key_json, value in entries.items():
        buckets[(crc32(key_json.encode()) >> shift) % 8][key_json] = value
    return ((f"{prefix}{digit}", bucket) for digit, bucket in buckets.items())


def _iter_rows(pdfs: Iterator) -> Iterator:
    return (row for pdf in pdfs for row in pdf.itertuples(index=False))


def _iter_frames(rows: Iterable[tuple], columns: Iterable[str]) -> Iterator:
    # Import lazily: every query start spawns a new Python process to declare the state, and that
    # process should not pay the cost of importing pandas.
    from pandas import DataFrame

    for chunk in batched(rows, _ROWS_PER_FRAME):
        yield DataFrame(chunk, columns=list(columns), dtype=object)
