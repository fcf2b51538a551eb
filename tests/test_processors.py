"""Tests for KeyedProcessor state handling, using in-memory fakes of Spark's state store."""

import random
from collections import defaultdict

import pandas as pd

from changeloom.streaming.processors import KeyedProcessor


class PreviousValueProcessor(KeyedProcessor):
    """Store the latest value for each key and emit the previously stored value."""

    OUTPUT = dict.fromkeys(("key", "scope", "content"), "string")

    def step(self, key, state, rows):
        yield *key, state
        return rows[-1].content


class FakeMapState(dict):
    bytes_moved = 0

    def exists(self):
        return bool(self)

    def getValue(self, key):
        self.bytes_moved += sum(map(len, self.get(key, ())))
        return self.get(key)

    def updateValue(self, key, value):
        self.bytes_moved += sum(map(len, value))
        self[key] = value


class KeyGroupState:
    """Map states for one key group, retained across per-batch processor instances."""

    def __init__(self):
        self.maps = defaultdict(FakeMapState)

    def getMapState(self, name, *schemas):
        return self.maps[name]

    def swap(self, updates):
        processor = PreviousValueProcessor()
        processor.init(self)
        rows = [(*key, content) for key, content in updates.items()]
        input_pdf = pd.DataFrame(
            rows, columns=list(PreviousValueProcessor.OUTPUT), dtype=object
        )
        output_pdf = pd.concat(processor.handleInputRows((0,), iter([input_pdf]), None))
        return {(row.key, row.scope): row.content for row in output_pdf.itertuples()}

    def bytes_moved(self):
        return sum(map_state.bytes_moved for map_state in self.maps.values())


def test_state_round_trips_as_values_grow_shrink_and_are_deleted():
    rng, group, expected_state = random.Random(1), KeyGroupState(), {}
    names = [
        "",
        "split",
        "a\tb",
        "a\nb",
        "a\u2028b",
        "é" * 50_000,
        *map(str, range(1500)),
    ]
    keys = [(name, scope) for name in names for scope in ("", "{}")]
    values = [None, "", "null", "\t\n\x85", "x" * 300, "y" * 3000, "z" * 40_000]
    for batch_size in (1, 20, 2000, 5, len(keys), 700, 700, len(keys)):
        batch = {key: rng.choice(values) for key in rng.sample(keys, batch_size)}
        assert group.swap(batch) == {key: expected_state.get(key) for key in batch}
        expected_state |= batch


def test_single_update_to_large_state_has_bounded_io():
    group = KeyGroupState()
    small_states = {(str(index), ""): "x" * 100 for index in range(50_000)}
    group.swap(small_states | {("large", ""): "x" * 1_000_000})
    assert sum(map(len, group.maps.values())) < len(small_states) / 50

    for key in list(small_states)[::1000]:
        bytes_before = group.bytes_moved()
        assert group.swap({key: "changed"}) == {key: small_states[key]}
        assert group.bytes_moved() - bytes_before < 66_000


def test_legacy_per_key_state_is_still_readable():
    group = KeyGroupState()
    group.maps["states"]["old", ""] = ('"kept"',)
    assert group.swap({("old", ""): None, ("new", ""): "one"})["old", ""] == "kept"
    assert group.swap({("old", ""): "", ("new", ""): ""}) == {
        ("old", ""): None,
        ("new", ""): "one",
    }
