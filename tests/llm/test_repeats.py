"""Test suffix array ordering and check repeated spans against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from changeloom.llm import expressions, queries
from changeloom.llm.repeats import remove_repeats, find_repeated_spans
from changeloom.llm.suffix_array import compute_lcp_array, sort_suffixes
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import assert_same_rows, collect_rows


def reference_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[n : n + length] for n in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield {"doc_id": doc_id, "spans": spans, "kept": kept_bytes}


@settings(max_examples=300, deadline=None, database=None)
@given(
    marked=st.lists(
        st.tuples(st.sampled_from([0, 1, 97, 98, 255]), st.booleans()), max_size=80
    ),
    depth=st.integers(1, 90),
    take_all=st.booleans(),
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(marked, depth, take_all):
    text = np.array([byte for byte, _ in marked], np.uint8)
    suffix_mask = np.array([is_marked or take_all for _, is_marked in marked], bool)
    suffix_array = sort_suffixes(text, suffix_mask, depth)
    prefixes = [
        (text.tobytes() + bytes(depth))[start : start + depth] for start in suffix_array
    ]
    assert sorted(suffix_array) == list(np.flatnonzero(suffix_mask))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert list(compute_lcp_array(text, suffix_array, depth)) == expected_lcp


def test_spans_match_reference_on_repeats_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    passage = prose(rng, 120)
    line = rng.randbytes(100).hex()
    intra_doc_repeat = prose(rng, 50)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(rng, rng.randrange(80))}|{passage}|{prose(rng, 40)}"
            for _ in range(10)
        ),
        f"{prose(rng, 20_000)} {passage[100:]}",
        f"{intra_doc_repeat} between {intra_doc_repeat}",
        *(line, f"<{line}>", f"[{line[1:]}]", line[:100], line[100:]),
        *("a" * 200, "b" * 201, "cd" * 100 + "c", "ef" * 101, "g" * 50_000),
    ]
    duplicate_text = prose(rng, 60)
    rows = [
        *enumerate(texts),
        (99, duplicate_text),
        (99, duplicate_text),
        (99, prose(rng, 60)),
        (None, passage),
    ]
    assert_same_rows(
        collect_rows(find_repeated_spans(documents(spark, rows))),
        list(reference_substring_dedup(rows, 200)),
    )


@pytest.mark.parametrize(("length", "crowd"), [(1, 4096), (14, 4096), (24, 2)])
def test_spans_match_reference_with_short_windows_and_skewed_anchors(
    spark, monkeypatch, length, crowd
):
    monkeypatch.setattr(expressions, "_ROWS_PER_SALT", 5)
    rng = random.Random(length)
    texts = ["".join(rng.choices("aaab", k=rng.randrange(150))) for _ in range(60)]
    rows = list(enumerate([*texts, texts[0], "xyz"]))
    spans_df = find_repeated_spans(documents(spark, rows), length, crowd)
    assert_same_rows(
        collect_rows(spans_df), list(reference_substring_dedup(rows, length))
    )


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    shared = random.Random(2).randbytes(20).hex()
    # Both accented characters have the same UTF-8 lead byte, so the repeated span includes it.
    rows = [
        (1, f"a{shared}é1"),
        (2, f"b{shared}è2"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    df = documents(spark, rows).withColumn("n_chars", lit(-1))
    deduped_df = remove_repeats(df, length=30, if_cut={"n_chars": F.length})
    assert deduped_df.columns == df.columns
    actual = {
        row.doc_id: (row.text, row.n_chars, row.kept) for row in deduped_df.collect()
    }
    unchanged = {4: (None, -1, "x"), 5: ("", -1, "x"), 6: ("clean", -1, "x")}
    assert actual == {1: ("a1", 2, "x"), 2: ("b2", 2, "x"), **unchanged}


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_removed": len(text.encode()) - len(reference["kept"]),
            "n_spans": len(reference["spans"]),
            "kept_sha256": hashlib.sha256(reference["kept"]).hexdigest(),
        }
        for (doc_id, text), reference in zip(rows, reference_substring_dedup(rows, 200))
    ]
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, sample_dir)), expected
    )
