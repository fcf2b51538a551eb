"""Test indexed phrase search against a brute-force scan."""

import random

import pytest

from changeloom.llm import expressions, queries, statements
from changeloom.llm.decontamination import drop_contaminated, find_contamination
from changeloom.llm.phrase_index import PhraseIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    split_alphanumeric,
    prose,
    run_reference_sql,
)
from tests.support.compare import assert_same_rows, collect_rows


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_ngram_matches(rows, items, window):
    ngrams = set()
    for item_id, text in items:
        words = split_alphanumeric(text)
        starts = range(max(len(words) - window, 0) + 1) if words else ()
        ngrams |= {(item_id, tuple(words[start : start + window])) for start in starts}
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_alphanumeric(text), set(), set()
        for item_id, ngram in ngrams:
            for start in (i for i, word in enumerate(words) if word == ngram[0]):
                if tuple(words[start : start + len(ngram)]) == ngram:
                    hit_positions |= set(range(start, start + len(ngram)))
                    matched_ids |= {item_id} - {None}
        items = sorted(map(str, matched_ids))
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "items": items,
        }


def reference_proximity_matches(words, phrases, slop):
    for start in range(len(words)):
        for phrase in sorted(phrases):
            remaining = phrase.split()
            if words[start] == remaining[0]:
                for length, word in enumerate(
                    words[start : start + len(remaining) + slop], 1
                ):
                    remaining = remaining[word == remaining[0] :]
                    if not remaining:
                        yield {"start": start, "length": length, "phrase": phrase}
                        break


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    passages = [prose(rng, 25) for _ in range(3)]
    items = [
        (2, passages[0]),
        (10, passages[0]),
        (3, passages[1]),
        (None, passages[2]),
        (4, "Two, words!"),
    ]
    items += [
        (5, "one"),
        (6, "ÉTÉ"),
        (7, None),
        (8, "?!"),
        (9, "never seen"),
        (3, passages[1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(rng, 30_000)} {passages[0]}",
        f"{passages[1].replace('ka', 'KA').replace(' ', ', ')} and {passages[1]}",
        " ".join(passages[0].split()[3:12]),
        " ".join(passages[0].split()[3:13]),
        passages[2],
        *(prose(rng, 200) for _ in range(30)),
    ]
    return [
        *enumerate(texts),
        (3, "one"),
        (3, "clean"),
        (None, passages[0]),
        (None, None),
    ], items


@pytest.mark.parametrize("broadcast_bytes", [10**7, -1])
def test_contamination_matches_brute_force_scan(
    spark, planted, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(expressions, "_BROADCAST_BYTES", broadcast_bytes)
    rows, items = planted
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(
        collect_rows(result_df), list(reference_ngram_matches(rows, items, 10))
    )


def test_drops_only_contaminated_rows(spark, planted):
    rows, items = planted
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row, stats in zip(rows, reference_ngram_matches(rows, items, 10))
        if not stats["n_hit"]
    ]
    assert_same_rows(
        collect_rows(clean_df),
        [{"doc_id": doc_id, "text": text} for doc_id, text in expected],
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_saved_index_finds_all_phrase_and_proximity_matches(spark, out, slop):
    rng = random.Random(2)
    rows = [(doc_id, prose(rng, 150, vocabulary=9)) for doc_id in range(20)]
    phrases = {prose(rng, rng.randint(1, 5), vocabulary=9) for _ in range(25)}
    docs_df = documents(spark, rows)
    assert PhraseIndex.build(docs_df, out).postings.count() == 20 * 150
    phrases_df = spark.createDataFrame(
        [(phrase,) for phrase in phrases], "phrase string"
    )
    result_df = (
        PhraseIndex.open(spark, out, docs_df)
        .search(phrases_df, slop)
        .select("row.*", "matches")
    )
    expected = [
        {
            "doc_id": doc_id,
            "matches": [*reference_proximity_matches(text.split(), phrases, slop)],
        }
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_empty_inputs_produce_no_matches(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )


def test_report_matches_reference_sql(spark, sample_dir):
    actual = collect_rows(queries.benchmark_contamination(spark, sample_dir))
    assert any(row["contaminated"] for row in actual)
    assert_same_rows(
        actual, run_reference_sql(statements.BENCHMARK_CONTAMINATION, sample_dir)
    )
