"""Test that shard assignment is a deterministic permutation of the input rows."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from changeloom.llm import queries
from changeloom.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support.compare import assert_same_rows, collect_rows


def assert_balanced_and_contiguous(rows, shards):
    assert sorted(row["slot"] * shards + row["shard"] for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row["shard"] < shards for row in rows)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_feistel_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=5)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.backward(positions)) == list(indices)


def test_permutation_supports_random_access_in_large_domain():
    permutation = FeistelPermutation(10**15)
    indices = np.array([0, 1, 10**15 - 1])
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.forward([10**15])


def test_permutation_is_uncorrelated_and_seed_dependent():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    for other in (indices, second, np.roll(first, 1)):
        assert abs(np.corrcoef(first, other)[0, 1]) < 0.03


def test_shard_assignment_depends_on_key_rank_not_partitioning(spark):
    rows = [(7 * i - 300, "text") for i in range(500)]
    positions = FeistelPermutation(len(rows), seed=9).forward(np.arange(len(rows)))
    expected = [
        {"doc_id": n, "shard": p % 6, "slot": p // 6}
        for (n, _), p in zip(rows, positions)
    ]
    for df in (documents(spark, rows), documents(spark, rows[::-1]).repartition(5)):
        assert_same_rows(collect_rows(assign_shards(df, 6, seed=9)), expected)


def test_edge_case_and_duplicate_rows_are_assigned_slots_and_written_in_order(
    spark, out
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        (3, "one"),
        (3, "other"),
        (None, None),
    ] * 2
    df = documents(spark, rows)
    sharded_df = assign_shards(df.withColumn("shard", df["text"]), 3)
    assert sharded_df.columns == [*df.columns, "shard", "slot"]
    actual = collect_rows(sharded_df)
    assert_balanced_and_contiguous(actual, 3)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    write_shards(sharded_df, out)
    files = sorted(Path(out, "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(9))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_document_shards_query_covers_every_document(spark, sample_dir):
    actual = collect_rows(queries.document_shards(spark, sample_dir))
    assert_balanced_and_contiguous(actual, 8)
    docs = collect_rows(queries.read_table(spark, sample_dir, "documents"))
    expected = [
        {"doc_id": row["doc_id"], "size": len(row["text"].encode()) + 1} for row in docs
    ]
    assert_same_rows(actual, expected)
