"""Test that pivot search matches brute-force search while pruning candidates."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from changeloom.llm import queries, statements
from changeloom.llm.pivot_search import PivotTable, quantize, top_inner_products
from tests.llm.corpora import run_reference_sql
from tests.support.compare import assert_same_rows, collect_rows


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns(
        {name: lit("x") for name in ("block", "rank", "score", "query_id")}
    )


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -score,
            }


def test_top_k_matches_brute_force_across_blocks_with_ties(spark):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(3)] if n % 3 else [2, 2, 2])
        for n in range(900)
    ]
    queries_df = vectors(spark, rows[::20])
    candidates_df = vectors(spark, rows)
    top_k_df = top_inner_products(
        queries_df, candidates_df, k=7, pivots=4, block_rows=100
    )
    assert_same_rows(
        collect_rows(top_k_df), list(brute_force_top_k(rows[::20], rows, 7))
    )


@pytest.mark.parametrize("scale", [1, 1000, 1_000_000])
def test_search_prunes_most_candidates_in_clustered_block(scale):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(20, 8))
    centroids *= 500 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[np.arange(3000) % 20] + rng.normal(0, 5, (3000, 8))
    points = (points * scale).astype(np.int64)
    table = PivotTable.build(np.arange(3000), points, pivots=16)
    for query_id in range(0, 3000, 97):
        top_k = table.search(points[query_id], 10, query_id)
        ranked_ids = [
            n
            for n in np.argsort(-points @ points[query_id], kind="stable")
            if n != query_id
        ]
        assert list(top_k.ids) == ranked_ids[:10]
        assert top_k.scored < 600


def test_top_k_handles_nulls_duplicate_ids_and_ragged_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 5]),
        (5, [2, 2]),
        (6, [2**31, -(2**31)]),
    ]
    ignored_rows = [(1, [1, 2]), (5, [1, 9]), (7, None), (8, [1, None]), (None, [9, 9])]
    df = vectors(spark, valid_rows + ignored_rows)
    top_k_df = top_inner_products(df, df, 20)
    assert_same_rows(
        collect_rows(top_k_df), list(brute_force_top_k(valid_rows, valid_rows, 20))
    )


def test_overflowing_scores_are_clamped_to_int64():
    points = np.array([[2**40], [2**41], [-(2**40)], [1]])
    top_k = PivotTable.build(np.arange(4), points, pivots=2).search(
        np.array([2**40]), 4, -1
    )
    assert list(top_k.ids) == [0, 1, 3, 2]
    assert list(top_k.scores) == [2**63 - 1, 2**63 - 1, 2**40, -(2**63)]


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for queries_df, candidates_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 3).count() == 0


def test_quantize_rounds_down_and_rejects_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([None, 1.0],),
        (None,),
        ([],),
    ]
    df = spark.createDataFrame(rows, "vector array<float>")
    actual = [row[0] for row in df.select(quantize(col("vector"), 64)).collect()]
    assert actual == [[32, -1], None, None, None, None, []]


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    actual = collect_rows(queries.nearest_embeddings(spark, sample_dir))
    assert_same_rows(
        actual, run_reference_sql(statements.NEAREST_EMBEDDINGS, sample_dir)
    )
