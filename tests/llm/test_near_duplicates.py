"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from changeloom.llm import expressions, queries
from changeloom.llm.chosen_path import ChosenPathForest
from changeloom.llm.components import find_connected_components
from changeloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from changeloom.llm.scratch import ScratchSpace
from changeloom.llm.shingles import ShingleSets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, split_on_whitespace
from tests.support.compare import assert_same_rows, collect_rows


def shingles(text, size):
    words = split_on_whitespace(text)
    return {
        tuple(words[n : n + size]) for n in range(max(len(words) - size, 0) + 1)
    } - {()}


def brute_force_dedup(rows, config):
    shingle_sets = [(doc_id, shingles(text, config.words)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        if b not in clusters[a] and 100 * len(left & right) >= config.percent * len(
            left | right
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    roots = {doc_id: min(members) for doc_id, members in clusters.items()}
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingle_set),
            "component_id": roots[n],
            "kept": n == roots[n],
        }
        for n, shingle_set in shingle_sets
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.randbytes(4).hex()
    return " ".join(words)


def number_range_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    config = SimilarityConfig(words=3, percent=85)
    originals = [prose(rng, 120) for _ in range(25)]
    long_text = prose(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *originals,
        *originals[:3],
        long_text,
        apply_random_edits(rng, long_text, 99),
    ]
    texts += [
        apply_random_edits(rng, text, rng.randint(1, 6)) for text in originals * 3
    ]
    # Add a transitive chain with disjoint endpoints, a pair at the threshold and one just below it.
    texts += [number_range_text(start, start + 100) for start in range(0, 150, 5)]
    texts += [
        number_range_text(1000, 1102),
        number_range_text(1000, 1087),
        number_range_text(2000, 2102),
        number_range_text(2000, 2086),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (1, originals[9]), (None, originals[0])]
    clusters_df = cluster_near_duplicates(documents(spark, rows), config)
    assert_same_rows(collect_rows(clusters_df), brute_force_dedup(rows, config))


def test_clusters_match_brute_force_with_skew_from_duplicates_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(expressions, "_ROWS_PER_SALT", 50)
    rng = random.Random(2)
    config = SimilarityConfig(leaf_size=16)
    original = prose(rng, 200)
    boilerplate = prose(rng, 100)
    variant = apply_random_edits(rng, original, 6)
    texts = [original] * 100 + [
        apply_random_edits(rng, original, rng.randint(1, 9)) for _ in range(200)
    ]
    texts += [apply_random_edits(rng, variant, 1) for _ in range(30)]
    templated_texts = [f"{boilerplate} {prose(rng, 40)}" for _ in range(150)]
    texts += templated_texts + [
        apply_random_edits(rng, text, 1) for text in templated_texts[:20]
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(documents(spark, rows), config)
    assert_same_rows(collect_rows(clusters_df), brute_force_dedup(rows, config))


@pytest.mark.parametrize(
    ("similarity", "recall"), [(0.8, 0.5), (0.8, 0.99), (0.5, 0.9)]
)
def test_forest_meets_target_recall_at_similarity_threshold(similarity, recall):
    forest = ChosenPathForest(similarity, recall)
    num_pairs = 400
    subset_size = int(200 * similarity)
    texts = [
        number_range_text(n * 200, n * 200 + size)
        for n in range(num_pairs)
        for size in (200, subset_size)
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches()
    nodes, rows = forest.roots(len(texts))
    for _ in range(2):
        nodes, rows = forest.descend(nodes, rows, sketches)
    shares_node = np.isin(nodes[rows % 2 == 0], nodes[rows % 2 == 1])
    assert len(set(rows[rows % 2 == 0][shares_node])) >= recall * num_pairs


def test_connected_components_use_min_node_id_for_paths_and_stars(spark):
    path = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    with ScratchSpace(spark) as scratch:
        edges_df = spark.createDataFrame(edges, "a long, b long")
        roots = find_connected_components(edges_df, scratch).collect()
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert sorted(map(tuple, roots)) == expected


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(4)
    text = prose(rng, 300)
    other_text = prose(rng, 300)
    expected = [(2, text), (5, other_text), (6, None), (7, None), (None, text)]
    df = documents(
        spark,
        [*expected, (3, text), (4, apply_random_edits(rng, text, 2)), (5, other_text)],
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        collect_rows(deduped_df),
        [{"doc_id": n, "text": t, "kept": "x"} for n, t in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = collect_rows(queries.near_duplicates(spark, sample_dir))
    assert_same_rows(
        actual, brute_force_dedup(rows, SimilarityConfig(words=3, percent=85))
    )
