"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first, and chosen-path trees bucket the rest
into leaves. The members of each leaf are compared exhaustively on their full sets, in tiles of
bounded size that emit at most one edge per member.

An *oversized* leaf spans several tiles, typically because of many near-duplicates. Each of its
blocks is first compared internally and against a few pivot documents replicated to every block,
which connects most of the leaf at linear cost. Only the *outliers*, the members left outside its
largest component, are then compared with all other members.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from changeloom.functions.columns import named, quoted
from changeloom.llm.chosen_path import ChosenPathForest
from changeloom.llm.components import find_connected_components
from changeloom.llm.expressions import broadcast_if_small, salted_join
from changeloom.llm.ragged import lengths_to_segment_ids, runs
from changeloom.llm.scratch import ScratchSpace, keep
from changeloom.llm.shingles import ShingleSets
from changeloom.llm.tasks import (
    map_batches,
    map_texts,
    repartition_if_few_files,
    split_batches_by_key,
)
from changeloom.llm.words import binary_array

_GUIDES = 8
_BLOCK_BYTES = 3 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their shingles, each ``words`` words long, is at
    least ``percent``. There are no false positives. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. At most ``leaf_size``
    documents are compared in one block.
    """

    words: int = 5
    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100 or not 0 < self.recall < 1:
            raise ValueError(f"{self} is out of range")


def cluster_near_duplicates(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Each connected component is identified by its smallest document ID, and that document is kept.
    Text is split on whitespace and ASCII-lowercased. Text that is null or has no words matches
    nothing. Rows with a null ID also match nothing and are kept with a null component. Rows that
    share an ID are treated as one document with the union of their matches.
    """

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], config.words)
        signatures = {
            "digest": _matrix_to_binary_array(sets.digests()),
            "sketch": _matrix_to_binary_array(sets.sketches()),
        }
        return {"doc_id": batch["doc_id"], "n_shingles": sets.sizes, **signatures}

    texts_df = documents_df.select(col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    forest = ChosenPathForest(
        config.percent / 100, config.recall, config.leaf_size, config.seed
    )
    with ScratchSpace(documents_df.sparkSession) as scratch:
        signatures_df = scratch.table(
            map_texts(
                repartition_if_few_files(texts_df),
                compute_signatures,
                schema,
                size=1 << 20,
            )
        )
        eligible_df = signatures_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
        dedup_aggs = (F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch"))
        distinct_sets_df = scratch.table(
            eligible_df.groupBy("digest").agg(*dedup_aggs, count("*").alias("copies"))
        )
        canonical_df = distinct_sets_df.filter("copies > 1").selectExpr(
            "digest", "doc_id AS original", "copies"
        )
        exact_matches_df = salted_join(
            eligible_df, canonical_df, "digest", "copies", xxhash64("doc_id")
        )

        leaves_df = scratch.table(
            forest.leaves(distinct_sets_df.select("doc_id", "sketch"), scratch)
        )
        candidate_ids_df = broadcast_if_small(leaves_df.select("doc_id"))
        candidates_df = scratch.table(
            texts_df.join(candidate_ids_df, "doc_id", "left_semi").distinct()
        )
        verifier = _CandidateVerifier(candidates_df, config, scratch)
        roots_df = verifier.roots(
            leaves_df, exact_matches_df.select("doc_id", "original")
        )

        labeled_df = signatures_df.join(
            roots_df, signatures_df["doc_id"] == roots_df["node"], "left"
        )
        component_id = coalesce("root", "doc_id")
        is_canonical = component_id.eqNullSafe(col("doc_id")).alias("kept")
        return keep(
            labeled_df.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
            )
        )


def drop_near_duplicates(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``cluster_near_duplicates``, deduplicated on ID and text."""
    duplicate_ids_df = (
        cluster_near_duplicates(documents_df, config)
        .filter("NOT kept")
        .select("doc_id")
    )
    deduplicated_df = documents_df.join(
        duplicate_ids_df, "doc_id", "left_anti"
    ).dropDuplicates(["doc_id", "text"])
    return deduplicated_df.select(*map(quoted, documents_df.columns))


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies each leaf's candidates by exact comparison. ``texts`` holds their IDs and text."""

    texts: DataFrame
    likeness: SimilarityConfig
    scratch: ScratchSpace

    def roots(self, leaves_df: DataFrame, known_edges_df: DataFrame) -> DataFrame:
        """Return each matched ``node`` with the ``root`` of its connected component."""
        load = greatest(
            octet_length("text") / _BLOCK_BYTES, lit(1 / self.likeness.leaf_size)
        )
        loads_df = self.texts.select("doc_id", least(load, lit(1.0)).alias("load"))
        members_df = self.scratch.table(leaves_df.join(loads_df, "doc_id"))
        members_df = self.scratch.table(
            self._with_totals(members_df, blocks=ceil(F.sum("load")))
        )

        is_pivot = pmod(xxhash64("home", "doc_id"), "size") < _GUIDES
        block_ids = when(is_pivot, _index_sequence("blocks")).otherwise(
            array(_assign_block("blocks"))
        )
        edges_df = self._links(
            members_df.withColumn("tile", explode(block_ids)), "doc_id"
        )
        roots_df = find_connected_components(
            edges_df.union(known_edges_df), self.scratch
        )

        oversized_df = members_df.filter("blocks > 1").select("home", "doc_id", "load")
        if oversized_df.isEmpty():
            return roots_df
        oversized_df = self._with_strays(oversized_df, roots_df)
        if oversized_df.isEmpty():
            return roots_df
        tiles_df = self._stray_tiles(self._without_hopeless(oversized_df))
        edges_df = self.scratch.table(self._links(tiles_df, "root"))
        return (
            roots_df
            if edges_df.isEmpty()
            else find_connected_components(edges_df.union(roots_df), self.scratch)
        )

    def _links(self, tiles_df: DataFrame, node_col: str) -> DataFrame:
        """Build edges from each ``node_col`` value to the smallest one connected to it in its tile."""
        config = self.likeness

        def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in split_batches_by_key(batches, "tile", "text", 1 << 20):
                sets = ShingleSets.of(batch["text"], config.words)
                root_indices = [
                    start + sets.between(start, stop).first_linked(config.percent)
                    for start, stop in runs(batch["tile"].to_numpy())
                ]
                yield {
                    "node": batch[node_col],
                    "other": batch[node_col].take(np.concatenate(root_indices)),
                }

        tile_key = xxhash64("home", "tile").alias("tile")
        partitioned_df = (
            tiles_df.join(self.texts, "doc_id")
            .select(tile_key, node_col, "text")
            .repartition("tile")
        )
        sorted_df = partitioned_df.sortWithinPartitions("tile", node_col)
        return map_batches(sorted_df, emit_edges, "node long, other long").filter(
            "node <> other"
        )

    def _with_strays(self, oversized_df: DataFrame, roots_df: DataFrame) -> DataFrame:
        """Return members of multi-component leaves, flagging those outside the largest as ``stray``."""
        labeled_df = oversized_df.join(
            roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labeled_df = self.scratch.table(
            labeled_df.withColumn("root", coalesce("root", "doc_id"))
        )
        components_by_leaf = labeled_df.groupBy("home", "root").count().groupBy("home")
        largest_component = F.max(struct("count", "root")).alias("main")
        leaf_stats_df = components_by_leaf.agg(
            largest_component, F.sum("count").alias("size")
        )
        multi_component_df = self.scratch.table(
            leaf_stats_df.filter("main.count < size")
        )
        joined_df = salted_join(
            labeled_df, multi_component_df, "home", "size", xxhash64("doc_id")
        )
        return self.scratch.table(
            joined_df.selectExpr(*labeled_df.columns, "root <> main.root AS stray")
        )

    def _without_hopeless(self, oversized_df: DataFrame) -> DataFrame:
        """Prune members that share too few shingles with their entire leaf to reach the threshold."""
        shingle_size = self.likeness.words
        key_cols = ["home", "doc_id"]

        def explode_shingles(batch: pa.RecordBatch) -> dict:
            sets = ShingleSets.of(batch["text"], shingle_size)
            row_idx = lengths_to_segment_ids(sets.sizes)
            member_keys = {name: batch[name].take(row_idx) for name in key_cols}
            return {
                **member_keys,
                "size": sets.sizes[row_idx],
                "shingle": sets.values.view(np.int64),
            }

        schema = "home long, doc_id long, size long, shingle long"
        shingles_df = map_texts(
            oversized_df.select(key_cols).join(self.texts, "doc_id"),
            explode_shingles,
            schema,
        )
        doc_freq_df = shingles_df.groupBy("home", "shingle").agg(
            count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("doc_id", "size")),
        )
        unshared_counts_df = (
            doc_freq_df.filter("holders = 1").groupBy(*key_cols, "size").count()
        )
        below_threshold_df = unshared_counts_df.filter(
            f"100 * (size - count) < {self.likeness.percent} * size"
        )
        return self.scratch.table(
            oversized_df.join(below_threshold_df, key_cols, "left_anti")
        )

    def _stray_tiles(self, oversized_df: DataFrame) -> DataFrame:
        """Pair each outlier block with every block in its leaf, itself included, one ``tile`` per pair."""
        members_df = self._with_totals(
            oversized_df,
            outer=ceil(F.sum(expr("if(stray, load, 0)"))),
            inner=ceil(F.sum(expr("if(stray, 0, load)"))),
        )
        members_df = members_df.withColumn("blocks", col("outer") + col("inner"))
        block_id = when(col("stray"), _assign_block("outer")).otherwise(
            col("outer") + _assign_block("inner")
        )
        paired_block_ids = when(col("stray"), _index_sequence("blocks")).otherwise(
            _index_sequence("outer")
        )
        paired_df = members_df.filter(col("outer") > 0).withColumn(
            "met", explode(paired_block_ids)
        )
        return paired_df.withColumn("tile", sort_array(array(block_id, "met")))

    def _with_totals(self, members_df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add each leaf's ``size`` and the given per-leaf aggregates to its materialized members."""
        totals_df = members_df.groupBy("home").agg(
            count("*").alias("size"), *named(aggregates)
        )
        return salted_join(
            members_df,
            self.scratch.table(totals_df),
            "home",
            "size",
            xxhash64("doc_id"),
        )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), greatest(num_blocks_col, lit(1)))


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    row_bytes = matrix.shape[1] * matrix.itemsize
    return binary_array(matrix.tobytes(), row_bytes * np.arange(len(matrix) + 1))
