"""Chosen-path trees (Christiani, Pagh and Sivertsen) for bucketing similar sets together.

Each node samples ``1 / similarity`` positions of the MinHash sketch on average, and routes each of
its sets to a child based on the token at each position. Two sets at the target similarity are then
expected to share a node at every depth, while less similar sets diverge quickly. A node becomes a
leaf when it is small, or so dense that splitting would not reduce its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pmod, xxhash64

from changeloom.llm.expressions import broadcast_if_small, salted_join
from changeloom.llm.ragged import splitmix64, lengths_to_segment_ids, concat_ranges
from changeloom.llm.scratch import ScratchSpace
from changeloom.llm.shingles import SKETCH_SIZE
from changeloom.llm.tasks import map_batches, map_texts
from changeloom.llm.words import text_bytes

# The recall target holds for pairs that must share a node down to this depth. Most leaves are much
# shallower.
_PLANNED_DEPTH = 12
_DENSITY_SAMPLE = 32


@dataclass(frozen=True)
class ChosenPathForest:
    """Forest of independent trees, sized to reach ``recall`` for pairs at ``similarity``."""

    similarity: float
    recall: float = 0.999
    leaf_size: int = 256
    seed: int = 0

    @property
    def trees(self) -> int:
        """Number of trees required, given the probability that a single tree misses a pair."""
        extra_prob, min_fanout = math.modf(1 / self.similarity)
        miss_prob = 0.0
        for _ in range(_PLANNED_DEPTH):
            child_miss_prob = 1 - self.similarity * (1 - miss_prob)
            miss_prob = child_miss_prob**min_fanout * (
                1 - extra_prob + extra_prob * child_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def leaves(self, sketches_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Assign sets, given as ``doc_id`` and ``sketch``, to leaf nodes.

        Each leaf is identified by ``home``, its minimum ``doc_id``. Different trees often group
        the same sets, so this key deduplicates most of those leaves.
        """
        leaf_dfs = []
        members_df = self._branched(sketches_df.select("doc_id", "sketch"))
        while True:
            nodes_df = self._shared_nodes(members_df, scratch)
            leaf_dfs.append(nodes_df.filter(col("size") <= self.leaf_size))
            oversized_df = nodes_df.filter(col("size") > self.leaf_size)
            if oversized_df.isEmpty():
                break
            sparse_df = broadcast_if_small(
                scratch.table(self._sparse_nodes(oversized_df, sketches_df))
            )
            leaf_dfs.append(oversized_df.join(sparse_df, "node", "left_anti"))
            if sparse_df.isEmpty():
                break
            frontier_df = oversized_df.join(sparse_df, "node", "left_semi").join(
                sketches_df, "doc_id"
            )
            members_df = self._branched(frontier_df.select("doc_id", "sketch", "node"))
        return (
            reduce(DataFrame.unionByName, leaf_dfs).select("home", "doc_id").distinct()
        )

    def descend(
        self, nodes: np.ndarray, rows: np.ndarray, sketches: np.ndarray
    ) -> tuple:
        """Route sketch rows a few levels down and return the resulting nodes and row indices."""
        extra_prob, min_fanout = math.modf(1 / self.similarity)
        for _ in range(4 if self.similarity >= 0.75 else 2):
            fanouts = int(min_fanout) + (splitmix64(nodes) < extra_prob * 2.0**64)
            parent_idx = lengths_to_segment_ids(fanouts)
            hashes = splitmix64(
                nodes[parent_idx] + concat_ranges(1, fanouts).astype(np.uint64)
            )
            rows = rows[parent_idx]
            nodes = splitmix64(
                hashes + sketches[rows, (hashes % SKETCH_SIZE).astype(np.int64)]
            )
        return nodes, rows

    def roots(self, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the root node and row index for every combination of tree and row."""
        seeds = splitmix64(np.full(self.trees, self.seed % 2**64, np.uint64))
        roots = splitmix64(seeds + np.arange(1, self.trees + 1, dtype=np.uint64))
        return np.tile(roots, num_rows), np.repeat(np.arange(num_rows), self.trees)

    def _branched(self, members_df: DataFrame) -> DataFrame:
        """Route members to descendant nodes, starting at the roots if ``node`` is absent."""

        def descend_batch(batch: pa.RecordBatch) -> dict:
            if "node" in batch.column_names:
                frontier = batch["node"].to_numpy().view(np.uint64), np.arange(
                    batch.num_rows
                )
            else:
                frontier = self.roots(batch.num_rows)
            nodes, rows = self.descend(*frontier, _to_sketch_matrix(batch["sketch"]))
            return {"node": nodes.view(np.int64), "doc_id": batch["doc_id"].take(rows)}

        return map_texts(
            members_df, descend_batch, "node long, doc_id long", "sketch", 1 << 19
        )

    def _shared_nodes(self, members_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Drop singleton nodes and add each remaining member's node ``size`` and ``home``."""
        members_df = scratch.table(members_df)
        aggregates = F.count("*").alias("size"), F.min("doc_id").alias("home")
        sizes_df = scratch.table(
            members_df.groupBy("node").agg(*aggregates).filter("size > 1")
        )
        nodes_df = scratch.table(
            salted_join(members_df, sizes_df, "node", "size", xxhash64("doc_id"))
        )
        scratch.release(members_df, sizes_df)
        return nodes_df

    def _sparse_nodes(
        self, oversized_df: DataFrame, sketches_df: DataFrame
    ) -> DataFrame:
        """Return the nodes that splitting would shrink, based on a sample of member sketches.

        Sets that each have the target similarity to a common core have a pairwise similarity of
        ``similarity**2``, which is the basis for the density threshold.
        """
        density_threshold = 0.9 * self.similarity**2

        def filter_sparse_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                similarities = [
                    _mean_agreement(_to_sketch_matrix(row.values))
                    for row in batch["sketches"]
                ]
                yield {
                    "node": batch["node"].filter(
                        np.array(similarities) < density_threshold
                    )
                }

        sample_df = oversized_df.filter(
            pmod(xxhash64("node", "doc_id"), "size") < _DENSITY_SAMPLE
        )
        sketches = collect_list("sketch").alias("sketches")
        node_sketches_df = (
            sample_df.join(sketches_df, "doc_id").groupBy("node").agg(sketches)
        )
        return map_batches(node_sketches_df, filter_sparse_nodes, "node long")


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return text_bytes(sketches)[0].view(np.uint16).reshape(-1, SKETCH_SIZE)


def _mean_agreement(sketches: np.ndarray) -> float:
    count = len(sketches)
    agreements = (sketches == sketches[:, None]).sum() / SKETCH_SIZE - count
    return agreements / max(count * (count - 1), 1)
