"""Exact top-k inner product search with pivot-based pruning.

Candidates are stored in blocks, each with its own pivots and the distance from every candidate to
every pivot. By the triangle inequality, the largest difference between a query's and a candidate's
distances to a pivot is a lower bound on their distance, which gives an upper bound on their inner
product. A query scores candidates in descending order of that bound and stops when none of the rest
can reach its k-th score. Each query block is joined to each candidate block in a bounded-size task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from changeloom.llm.ragged import lengths_to_segment_ids, concat_ranges
from changeloom.llm.scratch import (
    LARGE_ROW_OPTIONS,
    ScratchSpace,
    keep,
    get_shuffle_partitions,
)
from changeloom.llm.tasks import map_batches, iter_single_row_batches

_QUERIES_PER_BLOCK = 1024
# Well above the float32 rounding error of a distance, relative to the largest distance.
_TOLERANCE = 1e-5


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null, non-finite or overflows."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    fits_in_long = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return when(fits_in_long, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 16,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Self-matches are excluded, ties go to
    the smaller id, and all candidates are returned if there are fewer than ``k``. Rows with a null
    id, vector or component are ignored. Shorter vectors are zero-padded, and rows are deduplicated
    by id, keeping the greatest vector. Scores are clamped to the range of a long.
    """
    spark = candidates.sparkSession

    def build_pivot_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in iter_single_row_batches(batches):
            table = PivotTable.build(*_members(row["members"]), pivots)
            yield {"block": row["block"], "members": row["members"], **table.columns()}

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in iter_single_row_batches(batches):
            table, (query_ids, vectors) = PivotTable.read(row), _members(row["queries"])
            results = [
                table.search(vector, k, query_id)
                for query_id, vector in zip(query_ids, vectors)
            ]
            yield {
                "query_id": np.repeat(
                    query_ids, [len(result.ids) for result in results]
                ),
                "vec_id": np.concatenate([result.ids for result in results]),
                "score": np.concatenate([result.scores for result in results]),
            }

    with ScratchSpace(spark) as scratch:
        query_blocks, n_query_blocks = _split_into_blocks(
            queries, _QUERIES_PER_BLOCK, scratch
        )
        blocks, n_blocks = _split_into_blocks(candidates, block_rows, scratch)
        schema = f"{blocks.schema.toNullable().toDDL()}, pivots array<int>, distances array<double>"
        tables = scratch.table(
            map_batches(blocks, build_pivot_tables, schema), **LARGE_ROW_OPTIONS
        )

        join_keys = ["block", "query_block"]
        n_tasks = max(
            get_shuffle_partitions(spark), min(n_query_blocks * n_blocks // 8, 2**20)
        )
        query_blocks = query_blocks.toDF("query_block", "queries").withColumn(
            "block", _explode_block_ids(n_blocks)
        )
        tables = tables.withColumn("query_block", _explode_block_ids(n_query_blocks))
        tiles = tables.repartition(n_tasks, *join_keys).join(
            query_blocks.repartition(n_tasks, *join_keys), join_keys
        )
        scored = map_batches(
            tiles, search_tiles, "query_id long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = scored.withColumn("rank", row_number().over(rank_window))
        return keep(
            ranked.filter(col("rank") <= k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


@dataclass(frozen=True)
class TopKResult:
    """The top-k ids and scores for one query, and the number of candidates scored."""

    ids: np.ndarray
    scores: np.ndarray
    scored: int


class PivotTable:
    """A block of integer vectors with ``distances[p, m]`` from pivot ``p`` to vector ``m``."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, distances
    ):
        self._ids = ids
        self._vectors = vectors
        self._pivots = pivots
        self._distances = distances
        self._points = vectors.astype(np.float64)
        self._squares = (self._points**2).sum(axis=1)
        self._longest = math.sqrt(self._squares.max())
        self._single_points = vectors.astype(np.float32)
        self._single_distances = distances.astype(np.float32)

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, pivots: int) -> Self:
        """Index the vectors, selecting pivots by farthest-first traversal."""
        points = vectors.astype(np.float64)
        pivot_indices = []
        distances = []
        min_distances = np.full(len(ids), np.inf)
        for _ in range(min(pivots, len(ids))):
            pivot_indices.append(min_distances.argmax())
            distances.append(np.linalg.norm(points - points[pivot_indices[-1]], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        return cls(ids, vectors, np.array(pivot_indices, np.int32), np.array(distances))

    @classmethod
    def read(cls, row: pa.RecordBatch) -> Self:
        """Deserialize a table from a single-row batch."""
        pivots, distances = (
            row[name].flatten().to_numpy() for name in ("pivots", "distances")
        )
        return cls(
            *_members(row["members"]), pivots, distances.reshape(len(pivots), -1)
        )

    def columns(self) -> dict:
        """Serialize the pivots and distances as one row, to be stored alongside ``members``."""
        return {"pivots": [self._pivots], "distances": [self._distances.ravel()]}

    def search(self, query: np.ndarray, k: int, excluded_id: int) -> TopKResult:
        """Return the top ``k`` candidates by inner product, breaking ties by smaller id."""
        dim = self._vectors.shape[1]
        if len(query) != dim:
            query = np.pad(query[:dim], (0, max(0, dim - len(query))))
        query_norm = float(np.linalg.norm(query))
        bounds = self._upper_bounds(query, query_norm)
        order = np.argsort(-bounds)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        n_scored, batch_size = 0, 4 * k
        while n_scored < len(order):
            indices = order[n_scored : n_scored + batch_size]
            if len(ids) == k:
                indices = indices[bounds[indices] >= scores[-1]]
                if not len(indices):
                    break
            n_scored = n_scored + len(indices)
            batch_size = batch_size * 4
            products = self._products(indices, query, query_norm)
            is_eligible = self._ids[indices] != excluded_id
            if len(ids) == k:
                is_eligible &= products >= scores[-1]
            ids = np.concatenate([ids, self._ids[indices[is_eligible]]])
            scores = np.concatenate([scores, products[is_eligible]])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return TopKResult(ids, scores, n_scored)

    def _upper_bounds(self, query: np.ndarray, query_norm: float) -> np.ndarray:
        query_distances = np.linalg.norm(
            self._points[self._pivots] - query, axis=1
        ).astype(np.float32)
        diffs = self._single_distances - query_distances[:, None]
        lower_bounds = np.abs(diffs, out=diffs).max(axis=0).astype(np.float64)
        slack = _TOLERANCE * (query_norm + self._longest) ** 2
        return np.maximum(
            (self._squares - lower_bounds**2 + query_norm**2) / 2 + slack, -(2.0**63)
        )

    def _products(
        self, indices: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        """Compute exact inner products in the fastest dtype that can hold every partial sum."""
        max_product = query_norm * self._longest
        if max_product < 2**23:
            points = self._single_points.take(indices, axis=0)
            return (points @ query.astype(np.float32)).astype(np.int64)
        if max_product < 2**62:
            return self._vectors[indices] @ query
        bigint_products = self._vectors[indices].astype(object) @ query.astype(object)
        return bigint_products.clip(-(2**63), 2**63 - 1).astype(np.int64)


def _split_into_blocks(
    df: DataFrame, block_rows: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Hash valid rows into blocks of about ``block_rows``, returning the blocks and their count."""
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    vectors = df.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    vectors = scratch.table(
        vectors.agg(F.max("vector").cast("array<long>").alias("vector"))
    )
    n_blocks = max(1, math.ceil(vectors.count() / block_rows))
    grouped = vectors.groupBy(pmod(xxhash64("vec_id"), lit(n_blocks)).alias("block"))
    return (
        grouped.agg(collect_list(struct("vec_id", "vector")).alias("members")),
        n_blocks,
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1).cast("long")))


def _members(block: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a block into its ids and a zero-padded matrix with one vector per row."""
    ids, vectors = block.flatten().flatten()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(ids), lengths.max()), np.int64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return ids.to_numpy(), matrix
