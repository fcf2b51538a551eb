"""Connected components using alternating large-star and small-star steps (Kiveris et al.).

The number of iterations is logarithmic in the component size. Each step is an aggregation and a
salted join, so no single task holds all neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, xxhash64

from changeloom.llm.expressions import salted_join
from changeloom.llm.scratch import ScratchSpace


def find_connected_components(pairs_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Root nodes do not get a row of their own.
    """
    non_loop_df = pairs_df.toDF("a", "b").filter("a <> b")
    edges_df = scratch.table(
        non_loop_df.selectExpr("greatest(a, b) node", "least(a, b) other").distinct()
    )
    while True:
        large_min_df = scratch.table(
            _find_min_neighbours(edges_df.union(edges_df.select("other", "node")))
        )
        if large_min_df.filter("lowest < node AND degree > 1").isEmpty():
            scratch.release(large_min_df)
            return edges_df.toDF("node", "root")
        reversed_df = edges_df.selectExpr("other AS node", "node AS other")
        large_star_df = scratch.table(_link_to_min_neighbour(reversed_df, large_min_df))
        small_min_df = scratch.table(_find_min_neighbours(large_star_df))
        small_star_df = _link_to_min_neighbour(large_star_df, small_min_df).union(
            small_min_df.select("node", "lowest")
        )
        intermediate_dfs = edges_df, large_min_df, large_star_df, small_min_df
        edges_df = scratch.table(small_star_df.filter("node <> other").distinct())
        scratch.release(*intermediate_dfs)


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    min_node = least(col("node"), F.min("other")).alias("lowest")
    return edges_df.groupBy("node").agg(min_node, count("*").alias("degree"))


def _link_to_min_neighbour(
    edges_df: DataFrame, min_neighbours_df: DataFrame
) -> DataFrame:
    """Link each neighbour of a node to the minimum of that node and its neighbours."""
    joined_df = salted_join(
        edges_df, min_neighbours_df, "node", "degree", xxhash64("other")
    )
    return joined_df.selectExpr("other AS node", "lowest AS other")
