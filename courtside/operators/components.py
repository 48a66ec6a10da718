"""Connected components using the alternating large-star/small-star algorithm.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in few
iterations even on long chains and never increases the edge count. A node's neighbours are only ever aggregated
to their minimum, so high-degree nodes do not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import lookup_join
from courtside.sources.scratch import IterationCheckpointer


def connected_components(
    df: DataFrame, src: str, dst: str, per: Sequence[str] = ()
) -> DataFrame:
    """Label each linked `node` with the minimum node of its `component`. Each `per` group is a separate graph."""
    node_key = [*per, "node"]
    # Edges always point from the higher `node` to the lower `neighbour`.
    non_loops = df.filter(F.col(src) != F.col(dst))
    edges = non_loops.select(
        *per, F.inline(F.array(_edge_struct(F.greatest(src, dst), F.least(src, dst))))
    ).distinct()

    checkpointer = IterationCheckpointer()
    while True:
        edges = checkpointer.store(edges)
        symmetric = edges.select(
            *per,
            F.inline(
                F.array(
                    _edge_struct("node", "neighbour"), _edge_struct("neighbour", "node")
                )
            )
        )
        node_stats = symmetric.groupBy(*node_key).agg(
            F.least(F.min("neighbour"), F.col("node")).alias("lowest"),
            F.count("*").alias("degree"),
        )
        # Converged once every component is a star: all nodes except its minimum have degree 1.
        if node_stats.filter(
            (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return node_stats.select(*node_key, F.col("lowest").alias("component"))

        # Large-star: replace each edge's lower endpoint with the minimum of that endpoint and its neighbours.
        targets = node_stats.select(*per, F.col("node").alias("neighbour"), "lowest")
        large_star = lookup_join(edges, targets, [*per, "neighbour"], match_nulls=True)
        edges = large_star.select(
            *node_key, F.col("lowest").alias("neighbour")
        ).distinct()

        # Small-star: connect each node and its lower neighbours to the minimum among them.
        min_neighbours = edges.groupBy(*node_key).agg(
            F.min("neighbour").alias("lowest")
        )
        new_src = F.when(
            F.col("neighbour") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("neighbour"))
        small_star = lookup_join(edges, min_neighbours, node_key, match_nulls=True)
        edges = small_star.select(
            *per, new_src.alias("node"), F.col("lowest").alias("neighbour")
        ).distinct()


def _edge_struct(node: Column | str, neighbour: Column | str) -> Column:
    return F.named_struct(F.lit("node"), node, F.lit("neighbour"), neighbour)
