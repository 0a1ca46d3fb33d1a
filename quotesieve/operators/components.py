"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quotesieve.session import stage_as_parquet


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the smallest node in its component."""
    endpoints = f"{src_col}, {dst_col}"
    canonical_edges = _deduplicate_and_stage(
        edges.selectExpr(
            f"greatest({endpoints}) as high", f"least({endpoints}) as low"
        ).filter("high != low")
    )
    while True:
        neighbour_stats = _neighbourhoods(_symmetrize_edges(canonical_edges))
        # Every component has converged to a star once no node of degree above 1 has a smaller neighbour.
        if neighbour_stats.filter("degree > 1 and smallest < node").count() == 0:
            return canonical_edges.selectExpr("high as node", "low as root")
        canonical_edges = _deduplicate_and_stage(
            _small_star(
                _deduplicate_and_stage(_large_star(canonical_edges, neighbour_stats))
            )
        )


def _large_star(edges: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return edges.join(neighbour_stats, col("low") == col("node")).selectExpr(
        "high", "least(low, smallest) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    directed_edges = edges.selectExpr("high as node", "low as neighbour")
    edges_with_stats = directed_edges.join(_neighbourhoods(directed_edges), "node")
    return edges_with_stats.selectExpr(
        "if(neighbour = smallest, node, neighbour) as high", "smallest as low"
    )


def _neighbourhoods(directed_edges: DataFrame) -> DataFrame:
    """Compute each node's degree and smallest neighbour.

    High-degree nodes are aggregated before the shuffle, and staging the result lets a join split skewed partitions.
    """
    return stage_as_parquet(
        directed_edges.groupBy("node").agg(
            count("*").alias("degree"), F.min("neighbour").alias("smallest")
        )
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) as (node, neighbour)")


def _deduplicate_and_stage(edges: DataFrame) -> DataFrame:
    # Staging gives accurate size statistics. A checkpoint would keep Spark's estimate, which compounds each iteration.
    return stage_as_parquet(edges.distinct())
