"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.sources.workspace import ScratchSpace


def find_connected_components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(node, root)`` pairs for the undirected graph ``links(a, b)``.

    The root is the smallest node in a component and has no row of its own.

    The edge count never grows, and the number of iterations is roughly logarithmic in the size of
    the largest component. A node's neighbours are only aggregated and then joined back as a
    materialized table, so Spark can split the skewed partitions of high-degree nodes.
    """
    directed_edges = links.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = scratch.table(directed_edges.distinct())
    while True:
        with ScratchSpace() as step_scratch:
            min_neighbours = step_scratch.table(_find_min_neighbours(edges))
            root_parents = min_neighbours.selectExpr("node AS root", "lowest")
            joined = step_scratch.table(edges.join(root_parents, "root", "left"))
            if (
                joined.where("lowest IS NOT NULL").isEmpty()
                and min_neighbours.where("n > 1").isEmpty()
            ):
                return edges
            large_star = joined.selectExpr("node", "coalesce(lowest, root) AS root")
            small_star = large_star.join(
                step_scratch.table(_find_min_neighbours(large_star)), "node"
            )
            small_star = small_star.selectExpr(
                "if(root = lowest, node, root) node", "lowest root"
            )
            edges = scratch.replace(edges, small_star.distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("n")
    )
