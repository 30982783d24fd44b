"""Functional regions: groups of cells that exchange trips mostly among themselves.

This is the Louvain method (Blondel et al., 2008) in joins and aggregations. Nodes move to the
neighbouring region that raises the modularity most, the regions become the nodes of a smaller
graph, and so on. In the end the single cells may move once more, and every region is split into its
connected parts, which never lowers the modularity.

Several attempts run in the same jobs, as disjoint copies of the graph with their own random draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions.columns import assign
from cellwake.operators import components
from cellwake.sources.workspace import ScratchSpace, materialize

MAX_SWEEPS = 500


def _run_local_move_sweep(
    edges: DataFrame, members: DataFrame, total: int, seed: int
) -> DataFrame:
    """Let all nodes choose at once: ``node, region, size`` after the moves, and the ``gain`` asked.

    In one sweep nodes move only downwards in a random order of the regions, so two cannot swap
    places. A region admits a node only if that still gains after the better moves into this region
    and out of the node's own, so a crowd cannot rush in.
    """
    offers = (
        edges.join(
            members.selectExpr("node AS other", "region AS target", "size"), "other"
        )
        .selectExpr("node", "target", "size", "weight", "node = other AS is_own")
        .union(members.selectExpr("node", "region", "size", "0L", "true"))
        .repartition("node")
        .groupBy("node", "target", "size")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(if(is_own, 0, weight)) AS pull"),
            F.expr("any(is_own) AS own"),
        )
    )
    offers = assign(offers, degree="sum(weight) OVER (PARTITION BY node)")
    offers = assign(
        offers, score=f"pull - degree / {total} * (size - if(own, degree, 0))"
    )
    choices = offers.groupBy("node", "degree").agg(
        F.expr("max(if(own, target, NULL)) AS region"),
        F.expr(f"max_by(target, (score, own, ~xxhash64({seed}, target))) AS target"),
        F.expr("max(score) - max(if(own, score, NULL)) AS gain"),
    )
    is_free = f"xxhash64({seed}, target) < xxhash64({seed}, region) AND hash({seed}, node) % 8 != 0"
    choices = assign(choices, moving=f"if({is_free}, degree, 0)")
    ahead = " + ".join(
        f"sum(moving) OVER (PARTITION BY {side} ORDER BY gain DESC, node) - moving"
        for side in ("region", "target")
    )
    moved = assign(
        choices,
        new=f"if(moving > 0 AND gain > degree / {total} * ({ahead}), target, region)",
    )
    return moved.selectExpr(
        "node", "new AS region", "sum(degree) OVER (PARTITION BY new) size", "gain"
    )


def _move_nodes(
    edges: DataFrame,
    start: DataFrame,
    total: int,
    tolerance: float,
    scratch: ScratchSpace,
) -> tuple[DataFrame, bool]:
    """Sweep from ``start(node, region, degree)`` until all moves together promise too little.

    Returns each node's region, and whether the start could be improved at all.
    """
    members = start.withColumn(
        "size", F.sum("degree").over(Window.partitionBy("region"))
    )
    for sweep in range(MAX_SWEEPS):
        members = scratch.replace(
            members, _run_local_move_sweep(edges, members, total, sweep)
        )
        if 2 * members.agg(F.sum("gain")).first()[0] / total <= tolerance:
            return members.select("node", "region"), sweep > 0
    raise RuntimeError(f"the regions did not settle within {MAX_SWEEPS} sweeps")


def _with_endpoint_regions(edges: DataFrame, members: DataFrame) -> DataFrame:
    """The edges with the ``region`` and the ``other_region`` of their ends."""
    regions = members.select("node", "region")
    return edges.join(regions, "node").join(
        regions.toDF("other", "other_region"), "other"
    )


def _detect_communities(
    edges: DataFrame, total: int, tolerance: float, scratch: ScratchSpace
) -> DataFrame:
    """The ``region`` of every ``node`` of a graph that lists each edge in both directions."""

    def alone(graph: DataFrame) -> DataFrame:
        return assign(
            graph.groupBy("node").agg(F.sum("weight").alias("degree")), region="node"
        )

    graph, cells = edges, alone(edges)
    while True:
        merged, improved = _move_nodes(graph, alone(graph), total, tolerance, scratch)
        if not improved:
            break
        renamed = cells.join(merged.toDF("region", "merged"), "region")
        cells = scratch.replace(
            cells, renamed.selectExpr("node", "degree", "merged AS region")
        )
        contracted = (
            _with_endpoint_regions(graph, merged)
            .groupBy("region", "other_region")
            .sum("weight")
        )
        graph = scratch.table(contracted.toDF("node", "other", "weight"))
    refined, _ = _move_nodes(edges, cells, total, tolerance, scratch)
    inner = _with_endpoint_regions(edges, refined).where("region = other_region")
    parts = components.find_connected_components(
        inner.selectExpr("node AS a", "other AS b"), scratch
    )
    return refined.join(parts, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS region"
    )


def functional_regions(
    trips: DataFrame, attempts: int = 4, tolerance: float = 0.002
) -> DataFrame:
    """Partition the cells that have trips into connected regions of high modularity.

    A region is named after its lowest cell. Of the ``attempts`` the best is kept. Moving stops at
    each level when it could add no more than about ``tolerance`` to the modularity.
    """
    both_ways = "stack(2, origin_cell, dest_cell, dest_cell, origin_cell) AS (cell_id, other_cell)"
    with ScratchSpace() as scratch:
        edges = trips.selectExpr(both_ways).groupBy("cell_id", "other_cell").count()
        edges = scratch.table(
            edges.withColumn(
                "attempt", F.explode(F.lit(list(range(attempts))))
            ).selectExpr(
                "attempt",
                "cell_id",
                "xxhash64(attempt, cell_id) AS node",
                "xxhash64(attempt, other_cell) AS other",
                "count AS weight",
            )
        )
        total = (edges.agg(F.sum("weight")).first()[0] or 0) // attempts
        if not total:
            return trips.limit(0).selectExpr(
                "0L cell_id", "0L n_trip_ends", "0L region_id", "0D modularity"
            )
        members = _detect_communities(edges, total, attempts * tolerance, scratch)
        cells = (
            _with_endpoint_regions(edges, members)
            .groupBy("attempt", "cell_id", "region")
            .agg(
                F.expr("sum(weight) AS n_trip_ends"),
                F.expr("sum(if(region = other_region, weight, 0)) AS inside"),
            )
        )
        cells = assign(
            cells,
            region_id="min(cell_id) OVER (PARTITION BY region)",
            term=f"inside - n_trip_ends / {total} * sum(n_trip_ends) OVER (PARTITION BY region)",
        )
        cells = scratch.table(cells)
        scores = cells.groupBy("attempt").agg(F.round(F.sum("term") / total, 12))
        best, modularity = max(sorted(scores.collect()), key=lambda score: score[1])
        chosen = cells.where(F.col("attempt") == best).withColumn(
            "modularity", F.lit(modularity)
        )
        return materialize(
            chosen.select("cell_id", "n_trip_ends", "region_id", "modularity")
        )
