"""Fastest-path routing and traffic assignment on the road network.

Routes are computed once per distinct origin-destination node pair, so the cost depends on the
network and not on the number of trips.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.operators import cleaning, spatial
from cellwake.sources.workspace import ScratchSpace, materialize

MAX_BROADCAST_LINKS = 2_000_000

_ROUTE_SCHEMA = (
    "origin_node BIGINT, dest_node BIGINT, time_ms BIGINT, link_ids ARRAY<BIGINT>"
)


def filter_usable_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep links with positive length and speed and known endpoints; add ``time_ms``, rounded up."""
    return (
        links.where("length_m > 0 AND speed_kmh > 0")
        .join(nodes.selectExpr("node_id AS from_node"), "from_node", "left_semi")
        .join(nodes.selectExpr("node_id AS to_node"), "to_node", "left_semi")
        .withColumn(
            "time_ms", F.expr("(3600L * length_m + speed_kmh - 1) div speed_kmh")
        )
    )


def _build_adjacency(links: pd.DataFrame) -> dict[str, np.ndarray]:
    """Build compressed sparse row (CSR) adjacency arrays, with nodes indexed in ID order."""
    links = links.sort_values("from_node")
    node_ids = np.union1d(links["from_node"], links["to_node"])
    return {
        "node_ids": node_ids,
        "first_link": np.append(
            np.searchsorted(links["from_node"], node_ids), len(links)
        ),
        "to": np.searchsorted(node_ids, links["to_node"]),
        "time_ms": links["time_ms"].to_numpy(),
        "link_id": links["link_id"].to_numpy(),
    }


def _find_routes_from_origin(
    pairs: pd.DataFrame, network: dict[str, np.ndarray]
) -> pd.DataFrame:
    """Run Dijkstra's algorithm from one origin, stopping once all its destinations are settled."""
    node_ids = network["node_ids"]
    first_link, to_node, link_ms, link_id = (
        memoryview(network[name]) for name in ("first_link", "to", "time_ms", "link_id")
    )
    origin_id = int(pairs["origin_node"].iloc[0])
    origin = int(np.searchsorted(node_ids, origin_id))
    pending_dests = set(np.searchsorted(node_ids, pairs["dest_node"]).tolist())
    # The heap breaks ties on travel time by the lowest link ID.
    heap = [(0, 0, origin, origin)]
    predecessors = {}
    routes = []
    while heap and pending_dests:
        time_ms, link, node, previous = heapq.heappop(heap)
        if node in predecessors:
            continue
        predecessors[node] = (link, previous)
        for i in range(first_link[node], first_link[node + 1]):
            if to_node[i] not in predecessors:
                heapq.heappush(
                    heap, (time_ms + link_ms[i], link_id[i], to_node[i], node)
                )
        if node in pending_dests:
            pending_dests.remove(node)
            reversed_path, current = [], node
            while current != origin:
                link, current = predecessors[current]
                reversed_path.append(link)
            routes.append((origin_id, node_ids[node], time_ms, reversed_path[::-1]))
    columns = ["origin_node", "dest_node", "time_ms", "link_ids"]
    return pd.DataFrame(routes, columns=columns) if routes else pd.DataFrame()


def _search_with_broadcast(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Broadcast the network to the executors and search from the origins in parallel."""
    sc = pairs.sparkSession.sparkContext
    network = sc.broadcast(_build_adjacency(links.toArrow().to_pandas()))

    def find_routes(origin_pairs: pd.DataFrame) -> pd.DataFrame:
        return _find_routes_from_origin(origin_pairs, network.value)

    linked_nodes = links.selectExpr("explode(array(from_node, to_node))")
    return (
        pairs.join(linked_nodes.toDF("origin_node"), "origin_node", "left_semi")
        .join(linked_nodes.toDF("dest_node"), "dest_node", "left_semi")
        .repartition(sc.defaultParallelism, "origin_node")
        .groupBy("origin_node")
        .applyInPandas(find_routes, _ROUTE_SCHEMA)
    )


def _search_with_joins(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Search a network of any size with joins, reconstructing routes only for the requested pairs."""
    with ScratchSpace() as scratch:
        return materialize(
            _reconstruct_routes(
                pairs, _compute_fastest_arrivals(pairs, links, scratch), scratch
            )
        )


def _compute_fastest_arrivals(
    pairs: DataFrame, links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute the fastest arrival at each node: ``total_ms``, via ``link_id`` from ``previous``.

    Each iteration relaxes the outgoing links of newly improved nodes until convergence (Bellman-Ford).
    """
    join_keys = ["origin_node", "dest_node"]
    labels = scratch.table(
        pairs.select("origin_node")
        .distinct()
        .selectExpr(
            "origin_node",
            "origin_node AS dest_node",
            "0L AS total_ms",
            "bigint(NULL) AS link_id",
            "bigint(NULL) AS previous",
            "true AS is_new",
        )
    )
    while not labels.where("is_new").isEmpty():
        # Once an origin has reached all its destinations, slower routes can be pruned.
        upper_bounds = (
            pairs.join(labels, join_keys, "left")
            .groupBy("origin_node")
            .agg(
                F.expr(
                    "if(count(total_ms) = count(*), max(total_ms), NULL) AS horizon_ms"
                )
            )
        )
        extended = (
            labels.where("is_new")
            .drop("link_id")
            .join(upper_bounds, "origin_node")
            .where("horizon_ms IS NULL OR total_ms < horizon_ms")
            .join(links, F.col("dest_node") == F.col("from_node"))
            .selectExpr(
                "origin_node",
                "to_node AS dest_node",
                "total_ms + time_ms AS total_ms",
                "link_id",
                "from_node AS previous",
                "true AS is_new",
            )
        )
        best = F.min(F.struct("total_ms", "link_id", "previous", "is_new")).alias(
            "best"
        )
        candidates = labels.withColumn("is_new", F.lit(False)).union(extended)
        labels = scratch.replace(
            labels,
            candidates.groupBy(*join_keys).agg(best).select(*join_keys, "best.*"),
        )
    return labels


def _reconstruct_routes(
    pairs: DataFrame, arrivals: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Rebuild each pair's route by following predecessors from the destination to the origin."""
    join_keys = ["origin_node", "dest_node"]
    predecessors = arrivals.selectExpr(
        "origin_node", "dest_node AS reached", "link_id", "previous"
    )
    routes = scratch.table(
        arrivals.join(pairs, join_keys, "left_semi").selectExpr(
            *join_keys,
            "total_ms AS time_ms",
            "array(link_id) AS link_ids",
            "previous AS reached",
        )
    )
    while not (incomplete := routes.where("reached != origin_node")).isEmpty():
        extended = incomplete.join(predecessors, ["origin_node", "reached"]).selectExpr(
            *join_keys, "time_ms", "array(link_id) || link_ids", "previous"
        )
        routes = scratch.replace(
            routes, routes.where("reached = origin_node").union(extended)
        )
    return routes.drop("reached")


def find_fastest_routes(
    pairs: DataFrame, links: DataFrame, max_broadcast_links: int = MAX_BROADCAST_LINKS
) -> DataFrame:
    """Return ``time_ms`` and ``link_ids`` for each routable ``origin_node``, ``dest_node`` pair.

    ``links`` comes from :func:`filter_usable_links`. Ties are broken by the lowest ID of the last
    link, then of the second-to-last, and so on. Falls back to a join-based search if the network is
    too large to broadcast.
    """
    pairs = materialize(pairs.select("origin_node", "dest_node").distinct())
    links = materialize(links.select("link_id", "from_node", "to_node", "time_ms"))
    search_fn = (
        _search_with_broadcast
        if links.count() <= max_broadcast_links
        else _search_with_joins
    )
    zero_length_routes = pairs.where("origin_node = dest_node").selectExpr(
        "*", "0L", "array()"
    )
    return search_fn(pairs.where("origin_node != dest_node"), links).union(
        zero_length_routes
    )


def _with_nearest_nodes(
    demand: DataFrame, cells: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add the road nodes nearest to ``origin_cell`` and ``dest_cell``."""
    snapped = spatial.nearest(cleaning.filter_usable_cells(cells), nodes, "node_id")
    snapped = materialize(snapped.select("cell_id", "node_id"))
    for prefix in ("origin", "dest"):
        demand = demand.join(
            snapped.toDF(f"{prefix}_cell", f"{prefix}_node"), f"{prefix}_cell", "left"
        )
    return materialize(demand)


def compute_free_flow_times(
    trips: DataFrame, cells: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute the mean observed and free-flow travel times of routable trips per zone pair."""
    demand = trips.groupBy("origin_cell", "dest_cell", "origin_zone", "dest_zone").agg(
        F.count("*").alias("n"),
        F.sum(clock.seconds_between("depart_ts", "arrive_ts")).alias("observed_s"),
    )
    demand = _with_nearest_nodes(demand, cells, nodes)
    routes = find_fastest_routes(demand, filter_usable_links(links, nodes))
    is_routed = F.isnotnull("time_ms").cast("long")
    n_routed = F.sum(F.col("n") * is_routed)
    return (
        demand.join(routes, ["origin_node", "dest_node"], "left")
        .groupBy("origin_zone", "dest_zone")
        .agg(
            F.sum("n").alias("n_trips"),
            n_routed.alias("n_routed"),
            F.try_divide(F.expr("sum(time_ms / 1000 * n)"), n_routed).alias(
                "mean_free_flow_s"
            ),
            F.try_divide(F.sum(F.col("observed_s") * is_routed), n_routed).alias(
                "mean_observed_s"
            ),
        )
    )


def _assign_trips_to_links(
    trips: DataFrame,
    group_cols: Sequence[str],
    cells: DataFrame,
    nodes: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Assign each trip to its fastest route and count ``n_trips`` per link and ``group_cols``."""
    demand = _with_nearest_nodes(
        trips.groupBy("origin_cell", "dest_cell", *group_cols).count(), cells, nodes
    )
    return (
        find_fastest_routes(demand, filter_usable_links(links, nodes))
        .join(demand, ["origin_node", "dest_node"])
        .select(F.explode("link_ids").alias("link_id"), *group_cols, "count")
        .groupBy("link_id", *group_cols)
        .agg(F.sum("count").alias("n_trips"))
    )


def compute_link_volumes(
    trips: DataFrame, cells: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Count the trips whose fastest route uses each link, by departure hour."""
    trips_with_hour = trips.withColumn("hour_of_day", clock.hour("depart_ts"))
    return _assign_trips_to_links(trips_with_hour, ["hour_of_day"], cells, nodes, links)


def busiest_link_flows(
    trips: DataFrame, cells: DataFrame, nodes: DataFrame, links: DataFrame, k: int = 10
) -> DataFrame:
    """Break down the trips on the ``k`` busiest links by zone pair; ties go to the lowest link ID."""
    flows = materialize(
        _assign_trips_to_links(trips, ["origin_zone", "dest_zone"], cells, nodes, links)
    )
    totals = flows.groupBy("link_id").agg(F.sum("n_trips").alias("total"))
    top_links = totals.orderBy(F.desc("total"), "link_id").limit(k)
    return flows.join(top_links, "link_id").selectExpr(
        *flows.columns, "n_trips / total AS share"
    )
