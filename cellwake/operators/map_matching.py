"""Map matching: infer each trip's most likely road route and its link traversal times.

Uses a hidden Markov model based on Newson and Krumm (2009). The hidden states are the junctions
near each cell observed during a trip. Emission cost grows with the distance from junction to cell,
and transition cost grows with the driving time between junctions. The model can skip a cell as
radio noise or break the route where no road connects two junctions, each with a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.functions.columns import assign
from cellwake.operators import cleaning, routing, shuffles, spatial
from cellwake.sources.workspace import materialize

# Maximum number of candidate junctions for which the cost matrix is broadcast (72 MB at the limit).
MAX_SHARED_JUNCTIONS = 3000

_TRIP_KEY = ["user_id", "depart_ts"]
_TRIP_WINDOW = "PARTITION BY user_id, depart_ts"
_NODE_COLUMNS = ["origin_node", "dest_node"]
_BREAK_COST = 1e6


@dataclass(frozen=True)
class MatchSettings:
    """Parameters of the hidden Markov model."""

    position_error_m: float = 400.0
    """Standard deviation, per axis, of a device's offset from its cell's position. A junction is a
    candidate if its distance exceeds the nearest junction's by at most 2.5 times this value."""
    cruising_kmh: int = 50
    """Speed assumed for all links, since urban speeds depend on traffic more than speed limits."""
    detour_s: float = 75.0
    """Additional driving time, in seconds, that makes a route less likely by a factor of e."""
    outlier_s: float = 450.0
    """Penalty for skipping a cell as an outlier, in equivalent seconds of driving."""
    longest_jump: int = 2
    """Maximum number of consecutive cells that can be skipped as radio noise."""


def _extract_waypoints(points: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each trip's endpoints and the time midpoint of every same-cell run between them.

    Points are ordered at one-second resolution, so repeat visits to a cell within a second form one
    run. This bounds a trip's row count by its duration, however many records the device sends.
    """
    hour_key = ["user_id", "hour_no"]
    n_tasks = shuffles.estimate_task_count(points, 2)

    def aggregate_by_second(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*hour_key, F.unix_seconds("ts").alias("second"), "cell_id")
        return grouped.agg(
            F.min("ts").alias("ts"), F.max("end_ts").alias("end_ts")
        ).drop("second")

    # Pre-aggregate only potentially skewed devices before the shuffle that joins points to trips.
    may_be_skewed = F.col("is_split") if "is_split" in points.columns else F.lit(True)
    points = assign(points, end_ts="ts").withColumn(
        "hour_no", clock.slot_no("ts", clock.SECONDS_PER_HOUR)
    )
    preaggregated = aggregate_by_second(points.where(may_be_skewed))
    unaggregated = points.where(~may_be_skewed).select(*preaggregated.columns)
    per_second = aggregate_by_second(
        unaggregated.union(preaggregated).repartition(n_tasks, *hour_key)
    )
    trip_hours = F.explode(
        clock.slot_indices_between("depart_ts", "arrive_ts", clock.SECONDS_PER_HOUR)
    )
    en_route_points = (
        trips.withColumn("hour_no", trip_hours)
        .repartition(n_tasks, *hour_key)
        .join(per_second.hint("merge"), hour_key)
        .where("depart_ts < ts AND ts < arrive_ts")
        .selectExpr(*_TRIP_KEY, "ts", "end_ts", "cell_id", "true AS is_moving")
    )
    endpoints = (
        "stack(2, depart_ts, depart_ts, origin_cell, arrive_ts, arrive_ts, dest_cell)"
    )
    over_trip = f"OVER ({_TRIP_WINDOW} ORDER BY ts)"
    run_key = "(cell_id, is_moving)"
    observations = assign(
        en_route_points.union(
            trips.selectExpr(*_TRIP_KEY, endpoints, "false")
        ).repartition(n_tasks, *_TRIP_KEY),
        goes_on=f"{run_key} <=> lag({run_key}) {over_trip}",
        end_ts=f"least(end_ts, lead(ts) {over_trip})",
    )
    midpoint = "timestamp_micros((unix_micros(min(ts)) + unix_micros(max(end_ts))) DIV 2) AS ts"
    numbered = assign(observations, place=f"int(count_if(NOT goes_on) {over_trip}) - 1")
    return numbered.groupBy(*_TRIP_KEY, "place", "cell_id", "is_moving").agg(
        F.expr(midpoint)
    )


def _viterbi_decode(step_costs: np.ndarray, skip_cost: float) -> list[int]:
    """Run Viterbi and return the distance rank of each waypoint's junction, or 0 if skipped.

    ``step_costs[t][k]`` is the cost matrix from waypoint ``t - k`` to waypoint ``t + 1``.
    """
    path_costs = [np.zeros(len(step_costs[0][0]))]
    backpointers = [None]
    for matrices in step_costs:
        predecessors = [
            (len(path_costs) - 1 - k, i)
            for k, rows in enumerate(matrices)
            for i in range(len(rows))
        ]
        candidate_costs = np.concatenate(
            [
                (path_costs[-1 - k] + k * skip_cost)[:, None] + np.stack(m)
                for k, m in enumerate(matrices)
            ]
        )
        backpointers.append(
            [predecessors[best] for best in candidate_costs.argmin(axis=0)]
        )
        path_costs.append(candidate_costs.min(axis=0))
    states = [0] * len(path_costs)
    step = len(step_costs)
    state = int(path_costs[-1].argmin())
    while True:
        states[step] = state + 1
        if not step:
            return states
        step, state = backpointers[step][state]


def _compute_step_costs(
    transitions: DataFrame, routes: DataFrame, detour_s: float
) -> DataFrame:
    """Build the junction-to-junction ``costs`` matrix for each pair of cells, along with
    ``opening_costs``, which adds the origin's emission cost for a trip's first step."""
    driving_cost = F.coalesce(F.col("time_ms") / (1000 * detour_s), F.lit(_BREAK_COST))
    row_entries = F.sort_array(
        F.collect_list(F.struct("j", (driving_cost + F.col("dest_cost")).alias("cost")))
    )
    return (
        transitions.join(routes.drop("link_ids"), _NODE_COLUMNS, "left")
        .groupBy("from_cell", "cell_id", "i", "origin_cost")
        .agg(row_entries["cost"].alias("row"))
        .groupBy("from_cell", "cell_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("i", "origin_cost", "row"))).alias(
                "rows"
            )
        )
        .selectExpr(
            "from_cell",
            "cell_id",
            "rows.row AS costs",
            "transform(rows, r -> transform(r.row, cost -> cost + r.origin_cost)) AS opening_costs",
        )
    )


def _match_waypoints(
    steps: DataFrame, step_costs: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the ``place`` and ``nearness`` of the waypoints on each trip's most likely route."""
    skip_cost = settings.outlier_s / settings.detour_s

    @F.pandas_udf("array<int>")
    def decode(trips: pd.Series) -> pd.Series:
        return trips.map(lambda trip_costs: _viterbi_decode(trip_costs, skip_cost))

    cost_matrix = "if(place = n_skipped + 1, opening_costs, costs) AS costs"
    return (
        steps.join(step_costs, ["from_cell", "cell_id"])
        .repartition(*_TRIP_KEY)
        .groupBy(*_TRIP_KEY, "place")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(n_skipped, {cost_matrix}))).costs AS matrices"
            )
        )
        .groupBy(*_TRIP_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, matrices))).matrices AS arrivals"
            )
        )
        .select(
            *_TRIP_KEY,
            F.posexplode_outer(decode("arrivals")).alias("place", "nearness"),
        )
        .where("nearness > 0")
    )


def _match_waypoints_broadcast(
    waypoints: DataFrame,
    candidates: DataFrame,
    routes: DataFrame,
    settings: MatchSettings,
) -> DataFrame:
    """Match waypoints like :func:`_match_waypoints`, using a broadcast junction cost matrix.

    Suitable for few junctions. Only a trip's waypoints are shuffled, not a cost matrix per step.
    """
    skip_cost = settings.outlier_s / settings.detour_s
    max_lookback = settings.longest_jump + 1
    junctions = candidates.toArrow().to_pandas().sort_values("nearness")
    node_ids, junctions["number"] = np.unique(junctions["node_id"], return_inverse=True)
    route_times = routes.select(*_NODE_COLUMNS, "time_ms").dropna().toArrow()
    driving_costs = np.full((len(node_ids), len(node_ids)), _BREAK_COST)
    pair_indices = tuple(
        np.searchsorted(node_ids, route_times[name].to_numpy())
        for name in _NODE_COLUMNS
    )
    driving_costs[pair_indices] = route_times["time_ms"].to_numpy() / (
        1000 * settings.detour_s
    )
    states = {
        cell: (group["number"].to_numpy(), group["cost"].to_numpy())
        for cell, group in junctions.groupby("cell_id")
    }
    broadcast_model = waypoints.sparkSession.sparkContext.broadcast(
        (driving_costs, states)
    )

    def decode_trip(cells: np.ndarray) -> list[int]:
        transition_costs, states_by_cell = broadcast_model.value
        waypoint_states = [states_by_cell.get(cell) for cell in cells.tolist()]
        step_costs = []
        for step, dest in enumerate(waypoint_states):
            matrices = []
            for prev_step in reversed(range(max(0, step - max_lookback), step)):
                if dest and (origin := waypoint_states[prev_step]):
                    costs = transition_costs[origin[0][:, None], dest[0]] + dest[1]
                    matrices.append(costs if prev_step else costs + origin[1][:, None])
            if matrices:
                step_costs.append(matrices)
        return _viterbi_decode(step_costs, skip_cost) if step_costs else []

    @F.pandas_udf("array<int>")
    def decode(trips: pd.Series) -> pd.Series:
        return trips.map(decode_trip)

    return (
        waypoints.repartition(shuffles.estimate_task_count(waypoints, 4), *_TRIP_KEY)
        .groupBy(*_TRIP_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, cell_id, is_moving, ts))) AS waypoint"
            )
        )
        .withColumn("nearness", decode("waypoint.cell_id"))
        .select(*_TRIP_KEY, F.inline_outer(F.arrays_zip("waypoint", "nearness")))
        .where("nearness > 0")
        .select(*_TRIP_KEY, "waypoint.*", "nearness")
    )


def _build_legs(matched_waypoints: DataFrame) -> DataFrame:
    """Build legs between consecutive matched junctions, each starting when the previous ends."""
    window = f"{_TRIP_WINDOW} ORDER BY place"
    steps = assign(
        matched_waypoints.withColumnRenamed("node_id", "dest_node"),
        origin_node=f"lag(dest_node) OVER ({window})",
        from_ts=f"lag(ts) OVER ({window})",
        is_sighted=f"is_moving AND lag(is_moving) OVER ({window})",
    ).where("origin_node != dest_node")
    legs = assign(steps, since=f"coalesce(lag(ts) OVER ({window}), from_ts)")
    return legs.select(*_TRIP_KEY, "place", "since", "ts", "is_sighted", *_NODE_COLUMNS)


def _expand_legs_to_links(
    legs: DataFrame, trips: DataFrame, routes: DataFrame, links: DataFrame, n_tasks: int
) -> DataFrame:
    """Explode legs into links, allocating each leg's duration in proportion to link length."""

    def interpolate_ts(driven_ms: Column) -> Column:
        elapsed = clock.micros_between("since", "ts") * (driven_ms / F.col("route_ms"))
        return F.timestamp_micros(F.unix_micros("since") + elapsed.cast("long"))

    # Repartition by trip before exploding the legs, so the link rows need no shuffle.
    traversals = (
        legs.join(
            routes.withColumnRenamed("time_ms", "route_ms"), _NODE_COLUMNS, "left"
        )
        .repartition(n_tasks, *_TRIP_KEY)
        .join(
            trips.select(*_TRIP_KEY).repartition(n_tasks, *_TRIP_KEY).hint("merge"),
            _TRIP_KEY,
            "right",
        )
        .select("*", F.posexplode_outer("link_ids").alias("position", "link_id"))
        .join(links, "link_id", "left")
    )
    n_links, n_rows = (
        f"count({name}) OVER ({_TRIP_WINDOW})" for name in ("link_id", "place")
    )
    traversals = assign(
        traversals,
        status=f"""CASE WHEN {n_rows} = 0 THEN 'stationary' WHEN {n_links} = 0 THEN 'unroutable'
                   WHEN {n_links} < {n_rows} THEN 'partial' ELSE 'matched' END""",
        seq_no=f"row_number() OVER ({_TRIP_WINDOW} ORDER BY link_id IS NULL, place, position)",
        driven_ms=f"sum(time_ms) OVER ({_TRIP_WINDOW}, place ORDER BY position)",
    )
    is_matched = F.col("status") == "matched"
    link_columns = {
        **{name: F.col(name) for name in ("link_id", "from_node", "to_node")},
        "enter_ts": interpolate_ts(F.col("driven_ms") - F.col("time_ms")),
        "exit_ts": interpolate_ts(F.col("driven_ms")),
    }
    return traversals.where(is_matched | (F.col("seq_no") == 1)).select(
        *_TRIP_KEY,
        "status",
        F.when(is_matched, F.col("seq_no")).otherwise(0).alias("seq_no"),
        *(
            F.when(is_matched, value).alias(name)
            for name, value in link_columns.items()
        ),
        (is_matched & (link_columns["exit_ts"] > link_columns["enter_ts"])).alias(
            "is_timed"
        ),
        (is_matched & F.col("is_sighted")).alias("is_sighted"),
    )


def match_trips(
    points: DataFrame,
    trips: DataFrame,
    cells: DataFrame,
    nodes: DataFrame,
    links: DataFrame,
    settings: MatchSettings | None = None,
) -> DataFrame:
    """Return each trip's road links, numbered by ``seq_no``, with estimated entry and exit times.

    Only trips with ``status`` ``matched`` have links. Every other trip has one row with ``seq_no``
    0 and a status of ``partial`` if some of its legs have no route, ``unroutable`` if none has a
    route, or ``stationary`` if it never leaves a junction.

    ``is_timed`` marks links with a positive duration, and ``is_sighted`` marks links between two
    en-route observations. Times on other links may include a wait at the origin or destination.
    """
    settings, trips = settings or MatchSettings(), materialize(trips)
    links = links.where("speed_kmh > 0").withColumn(
        "speed_kmh", F.lit(settings.cruising_kmh)
    )
    links = materialize(routing.filter_usable_links(links, nodes))
    linked_nodes = links.selectExpr("explode(array(from_node, to_node)) AS node_id")
    candidates = spatial.nearest(
        cleaning.filter_usable_cells(cells),
        nodes.join(linked_nodes, "node_id", "left_semi"),
        "node_id",
        slack_m=2.5 * settings.position_error_m,
    )
    emission_cost = F.pow(F.col("distance_m") / settings.position_error_m, 2.0) / 2
    candidates = materialize(
        candidates.select("cell_id", "node_id", emission_cost.alias("cost"), "nearness")
    )

    waypoints = materialize(_extract_waypoints(points, trips))
    window = Window.partitionBy(*_TRIP_KEY).orderBy("place")
    previous_cells = F.array(
        *(
            F.lag("cell_id", k + 1).over(window)
            for k in range(settings.longest_jump + 1)
        )
    )
    steps = (
        waypoints.withColumn("earlier", previous_cells)
        .select(
            *_TRIP_KEY,
            "place",
            "cell_id",
            F.posexplode("earlier").alias("n_skipped", "from_cell"),
        )
        .where("from_cell IS NOT NULL")
    )
    cell_pairs = materialize(steps.select("from_cell", "cell_id").distinct())
    origins = cell_pairs.join(
        candidates.toDF("from_cell", "origin_node", "origin_cost", "i"), "from_cell"
    )
    destinations = candidates.toDF("cell_id", "dest_node", "dest_cost", "j")
    route_requests = (
        origins.select("origin_node", "cell_id").distinct().repartition("origin_node")
    )
    route_requests = materialize(
        route_requests.join(destinations, "cell_id").select(*_NODE_COLUMNS).distinct()
    )
    routes = materialize(routing.find_fastest_routes(route_requests, links))
    if candidates.select("node_id").distinct().count() <= MAX_SHARED_JUNCTIONS:
        matched_waypoints = _match_waypoints_broadcast(
            waypoints, candidates, routes, settings
        )
    else:
        costs = materialize(
            _compute_step_costs(
                origins.join(destinations, "cell_id"), routes, settings.detour_s
            )
        )
        matched_waypoints = _match_waypoints(steps, costs, settings).join(
            waypoints, [*_TRIP_KEY, "place"]
        )
    legs = _build_legs(matched_waypoints.join(candidates, ["cell_id", "nearness"]))
    return _expand_legs_to_links(
        legs, trips, routes, links, shuffles.estimate_task_count(waypoints, 8)
    )


def agreement(
    matched: DataFrame, trips: DataFrame, driven_links: DataFrame
) -> DataFrame:
    """Return one row comparing the matched routes with the links logged during the same trips.

    Links are deduplicated per trip, and trips with no logged link are excluded. ``agreement`` is
    the Dice coefficient, ``2 * n_shared / (n_logged + n_matched)``, or null if there are no links.
    """
    trip_hours = F.explode(
        clock.slot_indices_between("depart_ts", "arrive_ts", clock.SECONDS_PER_HOUR)
    )
    logged_links = (
        driven_links.withColumn(
            "hour_no", clock.slot_no("enter_ts", clock.SECONDS_PER_HOUR)
        )
        .join(trips.withColumn("hour_no", trip_hours), ["user_id", "hour_no"])
        .where("link_id IS NOT NULL AND enter_ts BETWEEN depart_ts AND arrive_ts")
    )
    logged_links = materialize(
        logged_links.selectExpr(*_TRIP_KEY, "link_id", "true AS is_logged").distinct()
    )
    matched_links = matched.where("link_id IS NOT NULL").join(
        logged_links, _TRIP_KEY, "left_semi"
    )
    matched_links = matched_links.selectExpr(
        *_TRIP_KEY, "link_id", "true AS is_found"
    ).distinct()
    counts = logged_links.join(matched_links, [*_TRIP_KEY, "link_id"], "full").agg(
        F.count_distinct(*_TRIP_KEY).alias("n_trips"),
        F.count("is_logged").alias("n_logged"),
        F.count("is_found").alias("n_matched"),
        F.expr("count_if(is_logged AND is_found) AS n_shared"),
    )
    return assign(counts, agreement="try_divide(2 * n_shared, n_logged + n_matched)")
