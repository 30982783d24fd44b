"""Excess commuting (White 1988): the distance that commuters would save by swapping jobs.

This is a transportation problem, solved by domain decomposition. The flows between cells are
partitioned into blocks, and jobs are reassigned optimally within each block. The partitioning
changes every iteration, from compact neighbourhoods to sparse samples of the whole area, until the
total distance converges. No iteration increases the total, and the full cross join of cells is
never materialised.

An optimal plan has fewer flows than cells, so the number of flows drops quickly. If they
eventually fit in a single block, the result is the exact optimum.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwake.functions import geo
from cellwake.operators import register
from cellwake.sources.workspace import ScratchSpace, materialize

BLOCK_FLOWS = 1000
# Stop when two full cycles through the block scales reduce the total by less than this fraction.
MIN_GAIN = 0.0002

_FLOW_SCHEMA = "home_cell BIGINT, work_cell BIGINT, n BIGINT"
_PAIR_KEY = ["home_cell", "work_cell"]
_CURVE_BITS, _CURVE_STEP_DEGREES = 20, 0.001
_THINNING_FACTOR = 4


def excess_commuting(users: DataFrame, cells: DataFrame) -> DataFrame:
    """Count commuters per home and work cell before and after optimal job reassignment.

    ``users`` has the structs ``home`` and ``work``; a commuter has both, in different cells. The
    counts are ``n_observed`` (before) and ``n_assigned`` (after), and each cell's resident and job
    totals are preserved. ``excess_share`` is the fraction of the total distance saved, or null if
    the total distance is zero.
    """
    commuters = users.selectExpr(
        "home.cell_id AS home_cell", "work.cell_id AS work_cell"
    )
    observed = (
        commuters.where("home_cell != work_cell")
        .groupBy(*_PAIR_KEY)
        .count()
        .toDF(*_PAIR_KEY, "n")
    )
    observed = materialize(observed)
    joined = observed.toDF(*_PAIR_KEY, "n_observed").join(
        optimise_job_assignment(observed, cells).toDF(*_PAIR_KEY, "n_assigned"),
        _PAIR_KEY,
        "full",
    )
    joined = _add_flow_distances(joined.fillna(0), cells).select(
        *_PAIR_KEY, "distance_m", "n_observed", "n_assigned"
    )
    joined = materialize(joined)
    distance_ratio = (
        "try_divide(sum(n_assigned * distance_m), sum(n_observed * distance_m))"
    )
    excess_share = joined.selectExpr(f"1 - {distance_ratio}").first()[0]
    return joined.withColumn("excess_share", F.lit(excess_share).cast("double"))


def optimise_job_assignment(flows: DataFrame, cells: DataFrame) -> DataFrame:
    """Reassign commuter counts ``n`` to minimise total distance, preserving per-cell totals.

    ``flows`` should already be materialised.
    """
    with ScratchSpace() as scratch:
        current_flows, cost_history = (
            scratch.table(_add_flow_distances(flows, cells)),
            [],
        )
        for iteration in itertools.count():
            n_flows, total_cost = current_flows.selectExpr(
                "count(*)", "sum(n * distance_m)"
            ).first()
            cost_history.append(total_cost or 0.0)
            n_blocks = max(1, math.ceil(n_flows / BLOCK_FLOWS))
            n_scales = math.ceil(math.log(n_blocks, _THINNING_FACTOR)) + 1
            recent_costs = cost_history[-2 * n_scales - 1 :]
            if len(recent_costs) > 2 * n_scales and recent_costs[-1] >= recent_costs[
                0
            ] * (1 - MIN_GAIN):
                break
            sort_key = _build_block_sort_key(
                iteration, n_layers=_THINNING_FACTOR ** (iteration % n_scales)
            )
            blocks = current_flows.repartitionByRange(n_blocks, sort_key, *_PAIR_KEY)
            swapped = blocks.mapInPandas(_swap_jobs, _FLOW_SCHEMA)
            merged = swapped.groupBy(*_PAIR_KEY).agg(F.sum("n").alias("n"))
            current_flows = scratch.replace(
                current_flows, _add_flow_distances(merged, cells)
            )
            if n_blocks == 1:
                break
        current_flows = current_flows.select(*_PAIR_KEY, "n")
        intra_cell_flows = flows.selectExpr(
            "home_cell", "home_cell AS work_cell", "n"
        ).union(current_flows.selectExpr("home_cell", "home_cell", "-n"))
        assigned = (
            current_flows.union(intra_cell_flows)
            .groupBy(*_PAIR_KEY)
            .agg(F.sum("n").alias("n"))
        )
        return materialize(assigned.where("n > 0"))


def _add_flow_distances(flows: DataFrame, cells: DataFrame) -> DataFrame:
    distance_m = geo.distance_m("home_lon", "home_lat", "work_lon", "work_lat")
    return register.with_positions(flows, cells, "home", "work").withColumn(
        "distance_m", distance_m
    )


def _build_block_sort_key(seed: int, n_layers: int) -> Column:
    """Build a key that hashes flows into layers and sorts each by a randomly rotated Z-order."""
    rng = random.Random(seed)
    endpoint = rng.choice(["home", "work"])
    angle = rng.uniform(0, 2 * math.pi)
    layer = f"pmod(xxhash64(home_cell, work_cell, {seed}), {n_layers})"
    bits = [f"shiftleft({layer}, {2 * _CURVE_BITS})"]
    for axis, axis_angle in enumerate((angle, angle + math.pi / 2)):
        projection = f"{endpoint}_lon * {math.cos(axis_angle)}D + {endpoint}_lat * {math.sin(axis_angle)}D"
        grid_index = (
            f"floor(({projection} + {rng.uniform(360, 720)}D) / {_CURVE_STEP_DEGREES}D)"
        )
        bits += [
            f"shiftleft({grid_index} & {1 << bit}, {bit + axis})"
            for bit in range(_CURVE_BITS)
        ]
    return F.expr(" + ".join(bits))


def _swap_jobs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if block := list(batches):
        yield _optimise_block_flows(pd.concat(block))


def _optimise_block_flows(block: pd.DataFrame) -> pd.DataFrame:
    """Return a block's optimal flows, after netting out residents and jobs in the same cell."""
    endpoints = [
        block[[f"{endpoint}_cell", f"{endpoint}_lon", f"{endpoint}_lat"]]
        .set_axis(["cell_id", "lon", "lat"], axis=1)
        .assign(surplus=sign * block["n"])
        for endpoint, sign in (("home", 1), ("work", -1))
    ]
    cell_totals = (
        pd.concat(endpoints).groupby(["cell_id", "lon", "lat"], as_index=False).sum()
    )
    homes = cell_totals[cell_totals["surplus"] > 0]
    jobs = cell_totals[cell_totals["surplus"] < 0]
    distances_m = geo.distance_matrix_m(
        *(side[["lon", "lat"]].to_numpy() for side in (homes, jobs))
    )
    plan = solve_transportation_problem(
        distances_m, homes["surplus"].to_numpy(), -jobs["surplus"].to_numpy()
    )
    home_idx, job_idx = np.nonzero(plan)
    cell_ids = (
        homes["cell_id"].to_numpy()[home_idx],
        jobs["cell_id"].to_numpy()[job_idx],
    )
    return pd.DataFrame(
        {**dict(zip(_PAIR_KEY, cell_ids)), "n": plan[home_idx, job_idx]}
    )


def solve_transportation_problem(
    costs: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost integer plan with row sums ``supply`` and column sums ``demand``.

    Uses the successive shortest path algorithm.
    """
    plan = np.zeros(costs.shape, np.int64)
    costs = costs.astype(np.float64)
    supply, demand = supply.copy(), demand.copy()
    for source in range(len(supply)):
        while supply[source]:
            rows, columns = map(
                np.array, zip(*_find_augmenting_path(source, costs, plan, demand))
            )
            amount = min(
                supply[source], demand[columns[0]], *plan[rows[:-1], columns[1:]]
            )
            plan[rows, columns] += amount
            plan[rows[:-1], columns[1:]] -= amount
            supply[source] -= amount
            demand[columns[0]] -= amount
    return plan


def _find_augmenting_path(
    source: int, costs: np.ndarray, plan: np.ndarray, demand: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the edges of the shortest augmenting path from ``source`` to unmet demand, in reverse.

    Uses Dijkstra's algorithm. The rows and columns of ``costs`` are shifted in place so that the
    reduced costs stay non-negative and are zero wherever the plan has flow.
    """
    distances = costs[source].copy()
    predecessor_row = np.full(len(demand), source)
    is_unvisited = np.ones(len(demand), bool)
    predecessor_column = {}
    while not demand[column := np.where(is_unvisited, distances, np.inf).argmin()]:
        is_unvisited[column] = False
        for row in np.flatnonzero(plan[:, column]).tolist():
            if row != source and row not in predecessor_column:
                predecessor_column[row] = column
                new_distances = distances[column] + costs[row]
                is_shorter = is_unvisited & (new_distances < distances)
                distances[is_shorter], predecessor_row[is_shorter] = (
                    new_distances[is_shorter],
                    row,
                )
    slack = np.where(is_unvisited, 0, distances[column] - distances)
    costs += slack
    costs[source] -= distances[column]
    costs[list(predecessor_column)] -= slack[list(predecessor_column.values()), None]
    while column is not None:
        yield predecessor_row[column], column
        column = predecessor_column.get(predecessor_row[column])
