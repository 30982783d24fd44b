"""Radio identity code planning for cells, as a distance-2 colouring of the handover graph.

Devices distinguish cells by their codes, so a cell and its neighbours must all have different
codes. Cells are coloured greedily in descending order of conflict count, each taking the lowest
available code.

In a city, hundreds of cells all conflict with each other, so one iteration per code would take
hundreds of iterations. Instead, the ordered cells are split into batches (bands) of bounded size.
Joins find the codes ruled out by earlier bands, and only conflicts within a band are resolved
sequentially. The result does not depend on the band boundaries.
"""

from __future__ import annotations

import itertools
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import geo
from cellwake.operators import ranking
from cellwake.sources import writers
from cellwake.sources.workspace import ScratchSpace, materialize

MIN_BANDS = 4
MAX_BAND_CONFLICTS = 10_000_000

_CODE_SCHEMA = "cell_id BIGINT, code INT"


def build_neighbourhoods(
    cells: DataFrame, transitions: DataFrame, max_distance_m: float = 3000.0
) -> DataFrame:
    """Return ``(cell_id, other)`` pairs linking each located cell to itself and its neighbours.

    Neighbours share a position, or have a transition either way and lie within ``max_distance_m``.
    Transitions over longer distances come from missing records, not from handovers.
    """
    positions = cells.select("cell_id", "lon", "lat").dropna()
    handovers = (
        transitions.join(positions.toDF("from_cell", "lon", "lat"), "from_cell")
        .join(positions.toDF("to_cell", "to_lon", "to_lat"), "to_cell")
        .where(geo.distance_m("lon", "lat", "to_lon", "to_lat") <= max_distance_m)
        .selectExpr(
            "stack(2, from_cell, to_cell, to_cell, from_cell) AS (cell_id, other)"
        )
    )
    colocated = positions.join(positions.toDF("other", "lon", "lat"), ["lon", "lat"])
    return handovers.union(colocated.select("cell_id", "other")).distinct()


def plan_codes(neighbourhoods: DataFrame) -> DataFrame:
    """Assign and verify a zero-based ``code`` for each cell from :func:`build_neighbourhoods`.

    Also returns ``n_neighbours`` and ``n_conflicts``, the number of other cells within two hops.
    """
    with ScratchSpace() as scratch:
        neighbourhoods = scratch.table(neighbourhoods)
        adjacency = scratch.table(
            neighbourhoods.groupBy("cell_id").agg(
                F.collect_list("other").alias("around")
            )
        )
        conflicts = (
            neighbourhoods.join(adjacency.toDF("other", "around"), "other")
            .groupBy("cell_id")
            .agg(F.collect_list("around").alias("lists"))
            .selectExpr(
                "cell_id",
                "size(lists) - 1L AS n_neighbours",
                "array_except(flatten(lists), array(cell_id)) AS rivals",
            )
        )
        conflicts = scratch.table(
            conflicts.selectExpr("*", "bigint(size(rivals)) AS n_conflicts")
        )
        plan = materialize(
            conflicts.drop("rivals").join(_colour_graph(conflicts, scratch), "cell_id")
        )
        verify_code_plan(plan, neighbourhoods)
    return plan


def verify_code_plan(plan: DataFrame, neighbourhoods: DataFrame) -> None:
    """Raise unless every cell and its neighbours all have different codes."""
    neighbour_codes = neighbourhoods.join(
        plan.selectExpr("cell_id AS other", "code"), "other", "left"
    )
    violation = (
        neighbour_codes.groupBy("cell_id", "code")
        .count()
        .where("count > 1 OR code IS NULL")
        .first()
    )
    if violation:
        raise RuntimeError(
            f"code {violation.code} is not unique around cell {violation.cell_id}"
        )


def _colour_graph(conflicts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    workloads = conflicts.selectExpr("cell_id", "n_conflicts + 1 AS work")
    total_work = workloads.agg(F.sum("work")).first()[0] or 0
    n_bands = (
        max(MIN_BANDS, math.ceil(total_work / MAX_BAND_CONFLICTS)) if total_work else 0
    )
    ordering = ranking.running_total(
        workloads, [], -F.col("work"), ["cell_id"], "work"
    ).selectExpr(
        "cell_id",
        "running_total AS turn",
        f"(turn - 1) * {n_bands} DIV group_total AS band",
    )
    banded = scratch.table(conflicts.join(ordering, "cell_id"), partition_by="band")
    codes = writers.empty(conflicts.sparkSession, _CODE_SCHEMA)
    for band_index in range(n_bands):
        band = banded.where(F.col("band") == band_index)
        constraints = (
            band.select(
                "band", "cell_id", "turn", F.explode_outer("rivals").alias("rival")
            )
            .join(codes.toDF("rival", "code"), "rival", "left")
            .join(
                band.selectExpr("cell_id AS rival", "turn AS rival_turn"),
                "rival",
                "left",
            )
            .groupBy("band", "cell_id", "turn")
            .agg(
                F.collect_set("code").alias("forbidden"),
                F.expr(
                    "collect_list(rival) FILTER (WHERE rival_turn < turn) AS earlier"
                ),
            )
        )
        band_codes = constraints.groupBy("band").applyInPandas(
            _colour_band, _CODE_SCHEMA
        )
        codes = scratch.replace(codes, codes.union(band_codes))
    return codes


def _colour_band(band: pd.DataFrame) -> pd.DataFrame:
    codes = {}
    for cell in band.sort_values("turn").itertuples():
        used_codes = {*cell.forbidden.tolist(), *map(codes.get, cell.earlier.tolist())}
        codes[cell.cell_id] = next(
            code for code in itertools.count() if code not in used_codes
        )
    return pd.DataFrame({"cell_id": codes.keys(), "code": codes.values()})
