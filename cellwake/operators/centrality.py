"""Weighted PageRank on the cell transition graph.

With transition matrix P, PageRank is the solution of ``x = 1 + damping * P' x``, normalized to sum
to 1. This form handles dangling nodes (cells without outgoing transitions) at no extra cost, and
the largest change in one step bounds the relative error of every score.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.sources.workspace import materialize

STEPS_PER_CYCLE = 8


def _run_power_cycle(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Run one cycle of power iteration from ``x0``, keeping the iterates as ``x1``, ``x2``, etc."""
    for step in range(STEPS_PER_CYCLE):
        prev_iterates = (
            F.expr(f"max(x{i}) FILTER (WHERE is_loop) AS x{i}") for i in range(step + 1)
        )
        scores = (
            edges.join(scores, "cell_id")
            .groupBy(F.col("to_cell").alias("cell_id"))
            .agg(*prev_iterates, F.expr(f"1 + sum(share * x{step}) AS x{step + 1}"))
        )
    return materialize(scores)


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for weights that sum to 1 and minimise the norm of the weighted sum of step deltas."""
    scale = 1 / np.sqrt(np.diag(gram))
    weights = (
        scale * np.linalg.lstsq(gram * np.outer(scale, scale), scale, rcond=1e-14)[0]
    )
    return weights / weights.sum()


def _iterate_to_convergence(
    edges: DataFrame, nodes: DataFrame, tolerance: float, max_cycles: int
) -> DataFrame:
    """Iterate until ``x`` converges, extrapolating as long as each cycle halves the residual."""
    deltas = [f"(x{i + 1} - x{i})" for i in range(STEPS_PER_CYCLE)]
    dot_products = ", ".join(
        f"sum({max(a, b)} * {min(a, b)})" for a in deltas for b in deltas
    )
    scores = nodes.selectExpr("cell_id", "1D AS x0")
    prev_residual = math.inf
    extrapolate = True
    for _ in range(max_cycles):
        iterates = _run_power_cycle(edges, scores)
        residual, gram = iterates.selectExpr(
            f"coalesce(max(abs{deltas[-1]}), 0)", f"array({dot_products})"
        ).first()
        estimate_sql = f"x{STEPS_PER_CYCLE}"
        if residual <= tolerance:
            return iterates.selectExpr("cell_id", f"{estimate_sql} AS x")
        extrapolate = extrapolate and residual < prev_residual / 2
        prev_residual = residual
        if extrapolate:
            weights = _solve_mixing_weights(
                np.reshape(gram, (STEPS_PER_CYCLE, -1))
            ).tolist()
            estimate_sql = " + ".join(
                f"{weight!r}D * x{i + 1}" for i, weight in enumerate(weights)
            )
        scores = iterates.selectExpr("cell_id", f"{estimate_sql} AS x0")
    raise RuntimeError(f"PageRank did not settle; the last change was {residual}")


def pagerank(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each cell's PageRank ``score`` and its incoming and outgoing transition counts.

    Scores are accurate to a relative error of ``tolerance``.
    """
    transitions = materialize(transitions)
    nodes = materialize(
        transitions.selectExpr(
            "stack(2, to_cell, n_transitions, 0L, from_cell, 0L, n_transitions)"
            " AS (cell_id, n_in, n_out)"
        )
        .groupBy("cell_id")
        .agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
    )
    # A zero-weight self-loop keeps every cell in the iteration and carries its earlier iterates.
    edge_weight = (damping * F.col("n_transitions") / F.col("n_out")).alias("share")
    edges = materialize(
        transitions.withColumnRenamed("from_cell", "cell_id")
        .join(nodes, "cell_id")
        .select("cell_id", "to_cell", edge_weight, F.lit(False).alias("is_loop"))
        .union(nodes.selectExpr("cell_id", "cell_id", "0D", "true"))
    )
    max_cycles = 4 * math.ceil(math.log(tolerance, damping) / STEPS_PER_CYCLE) + 10
    solution = _iterate_to_convergence(edges, nodes, tolerance, max_cycles)
    score = F.col("x") / solution.agg(F.sum("x")).scalar()
    return nodes.join(solution, "cell_id").select(*nodes.columns, score.alias("score"))
