"""Scale the observed commuting matrix to census totals by iterative proportional fitting (IPF).

The matrix and the work zones' log scaling factors are DataFrames, and each iteration joins the two.
Plain IPF can take thousands of iterations, so Anderson acceleration (Anderson 1965) extrapolates
each iterate from the most recent ones. Only the few inner products that determine the mixing
weights are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions.columns import assign
from cellwake.operators import joins
from cellwake.sources.workspace import ScratchSpace, materialize

MAX_STEPS = 5000
HISTORY_SIZE = 8


def _flows(matrix: DataFrame, factors: DataFrame) -> DataFrame:
    """Scale the matrix by the work zone factors, then normalise to each home zone's ``workers``."""
    scaled = matrix.join(factors.select("work_zone", "log_factor"), "work_zone")
    scaled = assign(
        scaled, row_sum="sum(seed * exp(log_factor)) OVER (PARTITION BY home_zone)"
    )
    return assign(scaled, commuters="workers * seed * exp(log_factor) / row_sum")


def _run_scaling_step(matrix: DataFrame, factors: DataFrame) -> DataFrame:
    """Prepend each zone's residual to ``misfits`` and its updated log factor to ``fits``.

    The sum of ``cost`` is the convex objective that the balanced matrix minimises.
    """
    inflows = (
        _flows(matrix, factors)
        .groupBy("work_zone")
        .agg(
            F.expr("sum(commuters) AS arriving"),
            F.expr("sum(commuters * log(row_sum)) AS spent"),
        )
    )
    return factors.join(inflows, "work_zone").selectExpr(
        "work_zone",
        "jobs",
        "log_factor",
        "spent - jobs * log_factor AS cost",
        f"slice(array(log(jobs / arriving)) || misfits, 1, {HISTORY_SIZE}) AS misfits",
        f"slice(array(log_factor + log(jobs / arriving)) || fits, 1, {HISTORY_SIZE}) AS fits",
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights, summing to one, that minimise the norm of the combined residuals."""
    scale = np.sqrt(np.diag(gram_matrix))
    correlations = gram_matrix / np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = np.linalg.solve(correlations, 1 / scale) / scale
    return weights / weights.sum()


def _fit_factors(
    matrix: DataFrame, jobs: DataFrame, tolerance: float, scratch: ScratchSpace
) -> DataFrame:
    """Iterate to convergence, falling back to plain IPF if an accelerated step raises the cost."""
    empty_history = "CAST(array() AS ARRAY<DOUBLE>)"
    accepted = current = assign(
        jobs, log_factor="log(jobs)", misfits=empty_history, fits=empty_history
    )
    lags = range(HISTORY_SIZE)
    inner_product_exprs = ", ".join(
        f"sum(jobs * get(misfits, {i}) * get(misfits, {j}))" for i in lags for j in lags
    )
    summary_exprs = [
        "sum(cost) / sum(jobs)",
        "max(abs(misfits[0]))",
        "max(size(fits))",
        f"array({inner_product_exprs})",
    ]
    best_cost, trust_radius = np.inf, 1.0
    for _ in range(MAX_STEPS):
        trial = scratch.table(_run_scaling_step(matrix, current))
        cost, max_residual, depth, inner_products = trial.selectExpr(
            *summary_exprs
        ).first()
        if max_residual <= tolerance:
            return trial
        if cost > best_cost + 1e-12:
            scratch.release(trial)
            current = assign(
                accepted,
                log_factor="fits[0]",
                misfits=empty_history,
                fits=empty_history,
            )
            trust_radius /= 2
            continue
        scratch.release(accepted)
        accepted = trial
        best_cost = cost
        trust_radius = min(1.5 * trust_radius, 4.0)
        weights = _solve_mixing_weights(
            np.reshape(inner_products, (len(lags), -1))[:depth, :depth].astype(float)
        )
        extrapolation = sum(
            w * (F.col("fits")[i] - F.col("fits")[0])
            for i, w in enumerate(weights.tolist())
        )
        extrapolation = F.greatest(
            F.lit(-trust_radius), F.least(extrapolation, F.lit(trust_radius))
        )
        current = accepted.withColumn("log_factor", F.col("fits")[0] + extrapolation)
    raise RuntimeError(f"the matrix did not balance in {MAX_STEPS} steps")


def balance(
    commutes: DataFrame, zones: DataFrame, prior: float = 0.01, tolerance: float = 1e-12
) -> DataFrame:
    """Estimate ``commuters`` for every pair of a zone with residents and a zone with jobs.

    The estimates sum to each work zone's jobs, and to each home zone's population-weighted share of
    all jobs. ``prior`` is a pseudocount added to every observed count so that unobserved pairs can
    have non-zero flows.
    """
    home_zones = zones.where("population > 0").selectExpr(
        "zone_id AS home_zone", "population"
    )
    work_zones = zones.where("jobs > 0").selectExpr("zone_id AS work_zone", "jobs")
    ratio_df = zones.selectExpr(
        "try_divide(sum(greatest(jobs, 0)), sum(greatest(population, 0)))"
    )
    jobs_per_resident = ratio_df.first()[0]
    pairs = joins.cross_join_zones(home_zones, work_zones).join(
        commutes, ["home_zone", "work_zone"], "left"
    )
    pairs = pairs.fillna({"n_users": 0})
    columns = ["home_zone", "work_zone", "n_users"]
    if not jobs_per_resident:
        return pairs.select(*columns, F.lit(0.0).alias("commuters"))
    workers = (F.col("population") * jobs_per_resident).alias("workers")
    matrix = materialize(
        pairs.select(*columns, (F.col("n_users") + prior).alias("seed"), workers)
    )
    factors = _fit_factors(matrix, work_zones, tolerance, ScratchSpace())
    return _flows(matrix, factors).select(*columns, "commuters")
