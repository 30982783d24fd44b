"""Spatial clustering of travel demand: local Moran's I with a permutation test (Anselin 1995)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.functions.columns import assign
from cellwake.operators import register, spatial
from cellwake.sources.workspace import materialize

_CASE_COLUMNS = ["hour_of_day", "n_trips", "n_neighbours", "neighbour_sum"]


def find_demand_clusters(
    trips: DataFrame,
    cells: DataFrame,
    k: int = 8,
    significance: float = 0.05,
    n_draws: int = 40_000,
) -> DataFrame:
    """Compare each mast's departures per hour of day with those of its ``k`` nearest neighbours.

    ``local_i`` is positive if both deviate from the hourly mean in the same direction. ``p_value``
    is the probability that an equally sized random sample of other masts is at least as extreme as
    the neighbours; its standard error is at most ``0.5 / sqrt(n_draws)``. Both are null for hours
    with zero variance. If the test is significant, ``cluster`` gives the direction of the mast and
    then of its neighbours (e.g. ``high_low``); otherwise it is ``none``.
    """
    masts = materialize(register.masts(cells))
    demand = materialize(_compute_hourly_demand(trips, cells, masts))
    neighbours = spatial.nearest(
        masts, masts.withColumnRenamed("mast_id", "other"), "other", k + 1
    )
    neighbour_demand = (
        neighbours.where("other != mast_id")
        .join(demand.withColumnRenamed("mast_id", "other"), "other")
        .groupBy("mast_id", "hour_of_day")
        .agg(
            F.count("*").alias("n_neighbours"), F.sum("n_trips").alias("neighbour_sum")
        )
    )
    observed = materialize(
        demand.join(neighbour_demand, ["mast_id", "hour_of_day"], "left").fillna(0)
    )
    hourly_stats = demand.groupBy("hour_of_day").agg(
        F.avg("n_trips").alias("mean"), F.var_pop("n_trips").alias("variance")
    )
    # Masts with equal counts collapse into one case, so each hourly group is bounded by the size of
    # the cell register.
    cases = observed.groupBy(*_CASE_COLUMNS).count()
    p_values = cases.groupBy("hour_of_day").applyInPandas(
        lambda hour_cases: _with_p_values(hour_cases, n_draws),
        f"{cases.schema.toDDL()}, p_value DOUBLE",
    )
    scored = assign(
        observed.join(hourly_stats, "hour_of_day").join(p_values, _CASE_COLUMNS),
        neighbour_mean="try_divide(neighbour_sum, n_neighbours)",
        local_i="try_divide((n_trips - mean) * (neighbour_mean - mean), variance)",
        p_value="if(variance > 0, p_value, NULL)",
    )
    mast_level, neighbour_level = (
        f"if({name} > mean, 'high', 'low')" for name in ("n_trips", "neighbour_mean")
    )
    cluster = f"if(p_value <= {significance}D AND local_i != 0, {mast_level} || '_' || {neighbour_level}, 'none')"
    metric_cols = "n_trips", "neighbour_mean", "local_i", "p_value"
    return scored.selectExpr(
        "mast_id", "hour_of_day", *metric_cols, f"{cluster} AS cluster"
    )


def _compute_hourly_demand(
    trips: DataFrame, cells: DataFrame, masts: DataFrame
) -> DataFrame:
    cell_to_mast = cells.join(masts, ["lon", "lat"]).selectExpr(
        "cell_id AS origin_cell", "mast_id"
    )
    departures = (
        trips.join(cell_to_mast, "origin_cell")
        .groupBy("mast_id", clock.hour("depart_ts").alias("hour_of_day"))
        .agg(F.count("*").alias("n_trips"))
    )
    mast_hour_grid = masts.selectExpr(
        "mast_id", "explode(sequence(0, 23)) AS hour_of_day"
    )
    return mast_hour_grid.join(departures, ["mast_id", "hour_of_day"], "left").fillna(0)


def _with_p_values(cases: pd.DataFrame, n_draws: int) -> pd.DataFrame:
    """Add permutation test p-values to one hour's cases.

    All cases reuse the same sampled ranks, shifted to exclude the mast being tested.
    """
    sorted_trips = np.sort(np.repeat(cases["n_trips"].to_numpy(), cases["count"]))
    rng = np.random.default_rng(cases["hour_of_day"].iloc[0])
    ranks = _sample_subsets(
        rng, len(sorted_trips) - 1, cases["n_neighbours"].max(), n_draws
    )
    samples = sorted_trips[ranks]
    shifted_samples = sorted_trips[ranks + 1]
    p_values = np.zeros(len(cases))
    for n_trips, row_indices in cases.groupby("n_trips").indices.items():
        simulated_sums = np.sort(
            np.where(samples < n_trips, samples, shifted_samples).sum(axis=0)
        )
        observed_sums = cases["neighbour_sum"].to_numpy()[row_indices]
        n_at_most, n_below = (
            np.searchsorted(simulated_sums, observed_sums, side)
            for side in ("right", "left")
        )
        p_values[row_indices] = (np.minimum(n_at_most, n_draws - n_below) + 1) / (
            n_draws + 1
        )
    return cases.assign(p_value=p_values)


def _sample_subsets(
    rng: np.random.Generator, n: int, size: int, n_draws: int
) -> np.ndarray:
    """Sample ``size`` distinct integers below ``n`` per column, using Floyd's algorithm."""
    samples = np.zeros((size, n_draws), np.int64)
    for step, upper_bound in enumerate(range(n - size, n)):
        candidates = rng.integers(upper_bound + 1, size=n_draws)
        samples[step] = np.where(
            (samples[:step] == candidates).any(axis=0), upper_bound, candidates
        )
    return samples
