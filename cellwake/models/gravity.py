"""A gravity model of commuting, fitted by Poisson maximum likelihood."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import geo
from cellwake.operators import joins
from cellwake.sources.workspace import materialize

FACTORS = {
    "population": "population_power",
    "jobs": "jobs_power",
    "distance_m": "distance_power",
}
MAX_STEPS = 100
MAX_CONDITION_NUMBER = 1e11


def build_commuting_pairs(
    commutes: DataFrame, cells: DataFrame, zones: DataFrame
) -> DataFrame:
    """Pair each zone with residents with every other zone with jobs, adding commuters and distance.

    Distance is measured between zone centroids, defined as the mean position of a zone's cells.
    """
    centroids = materialize(
        cells.dropna(subset=["lon", "lat"])
        .groupBy("zone_id")
        .agg(
            F.struct(F.avg("lon").alias("lon"), F.avg("lat").alias("lat")).alias(
                "centre"
            )
        )
        .join(zones.select("zone_id", "population", "jobs"), "zone_id")
    )
    homes = centroids.selectExpr("zone_id AS home_zone", "population", "centre AS home")
    workplaces = centroids.selectExpr("zone_id AS work_zone", "jobs", "centre AS work")
    return (
        joins.cross_join_zones(
            homes.where("population > 0"), workplaces.where("jobs > 0")
        )
        .withColumn(
            "distance_m", geo.distance_m("home.lon", "home.lat", "work.lon", "work.lat")
        )
        .where("distance_m > 0")
        .join(commutes, ["home_zone", "work_zone"], "left")
        .fillna({"n_users": 0})
        .select("home_zone", "work_zone", "n_users", *FACTORS)
    )


def _build_linear_predictor(weights: np.ndarray, terms: list[str]) -> str:
    return " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights.tolist(), terms)
    )


def _fit_newton(
    pairs: DataFrame, terms: list[str], initial_weights: np.ndarray
) -> np.ndarray | None:
    """Maximise the likelihood with Newton's method, using one aggregation per iteration.

    Returns ``None`` if there is no unique maximum. Collinear factors make the information matrix
    singular immediately. A maximum at infinity makes it singular during iteration, while the step
    size fails to decrease.
    """
    gradient_sql = ", ".join(f"sum((n_users - exp(eta)) * {term})" for term in terms)
    information_sql = ", ".join(
        f"sum(exp(eta) * {a} * {b})" for a in terms for b in terms
    )
    agg_exprs = [
        "sum(n_users * eta - exp(eta))",
        f"array({gradient_sql})",
        f"array({information_sql})",
    ]
    weights = initial_weights
    step = np.zeros(len(terms))
    best_log_likelihood = -np.inf
    for _ in range(MAX_STEPS):
        trial_df = pairs.withColumn(
            "eta", F.expr(_build_linear_predictor(weights + step, terms))
        )
        log_likelihood, gradient, information = trial_df.selectExpr(*agg_exprs).first()
        if not log_likelihood >= best_log_likelihood - 1e-9 * abs(best_log_likelihood):
            step = step / 2
            continue
        information = np.reshape(information, (len(terms), -1))
        if np.linalg.cond(information) > MAX_CONDITION_NUMBER:
            return None
        weights = weights + step
        best_log_likelihood = log_likelihood
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < 1e-6:
            return weights + step
    raise RuntimeError(f"the gravity model did not converge in {MAX_STEPS} steps")


def fit_gravity(pairs: DataFrame) -> DataFrame:
    """Fit ``n_users = k * population^a * jobs^b * distance_m^c`` to :func:`build_commuting_pairs`.

    Adds ``fitted_users`` and the three exponents, all null if the model is not identifiable.
    """
    pairs = materialize(pairs)
    mean_users, *log_means = pairs.select(
        F.avg("n_users"), *map(F.avg, map(F.log, FACTORS))
    ).first()
    fitted_cols = dict.fromkeys(
        ("fitted_users", *FACTORS.values()), F.lit(None).cast("double")
    )
    if mean_users:
        terms = [
            "1D",
            *(
                f"(ln({name}) - {log_mean!r}D)"
                for name, log_mean in zip(FACTORS, log_means)
            ),
        ]
        weights = _fit_newton(pairs, terms, np.array([np.log(mean_users), 0, 0, 0]))
        if weights is not None:
            values = [
                F.exp(F.expr(_build_linear_predictor(weights, terms))),
                *map(F.lit, weights[1:].tolist()),
            ]
            fitted_cols = dict(zip(fitted_cols, values))
    return pairs.withColumns(fitted_cols).drop("population", "jobs")
