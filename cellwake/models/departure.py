"""Proportional hazards model of time to departure from stays, many of which are right-censored.

A stay that ends without an observed trip gives only a lower bound on its duration, so it
contributes time at risk but no departure event. The hazard is piecewise constant over bands of time
since arrival (Friedman 1982), which gives the same likelihood as :mod:`cellwake.models.factors`.
Users and places have frailties: individual factors that are shrunk towards 1.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.models import factors
from cellwake.models.factors import Factor, FactorModel
from cellwake.operators import segmentation, timeline

# Lower bounds of the dwell time bands, in seconds since arrival. The last band is open-ended.
BANDS_S = (0, 1200, 2400, 3600, 7200, 10_800, 21_600, 43_200)
HORIZONS_S = {
    "leave_1h": clock.SECONDS_PER_HOUR,
    "leave_3h": 3 * clock.SECONDS_PER_HOUR,
}

FACTORS = {
    "by_band": Factor(("from_s",), 0.1),
    "by_clock": Factor(("from_s", "is_weekday", "hour"), 20),
    "by_arrival": Factor(("arrival",), 20),
    "by_cell": Factor(("cell_id",), 20),
    "by_user": Factor(("user_id",), 5),
    "by_haunt": Factor(("user_id", "cell_id"), 3),
}


def build_episodes(stays: DataFrame) -> DataFrame:
    """Return each stay's ``dwell_s``, ``departed`` event flag and the covariates known at its start.

    ``arrival`` is ``first`` if there is no previous stay, ``resumed`` if the previous stay was in
    the same cell, and otherwise ``short``, ``medium`` or ``long`` by the time gap between the two.
    """
    user_window = timeline.user_time_window("start_ts")
    gap_s = clock.seconds_between(F.lag("end_ts").over(user_window), "start_ts")
    arrival = (
        F.when(gap_s.isNull(), "first")
        .when(F.lag("cell_id").over(user_window) == F.col("cell_id"), "resumed")
        .when(gap_s < clock.SECONDS_PER_QUARTER_HOUR, "short")
        .when(gap_s < clock.SECONDS_PER_HOUR, "medium")
        .otherwise("long")
    )
    return segmentation.with_trip(stays).select(
        "user_id",
        "start_ts",
        clock.seconds_between("start_ts", "end_ts").alias("dwell_s"),
        F.isnotnull("dest").alias("departed"),
        "cell_id",
        clock.hour("start_ts").alias("hour"),
        clock.is_weekday("start_ts").alias("is_weekday"),
        arrival.alias("arrival"),
    )


def _explode_dwell_bands(episodes: DataFrame) -> DataFrame:
    bands = F.arrays_zip(F.lit(list(BANDS_S)), F.lit(list(BANDS_S[1:])))
    return episodes.select("*", F.inline(bands).alias("from_s", "until_s"))


def fit(episodes: DataFrame, path: str, sweeps: int = 2) -> FactorModel:
    """Fit the per-second hazard on :func:`build_episodes` output and save the model to ``path``."""
    at_risk = (
        _explode_dwell_bands(episodes)
        .where("from_s <= dwell_s")
        .withColumn("exposure", F.expr("least(dwell_s, until_s) - from_s"))
        .withColumn(
            "observed", F.expr("int(departed AND (dwell_s >= until_s) IS NOT TRUE)")
        )
    )
    return factors.fit(at_risk, FACTORS, path, default_rate=0.0, sweeps=sweeps)


def predict(
    model: FactorModel, episodes: DataFrame, horizons_s: Mapping[str, int] = HORIZONS_S
) -> DataFrame:
    """Predict the departure probability within each horizon for each :func:`build_episodes` row."""
    probabilities = (
        F.expr(
            f"-expm1(-sum(rate * greatest(least(until_s, {seconds}) - from_s, 0))) AS {name}"
        )
        for name, seconds in horizons_s.items()
    )
    return (
        model.with_rate(
            _explode_dwell_bands(episodes).where(
                F.col("from_s") < max(horizons_s.values())
            )
        )
        .groupBy("user_id", "start_ts", "dwell_s", "departed")
        .agg(*probabilities)
    )
