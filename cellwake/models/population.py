"""Estimate resident population from night-time users, following Deville et al. (PNAS, 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.settings import DEFAULT_ANCHOR_HOURS
from cellwake.sources.workspace import materialize


def night_users(
    points: DataFrame, night_hours: tuple[int, int] = DEFAULT_ANCHOR_HOURS.night
) -> DataFrame:
    """Count the distinct (user, date) pairs observed at night in each zone."""
    return (
        points.where(clock.is_in_hour_range("ts", night_hours))
        .groupBy("zone_id")
        .agg(F.count_distinct("user_id", clock.day("ts")).alias("night_users"))
    )


def estimate_population(zone_night_users: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate population by fitting a power law between night-user density and resident density.

    ``holdout_population`` is the leave-one-out estimate. It is computed by subtracting the zone's
    contribution from the sums of squares, which avoids refitting the regression.
    """
    densities = materialize(
        zone_night_users.join(zones.where("area_km2 > 0"), "zone_id")
        .selectExpr(
            "zone_id",
            "night_users",
            "population",
            "ln(night_users / area_km2) AS x",
            "if(population > 0, ln(population / area_km2), NULL) AS y",
        )
        .withColumn("n_alike", F.count("y").over(Window.partitionBy("x")))
    )
    n_distinct_x, *stats = (
        densities.where("y IS NOT NULL")
        .selectExpr(
            "count(DISTINCT x)",
            "count(*)",
            "avg(x)",
            "avg(y)",
            "regr_sxx(y, x)",
            "regr_sxy(y, x)",
        )
        .first()
    )
    n, mean_x, mean_y, sxx, sxy = (F.lit(value).cast("double") for value in stats)
    dx = F.col("x") - mean_x
    dy = F.coalesce(F.col("y") - mean_y, F.lit(0.0))

    def predict_population(is_held_out: Column) -> Column:
        loo_factor = F.when(is_held_out, F.try_divide(F.lit(1.0), n - 1)).otherwise(0.0)
        slope = F.try_divide(
            sxy - n * loo_factor * dx * dy, sxx - n * loo_factor * dx * dx
        )
        log_density = mean_y - loo_factor * dy + slope * (1 + loo_factor) * dx
        n_remaining_x = n_distinct_x - (is_held_out & (F.col("n_alike") == 1)).cast(
            "int"
        )
        return F.when(
            n_remaining_x >= 2, F.exp(log_density - F.col("x")) * F.col("night_users")
        )

    return densities.select(
        "zone_id",
        "night_users",
        "population",
        predict_population(F.lit(False)).alias("est_population"),
        predict_population(F.isnotnull("y")).alias("holdout_population"),
    )
