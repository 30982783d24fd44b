"""Estimate car speeds on road links from map-matched trips and volunteers' drive logs.

Cell positions are too coarse to time a single link, so a trip only provides its overall *observed*
speed, and most slots have just one or two trips. The drive logs provide a *baseline* speed per link
and time, and calibrate how far a slot's observed speed should move the estimate from that baseline.
Without drive logs, the observed speed is used as the estimate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.models import factors
from cellwake.models.factors import Factor
from cellwake.operators import shuffles
from cellwake.operators.flows import PEAK_HOURS
from cellwake.sources.workspace import materialize

MOTOR_MODES = ("car", "bus")
# Priors are expressed as sums of speeds: at 35 km/h, 700 is equivalent to 20 logged passes.
FACTORS = {
    "by_peak": Factor(("is_peak",), 700),
    "by_hour": Factor(("is_weekday", "hour"), 7000),
    "by_limit": Factor(("limit_kmh",), 7000),
    "by_link": Factor(("link_id",), 700),
}

_TRIP_KEY = ["user_id", "depart_ts"]
_SLOT_KEY = ["link_id", "slot_start"]
# Down-weight links at either end of a trip, since their travel time may include waiting.
_UNOBSERVED_WEIGHT = 0.25
# Clip a slot's observed speed to between half and twice the baseline speed.
_MAX_LOG_RESIDUAL = math.log(2)


def estimate_link_speeds(
    matched: DataFrame,
    modes: DataFrame,
    links: DataFrame,
    driven_links: DataFrame,
    path: str,
    slot_s: int = clock.SECONDS_PER_QUARTER_HOUR,
    max_kmh: float = 200.0,
) -> DataFrame:
    """Return timed pass counts, car ``speed_kmh`` and ``congestion`` per link and entry time slot.

    ``modes`` maps each trip (``user_id``, ``depart_ts``) to its ``travel_mode``. Passes above
    ``max_kmh`` are counted in ``n_too_fast``. The rest are counted in ``n_passes`` and ``n_users``
    for cars and buses, and in ``n_other_modes`` otherwise. Speed is null when ``n_passes`` is 0.
    Congestion is the speed limit divided by the speed. The baseline model is saved to ``path``.
    """
    links = links.selectExpr(
        "link_id", "length_m", "coalesce(speed_kmh, 0) AS limit_kmh"
    )
    passes = _add_pass_speeds(matched.where("is_timed"), links, slot_s)
    n_tasks = shuffles.estimate_task_count(matched, 2)
    slots = _aggregate_observed_slots(passes, modes, max_kmh, n_tasks).join(
        links.drop("length_m"), "link_id"
    )
    slots = materialize(slots)
    drive_logs = _add_pass_speeds(driven_links.distinct(), links, slot_s).where(
        F.col("kmh") <= max_kmh
    )
    drive_logs = materialize(
        _add_time_features(drive_logs).selectExpr(
            "*", "kmh AS observed", "1 AS exposure"
        )
    )
    default_kmh = slots.selectExpr("coalesce(exp(avg(log_kmh)), 1)").first()[0]
    baseline_model = factors.fit(
        drive_logs, FACTORS, path, default_rate=default_kmh, sweeps=1
    )
    slots = baseline_model.with_rate(_add_time_features(slots)).withColumn(
        "surprise", _clipped_residual()
    )
    calibration_df = drive_logs.select(*_SLOT_KEY, "kmh").join(
        shuffles.candidates(slots, drive_logs, _SLOT_KEY), _SLOT_KEY
    )
    intercept, slope = _fit_calibration(calibration_df)
    speed = F.col("rate") * F.exp(intercept + slope * F.col("surprise"))
    count_cols = "n_passes", "n_users", "n_other_modes", "n_too_fast"
    return slots.select(
        *_SLOT_KEY,
        *count_cols,
        speed.alias("speed_kmh"),
        (F.col("limit_kmh") / speed).alias("congestion"),
    )


def _add_pass_speeds(passes: DataFrame, links: DataFrame, slot_s: int) -> DataFrame:
    return (
        passes.join(links, "link_id")
        .withColumn("seconds", clock.seconds_between("enter_ts", "exit_ts"))
        .where("seconds > 0 AND length_m > 0")
        .withColumn("kmh", F.expr("try_divide(3.6D * length_m, seconds)"))
        .withColumn("slot_start", clock.slot_start("enter_ts", slot_s))
    )


def _add_time_features(slots: DataFrame) -> DataFrame:
    hour = clock.hour("slot_start")
    is_weekday = clock.is_weekday("slot_start")
    is_peak = is_weekday & hour.isin(*PEAK_HOURS)
    return slots.withColumns(
        {"hour": hour, "is_weekday": is_weekday, "is_peak": is_peak}
    )


def _aggregate_observed_slots(
    passes: DataFrame, modes: DataFrame, max_kmh: float, n_tasks: int
) -> DataFrame:
    """Aggregate counts and mean trip ``log_kmh`` per slot, scaling bus speeds to car speeds."""
    passes = passes.withColumn("too_fast", F.col("kmh") > max_kmh).repartition(
        n_tasks, *_TRIP_KEY
    )
    passes = passes.join(modes.repartition(n_tasks, *_TRIP_KEY), _TRIP_KEY)
    trip_window = Window.partitionBy(*_TRIP_KEY)
    weight = F.when(F.col("is_sighted"), 1).otherwise(_UNOBSERVED_WEIGHT)
    metres, seconds = (
        F.sum(weight * F.col(name)).over(trip_window)
        for name in ("length_m", "seconds")
    )
    is_too_fast = F.col("too_fast")
    is_motorised = F.col("travel_mode").isin(*MOTOR_MODES)
    observed_cols = {
        "user_id": F.col("user_id"),
        "log_kmh": F.log(3.6 * metres / seconds),
    }
    motorised_cols = (
        F.when(is_motorised, value).alias(name) for name, value in observed_cols.items()
    )
    passes = materialize(
        passes.select(*_SLOT_KEY, "travel_mode", "too_fast", *motorised_cols)
    )
    means = (
        F.avg(F.when(F.col("travel_mode") == mode, F.col("log_kmh")))
        for mode in MOTOR_MODES
    )
    car_mean, bus_mean = passes.agg(*means).first()
    bus_offset = F.when(
        F.col("travel_mode") == "bus",
        car_mean - bus_mean if car_mean and bus_mean else 0.0,
    ).otherwise(0.0)
    is_valid = is_motorised & ~is_too_fast
    return (
        passes.repartition(n_tasks, *_SLOT_KEY)
        .groupBy(*_SLOT_KEY)
        .agg(
            F.count_if(is_valid).alias("n_passes"),
            F.count_distinct(F.when(is_valid, F.col("user_id"))).alias("n_users"),
            F.count_if(~is_motorised & ~is_too_fast).alias("n_other_modes"),
            F.count_if(is_too_fast).alias("n_too_fast"),
            F.avg(F.when(is_valid, F.col("log_kmh") + bus_offset)).alias("log_kmh"),
        )
    )


def _clipped_residual() -> Column:
    residual = F.col("log_kmh") - F.log("rate")
    return F.signum(residual) * F.least(F.abs(residual), F.lit(_MAX_LOG_RESIDUAL))


def _fit_calibration(calibration_df: DataFrame) -> tuple[float, float]:
    """Regress drive-log residuals on slot residuals, regularised towards the identity line."""
    moments = calibration_df.where("surprise IS NOT NULL").selectExpr(
        "surprise AS x", "ln(kmh / rate) AS y"
    )
    moments = moments.selectExpr(
        "count(*)", "avg(x)", "avg(y)", "var_pop(x)", "covar_pop(x, y)"
    )
    n, mean_x, mean_y, variance, covariance = (
        value or 0.0 for value in moments.first()
    )
    slope = (n * covariance + 1) / (n * variance + 1)
    return (mean_y - slope * mean_x) * n / (n + 1), slope
