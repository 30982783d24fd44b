"""Query plans for validating the method against volunteers' data and tuning its thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.operators import calibration, sketches
from cellwake.plans.tables import Tables


def positioning_error(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distance between cell positions and the volunteers' GPS fixes, per zone."""
    return calibration.compute_positioning_error(
        Tables(spark, tables).points_with_fixes()
    )


def trip_detection_recall(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of diary journeys that are detected as trips, by travel mode."""
    data = Tables(spark, tables)
    diaries = data["travel_diaries"]
    return calibration.compute_trip_recall(data.for_users_in(diaries).trips(), diaries)


def stay_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the sensitivity of stay and trip counts to the gap and dwell thresholds."""
    data = Tables(spark, tables)
    return calibration.sweep_thresholds(data.raw_points(), noise=data.noise())


def approx_dwell_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate visit duration quantiles per zone, to help tune the stay threshold."""
    return sketches.estimate_dwell_quantiles(Tables(spark, tables).visits())
