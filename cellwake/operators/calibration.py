"""Validation against GPS fixes and travel diaries, and threshold sensitivity analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock, geo, text
from cellwake.operators import joins, ranking, segmentation, timeline
from cellwake.operators.timeline import WindowStep
from cellwake.settings import DEFAULT_THRESHOLDS
from cellwake.sources.workspace import materialize


def with_nearest_fix(
    points: DataFrame,
    fixes: DataFrame,
    tolerance_s: int = 120,
    max_accuracy_m: float = 100.0,
) -> DataFrame:
    """Add the accurate GPS fix ``nearest`` in time and its distance ``error_m`` to each point.

    Points without such a fix within ``tolerance_s`` are dropped.
    """
    accurate_fixes = (
        fixes.where(F.col("accuracy_m") <= max_accuracy_m).drop("accuracy_m").dropna()
    )
    return (
        joins.join_nearest_in_time(points, accurate_fixes, "fix_id", tolerance_s)
        .where("nearest IS NOT NULL")
        .withColumn(
            "error_m", geo.distance_m("lon", "lat", "nearest.lon", "nearest.lat")
        )
    )


def audit_antennas(
    matched_points: DataFrame,
    antennas: DataFrame,
    range_m: tuple[float, float] = (100.0, 5000.0),
    min_points: int = 5,
) -> DataFrame:
    """Compare each antenna's azimuth with the mean bearing to its GPS fixes within ``range_m``.

    ``matched_points`` is the output of :func:`with_nearest_fix`. ``status`` is the first that
    applies: ``undirected`` (no azimuth or no sector), ``thin`` (too few points, or no dominant
    direction), ``misdirected`` (the mean bearing lies outside the beam) or ``ok``.
    """
    bearing = geo.bearing_rad("lon", "lat", "nearest.lon", "nearest.lat")
    east = F.avg(F.sin(bearing))
    north = F.avg(F.cos(bearing))
    mean_bearing = F.when(
        F.hypot(east, north) >= 0.001, (F.degrees(F.atan2(east, north)) + 360) % 360
    )
    observed = (
        matched_points.where(F.col("error_m").between(*range_m))
        .groupBy("cell_id")
        .agg(F.count("*").alias("n_points"), mean_bearing.alias("observed_deg"))
    )
    status_sql = """
        CASE WHEN azimuth_deg IS NULL OR (beam_deg BETWEEN 1 AND 359) IS NOT TRUE THEN 'undirected'
             WHEN n_points < {} OR observed_deg IS NULL THEN 'thin'
             WHEN offset_deg > beam_deg / 2 THEN 'misdirected' ELSE 'ok' END"""
    return (
        antennas.join(observed, "cell_id", "left")
        .fillna({"n_points": 0})
        .withColumn(
            "offset_deg",
            F.expr("abs(pmod(observed_deg - azimuth_deg % 360 + 180, 360) - 180)"),
        )
        .withColumn("status", F.expr(status_sql.format(min_points)))
        .select(
            "cell_id", "azimuth_deg", "n_points", "observed_deg", "offset_deg", "status"
        )
    )


def compute_positioning_error(matched_points: DataFrame) -> DataFrame:
    """Summarise the cell-to-fix distances from :func:`with_nearest_fix` per zone."""
    errors = materialize(matched_points.select("zone_id", "user_id", "error_m"))
    totals = errors.groupBy("zone_id").agg(
        F.count("*").alias("n_points"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("error_m").alias("mean_error_m"),
    )
    percentiles = {"median_error_m": 50, "p90_error_m": 90}
    return totals.join(
        ranking.compute_exact_percentiles(errors, ["zone_id"], "error_m", percentiles),
        "zone_id",
    )


def journeys(diaries: DataFrame) -> DataFrame:
    """Return the distinct diary entries of positive duration, with ``travel_mode`` normalized."""
    return (
        diaries.where("end_ts > start_ts")
        .withColumn("travel_mode", text.normalize_label("travel_mode"))
        .select("entry_id", "user_id", "start_ts", "end_ts", "travel_mode")
        .distinct()
    )


def compute_trip_recall(trips: DataFrame, diaries: DataFrame) -> DataFrame:
    """Compute, per travel mode, the share of diary journeys at least half covered by one trip."""
    duration = clock.micros_between("start_ts", "end_ts")
    overlap = clock.micros_between(
        F.greatest("start_ts", "depart_ts"), F.least("end_ts", "arrive_ts")
    )
    # A matching trip must contain the journey's midpoint, so the midpoint's hour is a join key.
    midpoint = F.timestamp_micros(F.unix_micros("start_ts") + F.shiftright(duration, 1))
    trip_hours = trips.select(
        F.col("user_id").alias("traveller"),
        F.explode(
            clock.slot_indices_between("depart_ts", "arrive_ts", clock.SECONDS_PER_HOUR)
        ).alias("hour_no"),
        "depart_ts",
        "arrive_ts",
    )
    join_conditions = [
        F.col("user_id") == F.col("traveller"),
        clock.slot_no(midpoint, clock.SECONDS_PER_HOUR) == F.col("hour_no"),
        overlap * 2 >= duration,
    ]
    # A user's trips are always separated by a stay, so each journey matches at most one trip.
    return (
        journeys(diaries)
        .fillna({"travel_mode": "unknown"})
        .join(trip_hours, join_conditions, "left")
        .groupBy("travel_mode")
        .agg(F.count("*").alias("n_entries"), F.count("traveller").alias("n_detected"))
        .withColumn("recall", F.col("n_detected") / F.col("n_entries"))
    )


def sweep_thresholds(
    points: DataFrame,
    max_gaps_s: Sequence[int] = (1800, 3600, 7200),
    min_dwells_s: Sequence[int] = (600, 1200, 1800),
    max_travel_s: int = DEFAULT_THRESHOLDS.max_travel_s,
    noise: Sequence[WindowStep] = (),
) -> DataFrame:
    """Count stays and trips for every combination of maximum gap and minimum dwell time.

    The points are read once: visits for larger gaps are built by merging those of the smallest gap.
    """
    base_visits = materialize(
        segmentation.visits(timeline.with_slices(points), min(max_gaps_s), noise)
    )

    def detect_stays_for_gap(gap_s: int) -> DataFrame:
        limits = replace(
            DEFAULT_THRESHOLDS, max_gap_s=gap_s, min_dwell_s=min(min_dwells_s)
        )
        if gap_s == min(max_gaps_s):
            stays = segmentation.stays(base_visits, limits.min_dwell_s)
        else:
            stays = segmentation.detect_stays(base_visits, limits)
        return stays.select(*segmentation.STAY_COLUMNS, F.lit(gap_s).alias("max_gap_s"))

    keys = ["max_gap_s", "min_dwell_s"]
    exploded_dwells = F.explode(F.lit(list(min_dwells_s)))
    stay_window = Window.partitionBy("user_id", *keys).orderBy("start_ts")
    counts = (
        reduce(DataFrame.union, map(detect_stays_for_gap, max_gaps_s))
        .repartition("user_id")
        .withColumn("min_dwell_s", exploded_dwells)
        .where(
            segmentation.dwell_micros()
            >= F.col("min_dwell_s").cast("long") * clock.MICROS_PER_SECOND
        )
        .withColumn("dest", F.lead(F.struct("cell_id", "start_ts")).over(stay_window))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_stays"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg(clock.seconds_between("start_ts", "end_ts")).alias("mean_dwell_s"),
            F.count_if(F.expr(segmentation.trip_condition(max_travel_s))).alias(
                "n_trips"
            ),
        )
    )
    combinations = (
        points.sparkSession.range(1)
        .select(F.explode(F.lit(list(max_gaps_s))).alias("max_gap_s"))
        .withColumn("min_dwell_s", exploded_dwells)
    )
    return combinations.join(counts, keys, "left").fillna(
        0, ["n_stays", "n_users", "n_trips"]
    )
