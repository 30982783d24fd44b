"""Movement between zones and cells, aggregated over users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.operators import anchors, ranking, segmentation, timeline
from cellwake.operators.timeline import WindowStep
from cellwake.settings import DEFAULT_ANCHOR_HOURS, DEFAULT_THRESHOLDS, AnchorHours
from cellwake.sources.workspace import materialize

PEAK_HOURS = (7, 8, 17, 18)


def od_matrix(trips: DataFrame, slot_s: int | None = None) -> DataFrame:
    """Count trips and distinct users per origin-destination pair, optionally per departure slot."""
    slot_cols = (
        [clock.slot_start("depart_ts", slot_s).alias("slot_start")] if slot_s else []
    )
    return trips.groupBy(*slot_cols, "origin_zone", "dest_zone").agg(
        F.count("*").alias("n_trips"), F.count_distinct("user_id").alias("n_users")
    )


def compute_zone_flows(
    trips: DataFrame, slot_s: int = clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Compute arrivals, departures and net flow per zone and slot, excluding intra-zone trips."""
    arrivals = F.count_if("arrives")
    departures = F.count_if(~F.col("arrives"))
    return (
        trips.where("origin_zone != dest_zone")
        .selectExpr(
            "stack(2, depart_ts, origin_zone, false, arrive_ts, dest_zone, true)"
            " AS (ts, zone_id, arrives)"
        )
        .groupBy(clock.slot_start("ts", slot_s).alias("slot_start"), "zone_id")
        .agg(
            arrivals.alias("n_arrivals"),
            departures.alias("n_departures"),
            (arrivals - departures).alias("net_flow"),
        )
    )


def moves(
    points: DataFrame,
    location_col: str,
    max_gap_s: int,
    noise: Sequence[WindowStep] = (),
) -> DataFrame:
    """Return points whose ``location_col`` differs from the user's ``previous`` point.

    The two points must be at most ``max_gap_s`` apart.
    """
    with_previous = timeline.apply_steps(
        points, [*noise, WindowStep("previous", f"ts, {location_col}", "before")]
    )
    within_max_gap = (
        clock.micros_between("previous.ts", "ts") <= max_gap_s * clock.MICROS_PER_SECOND
    )
    return with_previous.where(
        (F.col("previous")[location_col] != F.col(location_col)) & within_max_gap
    )


def cell_transitions(
    points: DataFrame,
    max_gap_s: int = DEFAULT_THRESHOLDS.max_gap_s,
    noise: Sequence[WindowStep] = (),
) -> DataFrame:
    """Count direct transitions for each ordered pair of distinct cells."""
    return (
        moves(points, "cell_id", max_gap_s, noise)
        .groupBy(
            F.col("previous.cell_id").alias("from_cell"),
            F.col("cell_id").alias("to_cell"),
        )
        .agg(F.count("*").alias("n_transitions"))
    )


def compute_travel_times(
    trips: DataFrame, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Compute median and p95 trip duration per zone pair, for weekday peak and off-peak hours."""
    keys = ["origin_zone", "dest_zone", "is_peak"]
    is_peak = clock.is_weekday("depart_ts") & clock.hour("depart_ts").isin(*peak_hours)
    duration = clock.seconds_between("depart_ts", "arrive_ts").alias("duration_s")
    trip_durations = materialize(
        trips.withColumn("is_peak", is_peak).select(*keys, "distance_m", duration)
    )
    totals = trip_durations.groupBy(*keys).agg(
        F.count("*").alias("n_trips"),
        F.avg("distance_m").alias("mean_distance_m"),
        (F.sum("distance_m") / F.sum("duration_s") * 3.6).alias("speed_kmh"),
    )
    percentiles = {"median_s": 50, "p95_s": 95}
    duration_stats = ranking.compute_exact_percentiles(
        trip_durations, keys, "duration_s", percentiles, interpolate=True
    )
    joined = totals.join(duration_stats, keys)
    return joined.select(*keys, "n_trips", *percentiles, "mean_distance_m", "speed_kmh")


def compute_expanded_od(
    stays: DataFrame,
    zones: DataFrame,
    max_travel_s: int = DEFAULT_THRESHOLDS.max_travel_s,
    hours: AnchorHours = DEFAULT_ANCHOR_HOURS,
) -> DataFrame:
    """Count trips of users with a known home by zone pair and purpose, weighted to the census."""
    stays = materialize(stays)
    weights = anchors.compute_census_weights(
        anchors.get_home_zones(anchors.anchors(stays, hours)), zones
    )
    resident_stays = anchors.with_anchors(stays, hours).where("home IS NOT NULL")
    is_home_based = F.expr("home.cell_id IN (origin_cell, dest_cell)")
    is_work_based = F.expr(
        "work.cell_id IN (origin_cell, dest_cell) AND work.cell_id != home.cell_id"
    )
    purpose = (
        F.when(~is_home_based, "non_home")
        .when(is_work_based, "home_work")
        .otherwise("home_other")
    )
    keys = ["origin_zone", "dest_zone", "purpose"]
    return (
        segmentation.trips(resident_stays, max_travel_s)
        .withColumns({"purpose": purpose, "home_zone": F.col("home.zone_id")})
        .groupBy(*keys, "home_zone")
        .agg(F.count("*").alias("n"))
        .join(weights, "home_zone")
        .groupBy(*keys)
        .agg(F.sum("n").alias("n_trips"), F.expr("sum(n * weight) AS expanded_trips"))
    )
