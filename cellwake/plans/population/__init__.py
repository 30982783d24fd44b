"""Query plans for population presence in zones, on a grid and at venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.models import population
from cellwake.operators import anchors, presence, segmentation, siting, sketches, venues
from cellwake.plans.tables import Tables
from cellwake.settings import STUDY_PERIOD, Period
from cellwake.sources import writers
from cellwake.sources.workspace import resolve_output_folder


def zone_presence(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct users per zone and hour."""
    return presence.compute_presence(Tables(spark, tables).points())


def zone_hotspots(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` zones by user count for each hour."""
    return presence.find_hotspots(zone_presence(spark, tables), k)


def presence_anomalies(
    spark: SparkSession, tables: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Flag the hours in which a zone's user count is far above or below its baseline."""
    zones = Tables(spark, tables)["zones"]
    return presence.detect_anomalies(
        presence.fill_missing_hours(zone_presence(spark, tables), zones, period)
    )


def dynamic_population(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each zone's population on the hour, filling observation gaps of up to six hours."""
    data = Tables(spark, tables)
    points = data.stored_points()
    home_zones = anchors.get_home_zones(
        anchors.anchors(segmentation.detect_stays(points))
    )
    return presence.estimate_dynamic_population(points, home_zones, data["zones"])


def density_surface(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a presence heat map on a 0.01-degree grid for each hour of the day."""
    data = Tables(spark, tables)
    return presence.compute_density_surface(data.points(), data["cells"])


def population_density_model(spark: SparkSession, tables: str) -> DataFrame:
    """Calibrate night-time user counts against the census to impute its gaps and check the fit."""
    data = Tables(spark, tables)
    return population.estimate_population(
        population.night_users(data.points()), data["zones"]
    )


def venue_footfall(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily visitors, first-time visitors and dwell time per venue."""
    data = Tables(spark, tables)
    return venues.compute_footfall(
        data.stays(), venues.map_cells_to_venues(data["cells"], data["venues"])
    )


def venue_catchments(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each venue's visitors by home zone."""
    data = Tables(spark, tables)
    return venues.compute_catchments(
        data.stays(), venues.map_cells_to_venues(data["cells"], data["venues"])
    )


def visitor_nights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute tourism statistics: arrivals, day trips and nights by home region."""
    data = Tables(spark, tables)
    return venues.compute_visitor_nights(data.sightings(), data["subscribers"])


def approx_reach_rollup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a distinct-user sketch per zone and day, then roll them up into approximate totals."""
    daily_sketches = sketches.build_reach_sketches(Tables(spark, tables).sightings())
    stored = writers.write_partitions(
        daily_sketches, resolve_output_folder(spark, output, "reach"), "day"
    )
    return sketches.roll_up_reach(stored)


def approx_zone_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how many users each pair of zones has in common."""
    return sketches.estimate_zone_overlap(Tables(spark, tables).sightings())


def site_selection(spark: SparkSession, tables: str, budget: int = 25) -> DataFrame:
    """Select sites for high combined coverage of distinct users, avoiding overlapping audiences."""
    data = Tables(spark, tables)
    return siting.select_sites(data.stays(), data["cells"], budget)
