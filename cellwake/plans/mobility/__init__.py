"""Query plans for individual mobility: stays, trips, anchors and derived metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.jobs import deliveries, stay_refresh
from cellwake.operators import (
    distance_stays,
    individual,
    oscillations,
    places,
    routines,
    shuffles,
)
from cellwake.operators.timeline import SLICE_COLUMNS
from cellwake.plans.tables import Tables
from cellwake.sources import writers
from cellwake.sources.workspace import materialize, resolve_output_folder


def user_stays(spark: SparkSession, tables: str) -> DataFrame:
    """Detect stays where a user remained in one cell for at least 20 minutes."""
    return Tables(spark, tables).stays()


def user_trips(spark: SparkSession, tables: str) -> DataFrame:
    """List each user's trips between consecutive stays, with times and distance."""
    return Tables(spark, tables).trips()


def home_work_anchors(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each user's home cell from night stays and work cell from office-hour stays."""
    return Tables(spark, tables).anchors()


def refresh_stays_daily(
    spark: SparkSession, tables: str, output: str | None = None, n_runs: int = 3
) -> DataFrame:
    """Incrementally refresh the stays table from all deliveries, oldest first, and return it."""
    output = resolve_output_folder(spark, output, "stays")
    data = Tables(spark, tables)
    for batch_days in deliveries.split_into_batches(
        deliveries.list_delivery_days(data["signals"]), n_runs
    ):
        stay_refresh.refresh_stays(data["signals"], data["cells"], batch_days, output)
    return stay_refresh.get_stay_store(spark, output).read().drop("day")


def stays_by_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Detect stays that remain within 1 km of their first point, regardless of serving cell."""
    data = Tables(spark, tables)
    return distance_stays.stays_by_distance(data.raw_points(), noise=data.noise())


def resolve_oscillations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the points with nested ping-pong oscillations removed and return the dropped points."""
    points = (
        Tables(spark, tables)
        .stored_points("record_id", "event_type")
        .drop(*SLICE_COLUMNS)
    )
    dropped = materialize(oscillations.find_oscillations(points))
    remaining = shuffles.bloom_anti_join(points, dropped, ["record_id"])
    writers.write_by_day(
        remaining, resolve_output_folder(spark, output, "points"), keep_others=False
    )
    return dropped


def significant_places(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster each user's stays in neighbouring cells into places, ranked by dwell time."""
    return places.find_significant_places(Tables(spark, tables).stays())


def radius_of_gyration(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each user's radius of gyration around their mean position."""
    data = Tables(spark, tables)
    return individual.radius_of_gyration(data.raw_positions(), data.noise())


def location_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the entropy of each user's distribution of visits across cells."""
    return individual.compute_location_entropy(Tables(spark, tables).visit_counts())


def movement_predictability(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the upper bound on next-place predictability for each user."""
    return individual.predictability(Tables(spark, tables).stays())


def daily_mobility(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily mobility metrics per user: places, time at home, range and travel."""
    return routines.compute_daily_mobility(Tables(spark, tables).stays())


def stay_at_home_index(spark: SparkSession, tables: str) -> DataFrame:
    """Report residents staying near home and overall travel distance, per home zone and day."""
    return routines.compute_stay_at_home_index(Tables(spark, tables).stays())


def daily_motifs(spark: SparkSession, tables: str) -> DataFrame:
    """Count daily mobility motifs, such as out-and-back, regardless of the places visited."""
    return routines.count_motifs(Tables(spark, tables).stays())


def home_based_tours(spark: SparkSession, tables: str) -> DataFrame:
    """Chain stays into tours that start and end at home."""
    return routines.extract_tours(Tables(spark, tables).stays())


def frequent_zone_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Mine the zone sequences that occur in at least 1% of all user-days."""
    return routines.mine_frequent_sequences(Tables(spark, tables).stays())
