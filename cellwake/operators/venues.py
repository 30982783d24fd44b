"""Visitor metrics for venues and the city: footfall, catchments and tourist nights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock, text
from cellwake.operators import anchors, cleaning, quality, spatial
from cellwake.settings import DEFAULT_ANCHOR_HOURS, AnchorHours
from cellwake.sources.workspace import materialize


def map_cells_to_venues(cells: DataFrame, venues: DataFrame) -> DataFrame:
    """Return the ``cell_id`` and ``venue_id`` pairs where a usable cell is in or on the outline.

    The point-in-polygon test runs once per cell, so records and stays need only a lookup join.
    """
    matches = spatial.join_points_in_polygons(
        cleaning.filter_usable_cells(cells), venues, "venue_id", "outline"
    )
    return materialize(matches.select("cell_id", "venue_id"))


def compute_footfall(stays: DataFrame, venue_cells: DataFrame) -> DataFrame:
    """Compute stays, visitors, first-time visitors and mean dwell per venue and arrival day."""
    first_day = F.min("day").over(Window.partitionBy("venue_id", "user_id"))
    return (
        stays.join(venue_cells, "cell_id")
        .groupBy("venue_id", "user_id", clock.day("start_ts").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.sum(clock.seconds_between("start_ts", "end_ts")).alias("dwell_s"),
        )
        .withColumn("is_new", F.col("day") == first_day)
        .groupBy("venue_id", "day")
        .agg(
            F.sum("n").alias("n_stays"),
            F.count("*").alias("n_users"),
            F.count_if("is_new").alias("n_new_users"),
            (F.sum("dwell_s") / F.sum("n")).alias("mean_dwell_s"),
        )
    )


def compute_catchments(
    stays: DataFrame,
    venue_cells: DataFrame,
    anchor_hours: AnchorHours = DEFAULT_ANCHOR_HOURS,
) -> DataFrame:
    """Rank each venue's home zones by visitor count, excluding stays at a user's home or work."""
    venue_window = Window.partitionBy("venue_id")
    rank_window = venue_window.orderBy(F.desc("n_users"), "home_zone")
    total_visitors = F.sum("n_users").over(venue_window)
    return (
        anchors.with_anchors(stays, anchor_hours)
        .where("cell_id != home.cell_id AND NOT cell_id <=> work.cell_id")
        .join(venue_cells, "cell_id")
        .groupBy("venue_id", F.col("home.zone_id").alias("home_zone"))
        .agg(F.count_distinct("user_id").alias("n_users"))
        .withColumns(
            {
                "rank_no": F.row_number().over(rank_window),
                "share": F.col("n_users") / total_visitors,
                "cumulative_share": F.sum("n_users").over(rank_window) / total_visitors,
            }
        )
    )


def compute_visitor_nights(
    sightings: DataFrame, subscribers: DataFrame, local_region: str = "local"
) -> DataFrame:
    """Aggregate visitors' streaks of consecutive days in the city by home region and arrival day."""
    user_regions = subscribers.select(
        "user_id", text.normalize_label("home_region").alias("region")
    )
    visitor_days = (
        sightings.select("user_id", clock.day("ts").alias("day"))
        .distinct()
        .join(user_regions.where(F.col("region") != local_region), "user_id")
    )
    return (
        quality.with_streak(visitor_days)
        .groupBy("user_id", "streak", "region")
        .agg(F.min("day").alias("arrival_day"), (F.count("*") - 1).alias("nights"))
        .groupBy("region", "arrival_day")
        .agg(
            F.count("*").alias("n_spells"),
            F.count_if(F.col("nights") == 0).alias("n_day_trips"),
            F.sum("nights").alias("n_nights"),
        )
    )
