"""Daily mobility patterns: summaries, motifs, tours and frequent sequences.

All operators take stays as input, so the number of rows per user and day is bounded.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock, geo
from cellwake.operators import anchors, segmentation, timeline
from cellwake.settings import DEFAULT_ANCHOR_HOURS, DEFAULT_THRESHOLDS, AnchorHours
from cellwake.sources import writers
from cellwake.sources.workspace import materialize


def _explode_by_day(stays: DataFrame) -> DataFrame:
    days = clock.slot_indices_between("start_ts", "end_ts", clock.SECONDS_PER_DAY)
    exploded = stays.withColumn("day", F.explode(days))
    return exploded.withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def _build_daily_routes(dated_stays: DataFrame, location_col: str) -> DataFrame:
    """Build each user-day's ``route``: locations in time order, without consecutive duplicates."""
    visited = F.col("visited")
    return (
        dated_stays.groupBy("user_id", "day")
        .agg(
            F.sort_array(F.collect_list(F.struct("start_ts", location_col)))[
                location_col
            ].alias("visited")
        )
        .withColumn(
            "route",
            F.filter(visited, lambda x, i: ~x.eqNullSafe(F.get(visited, i - 1))),
        )
        .drop("visited")
    )


def _aggregate_user_days(
    stays: DataFrame, max_travel_s: int, hours: AnchorHours
) -> DataFrame:
    day_start = clock.start_of_day("day")
    overlap_micros = clock.micros_between(
        F.greatest(F.col("start_ts"), day_start),
        F.least(F.col("end_ts"), clock.add_seconds(day_start, clock.SECONDS_PER_DAY)),
    )
    at_home = (F.col("cell_id") == F.col("home.cell_id")).cast("long")
    trip_m = F.when(clock.day("end_ts") == F.col("day"), F.col("trip_m"))
    enriched_stays = anchors.with_anchors(
        segmentation.with_trip(stays, max_travel_s), hours
    )
    return (
        _explode_by_day(enriched_stays)
        .groupBy("user_id", "day", F.col("home.zone_id").alias("home_zone"))
        .agg(
            F.count_distinct("cell_id").alias("n_cells"),
            (F.sum(overlap_micros) / clock.MICROS_PER_SECOND).alias("stay_s"),
            (F.sum(overlap_micros * at_home) / clock.MICROS_PER_SECOND).alias("home_s"),
            F.max(geo.distance_m("home.lon", "home.lat", "lon", "lat")).alias(
                "max_from_home_m"
            ),
            F.count(trip_m).alias("n_trips"),
            F.coalesce(F.sum(trip_m), F.lit(0.0)).alias("distance_m"),
        )
    )


def compute_daily_mobility(
    stays: DataFrame,
    max_travel_s: int = DEFAULT_THRESHOLDS.max_travel_s,
    hours: AnchorHours = DEFAULT_ANCHOR_HOURS,
) -> DataFrame:
    """Summarize cells visited, time at home, range and travel for each user-day with a stay."""
    return _aggregate_user_days(stays, max_travel_s, hours).drop("home_zone")


def compute_stay_at_home_index(
    stays: DataFrame,
    radius_m: float = 1000.0,
    max_travel_s: int = DEFAULT_THRESHOLDS.max_travel_s,
    hours: AnchorHours = DEFAULT_ANCHOR_HOURS,
) -> DataFrame:
    """Count the observed residents who stayed within ``radius_m`` of home, per home zone and day."""
    return (
        _aggregate_user_days(stays, max_travel_s, hours)
        .where("home_zone IS NOT NULL")
        .groupBy("home_zone", "day")
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(F.col("max_from_home_m") <= radius_m).alias("n_near_home"),
            F.try_divide(F.sum("home_s"), F.sum("stay_s")).alias("home_time_share"),
            F.avg("distance_m").alias("mean_distance_m"),
        )
    )


def count_motifs(stays: DataFrame) -> DataFrame:
    """Count user-days by motif, such as ``1-2-1``, with cells numbered by first appearance."""
    place_indices = F.expr("transform(route, cell -> array_position(places, cell))")
    counts = materialize(
        _build_daily_routes(_explode_by_day(stays), "cell_id")
        .withColumn("places", F.array_distinct("route"))
        .groupBy(
            F.array_join(place_indices, "-").alias("motif"),
            F.size("places").alias("n_places"),
        )
        .agg(
            F.count("*").alias("n_user_days"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    total_user_days = counts.agg(F.sum("n_user_days")).scalar()
    return counts.withColumn("share", F.col("n_user_days") / total_user_days)


def extract_tours(
    stays: DataFrame, hours: AnchorHours = DEFAULT_ANCHOR_HOURS
) -> DataFrame:
    """Extract home-based tours: runs of consecutive non-home stays between two home stays."""
    user_window = timeline.user_time_window("start_ts")
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_home = F.col("cell_id") == F.col("home.cell_id")

    def when_away(value: Column) -> Column:
        return F.when(~at_home, value)

    return_ts = F.when(
        F.col("next.cell_id") == F.col("home.cell_id"), F.col("next.start_ts")
    )
    longest_first = F.struct(-segmentation.dwell_micros(), "start_ts")
    # Each group holds a tour's starting home stay and its stops, each with its outgoing leg.
    return (
        anchors.with_anchors(stays, hours)
        .withColumns(
            {
                "leave_ts": F.max(F.when(at_home, F.col("end_ts"))).over(
                    cumulative_window
                ),
                "next": F.lead(F.struct("cell_id", "lon", "lat", "start_ts")).over(
                    user_window
                ),
            }
        )
        .where("leave_ts IS NOT NULL")
        .groupBy("user_id", "leave_ts")
        .agg(
            F.max(when_away(return_ts)).alias("return_ts"),
            F.count_if(~at_home).alias("n_stops"),
            F.min_by("cell_id", when_away(longest_first)).alias("main_cell"),
            F.sum(geo.distance_m("lon", "lat", "next.lon", "next.lat")).alias(
                "distance_m"
            ),
            F.bool_or(when_away(F.expr("cell_id <=> work.cell_id"))).alias("has_work"),
        )
        .where("return_ts IS NOT NULL")
    )


def mine_frequent_sequences(
    stays: DataFrame, min_share: float = 0.01, min_user_days: int = 3
) -> DataFrame:
    """Mine frequent subsequences of two or more zones, not necessarily adjacent, from user-days."""
    routes = _build_daily_routes(
        stays.withColumn("day", clock.day("start_ts")), "zone_id"
    )
    sequences = materialize(
        routes.select(F.expr("transform(route, zone -> array(zone)) AS sequence"))
    )
    n_days, n_multi_zone_days, max_length = sequences.selectExpr(
        "count(*)", "count_if(size(sequence) > 1)", "max(size(sequence))"
    ).first()
    min_count = max(min_user_days, math.ceil(n_days * Fraction(str(min_share))))
    if n_multi_zone_days < min_count:
        schema = "pattern STRING, n_zones INT, n_user_days BIGINT"
        return writers.empty(stays.sparkSession, schema)
    # PrefixSpan uses ceil(minSupport * count); subtracting 0.5 makes that exactly min_count.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / n_multi_zone_days, maxPatternLength=max_length
    )
    return (
        prefix_span.findFrequentSequentialPatterns(
            sequences.where("size(sequence) > 1")
        )
        .where("size(sequence) > 1")
        .selectExpr(
            "array_join(flatten(sequence), '>') AS pattern",
            "size(sequence) AS n_zones",
            "freq AS n_user_days",
        )
    )
