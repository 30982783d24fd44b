"""Home and work location (anchor) inference, and the statistics derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock, geo
from cellwake.settings import DEFAULT_ANCHOR_HOURS, AnchorHours

_PLACE_COLUMNS = ("cell_id", "zone_id", "lon", "lat")


def _build_vote_aggregates(hours: AnchorHours) -> dict[str, Column]:
    """Map each anchor kind to an aggregate that counts its qualifying stays (votes)."""
    at_work = clock.is_in_hour_range("start_ts", hours.work) & clock.is_weekday(
        "start_ts"
    )
    at_night = clock.is_in_hour_range("start_ts", hours.night)
    return {"home": F.count_if(at_night), "work": F.count_if(at_work)}


def _most_voted_cell(votes_col: str) -> Column:
    """Build an aggregate that picks the cell with the most votes, ties going to the lowest ID."""
    n_stays = F.col(votes_col)
    candidate = F.struct(
        (-n_stays).alias("order"), *_PLACE_COLUMNS, n_stays.alias("n_stays")
    )
    return F.min(F.when(n_stays > 0, candidate))


def infer_user_anchors(
    stays: DataFrame, hours: AnchorHours = DEFAULT_ANCHOR_HOURS
) -> DataFrame:
    """Return one row per user with ``home`` and ``work`` structs, null where none is found.

    Home is the cell in which most of the user's night stays start. Work is defined likewise for
    weekday working hours. Each struct holds the cell, its zone and position, and ``n_stays``.
    """
    vote_aggs = _build_vote_aggregates(hours)
    return (
        stays.groupBy("user_id", *_PLACE_COLUMNS)
        .agg(*(count.alias(kind) for kind, count in vote_aggs.items()))
        .groupBy("user_id")
        .agg(*(_most_voted_cell(kind).alias(kind) for kind in vote_aggs))
    )


def with_anchors(
    stays: DataFrame, hours: AnchorHours = DEFAULT_ANCHOR_HOURS
) -> DataFrame:
    """Add the user's ``home`` and ``work`` to every stay, without a join or another shuffle."""
    vote_aggs = _build_vote_aggregates(hours)
    by_user = Window.partitionBy("user_id")
    by_cell = Window.partitionBy("user_id", "cell_id")
    with_votes = stays.withColumns(
        {kind: count.over(by_cell) for kind, count in vote_aggs.items()}
    )
    return with_votes.withColumns(
        {kind: _most_voted_cell(kind).over(by_user) for kind in vote_aggs}
    )


def anchors(stays: DataFrame, hours: AnchorHours = DEFAULT_ANCHOR_HOURS) -> DataFrame:
    """Return one row per user and ``kind`` (home or work) with its cell, zone and stay count."""
    return (
        infer_user_anchors(stays, hours)
        .selectExpr("user_id", "stack(2, 'home', home, 'work', work) AS (kind, place)")
        .where("place IS NOT NULL")
        .select("user_id", "kind", "place.cell_id", "place.zone_id", "place.n_stays")
    )


def get_home_zones(user_anchors: DataFrame) -> DataFrame:
    """Return the ``home_zone`` of every user with a home anchor."""
    return user_anchors.where("kind = 'home'").selectExpr(
        "user_id", "zone_id AS home_zone"
    )


def compute_census_weights(homes: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute residents per user for each ``home_zone``, or 0 if it has no census count."""
    census = zones.selectExpr("zone_id AS home_zone", "population")
    return (
        homes.groupBy("home_zone")
        .agg(F.count("*").alias("n_users"))
        .join(census, "home_zone", "left")
        .selectExpr("home_zone", "coalesce(population, 0) / n_users AS weight")
    )


def commute_matrix(user_anchors: DataFrame) -> DataFrame:
    """Count the users who have both anchors by home zone and work zone."""
    return (
        user_anchors.groupBy("user_id")
        .agg(
            F.expr("max(zone_id) FILTER (WHERE kind = 'home') AS home_zone"),
            F.expr("max(zone_id) FILTER (WHERE kind = 'work') AS work_zone"),
        )
        .dropna()
        .groupBy("home_zone", "work_zone")
        .agg(F.count("*").alias("n_users"))
    )


def compute_jobs_housing_balance(
    stays: DataFrame, hours: AnchorHours = DEFAULT_ANCHOR_HOURS
) -> DataFrame:
    """Count the commuters living and working in each zone, with their mean commute distances."""
    is_home = F.col("zone_id") == F.col("home_zone")
    is_work = F.col("zone_id") == F.col("work_zone")
    return (
        infer_user_anchors(stays, hours)
        .where("home.cell_id != work.cell_id")
        .select(
            F.col("home.zone_id").alias("home_zone"),
            F.col("work.zone_id").alias("work_zone"),
            geo.distance_m("home.lon", "home.lat", "work.lon", "work.lat").alias(
                "commute_m"
            ),
        )
        .withColumn(
            "zone_id", F.explode(F.array_distinct(F.array("home_zone", "work_zone")))
        )
        .groupBy("zone_id")
        .agg(
            F.count_if(is_home).alias("n_living"),
            F.count_if(is_work).alias("n_working"),
            F.count_if(is_home & is_work).alias("n_both"),
            F.try_divide(F.count_if(is_work), F.count_if(is_home)).alias("jobs_ratio"),
            F.try_divide(F.count_if(is_home & is_work), F.count_if(is_home)).alias(
                "self_containment"
            ),
            F.avg(F.when(is_home, F.col("commute_m"))).alias("mean_out_m"),
            F.avg(F.when(is_work, F.col("commute_m"))).alias("mean_in_m"),
        )
    )


def count_relocations(
    stays: DataFrame, min_stays: int = 3, hours: AnchorHours = DEFAULT_ANCHOR_HOURS
) -> DataFrame:
    """Count users by their home zones in two consecutive weeks, including those who did not move.

    A cell needs at least ``min_stays`` night stays in a week to qualify as that week's home.
    """
    week_window = Window.partitionBy("user_id").orderBy("week_start")
    return (
        stays.groupBy(
            "user_id", clock.week_start("start_ts").alias("week_start"), *_PLACE_COLUMNS
        )
        .agg(_build_vote_aggregates(hours)["home"].alias("n_nights"))
        .where(F.col("n_nights") >= min_stays)
        .groupBy("user_id", "week_start")
        .agg(_most_voted_cell("n_nights")["zone_id"].alias("to_zone"))
        .withColumns(
            {
                "from_zone": F.lag("to_zone").over(week_window),
                "earlier": F.lag("week_start").over(week_window),
            }
        )
        .where(F.datediff("week_start", "earlier") == 7)
        .groupBy("week_start", "from_zone", "to_zone")
        .agg(F.count("*").alias("n_users"))
    )
