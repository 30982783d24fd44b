"""User counts, population estimates and density by location and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock, geo
from cellwake.operators import anchors
from cellwake.settings import Period
from cellwake.sources.workspace import materialize


def compute_presence(
    points: DataFrame, slot_s: int = clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Count distinct users per zone and time slot."""
    slot = clock.slot_start("ts", slot_s).alias("slot_start")
    return points.groupBy(slot, "zone_id").agg(
        F.count_distinct("user_id").alias("n_users")
    )


def find_hotspots(zone_presence: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` zones by user count in each slot; ties go to the lowest zone id."""
    rank_window = Window.partitionBy("slot_start").orderBy(F.desc("n_users"), "zone_id")
    ranked = zone_presence.withColumn("rank_no", F.row_number().over(rank_window))
    return ranked.where(F.col("rank_no") <= k).select(
        "slot_start", "rank_no", "zone_id", "n_users"
    )


def fill_missing_hours(
    hourly_presence: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Return presence for every zone and hour of ``period``, filling missing counts with 0."""
    last_hour = clock.add_seconds(
        clock.start_of_day(period.last_day),
        clock.SECONDS_PER_DAY - clock.SECONDS_PER_HOUR,
    )
    hours = clock.slot_indices_between(
        clock.start_of_day(period.first_day), last_hour, clock.SECONDS_PER_HOUR
    )
    return (
        zones.select("zone_id", F.explode(hours).alias("hour_no"))
        .select(
            F.timestamp_seconds(F.col("hour_no") * clock.SECONDS_PER_HOUR).alias(
                "slot_start"
            ),
            "zone_id",
        )
        .join(hourly_presence, ["slot_start", "zone_id"], "left")
        .fillna({"n_users": 0})
    )


def detect_anomalies(hourly_presence: DataFrame, min_score: float = 5.0) -> DataFrame:
    """Score each row of :func:`fill_missing_hours` against the same zone, hour and day type.

    Day type is weekday or weekend. The score is the deviation from the group's median divided by
    its median absolute deviation, floored at one user. A group has at most one row per day.
    """
    baseline_window = Window.partitionBy("zone_id", "hour", "is_weekday")
    deviation = F.col("n_users") - F.col("usual_users")
    return (
        hourly_presence.withColumns(
            {
                "hour": clock.hour("slot_start"),
                "is_weekday": clock.is_weekday("slot_start"),
            }
        )
        .withColumn("usual_users", F.median("n_users").over(baseline_window))
        .withColumn(
            "score",
            deviation
            / F.greatest(F.median(F.abs(deviation)).over(baseline_window), F.lit(1.0)),
        )
        .withColumn("is_anomaly", F.abs("score") >= min_score)
        .drop("hour", "is_weekday")
    )


def estimate_dynamic_population(
    points: DataFrame,
    homes: DataFrame,
    zones: DataFrame,
    max_age_s: int = 6 * clock.SECONDS_PER_HOUR,
) -> DataFrame:
    """Count users and estimate the population per zone at every full hour.

    Each user's latest location is carried forward for up to ``max_age_s`` and weighted by their
    share of the home zone's census population. Points are first reduced to one per user and hour.
    """
    homes = materialize(homes)
    next_full_hour = (
        clock.slot_no(
            F.col("ts") - F.expr("INTERVAL 1 MICROSECOND"), clock.SECONDS_PER_HOUR
        )
        + 1
    )
    next_point_hour = F.lead("first_hour").over(
        Window.partitionBy("user_id").orderBy("first_hour")
    )
    expiry_hour = clock.slot_no(
        clock.add_seconds("ts", max_age_s), clock.SECONDS_PER_HOUR
    )
    hourly_counts = (
        points.groupBy("user_id", next_full_hour.alias("first_hour"))
        .agg(F.max("ts").alias("ts"), F.max_by("zone_id", "ts").alias("zone_id"))
        .withColumn("last_hour", F.least(next_point_hour - 1, expiry_hour))
        .where("first_hour <= last_hour")
        .join(homes, "user_id", "left")
        .withColumn("hour_no", F.explode(F.sequence("first_hour", "last_hour")))
        .groupBy("hour_no", "zone_id", "home_zone")
        .agg(F.count("*").alias("n"))
    )
    return (
        hourly_counts.join(
            anchors.compute_census_weights(homes, zones), "home_zone", "left"
        )
        .groupBy(
            F.timestamp_seconds(F.col("hour_no") * clock.SECONDS_PER_HOUR).alias(
                "at_ts"
            ),
            "zone_id",
        )
        .agg(
            F.expr("sum(n) AS n_users"),
            F.expr("sum(if(home_zone = zone_id, n, 0)) AS n_at_home"),
            F.expr("sum(n * coalesce(weight, 0)) AS est_population"),
        )
    )


def count_user_hours(points: DataFrame) -> DataFrame:
    """Count distinct users per cell and clock hour, as ``n_users``."""
    slot = clock.slot_start("ts").alias("slot_start")
    return points.groupBy("cell_id", slot).agg(
        F.count_distinct("user_id").alias("n_users")
    )


def compute_kernel_shares(
    cells: DataFrame, radius_m: float, squares_per_degree: int
) -> DataFrame:
    """Compute each cell's normalised quartic kernel weight (``share``) per nearby grid square."""
    n_columns = 360 * squares_per_degree
    n_rows = 180 * squares_per_degree
    lat_radius = radius_m / geo.METRES_PER_DEGREE
    # A circle that contains a pole spans all longitudes.
    lon_radius = F.when(F.abs("lat") + lat_radius >= 90, 180.0).otherwise(
        F.degrees(F.asin(F.sin(F.radians(F.lit(lat_radius))) / F.cos(F.radians("lat"))))
    )

    def to_grid_index(degrees: Column) -> Column:
        return F.floor(degrees * squares_per_degree).cast("int")

    centre = (
        f"({index} + 0.5D) / {squares_per_degree}" for index in ("grid_x", "grid_y")
    )
    west = to_grid_index(F.col("lon") - lon_radius)
    east = F.least(to_grid_index(F.col("lon") + lon_radius), west + n_columns - 1)
    south = to_grid_index(F.col("lat") - lat_radius)
    north = to_grid_index(F.col("lat") + lat_radius)
    wrapped_x = F.pmod(F.col("grid_x") + n_columns // 2, n_columns) - n_columns // 2
    weight = F.pow(1 - F.pow(F.col("metres") / radius_m, 2.0), 2.0)
    return (
        cells.dropna(subset=["lon", "lat"])
        .withColumn("grid_y", F.explode(F.sequence(south, north)))
        .where(F.col("grid_y").between(-n_rows // 2, n_rows // 2 - 1))
        .withColumn("grid_x", F.explode(F.sequence(west, east)))
        .withColumn("grid_x", wrapped_x)
        .withColumn("metres", geo.distance_m("lon", "lat", *centre))
        .where(F.col("metres") < radius_m)
        .withColumn("share", weight / F.sum(weight).over(Window.partitionBy("cell_id")))
        .select("cell_id", "grid_x", "grid_y", "share")
    )


def compute_density_surface(
    points: DataFrame,
    cells: DataFrame,
    radius_m: float = 1500.0,
    squares_per_degree: int = 100,
) -> DataFrame:
    """Distribute each cell's user-days per hour of day over nearby grid squares by kernel weight."""
    return (
        count_user_hours(points)
        .groupBy("cell_id", clock.hour("slot_start").alias("hour_of_day"))
        .agg(F.sum("n_users").alias("load"))
        .join(compute_kernel_shares(cells, radius_m, squares_per_degree), "cell_id")
        .groupBy("hour_of_day", "grid_x", "grid_y")
        .agg(F.expr("sum(load * share) AS user_days"))
    )
