"""Classify the activity at a stay from its timing, the user's history and cell-level features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock, geo, text
from cellwake.models.forest import Classifier
from cellwake.operators import anchors, joins, timeline
from cellwake.settings import DEFAULT_ANCHOR_HOURS

ACTIVITIES = ("home", "work", "shopping", "leisure", "errand")

ACTIVITY_CLASSIFIER = Classifier(
    features=(
        "start_hour",
        "is_weekday",
        "dwell_s",
        "from_home_m",
        "from_work_m",
        "from_previous_m",
        "own_time_share",
        "own_night_share",
        "own_weekday_share",
        "cell_stays_per_user",
        "cell_night_share",
        "cell_weekday_share",
        "cell_dwell_s",
    ),
    label="activity",
    classes=ACTIVITIES,
)


def label_stays(
    stays: DataFrame, diaries: DataFrame, tolerance_s: int = 900
) -> DataFrame:
    """Add the ``activity`` of the user's journey that ends nearest each stay's start, or null."""
    arrivals = diaries.select(
        "user_id",
        "entry_id",
        F.col("end_ts").alias("ts"),
        text.normalize_enum("activity", ACTIVITIES).alias("activity"),
    ).dropna()
    joined = joins.join_nearest_in_time(
        stays, arrivals, "entry_id", tolerance_s, time="start_ts"
    )
    return joined.select(*stays.columns, "nearest.activity")


def build_stay_features(stays: DataFrame) -> DataFrame:
    """Build the classifier features per stay. ``stays`` is read twice and should be materialized."""
    dwell_s = clock.seconds_between("start_ts", "end_ts")
    night_share = F.avg(
        clock.is_in_hour_range("start_ts", DEFAULT_ANCHOR_HOURS.night).cast("int")
    )
    weekday_share = F.avg(clock.is_weekday("start_ts").cast("int"))
    cell_features = stays.groupBy("cell_id").agg(
        (F.count("*") / F.count_distinct("user_id")).alias("cell_stays_per_user"),
        night_share.alias("cell_night_share"),
        weekday_share.alias("cell_weekday_share"),
        F.avg(dwell_s).alias("cell_dwell_s"),
    )
    user_window = Window.partitionBy("user_id")
    user_cell_window = Window.partitionBy("user_id", "cell_id")
    prev_position = F.lag(F.struct("lon", "lat")).over(
        timeline.user_time_window("start_ts")
    )
    stay_features = anchors.with_anchors(
        stays.withColumn("prior", prev_position)
    ).withColumns(
        {
            "start_hour": clock.time_of_day_h("start_ts"),
            "is_weekday": clock.is_weekday("start_ts"),
            "dwell_s": dwell_s,
            "from_home_m": geo.distance_m("home.lon", "home.lat", "lon", "lat"),
            "from_work_m": geo.distance_m("work.lon", "work.lat", "lon", "lat"),
            "from_previous_m": geo.distance_m("prior.lon", "prior.lat", "lon", "lat"),
            "own_time_share": F.sum(dwell_s).over(user_cell_window)
            / F.sum(dwell_s).over(user_window),
            "own_night_share": night_share.over(user_cell_window),
            "own_weekday_share": weekday_share.over(user_cell_window),
        }
    )
    joined = stay_features.join(cell_features, "cell_id")
    return joined.select(
        "user_id", "start_ts", "cell_id", *ACTIVITY_CLASSIFIER.features
    )
