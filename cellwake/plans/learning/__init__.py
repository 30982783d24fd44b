"""Query plans that train models on the input tables and save them to their output folders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.models import (
    clustering,
    departure,
    forecast,
    gap_filling,
    machine_devices,
    next_place,
    stay_activity,
    travel_mode,
)
from cellwake.operators import presence, segmentation
from cellwake.plans.tables import Tables
from cellwake.settings import HOLDOUT_START_DATE, STUDY_PERIOD, Period
from cellwake.sources import writers
from cellwake.sources.workspace import materialize, resolve_output_folder


def next_place_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    holdout_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a next-place model and predict the destination zone of each holdout trip."""
    cutoff_ts = clock.start_of_day(holdout_from)
    trips = materialize(Tables(spark, tables).trips())
    model = next_place.fit(trips.where(F.col("arrive_ts") < cutoff_ts))
    saved_model = writers.write_table(
        model, resolve_output_folder(spark, output, "next-place")
    )
    return next_place.predict(saved_model, trips.where(F.col("depart_ts") >= cutoff_ts))


def time_until_departure(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    holdout_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a time-to-departure model and predict how likely each holdout stay is to end soon."""
    data = Tables(spark, tables)
    output = resolve_output_folder(spark, output, "departure")
    model = departure.fit(
        departure.build_episodes(data.before(holdout_from).stays()), output
    )
    is_holdout = F.col("start_ts") >= clock.start_of_day(holdout_from)
    return departure.predict(
        model, departure.build_episodes(data.stays()).where(is_holdout)
    )


def fill_trajectory_gaps(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each user's zone for every hour of their days, imputing hours with no observations.

    Daytime hours on every fifth date are also masked and imputed, to measure imputation accuracy.
    """
    data = Tables(spark, tables)
    is_holdout_day = F.dayofmonth(clock.day("slot_start")) % 5 == F.pmod(
        "user_id", F.lit(5)
    )
    is_masked = is_holdout_day & clock.is_in_hour_range("slot_start", (8, 20))
    imputed = gap_filling.fill_gaps(
        gap_filling.build_hourly_zones(data.points()), data["cells"], is_masked
    )
    output = resolve_output_folder(spark, output, "trajectories")
    return writers.write_by_day(imputed, output, "slot_start", keep_others=False).drop(
        "day"
    )


def modal_split_by_zone(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    holdout_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict the travel mode of each detected trip and return the modal split per zone pair."""
    data = Tables(spark, tables)
    output = resolve_output_folder(spark, output, "trip-mode")
    points = data.stored_points("event_type")
    trips = materialize(segmentation.trips(segmentation.detect_stays(points)))
    journeys = travel_mode.prepare_reported_journeys(
        data["travel_diaries"], holdout_from
    )
    return travel_mode.compute_modal_split(
        travel_mode.predict_trip_modes(trips, points, journeys, output)
    )


def travel_mode_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    holdout_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a travel mode classifier on diary entries and predict the mode of holdout entries."""
    data = Tables(spark, tables)
    journeys = travel_mode.prepare_reported_journeys(
        data["travel_diaries"], holdout_from
    )
    points = data.for_users_in(journeys).stored_points("event_type")
    examples = materialize(travel_mode.add_journey_features(journeys, points))
    classifier = travel_mode.MODE_CLASSIFIER
    model = classifier.fit(
        examples.where("is_training"), resolve_output_folder(spark, output, "mode")
    )
    return classifier.predict(model, examples.where("NOT is_training")).selectExpr(
        "entry_id", "user_id", "travel_mode", "predicted AS predicted_mode"
    )


def stay_activity_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    holdout_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train an activity classifier on diary-labelled stays and classify all holdout stays."""
    data = Tables(spark, tables)
    features = stay_activity.build_stay_features(materialize(data.stays()))
    stays = materialize(stay_activity.label_stays(features, data["travel_diaries"]))
    is_training = F.col("start_ts") < clock.start_of_day(holdout_from)
    classifier = stay_activity.ACTIVITY_CLASSIFIER
    model = classifier.fit(
        stays.where(is_training), resolve_output_folder(spark, output, "activity")
    )
    return classifier.predict(model, stays.where(~is_training)).selectExpr(
        "user_id", "start_ts", "cell_id", "activity", "predicted AS predicted_activity"
    )


def machine_device_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score each device's probability of being a machine, so population counts can exclude them."""
    data = Tables(spark, tables)
    features = machine_devices.build_device_features(data["signals"], data["cells"])
    devices = materialize(machine_devices.label_devices(features, data["subscribers"]))
    classifier = machine_devices.DEVICE_CLASSIFIER
    model = classifier.fit(
        devices.where("NOT held_out"), resolve_output_folder(spark, output, "devices")
    )
    score = F.col("probabilities")[classifier.classes.index("machine")].alias(
        "machine_score"
    )
    return classifier.predict(model, devices).select(
        "user_id", "device_class", "held_out", score
    )


def land_use_clusters(
    spark: SparkSession, tables: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster cells by daily activity profile to find residential, business and leisure areas."""
    profiles = clustering.build_cell_profiles(Tables(spark, tables).points())
    clustered = clustering.cluster(profiles, "profile", "cluster_no", k)
    output = resolve_output_folder(spark, output, "land-use")
    centroids = writers.write_table(clustering.compute_mean_profiles(clustered), output)
    return clustering.compute_centroid_distances(clustered, centroids)


def mobility_segments(
    spark: SparkSession, tables: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Segment users by travel frequency, distance and spatial range."""
    features = clustering.build_travel_features(Tables(spark, tables).stays())
    segmented = clustering.cluster(features, "description", "segment_no", k).drop(
        "description"
    )
    output = resolve_output_folder(spark, output, "segments")
    writers.write_table(clustering.summarise_segments(segmented), output)
    return segmented


def presence_forecast(
    spark: SparkSession,
    tables: str,
    period: Period = STUDY_PERIOD,
    holdout_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Forecast hourly user counts per zone for the holdout days from the period's earlier days."""
    data = Tables(spark, tables)
    series = presence.fill_missing_hours(
        presence.compute_presence(data.points()), data["zones"], period
    )
    return forecast.forecast_presence(series, holdout_from)
