"""Query plans for routing and map-matching trips on the road network."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellwake.models import road_speed, travel_mode
from cellwake.operators import map_matching, register, routing, segmentation
from cellwake.plans.tables import Tables
from cellwake.settings import HOLDOUT_START_DATE
from cellwake.sources import writers
from cellwake.sources.workspace import materialize, resolve_output_folder


def _get_network_tables(data: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return data["cells"], data["road_nodes"], data["road_links"]


def trip_free_flow_times(spark: SparkSession, tables: str) -> DataFrame:
    """Compare observed travel times between zones with free-flow driving times."""
    data = Tables(spark, tables)
    return routing.compute_free_flow_times(data.trips(), *_get_network_tables(data))


def road_link_volumes(spark: SparkSession, tables: str) -> DataFrame:
    """Assign all trips to their fastest routes to estimate traffic volume per link and hour."""
    data = Tables(spark, tables)
    return routing.compute_link_volumes(data.trips(), *_get_network_tables(data))


def busiest_link_flows(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Break down the trip flows on the busiest road links to assess the impact of a closure."""
    data = Tables(spark, tables)
    return routing.busiest_link_flows(data.trips(), *_get_network_tables(data), k)


def _build_trips_and_routes(
    data: Tables, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    trips = materialize(segmentation.trips(segmentation.detect_stays(points)))
    cells, *road_tables = _get_network_tables(data)
    service_centres = register.compute_service_centres(cells, data["cell_antennas"])
    return trips, materialize(
        map_matching.match_trips(points, trips, service_centres, *road_tables)
    )


def map_match_trips(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Map-match each trip to its most likely road links, using the cells observed en route.

    Also writes agreement metrics between the matched routes and the drives logged by volunteers.
    """
    data = Tables(spark, tables)
    trips, routes = _build_trips_and_routes(data, data.stored_points())
    agreement = map_matching.agreement(routes, trips, data["driven_links"])
    writers.write_table(
        agreement, resolve_output_folder(spark, output, "route-agreement")
    )
    return routes.drop("is_sighted")


def road_speeds(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    holdout_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Estimate car speed and congestion per road link and 15-minute slot.

    Only drives logged by users with odd IDs are used for training; the rest are held out to test.
    """
    data = Tables(spark, tables)
    output = resolve_output_folder(spark, output, "road-speeds")
    points = data.stored_points("event_type")
    trips, routes = _build_trips_and_routes(data, points)
    journeys = travel_mode.prepare_reported_journeys(
        data["travel_diaries"], holdout_from
    )
    modes = travel_mode.predict_trip_modes(trips, points, journeys, f"{output}/modes")
    modes = modes.selectExpr(
        "user_id", "start_ts AS depart_ts", "predicted AS travel_mode"
    )
    training_drives = data["driven_links"].where("user_id % 2 != 0")
    return road_speed.estimate_link_speeds(
        routes, modes, data["road_links"], training_drives, f"{output}/usual"
    )
