"""Query plans for travel demand: flows and commuting between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.jobs import matrices
from cellwake.models import balancing, gravity
from cellwake.operators import (
    anchors,
    flows,
    job_swaps,
    local_moran,
    pooling,
    segmentation,
)
from cellwake.plans.tables import Tables
from cellwake.sources import writers
from cellwake.sources.workspace import resolve_output_folder


def od_matrix_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build and write the origin-destination matrix of trips and travellers from raw records."""
    output = resolve_output_folder(spark, output, "od-matrix")
    data = Tables(spark, tables)
    return matrices.write_od_matrix(
        spark, data.path("signals"), data.path("cells"), output
    )


def commute_matrix_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build and write the matrix of user counts by home zone and work zone from raw records."""
    output = resolve_output_folder(spark, output, "commute-matrix")
    data = Tables(spark, tables)
    return matrices.write_commute_matrix(
        spark, data.path("signals"), data.path("cells"), output
    )


def zone_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Count arrivals, departures and net flow per zone and hour."""
    return flows.compute_zone_flows(Tables(spark, tables).trips())


def zone_travel_times(spark: SparkSession, tables: str) -> DataFrame:
    """Report typical and upper-percentile travel times between zones, peak and off-peak."""
    return flows.compute_travel_times(Tables(spark, tables).trips())


def expanded_od_by_purpose(spark: SparkSession, tables: str) -> DataFrame:
    """Scale observed trips up to the census population and split them by purpose."""
    data = Tables(spark, tables)
    return flows.compute_expanded_od(data.stays(), data["zones"])


def jobs_housing_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the jobs-housing balance and commuting distances per zone."""
    return anchors.compute_jobs_housing_balance(Tables(spark, tables).stays())


def home_relocations(spark: SparkSession, tables: str) -> DataFrame:
    """Count users by their pair of home zones in consecutive weeks."""
    return anchors.count_relocations(Tables(spark, tables).stays())


def balance_commute_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Scale the commute matrix until its marginals match the census resident and job totals."""
    data = Tables(spark, tables)
    return balancing.balance(anchors.commute_matrix(data.anchors()), data["zones"])


def gravity_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a gravity model of commuting flows on residents, jobs and distance."""
    data = Tables(spark, tables)
    commutes = anchors.commute_matrix(data.anchors())
    return gravity.fit_gravity(
        gravity.build_commuting_pairs(commutes, data["cells"], data["zones"])
    )


def ride_pooling(spark: SparkSession, tables: str) -> DataFrame:
    """Match pairs of trips that could have shared a vehicle and compute the distance saved."""
    data = Tables(spark, tables)
    return pooling.pool_rides(data.trips(), data["cells"])


def excess_commuting(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of commuting that would be saved by swapping jobs among commuters."""
    data = Tables(spark, tables)
    return job_swaps.excess_commuting(
        anchors.infer_user_anchors(data.stays()), data["cells"]
    )


def demand_spatial_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Test for clusters of high or low travel demand per hour of day, using local Moran's I."""
    data = Tables(spark, tables)
    return local_moran.find_demand_clusters(data.trips(), data["cells"])
