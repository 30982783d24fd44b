"""Approximate aggregations using bounded-size sketches, built before the shuffle and merged after."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.operators import joins
from cellwake.sources.workspace import materialize

# Base-2 logarithms of the sketch sizes. Each gives a standard error of about 1%.
HLL_SIZE = 14
THETA_SIZE = 13


def build_reach_sketches(sightings: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the users per zone and day."""
    return sightings.groupBy("zone_id", clock.day("ts").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("user_id", HLL_SIZE).alias("users"),
    )


def roll_up_reach(reach_sketches: DataFrame) -> DataFrame:
    """Roll up row counts and estimated distinct users by zone and day, zone, day and overall."""
    level = F.get(
        F.lit(["zone_day", "zone", "day", "all"]), F.grouping_id().cast("int")
    )
    return (
        reach_sketches.cube("zone_id", "day")
        .agg(
            level.alias("level"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("est_users"),
        )
        .select("level", "zone_id", "day", "n_rows", "est_users")
    )


def estimate_dwell_quantiles(
    visits: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate visit duration percentiles per zone, with a rank error of at most ``1 / accuracy``."""
    dwell_s = clock.seconds_between("start_ts", "end_ts")
    estimates = F.percentile_approx(
        dwell_s, [pct / 100 for pct in percentiles], accuracy
    )
    return (
        visits.groupBy("zone_id")
        .agg(F.count("*").alias("n_visits"), estimates.alias("dwell_s"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("zone_id", "n_visits", F.inline(F.arrays_zip("pct", "dwell_s")))
        .select("zone_id", "pct", "n_visits", "dwell_s")
    )


def find_heavy_hitter_devices(signals: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the devices that account for at least ``min_share`` of a delivery day's rows.

    Devices below half that share are never returned. The frequent-items sketch is sized for an
    error below a tenth of ``min_share``, and the threshold is set midway between the two bounds.
    """
    k = math.ceil(2 / min_share)
    top_k = F.expr(f"approx_top_k(user_id, {k}, {20 * k})")
    return (
        signals.where("user_id IS NOT NULL")
        .groupBy(clock.day("received_ts").alias("delivery_day"))
        .agg(F.count("*").alias("day_rows"), top_k.alias("top"))
        .select(
            "delivery_day", "day_rows", F.inline("top").alias("user_id", "est_rows")
        )
        .where(F.col("est_rows") >= 0.75 * min_share * F.col("day_rows"))
        .select("delivery_day", "user_id", "day_rows", "est_rows")
    )


def estimate_zone_overlap(sightings: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of the users of each pair of zones."""
    zone_sketches = materialize(
        sightings.groupBy("zone_id").agg(
            F.theta_sketch_agg("user_id", THETA_SIZE).alias("users")
        )
    )
    join_sides = (zone_sketches.toDF(f"zone_{side}", f"users_{side}") for side in "ab")
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", THETA_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    return (
        joins.cross_join_zones(*join_sides)
        .where("zone_a < zone_b")
        .withColumn("est_either", union_size)
        .select(
            "zone_a",
            "zone_b",
            "est_either",
            F.least(intersection_size, "est_either").alias("est_both"),
        )
    )
