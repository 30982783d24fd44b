"""Disclosure control: suppression, pseudonymisation, noise, panel sampling and risk auditing."""

from __future__ import annotations

import random

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock, text
from cellwake.operators import ranking, segmentation
from cellwake.settings import Period

MIN_GROUP_USERS = 5


def suppress_small_groups(
    df: DataFrame, users_col: str = "n_users", k: int = MIN_GROUP_USERS
) -> DataFrame:
    """Drop rows with fewer than ``k`` users. This lowers risk but does not guarantee anonymity."""
    return df.where(F.col(users_col) >= k)


def get_opted_out_users(subscribers: DataFrame) -> DataFrame:
    """Return the ids of users who have withdrawn consent."""
    return subscribers.where("opted_out_ts IS NOT NULL").select("user_id")


def pseudonymise(
    points: DataFrame, secret: str, slot_s: int = clock.SECONDS_PER_QUARTER_HOUR
) -> DataFrame:
    """Count points per user, slot and zone, replacing the user id with an HMAC of id and date."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    # Pass the keys as data rather than literals to keep them out of query plans and event logs.
    inner_key, outer_key = text.derive_hmac_keys(secret)
    keys = points.sparkSession.createDataFrame(
        pa.table({"inner": [inner_key], "outer": [outer_key]})
    )
    message = F.concat_ws("/", "user_id", "day")
    pseudonym = text.hmac_sha256(
        message, *(keys.select(name).scalar() for name in keys.columns)
    )
    # Group by user and day first, so each pseudonym is computed once and its repeats compress well.
    return (
        points.groupBy(
            "user_id", clock.slot_start("ts", slot_s).alias("slot_start"), "zone_id"
        )
        .agg(F.count("*").alias("n_points"))
        .withColumn("day", clock.day("slot_start"))
        .repartition("user_id", "day")
        .groupBy("user_id", "day")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(slot_start, zone_id, n_points))) AS slots"
            )
        )
        .select(pseudonym.alias("pseudonym"), "slots")
        .select("pseudonym", F.inline("slots"))
    )


def compute_reidentification_risk(stays: DataFrame, max_places: int = 4) -> DataFrame:
    """Count users identifiable by their top 1 to ``max_places`` cells or zones by dwell time."""
    signature_sizes = F.explode(F.sequence(F.lit(1), F.lit(max_places)))
    keys = ["level", "n_places"]
    group_size = F.col("count")
    risk = (
        stays.selectExpr(
            "*", "stack(2, 'cell', cell_id, 'zone', zone_id) AS (level, place)"
        )
        .groupBy("user_id", "level", "place")
        .agg((-F.sum(segmentation.dwell_micros())).alias("order"))
        .groupBy("user_id", "level")
        .agg(
            F.sort_array(F.collect_list(F.struct("order", "place")))["place"].alias(
                "ranked"
            )
        )
        .withColumn("n_places", signature_sizes)
        .groupBy(*keys, F.expr("sort_array(slice(ranked, 1, n_places)) AS signature"))
        .count()
        .groupBy(*keys)
        .agg(
            F.sum(group_size).alias("n_users"),
            F.count("*").alias("n_signatures"),
            F.count_if(group_size == 1).alias("n_unique"),
            F.sum(F.when(group_size < 5, group_size)).alias("n_below_five"),
        )
    )
    combinations = (
        stays.sparkSession.range(1)
        .select(F.explode(F.lit(["cell", "zone"])).alias("level"))
        .withColumn("n_places", signature_sizes)
    )
    return combinations.join(risk, keys, "left").fillna(0)


def count_daily_main_zone_users(
    sightings: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Count users per zone and day of ``period``, each in their most frequent zone that day."""
    days = F.sequence(F.lit(period.first_day), F.lit(period.last_day))
    period_end = clock.add_seconds(
        clock.start_of_day(period.last_day), clock.SECONDS_PER_DAY
    )
    counts = (
        sightings.where(
            (F.col("ts") >= clock.start_of_day(period.first_day))
            & (F.col("ts") < period_end)
        )
        .groupBy("user_id", clock.day("ts").alias("day"), "zone_id")
        .agg(F.count_distinct("record_id").alias("n"))
        .groupBy("user_id", "day")
        .agg(F.expr("min(struct(-n, zone_id)).zone_id AS zone_id"))
        .groupBy("day", "zone_id")
        .agg(F.count("*").alias("n_users"))
    )
    zone_days = zones.select(F.explode(days).alias("day"), "zone_id")
    return zone_days.join(counts, ["day", "zone_id"], "left").fillna({"n_users": 0})


def add_laplace_noise(counts: DataFrame, epsilon: float = 1.0) -> DataFrame:
    """Replace ``n_users`` with ``noisy_users``, assuming each user contributes at most 1.

    The noise uses the operating system's random source, so there is no seed to leak. It differs on
    every evaluation: write the result once and publish that copy.
    """

    @F.pandas_udf("double")
    def add_noise(n_users: pd.Series) -> pd.Series:
        sample_exponential = random.SystemRandom().expovariate
        return n_users + [
            sample_exponential(epsilon) - sample_exponential(epsilon)
            for _ in range(len(n_users))
        ]

    return counts.withColumn(
        "noisy_users", add_noise.asNondeterministic()("n_users")
    ).drop("n_users")


def sample_stratified_panel(
    homes: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in`` users per home zone, rounded up, flagged as ``is_drawn``.

    Users are ranked by a hash of ``seed`` and their id, so the sample is deterministic.
    """
    hashed_users = homes.withColumns(
        {"ticket": F.xxhash64(F.lit(seed), "user_id"), "one": F.lit(1)}
    )
    hash_bucket = F.shiftright("ticket", 52)
    return (
        ranking.running_total(
            hashed_users, ["home_zone"], hash_bucket, ["ticket", "user_id"], "one"
        )
        .withColumn(
            "stratum_drawn", F.expr(f"(group_total + {one_in - 1}) div {one_in}")
        )
        .selectExpr(
            "user_id",
            "home_zone",
            "group_total AS stratum_users",
            "stratum_drawn",
            "group_total / stratum_drawn AS weight",
            "running_total <= stratum_drawn AS is_drawn",
        )
    )
