"""Streaming distinct user counts per zone and per venue.

Both jobs shard the users of each location and time slot into a few disjoint sets, whose sizes sum
to the exact distinct count. This deduplicates high-volume devices before the shuffle, and the state
store is read and written once per shard instead of once per user. Each slot is emitted once, after
the watermark passes it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellwake.functions import clock
from cellwake.operators import venues as venue_operators
from cellwake.sources import readers, writers
from cellwake.sources.workspace import materialize
from cellwake.streaming import feed

# Must not change for the lifetime of a checkpoint.
USER_SHARDS = 8

_PRESENCE_SCHEMA = "slot_start TIMESTAMP, zone_id BIGINT, n_users BIGINT"
_CROWDS_SCHEMA = "venue_id BIGINT, window_start TIMESTAMP, n_users BIGINT, users_before BIGINT, is_surge BOOLEAN"


def _user_shard() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_SHARDS)).alias("shard")


def stream_presence(
    points: DataFrame, slot_s: int = clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Count distinct users per zone and slot in the output of :func:`feed.get_on_time_points`."""
    return (
        points.groupBy(F.window("ts", f"{slot_s} seconds"), "zone_id", _user_shard())
        .agg(F.size(F.collect_set("user_id")).alias("n_users"))
        .groupBy("window", "zone_id")
        .agg(F.sum("n_users").alias("n_users"))
        .where("n_users > 0")
        .selectExpr("window.start AS slot_start", "zone_id", "n_users")
    )


def presence_job(
    spark: SparkSession,
    landing: str,
    cells: DataFrame,
    output: str,
    slot_s: int = clock.SECONDS_PER_HOUR,
    delay_s: int = feed.ALLOWED_DELAY_S,
    fmt: str = "parquet",
) -> DataStreamWriter:
    """Append per-zone user counts for each finalized slot to ``presence`` in the output folder."""
    signals = readers.read_signals(spark, landing, fmt, stream=True)
    return (
        stream_presence(feed.get_on_time_points(signals, cells, delay_s), slot_s)
        .writeStream.format("parquet")
        .option("path", f"{output}/presence")
        .option("checkpointLocation", f"{output}/checkpoint")
    )


def read_presence(spark: SparkSession, output: str) -> DataFrame:
    """Read the finalized slots written by :func:`presence_job`."""
    return writers.read_parquet_or_empty(spark, f"{output}/presence", _PRESENCE_SCHEMA)


def stream_crowds(
    points: DataFrame,
    venue_cells: DataFrame,
    window_s: int = clock.SECONDS_PER_HOUR,
    slide_s: int = clock.SECONDS_PER_QUARTER_HOUR,
    min_users: int = 5,
    min_growth: float = 2.0,
) -> DataFrame:
    """Count distinct users per venue in each sliding window and the preceding one; flag surges.

    One double-length window provides both counts: its second half is the current window and its
    first half the preceding one. It is built from user sets pre-aggregated over short slots, so
    records are not duplicated for every overlapping window.
    """
    venues_by_cell = materialize(
        venue_cells.groupBy("cell_id").agg(
            F.collect_list("venue_id").alias("venue_ids")
        )
    )
    slot = F.window("ts", f"{math.gcd(window_s, slide_s)} seconds")
    window = F.window("window", f"{2 * window_s} seconds", f"{slide_s} seconds")
    midpoint = clock.add_seconds("window.start", window_s)
    n_users = F.col("n_users")

    def count_users_in_half(is_second_half: bool) -> Column:
        slots = F.filter(
            "slots", lambda s: (s["seen"] >= F.unix_micros(midpoint)) == is_second_half
        )
        return F.sum(F.size(F.array_distinct(F.flatten(slots["users"]))))

    # Explode an expression rather than a column so Spark does not push a filter below the
    # watermark operator, which must also see records outside the venues.
    return (
        points.join(venues_by_cell, "cell_id", "left")
        .withColumn("venue_id", F.expr("explode(coalesce(venue_ids, array()))"))
        .withColumn("micros", F.unix_micros("ts"))
        .groupBy(slot, "venue_id", _user_shard())
        .agg(F.min("micros").alias("seen"), F.collect_set("user_id").alias("users"))
        .groupBy(window, "venue_id", "shard")
        .agg(F.collect_list(F.struct("seen", "users")).alias("slots"))
        .groupBy("window", "venue_id")
        .agg(
            count_users_in_half(True).alias("n_users"),
            count_users_in_half(False).alias("users_before"),
        )
        .where(n_users > 0)
        .select("venue_id", midpoint.alias("window_start"), "n_users", "users_before")
        .withColumn(
            "is_surge",
            (n_users >= min_users) & (n_users >= min_growth * F.col("users_before")),
        )
    )


def surge_job(
    spark: SparkSession,
    landing: str,
    cells: DataFrame,
    venues: DataFrame,
    output: str,
    delay_s: int = feed.ALLOWED_DELAY_S,
    fmt: str = "parquet",
) -> DataStreamWriter:
    """Append every finalized window to ``crowds``, and those with a surge also to ``alerts``."""
    points = feed.get_on_time_points(
        readers.read_signals(spark, landing, fmt, True), cells, delay_s
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed.append_once(batch_df.where("is_surge"), f"{output}/alerts", batch_id)
        feed.append_once(batch_df, f"{output}/crowds", batch_id)

    crowds = stream_crowds(points, venue_operators.map_cells_to_venues(cells, venues))
    return feed.for_each_batch(crowds, output, write_batch)


def read_crowds(spark: SparkSession, output: str, table: str = "crowds") -> DataFrame:
    """Read the ``crowds`` or ``alerts`` table written by :func:`surge_job`."""
    return feed.read_appended(spark, f"{output}/{table}", _CROWDS_SCHEMA)
