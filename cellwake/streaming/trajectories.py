"""Streaming stays and zone crossings, both of which depend on the order of each user's records.

A stateful function keyed by user would send a high-volume device to a single task and store hours
of its records in one state value. Instead, :func:`feed.process_in_event_time_order` emits complete
event-time intervals, the batch operators process each interval, and one row per active user is
carried over to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellwake.functions import clock
from cellwake.operators import cleaning, flows, segmentation, timeline
from cellwake.settings import DEFAULT_THRESHOLDS, Thresholds
from cellwake.sources import readers
from cellwake.sources.workspace import cached
from cellwake.streaming import feed

_CROSSINGS_SCHEMA = (
    "slot_start TIMESTAMP, from_zone BIGINT, to_zone BIGINT, n_crossings BIGINT"
)
_LAST_SEEN_SCHEMA = "user_id BIGINT, ts TIMESTAMP, zone_id BIGINT"


def _is_within_max_gap(complete_until: int, ts_col: str, max_gap_s: int) -> Column:
    """Check whether a record in a later interval could fall within ``max_gap_s`` of ``ts_col``."""
    return feed.is_at_or_after(
        ts_col, complete_until - max_gap_s * clock.MICROS_PER_SECOND
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep one record per user and timestamp, sliced and sorted as the batch operators expect."""
    return cleaning.deduplicate_in_slices(records, timeline.plan_cuts(records)).drop(
        "has_rivals"
    )


def stays_job(
    spark: SparkSession,
    landing: str,
    cells: DataFrame,
    output: str,
    delay_s: int = feed.ALLOWED_DELAY_S,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    fmt: str = "parquet",
) -> DataStreamWriter:
    """Append each stay to ``stays`` once no record within the allowed delay can change it."""
    points = feed.get_on_time_points(
        readers.read_signals(spark, landing, fmt, True), cells, delay_s
    )
    open_visits = feed.DoubleBufferedState(
        spark, f"{output}/open_visits", segmentation.STAY_SCHEMA
    )

    def process_interval(
        interval_df: DataFrame, complete_until: int, batch_id: int
    ) -> None:
        segments = segmentation.build_open_ended_pieces(
            cleaning.locate(_deduplicate_records(interval_df), cells), limits
        )
        segments = segments.unionByName(
            open_visits.before(batch_id), allowMissingColumns=True
        )
        is_last = (
            F.lead("start_ts").over(timeline.user_time_window("start_ts")).isNull()
        )
        is_open = is_last & _is_within_max_gap(
            complete_until, "end_ts", limits.max_gap_s
        )
        visits = segmentation.join_pieces(segments, limits).withColumn(
            "is_open", is_open
        )
        with cached(visits):
            closed_stays = segmentation.stays(
                visits.where("NOT is_open"), limits.min_dwell_s
            )
            feed.append_once(closed_stays.drop("is_open"), f"{output}/stays", batch_id)
            open_visits.save(batch_id, visits.where("is_open").drop("is_open"))

    return feed.process_in_event_time_order(
        points, output, process_interval, delay_s=delay_s
    )


def read_stays(spark: SparkSession, output: str) -> DataFrame:
    """Read the closed stays written by :func:`stays_job`."""
    return feed.read_appended(spark, f"{output}/stays", segmentation.STAY_SCHEMA)


def crossings_job(
    spark: SparkSession,
    landing: str,
    cells: DataFrame,
    output: str,
    slot_s: int = clock.SECONDS_PER_QUARTER_HOUR,
    delay_s: int = feed.ALLOWED_DELAY_S,
    max_gap_s: int = DEFAULT_THRESHOLDS.max_gap_s,
    fmt: str = "parquet",
) -> DataStreamWriter:
    """Append zone-to-zone move counts to ``crossings``, in the slot of each move's later record."""
    points = feed.get_on_time_points(
        readers.read_signals(spark, landing, fmt, True), cells, delay_s
    )
    last_seen = feed.DoubleBufferedState(
        spark, f"{output}/last_seen", _LAST_SEEN_SCHEMA
    )

    def process_interval(
        interval_df: DataFrame, complete_until: int, batch_id: int
    ) -> None:
        prev_state = last_seen.before(batch_id)
        records = cleaning.locate(interval_df, cells).select(
            *prev_state.columns, "record_id"
        )
        records = records.union(prev_state.withColumn("record_id", F.lit(0)))
        crossings = (
            flows.moves(_deduplicate_records(records), "zone_id", max_gap_s)
            .groupBy(
                clock.slot_start("ts", slot_s).alias("slot_start"),
                F.col("previous.zone_id").alias("from_zone"),
                F.col("zone_id").alias("to_zone"),
            )
            .agg(F.count("*").alias("n_crossings"))
        )
        feed.append_once(crossings, f"{output}/crossings", batch_id)
        recent_records = cleaning.deduplicate(
            records.where(_is_within_max_gap(complete_until, "ts", max_gap_s))
        )
        latest_per_user = recent_records.groupBy("user_id").agg(
            F.max("ts").alias("ts"), F.max_by("zone_id", "ts").alias("zone_id")
        )
        last_seen.save(batch_id, latest_per_user)

    return feed.process_in_event_time_order(
        points, output, process_interval, slot_s, delay_s
    )


def read_crossings(spark: SparkSession, output: str) -> DataFrame:
    """Read the crossing counts for the slots finalized by :func:`crossings_job`."""
    return feed.read_appended(spark, f"{output}/crossings", _CROSSINGS_SCHEMA)
