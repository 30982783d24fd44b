"""Data quality checks on the raw feed: feed health, user coverage and cell outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock, text
from cellwake.operators import cleaning, ranking, timeline
from cellwake.operators.timeline import WindowStep
from cellwake.sources import schemas
from cellwake.sources.workspace import materialize


def build_feed_report(
    signals: DataFrame, cells: DataFrame, late_s: int = 2 * clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Report nulls, duplicates, unknown cells, clock errors and delays per ingestion hour."""
    delay_s = F.col("delay_s")
    signals_with_delay = signals.withColumns(
        {
            "slot_start": clock.slot_start("received_ts"),
            "delay_s": clock.seconds_between("ts", "received_ts"),
        }
    )
    quality_checks = {
        "n_null_user": F.isnull("user_id"),
        "n_null_ts": F.isnull("ts"),
        "n_null_cell": F.isnull("cell_id"),
        "n_unknown_cell": F.isnotnull("cell_id") & F.isnull("is_known"),
        "n_odd_event": text.normalize_enum("event_type", schemas.EVENT_TYPES).isNull(),
        "n_future": delay_s < 0,
        "n_late": delay_s > late_s,
    }
    counts = (
        signals_with_delay.join(
            cells.selectExpr("cell_id", "true AS is_known"), "cell_id", "left"
        )
        .groupBy("slot_start")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(v).alias(k) for k, v in quality_checks.items()),
        )
    )
    # Run the distinct count separately so it shuffles two columns, not every counter per record.
    distinct_counts = signals_with_delay.groupBy("slot_start").agg(
        F.count_distinct("record_id").alias("n_records")
    )
    percentiles = {"median_delay_s": 50, "p99_delay_s": 99}
    delays = ranking.compute_exact_percentiles(
        signals_with_delay, ["slot_start"], "delay_s", percentiles
    )
    return (
        counts.join(distinct_counts, "slot_start")
        .join(delays, "slot_start", "left")
        .selectExpr(
            "slot_start",
            "n_rows",
            "n_rows - n_records AS n_repeats",
            *quality_checks,
            *percentiles,
        )
    )


def with_streak(user_days: DataFrame) -> DataFrame:
    """Add ``streak``, a group key for each run of a user's consecutive days (gaps and islands)."""
    day_rank = F.dense_rank().over(Window.partitionBy("user_id").orderBy("day"))
    return user_days.withColumn("streak", F.unix_date("day") - day_rank)


def compute_user_coverage(sightings: DataFrame) -> DataFrame:
    """Compute each user's observation frequency, time span and gaps between observations."""
    records = sightings.select("record_id", "user_id", "ts")
    deduplicated = cleaning.deduplicate_in_slices(records, timeline.plan_cuts(records))
    gap_step = WindowStep(
        "gap_s",
        "ts",
        f"(unix_micros(ts) - unix_micros(before.ts)) / {clock.MICROS_PER_SECOND}",
    )
    gaps = timeline.apply_steps(
        deduplicated.drop("record_id", "has_rivals"), [gap_step], store=True
    )
    daily_stats = gaps.groupBy("user_id", clock.day("ts").alias("day")).agg(
        F.count("*").alias("n_times"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), clock.hour("ts"))).alias(
            "hour_bits"
        ),
        F.max("gap_s").alias("max_gap_s"),
    )
    user_stats = (
        with_streak(daily_stats)
        .withColumn(
            "streak_days", F.count("*").over(Window.partitionBy("user_id", "streak"))
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_times").alias("n_times"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count("*").alias("n_days"),
            F.sum(F.bit_count("hour_bits")).alias("n_hours"),
            F.max("streak_days").alias("longest_streak_days"),
            F.max("max_gap_s").alias("max_gap_s"),
        )
    )
    # The built-in median collects a user's gaps in one task, so avoid it for skewed (split) users.
    percentiles = {"median_gap_s": 50}
    medians = ranking.compute_exact_percentiles(
        gaps.where("is_split"), ["user_id"], "gap_s", percentiles, True
    ).union(gaps.where("NOT is_split").groupBy("user_id").agg(F.median("gap_s")))
    joined = user_stats.join(medians, "user_id", "left")
    return joined.select(*user_stats.columns[:-1], "median_gap_s", "max_gap_s")


def detect_cell_outages(
    signals: DataFrame,
    cells: DataFrame,
    min_silence_s: int = 3 * clock.SECONDS_PER_HOUR,
    min_users: int = 3,
    max_delay_s: int = 7 * clock.SECONDS_PER_DAY,
) -> DataFrame:
    """Find long traffic gaps in cells that served at least ``min_users`` at that time a day earlier.

    Records received before their event time, or more than ``max_delay_s`` after it, are treated as
    clock errors and ignored.
    """
    records = (
        signals.where(
            clock.micros_between("ts", "received_ts").between(
                0, max_delay_s * clock.MICROS_PER_SECOND
            )
        )
        .join(cells, "cell_id", "left_semi")
        .withColumn("slot", clock.slot_no("ts", min_silence_s))
    )
    # A qualifying gap cannot fit inside one slot, so each slot's first and last timestamps suffice.
    slot_window = Window.partitionBy("cell_id").orderBy("slot")
    traffic_gaps = (
        records.groupBy("cell_id", "slot")
        .agg(F.min("ts").alias("silent_until"), F.max("ts").alias("last_ts"))
        .select(
            "cell_id",
            F.lag("last_ts").over(slot_window).alias("silent_from"),
            "silent_until",
        )
        .where(
            clock.micros_between("silent_from", "silent_until")
            >= min_silence_s * clock.MICROS_PER_SECOND
        )
    )
    start, end = (
        clock.add_seconds(name, -clock.SECONDS_PER_DAY)
        for name in ("silent_from", "silent_until")
    )
    return (
        materialize(traffic_gaps)
        .withColumn(
            "slot", F.explode(clock.slot_indices_between(start, end, min_silence_s))
        )
        .join(records, ["cell_id", "slot"])
        .where((F.col("ts") > start) & (F.col("ts") < end))
        .groupBy("cell_id", "silent_from", "silent_until")
        .agg(F.count_distinct("user_id").alias("users_day_before"))
        .where(F.col("users_day_before") >= min_users)
    )
