"""Impute missing hours in sparse trajectories from each user's habits and nearest observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.functions.columns import assign
from cellwake.operators import shuffles
from cellwake.sources.workspace import materialize

# Vote weight of an observation for the hours of the day at an offset of 0, 1, 2... hours.
HABIT_WEIGHTS = (1.0, 0.5, 0.1)
# Weight multiplier for observations from the other day type (weekday vs. weekend).
OTHER_DAYS_WEIGHT = 0.1
# Half-life in hours of the previous or next observation's vote, relative to 1 for all habit votes.
HALF_LIFE_H = 1.0


def build_hourly_zones(points: DataFrame) -> DataFrame:
    """Return 24 hourly rows per active user-day, with each hour's modal ``observed_zone`` or null."""
    slot_start = clock.slot_start("ts").alias("slot_start")
    counts = materialize(points.groupBy("user_id", slot_start, "zone_id").count())
    observed = (
        counts.repartition(shuffles.estimate_task_count(counts, 4), "user_id")
        .groupBy("user_id", "slot_start")
        .agg(F.expr("min_by(zone_id, (-count, zone_id)) AS zone_id"))
    )
    zone_by_slot = F.map_from_entries(F.collect_list(F.struct("slot_start", "zone_id")))
    midnight = F.unix_seconds(clock.start_of_day("day"))
    hours = F.transform(
        F.lit(list(range(24))),
        lambda h: F.timestamp_seconds(midnight + h * clock.SECONDS_PER_HOUR),
    )
    return (
        observed.groupBy("user_id", clock.day("slot_start").alias("day"))
        .agg(zone_by_slot.alias("zone_at"))
        .withColumn("slot_start", F.explode(hours))
        .selectExpr("user_id", "slot_start", "zone_at[slot_start] AS observed_zone")
    )


def _compute_habit_votes(hours: DataFrame) -> DataFrame:
    """Compute each zone's ``vote`` per user, day type and hour, down-weighting sparse history."""
    offsets = range(1 - len(HABIT_WEIGHTS), len(HABIT_WEIGHTS))
    kernel_sql = ", ".join(
        f"({offset}, {same_day_type}, {HABIT_WEIGHTS[abs(offset)] * (1 if same_day_type else OTHER_DAYS_WEIGHT)}D)"
        for offset in offsets
        for same_day_type in (True, False)
    )
    votes = (
        hours.where("zone IS NOT NULL")
        .selectExpr("*", f"inline(array({kernel_sql})) AS (shift, is_same, vote)")
        .selectExpr(
            "user_id",
            "is_weekday = is_same AS is_weekday",
            "pmod(hour + shift, 24) AS hour",
            "zone",
            "vote",
        )
        .groupBy("user_id", "is_weekday", "hour", "zone")
        .agg(F.sum("vote").alias("vote"))
    )
    return assign(
        votes,
        vote="vote / (sum(vote) OVER (PARTITION BY user_id, is_weekday, hour) + 1)",
    )


def fill_gaps(
    hourly_zones: DataFrame, cells: DataFrame, is_held_out: Column
) -> DataFrame:
    """Add ``held_out`` and ``filled_zone`` to the output of :func:`build_hourly_zones`.

    Observed zones are kept unless ``is_held_out`` is true, which also masks them from the model.
    Other hours are imputed with the highest-voted zone. Users with no usable observations fall
    back to the zone with the most cells.
    """
    time_cols = {
        "is_weekday": clock.is_weekday("slot_start"),
        "hour": clock.hour("slot_start"),
    }
    hours = assign(
        hourly_zones.withColumns({"held_out": is_held_out, **time_cols}),
        zone="if(held_out, NULL, observed_zone)",
    )
    last_observation_expr = (
        "last(if(zone IS NULL, NULL, struct(zone, slot_start AS seen)), true)"
    )
    neighbour_exprs = (
        f"{last_observation_expr} OVER (PARTITION BY user_id ORDER BY slot_start {direction}"
        " ROWS UNBOUNDED PRECEDING)"
        for direction in ("ASC", "DESC")
    )
    hours = materialize(
        assign(hours, sightings=f"array_compact(array({', '.join(neighbour_exprs)}))")
    )
    # Each hourly row explodes into many vote rows, so size the tasks for that fan-out.
    n_tasks = shuffles.estimate_task_count(hours, 2 * len(HABIT_WEIGHTS))
    habit_keys = ["user_id", *time_cols]
    habits = (
        _compute_habit_votes(hours.repartition(n_tasks, "user_id"))
        .groupBy(*habit_keys)
        .agg(F.collect_list(F.struct("zone", "vote")).alias("habits"))
        .repartition(n_tasks, *habit_keys)
    )

    def compute_decayed_vote(observation: Column) -> Column:
        gap_h = (
            F.abs(clock.seconds_between("slot_start", observation["seen"]))
            / clock.SECONDS_PER_HOUR
        )
        vote = F.pow(0.5, gap_h / HALF_LIFE_H)
        return F.struct(observation["zone"].alias("zone"), vote.alias("vote"))

    votes = F.concat(
        F.transform("sightings", compute_decayed_vote), F.coalesce("habits", F.array())
    )
    slot_cols = [*hourly_zones.columns, "held_out", "zone", *time_cols]
    # Round the totals so that tie-breaking does not depend on floating-point summation order.
    estimates = (
        hours.repartition(n_tasks, *habit_keys)
        .join(habits.hint("merge"), habit_keys, "left")
        .select(
            *slot_cols,
            F.inline_outer(F.when(F.isnull("zone"), votes)).alias("choice", "vote"),
        )
        .groupBy(*slot_cols, "choice")
        .agg(F.round(F.sum("vote"), 12).alias("vote"))
        .groupBy(*slot_cols)
        .agg(F.expr("min_by(choice, (-vote, choice)) AS estimate"))
    )
    fallback_zone = F.lit(cells.agg(F.mode("zone_id", deterministic=True)).first()[0])
    filled_zone = F.coalesce("zone", "estimate", fallback_zone).alias("filled_zone")
    return estimates.select(*hourly_zones.columns, "held_out", filled_zone)
