"""K-anonymity by Mondrian partitioning with median splits (LeFevre et al. 2006).

A group is split at the lower median of its widest measure that leaves enough users on both sides,
until no measure does. Large groups are split in parallel with aggregations, one level per
iteration, so no task ever holds a large group. Once a group is small enough, a single task
partitions it in memory by the same rule.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.functions.columns import assign
from cellwake.operators import register
from cellwake.sources.workspace import ScratchSpace, materialize

# A group is small if its size is at most the number of rows per core, clamped to these limits.
MIN_TASK_ROWS, MAX_TASK_ROWS = 2000, 200_000
# Accuracy of percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_COORDINATE_COLUMNS = ("origin_lon", "origin_lat", "dest_lon", "dest_lat")


@dataclass(frozen=True)
class GeneralisedTrips:
    """K-anonymised trips and their audit table.

    ``release`` has one row per group, with its counts and the range of each measure.
    ``audit`` has one row per trip, with its user and its group's row, and must not be published.
    """

    release: DataFrame
    audit: DataFrame


def generalise_trips(
    trips: DataFrame,
    cells: DataFrame,
    k: int,
    unit_degrees: float = 0.01,
    unit_s: int = clock.SECONDS_PER_HOUR,
) -> GeneralisedTrips:
    """Group trips by similar endpoints and departure times, with at least ``k`` users per group.

    Generalising a coordinate by ``unit_degrees`` counts as the same information loss as
    generalising the time by ``unit_s``. With fewer than ``k`` users in total, nothing is released.
    The groups are verified before they are returned.
    """
    trips = register.with_positions(trips, cells, "origin", "dest")
    trips = trips.select(
        "user_id", *_COORDINATE_COLUMNS, F.unix_micros("depart_ts").alias("depart")
    )
    units = {
        **dict.fromkeys(_COORDINATE_COLUMNS, unit_degrees),
        "depart": unit_s * clock.MICROS_PER_SECOND,
    }
    with ScratchSpace() as scratch:
        trips = scratch.table(trips)
        if trips.select("user_id").distinct().count() < k:
            trips = trips.where("false")
        members = mondrian_partition(trips, units, k).withColumn(
            "depart", F.timestamp_micros("depart")
        )
        groups = members.groupBy("group").agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("user_id").alias("n_users"),
            *(
                F.expr(f"{agg}({name}) AS {name}_{agg}")
                for name in units
                for agg in ("min", "max")
            ),
        )
        groups = materialize(
            groups.select(F.monotonically_increasing_id().alias("group_id"), "*")
        )
        verify_k_anonymity(groups, trips.count(), k)
    release = groups.drop("group")
    audit = members.selectExpr("user_id", "depart AS depart_ts", "group").join(
        groups, "group"
    )
    return GeneralisedTrips(release, audit.drop("group"))


def verify_k_anonymity(groups: DataFrame, n_trips: int, k: int) -> None:
    """Raise unless every group has at least ``k`` users and the trip counts sum to ``n_trips``."""
    checks = f"count_if(n_users < {k})", "coalesce(sum(n_trips), 0)"
    n_violations, n_grouped = groups.selectExpr(*checks).first()
    if n_violations or n_grouped != n_trips:
        raise RuntimeError(
            f"{n_violations} groups have under {k} users, and {n_grouped} of {n_trips} trips a group"
        )


def mondrian_partition(df: DataFrame, units: Mapping[str, float], k: int) -> DataFrame:
    """Add a ``group`` column that assigns each row to its Mondrian partition.

    ``df`` must be materialized and have ``user_id`` and the non-null measures named in ``units``.
    A measure's width is its range divided by its unit, with ties broken by the order of ``units``.
    Rows that equal a median go to the lower side.
    """
    rows_per_core = df.count() // df.sparkSession.sparkContext.defaultParallelism
    task_rows = min(max(rows_per_core, MIN_TASK_ROWS), MAX_TASK_ROWS)
    scales = np.array(list(units.values()))
    final_dfs = []
    small_dfs = []
    df = df.withColumn("part", F.lit(0).cast("long"))

    def assign_group_numbers(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf[list(units)].to_numpy(np.float64)
        return pdf.assign(
            number=_partition_in_memory(values, pdf["user_id"].to_numpy(), scales, k)
        )

    with ScratchSpace() as scratch:
        while True:
            large_parts = scratch.table(
                _summarise_partitions(df, units).where(F.col("n_rows") > task_rows)
            )
            small_dfs.append(scratch.table(df.join(large_parts, "part", "left_anti")))
            if large_parts.isEmpty():
                break
            with_stats = df.join(large_parts, "part").withColumn(
                "values", _values(units)
            )
            with_stats = with_stats.join(
                scratch.table(_compute_medians(with_stats)), "part"
            )
            splits = scratch.table(_choose_splits(with_stats, k, scratch))
            if splits.count() < large_parts.count():
                unsplittable = with_stats.join(splits, "part", "left_anti").select(
                    *df.columns
                )
                final_dfs.append(
                    scratch.table(unsplittable.withColumn("number", F.lit(0)))
                )
            child_part = F.expr("xxhash64(part, values[measure] <= medians[measure])")
            split_rows = with_stats.join(splits, "part").withColumn("part", child_part)
            df = scratch.replace(df, split_rows.select(*df.columns))
        small_rows = reduce(DataFrame.unionByName, small_dfs)
        numbered = small_rows.groupBy("part").applyInPandas(
            assign_group_numbers, small_rows.withColumn("number", F.lit(0)).schema
        )
        grouped = reduce(DataFrame.unionByName, final_dfs, numbered)
        return materialize(
            grouped.selectExpr("* EXCEPT (part, number)", "(part, number) AS group")
        )


def _values(units: Mapping[str, float]) -> Column:
    return F.array(*(F.col(name).cast("double") for name in units))


def _summarise_partitions(df: DataFrame, units: Mapping[str, float]) -> DataFrame:
    """Compute each partition's ``n_rows``, measure ``widths`` and median bounds (``brackets``)."""
    quantiles = [0.5 - 2 / SKETCH_ACCURACY, 0.5 + 2 / SKETCH_ACCURACY]
    brackets = (F.percentile_approx(name, quantiles, SKETCH_ACCURACY) for name in units)
    widths = ((F.max(name) - F.min(name)) / unit for name, unit in units.items())
    return df.groupBy("part").agg(
        F.count("*").alias("n_rows"),
        F.array(*(bracket.cast("array<double>") for bracket in brackets)).alias(
            "brackets"
        ),
        F.array(*widths).alias("widths"),
    )


def _compute_medians(df: DataFrame) -> DataFrame:
    """Compute each partition's exact lower ``medians``, sorting only values within ``brackets``."""
    clamped = F.expr(
        "least(greatest(value, brackets[measure][0]), brackets[measure][1]) AS value"
    )
    counts = (
        df.select("*", F.posexplode("values").alias("measure", "value"))
        .groupBy("part", "n_rows", "measure", clamped)
        .count()
    )
    return (
        assign(
            counts,
            n_up_to="sum(count) OVER (PARTITION BY part, measure ORDER BY value)",
        )
        .where("2 * n_up_to >= n_rows AND 2 * (n_up_to - count) < n_rows")
        .groupBy("part")
        .agg(
            F.expr("sort_array(collect_list(struct(measure, value))).value AS medians")
        )
    )


def _choose_splits(df: DataFrame, k: int, scratch: ScratchSpace) -> DataFrame:
    """Pick each partition's widest ``measure`` whose median leaves ``k`` or more users per side.

    Users are hashed into a 64-bit bitmap, whose bit count is a lower bound on the distinct users
    and avoids shuffling user IDs. Only sides with a bound below ``k`` get an exact distinct count.
    """
    side_keys = ["part", "measure", "width", "is_high"]
    sides = assign(
        df.select("*", F.posexplode("values").alias("measure", "value")),
        width="widths[measure]",
        is_high="value > medians[measure]",
    )
    lower_bound = F.expr(
        "bit_count(bit_or(shiftleft(1L, hash(user_id) & 63))) AS n_users"
    )
    user_counts = scratch.table(sides.groupBy(*side_keys).agg(lower_bound))
    inconclusive = user_counts.where(F.col("n_users") < k)
    if not inconclusive.isEmpty():
        to_recount = sides.join(inconclusive, side_keys, "left_semi").groupBy(
            *side_keys
        )
        user_counts = user_counts.union(to_recount.agg(F.count_distinct("user_id")))
    return (
        user_counts.where(F.col("n_users") >= k)
        .groupBy("part", "measure", "width")
        .count()
        .where("count = 2")
        .groupBy("part")
        .agg(F.expr("min(struct(-width, measure)).measure AS measure"))
    )


def _partition_in_memory(
    values: np.ndarray, users: np.ndarray, units: np.ndarray, k: int
) -> np.ndarray:
    """Run Mondrian partitioning in memory and return each row's group number."""
    group_numbers = np.zeros(len(users), np.int32)
    pending = [np.arange(len(users))]
    while pending:
        group = pending.pop()
        sorted_values = np.sort(values[group], axis=0)
        for measure in np.argsort(
            (sorted_values[0] - sorted_values[-1]) / units, kind="stable"
        ):
            is_low = (
                values[group, measure] <= sorted_values[(len(group) - 1) // 2, measure]
            )
            sides = group[is_low], group[~is_low]
            if all(len(set(users[side].tolist())) >= k for side in sides):
                pending += sides
                break
        else:
            group_numbers[group] = group[0]
    return group_numbers
