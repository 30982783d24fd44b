"""Joins that Spark has no skew-safe operator for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.sources.workspace import materialize

ROWS_PER_BLOCK = 2000
ZONES_PER_BLOCK = 250

_BLOCK_COLUMNS = ("left_block", "right_block")


def join_nearest_in_time(
    left: DataFrame, right: DataFrame, id_col: str, tolerance_s: int, time: str = "ts"
) -> DataFrame:
    """As-of join each ``left`` row to the same user's ``right`` row that is nearest in time.

    Adds ``nearest``, a struct of the matched columns, or null if no row is within the tolerance.
    ``right`` has ``user_id``, ``ts`` and ``id_col``; ties go to the lowest ``id_col``. Both sides
    are unioned and sorted within short time buckets, so the work is linear however dense a user's
    records are. If ``left`` has a ``slice_no`` column, each bucket is also partitioned by slice.
    """
    fields = [
        id_col,
        *(name for name in right.columns if name not in ("user_id", id_col)),
    ]
    bucket_s = 4 * tolerance_s
    bounds = clock.add_seconds("ts", -tolerance_s), clock.add_seconds("ts", tolerance_s)
    right_bucketed = (
        right.groupBy("user_id", "ts")
        .agg(F.min(F.struct(*fields)).alias("mark"))
        .withColumn("tile", F.explode(clock.slot_indices_between(*bounds, bucket_s)))
        .withColumnRenamed("ts", time)
    )
    left_bucketed = left.withColumn("tile", clock.slot_no(time, bucket_s))
    partition_keys = ["user_id", "tile"]
    if "slice_no" in left.columns:
        right_bucketed = right_bucketed.join(
            left_bucketed.select(*partition_keys, "slice_no").distinct(), partition_keys
        )
        partition_keys.append("slice_no")

    def forward_fill(sort_order: Column) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(sort_order, F.col("mark").isNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.last("mark", ignorenulls=True).over(window)

    def build_candidate(name: str) -> Column:
        gap = F.abs(clock.micros_between(time, f"{name}.ts"))
        candidate = F.struct(gap.alias("gap"), F.col(name).alias("mark"))
        return F.when(gap <= tolerance_s * clock.MICROS_PER_SECOND, candidate)

    return (
        left_bucketed.unionByName(right_bucketed, allowMissingColumns=True)
        .withColumns(
            {"earlier": forward_fill(F.asc(time)), "later": forward_fill(F.desc(time))}
        )
        .where("mark IS NULL")
        .select(
            *left.columns,
            F.least(build_candidate("earlier"), build_candidate("later"))["mark"].alias(
                "nearest"
            ),
        )
    )


def _build_salt_columns(
    n_own: Column, n_other: Column, own_col: str, other_col: str, by: list[str]
) -> list[Column]:
    """Hash each row to one block on its own side and replicate it for every block on the other."""
    return [
        F.pmod(F.xxhash64(*by), n_own).alias(own_col),
        F.explode(F.sequence(F.lit(0), n_other - 1)).alias(other_col),
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    Adaptive query execution splits partitions with large input, but not those with large output.
    Here both sides of a skewed key are salted into blocks, and each pair of blocks becomes a
    separate join key. Each input is read twice.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("is_left")).union(
        right.select(*on, F.lit(False))
    )
    skewed_keys = materialize(
        tagged_keys.groupBy(*on)
        .agg(
            F.ceil(F.count_if("is_left") / block_rows).alias("n_left"),
            F.ceil(F.count_if(~F.col("is_left")) / block_rows).alias("n_right"),
        )
        .where("n_left * n_right > 1")
    )
    n_left, n_right = (F.coalesce(name, F.lit(1)) for name in ("n_left", "n_right"))
    left = left.join(skewed_keys, list(on), "left").select(
        *left.columns,
        *_build_salt_columns(n_left, n_right, *_BLOCK_COLUMNS, by=left.columns),
    )
    right = right.join(skewed_keys, list(on), "left").select(
        *right.columns,
        *_build_salt_columns(
            n_right, n_left, *reversed(_BLOCK_COLUMNS), by=right.columns
        ),
    )
    # Size estimates ignore the replicated rows, so force a sort-merge join to prevent a broadcast.
    return left.join(right.hint("merge"), [*on, *_BLOCK_COLUMNS]).drop(*_BLOCK_COLUMNS)


def cross_join_zones(
    left: DataFrame, right: DataFrame, block_zones: int = ZONES_PER_BLOCK
) -> DataFrame:
    """Cross join two zone tables block by block, for results that need a full zone-by-zone matrix.

    Both inputs have one row per zone, so the output size depends on zone count, not traffic volume.
    """
    n_left, n_right = (F.lit(side.count() // block_zones + 1) for side in (left, right))
    left = left.select(
        "*", *_build_salt_columns(n_left, n_right, *_BLOCK_COLUMNS, by=left.columns)
    )
    right = right.select(
        "*",
        *_build_salt_columns(
            n_right, n_left, *reversed(_BLOCK_COLUMNS), by=right.columns
        ),
    )
    return left.join(right.hint("merge"), list(_BLOCK_COLUMNS)).drop(*_BLOCK_COLUMNS)
