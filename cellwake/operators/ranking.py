"""Running totals and exact percentiles for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.sources.workspace import materialize

BLOCKS_PER_LOG_UNIT = 256


def running_total(
    df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str], amount: str
) -> DataFrame:
    """Add the cumulative sum of ``amount`` as ``running_total`` and its total as ``group_total``.

    ``block`` must split each group into contiguous ranges of ``order``. Each block is summed in its
    own window partition, then offset by the total of the preceding blocks. ``keys`` must not be null.
    """
    df = materialize(df.withColumn("block", block))
    group_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*keys, "block")
        .agg(F.sum(amount).alias("subtotal"))
        .select(
            *keys,
            "block",
            (
                F.sum("subtotal").over(group_window.orderBy("block"))
                - F.col("subtotal")
            ).alias("offset"),
            F.sum("subtotal").over(group_window).alias("group_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(offsets, [*keys, "block"])
        .withColumn(
            "running_total", F.col("offset") + F.sum(amount).over(cumulative_window)
        )
        .drop("block", "offset")
    )


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    interpolate: bool = False,
) -> DataFrame:
    """Compute exact percentiles of ``value_col`` per group, ignoring nulls.

    ``percentiles`` maps output column names to percentages. Uses the nearest-rank method, or linear
    interpolation between the sorted values if ``interpolate`` is set. Unlike Spark's built-in exact
    percentiles, this does not hold a group's distinct values in the memory of a single task.
    """
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"))
    )
    log_bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * BLOCKS_PER_LOG_UNIT
    )
    ranked = running_total(counts, keys, log_bucket, [value_col], "n")

    def value_at_rank(rank_expr: str) -> Column:
        return F.min(
            F.when(F.col("running_total") >= F.expr(rank_expr), F.col(value_col))
        )

    def percentile(pct: int) -> Column:
        if not interpolate:
            return value_at_rank(f"(group_total * {pct} + 99) div 100")
        scaled_index = f"(group_total - 1) * {pct}"
        lower = value_at_rank(f"{scaled_index} div 100 + 1")
        upper = value_at_rank(f"({scaled_index} + 99) div 100 + 1")
        return lower + (upper - lower) * F.max(F.expr(f"{scaled_index} % 100 / 100"))

    return ranked.groupBy(*keys).agg(
        *(percentile(p).alias(name) for name, p in percentiles.items())
    )
