"""Change point detection for lasting shifts in cell load, which distort comparisons over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.settings import Period


def compute_hourly_loads(
    signals: DataFrame, cells: DataFrame, period: Period
) -> DataFrame:
    """Count distinct users (``n_users``) per registered cell and hour (``slot_start``) of a period."""
    start = clock.start_of_day(period.first_day)
    end = clock.add_seconds(clock.start_of_day(period.last_day), clock.SECONDS_PER_DAY)
    user_counts = (
        signals.where((F.col("ts") >= start) & (F.col("ts") < end))
        .groupBy(
            "cell_id", clock.slot_no("ts", clock.SECONDS_PER_HOUR).alias("hour_no")
        )
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    hours = F.explode(
        clock.slot_indices_between(
            start, clock.add_seconds(end, -1), clock.SECONDS_PER_HOUR
        )
    )
    slot_start = F.timestamp_seconds(F.col("hour_no") * clock.SECONDS_PER_HOUR).alias(
        "slot_start"
    )
    return (
        cells.select("cell_id", hours.alias("hour_no"))
        .join(user_counts, ["cell_id", "hour_no"], "left")
        .select("cell_id", slot_start, F.expr("coalesce(n_users, 0) AS n_users"))
    )


def segment_loads(
    loads: DataFrame, min_hours: int = 24, penalty: float = 5.0
) -> DataFrame:
    """Split each cell's :func:`compute_hourly_loads` series into optimal constant-mean segments.

    An hour's residual is the square root of its load, which stabilises the variance of counts,
    minus the cell's mean for that hour of the day on weekdays or at weekends. The change points
    minimise ``cost``: the residuals' squared deviations from their segment means, plus ``penalty``
    per change point. Segments last at least ``min_hours``, from ``from_ts`` up to ``until_ts``.

    A cell's series has one value per hour, so its size does not depend on the number of records.
    """
    by_cell = Window.partitionBy("cell_id")
    sqrt_load = F.sqrt("n_users")
    seasonal_window = Window.partitionBy(
        "cell_id", clock.hour("slot_start"), clock.is_weekday("slot_start")
    )

    @F.pandas_udf("array<int>")
    def assign_segments(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: find_optimal_segments(values, min_hours, penalty)
        )

    return (
        loads.repartition("cell_id")
        .withColumn("residual", sqrt_load - F.avg(sqrt_load).over(seasonal_window))
        .groupBy("cell_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(slot_start, n_users, residual))) AS hour"
            )
        )
        .withColumn("segment", assign_segments.asNondeterministic()("hour.residual"))
        .selectExpr("cell_id", "inline(arrays_zip(hour, segment))")
        .groupBy("cell_id", "segment")
        .agg(
            F.min("hour.slot_start").alias("from_ts"),
            clock.add_seconds(F.max("hour.slot_start"), clock.SECONDS_PER_HOUR).alias(
                "until_ts"
            ),
            F.avg("hour.n_users").alias("mean_users"),
            F.avg("hour.residual").alias("mean_residual"),
            F.expr("var_pop(hour.residual) * count(*) AS cost"),
        )
        .withColumn("cost", F.sum(F.col("cost") + penalty).over(by_cell) - penalty)
        .drop("segment")
    )


def find_optimal_segments(
    values: np.ndarray, min_size: int, penalty: float
) -> np.ndarray:
    """Return the start index of each value's optimal segment, using PELT (Killick et al. 2012).

    A candidate start that already costs more than a change point at the current position can never
    be optimal once that change point becomes admissible, ``min_size`` steps later. Pruning such
    candidates makes the search roughly linear if changes occur regularly.
    """
    size = len(values)
    prefix_sums = np.append(0, np.cumsum(values))
    # The sum of squares is the same for all segmentations, so it is omitted from the cost.
    min_cost = np.zeros(size + 1)
    last_start = np.zeros(size + 1, np.int32)
    starts = np.zeros(1, np.int64)
    dominated_at = np.full(size + 1, size)
    for end in range(min_size, size + 1):
        if end >= 2 * min_size:
            starts = np.append(
                starts[dominated_at[starts] > end - min_size], end - min_size
            )
        costs = min_cost[starts] - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (
            end - starts
        )
        best = costs.argmin()
        min_cost[end], last_start[end] = costs[best] + penalty, starts[best]
        dominated = starts[costs > min_cost[end]]
        dominated_at[dominated] = np.minimum(dominated_at[dominated], end)
    segments, end = np.zeros(size, np.int32), size
    while end:
        segments[last_start[end] : end] = last_start[end]
        end = last_start[end]
    return segments
