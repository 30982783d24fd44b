"""Per-cell signalling load for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.functions.columns import assign
from cellwake.operators import shuffles, timeline
from cellwake.sources.workspace import materialize


def _find_busiest_windows(records: DataFrame, window_s: int) -> DataFrame:
    """Return ``n_records`` and the busiest window's start and record count per cell and day.

    As the window start slides forward, a record enters ``window_s`` before its timestamp and leaves
    after it. The running total of these deltas is computed within time slices and then offset by
    the totals of earlier slices, so a hot cell is split in the same way as a high-volume device.
    """
    deltas = records.withColumn(
        "entering", clock.add_seconds("ts", -window_s)
    ).selectExpr("cell_id AS user_id", "stack(2, entering, 1, ts, -1) AS (ts, change)")
    sliced = timeline.with_slices(deltas).withColumnRenamed("user_id", "cell_id")
    block_keys = ["cell_id", "slice_no", "day"]
    with_day = sliced.withColumn("day", clock.day("ts"))
    deltas_by_ts = (
        with_day.repartition(shuffles.estimate_task_count(records, 4), *block_keys)
        .groupBy(*block_keys, "ts")
        .agg(
            F.sum("change").alias("change"), F.expr("count_if(change < 0) AS n_records")
        )
    )
    block_running_total = (
        f"sum(change) OVER (PARTITION BY {', '.join(block_keys)} ORDER BY ts) - change"
    )
    block_stats = (
        assign(deltas_by_ts, load=block_running_total)
        .groupBy(*block_keys)
        .agg(
            F.sum("change").alias("change"),
            F.sum("n_records").alias("n_records"),
            F.expr("min(if(n_records > 0, struct(-load AS lack, ts), NULL)) AS peak"),
        )
    )
    block_offset = (
        "sum(change) OVER (PARTITION BY cell_id ORDER BY slice_no, day) - change"
    )
    return (
        assign(
            block_stats, peak=f"struct(peak.lack - ({block_offset}) AS lack, peak.ts)"
        )
        .where("n_records > 0")
        .groupBy("cell_id", "day")
        .agg(F.sum("n_records").alias("n_records"), F.min("peak").alias("peak"))
        .selectExpr(
            "* EXCEPT (peak)", "peak.ts AS busy_from", "-peak.lack AS busy_records"
        )
    )


def find_busy_hours(
    signals: DataFrame, cells: DataFrame, window_s: int = clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Find each registered cell's busiest window per day, with its record and distinct user counts.

    Every record counts once, whether or not it passes cleaning, and starts a candidate window that
    may extend past midnight. Ties go to the earliest window.
    """
    valid_signals = signals.where("ts IS NOT NULL").join(cells, "cell_id", "left_semi")
    # Nearly all rows are unique, so map-side aggregation would only buffer whole input splits.
    records = valid_signals.select("record_id", "cell_id", "ts", "user_id")
    records = records.repartition(
        shuffles.estimate_task_count(signals, 2), *records.columns
    )
    records = materialize(records.distinct().drop("record_id"))
    windows = materialize(_find_busiest_windows(records, window_s))
    window_end = clock.add_seconds("busy_from", window_s)
    return (
        windows.withColumn(
            "tile",
            F.explode(clock.slot_indices_between("busy_from", window_end, window_s)),
        )
        .join(
            records.withColumn("tile", clock.slot_no("ts", window_s)),
            ["cell_id", "tile"],
        )
        .where((F.col("busy_from") <= F.col("ts")) & (F.col("ts") < window_end))
        .groupBy(*windows.columns)
        .agg(F.count_distinct("user_id").alias("busy_users"))
    )
