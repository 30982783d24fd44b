"""Network diagnostics from traffic: cell position estimates and ping-pong handovers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import geo
from cellwake.operators import cleaning, flows, timeline
from cellwake.settings import DEFAULT_THRESHOLDS, Thresholds


def estimate_positions(
    signals: DataFrame,
    cells: DataFrame,
    max_gap_s: int = 120,
    min_neighbours: int = 5,
    tolerance_m: float = 5000.0,
) -> DataFrame:
    """Estimate each observed cell's position as the weighted median of its handover neighbours.

    Neighbours are weighted by handover count. ``spread_m`` is their median distance from the
    estimate, and ``offset_m`` is the distance from the estimate to the registered position.
    ``status`` is the first match of: ``scattered`` (the spread exceeds the tolerance, as for
    placeholder cells), ``unlocated`` (no registered position), ``thin`` (fewer than
    ``min_neighbours``, too few to validate the register), ``misplaced`` or ``ok``. The estimate is
    null if no neighbour has a known position.
    """
    records = cleaning.deduplicate_in_slices(
        cleaning.drop_invalid(signals), timeline.plan_cuts(signals)
    )
    positions = cells.select("cell_id", "lon", "lat").dropna()
    bidirectional_expr = (
        "stack(2, cell_id, previous.cell_id, previous.cell_id, cell_id)"
    )
    cell_window = Window.partitionBy("cell_id")
    status = (
        F.when(F.col("spread_m") > tolerance_m, "scattered")
        .when(F.isnull("lon"), "unlocated")
        .when(F.col("n_neighbours") < min_neighbours, "thin")
        .when(F.col("offset_m") > tolerance_m, "misplaced")
        .otherwise("ok")
    )

    def weighted_median(value: Column) -> Column:
        return F.percentile(value, 0.5, F.col("n_switches"))

    return (
        flows.moves(records, "cell_id", max_gap_s)
        .selectExpr(f"{bidirectional_expr} AS (cell_id, neighbour)")
        .groupBy("cell_id", "neighbour")
        .agg(F.count("*").alias("n_switches"))
        .join(positions.withColumnRenamed("cell_id", "neighbour"), "neighbour")
        .withColumns(
            {
                f"est_{axis}": weighted_median(F.col(axis)).over(cell_window)
                for axis in ("lon", "lat")
            }
        )
        .groupBy("cell_id", "est_lon", "est_lat")
        .agg(
            F.count("*").alias("n_neighbours"),
            weighted_median(geo.distance_m("lon", "lat", "est_lon", "est_lat")).alias(
                "spread_m"
            ),
        )
        .join(
            cleaning.drop_invalid(signals).select("cell_id").distinct(),
            "cell_id",
            "right",
        )
        .fillna({"n_neighbours": 0})
        .join(positions, "cell_id", "left")
        .withColumn("offset_m", geo.distance_m("lon", "lat", "est_lon", "est_lat"))
        .withColumn("status", status)
        .drop("lon", "lat")
    )


def count_ping_pong_pairs(
    raw_points: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the ping-pong handovers that cleaning removes, by serving cell and transient cell."""
    drift_rule, ping_pong_rule = cleaning.build_noise_rules(thresholds)
    serving_cell_expr = f"if({ping_pong_rule.value}, before.cell_id, NULL)"
    serving_cell_step = replace(
        ping_pong_rule, name="serving_cell", value=serving_cell_expr, drops=False
    )
    return (
        timeline.apply_steps(raw_points, [drift_rule, serving_cell_step])
        .where("serving_cell IS NOT NULL")
        .groupBy("serving_cell", F.col("cell_id").alias("other_cell"))
        .agg(
            F.count("*").alias("n_bounces"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
