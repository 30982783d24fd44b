"""Remove nested and repeated ping-pong handovers that a single cleaning pass misses.

Each pass works on *pieces*: runs of points in one cell within one time slice. It finds the points
before and after each run within the slice, then resolves runs at slice boundaries using two rows
per slice. This keeps a high-volume device spread across tasks, however short its burst is.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.functions.columns import assign
from cellwake.operators import cleaning, shuffles, timeline
from cellwake.settings import DEFAULT_THRESHOLDS
from cellwake.sources.workspace import ScratchSpace, materialize

_SLICE_KEY = ["user_id", *timeline.SLICE_COLUMNS]


def _with_piece_start(points: DataFrame) -> DataFrame:
    """Add ``start_ts``, the timestamp of the first point in each point's piece."""
    window = f"({timeline.SLICE_WINDOW})"
    flagged = assign(
        timeline.with_slices(points), goes_on=f"cell_id <=> lag(cell_id) OVER {window}"
    )
    return assign(flagged, start_ts=f"max(if(goes_on, NULL, ts)) OVER {window}")


def _filter_candidate_pieces(points: DataFrame, max_span_s: int) -> DataFrame:
    """Aggregate points into pieces and keep those that could be dropped or are adjacent to one."""
    pieces = points.groupBy(*_SLICE_KEY, "start_ts", "cell_id").agg(
        F.max("ts").alias("end_ts")
    )
    over_slice = f"OVER (PARTITION BY {', '.join(_SLICE_KEY)} ORDER BY start_ts)"
    exceeds_span = (
        f"unix_micros({later}) - unix_micros({earlier}) > {max_span_s * clock.MICROS_PER_SECOND}"
        for earlier, later in [
            (f"lag(start_ts) {over_slice}", "start_ts"),
            (f"lag(end_ts) {over_slice}", f"lead(start_ts) {over_slice}"),
            ("end_ts", f"lead(end_ts) {over_slice}"),
        ]
    )
    return (
        assign(pieces, is_calm=" AND ".join(exceeds_span))
        .where("is_calm IS NOT TRUE")
        .drop("is_calm")
    )


def _with_neighbours(pieces: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Fill null ``before`` and ``after`` values with the nearest points in a different cell."""
    for name, ts_col, direction in [
        ("before", "end_ts", "ASC"),
        ("after", "start_ts", "DESC"),
    ]:
        window = (
            f"PARTITION BY {', '.join(partition_cols)} ORDER BY start_ts {direction}"
        )
        pieces = assign(
            pieces, adjacent=f"lag(struct({ts_col} AS ts, cell_id)) OVER ({window})"
        )
        neighbour = f"coalesce({name}, if(adjacent.cell_id != cell_id, adjacent, NULL))"
        pieces = assign(
            pieces,
            **{
                name: f"last({neighbour}, true) OVER ({window} ROWS UNBOUNDED PRECEDING)"
            },
        )
    return pieces.drop("adjacent")


def _flag_bounces(pieces: DataFrame, max_span_s: int) -> DataFrame:
    """Add ``bounces``: whether the run's neighbours share a cell and are within ``max_span_s``."""
    is_bounce = f"coalesce({cleaning.ping_pong(max_span_s).value}, false)"
    null_point = "CAST(NULL AS STRUCT<ts: TIMESTAMP, cell_id: BIGINT>)"
    within_slices = _with_neighbours(
        assign(pieces, before=null_point, after=null_point), _SLICE_KEY
    )
    within_slices = assign(
        within_slices, is_first="before IS NULL", is_last="after IS NULL"
    )
    run_key = [*_SLICE_KEY, "cell_id", "is_first", "is_last"]
    boundary_runs = (
        within_slices.where("is_split AND (is_first OR is_last)")
        .groupBy(*run_key, "before", "after")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
    )
    boundary_flags = _with_neighbours(boundary_runs, ["user_id"]).selectExpr(
        *run_key, f"{is_bounce} AS bounces"
    )
    bounce_flag = f"coalesce(bounces, {is_bounce}) AS bounces"
    return within_slices.join(boundary_flags, run_key, "left").selectExpr(
        *pieces.columns, bounce_flag
    )


def find_oscillations(
    points: DataFrame, max_span_s: int = DEFAULT_THRESHOLDS.max_span_s
) -> DataFrame:
    """Return the points dropped by repeated ping-pong passes, with the pass number as ``round_no``.

    A pass drops every same-cell run whose two neighbouring points share a cell and are at most
    ``max_span_s`` apart. The next pass processes only the remaining candidate pieces of users who
    just had a piece dropped. ``points`` is read twice and should be materialized.
    """
    points, dropped = _with_piece_start(points), []
    with ScratchSpace() as scratch:
        active = scratch.table(_filter_candidate_pieces(points, max_span_s))
        for round_no in count(1):
            flagged = scratch.table(_flag_bounces(active, max_span_s))
            bounces = flagged.where("bounces").select(
                "user_id", "start_ts", F.lit(round_no).alias("round_no")
            )
            dropped.append(bounces)
            if bounces.isEmpty():
                break
            active = (
                flagged.where("NOT bounces")
                .drop("bounces")
                .join(bounces, "user_id", "left_semi")
            )
        pieces = materialize(reduce(DataFrame.union, dropped))
    columns = ["record_id", "user_id", "ts", "cell_id", "round_no"]
    piece_key = ["user_id", "start_ts"]
    return (
        shuffles.candidates(points, pieces, piece_key)
        .join(pieces, piece_key)
        .select(*columns)
    )
