"""Segment points into visits, stays and trips.

A visit is a run of a user's consecutive points in one cell, a stay is a long visit, and a trip
connects two stays. Stays do not overlap and have a minimum duration, so with the default thresholds
a user has at most 72 per day, regardless of how many records the device sends. This bound makes
per-user windows and arrays safe for any dataset derived from stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock, geo
from cellwake.functions.columns import assign
from cellwake.operators import cleaning, timeline
from cellwake.operators.timeline import WindowStep
from cellwake.settings import DEFAULT_THRESHOLDS, Thresholds

STAY_SCHEMA = (
    "user_id BIGINT, cell_id BIGINT, lon DOUBLE, lat DOUBLE, zone_id BIGINT, "
    "start_ts TIMESTAMP, end_ts TIMESTAMP, n_records BIGINT"
)
STAY_COLUMNS = (
    "user_id",
    "cell_id",
    "lon",
    "lat",
    "zone_id",
    "start_ts",
    "end_ts",
    "n_records",
)
PIECE_SCHEMA = f"{STAY_SCHEMA}, opens BOOLEAN, closes BOOLEAN"

_UNFINISHED_CONDITION = "is_split AND (is_pending OR opens IS NULL OR closes IS NULL)"
"""SQL predicate for pieces that may still be dropped or extended after merging within a slice."""


def dwell_micros() -> Column:
    """Return the duration of a visit or stay in whole microseconds."""
    return F.expr("unix_micros(end_ts) - unix_micros(start_ts)")


def _as_pieces(df: DataFrame) -> DataFrame:
    """Convert points or visits to pieces (partial visits) from ``ts`` to ``end_ts``.

    The boundary flags ``opens`` and ``closes`` are initialised to null, meaning unknown.
    """
    null_flags = dict.fromkeys(("opens", "closes"), "boolean(NULL)")
    if "start_ts" in df.columns:
        return assign(df.withColumnRenamed("start_ts", "ts"), **null_flags)
    return assign(df, end_ts="ts", n_records="1L", **null_flags)


def _as_visits(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    return pieces.withColumnRenamed("ts", "start_ts").selectExpr(
        *STAY_COLUMNS, *extra_cols
    )


def _merge_runs(
    pieces: DataFrame, order: str, is_full_window: str, max_gap_s: int
) -> DataFrame:
    """Merge the consecutive pieces of each visit into its first piece.

    ``opens`` and ``closes`` flag whether a piece starts or ends a visit. A flag stays null if the
    adjacent row is pending or lies outside the window, unless the SQL predicate ``is_full_window``
    is true.
    """
    resolved_cell = "if(is_pending, NULL, cell_id)"

    def build_boundary_expr(
        flag_col: str, offset_fn: str, ts_col: str, neighbour_ts_col: str
    ) -> str:
        gap = f"abs(unix_micros({offset_fn}({neighbour_ts_col}) OVER ({order})) - unix_micros({ts_col}))"
        is_boundary = f"{offset_fn}({resolved_cell}) OVER ({order}) != {resolved_cell} OR {gap} > {max_gap_s * clock.MICROS_PER_SECOND}"
        return f"coalesce({flag_col}, {is_boundary}, if({is_full_window}, true, NULL))"

    def build_last_piece_expr(col_name: str) -> str:
        return f"if(NOT closes, lead({col_name}) OVER ({order}), {col_name})"

    boundary_pieces = assign(
        pieces,
        opens=build_boundary_expr("opens", "lag", "ts", "end_ts"),
        closes=build_boundary_expr("closes", "lead", "end_ts", "ts"),
        n_so_far=f"sum(n_records) OVER ({order} ROWS UNBOUNDED PRECEDING)",
    ).where("opens IS NOT FALSE OR closes IS NOT FALSE")
    merged = assign(
        boundary_pieces,
        end_ts=build_last_piece_expr("end_ts"),
        closes=build_last_piece_expr("closes"),
        n_records=f"n_records + {build_last_piece_expr('n_so_far')} - n_so_far",
    )
    return merged.where("opens IS NOT FALSE")


def _merge_in_slices(
    df: DataFrame, max_gap_s: int, noise: Sequence[WindowStep] = ()
) -> DataFrame:
    """Run the first pass: filter noise and merge pieces using only the rows within each slice."""
    first_pass_df = timeline.run_first_pass(_as_pieces(df), noise)
    return _merge_runs(first_pass_df, timeline.SLICE_WINDOW, "NOT is_split", max_gap_s)


def _merge_across_slices(
    df: DataFrame, max_gap_s: int, noise: Sequence[WindowStep] = ()
) -> DataFrame:
    """Run the second pass: resolve and merge pieces. ``df`` must include all unfinished pieces."""
    return _merge_runs(
        timeline.run_second_pass(df, noise), timeline.USER_WINDOW, "true", max_gap_s
    )


def _stay_candidate_condition(min_dwell_s: int) -> str:
    """Return a SQL predicate for first-pass pieces that are stays or may become part of one."""
    return f"{_UNFINISHED_CONDITION} OR unix_micros(end_ts) - unix_micros(ts) >= {min_dwell_s * clock.MICROS_PER_SECOND}"


def visits(
    points: DataFrame,
    max_gap_s: int = DEFAULT_THRESHOLDS.max_gap_s,
    noise: Sequence[WindowStep] = (),
) -> DataFrame:
    """Sessionise points into visits, splitting on a cell change or a gap above ``max_gap_s``.

    Any ``noise`` steps are applied to the points first. A visit inherits the slice of its first
    point and the columns that these steps add to that point.
    """
    extra_cols = [
        col_name for col_name in timeline.SLICE_COLUMNS if col_name in points.columns
    ]
    extra_cols += [step.name for step in noise if not step.drops]
    pieces = _merge_in_slices(points, max_gap_s, noise)
    merged = _merge_across_slices(pieces.where(_UNFINISHED_CONDITION), max_gap_s, noise)
    return _as_visits(
        pieces.where(f"NOT ({_UNFINISHED_CONDITION})").unionByName(merged), *extra_cols
    )


def visit_counts(
    points: DataFrame,
    max_gap_s: int = DEFAULT_THRESHOLDS.max_gap_s,
    noise: Sequence[WindowStep] = (),
) -> DataFrame:
    """Count :func:`visits` per user and cell as ``n``, in a single scan of the points."""
    pieces = _merge_in_slices(points, max_gap_s, noise)
    partial_counts = timeline.count_resolved_rows(
        pieces, f"NOT ({_UNFINISHED_CONDITION})", ["cell_id"]
    )
    resolved = timeline.run_second_pass(
        partial_counts, noise, timeline.UNCOUNTED_WINDOW
    )
    flagged = assign(
        resolved, opens="is_counted OR opens", closes="is_counted OR closes"
    )
    merged = _merge_runs(flagged, timeline.UNCOUNTED_WINDOW, "true", max_gap_s)
    return merged.groupBy("user_id", "cell_id").agg(F.sum("n").alias("n"))


def stays(
    all_visits: DataFrame, min_dwell_s: int = DEFAULT_THRESHOLDS.min_dwell_s
) -> DataFrame:
    """Keep the visits that last at least ``min_dwell_s``."""
    return all_visits.where(dwell_micros() >= min_dwell_s * clock.MICROS_PER_SECOND)


def detect_stays(
    points: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    noise: Sequence[WindowStep] = (),
) -> DataFrame:
    """Compute ``stays(visits(points))`` in a single scan, with the result partitioned by user.

    Short visits are filtered out within each slice, so the second shuffle includes only the stays
    and a few pieces per slice boundary. ``points`` may also be visits built with a smaller gap.
    """
    pieces = _merge_in_slices(points, limits.max_gap_s, noise)
    candidates = pieces.where(_stay_candidate_condition(limits.min_dwell_s))
    merged = _merge_across_slices(candidates, limits.max_gap_s, noise)
    return stays(_as_visits(merged), limits.min_dwell_s)


def detect_stays_from_signals(
    signals: DataFrame, cells: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Clean raw records and detect stays, shuffling the records only once."""
    return detect_stays(
        cleaning.raw_points(signals, cells), limits, cleaning.build_noise_rules(limits)
    )


def build_open_ended_pieces(
    points: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    noise: Sequence[WindowStep] = (),
) -> DataFrame:
    """Summarise one time range, for jobs that process adjacent ranges separately.

    The result contains the stays inside each slice and the visits of any duration at its two
    boundaries. Use :func:`join_pieces` to merge the pieces of consecutive ranges.
    """
    split_points = assign(timeline.with_slices(points), is_split="true")
    pieces = _merge_in_slices(split_points, limits.max_gap_s, noise)
    candidates = pieces.where(_stay_candidate_condition(limits.min_dwell_s))
    return _as_visits(timeline.run_second_pass(candidates, noise), "opens", "closes")


def join_pieces(
    pieces: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Merge the output of :func:`build_open_ended_pieces` into visits.

    The result includes all stays and each user's last visit.
    """
    pieces = pieces.withColumnRenamed("start_ts", "ts")
    return _as_visits(_merge_across_slices(pieces, limits.max_gap_s))


def trip_condition(max_travel_s: int) -> str:
    """Return a SQL predicate for whether a stay and the next one, struct ``dest``, form a trip."""
    travel_micros = "unix_micros(dest.start_ts) - unix_micros(end_ts)"
    return f"dest.cell_id != cell_id AND {travel_micros} <= {max_travel_s * clock.MICROS_PER_SECOND}"


def with_trip(
    user_stays: DataFrame, max_travel_s: int = DEFAULT_THRESHOLDS.max_travel_s
) -> DataFrame:
    """Add the destination stay ``dest`` and distance ``trip_m``, both null if no trip follows."""
    next_stay = "lead(struct(cell_id, zone_id, lon, lat, start_ts))"
    paired = assign(
        user_stays, dest=f"{next_stay} OVER (PARTITION BY user_id ORDER BY start_ts)"
    )
    paired = assign(paired, dest=f"if({trip_condition(max_travel_s)}, dest, NULL)")
    return assign(
        paired, trip_m=geo.haversine_sql("lon", "lat", "dest.lon", "dest.lat")
    )


def trips(
    user_stays: DataFrame, max_travel_s: int = DEFAULT_THRESHOLDS.max_travel_s
) -> DataFrame:
    """Pair consecutive stays in different cells that are at most ``max_travel_s`` apart.

    Columns outside the stay schema are passed through from the origin stay.
    """
    extra_cols = [
        col_name for col_name in user_stays.columns if col_name not in STAY_COLUMNS
    ]
    return (
        with_trip(user_stays, max_travel_s)
        .where("dest IS NOT NULL")
        .selectExpr(
            "user_id",
            "cell_id AS origin_cell",
            "zone_id AS origin_zone",
            "dest.cell_id AS dest_cell",
            "dest.zone_id AS dest_zone",
            "end_ts AS depart_ts",
            "dest.start_ts AS arrive_ts",
            "trip_m AS distance_m",
            *extra_cols,
        )
    )
