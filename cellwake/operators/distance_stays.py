"""Distance-based stay detection, which treats a stop served by several nearby cells as one stay.

A group of points continues while they remain within a radius of its first point, the anchor. Each
anchor depends on the previous one, which window functions cannot express, so a small Python loop
scans the sorted visits. To process the slices of a high-volume user in parallel, each slice is
first reduced to a small lookup table that gives its exit anchor for any possible entry anchor.
Chaining these tables resolves the actual entry anchor of every slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock, geo
from cellwake.operators import segmentation, timeline
from cellwake.operators.timeline import WindowStep
from cellwake.settings import DEFAULT_THRESHOLDS, Thresholds
from cellwake.sources.workspace import materialize


class _Visit(NamedTuple):
    user_id: int
    slice_no: int
    start: int
    after_gap: bool
    x: float
    y: float
    z: float


_VISIT_SCHEMA = "user_id BIGINT, slice_no INT, start BIGINT, after_gap BOOLEAN, x DOUBLE, y DOUBLE, z DOUBLE"
_EXIT_COLUMNS = ("exit_start", "exit_x", "exit_y", "exit_z")
_EXIT_SCHEMA = (
    f"{_VISIT_SCHEMA}, exit_start BIGINT, exit_x DOUBLE, exit_y DOUBLE, exit_z DOUBLE"
)


def _iter_visits(batch: pd.DataFrame) -> Iterator[_Visit]:
    return map(_Visit, *(batch[name].tolist() for name in _Visit._fields))


def _is_outside_radius(visit: _Visit, anchor: _Visit | None, radius: float) -> bool:
    if anchor is None or visit.after_gap:
        return True
    return (
        math.hypot(visit.x - anchor.x, visit.y - anchor.y, visit.z - anchor.z) > radius
    )


def _compute_slice_exits(visits: Iterable[_Visit], radius: float) -> list[tuple]:
    """Return each visit that could end the slice's incoming group, with the resulting exit anchor.

    A visit is a candidate only if it is the first at its position or follows a gap. The search
    stops at a gap or once the device is more than twice the radius from the slice's first visit.
    """
    candidates_by_anchor: dict[_Visit, list[_Visit]] = {}
    seen_positions = set()
    first_visit = None
    is_searching = True
    for visit in visits:
        first_visit = first_visit or visit
        closed_anchors = [
            anchor
            for anchor in candidates_by_anchor
            if _is_outside_radius(visit, anchor, radius)
        ]
        candidates = [
            candidate
            for anchor in closed_anchors
            for candidate in candidates_by_anchor.pop(anchor)
        ]
        position = (visit.x, visit.y, visit.z)
        if is_searching and (visit.after_gap or position not in seen_positions):
            seen_positions.add(position)
            candidates.append(visit)
            is_searching = not _is_outside_radius(visit, first_visit, 2.001 * radius)
        if candidates:
            candidates_by_anchor[visit] = candidates
    return [
        (*candidate, anchor.start, anchor.x, anchor.y, anchor.z)
        for anchor, candidates in candidates_by_anchor.items()
        for candidate in candidates
    ]


def _compute_exits(
    batches: Iterator[pd.DataFrame], radius: float
) -> Iterator[pd.DataFrame]:
    visits = (visit for batch in batches for visit in _iter_visits(batch))
    for _, slice_visits in groupby(visits, attrgetter("user_id", "slice_no")):
        yield pd.DataFrame(
            _compute_slice_exits(slice_visits, radius),
            columns=_Visit._fields + _EXIT_COLUMNS,
        )


def _resolve_entry_anchors(
    batches: Iterator[pd.DataFrame], radius: float
) -> Iterator[pd.DataFrame]:
    """Chain the sorted exit tables and emit a copy of each slice's entry anchor."""
    anchor = None
    current_slice = None
    exit_found = False
    for batch in batches:
        entry_anchors = []
        exits = zip(*(batch[name].tolist() for name in _EXIT_COLUMNS))
        for candidate, (start, x, y, z) in zip(_iter_visits(batch), exits):
            if (candidate.user_id, candidate.slice_no) != current_slice:
                current_slice = (candidate.user_id, candidate.slice_no)
                exit_found = False
                if not candidate.after_gap:
                    entry_anchors.append(anchor._replace(slice_no=candidate.slice_no))
            if not exit_found and _is_outside_radius(candidate, anchor, radius):
                anchor = _Visit(
                    candidate.user_id, candidate.slice_no, start, True, x, y, z
                )
                exit_found = True
        if entry_anchors:
            yield pd.DataFrame(entry_anchors, columns=_Visit._fields)


def _assign_anchors(
    batches: Iterator[pd.DataFrame], radius: float
) -> Iterator[pd.DataFrame]:
    anchor = None
    for batch in batches:
        anchor_starts = []
        for visit in _iter_visits(batch):
            if _is_outside_radius(visit, anchor, radius):
                anchor = visit
            anchor_starts.append(anchor.start)
        yield batch.assign(start=anchor_starts)


def _repartition_and_sort(df: DataFrame, *partition_by: str) -> DataFrame:
    return df.repartition(*partition_by).sortWithinPartitions(
        "user_id", "slice_no", "start"
    )


def stays_by_distance(
    points: DataFrame,
    radius_m: float = 1000.0,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    noise: Sequence[WindowStep] = (),
) -> DataFrame:
    """Detect stays as groups of points that remain within ``radius_m`` of their first point.

    Groups must last ``limits.min_dwell_s``, and a gap above ``limits.max_gap_s`` also ends a group.
    All points of a visit share a position and therefore a group, so the scan can run over visits.
    """
    radius = geo.chord_length_m(radius_m)
    within_max_gap = f"unix_micros(ts) - unix_micros(before.ts) <= {limits.max_gap_s * clock.MICROS_PER_SECOND}"
    steps = [*noise, WindowStep("after_gap", "ts", f"({within_max_gap}) IS NOT TRUE")]
    visits = materialize(
        segmentation.visits(timeline.with_slices(points), limits.max_gap_s, steps)
        .withColumns(
            {"start": F.unix_micros("start_ts"), "until": F.unix_micros("end_ts")}
        )
        .drop("start_ts", "end_ts", "zone_id")
    ).withColumns(dict(zip("xyz", geo.to_ecef_m("lon", "lat"))))

    split_visits = _repartition_and_sort(
        visits.where("is_split").select(*_Visit._fields), "user_id", "slice_no"
    )
    exits = split_visits.mapInPandas(
        partial(_compute_exits, radius=radius), _EXIT_SCHEMA
    )
    entry_anchors = _repartition_and_sort(exits, "user_id").mapInPandas(
        partial(_resolve_entry_anchors, radius=radius), _VISIT_SCHEMA
    )
    # The copied anchors have n_records = 0, so they seed the scan and are then filtered out.
    seeded_visits = (
        visits.drop("is_split")
        .unionByName(entry_anchors, allowMissingColumns=True)
        .fillna(0)
    )
    return (
        _repartition_and_sort(seeded_visits, "user_id", "slice_no")
        .mapInPandas(partial(_assign_anchors, radius=radius), seeded_visits.schema)
        .where("n_records > 0")
        .groupBy("user_id", F.timestamp_micros("start").alias("start_ts"))
        .agg(
            F.timestamp_micros(F.max("until")).alias("end_ts"),
            F.expr("sum(lon * n_records) / sum(n_records) AS lon"),
            F.expr("sum(lat * n_records) / sum(n_records) AS lat"),
            F.sum("n_records").alias("n_records"),
            F.count_distinct("cell_id").alias("n_cells"),
        )
        .transform(segmentation.stays, limits.min_dwell_s)
    )
