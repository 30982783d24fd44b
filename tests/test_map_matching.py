"""Tests for map matching and link speeds on synthetic trips over a road loop and a noisy grid."""

import numpy as np
import pytest

from cellwake.functions.geo import METRES_PER_DEGREE
from cellwake.models import road_speed
from cellwake.operators import cleaning, map_matching, segmentation
from cellwake.sources.workspace import materialize
from tests.build import at, table
from tests.compare import assert_same_table, to_pandas

DEGREES_PER_KM = 1000 / METRES_PER_DEGREE
# Ten nodes, 1 km apart, form a loop; the shortest path from 0 to 8 passes through 9.
LOOP_POSITIONS = [
    (0, 0),
    (0, 1),
    (0, 2),
    (0, 3),
    (1, 3),
    (2, 3),
    (2, 2),
    (2, 1),
    (2, 0),
    (1, 0),
]
ISLAND_START_ID = 50
ADJACENT_CELL_ID = 99
NODE_POSITIONS = {
    **dict(enumerate(LOOP_POSITIONS)),
    **{ISLAND_START_ID + i: (90 + i, 0) for i in range(4)},
}
ROADS = [
    *((i, (i + 1) % 10) for i in range(10)),
    *((ISLAND_START_ID + i, ISLAND_START_ID + i + 1) for i in range(3)),
]

DRIVE_TRACK = [
    (0, 0),
    (30, 0),
    *((30 + 2 * cell, cell) for cell in range(1, 9)),
    (80, 8),
]
TRACKS_BY_SCENARIO = {
    "seen all the way": DRIVE_TRACK,
    "seen only at both ends": [(0, 0), (30, 0), (46, 8), (80, 8)],
    "with a double jump": [
        (m, ISLAND_START_ID if cell in (3, 4) else cell) for m, cell in DRIVE_TRACK
    ],
    "to the island": [(0, 0), (30, 0), (200, ISLAND_START_ID), (230, ISLAND_START_ID)],
    "half by road": [
        *DRIVE_TRACK[:5],
        (200, ISLAND_START_ID),
        (202, ISLAND_START_ID + 1),
        (230, ISLAND_START_ID + 1),
    ],
    "next door": [(0, 0), (30, 0), (35, ADJACENT_CELL_ID), (60, ADJACENT_CELL_ID)],
    "two cells in a minute": [(0, 0), (30, 0), (30.2, 1), (30.8, 9), (33, 1), (60, 1)],
}


@pytest.fixture(scope="module")
def links(spark):
    directed_edges = [*ROADS, *(road[::-1] for road in ROADS)]
    valid_links = [(100 * a + b, a, b, 1000, 60) for a, b in directed_edges]
    return table(
        spark, "road_links", [*valid_links, (-1, 1, 7, None, 60), (-2, 2, 6, 10, 0)]
    )


@pytest.fixture(scope="module")
def matched(spark, links):
    nodes = table(
        spark,
        "road_nodes",
        [
            (i, x * DEGREES_PER_KM, y * DEGREES_PER_KM)
            for i, (x, y) in NODE_POSITIONS.items()
        ],
    )
    cells = nodes.selectExpr(
        "node_id AS cell_id", "lon + 0.0005 AS lon", "lat", "1L AS zone_id"
    )
    cells = cells.union(table(spark, "cells", [(ADJACENT_CELL_ID, 0.0, 0.0, 1)]))
    rows = [
        (user, at(m), cell)
        for user, track in enumerate(TRACKS_BY_SCENARIO.values())
        for m, cell in track
    ]
    records = table(spark, "user_id BIGINT, ts TIMESTAMP, cell_id BIGINT", rows)
    points = cleaning.locate(records, cells)
    trips = segmentation.trips(segmentation.detect_stays(points))
    return materialize(map_matching.match_trips(points, trips, cells, nodes, links))


def test_observed_cells_determine_route_and_no_trip_is_dropped(matched):
    by_trip = to_pandas(matched).sort_values("seq_no").groupby(["user_id", "status"])
    long_route = [1, 2, 3, 4, 5, 6, 7, 8]
    assert by_trip.to_node.agg(lambda nodes: list(nodes.dropna())).to_dict() == {
        (0, "matched"): long_route,
        (1, "matched"): [9, 8],
        (2, "matched"): long_route,
        (3, "unroutable"): [],
        (4, "partial"): [],
        (5, "stationary"): [],
        (6, "matched"): [1, 0, 9, 0, 1],
    }


def speeds_without_logs(matched, links, model_dir, mode_expr="'car'", **limits):
    modes = matched.selectExpr(
        "user_id", "depart_ts", f"{mode_expr} AS travel_mode"
    ).distinct()
    empty_logs = table(links.sparkSession, "driven_links", [])
    return road_speed.estimate_link_speeds(
        matched, modes, links, empty_logs, str(model_dir), **limits
    )


def test_link_speeds_use_only_car_and_bus_trips(matched, links, tmp_path):
    mode_expr = "element_at(array('car', 'bike', 'bus', 'car'), int(user_id) + 1)"
    speeds = speeds_without_logs(
        matched.where("user_id < 4"), links, tmp_path, mode_expr
    )
    expected_driven = [
        (100 * node + node + 1, at(30), 2, 2, 0, 0, 30, 2) for node in range(8)
    ]
    expected_cycled = [(link, at(30), 0, 0, 1, 0, None, None) for link in (9, 908)]
    assert_same_table(speeds, expected_driven + expected_cycled, rtol=1e-6)


def test_passes_above_max_speed_are_counted_separately(matched, links, tmp_path):
    fast_passes = matched.where("user_id = 6 AND is_sighted")
    speeds = speeds_without_logs(fast_passes, links, tmp_path, max_kmh=150)
    metrics = speeds.selectExpr("n_passes", "n_too_fast", "speed_kmh IS NULL")
    assert_same_table(metrics, [(0, 1, True)] * 2)


def test_recovers_links_and_speeds_from_noisy_car_and_walking_trips(spark, tmp_path):
    """Simulate three grid streets with different driving speeds and a mean position error of 250 m."""
    rng = np.random.default_rng(2)
    kmh_by_street = {2: 20, 5: 35, 8: 55}
    node_positions = {100 * x + y: (x, y) for x in range(14) for y in range(11)}
    roads = [
        (a, b)
        for a in node_positions
        for b in (a - 100, a - 1, a + 1, a + 100)
        if b in node_positions
    ]
    links = table(
        spark, "road_links", [(10_000 * a + b, a, b, 1000, 60) for a, b in roads]
    )
    nodes = table(
        spark,
        "road_nodes",
        [
            (i, x * DEGREES_PER_KM, y * DEGREES_PER_KM)
            for i, (x, y) in node_positions.items()
        ],
    )
    towers = rng.uniform((-1, -1), (14, 11), (1500, 2))
    cells = table(
        spark,
        "cells",
        [(i, *(tower * DEGREES_PER_KM), 1) for i, tower in enumerate(towers)],
    )
    travellers = [
        (y, kmh)
        for y, car_kmh in kmh_by_street.items()
        for kmh in [car_kmh] * 12 + [5] * 4
    ]
    rows = []
    for user, (y, kmh) in enumerate(travellers):
        duration_min = 13 / kmh * 60
        sample_minutes = np.sort(rng.uniform(0, duration_min, 14))
        observations = [
            (m, (m * kmh / 60, y) + rng.normal(0, 0.2, 2)) for m in sample_minutes
        ]
        observations += [
            (-30, (0, y)),
            (0, (0, y)),
            (duration_min, (13, y)),
            (duration_min + 30, (13, y)),
        ]
        rows += [
            (user, at(m), np.square(towers - position).sum(axis=1).argmin())
            for m, position in observations
        ]
    points = cleaning.locate(
        table(spark, "user_id BIGINT, ts TIMESTAMP, cell_id BIGINT", rows), cells
    )
    trips = segmentation.trips(segmentation.detect_stays(points))
    matched = materialize(map_matching.match_trips(points, trips, cells, nodes, links))

    links_by_street = {
        y: {10_000 * (100 * x + y) + 100 * (x + 1) + y for x in range(13)}
        for y in kmh_by_street
    }
    street_by_driver = {user: y for user, (y, kmh) in enumerate(travellers) if kmh > 5}
    expected = {
        (user, link)
        for user, y in street_by_driver.items()
        for link in links_by_street[y]
    }
    actual = {
        (row.user_id, row.link_id)
        for row in matched.collect()
        if row.user_id in street_by_driver
    }
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))
    mode_expr = f"if(user_id IN {tuple(street_by_driver)}, 'car', 'walk')"
    speeds = to_pandas(speeds_without_logs(matched, links, tmp_path, mode_expr))
    for y, kmh in kmh_by_street.items():
        street_speeds = speeds[speeds.link_id.isin(links_by_street[y])]
        assert street_speeds.speed_kmh.median() == pytest.approx(kmh, rel=0.15)
        assert (
            street_speeds.n_passes.sum() > 80 and street_speeds.n_other_modes.sum() > 20
        )
