"""A small synthetic city dataset with a high rate of edge cases.

Timestamps fall on a five-minute grid, occasionally off by a microsecond, so gaps and dwell times
often hit thresholds exactly and users tie with each other. One hot-key device produces about a third
of the rows. Ids are negative or extreme, masts lie on polygon edges, and every nullable column
contains nulls. All data, including the malformed export lines, is generated for the tests.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import count, product

from tests.build import at, ring

HOT_KEY_USER_ID = 2**63 - 1
USER_IDS = [-(2**63), -5, 0, *range(1, 22)]
PERIOD_MINUTES = 14 * 24 * 60
CLOCK_RESET_TS = datetime(1969, 12, 31, 23, 40)
GRID_STEP_DEG = 1 / 128

MAST_POSITIONS = [
    (10 + x * GRID_STEP_DEG, 50 + y * GRID_STEP_DEG)
    for x, y in product(range(4), range(3))
]
REMOTE_CELL, TWIN_CELL = 90, -7
VALID_CELL_IDS = [*range(len(MAST_POSITIONS)), TWIN_CELL]
INVALID_CELL_IDS = [None, 91, 92, 999]


def _make_cells() -> list[tuple]:
    regular_cells = [
        (i, lon, lat, 1 + i // 3) for i, (lon, lat) in enumerate(MAST_POSITIONS)
    ]
    edge_cases = [
        (REMOTE_CELL, 12.0, 51.0, 9),
        (91, None, 50.0, 1),
        (92, 10.001, 50.001, None),
    ]
    return [*regular_cells, (TWIN_CELL, *MAST_POSITIONS[4], 1), *edge_cases]


def _make_box(west: float, south: float, east: float, north: float) -> list[dict]:
    corners = [(west, south), (east, south), (east, north), (west, north)]
    return ring(*((10 + x * GRID_STEP_DEG, 50 + y * GRID_STEP_DEG) for x, y in corners))


def _make_zones() -> list[tuple]:
    return [
        (1, "West", "A", 5000, 100, 2.0, _make_box(-1, -1, 1, 3)),
        (2, "Centre", "A", 1000, 9000, 1.0, _make_box(1, -1, 1.5, 3)[::-1]),
        (3, "East", None, None, 700, 1.5, _make_box(1.5, -1, 2.5, 3)),
        (4, "East", "B", 3000, 400, 3.0, None),
        (5, "Empty", "B", 0, None, None, _make_box(10, 10, 12, 14)),
    ]


def _make_venues() -> list[tuple]:
    concave_polygon = [(0.5, -1), (3, -1), (3, 2), (2, 0.5), (0.5, 2.5)]
    return [
        (1, "Arena", "stadium", _make_box(0, 0, 0.5, 0.5)),
        (
            2,
            "Park",
            "park",
            ring(
                *(
                    (10 + x * GRID_STEP_DEG, 50 + y * GRID_STEP_DEG)
                    for x, y in concave_polygon
                )
            ),
        ),
        (3, None, "Stadium", _make_box(-1, -1, 4, 3)),
        (4, "Nowhere", "stadium", None),
    ]


def _make_random_walk(rng: random.Random, gaps_min: list[float]) -> list[tuple]:
    """Generate ``(minute, cell)`` pairs for one device that dwells at a few preferred cells."""
    home, work, *other_cells = rng.sample(VALID_CELL_IDS, 7)
    minute = rng.randrange(0, 600, 5)
    cell = home
    walk = []
    while minute < PERIOD_MINUTES:
        if rng.random() < 0.2:
            usual_cell = work if 9 * 60 <= minute % 1440 < 17 * 60 else home
            cell = rng.choice([usual_cell, usual_cell, rng.choice(other_cells)])
        walk.append((minute, cell))
        if rng.random() < 0.08:
            noise_cells = [
                *other_cells[:2],
                cell,
                REMOTE_CELL,
                *rng.sample(INVALID_CELL_IDS, 1),
            ]
            for _ in range(rng.randrange(1, 9)):
                minute += rng.choice([0, 1.25, 1.25, 2.5, 5])
                walk.append((minute, rng.choice(noise_cells)))
            minute += -minute % 5
        minute += (
            rng.choice([360, 1440, 3000])
            if rng.random() < 0.004
            else rng.choice(gaps_min)
        )
    return walk


def _make_signals(rng: random.Random) -> list[tuple]:
    walks = {
        user: _make_random_walk(rng, [5, 10, 20, 30, 60, 60, 60, 65, 120, 240])
        for user in USER_IDS
    }
    walks |= {
        HOT_KEY_USER_ID: _make_random_walk(rng, [1.25, 1.25, 2.5, 10]),
        22: walks[1],
        23: walks[1],
        24: [(5, 0)],
    }
    record_ids, rows = count(-100), []
    for user, walk in walks.items():
        for minute, cell in rng.sample(walk, len(walk)):
            ts = at(minute, rng.choice([0] * 10 + [-1, 1]))
            received_ts = at(
                minute + rng.choice([0, 5, 5, 5, 5, 120] * 8 + [-480, 125, 3000])
            )
            if rng.random() < 0.005:
                ts = rng.choice(
                    [None, CLOCK_RESET_TS + timedelta(seconds=minute % 2400)]
                )
            event_type = rng.choice(
                ["periodic", "handover", " Data ", "SMS", "reject", None]
            )
            row = (
                next(record_ids),
                user if rng.random() > 0.005 else None,
                ts,
                cell,
                event_type,
                received_ts,
            )
            rows += [row] * rng.choice([1] * 30 + [2, 3])
    return rng.sample(rows, len(rows))


def _make_signal_lines(rng: random.Random, signals: list[tuple]) -> list[tuple]:
    columns = ["record_id", "user_id", "ts", "cell_id", "event_type"]
    lines = [
        ("a+b 100%.csv", "csv", ",".join(columns)),
        ("_blank", "csv", None),
        ("", "xml", "<a/>"),
    ]
    for record_id, user, ts, cell, event_type, _ in rng.choices(signals[:150], k=200):
        ts = rng.choice([ts, ts, ts, None, at(rng.randrange(PERIOD_MINUTES))])
        record_id += rng.choice([0, 0, 10**6])
        values = [record_id, user, ts and f"{ts.isoformat()}Z", cell, event_type]
        if rng.random() < 0.15:
            values[rng.randrange(4)] = rng.choice(
                ["n/a", None, 2**63, "2025-02-30T00:00:00Z"]
            )
        csv_line = ",".join("" if value is None else f'"{value}"' for value in values)
        json_line = json.dumps(dict(zip(columns, values)))
        variants = [
            ("a+b 100%.csv", "csv", csv_line),
            ("探针/2=x.json", "json", json_line),
        ]
        variants += [("mixed", "csv", csv_line[:-1]), ("mixed", "json", json_line)]
        lines.append(rng.choice(variants))
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_subscribers(rng: random.Random) -> list[tuple]:
    return [
        (
            user,
            rng.choice(["handset", " Handset", "MACHINE", "phone", None]),
            rng.choice(["18-29", "65+", "unknown", "", None]),
            rng.choice(
                ["local", " LOCAL ", "Ñor Coast", "ñor coast ", "isles", "", None]
            ),
            at(0) if user in (3, 24, 777) else None,
        )
        for user in [*USER_IDS[1:], 24, 777, HOT_KEY_USER_ID]
    ]


def _make_diaries(rng: random.Random) -> list[tuple]:
    rows = []
    for entry_id in rng.sample(range(900), 900):
        start_minute = rng.randrange(0, PERIOD_MINUTES, 5)
        end_ts = rng.choice(
            [
                None,
                *(
                    at(start_minute + duration)
                    for duration in (-5, 0, 10, 20, 60, 120, 1500)
                ),
            ]
        )
        mode = rng.choice(["walk", " Bike", "bus", "CAR", "rail", "boat", " ", None])
        activity = rng.choice(
            ["home", "Work ", "shopping", "leisure", "errand", "nap", None]
        )
        row = (
            entry_id,
            rng.choice([1, 2, -5, 777, HOT_KEY_USER_ID]),
            at(start_minute),
            end_ts,
            mode,
            activity,
            None,
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _make_gps_fixes(rng: random.Random) -> list[tuple]:
    rows = []
    for fix_id in rng.sample(range(1500), 1500):
        ts = rng.choice(
            [None, *[at(rng.randrange(600, 2000), rng.choice([0, 0, 1]))] * 20]
        )
        lon = rng.choice([None, *[10 + rng.random() / 50] * 20])
        accuracy = rng.choice([5.0, 100.0, 100.5, None])
        row = (
            fix_id,
            rng.choice([1, 2, 777, HOT_KEY_USER_ID]),
            ts,
            lon,
            50 + rng.random() / 50,
            accuracy,
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _make_cell_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in range(80):
        values = rng.choice(
            [
                (*MAST_POSITIONS[0], 1),
                (*MAST_POSITIONS[1], 1),
                (10.5, 50.5, None),
                (None,) * 3,
            ]
        )
        effective_ts = rng.choice(
            [None, *(at(day * 1440 + 600) for day in range(0, 14, 2))]
        )
        row = (
            change_id,
            rng.choice([0, 1, 2, 91, 999]),
            effective_ts,
            rng.random() < 0.3,
            *values,
        )
        rows += [row] * rng.choice([1, 2])
    return [*rows, (99, 12345, at(0), True, None, None, None)]


def _make_roads(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate a road grid with many tied routes, two co-located nodes and an unreachable node."""
    positions = {
        10 * x + y: (10 + x * GRID_STEP_DEG / 2, 50 + y * GRID_STEP_DEG / 2)
        for x in range(7)
        for y in range(5)
    }
    edges = [
        (a, b)
        for a in positions
        for b in (a - 10, a - 1, a + 1, a + 10)
        if b in positions
    ]
    edges = [
        *rng.sample(edges, len(edges) - 12),
        *rng.sample(edges, 10),
        (11, 11),
        (11, 404),
    ]
    lengths = [400] * 30 + [0, None]
    speeds = [30] * 20 + [70] * 10 + [0, None]
    links = [
        (i - 20, *edge, rng.choice(lengths), rng.choice(speeds))
        for i, edge in enumerate(edges)
    ]
    positions |= {99: positions[22], 100: (11.9, 51.0)}
    return [(node, *position) for node, position in positions.items()], links


def _make_antennas(rng: random.Random) -> list[tuple]:
    azimuths = [None, -300, 0, 45, 200, 405]
    beamwidths = [None, 0, 360, 120, 120, 180, 359]
    return [
        (cell, rng.choice(azimuths), rng.choice(beamwidths), 0)
        for cell, *_ in [*_make_cells(), (404,)]
    ]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    signals = _make_signals(rng)
    nodes, links = _make_roads(rng)
    return {
        "signals": signals,
        "signal_lines": _make_signal_lines(rng, signals),
        "subscribers": _make_subscribers(rng),
        "travel_diaries": _make_diaries(rng),
        "gps_fixes": _make_gps_fixes(rng),
        "cells": _make_cells(),
        "cell_changes": _make_cell_changes(rng),
        "zones": _make_zones(),
        "venues": _make_venues(),
        "road_nodes": nodes,
        "road_links": links,
        "cell_antennas": _make_antennas(rng),
    }
