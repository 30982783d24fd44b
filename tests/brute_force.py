"""Brute-force reference implementations of logic that SQL cannot express. Rows are named tuples."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from itertools import count, groupby
from operator import attrgetter

import numpy as np

from tests.compare import haversine_m


def group_by_user(rows, time_col="ts"):
    """Return ``(user_id, rows)`` pairs, with each user's rows sorted by time."""
    sorted_rows = sorted(rows, key=attrgetter("user_id", time_col))
    return [
        (user, list(user_rows))
        for user, user_rows in groupby(sorted_rows, attrgetter("user_id"))
    ]


def stays_by_distance(points):
    for user, user_points in group_by_user(points):
        groups = [[user_points[0]]]
        for point in user_points[1:]:
            first, last = groups[-1][0], groups[-1][-1]
            is_near = haversine_m(first.lon, first.lat, point.lon, point.lat) <= 1000
            if not (is_near and point.ts - last.ts <= timedelta(hours=1)):
                groups.append([])
            groups[-1].append(point)
        for group in groups:
            if group[-1].ts - group[0].ts >= timedelta(minutes=20):
                lon, lat = np.mean([(point.lon, point.lat) for point in group], axis=0)
                n_cells = len({point.cell_id for point in group})
                yield user, group[0].ts, group[-1].ts, lon, lat, len(group), n_cells


def find_oscillations(points):
    for user, user_points in group_by_user(points):
        for iteration in count(1):
            runs = [list(run) for _, run in groupby(user_points, attrgetter("cell_id"))]
            dropped = {
                point
                for prev_run, run, next_run in zip(runs, runs[1:], runs[2:])
                if prev_run[-1].cell_id == next_run[0].cell_id
                and next_run[0].ts - prev_run[-1].ts <= timedelta(minutes=10)
                for point in run
            }
            if not dropped:
                break
            yield from (
                (p.record_id, user, p.ts, p.cell_id, iteration) for p in dropped
            )
            user_points = [point for point in user_points if point not in dropped]


def sum_shortest_novel_lengths(cells):
    """Sum, over all positions, the length of the shortest substring starting there not seen earlier."""
    n = len(cells)

    def match_length(prev_start, start):
        length = 0
        while (
            prev_start + length < start
            and start + length < n
            and cells[prev_start + length] == cells[start + length]
        ):
            length += 1
        return length

    return sum(
        1 + max((match_length(i, start) for i in range(start)), default=0)
        for start in range(n)
    )


def predictability(cells):
    """Return a sequence's Lempel-Ziv entropy and its predictability bound from Fano's inequality."""
    n, n_cells = len(cells), len(set(cells))
    entropy = n * math.log2(n) / sum_shortest_novel_lengths(cells)
    if entropy >= math.log2(n_cells):
        return entropy, 1 / n_cells
    low, high = 1 / n_cells, 1
    while high - low > 1e-13:
        p = (low + high) / 2
        fano_entropy = (
            -p * math.log2(p)
            - (1 - p) * math.log2(1 - p)
            + (1 - p) * math.log2(n_cells - 1)
        )
        low, high = (p, high) if fano_entropy > entropy else (low, p)
    return entropy, low


def frequent_sequences(routes, min_support, prefix=()):
    """Yield each sequential pattern found in at least ``min_support`` routes, with its support."""
    for zone, support in Counter(
        zone for route in routes for zone in set(route)
    ).items():
        if support >= min_support:
            yield (*prefix, zone), support
            suffixes = [
                route[route.index(zone) + 1 :] for route in routes if zone in route
            ]
            yield from frequent_sequences(suffixes, min_support, (*prefix, zone))


def fastest_routes(origin, links):
    """Map each reachable node to the travel time and link ids of its fastest route, last link first."""
    outgoing_links = {}
    for link in links:
        outgoing_links.setdefault(link.from_node, []).append(link)
    best, changed = {origin: (0, ())}, {origin}
    while changed:
        frontier, changed = changed, set()
        for link in (
            link for node in frontier for link in outgoing_links.get(node, ())
        ):
            time_ms, reversed_path = best[link.from_node]
            candidate = (time_ms + link.time_ms, (link.link_id, *reversed_path))
            if link.to_node not in best or candidate < best[link.to_node]:
                best[link.to_node] = candidate
                changed.add(link.to_node)
    return best


def inside(vertices, lon, lat):
    """Return a point-in-polygon mask for the ``lon`` and ``lat`` arrays, using ray casting."""
    is_inside = np.zeros(len(lon), dtype=bool)
    for a, b in zip(vertices, [*vertices[1:], vertices[0]]):
        if a["lat"] != b["lat"]:
            crossing_lon = a["lon"] + (lat - a["lat"]) / (b["lat"] - a["lat"]) * (
                b["lon"] - a["lon"]
            )
            is_inside ^= ((a["lat"] > lat) != (b["lat"] > lat)) & (lon < crossing_lon)
    return is_inside


def modularity(trips, region_by_cell):
    """Compute the modularity of a cell-to-region assignment, where ``trips`` are pairs of cells."""
    internal_trips = Counter(
        region_by_cell[a] for a, b in trips if region_by_cell[a] == region_by_cell[b]
    )
    degrees = Counter(region_by_cell[cell] for trip in trips for cell in trip)
    return sum(
        internal_trips[r] / len(trips) - (n / (2 * len(trips))) ** 2
        for r, n in degrees.items()
    )


def greedy_modularity(trips):
    """Return the modularity reached by repeatedly merging the two communities with the largest gain."""
    index = {
        cell: i for i, cell in enumerate({cell for trip in trips for cell in trip})
    }
    weights = np.zeros((len(index), len(index)))
    for a, b in trips:
        weights[[index[a], index[b]], [index[b], index[a]]] += 1 / (2 * len(trips))
    modularity_matrix = weights - np.outer(weights.sum(0), weights.sum(0))
    while True:
        gains = np.triu(modularity_matrix, 1)
        a, b = np.unravel_index(gains.argmax(), gains.shape)
        if gains[a, b] <= 0:
            return np.trace(modularity_matrix)
        modularity_matrix[a] += modularity_matrix[b]
        modularity_matrix[:, a] += modularity_matrix[:, b]
        modularity_matrix = np.delete(np.delete(modularity_matrix, b, 0), b, 1)


def connected_component_ids(trips, region_by_cell):
    """Label each cell with the smallest cell id in its component, using only intra-region trips."""
    labels = {cell: cell for cell in region_by_cell}
    prev_labels = None
    while labels != prev_labels:
        prev_labels = dict(labels)
        for a, b in trips:
            if region_by_cell[a] == region_by_cell[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def median_split_groups(
    rows: list[tuple], scales: list[float], k: int
) -> list[list[tuple]]:
    """Recursively split ``(user, *measures)`` rows at the lower median, widest dimension first."""
    columns = [sorted(values) for values in list(zip(*rows))[1:]]
    widths = [
        (values[-1] - values[0]) / scale for values, scale in zip(columns, scales)
    ]
    for dim in sorted(range(len(widths)), key=lambda dim: -widths[dim]):
        median = columns[dim][(len(rows) - 1) // 2]
        splits = [
            [row for row in rows if (row[dim + 1] > median) == is_upper]
            for is_upper in (0, 1)
        ]
        if all(len({row[0] for row in split}) >= k for split in splits):
            return [
                group
                for split in splits
                for group in median_split_groups(split, scales, k)
            ]
    return [rows] if rows else []


def frechet_m(path_a: np.ndarray, path_b: np.ndarray) -> float:
    """Compute the discrete Fréchet distance between two lon/lat arrays by dynamic programming."""
    distances_m = haversine_m(*path_a.T[:, :, None], *path_b.T).tolist()
    dp = {(-1, -1): 0.0}
    for i, row in enumerate(distances_m):
        for j, distance in enumerate(row):
            predecessors = (
                dp.get(index, np.inf)
                for index in ((i - 1, j), (i, j - 1), (i - 1, j - 1))
            )
            dp[i, j] = max(distance, min(predecessors))
    return dp[len(path_a) - 1, len(path_b) - 1]


def greedy_coloring(conflicts: dict[int, set[int]]) -> dict[int, int]:
    """Assign each cell the lowest available code, in descending order of conflict count."""
    codes = {}
    for cell in sorted(conflicts, key=lambda cell: (-len(conflicts[cell]), cell)):
        used_codes = {codes.get(neighbor) for neighbor in conflicts[cell]}
        codes[cell] = min(set(range(len(used_codes) + 1)) - used_codes)
    return codes


def min_assignment_cost(costs: np.ndarray, tolerance: float) -> float:
    """Compute the minimum assignment cost with the auction algorithm, within ``tolerance`` per row."""
    prices = np.zeros(len(costs))
    epsilon = max(costs.max(initial=0), tolerance)
    while len(costs) > 1:
        epsilon, row_by_column, bidders = epsilon / 4, {}, list(range(len(costs)))
        while bidders:
            total_costs = costs[bidder := bidders.pop()] + prices
            best, second_best = np.argpartition(total_costs, 1)[:2]
            prices[best] += total_costs[second_best] - total_costs[best] + epsilon
            bidders += [row_by_column[best]] if best in row_by_column else []
            row_by_column[best] = bidder
        if epsilon <= tolerance:
            return sum(costs[row, column] for column, row in row_by_column.items())
    return costs.sum()


def min_segmentation_costs(
    series: np.ndarray, min_size: int, penalty: float
) -> np.ndarray:
    """Compute each row's minimum segmentation cost by trying every start for the last segment."""
    prefix_sums, prefix_squares = (
        np.pad(np.cumsum(series**power, axis=1), ((0, 0), (1, 0))) for power in (1, 2)
    )
    min_costs = np.full(prefix_sums.shape, np.inf)
    min_costs[:, 0] = -penalty
    for end in range(min_size, series.shape[1] + 1):
        starts = np.arange(end - min_size + 1)
        squared_error = prefix_squares[:, [end]] - prefix_squares[:, starts]
        squared_error -= (prefix_sums[:, [end]] - prefix_sums[:, starts]) ** 2 / (
            end - starts
        )
        min_costs[:, end] = (min_costs[:, starts] + squared_error).min(axis=1) + penalty
    return min_costs[:, -1]


def subset_sum_distribution(values: list[int], size: int) -> np.ndarray:
    """Compute the exact distribution of the sum of ``size`` values sampled without replacement."""
    counts = np.zeros((size + 1, sum(sorted(values)[::-1][:size]) + 1))
    counts[0, 0] = 1
    for value in values:
        counts[1:, value:] += counts[:-1, : counts.shape[1] - value].copy()
    return counts[size] / counts[size].sum()


def kaplan_meier(
    durations: np.ndarray, event_observed: np.ndarray, horizon: float
) -> float:
    """Estimate the probability of an event by ``horizon`` from right-censored durations."""
    times, n_events = np.unique(
        durations[event_observed & (durations <= horizon)], return_counts=True
    )
    n_at_risk = len(durations) - np.searchsorted(np.sort(durations), times)
    return 1 - np.prod(1 - n_events / n_at_risk)
