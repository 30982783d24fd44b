"""Test exact queries that cannot be expressed in SQL against plain Python implementations."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.city import covers_queries
from tests.compare import assert_same_table, haversine_m, to_named_tuples


@covers_queries("stays_by_distance")
def test_stays_by_distance(city, query):
    points = to_named_tuples(city.sql("FROM clean_points"))
    assert_same_table(city.table(query), brute_force.stays_by_distance(points))


@covers_queries("resolve_oscillations")
def test_drops_oscillations_and_writes_remaining_points(city, query):
    points = city.sql("SELECT record_id, user_id, ts, cell_id FROM clean_points")
    dropped = list(brute_force.find_oscillations(to_named_tuples(points)))
    assert_same_table(city.table(query), dropped)
    stored_ids = pd.read_parquet(city.output(query)).get("record_id", [])
    assert sorted([*stored_ids, *(row[0] for row in dropped)]) == sorted(
        points.record_id
    )


@covers_queries("movement_predictability")
def test_predictability(city, query):
    stays = to_named_tuples(city.sql("FROM user_stays"))
    cells_by_user = {
        u: [s.cell_id for s in group]
        for u, group in brute_force.group_by_user(stays, "start_ts")
    }
    expected = [
        (user, len(cells), len(set(cells)), *brute_force.predictability(cells))
        for user, cells in cells_by_user.items()
        if len(cells) >= 2
    ]
    assert_same_table(city.table(query), expected)


@covers_queries("frequent_zone_sequences")
def test_frequent_sequences(city, query):
    user_days = city.sql(
        "SELECT list(zone_id ORDER BY start_ts) AS zones FROM user_stays"
        " GROUP BY user_id, start_ts::DATE"
    )
    sequences = [[zone for zone, _ in groupby(zones)] for zones in user_days.zones]
    patterns = brute_force.frequent_sequences(
        sequences, max(3, math.ceil(len(sequences) / 100))
    )
    expected = [
        (">".join(map(str, p)), len(p), support)
        for p, support in patterns
        if len(p) > 1
    ]
    assert_same_table(city.table(query), expected)


@covers_queries("exposure_spread")
def test_exposure(city, query):
    seeds = city.sql(
        "SELECT user_id FROM venue_stays JOIN venues USING (venue_id)"
        " WHERE kind = 'stadium' AND start_ts::DATE = '2025-03-05'"
    )
    exposed = dict.fromkeys(seeds.user_id, (pd.Timestamp("2025-03-05"), 0))
    for user, contact, day in to_named_tuples(
        city.sql("SELECT DISTINCT * FROM contacts ORDER BY day")
    ):
        if contact in exposed and exposed[contact][0] < day:
            candidate = (day, exposed[contact][1] + 1)
            exposed[user] = min(exposed.get(user, candidate), candidate)
    counts = Counter(exposed.values())
    assert_same_table(
        city.table(query), [(day.date(), g, n) for (day, g), n in counts.items()]
    )


@covers_queries("cell_centrality")
def test_centrality_matches_pagerank(city, query):
    edges = city.sql("FROM cell_transitions")
    cells = np.union1d(edges.from_cell, edges.to_cell)
    n = len(cells)
    weights = np.zeros((n, n), dtype=int)
    edge_indices = cells.searchsorted(edges.from_cell), cells.searchsorted(
        edges.to_cell
    )
    weights[edge_indices] = edges.n_transitions
    n_in = weights.sum(axis=0)
    n_out = weights.sum(axis=1)
    scores = uniform = np.ones(n) / max(n, 1)
    transition_matrix = np.where(
        n_out[:, None] > 0, weights / np.maximum(n_out, 1)[:, None], uniform
    )
    for _ in range(300):
        scores = 0.85 * scores @ transition_matrix + 0.15 * uniform
    assert_same_table(city.table(query), zip(cells, n_in, n_out, scores), rtol=1e-7)


@covers_queries("balance_commute_matrix")
def test_balanced_matrix_is_scaled_to_census_marginals(city, result):
    home_zones = city.sql(
        "SELECT zone_id, population FROM zones WHERE population > 0 ORDER BY 1"
    )
    work_zones = city.sql("SELECT zone_id, jobs FROM zones WHERE jobs > 0 ORDER BY 1")
    assert len(result) == len(home_zones) * len(work_zones)
    if result.empty:
        return
    observed = {
        row[:2]: row[2] for row in to_named_tuples(city.sql("FROM commute_matrix_job"))
    }
    assert all(
        row.n_users == observed.get(row[:2], 0) for row in to_named_tuples(result)
    )
    matrix = result.pivot(index="home_zone", columns="work_zone")
    commuters = matrix.commuters.to_numpy()
    workers = (
        home_zones.population / home_zones.population.sum() * work_zones.jobs.sum()
    )
    np.testing.assert_allclose(commuters.sum(axis=0), work_zones.jobs, rtol=1e-9)
    np.testing.assert_allclose(commuters.sum(axis=1), workers, rtol=1e-9)
    factors = commuters / (matrix.n_users.to_numpy() + 0.01)
    np.testing.assert_allclose(
        factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0]
    )


@covers_queries("gravity_model")
def test_gravity_model_solves_likelihood_equations(city, result):
    zones = city.sql(
        "SELECT zone_id, population, jobs, avg(lon) AS lon, avg(lat) AS lat"
        " FROM zones JOIN cells USING (zone_id) WHERE lon + lat IS NOT NULL GROUP BY ALL"
    ).fillna(0)
    observed = {
        row[:2]: row[2] for row in to_named_tuples(city.sql("FROM commute_matrix_job"))
    }
    features = {
        (a.zone_id, b.zone_id): (
            a.population,
            b.jobs,
            haversine_m(a.lon, a.lat, b.lon, b.lat),
        )
        for a in to_named_tuples(zones)
        for b in to_named_tuples(zones)
    }
    pairs = [row[:2] for row in to_named_tuples(result)]
    assert sorted(pairs) == sorted(
        pair for pair, values in features.items() if min(values) > 0
    )
    if result.empty:
        return
    assert list(result.n_users) == [observed.get(pair, 0) for pair in pairs]
    design_matrix = np.log([(math.e, *features[pair]) for pair in pairs])
    np.testing.assert_allclose(np.log(result.distance_m), design_matrix[:, 3])
    np.testing.assert_allclose(
        result.fitted_users @ design_matrix, result.n_users @ design_matrix, rtol=1e-9
    )
    exponents = result[["population_power", "jobs_power", "distance_power"]].to_numpy()
    log_k = np.log(result.fitted_users) - (design_matrix[:, 1:] * exponents).sum(axis=1)
    assert log_k.max() == pytest.approx(log_k.min())


@cache
def routed_trips(city):
    """Pair each trip with its fastest route's travel time and links, or ``None`` if unroutable."""
    nodes = city.sql("FROM road_nodes ORDER BY node_id")
    links = city.sql(
        "SELECT link_id, from_node, to_node, ceil(3600 * length_m / speed_kmh)::BIGINT AS time_ms"
        " FROM road_links WHERE length_m > 0 AND speed_kmh > 0"
        " AND from_node IN (SELECT node_id FROM road_nodes)"
        " AND to_node IN (SELECT node_id FROM road_nodes)"
    )
    node_by_cell = {
        cell: nodes.node_id[
            haversine_m(lon, lat, nodes.lon.values, nodes.lat.values).argmin()
        ]
        for cell, lon, lat, _ in to_named_tuples(
            city.sql("FROM cells WHERE lon + lat IS NOT NULL")
        )
    }
    links = to_named_tuples(links)
    routes_from = cache(lambda origin: brute_force.fastest_routes(origin, links))
    return [
        (
            trip,
            routes_from(node_by_cell[trip.origin_cell]).get(
                node_by_cell[trip.dest_cell]
            ),
        )
        for trip in to_named_tuples(city.sql("FROM user_trips"))
    ]


def get_trip_link_pairs(city):
    return [
        (trip, link) for trip, route in routed_trips(city) if route for link in route[1]
    ]


@covers_queries("trip_free_flow_times")
def test_free_flow_times(city, query):
    n_trips, times = Counter(), defaultdict(list)
    for trip, route in routed_trips(city):
        pair = trip.origin_zone, trip.dest_zone
        n_trips[pair] += 1
        if route:
            times[pair].append(
                (route[0] / 1000, (trip.arrive_ts - trip.depart_ts).total_seconds())
            )
    expected = [
        (
            *pair,
            n,
            len(times[pair]),
            *(np.mean(times[pair], 0) if times[pair] else (None, None)),
        )
        for pair, n in n_trips.items()
    ]
    assert_same_table(city.table(query), expected)


@covers_queries("road_link_volumes")
def test_link_volumes(city, query):
    volumes = Counter(
        (link, trip.depart_ts.hour) for trip, link in get_trip_link_pairs(city)
    )
    assert_same_table(city.table(query), [(*key, n) for key, n in volumes.items()])


@covers_queries("map_match_trips")
def test_map_matching_beats_fastest_route_baseline_on_logged_drives(
    city, query, result
):
    logged = city.sql(
        "SELECT user_id, depart_ts, link_id FROM driven_links JOIN user_trips USING (user_id)"
        " WHERE enter_ts BETWEEN depart_ts AND arrive_ts AND link_id IS NOT NULL"
    )
    logged, fastest = set(to_named_tuples(logged)), get_trip_link_pairs(city)
    logged_trips = {row[:2] for row in logged}
    matched = to_named_tuples(result[result.status == "matched"])

    def dice_score(trip_links):
        routed = {(trip.user_id, trip.depart_ts, link) for trip, link in trip_links}
        routed = {row for row in routed if row[:2] in logged_trips}
        return 2 * len(routed & logged) / (len(routed) + len(logged))

    routable = {
        (trip.user_id, trip.depart_ts) for trip, _ in fastest if trip.distance_m > 2000
    }
    assert len(routable & {row[:2] for row in matched}) >= 0.9 * len(routable)
    if len(logged_trips) >= 100:
        (stored_score,) = city.sql(f"FROM '{city.output(query)}/*.parquet'").agreement
        assert stored_score == dice_score((row, row.link_id) for row in matched)
        assert stored_score >= dice_score(fastest) + 0.2


@covers_queries("busiest_link_flows")
def test_busiest_link_flows(city, query):
    totals = Counter(link for _, link in get_trip_link_pairs(city))
    busiest = sorted(totals, key=lambda link: (-totals[link], link))[:10]
    flows = Counter(
        (link, trip.origin_zone, trip.dest_zone)
        for trip, link in get_trip_link_pairs(city)
    )
    expected = [
        (link, origin, dest, n, n / totals[link])
        for (link, origin, dest), n in flows.items()
        if link in busiest
    ]
    assert_same_table(city.table(query), expected)


@covers_queries("site_selection")
def test_site_selection_matches_greedy_max_coverage(city, query):
    masts = city.sql(
        "SELECT min(cell_id) AS id, lon, lat FROM cells WHERE lon + lat IS NOT NULL GROUP BY ALL"
    )
    stays = city.sql("FROM user_stays")
    users_by_mast = {
        mast: set(
            stays.user_id[haversine_m(stays.lon, stays.lat, mast.lon, mast.lat) <= 500]
        )
        for mast in sorted(to_named_tuples(masts))
    }
    expected, covered = [], set()
    while len(expected) < 25 and any(
        users - covered for users in users_by_mast.values()
    ):
        best = max(users_by_mast, key=lambda mast: len(users_by_mast[mast] - covered))
        n_new, covered = (
            len(users_by_mast[best] - covered),
            covered | users_by_mast[best],
        )
        share = len(covered) / stays.user_id.nunique()
        expected.append(
            (len(expected) + 1, *best, len(users_by_mast[best]), n_new, share)
        )
    assert_same_table(city.table(query), expected)


@covers_queries("ride_pooling")
def test_ride_pooling_equals_greedy_matching_of_compatible_pairs(city, query):
    pairs = city.sql("""
        SELECT a.user_id, a.depart_ts, b.user_id, b.depart_ts,
            abs(epoch_us(a.depart_ts) - epoch_us(b.depart_ts)) / 1e6 AS wait_s,
            least(a.distance_m, b.distance_m) AS saved_m,
            a.origin_cell, b.origin_cell, a.dest_cell, b.dest_cell
        FROM user_trips a JOIN user_trips b ON a.user_id < b.user_id
        WHERE wait_s <= 600 AND saved_m >= 2000 ORDER BY 5, 1, 2, 3, 4
        """)
    cell_coords = {
        cell: coords
        for cell, *coords in to_named_tuples(
            city.sql("SELECT cell_id, lon, lat FROM cells")
        )
    }
    expected, matched_trips = [], set()
    for pair in to_named_tuples(pairs):
        walk_distances = (
            haversine_m(*cell_coords[a], *cell_coords[b])
            for a, b in (pair[6:8], pair[8:])
        )
        if max(walk_distances) <= 1000 and not matched_trips & {pair[:2], pair[2:4]}:
            matched_trips |= {pair[:2], pair[2:4]}
            expected.append(pair[:6])
    assert_same_table(city.table(query), expected)
