"""Test general-purpose operators against brute force, including large-input code paths."""

import random
from collections import namedtuple
from itertools import combinations, product

import numpy as np
import pytest

from cellwake.operators import (
    centrality,
    individual,
    joins,
    presence,
    ranking,
    regions,
    register,
    routing,
    similarity,
    sketches,
    spatial,
)
from tests import awkward_city, brute_force
from tests.build import at, ring, table
from tests.compare import assert_same_table, to_pandas, haversine_m, to_named_tuples

POSITIONS_SCHEMA = "id BIGINT, lon DOUBLE, lat DOUBLE"


@pytest.mark.parametrize(
    ("interpolate", "method"), [(False, "inverted_cdf"), (True, "linear")]
)
def test_percentiles_are_exact(spark, interpolate, method):
    rng = np.random.default_rng(0)
    normal_samples = rng.normal(0, 1000, 999).round(-1).tolist()
    groups = [[5.0], [1.0, 2.0], [0.0] * 70 + [1.0] * 30, normal_samples]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    percentiles = {"p1": 1, "p50": 50, "p70": 70, "p100": 100}
    df = table(spark, "k INT, v DOUBLE", rows)
    percents = list(percentiles.values())
    expected = [
        (k, *np.percentile(v, percents, method=method)) for k, v in enumerate(groups)
    ]
    assert_same_table(
        ranking.compute_exact_percentiles(df, ["k"], "v", percentiles, interpolate),
        expected,
    )


def test_nearest_in_time_join_breaks_ties_by_lowest_id(spark):
    rng = random.Random(0)
    events = [
        (rng.randrange(2), rng.randrange(-60, 60), event_id)
        for event_id in rng.sample(range(60), 60)
    ]
    queries = list(product(range(3), range(-65, 65)))
    result = joins.join_nearest_in_time(
        table(
            spark, "user_id INT, ts TIMESTAMP", [(user, at(m)) for user, m in queries]
        ),
        table(
            spark,
            "user_id INT, ts TIMESTAMP, id INT",
            [(u, at(m), i) for u, m, i in events],
        ),
        "id",
        tolerance_s=120,
    )

    def find_nearest_id(user, minute):
        candidates = [
            (abs(m - minute), i)
            for u, m, i in events
            if u == user and abs(m - minute) <= 2
        ]
        return min(candidates, default=(None, None))[1]

    expected = [
        (user, at(minute), find_nearest_id(user, minute)) for user, minute in queries
    ]
    assert_same_table(result.select("user_id", "ts", "nearest.id"), expected)


def test_salted_join_matches_plain_join_on_skewed_keys(spark):
    left = spark.range(60).selectExpr("if(id < 40, 0, id % 7) AS key", "id % 50 AS a")
    right = spark.range(45).selectExpr("if(id < 20, id % 2, id) AS key", "id AS b")
    assert_same_table(
        joins.salted_join(left, right, ["key"], block_rows=4), left.join(right, "key")
    )


def test_blocked_cross_join_returns_each_zone_pair_once(spark):
    matrix = joins.cross_join_zones(
        spark.range(11).toDF("a"), spark.range(7).toDF("b"), block_zones=3
    )
    assert_same_table(matrix, product(range(11), range(7)))


def test_point_in_polygon_includes_edges_and_excludes_concavities_at_any_scale(spark):
    concave_outline = [(0, 0), (4, 0), (4, 4), (2, 2), (0, 4)]
    polygons = [
        (1, ring(*concave_outline)),
        (2, ring(*reversed(concave_outline))),
        (3, ring((-170, -80), (170, -80), (0, 1.5))),
        (4, ring((1, 1), (1.0001, 1), (1, 1.0001))),
        (5, None),
    ]
    venues_by_point = {
        (1, 1): [1, 2, 3, 4],
        (2, 2): [1, 2],
        (3, 3): [1, 2],
        (2, 3): [],
        (2, 0): [1, 2, 3],
    }
    venues_by_point |= {(-1, 4): [], (5, 0): [], (-100, -70): [3], (None, 1): []}
    points = table(
        spark,
        POSITIONS_SCHEMA,
        [(i, *point) for i, point in enumerate(venues_by_point)],
    )
    venues = table(
        spark, "venues", [(i, None, None, outline) for i, outline in polygons]
    )
    result = spatial.join_points_in_polygons(
        points, venues, "venue_id", "outline"
    ).select("id", "venue_id")
    assert_same_table(
        result,
        [(i, venue) for i, ids in enumerate(venues_by_point.values()) for venue in ids],
    )


@pytest.mark.parametrize("k", [1, 3, 500])
def test_nearest_sites_are_found_at_any_distance(spark, k):
    rng = np.random.default_rng(1)

    def generate_coords(n):
        cluster = rng.normal((10, 50), 0.02, (n, 2))
        return [
            *cluster,
            *rng.uniform((-180, -90), (180, 90), (n // 5, 2)),
            (179.999, 0),
            (30, 90),
        ]

    sites = [
        (i, *coords)
        for i, coords in enumerate([*generate_coords(100), (10, 50), (10, 50)])
    ]
    points = [
        (i, *coords)
        for i, coords in enumerate([*generate_coords(60), (10, 50), (-179.999, 0)])
    ]
    result = spatial.nearest(
        table(spark, POSITIONS_SCHEMA, points),
        table(spark, "road_nodes", sites),
        "node_id",
        k,
    )
    expected = [
        (point_id, site_id, rank)
        for point_id, lon, lat in points
        for rank, (_, site_id) in enumerate(
            sorted((haversine_m(lon, lat, x, y), i) for i, x, y in sites)[:k], 1
        )
    ]
    assert_same_table(result.select("id", "node_id", "nearness"), expected)


def test_kernel_wraps_around_date_line_and_pole(spark):
    cells = table(spark, "cells", [(1, 180.0, 0.0, 1), (2, 0.0, 90.0, 1)])
    shares = to_pandas(presence.compute_kernel_shares(cells, 1500.0, 100))
    assert shares.groupby("cell_id").share.sum().tolist() == pytest.approx([1, 1])
    assert set(shares[shares.cell_id == 1].grid_x) == {-18000, 17999}
    assert sorted(shares[shares.cell_id == 2].grid_x) == list(range(-18000, 18000))


@pytest.mark.parametrize(
    "max_broadcast_links", [10_000, 0], ids=["in tasks", "with joins"]
)
def test_broadcast_and_join_routing_break_ties_identically(spark, max_broadcast_links):
    city = awkward_city.tables()
    nodes, links = (
        table(spark, name, city[name]) for name in ("road_nodes", "road_links")
    )
    links = routing.filter_usable_links(links, nodes)
    pairs = [*product([22, 100], [0, 22, 33, 44, 99, 100]), (11, 32), (11, 32)]
    pairs_df = table(spark, "origin_node BIGINT, dest_node BIGINT", pairs)
    result = routing.find_fastest_routes(pairs_df, links, max_broadcast_links).collect()
    best_routes = {
        origin: brute_force.fastest_routes(origin, links.collect())
        for origin in (11, 22, 100)
    }
    expected = {(a, b, *best_routes[a][b]) for a, b in pairs if b in best_routes[a]}
    assert sorted((a, b, ms, tuple(ids[::-1])) for a, b, ms, ids in result) == sorted(
        expected
    )


def test_sum_match_lengths_equals_brute_force_substring_search():
    rng = random.Random(3)
    for _ in range(500):
        cells = rng.choices(
            range(rng.randint(1, 4)), k=rng.randrange(20)
        ) * rng.randint(1, 3)
        assert individual.sum_match_lengths(
            cells
        ) == brute_force.sum_shortest_novel_lengths(cells)


def test_sum_match_lengths_is_subquadratic_on_long_sequences():
    n = 400_000
    assert individual.sum_match_lengths([7] * n) == sum(
        min(i, n - i) + 1 for i in range(n)
    )
    assert individual.sum_match_lengths(range(n)) == n


def test_regions_recover_planted_communities(spark):
    communities = [range(start, start + 5) for start in (0, 10, 20, 30)]
    trips = [
        pair for community in communities for pair in combinations(community, 2)
    ] * 3
    trips += [(0, 11), (12, 23), (24, 30), (100, 101)]
    trips_df = table(spark, "origin_cell BIGINT, dest_cell BIGINT", trips)
    result = to_pandas(regions.functional_regions(trips_df))
    expected = {cell: cell // 10 * 10 for trip in trips for cell in trip}
    assert dict(zip(result.cell_id, result.region_id)) == expected
    np.testing.assert_allclose(
        result.modularity, brute_force.modularity(trips, expected)
    )


def enumerate_set_partitions(size):
    labellings = [[]]
    for _ in range(size):
        labellings = [
            [*prefix, label]
            for prefix in labellings
            for label in range(max(prefix, default=-1) + 2)
        ]
    return (dict(enumerate(labels)) for labels in labellings)


@pytest.mark.parametrize("n_extra", [0, 16], ids=["ring", "tangle"])
def test_regions_have_near_optimal_modularity(spark, n_extra):
    rng = random.Random(5)
    trips = [(i, (i + 1) % 9) for i in range(9)] + [
        rng.sample(range(9), 2) for _ in range(n_extra)
    ]
    result = regions.functional_regions(
        table(spark, "origin_cell BIGINT, dest_cell BIGINT", trips)
    )
    max_modularity = max(
        brute_force.modularity(trips, partition)
        for partition in enumerate_set_partitions(9)
    )
    assert result.first().modularity >= max_modularity - 0.05


def test_coverage_shares_are_accurate_for_zones_with_slivers(spark):
    outlines = {
        1: [
            (0, 0),
            (0.1, 0),
            (0.1, 0.002),
            (0.0002, 0.002),
            (0.0002, 0.202),
            (0, 0.202),
        ],
        2: [
            (0, 0),
            (0.1, 0),
            (0.06, 0.003),
            (0.05001, 0.003),
            (0.05, 0.9),
            (0.05, 0.003),
            (0.02, 0.003),
        ],
    }
    triangles = {
        1: [(0, 1, 2), (0, 2, 3), (0, 3, 4), (0, 4, 5)],
        2: [(0, 1, 2), (0, 2, 6), (3, 4, 5)],
    }
    rng = np.random.default_rng(1)
    masts = rng.uniform((0, 0), (0.1, 0.01), (12, 2))
    cells = table(spark, "cells", [(i, *mast, None) for i, mast in enumerate(masts)])
    zones = table(
        spark,
        "zones",
        [(z, *[None] * 5, ring(*vertices)) for z, vertices in outlines.items()],
    )
    result = to_pandas(register.compute_coverage_shares(cells, zones))
    for zone, outline in outlines.items():
        vertices = np.array(outline)[np.array(triangles[zone])]
        areas = np.abs(np.linalg.det(vertices[:, 1:] - vertices[:, :1]))
        sampled = rng.choice(vertices, 300_000, p=areas / areas.sum())
        lon, lat = np.einsum(
            "nc,ncx->xn", rng.dirichlet([1, 1, 1], len(sampled)), sampled
        )
        nearest = haversine_m(lon[:, None], lat[:, None], *masts.T).argmin(axis=1)
        zone_rows = result[result.zone_id == zone]
        shares = np.bincount(zone_rows.mast_id, zone_rows.share, 12)
        np.testing.assert_allclose(
            shares, np.bincount(nearest, minlength=12) / len(sampled), atol=0.004
        )


def test_pagerank_on_long_chain_with_dangling_node(spark):
    chain = spark.range(29).selectExpr(
        "id from_cell", "id + 1 to_cell", "3L n_transitions"
    )
    visits = np.cumsum(0.85 ** np.arange(30))
    result = centrality.pagerank(chain).select("cell_id", "score")
    assert_same_table(result, enumerate(visits / visits.sum()), rtol=1e-7)


@pytest.mark.parametrize("crowd_size", [0, 3, 1000])
def test_deferring_skewed_dates_preserves_all_companions(spark, crowd_size):
    rng = random.Random(3)
    Trip = namedtuple("trip", "user depart arrive")
    departures = {
        (rng.randrange(14), 1440 * rng.randrange(5) + rng.randrange(-15, 15))
        for _ in range(90)
    }
    trips = [
        Trip(user, start, start + rng.choice([20, 30]))
        for user, start in sorted(departures)
    ]
    days_by_pair = {}
    for a, b in product(trips, trips):
        if (
            a.user < b.user
            and max(abs(a.depart - b.depart), abs(a.arrive - b.arrive)) <= 10
        ):
            days_by_pair.setdefault((a.user, b.user), []).append(
                min(a.depart, b.depart) // 1440
            )
    expected = [
        (*pair, len(days), len(set(days)))
        for pair, days in days_by_pair.items()
        if len(set(days)) >= 3
    ]
    trips_df = table(
        spark,
        "user_id INT, origin_cell INT, dest_cell INT, depart_ts TIMESTAMP, arrive_ts TIMESTAMP",
        [(t.user, 1, 2, at(t.depart), at(t.arrive)) for t in trips],
    )
    assert expected
    assert_same_table(
        similarity.find_travel_companions(trips_df, crowd_size=crowd_size), expected
    )


def test_sketches_stay_accurate_at_capacity(spark):
    signals = spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS user_id",
        "timestamp_seconds(0) AS ts",
        "timestamp_seconds(0) AS received_ts",
    )
    [heavy_hitter] = to_named_tuples(
        to_pandas(sketches.find_heavy_hitter_devices(signals))
    )
    assert heavy_hitter.user_id == -1 and heavy_hitter.est_rows == pytest.approx(
        4000, abs=400
    )

    zone_expr = "explode(filter(array(1L, 2L), zone -> zone != id % 3)) AS zone_id"
    points = spark.range(300_000).selectExpr(
        "id AS user_id", "timestamp_seconds(0) AS ts", zone_expr
    )
    assert sketches.estimate_zone_overlap(points).first() == pytest.approx(
        (1, 2, 300_000, 100_000), rel=0.05
    )
    totals = (
        sketches.roll_up_reach(sketches.build_reach_sketches(points))
        .where("level = 'all'")
        .first()
    )
    assert totals.est_users == pytest.approx(300_000, rel=0.05)
