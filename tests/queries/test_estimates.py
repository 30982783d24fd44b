"""Test queries that approximate, sample or add noise against exact values."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.city import covers_queries
from tests.compare import to_named_tuples


def assert_within_five_percent(errors, exact_counts):
    """Assert that 95% of errors are within max(5%, 2 users) and all are within three times that."""
    error_ratios = np.abs(errors) / np.maximum(
        0.05 * np.asarray(exact_counts, dtype=float), 2
    )
    assert (error_ratios > 1).sum() <= 0.05 * len(error_ratios)
    assert (error_ratios <= 3).all()


@covers_queries("approx_reach_rollup")
def test_reach(city, result):
    exact = city.sql(
        "SELECT ['zone_day', 'zone', 'day', 'all'][grouping(zone_id, day) + 1] AS level,"
        " zone_id, day, count(*) AS n_rows, count(DISTINCT user_id) AS n_users"
        " FROM (SELECT *, ts::DATE AS day FROM sightings)"
        " GROUP BY CUBE (zone_id, day) HAVING n_rows > 0"
    )
    joined = result.merge(exact)
    assert len(joined) == len(result) == len(exact)
    assert_within_five_percent(joined.est_users - joined.n_users, joined.n_users)


@covers_queries("approx_zone_overlap")
def test_zone_overlap(city, result):
    zone_users = city.sql(
        "SELECT zone_id, list(DISTINCT user_id) FROM sightings GROUP BY 1"
    )
    users_by_zone = {zone: set(ids) for zone, ids in to_named_tuples(zone_users)}
    pairs = [row[:2] for row in to_named_tuples(result)]
    assert sorted(pairs) == list(combinations(sorted(users_by_zone), 2))
    union_sizes = [len(users_by_zone[a] | users_by_zone[b]) for a, b in pairs]
    intersection_sizes = [len(users_by_zone[a] & users_by_zone[b]) for a, b in pairs]
    assert_within_five_percent(result.est_either - union_sizes, union_sizes)
    assert_within_five_percent(result.est_both - intersection_sizes, union_sizes)
    assert result.est_both.between(0, result.est_either).all()


@covers_queries("approx_dwell_quantiles")
def test_dwell_quantiles(city, result):
    visits = city.sql(
        "SELECT zone_id, list_sort(list((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6))"
        " FROM user_visits GROUP BY 1"
    )
    durations = dict(to_named_tuples(visits))
    expected_keys = [
        (zone, pct) for zone in sorted(durations) for pct in (25, 50, 75, 90, 99)
    ]
    assert sorted(row[:2] for row in to_named_tuples(result)) == expected_keys
    for zone, pct, n_visits, dwell_s in to_named_tuples(result):
        assert n_visits == len(durations[zone])
        ranks = np.flatnonzero(durations[zone] == dwell_s) + 1
        assert np.abs(ranks - n_visits * pct / 100).min() <= 1 + n_visits / 200


@covers_queries("approx_busy_devices")
def test_busy_devices(city, result):
    exact = city.sql(
        "SELECT received_ts::DATE AS delivery_day, user_id, count(*) AS n,"
        " (sum(n) OVER (PARTITION BY delivery_day))::BIGINT AS day_rows"
        " FROM signals WHERE user_id IS NOT NULL GROUP BY 1, 2"
    )
    joined = result.merge(exact)
    assert len(joined) == len(result)
    assert (joined.n * 100 >= joined.day_rows).sum() == (
        exact.n * 100 >= exact.day_rows
    ).sum()
    assert (joined.n * 200 >= joined.day_rows).all()
    assert ((joined.est_rows - joined.n).abs() * 200 <= joined.day_rows).all()


@covers_queries("similar_users")
def test_similar_users(city, result):
    user_cells = city.sql(
        "SELECT user_id, list(DISTINCT cell_id) AS cells FROM user_stays"
        " GROUP BY 1 HAVING len(cells) >= 5 ORDER BY 1"
    )
    expected = {
        (user_a, user_b, len(a & b), len(a & b) / len(a | b))
        for (user_a, a), (user_b, b) in combinations(
            [(u, set(c)) for u, c in to_named_tuples(user_cells)], 2
        )
        if 2 * len(a & b) >= len(a | b)
    }
    actual = set(to_named_tuples(result))
    assert len(actual) == len(result) and actual == expected


def to_unit_vectors(lon, lat):
    lon, lat = np.radians(lon), np.radians(lat)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


@covers_queries("mast_coverage_shares")
def test_coverage_shares_match_monte_carlo_estimate(city, result):
    masts = city.sql(
        "SELECT min(cell_id) AS id, lon, lat FROM cells WHERE lon + lat IS NOT NULL GROUP BY ALL"
    )
    zones = city.sql("SELECT zone_id, boundary FROM zones WHERE boundary IS NOT NULL")
    assert set(result.zone_id) == set(zones.zone_id)
    rng = np.random.default_rng(0)
    mast_vectors = to_unit_vectors(masts.lon, masts.lat).T
    for zone, boundary in to_named_tuples(zones):
        vertices = pd.DataFrame(list(boundary))
        lon, lat = rng.uniform(vertices.min(), vertices.max(), (100_000, 2)).T
        in_zone = brute_force.inside(list(boundary), lon, lat)
        batches = np.array_split(to_unit_vectors(lon[in_zone], lat[in_zone]), 100)
        nearest = np.concatenate(
            [(batch @ mast_vectors).argmax(axis=1) for batch in batches]
        )
        expected = masts.id.iloc[nearest].value_counts(normalize=True)
        shares = result[result.zone_id == zone].set_index("mast_id").share
        assert shares.sum() == pytest.approx(1) and (shares > 0).all()
        assert shares.sub(expected, fill_value=0).abs().max() < 0.008


@covers_queries("functional_regions")
def test_regions_are_connected_and_reach_greedy_modularity(city, result):
    trips = to_named_tuples(city.sql("SELECT origin_cell, dest_cell FROM user_trips"))
    endpoint_counts = pd.Series(
        [cell for trip in trips for cell in trip]
    ).value_counts()
    assert dict(zip(result.cell_id, result.n_trip_ends)) == endpoint_counts.to_dict()
    if result.empty:
        return
    region_by_cell = dict(zip(result.cell_id, result.region_id))
    assert brute_force.connected_component_ids(trips, region_by_cell) == region_by_cell
    np.testing.assert_allclose(
        result.modularity, brute_force.modularity(trips, region_by_cell), atol=1e-12
    )
    assert result.modularity[0] >= brute_force.greedy_modularity(trips) - 0.005


@covers_queries("private_presence_release")
def test_release_is_true_count_plus_laplace_noise(city, query, result):
    exact = city.sql("""
        WITH main AS (
            SELECT user_id, ts::DATE AS day, zone_id FROM sightings GROUP BY 1, 2, 3
            QUALIFY row_number() OVER (
                PARTITION BY user_id, day ORDER BY count(DISTINCT record_id) DESC, zone_id
            ) = 1
        ),
        grid AS (SELECT zone_id, DATE '2025-03-03' + n::INT AS day FROM zones, range(14) t(n))
        SELECT day, zone_id, count(user_id) AS n_users
        FROM grid LEFT JOIN main USING (day, zone_id) GROUP BY ALL
        """)
    joined = result.merge(exact)
    assert len(joined) == len(result) == len(exact)
    noise = joined.noisy_users - joined.n_users
    assert (noise.abs() < 25).all() and noise.is_unique
    if len(noise) >= 400:
        assert abs(noise.mean()) < 0.35 and 0.75 < noise.abs().mean() < 1.25
    assert list(pd.read_parquet(city.output(query))) == [
        "day",
        "zone_id",
        "noisy_users",
    ]


@covers_queries("pseudonymised_export")
def test_each_pseudonym_maps_to_one_consenting_user_day(city, result):
    exact = city.sql(
        "SELECT user_id || '/' || ts::DATE AS pseudonym,"
        " time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start, zone_id, count(*) AS n_points"
        " FROM clean_points"
        " WHERE user_id NOT IN (SELECT user_id FROM subscribers WHERE opted_out_ts IS NOT NULL)"
        " GROUP BY ALL"
    )

    def group_by_pseudonym(df):
        groups = df.groupby("pseudonym")
        return sorted(
            sorted(row[1:] for row in to_named_tuples(group)) for _, group in groups
        )

    assert group_by_pseudonym(result) == group_by_pseudonym(exact)


@covers_queries("stratified_user_panel")
def test_panel_samples_ten_percent_per_zone_with_full_trajectories(city, query, result):
    homes = city.sql(
        "SELECT user_id, zone_id FROM home_work_anchors WHERE kind = 'home'"
    )
    assert sorted(row[:2] for row in to_named_tuples(result)) == sorted(
        to_named_tuples(homes)
    )
    for _, stratum in result.groupby("home_zone"):
        n_sampled = math.ceil(len(stratum) / 10)
        assert stratum.is_drawn.sum() == n_sampled
        expected_stats = len(stratum), n_sampled, len(stratum) / n_sampled
        assert {row[2:5] for row in to_named_tuples(stratum)} == {expected_stats}
    points = city.sql("SELECT record_id, user_id FROM clean_points")
    columns = ["record_id", "weight"]
    stored = pd.read_parquet(city.output(query) / "points").reindex(columns=columns)
    assert sorted(to_named_tuples(stored)) == sorted(
        to_named_tuples(points.merge(result[result.is_drawn])[columns])
    )
