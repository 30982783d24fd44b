"""Test queries with many valid results: check constraints and compare with reference solvers."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.city import covers_queries
from tests.compare import assert_same_table, haversine_m, to_named_tuples


@covers_queries("k_anonymous_trip_release")
def test_k_anonymous_groups_match_reference_median_splits(city, query, result):
    trips = city.sql("""
        SELECT user_id, a.lon, a.lat, b.lon, b.lat, epoch_us(depart_ts)
        FROM user_trips
        JOIN cells a ON a.cell_id = origin_cell JOIN cells b ON b.cell_id = dest_cell
        WHERE user_id NOT IN (SELECT user_id FROM subscribers WHERE opted_out_ts IS NOT NULL)
        """)
    groups = brute_force.median_split_groups(
        to_named_tuples(trips), [0.01] * 4 + [3600e6], 5
    )
    expected = []
    for group in groups:
        users, *quasi_identifiers = zip(*group)
        bounds = [agg(values) for values in quasi_identifiers for agg in (min, max)]
        expected += [
            (row[0], row[-1], len(group), len(set(users)), *bounds) for row in group
        ]
    assert_same_table(city.table(query).drop_columns("group_id"), expected)
    release = pd.read_parquet(city.output(query))
    assert list(release) == list(result)[2:] and (release.n_users >= 5).all()
    assert len(release) == result.group_id.nunique() == len(groups)
    assert set(to_named_tuples(release)) == set(to_named_tuples(result[list(release)]))


@covers_queries("cell_code_plan")
def test_code_plan_matches_greedy_coloring(city, query):
    cells = to_named_tuples(city.sql("FROM cell_conflicts"))
    codes = brute_force.greedy_coloring(
        {cell: set(conflicts) for cell, _, conflicts in cells}
    )
    expected = [(cell, n, len(conflicts), codes[cell]) for cell, n, conflicts in cells]
    assert_same_table(city.table(query), expected)
    assert len(pd.read_parquet(city.output(query))) == len(expected)


@covers_queries("excess_commuting")
def test_job_assignment_preserves_marginals_and_minimises_distance(city, result):
    commuters = city.sql(
        "SELECT home_cell, work_cell, a.lon, a.lat, b.lon, b.lat FROM user_anchors"
        " JOIN cells a ON a.cell_id = home_cell JOIN cells b ON b.cell_id = work_cell"
        " WHERE home_cell != work_cell"
    )
    key_cols = ["home_cell", "work_cell"]
    assert (
        not result.duplicated(key_cols).any()
        and result.eval("n_observed + n_assigned > 0").all()
    )
    observed, assigned = (
        result.loc[result.index.repeat(result[col])] for col in list(result)[3:5]
    )
    assert sorted(to_named_tuples(observed[key_cols])) == sorted(
        to_named_tuples(commuters[key_cols])
    )
    assert all(sorted(assigned[col]) == sorted(commuters[col]) for col in key_cols)
    coords = commuters.iloc[:, 2:].to_numpy().T
    costs = haversine_m(*coords[:2, :, None], *coords[2:])
    min_cost = brute_force.min_assignment_cost(costs, tolerance=0.01)
    assert assigned.distance_m.sum() == pytest.approx(
        min_cost, abs=0.01 * len(commuters)
    )
    np.testing.assert_allclose(
        (1 - result.excess_share) * np.trace(costs), min_cost, rtol=1e-4
    )


@covers_queries("cell_load_change_points")
def test_segments_cover_period_at_minimum_cost(city, result):
    hourly_load = city.sql("FROM cell_load_residuals ORDER BY cell_id, slot_start")
    joined = hourly_load.merge(result).query("from_ts <= slot_start < until_ts")
    segments = joined.groupby(["cell_id", "from_ts"])
    assert (
        len(joined)
        == len(hourly_load)
        == len(joined.drop_duplicates(["cell_id", "slot_start"]))
    )
    assert len(segments) == len(result) and (segments.size() >= 24).all()
    np.testing.assert_allclose(joined.mean_users, segments.n_users.transform("mean"))
    np.testing.assert_allclose(
        joined.mean_residual, segments.residual.transform("mean"), atol=1e-9
    )
    by_cell = joined.assign(
        error=(joined.residual - joined.mean_residual) ** 2
    ).groupby("cell_id")
    min_costs = brute_force.min_segmentation_costs(
        hourly_load.residual.to_numpy().reshape(-1, 336), 24, 5
    )
    for cost in (
        by_cell.cost.min(),
        by_cell.error.sum() + 5 * (by_cell.from_ts.nunique() - 1),
    ):
        np.testing.assert_allclose(cost, min_costs, atol=1e-7)


@covers_queries("demand_spatial_clusters")
def test_moran_statistics_match_sql_and_p_values_match_exact_distribution(
    city, query, result
):
    assert_same_table(
        city.table(query).select(range(5)), city.defined("mast_demand_moran")
    )
    assert (result.p_value.isna() == result.local_i.isna()).all()
    counts = result.groupby("hour_of_day").n_trips.agg(sorted)
    n_neighbours = min(8, result.mast_id.nunique() - 1)

    @cache
    def null_distribution(hour, focal_count):
        other_counts = list(counts[hour])
        other_counts.remove(focal_count)
        return brute_force.subset_sum_distribution(other_counts, n_neighbours)

    for row in to_named_tuples(result):
        mean, expected = np.mean(counts[row.hour_of_day]), "none"
        if row.p_value <= 0.05 and row.local_i:
            levels = (
                "high" if n > mean else "low" for n in (row.n_trips, row.neighbour_mean)
            )
            expected = "_".join(levels)
        assert row.cluster == expected
        if not np.isnan(row.p_value):
            pmf = null_distribution(row.hour_of_day, row.n_trips)
            observed = round(row.neighbour_mean * n_neighbours)
            exact_p = min(pmf[: observed + 1].sum(), pmf[observed:].sum())
            assert row.p_value == pytest.approx(exact_p, abs=0.005 + exact_p / 20)


@covers_queries("time_until_departure")
def test_departure_probabilities_are_concordant_and_calibrated_on_holdout(
    city, query, result
):
    expected = city.sql("""
        SELECT s.user_id, start_ts, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6,
            depart_ts IS NOT NULL
        FROM user_stays s LEFT JOIN user_trips t ON t.user_id = s.user_id AND depart_ts = end_ts
        WHERE start_ts >= '2025-03-13'
        """)
    assert_same_table(city.table(query).select(range(4)), to_named_tuples(expected))
    assert result.eval("0 <= leave_1h <= leave_3h <= 1").all()
    if len(result) >= 1000:
        dwell, departed, risk = (
            result[col].to_numpy() for col in ("dwell_s", "departed", "leave_3h")
        )
        concordance_signs = [
            np.sign(r - risk[dwell > d])
            for d, r in zip(dwell[departed], risk[departed])
        ]
        assert (
            1 + sum(map(np.sum, concordance_signs)) / sum(map(len, concordance_signs))
        ) / 2 >= 0.69
        for probabilities, horizon_s in (
            (result.leave_1h, 3600),
            (result.leave_3h, 10_800),
        ):
            observed = brute_force.kaplan_meier(dwell, departed, horizon_s)
            assert probabilities.mean() == pytest.approx(observed, abs=0.08)
