"""Tests for k-anonymity, graph colouring, job assignment, change points and rate and hazard models."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from cellwake.models import departure, factors
from cellwake.operators import anonymity, change_points, code_plan, job_swaps
from cellwake.plans.tables import Tables
from tests import brute_force
from tests.build import CELLS, MONDAY, at, table, parse_track, write_tables
from tests.compare import assert_same_table, to_pandas, haversine_m


def test_mondrian_matches_brute_force_for_groups_above_task_row_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(anonymity, "MAX_TASK_ROWS", 400)
    monkeypatch.setattr(anonymity, "SKETCH_ACCURACY", 20)
    rng = np.random.default_rng(0)
    users = np.where(rng.random(1500) < 1 / 3, 0, rng.integers(60, size=1500))
    rows = [(user, int(rng.integers(30)), rng.random()) for user in users.tolist()]
    rows += [(user % 50, -1, 0.0) for user in range(1500)]
    df = table(spark, "user_id LONG, x LONG, y DOUBLE", rows)
    actual = anonymity.mondrian_partition(df, {"x": 10, "y": 0.5}, k=4).groupBy("group")
    actual = to_pandas(
        actual.agg({"*": "count", "x": "sum", "user_id": "sum"}).drop("group")
    )
    expected = brute_force.median_split_groups(rows, [10, 0.5], k=4)
    summaries = [[len(group), *np.sum(group, axis=0)[:2]] for group in expected]
    assert sorted(actual[sorted(actual)].to_numpy().tolist()) == sorted(summaries)
    assert max(map(len, expected)) == 1500


@pytest.mark.parametrize(
    "groups", [[(9, 5), (6, 4)], [(9, 5), (5, 5)]], ids=["exposed", "lost"]
)
def test_k_anonymity_check_rejects_small_groups_and_missing_trips(spark, groups):
    with pytest.raises(RuntimeError):
        anonymity.verify_k_anonymity(
            table(spark, "n_trips LONG, n_users LONG", groups), n_trips=15, k=5
        )


def test_release_is_empty_with_fewer_than_k_users(spark, cells):
    schema = "user_id LONG, origin_cell LONG, dest_cell LONG, depart_ts TIMESTAMP"
    trips = table(
        spark, schema, [(minute % 4, 1, 3, at(minute)) for minute in range(40)]
    )
    generalised = anonymity.generalise_trips(trips, cells, k=5)
    assert generalised.release.isEmpty() and generalised.audit.isEmpty()


def test_code_plan_check_rejects_duplicate_code_in_neighbourhood(spark):
    pairs = [(a, b) for a in range(3) for b in range(3) if abs(a - b) <= 1]
    neighbours = table(spark, "cell_id LONG, other LONG", pairs)
    with pytest.raises(RuntimeError, match="code 0 is not unique around cell 1"):
        code_plan.verify_code_plan(
            table(spark, "cell_id LONG, code INT", [(0, 0), (1, 1), (2, 0)]), neighbours
        )


def test_transportation_solver_matches_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(30):
        costs, (homes, jobs) = rng.integers(9, size=(4, 4)), rng.integers(
            4, size=(2, 6)
        )
        supply, demand = (
            np.bincount(locations, minlength=4) for locations in (homes, jobs)
        )
        plan = job_swaps.solve_transportation_problem(costs, supply, demand)
        assert plan.min() >= 0 and [*plan.sum(axis=1), *plan.sum(axis=0)] == [
            *supply,
            *demand,
        ]
        min_cost = min(
            costs[homes, assignment].sum()
            for assignment in itertools.permutations(jobs)
        )
        assert (plan * costs).sum() == min_cost


def test_job_assignment_with_small_blocks_is_within_one_percent_of_optimum(
    spark, monkeypatch
):
    monkeypatch.setattr(job_swaps, "BLOCK_FLOWS", 150)
    rng = np.random.default_rng(3)
    homes = rng.normal(50, 0.1, (600, 2))
    jobs = rng.normal(50.02, (0.05, 0.12), (600, 2))
    cells = table(
        spark, "cells", [(n, *coords, 1) for n, coords in enumerate([*homes, *jobs])]
    )
    flows = spark.range(600).selectExpr(
        "id AS home_cell", "id + 600 AS work_cell", "1000000L AS n"
    )
    actual = to_pandas(job_swaps.optimise_job_assignment(flows, cells))
    assert sorted([*actual.home_cell, *actual.work_cell]) == list(range(1200))
    costs = haversine_m(*homes.T[:, :, None], *jobs.T)
    min_cost = brute_force.min_assignment_cost(costs, tolerance=0.1)
    assert costs[actual.home_cell, actual.work_cell - 600].sum() <= 1.01 * min_cost


@pytest.mark.parametrize(("min_size", "penalty"), [(1, 2.0), (5, 0.5), (24, 5.0)])
def test_pruned_change_point_search_finds_optimal_segmentation(min_size, penalty):
    rng = np.random.default_rng(4)
    level_shifts = rng.normal(0, 2, (60, 200)) * (rng.random((60, 200)) < 0.06)
    series = level_shifts.cumsum(axis=1) + rng.normal(size=level_shifts.shape)
    min_costs = brute_force.min_segmentation_costs(series, min_size, penalty)
    for values, min_cost in zip(series, min_costs):
        starts = np.unique(
            change_points.find_optimal_segments(values, min_size, penalty)
        )
        segments = np.split(values, starts[1:])
        assert min(map(len, segments)) >= min_size
        cost = (
            sum(len(segment) * segment.var() + penalty for segment in segments)
            - penalty
        )
        assert cost == pytest.approx(min_cost)


def test_reloaded_factor_model_matches_poisson_regression(spark, tmp_path):
    rng = np.random.default_rng(5)
    a = rng.integers(3, size=900)
    b = rng.integers(4, size=900)
    exposure = rng.uniform(1, 9, 900)
    observed = rng.poisson(exposure * np.exp(0.5 * a - 0.3 * b))
    design = np.hstack([np.eye(3)[a], np.eye(4)[b, 1:]])
    weights = np.zeros(6)
    for _ in range(50):
        mean = exposure * np.exp(design @ weights)
        weights += np.linalg.solve(
            design.T * mean @ design, design.T @ (observed - mean)
        )
    columns = (values.tolist() for values in (np.arange(900), a, b, exposure, observed))
    df = table(
        spark, "id LONG, a LONG, b LONG, exposure DOUBLE, observed LONG", zip(*columns)
    )
    unregularised_factors = {
        f"by_{key}": factors.Factor((key,), prior=1e-9) for key in "ab"
    }
    factors.fit(df, unregularised_factors, str(tmp_path), default_rate=1.0, sweeps=3)
    actual = factors.FactorModel.load(spark, str(tmp_path)).with_rate(df)
    assert_same_table(
        actual.select("id", "rate"), enumerate(np.exp(design @ weights)), rtol=1e-5
    )


def test_censored_stays_do_not_bias_departure_probability(spark, tmp_path):
    rng = np.random.default_rng(6)
    mean_s = np.tile([3000, 12_000], 4000)
    departure_s = rng.exponential(mean_s)
    censoring_s = rng.exponential(4000, len(mean_s))
    rows = zip(
        mean_s.tolist(),
        np.minimum(departure_s, censoring_s).tolist(),
        (departure_s < censoring_s).tolist(),
    )
    stays = table(
        spark, "user_id LONG, dwell_s DOUBLE, departed BOOLEAN", rows
    ).selectExpr(
        "*",
        "timestamp(0) start_ts",
        "1 cell_id",
        "0 hour",
        "true is_weekday",
        "'long' arrival",
    )
    predictions = to_pandas(
        departure.predict(departure.fit(stays, str(tmp_path)), stays)
    ).groupby("user_id")
    for name, horizon_s in departure.HORIZONS_S.items():
        true_probabilities = -np.expm1(-horizon_s / mean_s[:2])
        np.testing.assert_allclose(
            predictions[name].mean(), true_probabilities, atol=0.04
        )


def test_holdout_data_does_not_leak_into_training_stays(spark, tmp_path):
    signals = parse_track("A@-90 A@-60 C@-10 C@30", 1) + parse_track(
        "A@-50 A@-20 A@20", 2
    )
    tables = Tables(spark, write_tables(tmp_path / "in", signals=signals, cells=CELLS))
    episodes = departure.build_episodes(tables.before(MONDAY.date()).stays())
    assert_same_table(episodes.select("dwell_s", "departed"), [(1800, False)] * 2)
