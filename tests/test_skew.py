"""Tests for data skew: hot users and cells are split across tasks without changing results."""

import itertools
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from cellwake.operators import (
    cleaning,
    contacts,
    distance_stays,
    flows,
    individual,
    load,
    oscillations,
    pooling,
    segmentation,
    similarity,
    timeline,
)
from cellwake.plans import mobility
from cellwake.plans.tables import Tables
from tests import brute_force
from tests.build import CELLS, at, table, parse_track, write_tables
from tests.compare import assert_same_table, to_pandas, to_named_tuples

TRIPS_SCHEMA = "user_id LONG, origin_cell LONG, dest_cell LONG, depart_ts TIMESTAMP, distance_m DOUBLE"
CROWD_SIZE = 200_000
"""A user count large enough that enumerating all pairs would not finish in reasonable time."""


def make_noisy_trajectories(rng, n_users):
    """Generate signal rows with stays, oscillations and jumps, plus slice boundaries per user.

    The number of boundaries per user ranges from one to one per record.
    """
    rows, boundaries = [], {}
    for user in range(n_users):
        minute, observations = 0, []
        while len(observations) < 60:
            pattern = rng.choice(["A", "A", "B", "C", "AB", "AZ", "AZB", "ABC"])
            for i in range(rng.randrange(1, 9)):
                minute += rng.choice([1, 1, 5, 5, 10, 10, 60, 61])
                observations.append(f"{pattern[i % len(pattern)]}@{minute}")
        user_rows = parse_track(" ".join(observations), user)
        rows += user_rows
        epoch = at(0).replace(1970, 1, 1)
        boundary_rows = rng.sample(
            user_rows, rng.choice([1, 3, 10, 20, 40, len(user_rows)])
        )
        boundaries[user] = sorted(
            int((row[2] - epoch).total_seconds() * 1e6) for row in boundary_rows
        )
    return rows, boundaries


@pytest.mark.parametrize(
    "operator",
    [
        lambda points, noise: timeline.apply_steps(points, noise),
        segmentation.visits,
        segmentation.detect_stays,
        flows.cell_transitions,
        distance_stays.stays_by_distance,
        individual.radius_of_gyration,
        segmentation.visit_counts,
    ],
    ids=[
        "points",
        "visits",
        "stays",
        "transitions",
        "stays by distance",
        "radii",
        "visit counts",
    ],
)
def test_results_are_independent_of_slice_boundaries(spark, cells, operator):
    rows, boundaries = make_noisy_trajectories(random.Random(1), n_users=150)
    points = cleaning.locate(table(spark, "signals", rows), cells)
    sliced, unsliced = (
        operator(
            timeline.apply_cuts(points, boundaries_by_user),
            noise=cleaning.build_noise_rules(),
        )
        for boundaries_by_user in (boundaries, {})
    )
    assert_same_table(
        sliced.drop(*timeline.SLICE_COLUMNS), unsliced.drop(*timeline.SLICE_COLUMNS)
    )


def make_skewed_feed(spark, hot_user_micros_expr):
    """Generate 90,000 records, a third from user 0 with timestamps given by a SQL expression of id."""
    return spark.range(90_000).selectExpr(
        "id AS record_id",
        "if(id % 3 = 0, 0, id % 2999 + 1) AS user_id",
        f"timestamp_micros(if(id % 3 = 0, {hot_user_micros_expr}, id * 1000000)) AS ts",
        "1L AS cell_id",
    )


@pytest.mark.parametrize(
    "flood_micros",
    ["id * 1000000", "if(id % 300 = 0, id * 1000000, id)"],
    ids=["steady", "burst"],
)
def test_hot_user_is_split_into_small_slices(spark, flood_micros):
    slices = timeline.with_slices(make_skewed_feed(spark, flood_micros))
    sizes = slices.groupBy("user_id", *timeline.SLICE_COLUMNS).count()
    assert sizes.agg(F.max("count")).first()[0] < 0.03 * 90_000
    assert sizes.where("is_split AND user_id != 0").isEmpty()


def test_same_timestamp_records_are_deduplicated_before_shuffle(spark, cells, capsys):
    signals = make_skewed_feed(spark, "5")
    points = cleaning.raw_points(signals, cells)
    assert_same_table(points.where("user_id = 0").select("record_id"), [(0,)])
    points.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("partial_min_by") > plan.rindex("Exchange hashpartitioning")


def test_trips_use_one_pruned_scan_and_one_shuffle_of_records(spark, tmp_path, capsys):
    rows, _ = make_noisy_trajectories(random.Random(2), n_users=3)
    Tables(
        spark, write_tables(tmp_path / "tables", signals=rows, cells=CELLS)
    ).trips().explain()
    plan = capsys.readouterr().out
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffle_keys == ["user_id", "user_id, is_split, slice_no"]
    assert (
        plan.count("FileScan") == 2
        and "event_type" not in plan
        and "Python" not in plan
    )
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(ts), IsNotNull(cell_id)]" in plan
    )


@pytest.mark.parametrize(
    "measure", [mobility.radius_of_gyration, mobility.location_entropy]
)
def test_per_user_metrics_scan_records_once(spark, tmp_path, capsys, measure):
    rows, _ = make_noisy_trajectories(random.Random(2), n_users=3)
    measure(
        spark, write_tables(tmp_path / "tables", signals=rows, cells=CELLS)
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (2, 2)


def test_sliced_oscillation_detection_matches_brute_force_on_one_hour_burst(
    spark, cells
):
    rng = random.Random(4)
    rows, boundaries = make_noisy_trajectories(rng, n_users=40)
    rows += [
        (10**6 + i, 99, at(i / 100), rng.choice([1, 1, 2, 3]), None, at(60))
        for i in range(6000)
    ]
    boundaries[99] = timeline.plan_cuts(table(spark, "signals", rows))[99]
    points = timeline.apply_cuts(table(spark, "signals", rows), boundaries)
    assert (
        points.groupBy("user_id", "slice_no").count().agg(F.max("count")).first()[0]
        < 300
    )
    expected = brute_force.find_oscillations(to_named_tuples(to_pandas(points)))
    assert_same_table(oscillations.find_oscillations(points), expected)


def test_prefix_filter_bounds_keys_and_candidates_when_all_users_share_a_cell(spark):
    def make_cell_sets(n_sets):
        cells_expr = (
            "transform(sequence(0, 7), i -> i * 1000 + pmod(hash(id, i), 1 + 30 * i))"
        )
        return spark.range(n_sets).selectExpr(
            f"{cells_expr} AS cells", "id AS set_id", "8 AS size"
        )

    assert [
        similarity.generate_prefix_keys(make_cell_sets(n), 4, 0.5).count() / n
        for n in (10, 10_000)
    ] == [70, 70]
    assert (
        similarity.find_candidate_set_pairs(
            make_cell_sets(6000), min_similarity=0.5, min_places=5
        ).count()
        < 60
    )


@pytest.mark.parametrize(("min_similarity", "min_places"), [(0.5, 5), (0.6, 1)])
def test_similarity_join_finds_all_pairs_across_set_sizes(
    spark, min_similarity, min_places
):
    rng = random.Random(7)
    sizes = [
        size
        for size in (1, 2, 5, 6, 8, 9, 12, 16, 17, 32, 64, 65, 128)
        for _ in range(20)
    ]
    cell_sets = [
        set(rng.sample(range(size + rng.randint(0, size)), size)) for size in sizes
    ]
    rows = [
        (user, cell) for user, user_cells in enumerate(cell_sets) for cell in user_cells
    ]
    expected = [
        (user_a, user_b, len(a & b), len(a & b) / len(a | b))
        for (user_a, a), (user_b, b) in itertools.combinations(enumerate(cell_sets), 2)
        if len(a & b) / len(a | b) >= min_similarity
        and min(len(a), len(b)) >= min_places
    ]
    stays = table(spark, "user_id LONG, cell_id LONG", rows)
    assert_same_table(
        similarity.similar_users(stays, min_similarity, min_places), expected
    )


def test_companion_candidates_exclude_users_who_share_only_one_trip(spark):
    # Each of six days has 229 trains with 229 seats. Only users 0 and 229 * 229 share a train twice.
    users = spark.range(229 * 229 + 1).selectExpr(
        "id AS user_id", "id % (229 * 229) AS seat"
    )
    trips = users.withColumn("day", F.explode(F.lit(list(range(6))))).selectExpr(
        "user_id",
        "(seat + day * (seat DIV 229)) % 229 AS origin_cell",
        "-1L AS dest_cell",
        "timestamp_seconds(day * 86400 + 30000) AS depart_ts",
        "timestamp_seconds(day * 86400 + 32000) AS arrive_ts",
    )
    candidates = similarity._find_companion_candidates(
        *similarity._bucket_trips(trips, 600), 600, 3, 50
    )
    assert_same_table(candidates, [(0, 229 * 229)])


def test_contact_counting_and_tracing_avoid_pair_explosion(spark):
    stays = spark.range(CROWD_SIZE).selectExpr(
        "id AS user_id",
        "1L AS cell_id",
        "timestamp_millis(86400000 + id * 20) AS start_ts",
        "timestamp_seconds(86400 + 7200) AS end_ts",
    )
    matrix = contacts.build_contact_matrix(stays, table(spark, "subscribers", []))
    assert_same_table(matrix.select("n_contacts"), [(CROWD_SIZE * (CROWD_SIZE - 1),)])
    exposed = contacts.trace_exposure(
        stays, stays.where("user_id < 50000"), date(1970, 1, 1)
    )
    assert_same_table(
        exposed.groupBy("generation").count(), [(0, 50_000), (1, CROWD_SIZE - 50_000)]
    )


def test_companion_search_avoids_pair_explosion_when_all_users_share_two_trips(spark):
    trips = spark.range(CROWD_SIZE).selectExpr(
        "id", "explode(sequence(0, if(id < 2, 2, 1))) AS day"
    )
    trips = trips.selectExpr(
        "id AS user_id",
        "1L AS origin_cell",
        "2L AS dest_cell",
        "timestamp_seconds(day * 86400 + 30000) AS depart_ts",
        "timestamp_seconds(day * 86400 + 32000) AS arrive_ts",
    )
    assert_same_table(similarity.find_travel_companions(trips), [(0, 1, 3, 3)])


def test_ride_pooling_avoids_pair_explosion(spark, cells):
    trips = spark.range(20_000).selectExpr(
        "id AS user_id",
        "id % 2 + 1 AS origin_cell",
        "3L AS dest_cell",
        "timestamp_micros(pmod(xxhash64(id), 600000000)) AS depart_ts",
        "2100D AS distance_m",
    )
    pooled = pooling.pool_rides(trips, cells).selectExpr(
        "explode(array(user_a, user_b))"
    )
    assert pooled.count() == pooled.distinct().count() == 20_000


def test_simultaneous_departures_are_paired_in_user_id_order(spark, cells):
    trips = spark.range(20_002).selectExpr(
        "id AS user_id",
        "pmod(xxhash64(id), 2) + 1 AS origin_cell",
        "3L AS dest_cell",
        "timestamp_seconds(if(id = 0, 5, 0)) AS depart_ts",
        "2100D AS distance_m",
    )
    pooled = pooling.pool_rides(trips, cells).select("user_a", "user_b", "wait_s")
    assert_same_table(
        pooled, [(0, 20_001, 5.0), *((a, a + 1, 0.0) for a in range(1, 20_000, 2))]
    )


def test_evenly_spaced_trips_are_pooled_in_few_rounds(spark, cells, monkeypatch):
    calls, original_fn = [], pooling._first_choices
    monkeypatch.setattr(
        pooling, "_first_choices", lambda *args: calls.append(1) or original_fn(*args)
    )
    trips = spark.range(2000).selectExpr(
        "id AS user_id",
        "1L AS origin_cell",
        "3L AS dest_cell",
        "timestamp_seconds(id) AS depart_ts",
        "2100D AS distance_m",
    )
    pooled = pooling.pool_rides(trips, cells).select("user_a", "user_b")
    assert_same_table(pooled, [(user, user + 1) for user in range(0, 2000, 2)])
    assert len(calls) <= 4


def test_small_sweep_blocks_preserve_tie_break_order(spark, monkeypatch):
    monkeypatch.setattr(pooling, "SWEEP_TRIPS", 25)
    monkeypatch.setattr(pooling, "MIN_PROGRESS", 1)
    rng = random.Random(8)
    matched_trips = set()
    expected = []
    collinear_cells = table(
        spark, "cells", [*((n, 10 + n / 100, 50.0, 1) for n in range(5)), CELLS[-1]]
    )
    rows = [
        (user, rng.randrange(5), 26, at(2 * rng.randrange(40)), 9e3)
        for user in range(200)
    ]
    pairs = [(abs(a[3] - b[3]), a, b) for a, b in itertools.combinations(rows, 2)]
    for wait, a, b in sorted(pairs):
        if wait.seconds <= 600 and abs(a[1] - b[1]) <= 1 and not matched_trips & {a, b}:
            matched_trips |= {a, b}
            expected.append((a[0], b[0]))
    pooled = pooling.pool_rides(table(spark, TRIPS_SCHEMA, rows), collinear_cells)
    assert_same_table(pooled.select("user_a", "user_b"), expected)


def test_simultaneous_trips_are_paired_greedily_when_some_origins_are_too_far_apart(
    spark,
):
    collinear_cells = table(
        spark, "cells", [*((n, 10 + n / 100, 50.0, 1) for n in range(3)), CELLS[-1]]
    )
    rows = [
        (user, origin, 26, at(0), 9000.0)
        for user, origin in enumerate([0, 2, 1, 0, 2, 1])
    ]
    pooled = pooling.pool_rides(table(spark, TRIPS_SCHEMA, rows), collinear_cells)
    assert_same_table(pooled.select("user_a", "user_b"), [(0, 2), (1, 4), (3, 5)])


def test_busy_hour_of_hot_cell_is_found_across_slices(spark, cells):
    busy_hours = load.find_busy_hours(make_skewed_feed(spark, "7200000000 + id"), cells)
    assert_same_table(
        busy_hours.select("n_records", "busy_records"),
        [(87_600, 32_400), (2_400, 2_400)],
    )
