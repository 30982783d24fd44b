"""Test model fitting on data with a known solution and on degenerate data."""

from itertools import permutations

import numpy as np
import pytest

from cellwake.functions import clock
from cellwake.models import (
    balancing,
    clustering,
    forecast,
    gap_filling,
    gravity,
    next_place,
    population,
    training,
)
from cellwake.models.forest import Classifier
from tests.build import at, table
from tests.compare import assert_same_table, to_pandas

PAIRS_SCHEMA = "home_zone INT, work_zone INT, n_users DOUBLE, population INT, jobs INT, distance_m DOUBLE"
TRIPS_SCHEMA = "user_id BIGINT, origin_cell BIGINT, origin_zone BIGINT, dest_zone BIGINT, depart_ts TIMESTAMP"
GRAVITY_EXPONENTS = list(gravity.FACTORS.values())


def make_zone_pairs(spark, n_users, jobs=(5, 900, 40, 7, 300)):
    residents = (100, 20, 3000, 50, 700)
    pairs = [
        (a, b, residents[a], jobs[b], 500.0 * abs(a - b))
        for a, b in permutations(range(5), 2)
    ]
    return table(
        spark,
        PAIRS_SCHEMA,
        [(a, b, n_users(*factors), *factors) for a, b, *factors in pairs],
    )


def test_gravity_model_recovers_known_exponents(spark):
    pairs = make_zone_pairs(
        spark,
        lambda residents, jobs, metres: 3 * residents**0.8 * jobs**1.1 / metres**1.5,
    )
    assert gravity.fit_gravity(pairs).select(
        GRAVITY_EXPONENTS
    ).first() == pytest.approx((0.8, 1.1, -1.5))


@pytest.mark.parametrize(
    "arguments",
    [
        {"n_users": lambda *_: 0.0},
        {"n_users": lambda residents, jobs, metres: float(metres == 500)},
        {
            "n_users": lambda residents, jobs, metres: residents / metres,
            "jobs": [9] * 5,
        },
    ],
    ids=["nobody commutes", "only neighbours do", "all zones have equal jobs"],
)
def test_gravity_model_is_null_without_unique_maximum(spark, arguments):
    fitted = gravity.fit_gravity(make_zone_pairs(spark, **arguments))
    assert_same_table(
        fitted.select("fitted_users", *GRAVITY_EXPONENTS), [(None,) * 4] * 20
    )


def test_accelerated_balancing_matches_plain_ipf_in_far_fewer_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(balancing, "MAX_STEPS", 60)
    census = [(1, 100, 100), (2, 300, 290), (3, None, 10), (4, 1, 0)]
    zones = table(
        spark, "zones", [(z, None, None, p, j, None, None) for z, p, j in census]
    )
    observed = [(1, 1, 2000), (1, 2, 1), (2, 2, 500), (2, 3, 1), (3, 1, 9), (9, 9, 9)]
    commutes = table(
        spark, "home_zone BIGINT, work_zone BIGINT, n_users BIGINT", observed
    )
    matrix = np.array([[2000, 1, 0], [0, 500, 1], [0, 0, 0]]) + 0.01
    for _ in range(20_000):
        matrix *= (np.array([100, 300, 1]) * 400 / 401 / matrix.sum(axis=1))[:, None]
        matrix *= np.array([100, 290, 10]) / matrix.sum(axis=0)
    result = to_pandas(balancing.balance(commutes, zones)).pivot(
        index="home_zone", columns="work_zone"
    )
    np.testing.assert_allclose(result.commuters, matrix, rtol=1e-8)


def test_mixture_can_predict_zone_ranked_second_in_each_shared_context(spark):
    od_pairs = [(5, 60)] * 10 + [(5, 70)] * 9 + [(6, 80)] * 30 + [(6, 70)] * 20
    history = [
        (user, cell, 50, zone, at(0)) for user, (cell, zone) in enumerate(od_pairs)
    ]
    model = next_place.fit(table(spark, TRIPS_SCHEMA, history))
    unseen_user_df = table(spark, TRIPS_SCHEMA, [(999, 5, 50, 0, at(1440))])
    assert next_place.predict(model, unseen_user_df).first().predicted_zone == 70


def test_holdout_estimate_is_null_when_other_zones_have_equal_density(spark):
    census = [(1, 100), (2, 100), (3, 400), (4, None)]
    zones = table(
        spark, "zones", [(z, None, None, p, None, 1.0, None) for z, p in census]
    )
    users = table(
        spark,
        "zone_id BIGINT, night_users BIGINT",
        [(1, 10), (2, 10), (3, 20), (4, 30)],
    )
    result = population.estimate_population(users, zones).drop(
        "night_users", "population"
    )
    assert_same_table(
        result, [(1, 100, 100), (2, 100, 100), (3, 400, None), (4, 900, 900)]
    )


def test_forecast_does_not_leak_future_data(spark):
    rows = [(at(0), 1, 4), (at(1440), 1, 999), (at(1500), 1, 999), (at(1440), 2, 999)]
    series = table(spark, "slot_start TIMESTAMP, zone_id BIGINT, n_users BIGINT", rows)
    result = forecast.forecast_presence(series, at(1440).date()).select(
        "zone_id", "forecast_users"
    )
    assert_same_table(result, [(1, 4), (1, 4), (2, 0)])


def test_next_place_prefers_user_history_and_falls_back_to_global_history(spark):
    history = [(1, 5, 50, 60, at(0))] * 2 + [
        (user, 5, 50, 70, at(0)) for user in range(2, 9)
    ]
    test_rows = [(1, 5, 50, 0, at(1440)), (99, 5, 50, 0, at(0)), (98, 6, 51, 0, at(0))]
    test_df = table(spark, TRIPS_SCHEMA, test_rows)
    for trips, expected in ((history, [60, 70, 70]), ([], [None] * 3)):
        predicted = next_place.predict(
            next_place.fit(table(spark, TRIPS_SCHEMA, trips)), test_df
        )
        assert_same_table(
            predicted.select("user_id", "predicted_zone"), zip([1, 99, 98], expected)
        )


def test_saved_classifier_reloads_and_gives_unseen_classes_zero_probability(
    spark, tmp_path
):
    classifier = Classifier(
        features=["x"], label="kind", classes=["low", "high", "unseen"]
    )
    df = spark.range(100).selectExpr(
        "nullif(id, 0) AS x", "if(id < 50, 'low', 'high') AS kind"
    )
    classifier.fit(df, str(tmp_path))
    result = to_pandas(classifier.predict(Classifier.load(str(tmp_path)), df))
    assert (result.predicted == result.kind).mean() > 0.95
    assert all(probabilities[2] == 0 for probabilities in result.probabilities)


def test_training_is_independent_of_input_partitioning(spark, tmp_path):
    classifier = Classifier(features=["x"], label="kind", classes=["a", "b"], n_trees=3)
    df = spark.range(300).selectExpr(
        "id % 40 AS x", "if(hash(id) > 0, 'a', 'b') AS kind"
    )
    models = (classifier.fit(df.repartition(n), f"{tmp_path}/{n}") for n in (1, 7))
    first, second = (classifier.predict(model, df).collect() for model in models)
    assert first == second


def test_duplicate_training_examples_are_preserved(spark):
    df = spark.range(25_000).selectExpr("array(least(id, 1)) AS v")
    ordered_df = training.order_deterministically(df, df.v)
    assert_same_table(
        ordered_df.groupBy("features").count().select("count"), [(1,), (24_999,)]
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 5, 6])
def test_cluster_count_is_capped_by_distinct_vector_count(spark, n_distinct):
    df = spark.range(200).selectExpr(
        f"array(double(least(id, {n_distinct - 1})), 0D) AS v"
    )
    labels = to_pandas(clustering.cluster(df, "v", "label", k=5, starts=1)).label
    assert set(labels) == set(range(min(n_distinct, 5)))


def test_gap_filling_does_not_leak_masked_hours(spark, cells):
    def run_gap_filling(masked_zone):
        rows = [
            (1, at(0), 101),
            (1, at(60), masked_zone),
            (1, at(120), None),
            (2, at(60), masked_zone),
        ]
        hourly = table(
            spark, "user_id BIGINT, slot_start TIMESTAMP, observed_zone BIGINT", rows
        )
        return gap_filling.fill_gaps(hourly, cells, clock.hour("slot_start") == 1)

    for masked_zone in (102, 126):
        assert_same_table(
            run_gap_filling(masked_zone).select("filled_zone"), [(101,)] * 4
        )
