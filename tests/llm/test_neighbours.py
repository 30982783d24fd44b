"""Test nearest neighbour search against a brute-force k-NN reference."""

import itertools
import math

import numpy as np
import pytest

from cellwake.llm import neighbours, queries
from cellwake.llm.kernels import multiprobe
from tests.compare import assert_same_table
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def table(spark, rows):
    return corpus.with_clashing_columns(corpus.table(spark, rows, VECTORS_SCHEMA))


def brute_force_knn(rows, query_ids, k):
    ids, vectors = zip(*sorted(rows))
    vectors = np.array(vectors, np.float32).astype(np.float64)
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids.index(query_id)]).sum(axis=1)
        top_k = [
            row for row in np.argsort(-scores, kind="stable") if ids[row] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return results


def make_clustered_vectors(n_rows, n_dimensions=24):
    rng = np.random.default_rng(13)
    centres = rng.standard_normal((n_rows // 40, n_dimensions))
    return rng.choice(centres, n_rows) + 0.2 * rng.standard_normal(
        (n_rows, n_dimensions)
    )


def compute_recall(actual, expected):
    actual, expected = (
        {(row[0], row[2]) for row in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_recall_on_sample_embeddings(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    rows = (
        queries.read(spark, tables, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    result_df = queries.nearest_embeddings(spark, tables)
    assert result_df.count() == len(expected)
    recall = neighbours.recall(
        result_df, corpus.table(spark, expected, result_df.schema.toDDL())
    )
    assert recall == compute_recall(result_df.collect(), expected) >= 0.9


def test_handles_varying_norms_and_duplicates_regardless_of_sharding(
    spark, monkeypatch
):
    vectors = make_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        0, 0.3, (3000, 1)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = table(spark, rows)
    result_df = neighbours.search(df, df.where("vec_id % 10 = 0"), k=10)
    assert (
        compute_recall(
            result_df.collect(), brute_force_knn(rows, range(0, 3000, 10), 10)
        )
        >= 0.9
    )
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 30_000)
    monkeypatch.setattr(neighbours, "WAVE_GROWTH", 2)
    assert_same_table(
        neighbours.search(df, df.where("vec_id % 10 = 0"), k=10), result_df
    )


@pytest.mark.parametrize("k", [2, 20])
def test_skips_invalid_rows_and_keeps_queries_with_empty_buckets(spark, k):
    valid = [
        (0, [1, 2]),
        (1, [-1, -2]),
        (5, [3, 0]),
        (3, [3, 0]),
        (-4, [3, 0]),
        (6, [1e-30, 1e30]),
    ]
    invalid = [None, [], [0, -0.0], [1, None], [math.nan, 1], [math.inf, 1], [1, 2, 3]]
    rows = [*valid, valid[0], (1, [9, 9]), (None, [5, 5]), *enumerate(invalid, 10)]
    narrow_family = multiprobe.HashFamily(
        radius=1e30, reach=1e-3, n_tables=2, n_hashes=8, n_probes=2
    )
    result_df = neighbours.search(
        table(spark, rows), table(spark, rows), k, narrow_family
    )
    assert_same_table(result_df, brute_force_knn(valid, dict(valid), k))


def test_ranks_scores_exactly_beyond_float32_precision(spark):
    rng = np.random.default_rng(14)
    vectors = rng.standard_normal(48) * (1 + 3e-7 * rng.standard_normal((3000, 48)))
    rows = list(enumerate(vectors.tolist()))
    df = table(spark, rows)
    result_df = neighbours.search(
        df, df.where("vec_id < 20"), 5, neighbours.EXACT_SEARCH
    )
    assert_same_table(result_df, brute_force_knn(rows, range(20), 5))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_fewer_than_two_vectors_returns_no_rows(spark, rows):
    result_df = neighbours.search(table(spark, rows), table(spark, rows))
    assert (result_df.columns, result_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_perturbations_cover_all_adjacent_buckets_in_expected_distance_order():
    perturbations = list(multiprobe.iter_perturbations(4))
    choices = itertools.product(*([(), (step,), (7 - step,)] for step in range(4)))
    assert sorted(perturbations) == sorted(
        tuple(sorted(sum(steps, ()))) for steps in choices
    )
    costs = [sum((step + 1) ** 2 for step in steps) for steps in perturbations]
    assert costs == sorted(costs)


def test_early_probes_find_most_neighbours_and_candidate_sets_stay_small():
    vectors = make_clustered_vectors(8000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    family = multiprobe.HashFamily(reach=0.3, n_tables=8, n_hashes=10, n_probes=200)
    nearest = np.argsort(-vectors[:100] @ vectors.T)[:, 1:11]
    hasher = multiprobe.Hasher(family, 24)
    n_probes = np.array(
        [hasher.probes_needed(q, vectors[ids]) for q, ids in zip(vectors, nearest)]
    )
    hit_counts = np.histogram(n_probes[np.isfinite(n_probes)], [1, 51, 101, 151, 201])[
        0
    ]
    assert list(hit_counts) == sorted(hit_counts, reverse=True)
    candidates = list(multiprobe.HashTables(family, vectors).candidates(vectors[:100]))
    assert (
        np.array(list(map(np.isin, nearest, candidates))) == np.isfinite(n_probes)
    ).all()
    assert (
        np.isfinite(n_probes).mean() > 0.85
        and np.mean(list(map(len, candidates))) < 160
    )
