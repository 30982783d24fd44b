"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Rows are hash-partitioned into shards by id, so duplicate vectors and skewed buckets spread across
tasks. Each task builds its shard's hash tables once and streams the queries in batches. A query
probes its own and perturbed buckets in order of estimated success probability, and the candidates
from all tables are merged and ranked by exact score. The result does not depend on the sharding.

Shards are searched in waves of increasing size. Each wave emits only candidates that improve on the
current top k, so the rows shuffled per query grow logarithmically with the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.llm.kernels import multiprobe
from cellwake.llm.kernels.multiprobe import HashFamily
from cellwake.llm.side_table import SideTable
from cellwake.sources import writers
from cellwake.sources.workspace import ScratchSpace, materialize

# Maximum number of vector components and hash table entries that a task indexes at once.
SHARD_VALUES = 8 << 20
QUERIES_PER_BLOCK = 1024
WAVE_GROWTH = 8
MAX_HASHES = 32

EXACT_SEARCH = HashFamily()

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_MIN_REACH = 1e-6
# Rows gathered per chunk, few enough to stay in the CPU cache until they are scored.
_CACHED_ROWS = 1024


@dataclass(frozen=True)
class TuningConfig:
    """Settings for tuning the hash family.

    An exact search over all rows gives the true neighbours of up to ``n_trials`` sample queries.
    Tuning picks the longest hash keys that still reach the target ``recall`` on those neighbours
    when probing at most ``max_probes`` buckets across ``n_tables`` tables.
    """

    recall: float = 0.95
    n_trials: int = 100
    n_tables: int = 64
    max_probes: int = 1024


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    hashing: TuningConfig | HashFamily = TuningConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score`` in double precision; ties go to the smaller id. A query whose
    buckets hold fewer than ``k`` rows falls back to exact search. ``hashing`` is either a tuning
    config or a fixed hash family, such as ``EXACT_SEARCH``.

    A row is dropped if its id is null, or if its vector is null, empty or all zeros, has a null,
    infinite or NaN component, or differs from the most common length in ``vectors`` (the shorter on
    a tie). Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored, and
    empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with ScratchSpace() as scratch:
        valid_vectors = scratch.table(_clean_embeddings(vectors))
        length_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        n_dimensions, n_rows = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        has_expected_length = F.size("embedding") == n_dimensions
        corpus = _Corpus(
            valid_vectors.where(has_expected_length), n_rows, n_dimensions, scratch
        )
        queries = scratch.table(_clean_embeddings(queries).where(has_expected_length))
        family = (
            corpus.fit(queries, k, hashing)
            if isinstance(hashing, TuningConfig)
            else hashing
        )
        neighbours = corpus.nearest(queries, k, family)
        complete_query_ids = neighbours.where(F.col("rank") == k).select("query_id")
        incomplete_queries = scratch.table(
            queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if family != EXACT_SEARCH and not incomplete_queries.isEmpty():
            fallback = corpus.nearest(incomplete_queries, k, EXACT_SEARCH)
            neighbours = neighbours.join(
                complete_query_ids, "query_id", "left_semi"
            ).unionByName(fallback)
        return materialize(neighbours.select("query_id", "rank", "vec_id", "score"))


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``, or 1 if ``exact`` is empty."""
    n_exact = exact.count()
    return (
        exact.join(approximate, ["query_id", "vec_id"]).count() / n_exact
        if n_exact
        else 1.0
    )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    valid_df = df.where(
        f"vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND {is_finite}"
    )
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(column).to_numpy()
    return values.astype(np.float64).reshape(len(column), -1)


@dataclass(frozen=True)
class _Corpus:
    """The validated, materialized vectors to search."""

    rows: DataFrame
    n_rows: int
    n_dimensions: int
    scratch: ScratchSpace

    def fit(self, queries: DataFrame, k: int, config: TuningConfig) -> HashFamily:
        """Return the most selective hash family that meets the target recall on sample queries."""
        sample_queries = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
            config.n_trials
        )
        pairs = (
            self.nearest(sample_queries, k, EXACT_SEARCH)
            .join(self.rows, "vec_id")
            .join(sample_queries.toDF("query_id", "query"), "query_id")
            .toArrow()
        )
        if not len(pairs):
            return EXACT_SEARCH
        squared_norm = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
        radius = self.rows.selectExpr(f"sqrt(max({squared_norm}))").first()[0]
        query_vectors = _to_matrix(pairs["query"])
        neighbour_vectors = _to_matrix(pairs["embedding"])
        return _tune_hash_family(
            pairs["query_id"].to_numpy(),
            query_vectors,
            neighbour_vectors,
            radius,
            config,
        )

    def nearest(self, queries: DataFrame, k: int, family: HashFamily) -> DataFrame:
        """Rank and materialize the top ``k`` rows from each query's probed buckets."""
        spark = self.rows.sparkSession
        scratch = self.scratch
        rows_per_shard = max(1, SHARD_VALUES // (self.n_dimensions + family.n_tables))
        score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        top_k = writers.empty(spark, f"{_NEIGHBOURS_SCHEMA}, rank int")
        for wave in self._waves(rows_per_shard):
            thresholds = (
                top_k.where(F.col("rank") == k)
                .drop("rank")
                .toDF("vec_id", "last_id", "to_beat")
            )
            wave_queries = scratch.table(queries.join(thresholds, "vec_id", "left"))
            search_partition = partial(
                _search_shards, SideTable(wave_queries), family, k, rows_per_shard
            )
            candidates = wave.mapInArrow(search_partition, _NEIGHBOURS_SCHEMA).union(
                top_k.drop("rank")
            )
            ranked = candidates.withColumn("rank", F.row_number().over(score_window))
            top_k = scratch.replace(top_k, ranked.where(F.col("rank") <= k))
            scratch.release(wave_queries)
        return top_k

    def _waves(self, rows_per_shard: int) -> Iterator[DataFrame]:
        """Yield hash-based subsets of the rows in increasing size, with about one shard per task."""
        n_shards = max(1, math.ceil(self.n_rows / rows_per_shard))
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
        start = 0
        while start < n_shards:
            end = WAVE_GROWTH * max(start, 1)
            n_tasks = max(min(end, n_shards) - start, min(n_cores, WAVE_GROWTH))
            yield self.rows.where(shard_id.between(start, end - 1)).coalesce(n_tasks)
            start = end


def _tune_hash_family(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    neighbour_vectors: np.ndarray,
    radius: float,
    config: TuningConfig,
) -> HashFamily:
    """Increase the hash key length while the target recall is met within the probe limit."""
    distances = np.linalg.norm(
        multiprobe.project_to_unit_sphere(query_vectors)
        - multiprobe.project_to_unit_sphere(neighbour_vectors, radius),
        axis=1,
    )
    search_distance = max(
        float(np.quantile(distances, config.recall, method="higher")), _MIN_REACH
    )
    query_masks = [query_ids == query_id for query_id in np.unique(query_ids)]
    best_family = EXACT_SEARCH
    for n_hashes in range(1, MAX_HASHES + 1):
        family = HashFamily(
            radius, search_distance, config.n_tables, n_hashes, config.max_probes
        )
        hasher = multiprobe.Hasher(family, query_vectors.shape[1])
        probe_counts = [
            hasher.probes_needed(query_vectors[mask][0], neighbour_vectors[mask])
            for mask in query_masks
        ]
        n_probes = np.quantile(
            np.concatenate(probe_counts), config.recall, method="higher"
        )
        if n_probes > config.max_probes:
            break
        best_family = replace(
            family, n_probes=max(int(n_probes), min(config.n_tables, family.n_probes))
        )
    return best_family


def _search_shards(
    queries: SideTable,
    family: HashFamily,
    k: int,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in _iter_shards(batches, size):
        shard = _Shard(table.sort_by("vec_id"), family)
        for block in queries.batches(QUERIES_PER_BLOCK):
            yield shard.search(block, k)


def _iter_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= size:
            table = pa.Table.from_batches(buffer)
            yield table[:size]
            buffer = table[size:].to_batches()
            n_buffered = n_buffered - size
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _scale_by_max_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by a common factor so the largest norm is 1, and cast to float32."""
    scaled = vectors / np.abs(vectors).max()
    return (scaled / np.linalg.norm(scaled, axis=-1).max()).astype(np.float32)


class _Shard:
    """An in-memory shard of vectors, sorted by id, with its hash tables."""

    def __init__(self, table: pa.Table, family: HashFamily) -> None:
        self._ids = table["vec_id"].to_numpy()
        self._vectors = _to_matrix(table["embedding"])
        self._tables = multiprobe.HashTables(family, self._vectors)
        self._rough = _scale_by_max_norm(self._vectors)

    def _contenders(self, indices: np.ndarray, query: np.ndarray, n: int) -> np.ndarray:
        """Keep the ``indices`` that could be in the top ``n``, given worst-case float32 error."""
        if len(indices) <= n:
            return indices
        unit_query = _scale_by_max_norm(query)
        chunks = (
            indices[start : start + _CACHED_ROWS]
            for start in range(0, len(indices), _CACHED_ROWS)
        )
        approx_scores = np.concatenate(
            [self._rough.take(chunk, 0) @ unit_query for chunk in chunks]
        )
        error_bound = (len(query) + 4) * np.finfo(np.float32).eps
        return indices[
            approx_scores >= np.partition(approx_scores, -n)[-n] - 2 * error_bound
        ]

    def search(self, block: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return up to ``k`` best candidates per query that outrank its current k-th result."""
        vectors = _to_matrix(block["embedding"])
        results = []
        queries = block.drop_columns("embedding").to_pylist()
        for query, vector, indices in zip(
            queries, vectors, self._tables.candidates(vectors)
        ):
            indices = self._contenders(indices, vector, k + 1)
            # Unlike matmul, einsum sums every row in the same order, so duplicates tie exactly.
            ids = self._ids[indices]
            scores = np.einsum("rd,d->r", self._vectors.take(indices, 0), vector)
            is_eligible = ids != query["vec_id"]
            if (threshold := query["to_beat"]) is not None:
                is_eligible &= (scores > threshold) | (
                    (scores == threshold) & (ids < query["last_id"])
                )
            top_k = np.flatnonzero(is_eligible)
            if len(top_k) > k:
                top_k = top_k[scores[top_k] >= np.partition(scores[top_k], -k)[-k]]
            top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
            results.append(
                (np.full(len(top_k), query["vec_id"]), ids[top_k], scores[top_k])
            )
        columns = list(map(np.concatenate, zip(*results)))
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])
