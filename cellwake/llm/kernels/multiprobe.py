"""Multi-probe LSH (Lv et al. 2007) over p-stable projections (Datar et al. 2004)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from cellwake.llm.kernels import arrays

# Slot width as a multiple of the neighbour distance (HashFamily.reach).
SLOT_WIDTH = 2.5
PROBES_PER_TABLE = 48

_ROWS_PER_BATCH = 256
# With its input scaled by this factor, the logistic function approximates the normal CDF.
_PROBIT_SCALE = 1.702


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters: ``n_tables`` tables, each keyed by ``n_hashes`` quantised projections.

    The projections are Gaussian, and each query probes ``n_probes`` buckets. ``radius`` is the
    largest norm of any indexed vector. ``reach`` is the distance, after
    :func:`project_to_unit_sphere`, within which most target neighbours lie. The defaults put every
    row in a single bucket, which makes the search exact.
    """

    radius: float = 1.0
    reach: float = 1.0
    n_tables: int = 1
    n_hashes: int = 0
    n_probes: int = 1
    seed: int = 0


def project_to_unit_sphere(
    vectors: np.ndarray, radius: float | None = None
) -> np.ndarray:
    """Map vectors to a unit sphere, where rows closer to a query have a larger inner product.

    Rows are divided by ``radius`` and queries by their own norm, then an extra coordinate pads
    each vector to unit length (Bachrach et al. 2014).
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = norms if radius is None else radius
    return np.hstack(
        [vectors / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))]
    )


def iter_perturbations(n_hashes: int) -> Iterator[tuple[int, ...]]:
    """Yield all perturbation sets (steps into adjacent slots), most likely to succeed first.

    Steps are numbered by the distance from the query to the slot boundary they cross, so steps
    ``j`` and ``2 * n_hashes - 1 - j`` go in opposite directions and are mutually exclusive.
    """
    max_step = 2 * n_hashes - 1
    heap = [(1, (0,))] if n_hashes else []
    yield ()
    while heap:
        _, steps = heapq.heappop(heap)
        if not any(max_step - step in steps for step in steps):
            yield steps
        if steps[-1] < max_step:
            for successor in ((*steps[:-1], steps[-1] + 1), (*steps, steps[-1] + 1)):
                heapq.heappush(
                    heap, (sum((step + 1) ** 2 for step in successor), successor)
                )


class Hasher:
    """The hash functions of a family. A bucket key is a random linear combination of slots."""

    def __init__(self, family: HashFamily, n_dimensions: int) -> None:
        rng = np.random.default_rng(family.seed)
        shape = (family.n_tables, family.n_hashes)
        self.family = family
        self._axes = rng.standard_normal((n_dimensions + 1, *shape)) / (
            SLOT_WIDTH * family.reach
        )
        self._offsets = rng.random(shape)
        # Small enough that the sum of a few factors is exact in float64.
        self._factors = rng.integers(1 << 47, size=shape)
        self._table_keys = rng.integers(1 << 62, size=family.n_tables)
        perturbations = list(
            islice(iter_perturbations(family.n_hashes), PROBES_PER_TABLE)
        )
        self._takes_step = np.zeros((2 * family.n_hashes, len(perturbations)))
        for probe_idx, steps in enumerate(perturbations):
            self._takes_step[list(steps), probe_idx] = 1

    def _project(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's key in every table and its fractional position within each slot."""
        projected = np.tensordot(points, self._axes, 1) + self._offsets
        slots = np.floor(projected)
        keys = (
            np.einsum("pth,th->pt", slots.astype(np.int64), self._factors)
            + self._table_keys
        )
        return keys, projected - slots

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's bucket key in every table."""
        batches = (
            project_to_unit_sphere(batch, self.family.radius)
            for batch in _split_into_batches(vectors)
        )
        return np.concatenate([self._project(batch)[0] for batch in batches])

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's buckets across all tables, most likely to hold a neighbour first."""
        keys, position = self._project(project_to_unit_sphere(queries))
        margin, delta = (
            np.minimum(position, 1 - position),
            np.where(position < 0.5, -1, 1) * self._factors,
        )
        order = np.argsort(margin, axis=2)
        margin, delta = (
            np.take_along_axis(values, order, 2) for values in (margin, delta)
        )
        distances = np.concatenate([margin, 1 - margin[..., ::-1]], axis=2)
        key_deltas = np.concatenate([delta, -delta[..., ::-1]], axis=2).astype(
            np.float64
        )
        # A neighbour's projection is normal around the query's and may cross either slot boundary.
        p_cross = 1 / (1 + np.exp(_PROBIT_SCALE * SLOT_WIDTH * distances))
        log_p_stay = np.log1p(-p_cross - p_cross[..., ::-1])
        log_p_hit = (np.log(p_cross) - log_p_stay) @ self._takes_step + log_p_stay.sum(
            2, keepdims=True
        ) / 2
        buckets = keys[..., None] + (key_deltas @ self._takes_step).astype(np.int64)
        top_idx = np.argsort(-log_p_hit.reshape(len(queries), -1))[
            :, : self.family.n_probes
        ]
        return np.take_along_axis(buckets.reshape(len(queries), -1), top_idx, 1)

    def probes_needed(self, query: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return how many probes of ``query`` it takes to find each neighbour, or inf if missed."""
        (probes,), keys = self.probes(query[None]), self.keys(neighbours)
        order = np.argsort(probes)
        probe_idx = order.take(np.searchsorted(probes, keys, sorter=order), mode="clip")
        return np.where(probes[probe_idx] == keys, probe_idx + 1, np.inf).min(axis=1)


class HashTables:
    """The LSH index for one shard of vectors."""

    def __init__(self, family: HashFamily, vectors: np.ndarray) -> None:
        self._hasher = Hasher(family, vectors.shape[1])
        keys = self._hasher.keys(vectors).ravel()
        order = np.argsort(keys)
        bucket_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
        self._keys = keys[order[bucket_starts]]
        self._bounds = np.append(bucket_starts, len(keys))
        self._rows = (order // family.n_tables).astype(np.int32)

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows in each query's probed buckets, sorted and deduplicated across tables."""
        for batch in _split_into_batches(queries):
            probes = np.sort(self._hasher.probes(batch))
            bucket_idx = np.minimum(
                np.searchsorted(self._keys, probes), len(self._keys) - 1
            )
            starts = self._bounds[bucket_idx]
            sizes = (self._bounds[bucket_idx + 1] - starts) * (
                self._keys[bucket_idx] == probes
            )
            for query_starts, query_sizes in zip(starts, sizes):
                rows = np.sort(
                    self._rows[arrays.concat_ranges(query_starts, query_sizes)]
                )
                yield rows[arrays.run_start_mask(rows)]


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    ]
