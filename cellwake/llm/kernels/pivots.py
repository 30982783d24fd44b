"""Pivotal prefix filtering: select each word's rarest bigrams and disjoint pivots among them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellwake.llm.kernels import arrays, strings

GRAM_SIZE = 2
# One edit changes at most GRAM_SIZE grams, and at most one of any set of disjoint grams.
PREFIX, N_PIVOTS = GRAM_SIZE + 1, 2
MIN_LENGTH = GRAM_SIZE * N_PIVOTS
# Grams are counted in a fixed number of hash slots, regardless of the alphabet. Any consistent
# global ordering finds all pairs.
N_SLOTS = 1 << 16

_POSITION_BITS = 32
_INFINITE_COST = 1 << 61


def compute_gram_slots(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of every bigram, in order, and each word's offsets into that array."""
    utf32_bytes = (
        strings.to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le")
    )
    code_points = np.frombuffer(utf32_bytes, "<u4")
    lengths = pc.utf8_length(words).to_numpy()
    gram_starts = arrays.concat_ranges(
        arrays.sizes_to_bounds(lengths)[:-1], lengths - 1
    )
    slots = ((code_points[gram_starts] << 8) + code_points[gram_starts + 1]) % N_SLOTS
    return slots, arrays.sizes_to_bounds(lengths - 1)


class GramOrder:
    """Orders a word's grams by ascending frequency, and identical grams by position."""

    def __init__(self, slots: np.ndarray, counts: np.ndarray) -> None:
        self._slots, self._counts = slots, counts

    def prefixes(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each prefix gram's word index, word's last prefix key, position and pivot flag.

        An edit can shift a gram by one position and push it past the end of the prefix, so an
        identical gram directly after the last prefix gram is included too.
        """
        counts = np.zeros(N_SLOTS, np.int64)
        counts[self._slots] = self._counts
        ranks = np.argsort(arrays.stable_argsort(counts))
        slots, bounds = compute_gram_slots(words)
        word_idx = arrays.bounds_to_row_indices(bounds)
        position = np.arange(len(slots)) - bounds[word_idx]
        keys = ranks[slots] << _POSITION_BITS | position
        prefix_idx = _select_prefix_indices(keys, bounds)
        is_pivot = np.zeros(len(slots), bool)
        is_pivot[prefix_idx] = select_min_weight_disjoint_grams(
            position[prefix_idx], counts[slots[prefix_idx]]
        )
        prefix_end = keys[prefix_idx[:, -1]][word_idx]
        in_prefix = keys <= prefix_end + 1
        return (
            word_idx[in_prefix],
            prefix_end[in_prefix],
            position[in_prefix].astype(np.int32),
            is_pivot[in_prefix],
        )


def _select_prefix_indices(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices of each word's ``PREFIX`` smallest keys, in ascending key order."""
    keys, indices = keys.copy(), []
    for _ in range(PREFIX):
        indices.append(
            bounds[:-1] + np.minimum.reduceat(keys, bounds[:-1]) % (1 << _POSITION_BITS)
        )
        keys[indices[-1]] = _INFINITE_COST
    return np.column_stack(indices)


def select_min_weight_disjoint_grams(
    positions: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``N_PIVOTS`` disjoint grams with minimum total weight in each row.

    Uses dynamic programming: the best selection ending at a gram extends the best shorter
    selection that ends before it. The low bits of each cost are a bitmask of the selected grams.
    """
    bits = 1 << np.arange(positions.shape[1])
    gram_cost = best_cost = weights << len(bits) | bits
    precedes = positions[:, :, None] + GRAM_SIZE <= positions[:, None, :]
    for _ in range(N_PIVOTS - 1):
        best_cost = gram_cost + np.where(
            precedes, best_cost[:, :, None], _INFINITE_COST
        ).min(axis=1)
    return best_cost.min(axis=1)[:, None] & bits > 0
