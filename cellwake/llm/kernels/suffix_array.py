"""A suffix array over the concatenated sequences of one chunk."""

from __future__ import annotations

import numpy as np

from cellwake.llm.kernels import arrays


class SuffixArray:
    """Suffixes of several sequences of positive symbols, sorted by their first ``depth`` symbols.

    A suffix ends at the end of its sequence or before a zero, which never matches. ``order`` holds
    the start positions in sorted order; suffixes with the same first ``depth`` symbols are ordered
    by position. ``length`` holds the length of the suffix at each position.

    Built by prefix doubling (Manber and Myers 1993), re-sorting only tied suffixes in each round.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, depth: int) -> None:
        self.symbols, self.depth = symbols, depth
        self.length = _compute_suffix_lengths(symbols, bounds)
        self.order = np.flatnonzero(symbols).astype(np.int32)
        self._rank = np.zeros(len(symbols), np.int32)
        keys, width = self._packed_prefixes()
        tied = self._sort(
            np.arange(len(self.order), dtype=np.int32), keys[self.order], width
        )
        while len(tied) and width < depth:
            step = min(width, depth - width)
            positions = self.order[tied]
            keys = self._rank[positions] * np.int64(len(symbols) + 1) + self._read(
                self._rank, positions, step
            )
            width += step
            tied = self._sort(tied, keys, width)

    def _read(
        self, values: np.ndarray, positions: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return ``values[positions + offset]``, or zero past the end of the suffix."""
        return values.take(positions + offset, mode="clip") * (
            self.length[positions] > offset
        )

    def _packed_prefixes(self) -> tuple[np.ndarray, int]:
        """Pack each suffix's leading symbols into a sort key; return the keys and prefix width."""
        size = len(self.symbols)
        bits = int(self.symbols.max(initial=1)).bit_length()
        width = max(1, min(self.depth, (63 - size.bit_length()) // bits))
        keys = np.zeros(size, np.int64)
        for offset in range(min(width, size)):
            keys <<= bits
            keys[: size - offset] |= self.symbols[offset:] * (
                self.length[: size - offset] > offset
            )
        return keys, width

    def _sort(self, slots: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        """Sort the suffixes in ``slots`` by ``keys`` and return the slots that remain tied."""
        sort_order = arrays.stable_argsort(keys)
        positions = self.order[slots[sort_order]]
        is_run_start = arrays.run_start_mask(keys[sort_order])
        self.order[slots] = positions
        self._rank[positions] = np.maximum.accumulate(slots * is_run_start) + 1
        is_unique = is_run_start & np.roll(is_run_start, -1)
        return slots[~is_unique & (self.length[positions] >= width)]

    def intervals(self) -> tuple[np.ndarray, np.ndarray]:
        """Group the suffixes of at least ``depth`` symbols by their prefix of that length.

        Returns the suffix positions and the group bounds.
        """
        positions = self.order[self.length[self.order] >= self.depth]
        return positions, np.append(
            np.flatnonzero(arrays.run_start_mask(self._rank[positions])), len(positions)
        )

    def whole(self, n_patterns: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial search range (all of ``order``) for each of ``n_patterns``."""
        return np.zeros(n_patterns, np.int64), np.full(
            n_patterns, len(self.order), np.int64
        )

    def narrow(
        self, low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each range for the suffixes whose symbol at ``offset`` equals its target.

        The suffixes in a range must share their first ``offset`` symbols. Consecutive identical
        queries are searched once, so sorted patterns reuse the work for common prefixes.
        """
        is_new = (
            arrays.run_start_mask(low)
            | arrays.run_start_mask(high)
            | arrays.run_start_mask(targets)
        )
        low = low[is_new]
        high = high[is_new]
        targets = targets[is_new]
        inverse = np.cumsum(is_new) - 1
        low = self._first_above(low, high, offset, targets - 1)
        return low[inverse], self._first_above(low, high, offset, targets)[inverse]

    def _first_above(
        self, low: np.ndarray, high: np.ndarray, offset: int, limit: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_above = (
                self._read(self.symbols, self.order[middle], offset) > limit[active]
            )
            high[active[is_above]] = middle[is_above]
            low[active[~is_above]] = middle[~is_above] + 1
            active = active[low[active] < high[active]]
        return low


def _compute_suffix_lengths(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    positions = np.arange(len(symbols), dtype=np.int32)
    ends = np.where(
        symbols == 0, positions, np.repeat(bounds[1:].astype(np.int32), np.diff(bounds))
    )
    return np.minimum.accumulate(ends[::-1])[::-1] - positions
