"""Tokenize the markup of several pages into one stream and find repeated substrings in it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellwake.llm.kernels import arrays, strings
from cellwake.llm.kernels.suffix_array import SuffixArray

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenStream:
    """The concatenated markup tokens of several pages.

    Tokens start after whitespace, at ``<`` and after ``>``, and together cover every byte.

    A repeated substring of any length is represented by its sliding *windows* of ``width`` tokens,
    each identified across shards by a 64-bit hash.
    """

    def __init__(self, pages: pa.Array, width: int) -> None:
        data, self.page_starts = strings.to_byte_buffer(pages)
        is_non_space = strings.NON_SPACE_BYTES[data]
        is_token_start = np.append(data == ord("<"), True)
        is_token_start[1:-1] |= is_non_space[1:] & (
            ~is_non_space[:-1] | (data[:-1] == ord(">"))
        )
        is_token_start[self.page_starts] = True
        self.width = width
        self.cuts = np.flatnonzero(is_token_start)
        self.bounds = np.searchsorted(self.cuts, self.page_starts)
        self.page = arrays.bounds_to_row_indices(self.bounds)
        unique_tokens, self.symbols = strings.distinct(
            strings.from_byte_buffer(data, self.cuts)
        )
        self._token_hashes = strings.hash_strings(unique_tokens)

    def _window_hashes(self, starts: np.ndarray) -> np.ndarray:
        token_hashes = self._token_hashes[self.symbols]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.width):
            hashes = hashes * _HASH_MULTIPLIER + token_hashes[offset:][starts]
        return hashes.view(np.int64)

    def repeated_windows(self, min_pages: float) -> np.ndarray:
        """Return the hashes of the windows that occur in at least ``min_pages`` pages."""
        starts, intervals = SuffixArray(
            self.symbols + 1, self.bounds, self.width
        ).intervals()
        is_new_page = arrays.run_start_mask(self.page[starts])
        is_new_page[intervals[:-1]] = True
        is_repeated = arrays.row_sums(is_new_page, intervals) >= min_pages
        return self._window_hashes(starts[intervals[:-1][is_repeated]])

    def locate(self, windows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Find all occurrences of ``windows``; return their start tokens and window indices."""
        starts = arrays.concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - self.width + 1, 0)
        )
        window_indices = (
            pc.index_in(self._window_hashes(starts), windows).fill_null(-1).to_numpy()
        )
        return starts[window_indices >= 0], window_indices[window_indices >= 0]

    def pages_having(self, windows: pa.Array) -> np.ndarray:
        """Count the pages that contain each of ``windows``."""
        starts, window_indices = self.locate(windows)
        pairs = np.unique(self.page[starts] * np.int64(len(windows)) + window_indices)
        return np.bincount(pairs % len(windows), minlength=len(windows))

    def covered_bytes(self, starts: np.ndarray) -> np.ndarray:
        """Return the cumulative bytes covered by the windows at ``starts``, at each of ``cuts``."""
        is_covered = arrays.interval_mask(
            starts, starts + self.width, len(self.symbols)
        )
        return arrays.sizes_to_bounds(np.diff(self.cuts) * is_covered)
