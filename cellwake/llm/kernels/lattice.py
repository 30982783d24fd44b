"""Segmentation lattice: a DAG of all the ways to split words into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from cellwake.llm.kernels import arrays, strings
from cellwake.llm.kernels.suffix_array import SuffixArray
from cellwake.llm.kernels.vocabulary import Vocabulary

# A lattice uses about 150 bytes of memory per input byte.
LATTICE_BYTES = 300_000


def find_occurrences(
    data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and piece ID of every piece occurrence in the concatenated words.

    Builds a suffix array over the text and binary-searches it for each piece's range of matches.
    Characters that are not in the vocabulary fall back to byte pieces.
    """
    index = SuffixArray(data + np.uint8(1), bounds, int(vocabulary.sizes.max()))
    pieces = vocabulary.searchable
    offset = 0
    matches = []
    low, high = index.whole(len(pieces))
    while len(pieces):
        target_bytes = vocabulary.data[vocabulary.bounds[pieces] + offset] + np.int16(1)
        low, high = index.narrow(low, high, offset, target_bytes)
        offset += 1
        is_complete = vocabulary.sizes[pieces] == offset
        counts = (high - low)[is_complete]
        starts = index.order[arrays.concat_ranges(low[is_complete], counts)]
        matches.append((starts, np.repeat(pieces[is_complete], counts)))
        is_active = ~is_complete & (low < high)
        pieces = pieces[is_active]
        low = low[is_active]
        high = high[is_active]
    starts, pieces = map(np.concatenate, zip(*matches))
    char_idx = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    has_piece = np.zeros(len(data) + 1, bool)
    has_piece[char_idx[starts[vocabulary.is_character[pieces]]]] = True
    oov_idx = np.flatnonzero(~has_piece[char_idx]).astype(np.int32)
    return np.append(starts, oov_idx), np.append(
        pieces, vocabulary.byte_pieces[data[oov_idx]]
    )


class Lattice:
    """A DAG of ``tail -> head`` edges, each labelled with a ``piece``, sorted by head position.

    Words are split into *segments* at every position that no piece spans. Segments are independent
    and share no nodes, so a pass takes one vectorised step per byte of the longest segment.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, bounds = strings.to_byte_buffer(words)
        starts, pieces = find_occurrences(data, bounds, vocabulary)
        ends = starts + vocabulary.sizes[pieces]
        is_boundary = ~arrays.interval_mask(starts + 1, ends, len(data))
        segment_bounds = np.append(np.flatnonzero(is_boundary), len(data)).astype(
            np.int32
        )
        segment_idx = (np.cumsum(is_boundary, dtype=np.int32) - 1)[starts]
        step = ends - segment_bounds[segment_idx]
        order = arrays.stable_argsort(
            step * np.int64(len(segment_bounds)) + segment_idx
        )
        self.tail = (starts + segment_idx)[order]
        self.head = (ends + segment_idx)[order]
        self.piece = pieces[order]
        self.n_nodes = len(data) + len(segment_bounds) - 1
        self.last_nodes = segment_bounds[1:] + np.arange(len(segment_bounds) - 1)
        self.word_segments = np.searchsorted(segment_bounds, bounds)
        self._word_nodes = bounds + self.word_segments
        self._steps = np.append(
            np.flatnonzero(arrays.run_start_mask(step[order])), len(order)
        )

    def steps(self, direction: int = 1) -> Iterator[slice]:
        """Iterate over edge slices in topological order, or in reverse if ``direction`` is -1."""
        return map(slice, self._steps[:-1][::direction], self._steps[1:][::direction])

    def forward(
        self, weights: np.ndarray, combine: np.ufunc = np.logaddexp
    ) -> np.ndarray:
        """Reduce the path weights from the segment start to each node with ``combine``.

        ``weights`` has one row per piece and, optionally, one column per model.
        """
        alpha = np.zeros((self.n_nodes, *weights.shape[1:]))
        is_run_start = arrays.run_start_mask(self.head)
        for edges in self.steps():
            run_starts = is_run_start[edges].nonzero()[0]
            incoming = alpha.take(self.tail[edges], 0) + weights.take(
                self.piece[edges], 0
            )
            alpha[self.head[edges][run_starts]] = combine.reduceat(incoming, run_starts)
        return alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return arrays.row_sums(
            self.forward(log_probabilities)[self.last_nodes], self.word_segments
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their probability."""
        alpha = self.forward(log_probabilities)
        edge_flow = np.exp(
            alpha[self.tail] + log_probabilities[self.piece] - alpha[self.head]
        )
        node_flow = np.zeros(self.n_nodes)
        node_flow[self.last_nodes] = word_counts[
            arrays.bounds_to_row_indices(self.word_segments)
        ]
        for edges in self.steps(direction=-1):
            edge_flow[edges] *= node_flow[self.head[edges]]
            node_flow[self.tail[edges]] += edge_flow[edges]
        return np.bincount(self.piece, edge_flow, len(log_probabilities))

    def best_paths(self, scores: np.ndarray) -> pa.ListArray:
        """Return the pieces on each word's Viterbi path, preferring the longer piece on ties."""
        best_scores = self.forward(scores, np.maximum)
        best_edges = np.flatnonzero(
            best_scores[self.tail] + scores[self.piece] == best_scores[self.head]
        )
        best_edges = best_edges[
            np.lexsort((self.tail[best_edges], self.head[best_edges]))
        ]
        return self._trace(best_edges[arrays.run_start_mask(self.head[best_edges])])

    def allowed_paths(
        self,
        is_valid_pair: Callable[[np.ndarray, np.ndarray], np.ndarray],
        start_piece: int,
    ) -> pa.ListArray:
        """Return the pieces on each word's unique path where all adjacent pairs are valid."""
        last_piece = np.full(self.n_nodes, start_piece, np.int32)
        is_selected = np.zeros(len(self.piece), bool)
        for edges in self.steps():
            pieces = self.piece[edges]
            is_selected[edges] = is_valid = is_valid_pair(
                last_piece[self.tail[edges]], pieces
            )
            last_piece[self.head[edges][is_valid]] = pieces[is_valid]
        return self._trace(np.flatnonzero(is_selected))

    def _trace(self, selected_edges: np.ndarray) -> pa.ListArray:
        """Backtrack from the end of each segment along each node's one selected incoming edge."""
        backpointers = np.full(self.n_nodes, -1, np.int32)
        backpointers[self.head[selected_edges]] = selected_edges
        outgoing_piece = np.full(self.n_nodes, -1, np.int32)
        edges = backpointers[self.last_nodes]
        while len(edges):
            nodes = self.tail[edges]
            outgoing_piece[nodes] = self.piece[edges]
            edges = backpointers[nodes]
            edges = edges[edges >= 0]
        path_nodes = np.flatnonzero(outgoing_piece >= 0)
        return arrays.lists(
            outgoing_piece[path_nodes], np.searchsorted(path_nodes, self._word_nodes)
        )


def iter_lattices(
    words: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[slice, Lattice]]:
    """Yield consecutive slices of ``words`` with their lattices, one at a time to bound memory."""
    for batch in strings.iter_slices_by_size(
        np.diff(strings.to_byte_buffer(words)[1]), LATTICE_BYTES
    ):
        yield batch, Lattice(words[batch], vocabulary)
