"""Byte-pair encoding (BPE) expressed as a constraint on adjacent pieces.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe 2023). Once the valid pairs are known, BPE
reduces to a path search on the lattice, like unigram encoding.
"""

from __future__ import annotations

import numpy as np

from cellwake.llm.kernels.vocabulary import Vocabulary

_CACHE_SLOTS = 1_048_573


class MergeRules:
    """The merge history of each piece and the pairs of pieces that can be merged.

    A piece's *merge history* has one state per merge plus a final state. Each state holds the
    leftmost part, the rightmost part and the score of the next merge. ``reachable`` lists the
    pieces that merging can produce.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        piece_ids = {
            vocabulary.text(piece): piece for piece in vocabulary.searchable.tolist()
        }
        score_by_text = dict(
            zip(piece_ids, vocabulary.scores[vocabulary.searchable].tolist())
        )
        self.n_pieces = len(vocabulary)
        self.no_piece = int(vocabulary.byte_pieces[0])
        self._first_state = np.zeros(self.n_pieces, np.int32)
        states = [(self.no_piece, self.no_piece, -np.inf)]
        reachable = []
        pair_scores = {self.n_pieces**2: -np.inf}
        for text, piece in piece_ids.items():
            self._first_state[piece] = len(states)
            parts, best_score = list(text), 0.0
            while best_score > -np.inf:
                scores = [
                    score_by_text.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])
                ]
                best_score = max(scores, default=-np.inf)
                states.append((piece_ids[parts[0]], piece_ids[parts[-1]], best_score))
                if best_score > -np.inf:
                    idx = scores.index(best_score)
                    parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
            if len(parts) == 1:
                reachable.append(piece)
            for split in range(1, len(text)):
                if text[:split] in piece_ids and text[split:] in piece_ids:
                    pair_scores[
                        piece_ids[text[:split]] * self.n_pieces
                        + piece_ids[text[split:]]
                    ] = score_by_text[text]
        self.reachable = np.array(reachable, np.int32)
        leftmost, rightmost, next_scores = zip(*states)
        self._leftmost, self._rightmost = np.array([leftmost, rightmost], np.int32)
        self._next_score = np.array(next_scores, np.float32)
        self._pairs = np.array(sorted(pair_scores), np.int64)
        self._pair_scores = np.array(
            [pair_scores[key] for key in sorted(pair_scores)], np.float32
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to those same two pieces.

        Replays both merge histories in score order, breaking ties leftmost first. A pair is
        invalid if a merge across its boundary would take priority at any point.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_state = self._first_state[left]
        right_state = self._first_state[right]
        while len(pending):
            pair_keys = (
                self._rightmost[left_state] * np.int64(self.n_pieces)
                + self._leftmost[right_state]
            )
            idx = np.searchsorted(self._pairs, pair_keys)
            cross_score = np.where(
                self._pairs[idx] == pair_keys, self._pair_scores[idx], -np.inf
            )
            left_score = self._next_score[left_state]
            right_score = self._next_score[right_state]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[pending[merges_across]] = False
            is_active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            pending = pending[is_active]
            left_state = (left_state + left_first)[is_active]
            right_state = (right_state + ~left_first)[is_active]
        return is_valid


class PairCache:
    """A fixed-size cache for :meth:`MergeRules.stay_apart`, since a few pairs dominate in text."""

    def __init__(self, rules: MergeRules) -> None:
        self._rules = rules
        self._entries = np.full(_CACHE_SLOTS, -1, np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * np.int64(self._rules.n_pieces) + right
        entries = self._entries[pair_keys % _CACHE_SLOTS]
        misses = (entries >> 1 != pair_keys).nonzero()[0]
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_entries = 2 * new_keys + self._rules.stay_apart(
                *np.divmod(new_keys, self._rules.n_pieces)
            )
            self._entries[new_keys % _CACHE_SLOTS] = new_entries
            entries[misses] = new_entries[inverse]
        return entries & 1 == 1
