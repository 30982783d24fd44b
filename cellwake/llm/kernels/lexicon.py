"""Target-encoded features that pool tokens too rare to get their own model weight.

A token's score (``Lexicon.leans``) is the smoothed positive rate of the labelled rows containing
it, minus the overall positive rate. A row's features are its few lowest and highest token scores,
regardless of which tokens they belong to, as in Graham's spam filter (2002). This keeps a long text
from diluting a few informative words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellwake.llm.kernels import arrays

# Caps the size of the model, which is shipped to every task.
MAX_ENTRIES = 1 << 17
N_STRONGEST = 3

_MIN_ROWS = 2
_PRIOR_ROWS = 4
_N_FOLDS = 20
# Scores are fixed-point integers so they can be packed into one sort key with their row index.
_FIXED_POINT_SCALE = 1 << 14


@dataclass(frozen=True)
class Lexicon:
    """Known ``tokens`` and their fixed-point scores (``leans``)."""

    tokens: pa.Array
    leans: np.ndarray

    def features(self, rows: pa.ListArray) -> np.ndarray:
        """Return each row's most negative and most positive token scores, padded with zeros."""
        token_idx = pc.index_in(rows.flatten(), self.tokens).fill_null(-1).to_numpy()
        return _get_extreme_token_scores(
            np.append(self.leans, np.int16(0))[token_idx], _bounds(rows)
        )


class TokenCounts:
    """Labelled ``rows`` of indices into ``tokens``, counted one fold at a time to limit memory."""

    def __init__(self, rows: pa.ListArray, labels: np.ndarray) -> None:
        encoded = pc.dictionary_encode(rows.flatten())
        self.tokens = encoded.dictionary
        self.labels = labels
        self.rows = arrays.lists(encoded.indices, _bounds(rows))
        self.folds = [
            np.arange(fold_idx, len(rows), _N_FOLDS) for fold_idx in range(_N_FOLDS)
        ]
        self.totals = sum(map(self.of_fold, self.folds))

    def of_fold(self, fold: np.ndarray) -> np.ndarray:
        """Count the rows in ``fold`` that contain each token, both in total and with label 1."""
        token_ids = (
            self.rows.take(row_idx).flatten()
            for row_idx in (fold, fold[self.labels[fold] == 1])
        )
        return np.stack(
            [
                np.bincount(ids.to_numpy(), minlength=len(self.tokens))
                for ids in token_ids
            ]
        )


def fit_lexicon(counts: TokenCounts) -> tuple[Lexicon, np.ndarray]:
    """Fit a lexicon on labelled token sets and return it with training features for those rows.

    The features are computed out-of-fold; otherwise every rare token would leak its row's label.
    """
    n_rows, n_positive = counts.totals
    min_rows = max(_MIN_ROWS, np.sort(n_rows)[:-MAX_ENTRIES].max(initial=0) + 1)

    def score_tokens(n: np.ndarray, positives: np.ndarray) -> np.ndarray:
        excess_rate = (positives - n * counts.labels.mean()) / (n + _PRIOR_ROWS)
        return np.rint(_FIXED_POINT_SCALE * excess_rate * (n >= min_rows)).astype(
            np.int16
        )

    features = np.zeros((len(counts.labels), 2 * N_STRONGEST))
    for fold in counts.folds:
        fold_rows, (n_fold_rows, n_fold_positive) = counts.rows.take(
            fold
        ), counts.of_fold(fold)
        oof_scores = score_tokens(n_rows - n_fold_rows, n_positive - n_fold_positive)
        features[fold] = _get_extreme_token_scores(
            oof_scores[fold_rows.flatten().to_numpy()], _bounds(fold_rows)
        )
    frequent = np.flatnonzero(n_rows >= min_rows)
    return (
        Lexicon(
            counts.tokens.take(frequent),
            score_tokens(n_rows[frequent], n_positive[frequent]),
        ),
        features,
    )


def _bounds(rows: pa.ListArray) -> np.ndarray:
    return arrays.sizes_to_bounds(rows.value_lengths().to_numpy())


def _get_extreme_token_scores(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    row_keys = arrays.bounds_to_row_indices(bounds) * np.int64(4 * _FIXED_POINT_SCALE)
    sorted_scores = np.append(np.sort(row_keys + scores) - row_keys, 0)
    ranks = np.arange(N_STRONGEST)
    in_range = ranks < np.diff(bounds)[:, None]
    lowest = sorted_scores[np.where(in_range, bounds[:-1, None] + ranks, -1)]
    highest = sorted_scores[np.where(in_range, bounds[1:, None] - 1 - ranks, -1)]
    return (
        np.column_stack([np.minimum(lowest, 0), np.maximum(highest, 0)])
        / _FIXED_POINT_SCALE
    )
