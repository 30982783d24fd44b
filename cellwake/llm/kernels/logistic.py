"""Logistic regression on a bounded sample of rows with numeric features and hashed token sets."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellwake.llm.kernels import arrays, lexicon

# Select a token as a feature only if the likelihood ratio of its labels under chance is below e^-8.
_MIN_TOKEN_SIGNIFICANCE = 8.0
# These tokens are selected on the same labels they are fitted to, so regularise them more strongly.
_TOKEN_SCALE = 3.0
_STEP_TOLERANCE = 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class DesignMatrix:
    """A feature matrix of ``dense`` columns followed by ``n_sparse`` sparse columns.

    The sparse part uses a CSR layout: ``columns`` holds the column indices, ``bounds`` holds the
    row offsets, and every non-zero entry equals ``value``.
    """

    dense: np.ndarray
    columns: np.ndarray
    bounds: np.ndarray
    n_sparse: int = 0
    value: float = 1.0

    @classmethod
    def of(cls, dense: np.ndarray) -> DesignMatrix:
        """Create a matrix with no sparse columns."""
        return cls(dense, np.zeros(0, np.intp), np.zeros(len(dense) + 1, np.intp))

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, whose last element is the intercept."""
        dense_weights, sparse_weights = np.split(weights[:-1], [self.dense.shape[1]])
        sparse_sums = arrays.row_sums(sparse_weights[self.columns], self.bounds)
        return self.dense @ dense_weights + self.value * sparse_sums + weights[-1]

    def sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by ``row_weights``, with the intercept term last."""
        sparse_sums = np.bincount(
            self.columns, np.repeat(row_weights, np.diff(self.bounds)), self.n_sparse
        )
        return np.concatenate(
            [row_weights @ self.dense, self.value * sparse_sums, [row_weights.sum()]]
        )


def fit_logistic_regression(
    features: DesignMatrix | np.ndarray,
    labels: np.ndarray,
    ridge: float,
    prior: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit weights and intercept by damped Newton steps. ``ridge`` shrinks weights to ``prior``."""
    design = (
        features if isinstance(features, DesignMatrix) else DesignMatrix.of(features)
    )
    prior_mean = np.append(np.full(design.dense.shape[1] + design.n_sparse, prior), 0.0)

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * design.logits(weights)).sum()
        return log_loss + ridge * np.square(weights - prior_mean).sum() / 2

    weights = np.zeros_like(prior_mean)
    while True:
        probs = sigmoid(design.logits(weights))
        gradient = design.sums(probs - labels) + ridge * (weights - prior_mean)
        step = _solve_newton_step(design, probs * (1 - probs), ridge, gradient)
        prev_loss = loss(weights)
        while (new_loss := loss(weights - step)) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - new_loss < 1e-4:
            return weights[:-1], float(weights[-1])


def _solve_newton_step(
    design: DesignMatrix, curvature: np.ndarray, ridge: float, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, without materialising the Hessian."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    while (sq_norm := residual @ residual) > _STEP_TOLERANCE**2 * (gradient @ gradient):
        hessian_product = (
            design.sums(curvature * design.logits(direction)) + ridge * direction
        )
        step_size = sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / sq_norm * direction
    return step


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and shift that calibrate log-odds on held-out rows (Platt 1999)."""
    (slope,), shift = fit_logistic_regression(
        logits[:, None], labels, ridge=1.0, prior=1.0
    )
    return slope, shift


@dataclass(frozen=True)
class Classifier:
    """A linear classifier over one feature view: a struct of ``measures`` and ``tokens`` lists."""

    tokens: pa.Array
    leans: lexicon.Lexicon
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, view: pa.StructArray, labels: np.ndarray, ridge: float = 0.1
    ) -> Classifier:
        """Fit on extreme token scores, numeric features and indicators of informative tokens."""
        counts = lexicon.TokenCounts(view.field("tokens"), labels)
        tokens, (token_lexicon, extreme_scores) = _select_informative_tokens(
            counts
        ), lexicon.fit_lexicon(counts)
        features = _build_design_matrix(view, tokens, extreme_scores)
        mean = features.dense.mean(axis=0)
        std = features.dense.std(axis=0) + 0.01
        scaled = replace(
            features, dense=(features.dense - mean) / std, value=1 / _TOKEN_SCALE
        )
        weights, intercept = fit_logistic_regression(scaled, labels, ridge)
        weights /= np.append(std, np.full(len(tokens), _TOKEN_SCALE))
        return cls(
            tokens,
            token_lexicon,
            weights,
            intercept - float(mean @ weights[: len(mean)]),
        )

    def logits(self, view: pa.StructArray) -> np.ndarray:
        """Return the log-odds of the positive class."""
        features = _build_design_matrix(
            view, self.tokens, self.leans.features(view.field("tokens"))
        )
        return features.logits(np.append(self.weights, self.intercept))

    def rescaled(self, slope: float, shift: float) -> Classifier:
        """Return a copy calibrated with the slope and shift from :func:`fit_platt_scaling`."""
        return replace(
            self, weights=slope * self.weights, intercept=slope * self.intercept + shift
        )


def _build_design_matrix(
    view: pa.StructArray, selected_tokens: pa.Array, extreme_scores: np.ndarray
) -> DesignMatrix:
    measures = view.field("measures").flatten().to_numpy().reshape(len(view), -1)
    tokens = view.field("tokens")
    column_idx = pc.index_in(tokens.flatten(), selected_tokens)
    bounds = arrays.sizes_to_bounds(tokens.value_lengths().to_numpy())
    bounds = np.searchsorted(np.flatnonzero(column_idx.is_valid()), bounds)
    columns = column_idx.drop_null().to_numpy().astype(np.intp)
    return DesignMatrix(
        np.column_stack([extreme_scores, measures]),
        columns,
        bounds,
        len(selected_tokens),
    )


def _select_informative_tokens(counts: lexicon.TokenCounts) -> pa.Array:
    (n_rows, n_positive), base_rate = counts.totals, counts.labels.mean()
    log_likelihood_ratio = sum(
        n * np.log(np.maximum(n, 1) / (n_rows * expected_rate))
        for n, expected_rate in (
            (n_positive, base_rate),
            (n_rows - n_positive, 1 - base_rate),
        )
    )
    return counts.tokens.filter(log_likelihood_ratio >= _MIN_TOKEN_SIGNIFICANCE)
