"""A linear-chain conditional random field (CRF) that labels lines as bad (0) or good (1)."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import concat_ranges, segment_sums, to_lists
from riskloom.llm.kernels.lines import LineFeatures, extract_line_features

_SCORE_LIMIT = 50.0
_HISTORY = 10


def add_neighbour_features(features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, first/last-line flags and a bias term."""
    is_last = np.roll(is_first, -1)
    prev_features = np.roll(features, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(features, -1, axis=0) * ~is_last[:, None]
    return np.column_stack(
        [
            features,
            prev_features,
            next_features,
            is_first,
            is_last,
            np.ones(len(features)),
        ]
    )


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(values.ndim - 1)))


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the product of ``matrices[:, :, :n + 1]`` for every n, up to a scale factor.

    Uses a parallel prefix scan that multiplies adjacent pairs and recurses on the half-length
    chain, so a million-line text needs only twenty vectorised steps.
    """

    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _normalise(
            np.einsum("ikn,kjn->ijn", left[:, :, : right.shape[2]], right)
        )

    products = matrices.copy()
    if matrices.shape[2] > 1:
        products[:, :, 1::2] = _prefix_products(
            multiply(matrices[:, :, ::2], matrices[:, :, 1::2])
        )
        products[:, :, 2::2] = multiply(products[:, :, 1::2], matrices[:, :, 2::2])
    return products


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return pairwise marginals ``[previous label, label, line]`` and the total log partition.

    ``scores`` are emission scores for the good label. A chain's first line has no transition and
    is independent of the preceding line, so all chains can be processed as one sequence.
    """
    potentials = np.exp(transitions[:, :, None] * ~is_first)
    potentials[:, 1] *= np.exp(scores)
    forward = _prefix_products(potentials).sum(axis=0)
    backward = _prefix_products(potentials.transpose(1, 0, 2)[:, :, ::-1]).sum(axis=0)[
        :, ::-1
    ]
    pairwise_forward = _normalise(np.roll(forward, 1, axis=1))[:, None] * potentials
    joint = _normalise(pairwise_forward * np.roll(backward, -1, axis=1))
    return joint, float(np.log(pairwise_forward.sum(axis=(0, 1))).sum())


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_steps: int = 150
) -> np.ndarray:
    """Minimise a convex function using L-BFGS with backtracking line search.

    ``objective`` must return the function's value and gradient.
    """
    (value, gradient), history = objective(params), []
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        step = direction / max(np.linalg.norm(direction), 1.0)
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if value - trial[0] <= 1e-6 * max(value, 1.0):
            break
        history = [*history[1 - _HISTORY :], (step, trial[1] - gradient)]
        params, (value, gradient) = params + step, trial
    return params


@dataclass(frozen=True)
class LineModel:
    """CRF parameters for line features standardised by ``mean`` and ``scale``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        raw_features: np.ndarray,
        labels: np.ndarray,
        is_first: np.ndarray,
        penalty: float,
    ) -> "LineModel":
        """Fit the CRF to labelled sequences by maximum likelihood with an L2 ``penalty``."""
        mean = raw_features.sum(axis=0) / max(len(raw_features), 1)
        scale = np.sqrt(
            ((raw_features - mean) ** 2).sum(axis=0) / max(len(raw_features), 1)
        ).clip(0.05)
        features = add_neighbour_features((raw_features - mean) / scale, is_first)
        transition_counts = np.bincount(
            (2 * np.roll(labels, 1) + labels)[~is_first], minlength=4
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = (features @ params[4:]).clip(-_SCORE_LIMIT, _SCORE_LIMIT)
            joint, log_partition = forward_backward(
                scores, params[:4].reshape(2, 2), is_first
            )
            loss = (
                log_partition
                - scores @ labels
                - transition_counts @ params[:4]
                + penalty * params @ params / 2
            )
            residuals = joint[:, 1].sum(axis=0) - labels
            gradient = np.concatenate(
                [(joint @ ~is_first).ravel() - transition_counts, residuals @ features]
            )
            return loss, gradient + penalty * params

        best_params = _minimise_lbfgs(objective, np.zeros(4 + features.shape[1]))
        return cls(mean, scale, best_params[4:], best_params[:4].reshape(2, 2))

    def _marginals(self, lines: LineFeatures) -> np.ndarray:
        is_first = concat_ranges(0, lines.counts) == 0
        features = add_neighbour_features(
            (lines.measures - self.mean) / self.scale, is_first
        )
        scores = (features @ self.weights).clip(-_SCORE_LIMIT, _SCORE_LIMIT)
        return forward_backward(scores, self.transitions, is_first)[0][:, 1].sum(axis=0)

    def label_lines(self, texts: pa.Array) -> pa.ListArray:
        """Return each non-blank line's number, length and probability of being good, per text."""
        lines = extract_line_features(texts)
        columns = [lines.numbers, lines.lengths, self._marginals(lines).round(9)]
        rows = pa.StructArray.from_arrays(columns, ["number", "n_chars", "p_good"])
        return to_lists(rows, lines.counts)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return the expected fraction of each text's characters that are in good lines."""
        lines = extract_line_features(texts)
        good_chars = segment_sums(self._marginals(lines) * lines.lengths, lines.counts)
        return pa.array(
            (
                good_chars / np.maximum(segment_sums(lines.lengths, lines.counts), 1)
            ).round(9)
        )
