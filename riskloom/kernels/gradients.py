"""Build gradient histograms from binned rows and search them for the best split.

Bin 0 holds missing values. Each gradient and hessian is packed into the real and imaginary parts of
a complex number, so one addition accumulates both. Split gains follow Chen and Guestrin 2016.
"""

import numpy as np

# Gradients are quantised to multiples of this, so sums are exact regardless of addition order.
_GRADIENT_UNIT = 2.0**-20


def bin_values(columns, edges) -> np.ndarray:
    """Return each value's bin: 0 if missing, else 1 plus the number of feature edges below it."""
    bins = []
    for values, feature_edges in zip(columns, edges):
        valid = np.flatnonzero(~np.isnan(values))
        bins.append(np.zeros(len(values), np.uint8))
        bins[-1][valid] = np.searchsorted(feature_edges, values.take(valid)) + 1
    return np.array(bins)


def bin_goes_left(bins: np.ndarray, last_bin: int, missing_left: bool) -> np.ndarray:
    """Return the left-child mask. Subtracting 1 wraps the missing bin to 255, sending it right."""
    return bins <= last_bin if missing_left else bins - np.uint8(1) < last_bin


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round the values in place to multiples of ``_GRADIENT_UNIT``."""
    values *= 1 / _GRADIENT_UNIT
    np.rint(values, out=values)
    values *= _GRADIENT_UNIT
    return values


def log_loss(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted sum of the rows' logistic losses."""
    return float(
        _quantize(weights * (np.logaddexp(0, margins) - labels * margins)).sum()
    )


def compute_derivatives(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient and strictly positive hessian of each row's weighted logistic loss."""
    probs = 0.5 + 0.5 * np.tanh(margins * 0.5)
    derivatives = np.empty(len(margins), complex)
    derivatives.real = _quantize(weights * (probs - labels))
    derivatives.imag = _quantize(weights * probs * (1 - probs)) + _GRADIENT_UNIT
    return derivatives


def accumulate_derivatives(
    sums: np.ndarray, starts: np.ndarray, columns, offsets, derivatives: np.ndarray
) -> None:
    """Scatter-add each row's derivatives into ``sums`` at column start + bin + optional offset."""
    indices = np.empty(len(derivatives), np.intp)
    for start, values in zip(starts.tolist(), columns):
        indices[:] = values
        if offsets is not None:
            indices += offsets
        np.add.at(sums[start:], indices, derivatives)


def build_leaf_histograms(
    columns,
    leaves: np.ndarray,
    derivatives: np.ndarray,
    n_leaves: int,
    widths: np.ndarray,
) -> np.ndarray:
    """Sum derivatives into one flat histogram per leaf; ``widths`` has each feature's bin count."""
    sums = np.zeros(n_leaves * widths.sum(), complex)
    ends = widths.cumsum()
    accumulate_derivatives(
        sums,
        ends - widths,
        columns,
        leaves * ends[-1] if n_leaves > 1 else None,
        derivatives,
    )
    return sums.reshape(n_leaves, -1)


def reshape_by_field(sums: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Reshape one leaf from :func:`build_leaf_histograms` into a features-by-bins matrix."""
    histogram = np.zeros((len(widths), widths.max()), complex)
    histogram[np.arange(histogram.shape[1]) < widths[:, None]] = sums
    return histogram


def find_best_split(histogram: np.ndarray, l1: float, l2: float, min_hessian: float):
    """Return the highest-gain split with at least ``min_hessian`` in each child, or ``None``.

    The result is (gain, feature index, last left bin, missing_left, left gradient, left hessian).
    """

    def score_leaf(sums):
        return np.square(np.maximum(np.abs(sums.real) - l1, 0)) / (sums.imag + l2)

    total = histogram[0].sum()
    n_bins = histogram.shape[1]
    nonempty_bins = np.flatnonzero(histogram.imag > 0)
    feature_indices = nonempty_bins // n_bins
    # Every feature's bins sum to the same total, so one cumulative sum covers all features.
    with_missing = histogram.take(nonempty_bins).cumsum() - feature_indices * total
    missing = histogram[:, 0].take(feature_indices)
    left = np.concatenate([with_missing, with_missing - missing])
    valid = np.flatnonzero(
        (left.imag >= min_hessian) & (left.imag <= total.imag - min_hessian)
    )
    if not len(valid):
        return None
    left = left.take(valid)
    scores = score_leaf(left) + score_leaf(total - left)
    best = scores.argmax()
    side, candidate = divmod(int(valid[best]), len(nonempty_bins))
    # If the leaf has no missing values, default to the child with the larger hessian sum.
    missing_left = (
        side == 0 if missing[candidate] else 2 * left[best].imag >= total.imag
    )
    feature_index, last_bin = divmod(int(nonempty_bins[candidate]), n_bins)
    gain = scores[best] - score_leaf(total)
    return (
        gain,
        feature_index,
        last_bin,
        bool(missing_left),
        left[best].real,
        left[best].imag,
    )
