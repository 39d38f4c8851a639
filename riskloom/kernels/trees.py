"""Vectorized decision tree traversal for a batch of rows.

A tree is a list of nodes ``(field, threshold, missing_left, left, right, value, gain)`` rooted at
node 0. ``field`` is a feature index (a row of the batch matrix), or ``LEAF``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF = -1


class Node(NamedTuple):
    """A split that sends values <= ``threshold`` to the left child, or a leaf with a ``value``."""

    field: int = LEAF
    threshold: float = 0.0
    missing_left: bool = False
    left: int = 0
    right: int = 0
    value: float = 0.0
    gain: float = 0.0


def to_feature_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length vectors to a features-by-rows matrix, with nulls as NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), width).T)


def value_goes_left(
    values: np.ndarray, threshold: float, missing_left: bool
) -> np.ndarray:
    """Return a mask of the values that go to the left child.

    Both comparisons are false for NaN, so the choice of operator determines its direction.
    """
    return ~(values > threshold) if missing_left else values <= threshold


def lookup_leaf_values(
    tree, matrix: np.ndarray, goes_left, node_values: np.ndarray
) -> np.ndarray:
    """Return the ``node_values`` entry for each row's leaf, using branchless arithmetic."""

    def traverse(node: int):
        feature, threshold, missing_left, left, right = tree[node][:5]
        if feature == LEAF:
            return node_values[node]
        left_values = traverse(left)
        right_values = traverse(right)
        is_left = goes_left(matrix[feature], threshold, missing_left).view(np.int8)
        return right_values + is_left * (left_values - right_values)

    return np.full(matrix.shape[1], traverse(0), node_values.dtype)


def predict_leaf_indices(
    tree, matrix: np.ndarray, goes_left=value_goes_left
) -> np.ndarray:
    """Return the node index of the leaf that each row reaches."""
    node_indices = np.arange(len(tree), dtype=np.int8 if len(tree) <= 128 else np.int32)
    return lookup_leaf_values(tree, matrix, goes_left, node_indices).astype(np.intp)


def leaf_sums(
    trees, matrix: np.ndarray, goes_left=value_goes_left, base_score=0.0
) -> np.ndarray:
    """Sum each row's leaf values in tree order, starting from ``base_score``."""
    sums = np.full(matrix.shape[1], base_score)
    for tree in trees:
        values = np.array([node[5] for node in tree])
        sums += values.take(predict_leaf_indices(tree, matrix, goes_left), mode="wrap")
    return sums
