"""Exact interventional Shapley values for tree ensembles (Lundberg et al. 2020).

For a given leaf, a row is fully described by its *pattern*: the set of features whose split
conditions it fails on the path to that leaf. A background dataset of any size therefore reduces to
a count per leaf and pattern, and explaining a row is a lookup by its pattern.
"""

from math import factorial

import numpy as np

from riskloom.kernels.trees import LEAF, value_goes_left

_MAX_ENUMERATED_SPLITS = 10


def _compute_routes(tree, matrix: np.ndarray):
    """Return each row's route index and, for each split, a mask of the routes that go left.

    A *route* is a combination of split outcomes. A small tree has fewer combinations than a batch
    has rows, so all of them are enumerated. For a large tree, each row gets its own route.
    """
    outcomes = {
        node: value_goes_left(matrix[feature], threshold, missing_left)
        for node, (feature, threshold, missing_left, *_) in enumerate(tree)
        if feature != LEAF
    }
    if len(outcomes) > _MAX_ENUMERATED_SPLITS:
        return np.arange(matrix.shape[1]), outcomes
    row_routes = np.zeros(matrix.shape[1], np.uint16)
    routes = np.arange(1 << len(outcomes))
    for is_left in reversed(outcomes.values()):
        row_routes += row_routes + is_left
    goes_left = {node: routes & (1 << bit) > 0 for bit, node in enumerate(outcomes)}
    return row_routes.astype(np.intp), goes_left


def _iter_leaf_patterns(tree, goes_left):
    """Yield each leaf's value, the features on its path and the pattern bitmask of each route."""
    stack = [(0, (), np.zeros(1, np.uint16))]
    while stack:
        node, path, failed_bits = stack.pop()
        feature, _, _, left, right, value = tree[node][:6]
        if feature == LEAF:
            yield value, path, failed_bits
            continue
        path = path if feature in path else (*path, feature)
        bit = np.uint16(1 << path.index(feature))
        stack.append((left, path, failed_bits | (~goes_left[node] * bit)))
        stack.append((right, path, failed_bits | (goes_left[node] * bit)))


def get_leaf_values_and_widths(trees, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's value and number of path features, in :func:`count_patterns` order."""
    leaves = [
        (value, len(path))
        for tree in trees
        for value, path, _ in _iter_leaf_patterns(
            tree, _compute_routes(tree, np.empty((width, 0)))[1]
        )
    ]
    return tuple(map(np.array, zip(*leaves)))


def count_patterns(trees, matrix: np.ndarray) -> np.ndarray:
    """Return the row count of each pattern, concatenated across all leaves."""
    counts = []
    for tree in trees:
        row_routes, goes_left = _compute_routes(tree, matrix)
        route_counts = np.bincount(row_routes)
        for _, path, patterns in _iter_leaf_patterns(tree, goes_left):
            counts.append(
                np.bincount(patterns[: len(route_counts)], route_counts, 1 << len(path))
            )
    return np.concatenate(counts).astype(np.int64)


def pattern_shapley_values(width: int) -> np.ndarray:
    """Build the Shapley value lookup table for a leaf with value 1.

    The table is indexed by path feature, explained row pattern and background row pattern. A hybrid
    row reaches the leaf if it takes from the explained row every feature that the background row
    fails, and none that the explained row itself fails.
    """
    table = np.zeros((width, 1 << width, 1 << width))
    for excluded, required in np.ndindex(*table.shape[1:]):
        if excluded & required:
            continue
        p, q = required.bit_count(), excluded.bit_count()
        weight = factorial(p) * factorial(q) / factorial(p + q)
        for bit in range(width):
            if required >> bit & 1:
                table[bit, excluded, required] = weight / p
            elif excluded >> bit & 1:
                table[bit, excluded, required] = -weight / q
    return table


def attributions(
    trees, matrix: np.ndarray, pattern_freqs: np.ndarray, shapley_tables
) -> np.ndarray:
    """Compute features-by-rows Shapley values from relative background pattern frequencies."""
    result, start = np.zeros(matrix.shape), 0
    for tree in trees:
        row_routes, goes_left = _compute_routes(tree, matrix)
        route_values = {}
        for value, path, patterns in _iter_leaf_patterns(tree, goes_left):
            end = start + (1 << len(path))
            pattern_values = shapley_tables[len(path)] @ (
                pattern_freqs[start:end] * value
            )
            for feature, values in zip(path, pattern_values.take(patterns, axis=1)):
                route_values[feature] = route_values.get(feature, 0) + values
            start = end
        for feature, values in route_values.items():
            result[feature] += values[row_routes]
    return result
