"""Coalesce small Arrow batches, since each batch costs several NumPy calls per tree node."""

import numpy as np

from riskloom.kernels.trees import to_feature_matrix

ENOUGH_CELLS = 800_000


def iter_coalesced_matrices(batches, width: int):
    """Yield vector batches as features-by-rows matrices, flushing at ``ENOUGH_CELLS`` cells."""
    pending, n_cells = [], 0
    for vectors in batches:
        pending.append(to_feature_matrix(vectors, width))
        n_cells += len(vectors) * max(width, 1)
        if n_cells >= ENOUGH_CELLS:
            yield np.hstack(pending) if len(pending) > 1 else pending[0]
            pending, n_cells = [], 0
    if pending:
        yield np.hstack(pending)
