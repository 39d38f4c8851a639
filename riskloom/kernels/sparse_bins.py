"""Sparse storage for wide bin matrices, omitting most cells in a feature's most frequent bin.

For example, an applicant without a card has the most frequent (``usual``) bin in every card
feature. Features with similar sparsity patterns form a *group*, which stores only the rows where
at least one of them has another bin. Sums for the omitted rows are recovered by subtraction, which
loses no precision because all sums are exact.
"""

import numpy as np

from riskloom.kernels.gradients import accumulate_derivatives

GROUP_FIELDS = 16
MAX_DENSE_FIELDS = 64

# Mask bytes sampled for grouping. Grouping affects only a block's size, never its sums.
_GROUPING_BYTES = 512


def _group_fields_by_sparsity(masks: np.ndarray) -> np.ndarray:
    """Greedily order features so that those in the same group have similar sparsity patterns."""
    remaining = np.argsort(np.bitwise_count(masks).sum(axis=1), kind="stable")[::-1]
    order = []
    while len(remaining):
        if len(order) % GROUP_FIELDS == 0:
            group_mask = masks[remaining[0]]
        nearest = np.bitwise_count(masks[remaining] ^ group_mask).sum(axis=1).argmin()
        order.append(remaining[nearest])
        group_mask = group_mask | masks[order[-1]]
        remaining = np.delete(remaining, nearest)
    return np.array(order)


def compress(bins: np.ndarray) -> tuple:
    """Compress a features-by-rows bin matrix.

    Returns the feature positions, most frequent bins, row masks and stored cells. A matrix with few
    features stays dense, since trees split on most of them in every pass.
    """
    if len(bins) <= MAX_DENSE_FIELDS:
        return *[np.zeros(0, np.uint8)] * 3, bins
    modes = np.array([np.bincount(column).argmax() for column in bins], np.uint8)
    non_mode_masks = np.array(
        [np.packbits(column != mode) for column, mode in zip(bins, modes)]
    )
    order = _group_fields_by_sparsity(non_mode_masks[:, :_GROUPING_BYTES])
    groups = np.pad(order, (0, -len(order) % GROUP_FIELDS), "edge").reshape(
        -1, GROUP_FIELDS
    )
    masks = np.bitwise_or.reduce(non_mode_masks[groups], axis=1)
    cells = [
        bins[group].T[np.flatnonzero(np.unpackbits(mask))]
        for group, mask in zip(groups, masks)
    ]
    return np.argsort(order), modes, masks, np.concatenate(cells)


class SparseBins:
    """View of the output of :func:`compress`, indexable by feature like the dense matrix."""

    def __init__(self, n_rows: int, places, usual, masks, cells):
        self.shape = (len(places), n_rows)
        self.usual = usual
        self.group, self.lane = np.divmod(places, GROUP_FIELDS)
        masks = masks.reshape(self.group.max() + 1, -1)
        self.rows = [np.unpackbits(mask).view(bool).nonzero()[0] for mask in masks]
        ends = np.cumsum(list(map(len, self.rows)))
        self.cells = np.split(cells.reshape(-1, GROUP_FIELDS), ends[:-1])
        self.columns = {}

    def __getitem__(self, field: int) -> np.ndarray:
        if field not in self.columns:
            group = self.group[field]
            column = np.full(self.shape[1], self.usual[field])
            column[self.rows[group]] = self.cells[group][:, self.lane[field]]
            self.columns[field] = column
        return self.columns[field]

    def histograms(
        self, features, rows, leaves, derivatives, n_leaves: int, widths
    ) -> np.ndarray:
        """Build histograms for the given features and rows, matching ``build_leaf_histograms``."""
        sums = np.zeros((n_leaves, widths.sum()), complex)
        starts = widths.cumsum() - widths
        leaf_starts = leaves * sums.shape[1]
        groups = self.group[features]
        row_positions = np.full(self.shape[1], -1)
        row_positions[rows] = np.arange(len(rows))
        is_selected = row_positions >= 0
        for group in np.unique(groups):
            in_group, selected = (
                groups == group,
                is_selected.take(self.rows[group]).nonzero()[0],
            )
            cells = self.cells[group].take(selected, axis=0)
            positions = row_positions.take(self.rows[group].take(selected))
            columns = [
                cells[:, lane] for lane in self.lane[features[in_group]].tolist()
            ]
            offsets = leaf_starts.take(positions) if n_leaves > 1 else None
            accumulate_derivatives(
                sums.ravel(),
                starts[in_group],
                columns,
                offsets,
                derivatives.take(positions),
            )
        totals = np.zeros(n_leaves, complex)
        np.add.at(totals, leaves, derivatives)
        sums[:, starts + self.usual[features]] += totals[:, None] - np.add.reduceat(
            sums, starts, 1
        )
        return sums


def as_bin_matrix(n_rows: int, places, usual, masks, cells) -> np.ndarray | SparseBins:
    """Wrap the output of :func:`compress` as a dense or sparse matrix indexed by feature."""
    if len(places):
        return SparseBins(n_rows, places, usual, masks, cells)
    return cells.reshape(-1, n_rows)
