"""Track the training state of boosted trees between passes over the data.

``settings`` holds the hyperparameters of a ``Boosting`` as plain values.
"""

import json
import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from riskloom.kernels.blocks import HELD_OUT, add_trees, sum_blocks, unpack_blocks
from riskloom.kernels.gradients import find_best_split, reshape_by_field
from riskloom.kernels.trees import Node

_MIN_THREAD_BINS = 10_000
_SEARCH_THREADS = 4


def _make_leaf(settings: SimpleNamespace, gradient: float, hessian: float) -> Node:
    """Create a leaf whose value is a regularised Newton step scaled by the learning rate."""
    neg_grad = math.copysign(max(abs(gradient) - settings.l1, 0.0), -gradient)
    return Node(
        value=(
            settings.learning_rate * neg_grad / (hessian + settings.l2)
            if neg_grad
            else 0.0
        )
    )


@dataclass
class TreeBuilder:
    """A tree under construction, with its feature and row samples. Thresholds are bin indices.

    Multiplying by the odd ``shuffler`` permutes the row hashes; the lowest values are sampled.

    After a split, only the child with the smaller hessian sum is listed in ``measured`` and has
    its histogram built from data. Its sibling's is derived by histogram subtraction from the
    parent, which is exact because all sums are exact.
    """

    fields: np.ndarray
    shuffler: int
    nodes: list[Node] = field(default_factory=lambda: [Node()])
    measured: list[int] = field(default_factory=lambda: [0])
    siblings: dict[int, tuple[int, np.ndarray]] = field(default_factory=dict)
    depth: int = 0

    def deepen(
        self, computed: Mapping, split_limits: tuple, settings: SimpleNamespace
    ) -> None:
        """Grow the tree by one level, applying the highest-gain splits up to ``max_leaves``."""
        derived = {
            sibling: parent - computed[leaf]
            for leaf, (sibling, parent) in self.siblings.items()
        }
        histograms, candidates, self.siblings = {**computed, **derived}, {}, {}
        for leaf, histogram in histograms.items():
            total = complex(histogram[0].sum())
            self.nodes[leaf] = _make_leaf(settings, total.real, total.imag)
            split = find_best_split(histogram, *split_limits)
            if split and split[0] > settings.min_split_gain:
                candidates[leaf] = split
        leaf_budget = settings.max_leaves - (len(self.nodes) + 1) // 2
        self.depth += 1
        can_grow = len(candidates) < leaf_budget and self.depth < settings.max_depth
        for leaf in sorted(candidates, key=lambda leaf: (-candidates[leaf][0], leaf))[
            :leaf_budget
        ]:
            gain, feature_index, last_bin, missing_left, gradient, hessian = candidates[
                leaf
            ]
            split_rule = int(self.fields[feature_index]), last_bin, missing_left
            children, left = (len(self.nodes), len(self.nodes) + 1), complex(
                gradient, hessian
            )
            right = complex(histograms[leaf][0].sum()) - left
            self.nodes[leaf] = Node(*split_rule, *children, gain=float(gain))
            self.nodes += [
                _make_leaf(settings, sums.real, sums.imag) for sums in (left, right)
            ]
            if can_grow:
                smaller, larger = (
                    children if left.imag <= right.imag else children[::-1]
                )
                self.siblings[smaller] = larger, histograms[leaf]
        self.measured = list(self.siblings)


class FitProgress:
    """Training state of one fit. The first tree is a single leaf holding the prior log-odds.

    ``widths`` holds the number of bins for each feature.
    """

    def __init__(
        self, settings: SimpleNamespace, widths: Sequence[int], prior_margin: float
    ):
        self.settings = settings
        self.n_fields = len(widths)
        self.prior_margin = prior_margin
        self.widths = np.array(widths)
        self.random = np.random.default_rng(settings.seed)
        self.finished = [[tuple(Node(value=prior_margin))]]
        self.growing = self._new_tree()
        self.held_out_losses: dict[int, float] = {}

    def _new_tree(self) -> TreeBuilder:
        n_sampled = max(round(self.n_fields * self.settings.column_fraction), 1)
        fields = np.sort(self.random.choice(self.n_fields, n_sampled, replace=False))
        return TreeBuilder(fields, int(self.random.integers(1 << 63)) * 2 + 1)

    @property
    def best_size(self) -> int:
        """The tree count with the lowest held-out loss, or the full count if none was recorded."""
        losses = self.held_out_losses
        return min(losses, key=losses.get, default=len(self.finished))

    @property
    def is_done(self) -> bool:
        """Whether all boosting rounds are complete or early stopping has triggered."""
        rounds_since_best = len(self.finished) - self.best_size
        stop_early = (
            self.settings.patience is not None
            and rounds_since_best > self.settings.patience
        )
        return stop_early or len(self.finished) > self.settings.rounds

    def next_request(self, n_applied_trees: int) -> dict:
        """Build the histogram request for the next pass as a dict of plain values."""
        settings, tree = self.settings, self.growing
        return {
            "recent_trees": self.finished[n_applied_trees:],
            "tree": list(map(tuple, tree.nodes)),
            "leaves": tree.measured,
            "fields": tree.fields,
            "shuffler": tree.shuffler,
            "last_ticket": int(settings.row_fraction * 2**64) - 1,
            "widths": self.widths[tree.fields],
            "split_limits": (settings.l1, settings.l2, settings.min_leaf_hessian),
        }

    def advance(self, request: dict, sums: Mapping[int, np.ndarray | float]) -> None:
        """Update the training state with the per-leaf sums computed for ``request``."""
        if HELD_OUT in sums and len(self.finished) > 1:
            self.held_out_losses[len(self.finished)] = sums[HELD_OUT]
        histograms = {
            leaf: reshape_by_field(sums[leaf], request["widths"])
            for leaf in request["leaves"]
        }
        self.growing.deepen(histograms, request["split_limits"], self.settings)
        if not self.growing.measured:
            self.finished.append(list(map(tuple, self.growing.nodes)))
            self.growing = self._new_tree()

    @property
    def kept_trees(self) -> list:
        """The model's trees, up to the best iteration."""
        return self.finished[: self.best_size]


def advance_fits(
    fits: Sequence[FitProgress], requests: Mapping[int, dict], sums: Mapping
) -> None:
    """Advance each requested fit using one pass's sums, keyed by (fit, leaf).

    The cluster is idle during split finding, so large histograms are searched concurrently.
    """

    def advance_fit(fit_index: int) -> None:
        fit_sums = {leaf: x for (fit, leaf), x in sums.items() if fit == fit_index}
        fits[fit_index].advance(requests[fit_index], fit_sums)

    large_fits = [
        n
        for n, request in requests.items()
        if request["widths"].sum() >= _MIN_THREAD_BINS
    ]
    with ThreadPoolExecutor(_SEARCH_THREADS) as pool:
        list(pool.map(advance_fit, large_fits))
    for fit_index in requests.keys() - large_fits:
        advance_fit(fit_index)


def finish_single_blocks(batches, fits: Sequence[FitProgress]):
    """Train single-block fits to completion in one task, since they have no sums to merge."""
    for block in unpack_blocks(batches):
        fit_index, fit = block[0], fits[block[0]]
        while not fit.is_done:
            n_applied_trees = len(fit.finished)
            requests = {fit_index: fit.next_request(n_applied_trees)}
            advance_fits(fits, requests, sum_blocks([block], requests))
            if new_trees := fit.finished[n_applied_trees:]:
                (block,) = add_trees([block], {fit_index: new_trees})
        yield pa.record_batch(
            {"fit": [fit_index], "trees": [json.dumps(fit.kept_trees)]}
        )
