"""Gradient boosting hyperparameters, training initialisation and final model construction."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from types import SimpleNamespace

import numpy as np

from riskloom.kernels.growth import FitProgress
from riskloom.kernels.trees import LEAF, Node
from riskloom.models.base import ClassCounts, FitSpec, Learner
from riskloom.models.ensemble import TreeEnsemble


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient boosting hyperparameters for logistic loss. Defaults match the production model.

    Trees are built sequentially, with rows and features sampled once per tree. One bin per feature
    is reserved for missing values. Setting ``patience`` enables early stopping: a fraction of the
    rows is held out for validation, and training stops after that many trees without improvement.
    """

    rounds: int = 300
    learning_rate: float = 0.04
    max_depth: int = 4
    max_leaves: int = 8
    max_bins: int = 127
    row_fraction: float = 0.7
    column_fraction: float = 0.8
    l1: float = 1.1
    l2: float = 1.0
    min_split_gain: float = 0.02
    min_leaf_hessian: float = 2.0
    patience: int | None = None
    held_out_share: float = 0.15

    def __post_init__(self):
        if not (
            3 <= self.max_bins <= 256 and 1 <= self.max_depth <= 10 and self.rounds >= 1
        ):
            raise ValueError(
                "boosting needs 3 to 256 bins, a depth of 1 to 10 and at least 1 tree"
            )
        if not (0 < self.row_fraction <= 1 and 0 < self.column_fraction <= 1):
            raise ValueError(
                "the row and column fractions must be above 0 and at most 1"
            )
        if self.min_leaf_hessian <= 0:
            raise ValueError("the least leaf hessian must be above 0")


def start_fit(
    fit: FitSpec, counts: ClassCounts, bin_edges: Sequence[np.ndarray] = ()
) -> FitProgress:
    """Create the initial training state, which has no trees and predicts the weighted class prior.

    If ``bin_edges`` is given, each feature's histogram is sized to its actual number of bins.
    """
    negative_weight, positive_weight = counts.masses(fit.learner.positive_weight)
    params = SimpleNamespace(**asdict(fit.learner))
    bins_per_feature = [len(edges) + 2 for edges in bin_edges] or [
        params.max_bins
    ] * len(fit.fields)
    return FitProgress(
        params, bins_per_feature, math.log(positive_weight / negative_weight)
    )


def to_model(
    fit: FitSpec, trees: Sequence, bin_edges: Sequence[np.ndarray]
) -> TreeEnsemble:
    """Build a tree ensemble, converting split thresholds from bin indices to feature values."""

    def decode_node(raw_node: Sequence) -> Node:
        node = Node(*raw_node)
        if node.field == LEAF:
            return node
        upper_bounds = [-math.inf, *bin_edges[node.field].tolist(), math.inf]
        return node._replace(threshold=upper_bounds[node.threshold])

    return TreeEnsemble(
        tuple(fit.fields), [list(map(decode_node, tree)) for tree in trees]
    )
