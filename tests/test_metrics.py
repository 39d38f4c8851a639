import math

import numpy as np
import pytest

from riskloom.operators.metrics import (
    MisclassificationCosts,
    classification_metrics,
    confusion_counts,
    optimal_threshold,
    roc_auc,
    roc_auc_within,
    roc_curve,
    threshold_cost_curve,
)
from tests.support import pairwise_auc

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "target int, probability double"
GRID = np.linspace(0.01, 0.99, 200)


@pytest.fixture(scope="module")
def four_rows(frame):
    invalid_rows = [(None, 0.9), (1, None), (0, math.nan)]
    return frame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), *invalid_rows], SCHEMA)


def test_metrics_match_hand_computed_values(four_rows):
    assert dict(classification_metrics(four_rows, 0.5).collect()) == {
        "business_cost": 2.5,
        "roc_auc": 0.75,
        "recall": 0.5,
        "fpr": 0.0,
        "tp": 0.25,
        "fn": 0.25,
        "tn": 0.5,
        "fp": 0.0,
        "positive_rate": 0.25,
        "actual_positive_rate": 0.5,
        "log_loss": round(-math.log(0.9 * 0.6 * 0.35 * 0.8) / 4, 4),
        "precision": 1.0,
        "f1": 0.6667,
    }


def test_cost_ties_resolve_to_lowest_threshold(four_rows):
    assert optimal_threshold(four_rows).collect() == [(4, 19, GRID[19], 0.25)]


def test_custom_costs_change_optimal_threshold(four_rows):
    costs = MisclassificationCosts(missed_default=1, false_alarm=5)
    assert (
        optimal_threshold(four_rows, costs=costs).first().threshold
        == GRID[GRID > 0.4][0]
    )
    assert confusion_counts(four_rows, 0.4, costs=costs).first().business_cost == 1.5


def test_roc_curve_starts_at_origin_and_ends_at_one(four_rows):
    assert sorted(roc_curve(four_rows).collect()) == [
        (0, None, 0.0, 0.0),
        (1, 0.8, 0.0, 0.5),
        (2, 0.4, 0.5, 0.5),
        (3, 0.35, 0.5, 1.0),
        (4, 0.1, 1.0, 1.0),
    ]


def test_undefined_metrics_are_null_for_single_class(frame):
    repaid = frame([(0, 0.2), (0, 1.0)], SCHEMA)
    metrics = dict(classification_metrics(repaid, 2.0).collect())
    assert metrics["roc_auc"] is None and math.isfinite(metrics["log_loss"])
    assert (metrics["precision"], metrics["recall"], metrics["f1"]) == (0, 0, 0)
    assert roc_auc_within(repaid).collect() == [(0, 2, None)]
    assert {row.tpr for row in roc_curve(repaid).collect()} == {None}


def test_cost_curve_counts_are_exact_at_threshold_boundaries(frame):
    scores = np.concatenate(
        [GRID, np.nextafter(GRID, 0), np.nextafter(GRID, 1), [-1e300, 1e300]]
    )
    labels = np.arange(len(scores)) % 2
    curve = (
        threshold_cost_curve(frame(zip(labels, scores), SCHEMA))
        .orderBy("point")
        .toPandas()
    )
    assert curve.threshold.tolist() == GRID.tolist()
    assert curve.n_fn.tolist() == [(scores[labels == 1] < t).sum() for t in GRID]
    assert curve.n_fp.tolist() == [(scores[labels == 0] >= t).sum() for t in GRID]


def test_exact_and_approx_auc_match_pairwise_auc(frame):
    rng = np.random.default_rng(2)
    labels = (rng.random(8000) < 0.2).astype(int)
    continuous = rng.normal(labels, 1.0)
    cases = {
        "smooth": continuous,
        "tied": np.round(continuous),
        "crowded": 0.5 + continuous * 1e-12,
    }
    rows = [
        (name, *pair) for name, scores in cases.items() for pair in zip(labels, scores)
    ]
    scored = frame(rows, f"name string, {SCHEMA}")
    for operator, tolerance in [(roc_auc, 1e-12), (roc_auc_within, 0.005)]:
        actual = {row.name: row[1:] for row in operator(scored, ["name"]).collect()}
        for name, scores in cases.items():
            expected = labels.sum(), (1 - labels).sum(), pairwise_auc(labels, scores)
            assert actual[name] == pytest.approx(expected, abs=tolerance)
