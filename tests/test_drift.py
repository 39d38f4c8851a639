import math

import numpy as np
import pytest

from riskloom.operators.drift import (
    detect_field_drift,
    detect_period_drift,
    wasserstein,
    approx_wasserstein,
    with_dataset_drift,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "name string, side int, value double"


def make_observations(cases):
    return [
        (name, side, float(value))
        for name, samples in cases.items()
        for side, values in enumerate(samples)
        for value in values
    ]


def normalized_wasserstein_distance(baseline, current):
    grid = np.unique(np.concatenate([baseline, current]))
    samples = map(np.sort, (baseline, current))
    cdfs = [np.searchsorted(sample, grid, "right") / len(sample) for sample in samples]
    return np.abs(cdfs[0] - cdfs[1])[:-1] @ np.diff(grid) / max(np.std(baseline), 0.001)


def test_wasserstein_matches_hand_computed_values(frame):
    cases = {
        "shifted": ([0, 1, 3], [5, 6, 8, math.nan, math.inf]),
        "same": ([1, 2], [2, 1, 1, 2]),
        "constant": ([4, 4], [4.5]),
        "no baseline": ([], [1]),
        "no current": ([1, 2], []),
    }
    df = frame(make_observations(cases), SCHEMA)
    actual = {row.name: row[1:] for row in wasserstein(df, ["name"]).collect()}
    assert actual == {
        "shifted": pytest.approx((3, 3, 5, 5 / np.std([0, 1, 3]))),
        "same": (2, 4, 0, 0),
        "constant": (2, 1, 0.5, 500),
        "no baseline": (0, 1, None, None),
        "no current": (2, 0, None, None),
    }


def test_approx_wasserstein_stays_within_error_bound_on_extreme_distributions(frame):
    rng = np.random.default_rng(3)
    cases = {
        "equal": (rng.normal(size=3000), rng.normal(size=3000)),
        "heavy tails": (rng.pareto(1.1, 3000), rng.pareto(1.0, 2000)),
        "one far outlier": (rng.normal(size=3000), [*rng.normal(size=999), -1e15]),
        "large offset": (1e9 + rng.random(1000), 1e9 + 0.1 + rng.random(1000)),
        "constant": ([2.0] * 50, [2.0] * 49 + [2.001]),
    }
    df = frame(make_observations(cases | {"no baseline": ([], [1, 2])}), SCHEMA)
    actual = {row.name: row for row in approx_wasserstein(df, ["name"]).collect()}
    assert actual["no baseline"][1:] == (0, 2, None)
    for name, samples in cases.items():
        exact = normalized_wasserstein_distance(*samples)
        assert abs(actual[name].score - exact) <= 0.005 * (1 + exact), name


def test_reports_field_and_dataset_drift(frame):
    baseline = [(0, 1.0, None, "a"), (0, 2.0, None, "b")] * 5
    current = [(1, 1.0, 1.0, "a"), (1, 2.0, 1.0, "a")] * 4 + [(1, None, 1.0, "b")] * 2
    df = frame(baseline + current, "side int, amount double, gap double, label string")
    report = with_dataset_drift(detect_field_drift(df, ["amount", "gap"], ["label"]))
    assert sorted(report.collect()) == [
        ("amount", "wasserstein", 8, 0.0, False, 1 / 3, False),
        ("gap", "wasserstein", 10, None, False, 1 / 3, False),
        ("label", "psi", 10, pytest.approx(0.415888, abs=1e-6), True, 1 / 3, False),
    ]


def test_each_period_is_compared_with_the_full_baseline(frame):
    rng = np.random.default_rng(4)
    baseline = np.round(rng.normal(100, 3, 500), 1)
    weeks = [
        np.round(rng.normal(100, 3, 300), 1),
        rng.normal(104, 9, 41),
        baseline,
        np.array([100.0]),
        np.array([-5.0, -4.0]),
        np.array([500.0, 500.0, 501.0]),
    ]
    rows = [
        (week or None, value)
        for _, week, value in make_observations({"x": [baseline, *weeks]})
    ]
    drift_df = detect_period_drift(frame(rows, "week int, x double"), "week", ["x"], [])
    scores = [row.score for row in sorted(drift_df.collect())]
    assert scores == pytest.approx(
        [normalized_wasserstein_distance(baseline, values) for values in weeks],
        abs=1e-10,
    )


def test_plan_size_does_not_grow_with_period_count(spark):
    def count_plan_attributes(n_weeks):
        df = spark.range(2000).selectExpr(
            f"nullif(id % {n_weeks + 1}, 0) AS week", "id AS x"
        )
        drift_df = detect_period_drift(df, "week", ["x"], [])
        assert drift_df.filter("score > 0").count() == n_weeks
        return drift_df._jdf.queryExecution().analyzed().toString().count("#")

    assert count_plan_attributes(4) == count_plan_attributes(260)


def test_rejects_field_declared_both_numeric_and_categorical(frame):
    df = frame([], "side int, x double")
    with pytest.raises(ValueError, match="both numeric and categorical"):
        detect_field_drift(df, ["x"], ["x"])
