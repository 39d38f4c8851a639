import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from riskloom.kernels import batches
from riskloom.kernels.trees import LEAF
from riskloom.models import ensemble
from riskloom.models.ensemble import Node, TreeEnsemble
from riskloom.models.portable import score_with_onnx

FIELDS = ("a", "b", "c", "d", "untested")
SCHEMA = "id int, " + ", ".join(f"{name} double" for name in FIELDS)


def random_tree(rng, n_splits):
    nodes = [Node(value=rng.normal())]
    for _ in range(n_splits):
        leaf_index = rng.choice(
            [i for i, node in enumerate(nodes) if node.field == LEAF]
        )
        split = int(rng.integers(4)), rng.integers(-2, 3) / 2, bool(rng.integers(2))
        nodes[leaf_index] = Node(*split, len(nodes), len(nodes) + 1)
        nodes += [Node(value=rng.normal()), Node(value=rng.normal())]
    return nodes


def random_rows(rng, n_rows):
    choices = [-1.0, -0.5, 0.0, 0.25, 0.5, 2.0, None, math.nan]
    return [
        [choices[i] for i in rng.integers(len(choices), size=5)] for _ in range(n_rows)
    ]


def predict_margin(model, row):
    margin = 0.0
    for tree in model.trees:
        node = tree[0]
        while node.field != LEAF:
            value = row[node.field]
            is_missing = value is None or math.isnan(value)
            goes_left = node.missing_left if is_missing else value <= node.threshold
            node = tree[node.left if goes_left else node.right]
        margin += node.value
    return margin


def brute_force_shapley_values(model, row, background):
    def evaluate_coalition(coalition):
        hybrid_rows = (
            [(row if i in coalition else other)[i] for i in range(5)]
            for other in background
        )
        return np.mean([predict_margin(model, values) for values in hybrid_rows])

    subsets = (
        frozenset(s)
        for size in range(6)
        for s in itertools.combinations(range(5), size)
    )
    coalition_values = {s: evaluate_coalition(s) for s in subsets}
    contributions = np.zeros(5)
    for permutation in itertools.permutations(range(5)):
        for position, field in enumerate(permutation):
            preceding = frozenset(permutation[:position])
            contributions[field] += (
                coalition_values[preceding | {field}] - coalition_values[preceding]
            )
    return contributions / math.factorial(5)


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(6)
    return TreeEnsemble(
        FIELDS, [random_tree(rng, n_splits) for n_splits in (*range(13), 70)]
    )


@pytest.fixture(scope="module")
def rows():
    return random_rows(np.random.default_rng(7), 40)


@pytest.fixture(scope="module")
def table(frame, rows):
    return frame([(i, *row) for i, row in enumerate(rows)], SCHEMA)


def collect_probabilities(scored_df):
    return [row.probability for row in scored_df.orderBy("id").collect()]


def test_scores_match_reference_tree_traversal(model, rows, table):
    expected = [1 / (1 + math.exp(-predict_margin(model, row))) for row in rows]
    assert collect_probabilities(model.score(table)) == pytest.approx(
        expected, abs=1e-14
    )


def test_table_format_round_trips_and_validates_fields(spark, model):
    assert (
        TreeEnsemble.from_table(model.to_table(spark).repartition(3), FIELDS) == model
    )
    with pytest.raises(ValueError, match="no model field"):
        TreeEnsemble.from_table(model.to_table(spark), FIELDS[1:])


def test_attributions_match_brute_force_shapley_values(model, rows, table):
    explanations = model.explain(
        table.filter("id < 10"), table.filter("id >= 10")
    ).collect()
    assert len(explanations) == 10
    for row in explanations:
        expected = brute_force_shapley_values(model, rows[row.id], rows[10:])
        assert row.attributions == pytest.approx(expected, abs=1e-12)
        assert row.attributions[-1] == 0
        assert row.base_margin + sum(row.attributions) == pytest.approx(
            predict_margin(model, rows[row.id])
        )


def test_explain_returns_no_rows_for_empty_background(model, table):
    assert model.explain(table, table.filter("id < 0")).count() == 0


def test_scores_external_onnx_model_with_fixed_batch_size_and_map_output(frame):
    onnxruntime = pytest.importorskip("onnxruntime")
    path = pytest.importorskip("onnxruntime.datasets").get_example("logreg_iris.onnx")
    features = np.random.default_rng(8).random((7, 2)) * 5
    session = onnxruntime.InferenceSession(path)
    input_name = session.get_inputs()[0].name
    expected = [
        session.run(None, {input_name: np.float32([row] * 3)})[1][0][1]
        for row in features
    ]
    df = frame(
        [(i, *row) for i, row in enumerate(features)], "id int, x double, y double"
    )
    scored_df = score_with_onnx(df.coalesce(1), path, ["x", "y"])
    assert collect_probabilities(scored_df) == pytest.approx(expected, abs=1e-6)


def test_small_batches_are_coalesced_up_to_a_size_limit(spark, monkeypatch):
    monkeypatch.setattr(batches, "ENOUGH_CELLS", 20_000)
    monkeypatch.setattr(
        ensemble, "leaf_sums", lambda _, matrix: matrix[0] + matrix.shape[1]
    )
    margin = TreeEnsemble(("a",), [[Node()]]).margin(array(col("id").cast("double")))
    batch_sizes_df = (
        spark.range(45_000, numPartitions=1).groupBy(margin - col("id")).count()
    )
    assert dict(batch_sizes_df.collect()) == {20_000: 40_000, 5_000: 5_000}
