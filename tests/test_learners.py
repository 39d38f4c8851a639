import gc
import weakref
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, spark_partition_id, when

from riskloom.fields import APPLICANT_ID
from riskloom.kernels.blocks import CHUNK_BYTES, from_chunks, in_chunks
from riskloom.kernels.gradients import find_best_split, build_leaf_histograms
from riskloom.kernels.sparse_bins import compress, as_bin_matrix
from riskloom.kernels.trees import LEAF, leaf_sums, predict_leaf_indices
from riskloom.models import boosting
from riskloom.models.base import BALANCED, ClassCounts, FitSpec, count_classes
from riskloom.models.boosting import compute_bin_edges, fit_boosted
from riskloom.models.bundle import ModelBundle
from riskloom.models.families import fit_model, fit_models, build_learner
from riskloom.models.tree_growth import Boosting, start_fit
from tests.support import assert_same_rows, pairwise_auc

FIELDS = ("strong", "gappy", "noise.1", "constant", "absent")
FAST_BOOSTING = Boosting(rounds=8, learning_rate=0.3)


@pytest.fixture(scope="module")
def planted():
    """Return synthetic data where risk increases with ``strong`` and when ``gappy`` is missing.

    The other features carry no signal.
    """
    rng, size = np.random.default_rng(9), 3000
    strong = rng.normal(size=size)
    is_missing = rng.random(size) < 0.3
    risk = 1 / (1 + np.exp(2.5 - 1.5 * strong - 1.5 * is_missing))
    partially_missing = np.where(is_missing, np.nan, rng.random(size))
    columns = [strong, partially_missing, rng.random(size), 1.0, np.nan]
    labels = (rng.random(size) < risk).astype("int32")
    return pd.DataFrame(
        {APPLICANT_ID: range(size), "target": labels, **dict(zip(FIELDS, columns))}
    )


@pytest.fixture(scope="module")
def rows(frame, planted):
    schema = f"{APPLICANT_ID} bigint, target int, " + ", ".join(
        f"`{name}` double" for name in FIELDS
    )
    return frame(planted.itertuples(index=False), schema)


@pytest.fixture(scope="module")
def is_train(spark):
    return col(APPLICANT_ID) < 2000


@pytest.fixture(scope="module")
def models(rows, is_train):
    learners = {
        "baseline": build_learner("baseline"),
        "logistic": build_learner("logistic"),
        "forest": build_learner("random_forest", trees=15, max_depth=4),
        "boosted": replace(FAST_BOOSTING, rounds=40, learning_rate=0.1),
        "exact": replace(
            FAST_BOOSTING,
            rounds=40,
            row_fraction=1.0,
            column_fraction=1.0,
            positive_weight=3,
            l1=0.0,
        ),
        "stopping": build_learner("boosted_balanced", learning_rate=0.5, patience=5),
    }
    fits = [FitSpec(learner, FIELDS, is_train) for learner in learners.values()]
    return dict(zip(learners, fit_models(rows, fits)))


@pytest.mark.parametrize("name", ["logistic", "forest", "boosted", "stopping"])
def test_model_recovers_synthetic_signal_on_holdout(models, rows, is_train, name):
    scored = models[name].score(rows.where(~is_train)).toPandas()
    assert scored.probability.between(0, 1).all()
    assert pairwise_auc(scored.target, scored.probability) > 0.8
    importances = {
        field: abs(value) for field, value in models[name].importances().items()
    }
    assert max(importances, key=importances.get) == "strong"
    assert importances["constant"] == importances["absent"] == 0


@pytest.mark.parametrize("name", ["baseline", "logistic", "forest", "boosted"])
def test_bundle_round_trip_preserves_predictions(spark, models, rows, out_dir, name):
    bundle = ModelBundle(models[name], 0.1 + 0.2, "v7", {"seed": 1})
    bundle.save(spark, out_dir)
    loaded = ModelBundle.load(spark, out_dir)
    assert (loaded.threshold, loaded.version, loaded.parameters) == (
        0.1 + 0.2,
        "v7",
        {"seed": 1},
    )
    assert loaded.model.fields == FIELDS
    reordered = rows.select(*[f"`{column}`" for column in reversed(rows.columns)])
    outputs = [APPLICANT_ID, "probability", "prediction"]
    assert_same_rows(
        loaded.decide(reordered).select(outputs), bundle.decide(rows).select(outputs)
    )


@pytest.mark.parametrize("name", ["logistic", "forest", "boosted"])
def test_attributions_sum_to_score(models, rows, name):
    background = rows.where(col(APPLICANT_ID) < 50)
    explained = models[name].explain(models[name].score(rows), background).toPandas()
    probs = explained.probability
    attributions = np.stack(explained.attributions)
    score = probs if name == "forest" else np.log(probs / (1 - probs))
    np.testing.assert_allclose(
        attributions.sum(axis=1) + explained.base_margin, score, atol=1e-9
    )
    np.testing.assert_allclose(
        attributions[explained[APPLICANT_ID] < 50].mean(axis=0), 0, atol=1e-9
    )


def test_boosting_respects_round_leaf_and_depth_limits(models):
    def depth(tree, node):
        children = (
            [] if tree[node].field == LEAF else [tree[node].left, tree[node].right]
        )
        return max((1 + depth(tree, child) for child in children), default=0)

    _, *trees = models["boosted"].trees
    assert len(trees) == 40
    assert max(sum(node.field == LEAF for node in tree) for tree in trees) == 8
    assert max(depth(tree, 0) for tree in trees) <= 4


def test_leaf_values_are_newton_steps_on_residuals(models, planted):
    train = planted[:2000]
    trees = models["exact"].trees
    matrix = train[list(FIELDS)].to_numpy().T
    labels = train.target.to_numpy()
    weights = np.where(labels, 3, 1)
    for tree_index, tree in enumerate(trees[1:], 1):
        probs = 1 / (1 + np.exp(-leaf_sums(trees[:tree_index], matrix)))
        leaves = predict_leaf_indices(tree, matrix)
        gradients = np.bincount(leaves, weights * (probs - labels), len(tree))
        hessians = np.bincount(leaves, weights * probs * (1 - probs), len(tree))
        steps = -FAST_BOOSTING.learning_rate * gradients / (hessians + FAST_BOOSTING.l2)
        assert [node.value for node in tree] == pytest.approx(steps, abs=1e-4)


def test_root_splits_maximise_gain_on_residuals(models, planted, rows, is_train):
    train = planted[:2000]
    trees = models["exact"].trees
    matrix = train[list(FIELDS)].to_numpy().T
    labels = train.target.to_numpy()
    (edges,) = compute_bin_edges(rows, FIELDS, [(is_train, FAST_BOOSTING.max_bins - 1)])
    splits = np.array(
        [
            np.where(np.isnan(values), missing_left, values <= edge)
            for values, field in zip(matrix, FIELDS)
            for edge in [*edges[field], np.inf]
            for missing_left in (False, True)
        ]
    )
    for tree_index, tree in enumerate(trees[1:], 1):
        probs = 1 / (1 + np.exp(-leaf_sums(trees[:tree_index], matrix)))
        grad_hess = np.where(labels, 3, 1) * np.array(
            [probs - labels, probs * (1 - probs)]
        )
        sums = [grad_hess @ side.T for side in (splits, ~splits, np.ones_like(splits))]
        left, right, parent = (
            gradient**2 / (hessian + FAST_BOOSTING.l2) for gradient, hessian in sums
        )
        is_valid = np.minimum(sums[0][1], sums[1][1]) >= FAST_BOOSTING.min_leaf_hessian
        assert tree[0].gain == pytest.approx(
            (left + right - parent)[is_valid].max(), abs=1e-3
        )


def test_split_limits_are_independent_of_row_count(is_train):
    fit = FitSpec(replace(FAST_BOOSTING, min_leaf_hessian=100.0), FIELDS, is_train)
    for size in (10, 10**10):
        request = start_fit(fit, ClassCounts(size, size)).next_request(1)
        assert request["split_limits"] == (FAST_BOOSTING.l1, FAST_BOOSTING.l2, 100.0)


def test_rows_are_subsampled_once_per_tree(rows, is_train, monkeypatch):
    calls, run_pass = [], boosting._run_pass

    def spy_run_pass(blocks, n_parts, requests):
        calls.append((len(requests[0]["recent_trees"]), requests[0]["shuffler"]))
        return run_pass(blocks, n_parts, requests)

    monkeypatch.setattr(boosting, "_run_pass", spy_run_pass)
    fits = [FitSpec(replace(FAST_BOOSTING, rounds=3), FIELDS, is_train)]
    fit_boosted(rows, fits, count_classes(rows, [is_train]), shards=2)
    assert len(calls) >= 9 and len(set(calls)) == len({seed for _, seed in calls}) == 3


def test_early_stopping_ends_fit_without_improvement(models):
    assert 2 <= len(models["stopping"].trees) < 50


def test_find_best_split_matches_brute_force():
    rng = np.random.default_rng(10)
    bins = rng.integers(0, 6, (3, 200))
    grad_hess = rng.normal(size=200) + 1j * rng.random(200)
    histogram = np.array(
        [[grad_hess[field == b].sum() for b in range(8)] for field in bins]
    )

    def leaf_score(mask):
        total = grad_hess[mask].sum()
        if total.imag < 20:
            return -np.inf
        return max(abs(total.real) - 0.5, 0) ** 2 / (total.imag + 2)

    def gain(field, last_bin, missing_left):
        left = np.where(bins[field] == 0, missing_left, bins[field] <= last_bin)
        return leaf_score(left) + leaf_score(~left) - leaf_score(left | ~left)

    actual_gain, *split = find_best_split(histogram, l1=0.5, l2=2, min_hessian=20)[:4]
    best_gain = max(
        gain(field, last, bool(side)) for field, last, side in np.ndindex(3, 6, 2)
    )
    assert actual_gain == pytest.approx(best_gain) == gain(*split)
    assert find_best_split(histogram, 0.5, 2, min_hessian=1000) is None


@pytest.mark.usefixtures("many_partitions")
def test_bins_are_equal_frequency_and_isolate_rare_values(frame):
    values = [(float(i), float(i > 0), 1.0, None) for i in range(1000)]
    df = frame(values, "even double, rare double, constant double, absent double")
    binnings = compute_bin_edges(
        df, df.columns, [(lit(True), 4), (col("even") >= 800, 2)]
    )
    edges = [
        [field_edges.tolist() for field_edges in binning.values()]
        for binning in binnings
    ]
    assert edges == [[[249, 499, 749], [0], [], []], [[899], [], [], []]]


def test_boosted_model_is_independent_of_partitioning_and_other_fits(
    rows, is_train, monkeypatch
):
    fit = FitSpec(FAST_BOOSTING, FIELDS, is_train)
    other = FitSpec(replace(FAST_BOOSTING, seed=1), FIELDS[:2], ~is_train)
    counts = count_classes(rows, [is_train, ~is_train])
    (expected,) = fit_boosted(rows, [fit], counts[:1])
    assert (
        fit_boosted(rows.repartition(5), [fit, other], counts, shards=3)[0] == expected
    )

    monkeypatch.setattr(boosting, "_MERGE_FAN_IN", 3)
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 10)
    assert fit_boosted(rows, [fit], counts[:1], shards=7) == [expected]


def test_task_retries_and_cache_eviction_do_not_change_boosted_model(
    spark, rows, is_train, monkeypatch
):
    fits = [FitSpec(replace(FAST_BOOSTING, rounds=3), FIELDS, is_train)]
    counts = count_classes(rows, [is_train])
    expected = fit_boosted(rows, fits, counts, shards=2)
    sum_blocks = boosting.sum_blocks
    run_pass = boosting._run_pass

    def fail_once(batches, **kwargs):
        sums = sum_blocks(batches, **kwargs)
        task = TaskContext.get()
        if (task.partitionId(), task.attemptNumber()) == (1, 0):
            raise ConnectionError
        return sums

    def run_without_cache(*args):
        spark.catalog.clearCache()
        return run_pass(*args)

    monkeypatch.setattr(boosting, "sum_blocks", fail_once)
    monkeypatch.setattr(boosting, "_run_pass", run_without_cache)
    assert fit_boosted(rows, fits, counts, shards=2) == expected


def test_histogram_is_built_for_only_one_sibling_leaf(rows, is_train, monkeypatch):
    pass_results, run_pass = [], boosting._run_pass

    def spy_run_pass(*args):
        pass_results.append(run_pass(*args))
        return pass_results[-1]

    monkeypatch.setattr(boosting, "_run_pass", spy_run_pass)
    fits = [
        FitSpec(
            replace(FAST_BOOSTING, rounds=1, max_depth=3, column_fraction=1.0),
            FIELDS,
            is_train,
        )
    ]
    fit_boosted(rows, fits, count_classes(rows, [is_train]), shards=2)
    assert list(map(len, pass_results)) == [1, 1, 2]
    assert {len(sums) for result in pass_results for sums in result.values()} == {
        3 * 127 + 2 * 2
    }


def test_margin_refresh_and_eviction_do_not_change_boosted_model(
    rows, is_train, monkeypatch
):
    fits = [FitSpec(FAST_BOOSTING, FIELDS, is_train)]
    counts = count_classes(rows, [is_train])
    expected = fit_boosted(rows, fits, counts)
    pending_tree_counts = []
    run_pass = boosting._run_pass

    def run_without_cache(blocks, n_parts, requests):
        pending_tree_counts.append(len(requests[0]["recent_trees"]))
        return run_pass(blocks.unpersist(blocking=True), n_parts, requests)

    monkeypatch.setattr(boosting, "_PASSES_PER_REFRESH", 5)
    monkeypatch.setattr(boosting, "_run_pass", run_without_cache)
    assert fit_boosted(rows, fits, counts, shards=2) == expected
    assert max(pending_tree_counts) <= 2


def test_partitions_of_finished_fits_are_reassigned_to_active_fit(
    rows, is_train, monkeypatch
):
    layouts, grow_trees = [], boosting._grow_trees

    def spy_grow_trees(blocks_df, n_parts, fits):
        layouts.append(
            blocks_df.groupBy(spark_partition_id()).agg(collect_set("fit")).collect()
        )
        assert len(layouts[-1]) == blocks_df.rdd.getNumPartitions()
        return grow_trees(blocks_df, n_parts, fits)

    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "_grow_trees", spy_grow_trees)
    fits = [
        FitSpec(replace(FAST_BOOSTING, rounds=n, max_depth=1), FIELDS, is_train)
        for n in (2, 4)
    ]
    shards = max(rows.sparkSession.sparkContext.defaultParallelism, 2)
    fit_boosted(rows, fits, count_classes(rows, [is_train] * 2), shards)
    initial, rebalanced = ([fit_ids for _, fit_ids in layout] for layout in layouts)
    assert sum(len(fit_ids) > 1 for fit_ids in initial) <= 1
    assert rebalanced == [[1]] * shards


def test_forest_does_not_cache_node_ids(models):
    assert not models["forest"].forest.getCacheNodeIds()


def test_scorecard_converges_to_regularised_optimum(rows, planted):
    learner = build_learner(
        "logistic", tolerance=1e-14, flag_missing=False, inverse_penalty=0.01
    )
    scorecard = fit_model(rows, learner, FIELDS[:3], lit(True))
    imputed = planted[list(FIELDS[:3])].fillna(planted.median())
    design = np.column_stack(
        [(imputed - imputed.mean()) / imputed.std(ddof=0), np.ones(len(imputed))]
    )
    weights = len(planted) / (2 * planted.groupby("target").target.transform("size"))
    coefs = np.array([*scorecard.importances().values(), scorecard.intercept])
    residuals = weights * (1 / (1 + np.exp(-design @ coefs)) - planted.target)
    np.testing.assert_allclose(
        design.T @ residuals + coefs * [100, 100, 100, 0], 0, atol=1e-3
    )


def test_balanced_classes_have_equal_total_weight(rows):
    (counts,) = count_classes(rows, [lit(True)])
    assert counts.masses(BALANCED) == pytest.approx((1500, 1500))


def test_model_trained_on_single_class_predicts_that_class(rows):
    model = fit_model(rows, FAST_BOOSTING, FIELDS, col("target") == 0)
    assert model.score(rows).agg(F.max("probability")).first()[0] < 1e-9


def test_build_learner_rejects_invalid_families_and_parameters():
    with pytest.raises(ValueError, match="unknown model family"):
        build_learner("oracle")
    with pytest.raises(ValueError, match="no parameters"):
        build_learner("random_forest", learning_rate=0.1)
    with pytest.raises(ValueError, match="bins"):
        build_learner("boosted", max_bins=1000)


@pytest.mark.parametrize("n_leaves", [1, 3])
def test_sparse_bins_save_memory_and_match_dense_histograms(n_leaves):
    rng, size = np.random.default_rng(11), 1001
    has_history = rng.random((3, size)) < [[0.0], [0.1], [0.3]]
    bins = np.where(has_history[np.arange(100) % 3], rng.integers(0, 9, (100, size)), 4)
    compressed = compress(bins.astype(np.uint8))
    assert sum(part.nbytes for part in compressed) < bins.size / 3
    sparse = as_bin_matrix(size, *compressed)
    np.testing.assert_array_equal([sparse[field] for field in range(100)], bins)

    fields = np.arange(1, 100, 2)
    sampled_rows = np.flatnonzero(rng.random(size) < 0.7)
    grad_hess = rng.integers(-9, 9, len(sampled_rows)) + 1j * rng.integers(
        1, 9, len(sampled_rows)
    )
    hist_args = (
        rng.integers(0, n_leaves, len(sampled_rows)),
        grad_hess,
        n_leaves,
        np.full(50, 9),
    )
    expected = build_leaf_histograms(bins[np.ix_(fields, sampled_rows)], *hist_args)
    np.testing.assert_array_equal(
        sparse.histograms(fields, sampled_rows, *hist_args), expected
    )


def test_many_constant_features_do_not_change_boosted_model(rows, is_train):
    constant_cols = {f"blank{n}": lit(0.0) for n in range(70)}
    # Disable row and column subsampling, since both depend on the number of features.
    learner = replace(FAST_BOOSTING, row_fraction=1.0, column_fraction=1.0)
    counts = count_classes(rows, [is_train] * 2)
    fits = [
        FitSpec(learner, FIELDS, is_train),
        FitSpec(learner, (*FIELDS, *constant_cols), is_train),
    ]
    narrow, wide = fit_boosted(rows.withColumns(constant_cols), fits, counts, shards=2)
    assert wide.trees == narrow.trees


@pytest.mark.parametrize("cores", [6, 8, 12])
def test_shard_count_for_large_fits_is_multiple_of_cores(is_train, cores):
    fits = [FitSpec(FAST_BOOSTING, [f"field{n}" for n in range(600)], is_train)] * 15
    shards = boosting._count_shards(fits, [ClassCounts(120_000, 14_000)] * 15, cores)
    assert shards % cores == 0
    assert 15 * 134_000 * 600 / shards <= boosting.MAX_SHARD_BYTES


def test_blocks_round_trip_through_bounded_chunks():
    rng = np.random.default_rng(12)
    sizes = [5, 3 * CHUNK_BYTES + 1, 0, CHUNK_BYTES]
    blocks = [
        (n, rng.integers(0, 256, size, np.uint8), [0.5]) for n, size in enumerate(sizes)
    ]
    chunks = list(in_chunks(blocks))
    assert max(map(len, chunks)) == CHUNK_BYTES
    for block, restored in zip(blocks, from_chunks(chunks), strict=True):
        np.testing.assert_equal(restored, block)


@pytest.mark.usefixtures("many_partitions")
def test_range_partitioning_does_not_change_bin_edges(frame, monkeypatch):
    special_values = [-0.0, 0.0, float("nan"), None, float("inf"), -float("inf")]
    df = frame(
        [(float(i), special_values[i % 6]) for i in range(1000)],
        "even double, odd double",
    )
    monkeypatch.setattr(boosting, "_SLICE_ROWS", 100)
    assert boosting._compute_slice_bounds(df, df.columns).shape[1] > 4
    in_tail = when(col("even") >= 800, True)
    binnings = compute_bin_edges(
        df, df.columns, [(lit(True), 4), (in_tail, 2), (lit(False), 2)]
    )
    edges = [
        [field_edges.tolist() for field_edges in binning.values()]
        for binning in binnings
    ]
    assert edges == [[[249, 499, 749], [-np.inf, 0]], [[899], [0]], [[], []]]


def test_passes_pickle_closure_once_and_freeze_worker_gc(rows, is_train, monkeypatch):
    pickled, sum_blocks = [], boosting.sum_blocks

    class PickleSpy:
        def __reduce__(self):
            pickled.append(self)
            return int, ()

    def spy_sum_blocks(blocks, requests, pickle_spy=PickleSpy()):
        assert gc.get_freeze_count() > len(gc.get_objects())
        return sum_blocks(blocks, requests)

    monkeypatch.setattr(boosting, "sum_blocks", spy_sum_blocks)
    fits = [FitSpec(replace(FAST_BOOSTING, rounds=2), FIELDS, is_train)]
    fit_boosted(rows, fits, count_classes(rows, [is_train]), shards=2)
    assert len(pickled) == 1


def test_checkpoints_truncate_lineage_without_converting_blocks(
    rows, is_train, monkeypatch
):
    fits = [FitSpec(replace(FAST_BOOSTING, rounds=6, max_depth=1), FIELDS, is_train)]
    counts = count_classes(rows, [is_train])
    checkpointed = []
    run_pass = boosting._run_pass

    def run_without_cache(blocks, n_parts, requests):
        checkpointed.append(blocks.isCheckpointed())
        return run_pass(blocks.unpersist(blocking=True), n_parts, requests)

    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "_run_pass", run_without_cache)
    assert fit_boosted(rows, fits, counts, shards=2) == fit_boosted(rows, fits, counts)
    assert checkpointed == [False] * 2 + [True] * 4


@pytest.mark.parametrize(("row_fraction", "bytes_per_row"), [(1.0, 9), (0.7, 17)])
def test_blocks_have_small_per_row_overhead(
    rows, is_train, monkeypatch, row_fraction, bytes_per_row
):
    sizes, run_pass = [], boosting._run_pass

    def spy_run_pass(blocks, n_parts, requests):
        arrays = (
            array for _, *payload in from_chunks(blocks.collect()) for array in payload
        )
        sizes.append(sum(array.nbytes for array in arrays))
        return run_pass(blocks, n_parts, requests)

    monkeypatch.setattr(boosting, "_run_pass", spy_run_pass)
    learner = build_learner(
        "boosted_balanced", rounds=1, max_depth=1, row_fraction=row_fraction
    )
    fit_boosted(
        rows,
        [FitSpec(learner, FIELDS, is_train)],
        count_classes(rows, [is_train]),
        shards=2,
    )
    assert [size // 2000 for size in sizes] == [len(FIELDS) + bytes_per_row]


def test_long_fit_releases_old_checkpoints(rows, is_train, monkeypatch):
    live_rdds = weakref.WeakSet()
    live_counts = []
    run_pass = boosting._run_pass

    def spy_run_pass(blocks, n_parts, requests):
        live_rdds.add(blocks)
        gc.collect()
        live_counts.append(len(live_rdds))
        return run_pass(blocks, n_parts, requests)

    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(boosting, "_run_pass", spy_run_pass)
    fits = [FitSpec(replace(FAST_BOOSTING, rounds=4, max_depth=1), FIELDS, is_train)]
    fit_boosted(rows, fits, count_classes(rows, [is_train]), shards=2)
    assert live_counts == [1] * 4


def test_all_chunks_except_last_have_fixed_size():
    blocks = [
        (n, np.full(size, n, np.uint8), np.ones(size))
        for n, size in enumerate([9, 70_000])
    ]
    *chunks, last = in_chunks(blocks)
    assert set(map(len, chunks)) == {CHUNK_BYTES} and len(last) <= CHUNK_BYTES
    assert list(from_chunks(in_chunks([]))) == []
