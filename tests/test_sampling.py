from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from riskloom.fields import APPLICANT_ID, TARGET
from riskloom.operators.sampling import fold_columns, sample_rows, with_split
from riskloom.plans import sampling, training
from riskloom.sources.schemas import LOAN_TABLES
from tests.support import assert_same_rows, physical_plan, run_sql


def make_applicants(spark, negatives, positives, unlabelled=0):
    target = when(col("id") < negatives, 0).when(col("id") < negatives + positives, 1)
    ids_df = spark.range(negatives + positives + unlabelled)
    return ids_df.select(col("id").alias(APPLICANT_ID), target.alias(TARGET))


@pytest.mark.parametrize(
    ("negatives", "positives"), [(30_003, 2_498), (7, 3), (2, 1), (5, 0), (0, 0)]
)
def test_stratified_split_has_exact_sizes_per_class(spark, negatives, positives):
    split_df = with_split(make_applicants(spark, negatives, positives, unlabelled=4))
    expected = Counter({(None, None): 4})
    for label, size in enumerate([negatives, positives]):
        expected[label, "test"] = round(size / 5)
        expected[label, "calibration"] = round((size - round(size / 5)) / 5)
        expected[label, "train"] = (
            size - expected[label, "test"] - expected[label, "calibration"]
        )
    assert Counter(map(tuple, split_df.select(TARGET, "split").collect())) == expected


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = make_applicants(spark, 900, 100)
    split_df = with_split(df)
    assert "Exchange" not in physical_plan(split_df)
    assert_same_rows(
        with_split(df.repartition(7).sortWithinPartitions(desc(APPLICANT_ID))), split_df
    )
    assert set(with_split(df, seed=1).collect()) != set(split_df.collect())


@pytest.mark.parametrize(("negatives", "positives"), [(5_003, 402), (6, 2)])
def test_folds_differ_by_at_most_one_row_per_class(spark, negatives, positives):
    df = make_applicants(spark, negatives, positives)
    fold_sizes = Counter(
        map(tuple, df.select(TARGET, *fold_columns(df, 5, [42])).collect())
    )
    for label, size in enumerate([negatives, positives]):
        counts = [fold_sizes[label, fold] for fold in range(5)]
        assert sum(counts) == size and max(counts) - min(counts) <= 1


def test_folds_of_different_seeds_are_independent(spark, medium_data):
    folds = sampling.stratified_folds(spark, medium_data).toPandas()
    by_seed = folds.pivot(index=APPLICANT_ID, columns="seed", values="fold")
    assert (by_seed[42] == by_seed[123]).mean() == pytest.approx(0.2, abs=0.04)
    assert (by_seed[123] == by_seed[999]).mean() == pytest.approx(0.2, abs=0.04)
    assert abs(by_seed.reset_index().corr().loc[APPLICANT_ID, 42]) < 0.1


@pytest.mark.parametrize("size", [0, 40, 500, 501])
def test_large_and_small_sample_strategies_return_same_rows(spark, size):
    df = make_applicants(spark, 450, 50)
    sample_df = sample_rows(df, size)
    assert sorted(row.draw for row in sample_df.collect()) == list(
        range(1, min(size, 500) + 1)
    )
    assert_same_rows(sample_rows(df.repartition(3), size, max_top=-1), sample_df)


def test_sample_contains_full_histories_for_sampled_applicants_only(
    spark, rough_data, out_dir
):
    report = sampling.sample_applicants(spark, rough_data, out_dir, size=30).toPandas()
    assert sorted(report.draw) == list(range(1, 31)) and report.target.notna().all()
    sample_filter = f"sk_id_curr IN {report[APPLICANT_ID].tolist()}"
    for name in LOAN_TABLES:
        source_sql = f"FROM {name} WHERE {sample_filter}"
        if name == "bureau_balance":
            source_sql = (
                f"FROM {name} JOIN bureau USING (sk_id_bureau) WHERE {sample_filter}"
            )
        applicant_ids = run_sql(
            f"SELECT sk_id_curr {source_sql}", rough_data
        ).to_pandas()[APPLICANT_ID]
        assert run_sql(f"FROM {name}", f"{out_dir}/sample").num_rows == len(
            applicant_ids
        )
        if name != "applications":
            expected = report[APPLICANT_ID].map(applicant_ids.value_counts()).fillna(0)
            assert report[f"n_{name}"].tolist() == expected.tolist()


def test_baseline_samples_predictions_from_training_prior(spark, medium_data):
    predictions = training.train_baseline(spark, medium_data).toPandas()
    prior = predictions[predictions.split == "train"].target.mean()
    assert predictions.prior.unique() == pytest.approx([prior])
    for _, group in predictions.groupby(["split", "target"]):
        standard_error = (prior * (1 - prior) / len(group)) ** 0.5
        assert group.predicted.mean() == pytest.approx(prior, abs=4 * standard_error)
