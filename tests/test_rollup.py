import math

import numpy as np
import pandas as pd
import pytest

from riskloom.fields import APPLICANT_ID, FIELD_NAMES, TARGET
from riskloom.functions.names import double_array
from riskloom.operators.loan_features import (
    FeatureEncoding,
    build_model_features,
    build_wide_features,
    with_payment_behaviour,
)
from riskloom.operators.rollup import (
    Rollup,
    join_child_rollup,
    mean_child_shares,
    rollup,
)
from riskloom.plans.features import load_or_build_parquet_features
from riskloom.sources.schemas import LOAN_TABLES
from riskloom.sources.tables import read_tables
from tests.support import assert_same_rows

ALL_STATISTICS = ("min", "max", "mean", "sum", "var", "size", "count", "nunique")


def collect_by_key(df):
    return {row[0]: row.asDict() for row in df.collect()}


def test_aggregates_match_pandas(frame):
    rng = np.random.default_rng(1)
    values = rng.choice([0.0, -1.5, 2.25, 1e9, math.nan], 400).tolist()
    keys = [None if key == 0 else int(key) for key in rng.integers(0, 120, 400)]
    history_df = frame(zip(keys, values), "key bigint, x double").repartition(4)
    actual = (
        rollup(history_df, "key", Rollup("p", {"x": ALL_STATISTICS}))
        .orderBy("key")
        .toPandas()
    )
    expected = (
        pd.DataFrame({"key": keys, "x": values})
        .groupby("key")
        .x.agg(list(ALL_STATISTICS))
    )
    np.testing.assert_allclose(
        actual.to_numpy(float), expected.reset_index().to_numpy(float)
    )


def test_aggregates_affected_by_infinity_are_null(frame):
    history_df = frame(
        [(1, 1.0), (1, 2.0), (1, math.inf), (1, None)], "key int, x double"
    )
    (row,) = rollup(history_df, "key", Rollup("p", {"x": ALL_STATISTICS})).collect()
    assert row[1:] == (1.0, None, None, None, None, 4, 3, 3)


def test_constant_values_have_exactly_zero_variance(frame):
    history_df = frame([(1, 0.1 * 3)] * 1001, "key int, x double").repartition(7)
    assert (
        rollup(history_df, "key", Rollup("p", {"x": ("var",)})).first().p_x_var == 0.0
    )


def test_sum_is_null_for_empty_segment_and_zero_for_all_null_segment(frame):
    history_df = frame([(1, "Closed", None)], "key int, state string, x double")
    segments = {"active": "Active", "closed": "Closed"}
    spec = Rollup("all", {"x": ("sum",)}, segment_column="state", segments=segments)
    expected = {"key": 1, "all_x_sum": 0.0, "active_x_sum": None, "closed_x_sum": 0.0}
    assert collect_by_key(rollup(history_df, "key", spec))[1] == expected


def test_credits_are_weighted_equally_regardless_of_history_length(frame):
    monthly_df = frame(
        [(1, "C"), (1, "C"), (1, "C"), (1, "X"), (2, "X")], "credit int, status string"
    )
    credits_df = frame([(1, 9), (2, 9), (3, 9)], "credit int, key int")
    shares_df = mean_child_shares(credits_df, "key", monthly_df, "credit", "status")
    assert sorted(shares_df.collect()) == [(9, "C", 0.375, 2), (9, "X", 0.625, 2)]
    per_credit_df = rollup(monthly_df, "credit", Rollup(""), {"status": ["C", "X"]})
    wide_df = rollup(
        join_child_rollup(credits_df, per_credit_df, "credit"), "key", Rollup("buro")
    )
    assert collect_by_key(wide_df)[9]["buro_status_C_mean_mean"] == 0.375


def test_two_level_rollup_supports_arbitrary_category_strings(frame):
    statuses = ["c", "C", "a.b", "`", "${env:HOME}", "it's", "*"]
    monthly_df = frame(
        [(1, status) for status in statuses], "credit int, status string"
    )
    per_credit_df = rollup(monthly_df, "credit", Rollup(""), {"status": statuses})
    credits_df = join_child_rollup(
        frame([(1, 9)], "credit int, key int"), per_credit_df, "credit"
    )
    wide_df = rollup(credits_df, "key", Rollup("buro"))
    assert wide_df.select(double_array(wide_df.columns[1:])).first()[0] == [1 / 7] * 7


@pytest.mark.parametrize("statistics", [{"absent": ("min",)}, {"x": ("mode",)}])
def test_rollup_rejects_unknown_column_or_statistic(frame, statistics):
    with pytest.raises(ValueError):
        rollup(frame([], "key int, x double"), "key", Rollup("p", statistics))


def test_unpaid_instalment_has_null_dpd_and_dbd(frame):
    schema = (
        "days_instalment double, days_entry_payment double, amt_instalment double, "
        "amt_payment double"
    )
    payments_df = frame(
        [(-10.0, day, 1.0, 1.0) for day in (-7.0, -12.0, None, math.nan)], schema
    )
    actual = with_payment_behaviour(payments_df).select("dpd", "dbd").collect()
    assert actual == [(3.0, 0.0), (0.0, 2.0), (None, None), (None, None)]


def test_wide_table_contains_model_features_and_encoding_is_reusable(
    spark, medium_data, feature_store
):
    wide_df = load_or_build_parquet_features(spark, medium_data, feature_store)
    tables = read_tables(spark, medium_data, LOAN_TABLES)
    assert_same_rows(
        build_model_features(tables), wide_df.select(APPLICANT_ID, TARGET, *FIELD_NAMES)
    )

    encoding = FeatureEncoding.load(spark, f"{feature_store}/feature_encoding")
    subset_tables = {name: df.limit(3) for name, df in tables.items()}
    assert build_wide_features(subset_tables, encoding).columns == wide_df.columns
