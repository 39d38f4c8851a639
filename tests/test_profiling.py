import math

import numpy as np
import pandas as pd
import pytest
from riskloom.plans import quality
from riskloom.sources.schemas import LOAN_TABLES


def test_data_quality_report_matches_pandas(spark, rough_data):
    report = quality.data_quality_report(spark, rough_data).collect()
    data_dictionary = pd.read_parquet(f"{rough_data}/column_descriptions.parquet")
    for table in LOAN_TABLES:
        file_stem = "application_{train|test}" if table == "applications" else table
        entries = data_dictionary[data_dictionary.file_name == f"{file_stem}.csv"]
        for name, column in pd.read_parquet(f"{rough_data}/{table}.parquet").items():
            rows = [
                row
                for row in report
                if (row.table_name, row.column_name) == (table, name)
            ]
            descriptions = entries[entries.field_name == name].description.tolist() or [
                None
            ]
            assert sorted(repr(row.description) for row in rows) == sorted(
                map(repr, descriptions)
            )

            row, values = rows[0], column.dropna()
            assert row.pct_missing == pytest.approx(100 * column.isna().mean())
            if row.data_type == "boolean":
                assert row[4:8] == (None, None, None, None)
            elif row.data_type == "string" or values.nunique() <= 10:
                parse = {"string": str, "double": float}.get(row.data_type, int)
                samples = set(map(parse, row.sample_values))
                assert samples <= set(values) and len(samples) == min(
                    5, values.nunique()
                )
                assert (row.n_distinct, *row[6:8]) == (values.nunique(), None, None)
            else:
                q1, q3 = values.quantile([0.25, 0.75])
                is_outlier = ~values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
                expected = (
                    np.array([(values == 0).sum(), is_outlier.sum()])
                    * 100
                    / len(column)
                )
                assert row[4:6] == (None, None) and row[6:8] == pytest.approx(expected)


def test_approx_column_profile_is_within_error_bounds(spark, rough_data):
    report = quality.column_profile_approx(spark, rough_data).collect()
    assert len(report) == 28
    for row in report:
        column = pd.read_parquet(f"{rough_data}/{row.table_name}.parquet")[
            row.column_name
        ]
        values = column.dropna()
        assert (row.n_rows, row.n_missing) == (len(column), column.isna().sum())
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert abs(row.n_distinct - values.nunique()) <= max(2, 0.1 * values.nunique())
        for quantile, estimate in [(0.25, row.q1), (0.5, row.q2), (0.75, row.q3)]:
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
