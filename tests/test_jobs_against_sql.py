"""Compare jobs with their reference SQL on tables containing nulls, NaNs and duplicate rows."""

from functools import wraps

import pyarrow as pa
import pytest

from riskloom.plans import (
    drift,
    drift_sql,
    encodings,
    encodings_sql,
    features,
    features_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
    sampling,
    sampling_sql,
    service_logs,
    service_logs_sql,
    serving,
    serving_sql,
    shipped,
    shipped_sql,
    snapshots,
    snapshots_sql,
)
from riskloom.sources.workspace import resolve_output_dir
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    run_sql,
    write_transformed_tables,
)


def once_published(report):
    """Wrap a report as a job that first publishes serving snapshots from a data directory.

    The wrapper asserts that the report leaves the serving tables unchanged.
    """

    @wraps(report)
    def publish_and_report(spark, data_dir):
        output_dir = resolve_output_dir(spark)
        files = snapshots.serving_snapshots(spark, data_dir, output_dir).inputFiles()
        result = report(spark, output_dir, output_dir)
        assert sorted(
            snapshots.read_snapshots(spark, output_dir).inputFiles()
        ) == sorted(files)
        return result

    return publish_and_report


dataset_summary, drift_report = map(
    once_published, (quality.dataset_summary, drift.drift_report)
)

JOBS = {
    features.feature_table: features_sql.FEATURE_SUMMARY,
    features.application_features: features_sql.APPLICATION_FEATURES,
    features.bureau_features: features_sql.BUREAU_FEATURES,
    features.bureau_balance_features: features_sql.BUREAU_BALANCE_FEATURES,
    features.previous_application_features: features_sql.PREVIOUS_APPLICATION_FEATURES,
    features.pos_cash_features: features_sql.POS_CASH_FEATURES,
    features.installment_features: features_sql.INSTALLMENT_FEATURES,
    features.credit_card_features: features_sql.CREDIT_CARD_FEATURES,
    features.history_category_shares: features_sql.HISTORY_CATEGORY_SHARES,
    features.bureau_status_shares: features_sql.BUREAU_STATUS_SHARES,
    features.card_status_features: features_sql.CARD_STATUS_FEATURES,
    features.payment_delinquency: features_sql.PAYMENT_DELINQUENCY,
    encodings.ordinal_encode_fitted: encodings_sql.ORDINAL_ENCODING,
    encodings.one_hot_encode: encodings_sql.ACTIVE_INDICATORS,
    snapshots.serving_snapshots: snapshots_sql.SERVING_SNAPSHOTS,
    sampling.class_weights: sampling_sql.CLASS_WEIGHTS,
    ratings.confusion_matrix: ratings_sql.CONFUSION_MATRIX,
    ratings.classification_metrics: ratings_sql.CLASSIFICATION_METRICS,
    ratings.roc_auc: ratings_sql.ROC_AUC,
    ratings.roc_curve: ratings_sql.ROC_CURVE,
    ratings.threshold_cost_curve: ratings_sql.THRESHOLD_COST_CURVE,
    ratings.optimal_threshold: ratings_sql.OPTIMAL_THRESHOLD,
    shipped.evaluate_shipped_model: shipped_sql.BASELINE_METRICS,
    shipped.business_cost_by_segment: shipped_sql.COST_BY_SEGMENT,
    shipped.score_unlabelled: shipped_sql.CURRENT_DECISIONS,
    shipped.encode_logged_inputs: shipped_sql.SERVICE_VECTORS,
    shipped.replay_logged_predictions: shipped_sql.REPLAYED_DECISIONS,
    shipped.training_serving_skew: shipped_sql.EDUCATION_SKEW,
    serving.validate_requests: serving_sql.VIOLATIONS,
    serving.serve_predictions: serving_sql.RESPONSES,
    serving.lookup_applicants: serving_sql.LOOKUPS,
    serving.parse_form_edits: serving_sql.PARSED_EDITS,
    serving.what_if_rescoring: serving_sql.WHAT_IF_SCORES,
    quality.iqr_outliers: quality_sql.PAYMENT_OUTLIERS,
    dataset_summary: quality_sql.DATASET_SUMMARY,
    quality.baseline_density_curves: quality_sql.DENSITY_CURVES,
    quality.baseline_category_counts: quality_sql.BASELINE_LABEL_COUNTS,
    quality.applicant_percentiles: quality_sql.APPLICANT_PERCENTILES,
    drift_report: drift_sql.DRIFT_REPORT,
    drift.weekly_input_drift: drift_sql.WEEKLY_DRIFT,
    drift.psi_drift: drift_sql.CATEGORY_STABILITY,
    drift.wasserstein_drift: drift_sql.PAYMENT_DRIFT,
    service_logs.route_latency_series: service_logs_sql.ROUTE_LATENCY_SERIES,
    service_logs.runtime_series: service_logs_sql.RUNTIME_SERIES,
    service_logs.runtime_moving_average: service_logs_sql.RUNTIME_MOVING_AVERAGE,
    service_logs.latency_comparison: service_logs_sql.LATENCY_COMPARISON,
    service_logs.request_trace: service_logs_sql.REQUEST_TRACE,
}

ONE_SIDED_JOBS = [
    snapshots.serving_snapshots,
    encodings.ordinal_encode_fitted,
    encodings.one_hot_encode,
    ratings.confusion_matrix,
    ratings.roc_auc,
    ratings.roc_curve,
    ratings.optimal_threshold,
    drift_report,
    drift.weekly_input_drift,
    drift.psi_drift,
    quality.applicant_percentiles,
]


def job_name(job):
    return job.__name__


@pytest.mark.parametrize("job", JOBS, ids=job_name)
def test_job_matches_reference_sql(spark, rough_data, job):
    result = job(spark, rough_data)
    assert_scalable_plan(result)
    assert_same_rows(result, run_sql(JOBS[job], rough_data))


@pytest.fixture(
    scope="module", params=[None, 0], ids=["nobody labelled", "everybody repaid"]
)
def one_sided_data(request, small_data, tmp_path_factory):
    def relabel(name, table):
        if name != "applications":
            return table
        return table.set_column(
            1, "target", pa.array([request.param] * len(table), pa.int32())
        )

    return write_transformed_tables(
        small_data, tmp_path_factory.mktemp("one_sided"), relabel
    )


@pytest.mark.parametrize("job", ONE_SIDED_JOBS, ids=job_name)
def test_job_handles_missing_population_or_class(spark, one_sided_data, job):
    assert_same_rows(job(spark, one_sided_data), run_sql(JOBS[job], one_sided_data))


def test_approx_auc_is_close_to_exact(spark, rough_data):
    exact = run_sql(shipped_sql.EXACT_AUC_BY_CONTRACT, rough_data).to_pylist()
    expected = {
        row.pop("source"): pytest.approx(tuple(row.values()), abs=0.005)
        for row in exact
    }
    report = shipped.roc_auc_approx(spark, rough_data).collect()
    assert {row[0]: row[1:] for row in report} == expected


def test_approx_wasserstein_drift_is_close_to_exact(spark, rough_data):
    report = drift.wasserstein_drift_approx(spark, rough_data).collect()
    rows_by_measure = {row.measure: row for row in report}
    for exact in run_sql(drift_sql.PAYMENT_DRIFT, rough_data).to_pylist():
        row = rows_by_measure[exact["measure"]]
        assert (row.n_baseline, row.n_current) == (
            exact["n_baseline"],
            exact["n_current"],
        )
        assert abs(row.score - exact["score"]) <= 0.005 * (1 + exact["score"])


def test_approx_latency_percentiles_are_within_rank_error(spark, rough_data):
    calls = run_sql(service_logs_sql.MONITORED_CALLS, rough_data).to_pandas()
    calls = calls.dropna(subset=["instant", "latency_ms"])
    groups = calls.groupby(["route", calls.instant.dt.date]).latency_ms
    report = service_logs.latency_percentiles_approx(spark, rough_data).collect()
    assert len(report) == groups.ngroups
    for row in report:
        values = groups.get_group((row.route, row.log_date))
        assert (row.n_calls, row.mean_ms) == pytest.approx((len(values), values.mean()))
        for name, quantile in service_logs.LATENCY_QUANTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1
