"""Jobs that detect data drift relative to the model's training population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.fields import (
    CATEGORICAL_FIELDS,
    MODEL_CODES,
    NUMERIC_FIELDS,
    REQUEST_ID,
    TARGET,
    UNKNOWN_LABEL,
)
from riskloom.frames import broadcast_if_small, local_frame, melt, union_by_name
from riskloom.functions.categories import label_or_fallback
from riskloom.functions.numeric import nan_to_null
from riskloom.functions.times import utc_week
from riskloom.operators.cleaning import text_columns
from riskloom.operators.drift import (
    SIDE,
    DriftThresholds,
    detect_field_drift,
    detect_period_drift,
    psi_term,
    is_drifted,
    count_by_side,
    with_side_shares,
    wasserstein,
    approx_wasserstein,
    with_dataset_drift,
)
from riskloom.operators.logs import deduplicate_requests, parse_timestamps
from riskloom.plans.snapshots import (
    CURRENT,
    split_fields_by_type,
    read_populations,
    read_snapshots,
    decode_labels,
)
from riskloom.sources.tables import read_table, overwrite_table
from riskloom.sources.workspace import materialize, resolve_output_dir

PAYMENT_MEASURES = ("amt_instalment", "amt_payment", "delay")
RECENT_DAYS = 365


def drift_report(
    spark: SparkSession,
    snapshot_dir: str,
    out_dir: str | None = None,
    limits: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Compare the baseline and current serving snapshots and write per-field and dataset drift."""
    snapshots = decode_labels(read_snapshots(spark, snapshot_dir), UNKNOWN_LABEL)
    with_side = snapshots.withColumn(SIDE, (col("dataset") == CURRENT).cast("int"))
    report = with_dataset_drift(
        detect_field_drift(with_side, *split_fields_by_type(snapshots), limits), limits
    )
    return overwrite_table(
        report.drop("n_values"), resolve_output_dir(spark, out_dir), "drift_report"
    )


def weekly_input_drift(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None = None,
    limits: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Compare each week's live request inputs with the baseline, field by field."""
    log = parse_timestamps(read_table(spark, data_dir, "prediction_log")).filter(
        col("inputs").isNotNull()
    )
    requests = log.select(REQUEST_ID, utc_week(col("ts")).alias("week_start"), "inputs")
    live_inputs = (
        deduplicate_requests(requests)
        .select("week_start", "inputs.*")
        .withColumns(
            {
                name: label_or_fallback(col(name), MODEL_CODES[name], UNKNOWN_LABEL)
                for name in CATEGORICAL_FIELDS
            }
        )
    )
    baseline, _ = read_populations(spark, data_dir, snapshot_dir)
    combined = materialize(
        union_by_name([decode_labels(baseline, UNKNOWN_LABEL), live_inputs])
    )
    return detect_period_drift(
        combined, "week_start", NUMERIC_FIELDS, CATEGORICAL_FIELDS, limits
    )


def psi_drift(
    spark: SparkSession, data_dir: str, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Compute the PSI of every categorical column and each category's contribution to it."""
    applications = read_table(spark, data_dir, "applications")
    by = ["column_name"]
    with_side = applications.withColumn(SIDE, col(TARGET).isNull().cast("int"))
    unpivoted = melt(with_side, [SIDE], text_columns(applications), *by).fillna(
        UNKNOWN_LABEL
    )
    contributions = with_side_shares(
        materialize(count_by_side(unpivoted, by)), by
    ).select(
        *by,
        col("value").alias("category"),
        col("share0").alias("baseline_share"),
        col("share1").alias("current_share"),
        psi_term(col("share0"), col("share1")).alias("contribution"),
    )
    psi_scores = (
        contributions.groupBy(*by).agg(F.sum("contribution").alias("psi")).dropna()
    )
    return contributions.join(broadcast_if_small(psi_scores), by).withColumn(
        "drifted", is_drifted(col("psi"), limits.psi)
    )


def _read_payment_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = read_table(spark, data_dir, "installments_payments").withColumns(
        {
            SIDE: (nan_to_null("days_instalment") >= -RECENT_DAYS).cast("int"),
            "delay": col("days_entry_payment") - col("days_instalment"),
        }
    )
    return melt(payments.dropna(subset=SIDE), [SIDE], PAYMENT_MEASURES, "measure")


def _flag_drift_per_measure(scores: DataFrame, limits: DriftThresholds) -> DataFrame:
    measures = local_frame(scores.sparkSession, zip(PAYMENT_MEASURES), "measure string")
    measure_scores = measures.join(scores, "measure", "left").fillna(
        0, ["n_baseline", "n_current"]
    )
    return measure_scores.withColumn(
        "drifted", is_drifted(col("score"), limits.wasserstein)
    )


def wasserstein_drift(
    spark: SparkSession, data_dir: str, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Compute exact Wasserstein drift scores between the last year's payments and older ones."""
    scores = wasserstein(_read_payment_observations(spark, data_dir), ["measure"])
    return _flag_drift_per_measure(scores, limits)


def wasserstein_drift_approx(
    spark: SparkSession, data_dir: str, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Approximate :func:`wasserstein_drift` to within 0.005 plus 0.5% of the exact score."""
    scores = approx_wasserstein(
        _read_payment_observations(spark, data_dir), ["measure"]
    )
    return _flag_drift_per_measure(scores, limits)
