"""Batch scoring, evaluation and traffic replay for the production model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
)

from riskloom.fields import (
    APPLICANT_ID,
    EDUCATION,
    EDUCATION_CODES,
    FIELD_NAMES,
    POSITIVE_LABEL,
    MISSING_CATEGORY,
    PROBABILITY,
    REQUEST_ID,
    SERVICE_CODES,
    TARGET,
)
from riskloom.frames import melt
from riskloom.functions.categories import encode_label
from riskloom.functions.names import double_array
from riskloom.functions.numeric import nan_to_null
from riskloom.models.bundle import SERVED_DECIMALS, ModelBundle, decision
from riskloom.models.ensemble import TREE_TABLE, TreeEnsemble
from riskloom.models.portable import score_with_onnx
from riskloom.operators.cleaning import filter_labelled
from riskloom.operators.logs import deduplicate_requests, filter_successful
from riskloom.operators.metrics import (
    classification_metrics,
    confusion_counts,
    roc_auc_within,
)
from riskloom.plans.snapshots import read_model_features, read_populations
from riskloom.serving.requests import with_model_fields
from riskloom.sources.csv_files import write_csv
from riskloom.sources.tables import read_table, overwrite_table
from riskloom.sources.workspace import resolve_output_dir

# Calibrated decision threshold for the shipped tree ensemble.
SHIPPED_THRESHOLD = 0.09371859296482411
SHIPPED_VERSION = "shipped_trees"

SEGMENT_DIMENSIONS = ("name_contract_type", "name_income_type", "occupation_type")


def load_shipped_bundle(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> ModelBundle:
    """Load the model from ``model_dir`` if given, otherwise from the ``model_trees`` table."""
    if model_dir:
        return ModelBundle.load(spark, model_dir)
    model = TreeEnsemble.from_table(
        read_table(spark, data_dir, TREE_TABLE), FIELD_NAMES
    )
    return ModelBundle(model, SHIPPED_THRESHOLD, SHIPPED_VERSION)


def export_predictions(scored: DataFrame, out_dir: str) -> DataFrame:
    """Write applicant ID and probability (as ``target``) to ``predictions.csv`` and return them."""
    predictions = scored.select(APPLICANT_ID, col(PROBABILITY).alias(TARGET))
    write_csv(predictions, f"{out_dir}/predictions.csv")
    return predictions


def score_unlabelled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all current applicants, even those with missing values; export probabilities as CSV."""
    out_dir = resolve_output_dir(spark, out_dir)
    _, current = read_populations(spark, data_dir, snapshot_dir)
    scored = load_shipped_bundle(spark, data_dir, model_dir).decide(current)
    decisions = overwrite_table(
        scored.select(APPLICANT_ID, PROBABILITY, "prediction"), out_dir, "decisions"
    )
    export_predictions(decisions, out_dir)
    return decisions


def _score_baseline(
    spark: SparkSession,
    data_dir: str,
    segment_cols: Sequence[str] = (),
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Score the baseline and return target, probability and the raw application segment columns."""
    baseline = filter_labelled(read_model_features(spark, data_dir, snapshot_dir))
    if segment_cols:
        segments = filter_labelled(read_table(spark, data_dir, "applications")).select(
            APPLICANT_ID, *segment_cols
        )
        baseline = baseline.join(segments.fillna(MISSING_CATEGORY), APPLICANT_ID)
    scored = load_shipped_bundle(spark, data_dir).model.score(baseline)
    return scored.select(TARGET, PROBABILITY, *segment_cols)


def evaluate_shipped_model(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Report the thirteen classification metrics of the shipped model on the baseline."""
    scored = _score_baseline(spark, data_dir, snapshot_dir=snapshot_dir)
    return classification_metrics(scored, SHIPPED_THRESHOLD)


def business_cost_by_segment(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Report the shipped model's misclassification cost per applicant segment."""
    group_cols = ["dimension", "segment"]
    scored = _score_baseline(spark, data_dir, dimensions, snapshot_dir)
    segmented = melt(scored, [TARGET, PROBABILITY], dimensions, *group_cols)
    counts = confusion_counts(segmented, SHIPPED_THRESHOLD, group_cols)
    return counts.select(*group_cols, "n_rows", "n_fn", "n_fp", "business_cost")


def roc_auc_approx(
    spark: SparkSession,
    data_dir: str,
    max_error: float = 0.005,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Estimate the shipped model's ROC AUC per loan type within ``max_error``, without sorting."""
    scored = _score_baseline(spark, data_dir, ["name_contract_type"], snapshot_dir)
    scored = scored.withColumnRenamed("name_contract_type", "contract_type")
    return roc_auc_within(scored, ["contract_type"], max_error)


def _logged_requests(log: DataFrame, *extra_cols: str) -> DataFrame:
    return deduplicate_requests(
        log.filter(col("inputs").isNotNull()).select(REQUEST_ID, "inputs", *extra_cols)
    )


def encode_logged_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the feature vector that the online service built for each logged request."""
    requests = _logged_requests(read_table(spark, data_dir, "prediction_log"))
    vectors = with_model_fields(requests, SERVICE_CODES).select(
        REQUEST_ID, double_array(FIELD_NAMES).alias("features")
    )
    return vectors.withColumn(
        "n_missing", len(FIELD_NAMES) - size(array_compact("features"))
    )


def replay_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore logged requests and count the decisions that would change per logged model version."""
    bundle = load_shipped_bundle(spark, data_dir)
    log = filter_successful(read_table(spark, data_dir, "prediction_log")).withColumns(
        {
            "logged": nan_to_null(PROBABILITY),
            "was_flagged": col("prediction_label").eqNullSafe(POSITIVE_LABEL),
            "model_version": coalesce("model_version", lit(MISSING_CATEGORY)),
        }
    )
    scored = log.dropna(subset="logged")
    requests = _logged_requests(scored, "logged", "was_flagged", "model_version")
    return (
        bundle.model.score(with_model_fields(requests))
        .groupBy("model_version")
        .agg(
            count("*").alias("n_requests"),
            avg("logged").alias("mean_logged"),
            avg(PROBABILITY).alias("mean_new"),
            avg(F.abs(col(PROBABILITY) - col("logged"))).alias("mean_abs_change"),
            count_if(bundle.flags() & ~col("was_flagged")).alias("n_newly_flagged"),
            count_if(~bundle.flags() & col("was_flagged")).alias("n_newly_cleared"),
        )
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prediction skew caused by education codes being one lower in serving than training."""
    bundle = load_shipped_bundle(spark, data_dir)
    education = col(f"inputs.{EDUCATION}")
    log = read_table(spark, data_dir, "prediction_log").filter(
        education.isin(*EDUCATION_CODES)
    )
    training_scores = bundle.model.score(
        with_model_fields(_logged_requests(log)), "training"
    )
    serving_inputs = training_scores.withColumn(
        EDUCATION, encode_label(education, SERVICE_CODES[EDUCATION])
    )
    return (
        bundle.model.score(serving_inputs, "serving")
        .groupBy(education.alias("education"))
        .agg(
            count("*").alias("n_requests"),
            avg("training").alias("mean_training"),
            avg("serving").alias("mean_serving"),
            count_if(bundle.flags("training") != bundle.flags("serving")).alias(
                "n_flipped"
            ),
        )
    )


def score_log_with_onnx(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    threshold: float = SHIPPED_THRESHOLD,
) -> DataFrame:
    """Score and classify every logged request with the ONNX model at ``model_path``."""
    requests = with_model_fields(
        _logged_requests(read_table(spark, data_dir, "prediction_log"))
    )
    return score_with_onnx(requests, model_path, FIELD_NAMES).select(
        REQUEST_ID,
        F.round(PROBABILITY, SERVED_DECIMALS).alias(PROBABILITY),
        decision(col(PROBABILITY), threshold).alias("prediction"),
    )
