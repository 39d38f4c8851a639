"""Evaluate each external credit rating as a standalone predictor of default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskloom.fields import MISSING_CATEGORY, PROBABILITY, TARGET
from riskloom.frames import local_frame, melt
from riskloom.operators import metrics
from riskloom.sources.tables import read_table

RATINGS = ("ext_source_1", "ext_source_2", "ext_source_3")
SOURCE = "source"


def _read_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per application and rating. Higher is safer, so risk is ``1 - rating``."""
    applications = read_table(spark, data_dir, "applications").withColumn(
        "contract_type", coalesce("name_contract_type", lit(MISSING_CATEGORY))
    )
    ratings = melt(applications, [TARGET, "contract_type"], RATINGS, SOURCE, "rating")
    return ratings.withColumn(PROBABILITY, 1.0 - col("rating"))


def _fill_missing_ratings(results: DataFrame) -> DataFrame:
    """Add a row with zero counts for each rating that has no labelled applications."""
    ratings = local_frame(
        results.sparkSession, [(name,) for name in RATINGS], f"{SOURCE} string"
    )
    count_columns = [name for name in results.columns if name.startswith("n_")]
    return ratings.join(results, SOURCE, "left").fillna(0, count_columns)


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each rating's confusion matrix, as counts and as shares of the true class."""
    counts = metrics.confusion_counts(
        _read_risk_scores(spark, data_dir), threshold, [SOURCE]
    )
    return metrics.unpivot_confusion_counts(_fill_missing_ratings(counts), [SOURCE])


def classification_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Evaluate each rating with the same thirteen metrics used for trained models."""
    return metrics.classification_metrics(
        _read_risk_scores(spark, data_dir), threshold, [SOURCE]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's exact area under the ROC curve."""
    return _fill_missing_ratings(
        metrics.roc_auc(_read_risk_scores(spark, data_dir), [SOURCE])
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's false and true positive rates at every distinct risk score."""
    return metrics.roc_curve(_read_risk_scores(spark, data_dir), [SOURCE])


def threshold_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's error counts and business cost at the 200 candidate thresholds."""
    return metrics.threshold_cost_curve(
        _read_risk_scores(spark, data_dir), [SOURCE]
    ).drop("n_rows")


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that minimises business cost for each rating and contract type."""
    return metrics.optimal_threshold(
        _read_risk_scores(spark, data_dir), [SOURCE, "contract_type"]
    )
