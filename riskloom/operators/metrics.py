"""Binary classification metrics and misclassification costs.

Every operator takes a DataFrame with ``target`` (0 or 1) and ``probability``, and grouping columns
``by``, so that one job covers all splits, folds or segments. Rows missing either value are skipped.
A row is predicted positive when its probability is at or above the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.fields import (
    FALSE_POSITIVE_COST,
    FALSE_NEGATIVE_COST,
    PROBABILITY,
    TARGET,
)
from riskloom.frames import melt
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.cleaning import filter_labelled
from riskloom.operators.ordering import running_totals

# The candidate thresholds: evenly spaced, both endpoints included.
GRID_FIRST = 0.01
GRID_LAST = 0.99
GRID_POINTS = 200
_GRID_STEP = (GRID_LAST - GRID_FIRST) / (GRID_POINTS - 1)

METRIC_DECIMALS = 4

# Lower bound on the true-class probability, to keep log loss finite.
PROBABILITY_EPSILON = 2.2e-16


@dataclass(frozen=True)
class MisclassificationCosts:
    """Costs of a false negative (``missed_default``) and a false positive (``false_alarm``)."""

    missed_default: float = FALSE_NEGATIVE_COST
    false_alarm: float = FALSE_POSITIVE_COST

    def per_row(self) -> Column:
        """Return the mean cost per row from the columns ``n_fn``, ``n_fp`` and ``n_rows``."""
        total_cost = col("n_fn") * self.missed_default + col("n_fp") * self.false_alarm
        return try_divide(total_cost, col("n_rows"))


def _class_counts(condition: Column) -> list[Column]:
    return [
        count_if(condition & (col(TARGET) == 1)).alias("positive"),
        count_if(condition & (col(TARGET) == 0)).alias("negative"),
    ]


def _count_by_score_level(
    scored: DataFrame, by: Sequence[str], level: Column
) -> DataFrame:
    """Count positive and negative rows per group and score level.

    Unscored rows are dropped after aggregation: a filter on the score itself would be pushed down
    and cause the model to be evaluated twice.
    """
    has_score = nan_to_null(PROBABILITY).isNotNull()
    counts = filter_labelled(scored).groupBy(*by, level).agg(*_class_counts(has_score))
    return counts.filter(col("positive") + col("negative") > 0)


def confusion_counts(
    scored: DataFrame,
    threshold: float,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Compute ``n_tn``, ``n_fp``, ``n_fn``, ``n_tp``, ``n_rows`` and ``business_cost`` by group."""
    predicted_positive = nan_to_null(PROBABILITY) >= threshold
    actual_positive = col(TARGET) == 1
    counts = (
        filter_labelled(scored)
        .groupBy(*by)
        .agg(
            count_if(~actual_positive & ~predicted_positive).alias("n_tn"),
            count_if(~actual_positive & predicted_positive).alias("n_fp"),
            count_if(actual_positive & ~predicted_positive).alias("n_fn"),
            count_if(actual_positive & predicted_positive).alias("n_tp"),
            count(predicted_positive).alias("n_rows"),
        )
    )
    return counts.withColumn("business_cost", costs.per_row())


def unpivot_confusion_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot :func:`confusion_counts` to four rows per group, with shares of the true class."""
    stack_expr = expr("""stack(4, 0, 0, n_tn, n_tn + n_fp,
                    0, 1, n_fp, n_tn + n_fp,
                    1, 0, n_fn, n_fn + n_tp,
                    1, 1, n_tp, n_fn + n_tp) AS (actual, predicted, n_rows, n_class)""")
    shares = counts.select(*by, stack_expr).withColumn(
        "class_share", try_divide("n_rows", "n_class")
    )
    return shares.drop("n_class")


def _cumulative_class_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute cumulative class counts for each distinct score, in descending score order."""
    counts = _count_by_score_level(scored, by, col(PROBABILITY)).withColumn(
        "point", lit(1)
    )
    return running_totals(
        counts, by, [desc(PROBABILITY)], ["positive", "negative", "point"]
    )


def _area_under_curve() -> Column:
    higher_positives = col("running_positive") - col("positive") / 2
    n_pairs = F.sum("positive").cast("double") * F.sum("negative")
    return try_divide(F.sum(col("negative") * higher_positives), n_pairs)


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, weighting ties by 0.5; null if either class is absent."""
    return (
        _cumulative_class_counts(scored, by)
        .groupBy(*by)
        .agg(
            F.sum("positive").alias("n_positive"),
            F.sum("negative").alias("n_negative"),
            _area_under_curve().alias("roc_auc"),
        )
    )


def roc_auc_within(
    scored: DataFrame, by: Sequence[str] = (), error: float = 0.005
) -> DataFrame:
    """Approximate the ROC AUC to within ``error``, in one pass and without sorting the input.

    Each class is approximated by evenly spaced quantiles from a sketch. The quantile spacing and
    the sketch's rank error each shift a class's CDF by at most ``error / 8``, which leaves half
    of the error budget as a safety margin.
    """
    n_quantiles = int(4 / error) + 1
    quantile_levels = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles!r}D' for i in range(n_quantiles))})"
    )
    score = nan_to_null(PROBABILITY)
    sketches = (
        filter_labelled(scored)
        .groupBy(*by, TARGET)
        .agg(
            count(score).alias("n"),
            percentile_approx(score, quantile_levels, 2 * n_quantiles).alias(
                "quantiles"
            ),
        )
    )
    quantile_scores = sketches.select(
        *by, TARGET, "n", explode("quantiles").alias(PROBABILITY)
    )
    counts = quantile_scores.groupBy(*by, PROBABILITY).agg(
        *_class_counts(lit(True)),
        F.max(col("n") * col(TARGET)).alias("n_positive"),
        F.max(col("n") * (1 - col(TARGET))).alias("n_negative"),
    )
    score_desc_window = Window.partitionBy(*by).orderBy(desc(PROBABILITY))
    cumulative_counts = counts.withColumn(
        "running_positive", F.sum("positive").over(score_desc_window)
    )
    return cumulative_counts.groupBy(*by).agg(
        F.max("n_positive").alias("n_positive"),
        F.max("n_negative").alias("n_negative"),
        _area_under_curve().alias("roc_auc"),
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute false and true positive rates at each distinct score, plus the origin as point 0."""
    is_origin = col("point") == 0

    def positive_rate(class_name: str) -> Column:
        n_predicted_positive = when(is_origin, 0).otherwise(
            col(f"running_{class_name}")
        )
        return try_divide(n_predicted_positive, col(f"total_{class_name}"))

    point_index = col("running_point")
    points = sequence(when(point_index == 1, 0).otherwise(point_index), point_index)
    return (
        _cumulative_class_counts(scored, by)
        .withColumn("point", explode(points))
        .select(
            *by,
            "point",
            when(~is_origin, col(PROBABILITY)).alias("threshold"),
            positive_rate("negative").alias("fpr"),
            positive_rate("positive").alias("tpr"),
        )
    )


def classification_metrics(
    scored: DataFrame,
    threshold: float,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Compute 13 metrics per group in one pass, as rows of ``metric`` and rounded ``value``.

    Precision, recall and F1 are 0 on a zero denominator; any other undefined metric is null.
    """
    score = col(PROBABILITY)

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    def neg_log_likelihood(probability: Column) -> Column:
        return -log(greatest(probability, lit(PROBABILITY_EPSILON)))

    loss = col("positive") * neg_log_likelihood(score) + col(
        "negative"
    ) * neg_log_likelihood(1 - score)
    totals = (
        _cumulative_class_counts(scored, by)
        .groupBy(*by)
        .agg(
            sum_if("positive", score >= threshold).alias("n_tp"),
            sum_if("positive", score < threshold).alias("n_fn"),
            sum_if("negative", score < threshold).alias("n_tn"),
            sum_if("negative", score >= threshold).alias("n_fp"),
            F.sum(col("positive") + col("negative")).alias("n_rows"),
            F.sum(loss).alias("loss"),
            _area_under_curve().alias("area"),
        )
    )
    tp, fn, tn, fp, n_rows = map(col, ("n_tp", "n_fn", "n_tn", "n_fp", "n_rows"))
    metrics = {
        "business_cost": costs.per_row(),
        "roc_auc": col("area"),
        "recall": zeroifnull(try_divide(tp, tp + fn)),
        "fpr": try_divide(fp, fp + tn),
        "tp": try_divide(tp, n_rows),
        "fn": try_divide(fn, n_rows),
        "tn": try_divide(tn, n_rows),
        "fp": try_divide(fp, n_rows),
        "positive_rate": try_divide(tp + fp, n_rows),
        "actual_positive_rate": try_divide(tp + fn, n_rows),
        "log_loss": try_divide("loss", n_rows),
        "precision": zeroifnull(try_divide(tp, tp + fp)),
        "f1": zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn)),
    }
    rounded_cols = [
        F.round(value, METRIC_DECIMALS).alias(name) for name, value in metrics.items()
    ]
    return melt(totals.select(*by, *rounded_cols), by, list(metrics), "metric")


def _grid_threshold(grid_index: Column) -> Column:
    return when(grid_index == GRID_POINTS - 1, GRID_LAST).otherwise(
        GRID_FIRST + grid_index * _GRID_STEP
    )


def threshold_cost_curve(
    scored: DataFrame,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Compute error counts and cost at every candidate threshold from one score histogram.

    A score's level (its histogram bin) is the number of thresholds at or below it: all those
    below the nearest threshold, plus the nearest one if an exact comparison shows it is reached.
    """
    clamped_score = least(greatest(col(PROBABILITY), lit(GRID_FIRST)), lit(GRID_LAST))
    nearest_index = rint((clamped_score - GRID_FIRST) / _GRID_STEP).cast("int")
    level = nearest_index + (col(PROBABILITY) >= _grid_threshold(nearest_index)).cast(
        "int"
    )
    histograms = (
        _count_by_score_level(scored, by, level.alias("level"))
        .groupBy(*by)
        .agg(
            collect_list(struct("level", "positive", "negative")).alias("levels"),
            F.sum(col("positive") + col("negative")).alias("n_rows"),
        )
    )
    grid = histograms.filter(col("n_rows") > 0).withColumn(
        "point", explode(sequence(lit(0), lit(GRID_POINTS - 1)))
    )
    error_counts = grid.select(
        *by,
        "n_rows",
        "point",
        _grid_threshold(col("point")).alias("threshold"),
        expr(
            "aggregate(levels, 0L, (n, l) -> n + IF(l.level <= point, l.positive, 0)) AS n_fn"
        ),
        expr(
            "aggregate(levels, 0L, (n, l) -> n + IF(l.level > point, l.negative, 0)) AS n_fp"
        ),
    )
    return error_counts.withColumn("business_cost", costs.per_row())


def optimal_threshold(
    scored: DataFrame,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Return the minimum-cost candidate threshold per group, breaking ties by lowest threshold."""
    min_cost = F.min(struct("business_cost", "point", "threshold")).alias("best")
    best = threshold_cost_curve(scored, by, costs).groupBy(*by, "n_rows").agg(min_cost)
    return best.select(
        *by, "n_rows", "best.point", "best.threshold", "best.business_cost"
    )
