"""Train, compare and tune the model families on the serving features.

If ``snapshot_dir`` is set, jobs read the features from the published serving tables instead of
scanning the history tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, row_number

from riskloom.fields import APPLICANT_ID, FIELD_NAMES, PROBABILITY, TARGET
from riskloom.frames import local_frame
from riskloom.models.base import FitSpec, Learner
from riskloom.models.bundle import ModelBundle
from riskloom.models.evaluation import (
    cross_validated_costs,
    cross_validation,
    draw_candidates,
    fit_calibrated,
    score_each,
)
from riskloom.models.families import (
    MODEL_FAMILIES,
    fit_model,
    fit_models,
    build_learner,
)
from riskloom.operators.cleaning import (
    feature_columns,
    filter_labelled,
    filter_unlabelled,
)
from riskloom.operators.metrics import (
    METRIC_DECIMALS,
    confusion_counts,
    optimal_threshold,
    roc_auc,
    threshold_cost_curve,
)
from riskloom.operators.sampling import (
    CALIBRATION,
    DEFAULT_SEED,
    SPLIT,
    TEST,
    TRAIN,
    in_split,
    with_split,
)
from riskloom.plans.features import load_or_build_parquet_features
from riskloom.plans.sampling import COST_WEIGHT, stratified_split
from riskloom.plans.shipped import export_predictions
from riskloom.plans.snapshots import read_model_features
from riskloom.sources.workspace import materialize, resolve_output_dir


def read_split_features(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Checkpoint the features of all usable applicants and assign labelled rows a ``split``."""
    return with_split(
        materialize(read_model_features(spark, data_dir, snapshot_dir)), seed
    )


def _train_and_score(
    df: DataFrame, learner: Learner, feature_cols: Sequence[str]
) -> DataFrame:
    model = fit_model(df, learner, feature_cols, in_split(TRAIN))
    return model.score(filter_labelled(df)).select(
        APPLICANT_ID, TARGET, SPLIT, PROBABILITY
    )


def train_family(
    spark: SparkSession,
    data_dir: str,
    family: str,
    snapshot_dir: str | None = None,
    **parameters,
) -> DataFrame:
    """Fit a model family on the train split and score all labelled applicants."""
    learner = build_learner(family, **parameters)
    df = read_split_features(spark, data_dir, snapshot_dir=snapshot_dir)
    return _train_and_score(df, learner, FIELD_NAMES)


def train_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the no-skill baseline, which samples each applicant's class from the training prior."""
    df = stratified_split(spark, data_dir)
    model = fit_model(df, build_learner("baseline"), [], in_split(TRAIN))
    scored = model.score(df.withColumn("prior", lit(model.prior)), "predicted")
    return scored.withColumn("predicted", col("predicted").cast("int"))


def train_logistic(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Train a class-balanced, L2-regularised logistic regression."""
    return train_family(spark, data_dir, "logistic", snapshot_dir)


def train_random_forest(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Train a class-balanced random forest of 300 trees."""
    return train_family(spark, data_dir, "random_forest", snapshot_dir)


def train_boosted(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Train the production model: 300 shallow boosted trees."""
    return train_family(spark, data_dir, "boosted", snapshot_dir)


def train_boosted_weighted(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Train 100 deeper boosted trees, upweighting loan defaults by a fixed class weight."""
    return train_family(spark, data_dir, "boosted_weighted", snapshot_dir)


def train_boosted_balanced(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Train up to 1,000 deeper boosted trees with balanced classes and early stopping."""
    return train_family(spark, data_dir, "boosted_balanced", snapshot_dir)


def train_cost_weighted_all_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train boosted trees on all features, weighting each row by its misclassification cost."""
    wide_df = load_or_build_parquet_features(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    )
    learner = build_learner("boosted", positive_weight=COST_WEIGHT)
    return _train_and_score(with_split(wide_df), learner, feature_columns(wide_df))


def train_and_predict_unlabelled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Train the production model and export probabilities for unlabelled applicants to CSV."""
    df = read_split_features(spark, data_dir, snapshot_dir=snapshot_dir)
    model = fit_model(df, build_learner("boosted"), FIELD_NAMES, in_split(TRAIN))
    scored = materialize(
        model.score(filter_unlabelled(df)).select(APPLICANT_ID, PROBABILITY)
    )
    return export_predictions(scored, resolve_output_dir(spark, out_dir))


def compare_model_families(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Rank all model families by their test cost, each at its own calibrated threshold."""
    df = read_split_features(spark, data_dir, snapshot_dir=snapshot_dir)
    specs = [
        FitSpec(learner, FIELD_NAMES, in_split(TRAIN))
        for learner in MODEL_FAMILIES.values()
    ]
    scored = score_each(
        df, fit_models(df, specs), [~in_split(TRAIN)] * len(specs), [SPLIT]
    )

    keys = ["model"]
    test_df = scored.filter(in_split(TEST))
    cost = F.round("business_cost", METRIC_DECIMALS)
    thresholds = optimal_threshold(scored.filter(in_split(CALIBRATION)), keys)
    test_costs = threshold_cost_curve(test_df, keys).select(
        *keys, "point", cost.alias("test_cost")
    )
    results = (
        thresholds.join(test_costs, [*keys, "point"])
        .join(roc_auc(test_df, keys), keys)
        .select(
            get(lit(list(MODEL_FAMILIES)), col("model")).alias("family"),
            "threshold",
            cost.alias("calibration_cost"),
            "test_cost",
            F.round("roc_auc", METRIC_DECIMALS).alias("test_roc_auc"),
        )
    )
    return results.withColumn(
        "rank", row_number().over(Window.orderBy("test_cost", "family"))
    )


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    family: str = "boosted",
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Estimate ROC AUC, cost and their variability by five-fold CV on the train split."""
    learner = build_learner(family)
    train_df = read_split_features(spark, data_dir, snapshot_dir=snapshot_dir).filter(
        in_split(TRAIN)
    )
    return cross_validation(train_df, learner, FIELD_NAMES)


def random_search(
    df: DataFrame,
    base_learner: Learner,
    feature_cols: Sequence[str],
    trials: int,
    seed: int,
) -> tuple[ModelBundle, DataFrame]:
    """Tune a boosted model by random search on the train split and refit the lowest-cost trial.

    Returns the model bundle and a report with one row per trial. The threshold and per-split
    costs are populated only for the best trial.
    """
    candidates = draw_candidates(base_learner, trials=trials, seed=seed)
    costs = cross_validated_costs(
        df.filter(in_split(TRAIN)), candidates, feature_cols, seed=seed
    )
    best_idx = costs.index(min(costs, key=lambda cost: (cost is None, cost)))

    bundle = fit_calibrated(df, candidates[best_idx], feature_cols)
    confusion_df = confusion_counts(bundle.model.score(df), bundle.threshold, [SPLIT])
    split_costs = dict(confusion_df.select(SPLIT, "business_cost").collect())
    best_metrics = [bundle.threshold, *map(split_costs.get, (TRAIN, CALIBRATION, TEST))]

    report = [
        (
            idx + 1,
            trial.rounds,
            trial.learning_rate,
            trial.l1,
            trial.l2,
            cost,
            idx == best_idx,
        )
        + tuple(value if idx == best_idx else None for value in best_metrics)
        for idx, (trial, cost) in enumerate(zip(candidates, costs))
    ]
    schema = (
        "trial int, rounds int, learning_rate double, penalty_1 double, penalty_2 double, "
        "cv_cost double, is_best boolean, threshold double, train_cost double, "
        "calibration_cost double, test_cost double"
    )
    return bundle, local_frame(df.sparkSession, report, schema)


def tune_random_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: int = 8,
    seed: int = DEFAULT_SEED,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Run :func:`random_search` on the serving features and save the model as ``tuned_model``."""
    df = filter_labelled(read_split_features(spark, data_dir, seed, snapshot_dir))
    base_learner = build_learner("boosted", seed=seed)
    bundle, report = random_search(df, base_learner, FIELD_NAMES, trials, seed)
    bundle.save(spark, f"{resolve_output_dir(spark, out_dir)}/tuned_model")
    return report


def model_bundle_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Save and reload a trained model, then score unlabelled applicants with both copies.

    The reloaded model's input columns are reversed to show that features are resolved by name.
    """
    df = read_split_features(spark, data_dir, snapshot_dir=snapshot_dir)
    model_dir = f"{resolve_output_dir(spark, out_dir)}/model"
    trained = fit_calibrated(df, build_learner("boosted"), FIELD_NAMES)
    trained.save(spark, model_dir)
    loaded = ModelBundle.load(spark, model_dir)
    scored = trained.model.score(filter_unlabelled(df), "probability_before")
    return loaded.decide(scored.select(*reversed(scored.columns))).select(
        APPLICANT_ID,
        "probability_before",
        col(PROBABILITY).alias("probability_after"),
        lit(loaded.threshold).alias("threshold"),
        "prediction",
    )
