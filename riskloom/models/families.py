"""Registry of model families and a single entry point for training any combination of them."""

from collections.abc import Sequence
from dataclasses import fields as dataclass_fields
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from riskloom.concurrency import map_concurrently
from riskloom.models.base import (
    BALANCED,
    ClassCounts,
    FitSpec,
    Learner,
    Model,
    count_classes,
)
from riskloom.models.baseline import RandomBaseline, PriorDrawModel
from riskloom.models.boosting import fit_boosted
from riskloom.models.ensemble import Node, TreeEnsemble
from riskloom.models.forest import Forest, fit_forest
from riskloom.models.logistic import Logistic, fit_logistic
from riskloom.models.tree_growth import Boosting
from riskloom.operators.cleaning import filter_labelled

# Roughly the number of repaid loans per default.
FIXED_POSITIVE_WEIGHT = 11.5

_SATURATED_MARGIN = 30.0
_DEEP_TREE_PARAMS = Boosting(
    max_depth=6,
    max_leaves=64,
    row_fraction=1.0,
    column_fraction=1.0,
    l1=0.0,
    min_split_gain=0.0,
)

MODEL_FAMILIES: dict[str, Learner] = {
    "baseline": RandomBaseline(),
    "logistic": Logistic(),
    "random_forest": Forest(),
    "boosted": Boosting(),
    "boosted_weighted": replace(
        _DEEP_TREE_PARAMS,
        rounds=100,
        learning_rate=0.08,
        positive_weight=FIXED_POSITIVE_WEIGHT,
    ),
    "boosted_balanced": replace(
        _DEEP_TREE_PARAMS,
        rounds=1000,
        learning_rate=0.05,
        l2=3.0,
        patience=50,
        positive_weight=BALANCED,
    ),
}


def build_learner(family: str, **parameters) -> Learner:
    """Build a family's learner with parameter overrides. Unknown names raise ``ValueError``."""
    if family not in MODEL_FAMILIES:
        raise ValueError(
            f"unknown model family {family!r}; choose from {sorted(MODEL_FAMILIES)}"
        )
    valid_params = {field.name for field in dataclass_fields(MODEL_FAMILIES[family])}
    if unknown_params := sorted(set(parameters) - valid_params):
        raise ValueError(
            f"{family} has no parameters {unknown_params}; choose from {sorted(valid_params)}"
        )
    return replace(MODEL_FAMILIES[family], **parameters)


def _fit_single(df: DataFrame, fit: FitSpec, counts: ClassCounts) -> Model:
    if isinstance(fit.learner, RandomBaseline):
        return PriorDrawModel(tuple(fit.fields), counts.prior, fit.learner.seed)
    if not counts.has_both:
        margin = _SATURATED_MARGIN if counts.positive else -_SATURATED_MARGIN
        return TreeEnsemble(tuple(fit.fields), [[Node(value=margin)]])
    fit_fn = {Logistic: fit_logistic, Forest: fit_forest}[type(fit.learner)]
    return fit_fn(
        filter_labelled(df).filter(fit.subset), fit.fields, fit.learner, counts
    )


def fit_models(df: DataFrame, fits: Sequence[FitSpec]) -> list[Model]:
    """Train one model per fit. ``df`` is scanned several times, so it should be materialized.

    Boosted fits share their passes over the data while the other fits run concurrently. A subset
    with only one class produces a model that always predicts that class.
    """
    counts = count_classes(df, [fit.subset for fit in fits])
    boosted_indices = [
        i
        for i, fit in enumerate(fits)
        if isinstance(fit.learner, Boosting) and counts[i].has_both
    ]

    def train_batch(indices: list[int]) -> list[Model]:
        if indices is boosted_indices:
            return fit_boosted(
                df, [fits[i] for i in indices], [counts[i] for i in indices]
            )
        return [_fit_single(df, fits[i], counts[i]) for i in indices]

    batches = [boosted_indices] if boosted_indices else []
    batches += [[i] for i in range(len(fits)) if i not in boosted_indices]
    models = {}
    for indices, batch_models in zip(
        batches, map_concurrently(df.sparkSession, train_batch, batches)
    ):
        models.update(zip(indices, batch_models))
    return [models[i] for i in range(len(fits))]


def fit_model(
    df: DataFrame, learner: Learner, fields: Sequence[str], subset: Column
) -> Model:
    """Train a single model on the rows that match ``subset``."""
    return fit_models(df, [FitSpec(learner, fields, subset)])[0]
