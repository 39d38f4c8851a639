"""Package a model with the threshold and metadata needed to serve predictions."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.fields import NEGATIVE_LABEL, POSITIVE_LABEL, PROBABILITY
from riskloom.models.base import Model
from riskloom.models.baseline import PriorDrawModel
from riskloom.models.ensemble import TreeEnsemble
from riskloom.models.forest import ForestModel
from riskloom.models.logistic import Scorecard
from riskloom.sources.workspace import read_small_file, write_small_file

SERVED_DECIMALS = 4
MANIFEST = "manifest.json"
_KINDS = {
    model_cls.__name__: model_cls
    for model_cls in (PriorDrawModel, Scorecard, ForestModel, TreeEnsemble)
}


def decision(probability: Column, threshold: float) -> Column:
    """Return the predicted label for an unrounded probability, or null if it is null."""
    return when(probability >= threshold, POSITIVE_LABEL).when(
        probability < threshold, NEGATIVE_LABEL
    )


@dataclass(frozen=True)
class ModelBundle:
    """A fitted model with its decision threshold, version and training parameters."""

    model: Model
    threshold: float
    version: str = "unversioned"
    parameters: Mapping[str, object] = field(default_factory=dict)

    def decide(self, df: DataFrame) -> DataFrame:
        """Add the unrounded ``probability`` and the thresholded ``prediction``."""
        scored_df = self.model.score(df)
        return scored_df.withColumn(
            "prediction", decision(col(PROBABILITY), self.threshold)
        )

    def flags(self, probability_col: str = PROBABILITY) -> Column:
        """Return whether ``probability_col`` is at or above the decision threshold."""
        return col(probability_col) >= self.threshold

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the bundle to ``directory``. The manifest is written last."""
        manifest = {
            "kind": type(self.model).__name__,
            "fields": self.model.fields,
            "threshold": self.threshold,
            "version": self.version,
            "parameters": dict(self.parameters),
            "state": self.model.save(spark, directory),
        }
        write_small_file(
            spark, f"{directory}/{MANIFEST}", json.dumps(manifest, indent=2).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load a self-contained bundle from ``directory``."""
        manifest = json.loads(read_small_file(spark, f"{directory}/{MANIFEST}"))
        model_cls = _KINDS[manifest["kind"]]
        model = model_cls.load(
            spark, directory, tuple(manifest["fields"]), manifest["state"]
        )
        return cls(
            model, manifest["threshold"], manifest["version"], manifest["parameters"]
        )
