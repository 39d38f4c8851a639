"""Random forest classifier backed by MLlib."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.fields import APPLICANT_ID, PROBABILITY, TARGET
from riskloom.frames import collect_bounded
from riskloom.functions.names import sql_array, as_double_sql
from riskloom.models.base import BALANCED, ClassCounts, Learner, Model
from riskloom.models.ensemble import MAX_NODES, Node, TreeEnsemble
from riskloom.sources.workspace import resolve_output_dir

# MLlib rejects missing values. A sentinel below every real value lets one split isolate them.
_MISSING = -1e300
_VECTOR = "_vector"
_CLASS_SHARES = "_class_shares"

# Training stores a few bytes per row per tree, which takes far more memory than the input rows.
_ROWS_PER_TASK = 200_000
_MIN_TASKS = 8


@dataclass(frozen=True)
class Forest(Learner):
    """Random forest hyperparameters.

    Splits use Gini impurity and require at least ``min_leaf_rows`` rows in each child.
    """

    positive_weight: float | str = BALANCED
    trees: int = 300
    max_depth: int = 8
    min_leaf_rows: int = 10
    fields_per_split: str = "sqrt"
    row_fraction: float = 0.7


def _vector(fields: Sequence[str]) -> Column:
    return array_to_vector(
        sql_array(f"coalesce({as_double_sql(f)}, {_MISSING}D)" for f in fields)
    )


@dataclass(frozen=True)
class ForestModel(Model):
    """Fitted forest that predicts default by averaging the trees' weighted leaf probabilities."""

    fields: tuple[str, ...]
    forest: RandomForestClassificationModel

    def score(self, df: DataFrame, name: str = PROBABILITY) -> DataFrame:
        scored_df = self.forest.transform(df.withColumn(_VECTOR, _vector(self.fields)))
        probability = vector_to_array(col(_CLASS_SHARES))[1]
        return scored_df.withColumn(name, probability).drop(_VECTOR, _CLASS_SHARES)

    def importances(self) -> dict[str, float]:
        """Return each feature's normalised impurity decrease."""
        return dict(zip(self.fields, self.forest.featureImportances.toArray().tolist()))

    def explain(self, df: DataFrame, background_df: DataFrame) -> DataFrame:
        """Compute feature attributions in probability space, where the forest is additive."""
        return self._as_sum_of_trees(df.sparkSession).explain(df, background_df)

    def _as_sum_of_trees(self, spark: SparkSession) -> TreeEnsemble:
        model_dir = resolve_output_dir(spark)
        self.save(spark, model_dir)
        nodes_df = spark.read.parquet(f"{model_dir}/forest/data").select(
            "treeID", "nodeData.*"
        )
        n_trees = self.forest.getNumTrees
        trees = defaultdict(list)
        for row in sorted(
            collect_bounded(nodes_df, MAX_NODES, "tree nodes"), key=lambda r: r[:2]
        ):
            if row.leftChild < 0:
                node = Node(
                    value=row.impurityStats[1] / (sum(row.impurityStats) or 1) / n_trees
                )
            else:
                threshold = row.split.leftCategoriesOrThreshold[0]
                node = Node(
                    row.split.featureIndex,
                    threshold,
                    True,
                    row.leftChild,
                    row.rightChild,
                )
            trees[row.treeID].append(node)
        return TreeEnsemble(self.fields, list(trees.values()))

    def save(self, spark: SparkSession, model_dir: str) -> dict:
        self.forest.write().overwrite().save(f"{model_dir}/forest")
        return {}

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, fields: tuple[str, ...], state: dict
    ) -> Self:
        return cls(fields, RandomForestClassificationModel.load(f"{model_dir}/forest"))


def fit_forest(
    train: DataFrame, fields: Sequence[str], params: Forest, counts: ClassCounts
) -> ForestModel:
    """Fit a random forest. The training data must contain both classes.

    MLlib samples each tree's rows by position, so the input is partitioned and sorted
    deterministically. This keeps the model reproducible across task retries and cluster sizes.

    Every pass traverses the trees from the root. Caching node IDs per row and tree instead would
    nearly triple the data each task reads.
    """
    n_partitions = max(
        _MIN_TASKS, (counts.negative + counts.positive) // _ROWS_PER_TASK
    )
    sorted_df = train.repartition(n_partitions, APPLICANT_ID).sortWithinPartitions(
        APPLICANT_ID
    )
    examples_df = sorted_df.select(
        _vector(fields).alias(_VECTOR),
        col(TARGET).alias("label"),
        counts.weight_column(params.positive_weight).alias("weight"),
    )
    forest = RandomForestClassifier(
        featuresCol=_VECTOR,
        probabilityCol=_CLASS_SHARES,
        weightCol="weight",
        impurity="gini",
        numTrees=params.trees,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_leaf_rows,
        featureSubsetStrategy=params.fields_per_split,
        subsamplingRate=params.row_fraction,
        seed=params.seed,
    ).fit(examples_df)
    return ForestModel(
        tuple(fields), forest.setPredictionCol("").setRawPredictionCol("")
    )
