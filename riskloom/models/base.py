"""Base classes and shared utilities for learners and fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, when

from riskloom.fields import PROBABILITY, TARGET
from riskloom.operators.sampling import DEFAULT_SEED

BALANCED = "balanced"


@dataclass(frozen=True)
class ClassCounts:
    """The number of training rows in each class."""

    negative: int
    positive: int

    @property
    def prior(self) -> float:
        """The default rate, or 0 if there are no rows."""
        return self.positive / max(self.negative + self.positive, 1)

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.negative > 0 and self.positive > 0

    def weights(self, positive_weight: float | str) -> tuple[float, float]:
        """Return the negative and positive row weights. ``BALANCED`` equalizes the class totals."""
        if positive_weight != BALANCED:
            return 1.0, float(positive_weight)
        half_total = (self.negative + self.positive) / 2
        return half_total / max(self.negative, 1), half_total / max(self.positive, 1)

    def masses(self, positive_weight: float | str) -> tuple[float, float]:
        """Return the total weights of the negative and positive classes."""
        neg_weight, pos_weight = self.weights(positive_weight)
        return neg_weight * self.negative, pos_weight * self.positive

    def weight_column(self, positive_weight: float | str) -> Column:
        """Return a column with each row's class weight."""
        neg_weight, pos_weight = self.weights(positive_weight)
        return when(col(TARGET) == 1, pos_weight).otherwise(neg_weight)


def count_classes(df: DataFrame, subsets: Sequence[Column]) -> list[ClassCounts]:
    """Compute the class counts of every subset in a single pass."""
    class_filters = [col(TARGET) == 0, col(TARGET) == 1]
    count_exprs = [
        count_if(subset & in_class) for subset in subsets for in_class in class_filters
    ]
    counts = df.agg(array(*count_exprs)).first()[0]
    return [ClassCounts(*pair) for pair in zip(counts[::2], counts[1::2])]


@dataclass(frozen=True)
class Learner:
    """Hyperparameters of a model family. ``positive_weight`` is a number or ``BALANCED``."""

    positive_weight: float | str = 1.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True, eq=False)
class FitSpec:
    """The learner, feature columns and row filter used to train one model."""

    learner: Learner
    fields: Sequence[str]
    subset: Column


class Model(ABC):
    """A fitted classifier. Its ``fields`` are resolved by name and may all have missing values."""

    fields: tuple[str, ...]

    @abstractmethod
    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the probability of default as ``output_col``."""

    @abstractmethod
    def importances(self) -> dict[str, float]:
        """Return the importance of each feature."""

    @abstractmethod
    def explain(self, df: DataFrame, background_df: DataFrame) -> DataFrame:
        """Add ``attributions`` (exact Shapley values in ``fields`` order) and ``base_margin``.

        The result is empty if ``background_df`` is empty.
        """

    @abstractmethod
    def save(self, spark: SparkSession, directory: str) -> dict:
        """Write large artifacts to ``directory`` and return the remaining state as JSON values."""

    @classmethod
    @abstractmethod
    def load(
        cls, spark: SparkSession, directory: str, fields: tuple[str, ...], state: dict
    ) -> Self:
        """Restore the model from the artifacts and state produced by :meth:`save`."""
