"""A no-skill baseline that every other model should outperform."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, lit

from riskloom.fields import PROBABILITY
from riskloom.models.base import Learner, Model
from riskloom.operators.sampling import uniform


@dataclass(frozen=True)
class RandomBaseline(Learner):
    """A learner that ignores all features and estimates only the default rate."""


@dataclass(frozen=True)
class PriorDrawModel(Model):
    """Predicts 1 with probability ``prior``, else 0. Scores are deterministic per applicant."""

    fields: tuple[str, ...]
    prior: float
    seed: int

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        return df.withColumn(
            output_col, (uniform("baseline", self.seed) < self.prior).cast("double")
        )

    def importances(self) -> dict[str, float]:
        return dict.fromkeys(self.fields, 0.0)

    def explain(self, df: DataFrame, background_df: DataFrame) -> DataFrame:
        zeros = array_repeat(lit(0.0), len(self.fields))
        result_df = df.limit(0) if background_df.isEmpty() else df
        return result_df.withColumns(
            {"attributions": zeros, "base_margin": lit(self.prior)}
        )

    def save(self, spark: SparkSession, directory: str) -> dict:
        return {"prior": self.prior, "seed": self.seed}

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, fields: tuple[str, ...], state: dict
    ) -> Self:
        return cls(fields, **state)
