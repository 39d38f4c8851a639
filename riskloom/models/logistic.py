"""Logistic regression scorecards, fitted with MLlib and scored and explained with Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, get, lit, stddev_pop

from riskloom.fields import PROBABILITY, TARGET
from riskloom.frames import melt_numeric
from riskloom.functions.names import sql_array, as_double_sql
from riskloom.functions.numeric import sigmoid
from riskloom.models.base import BALANCED, ClassCounts, Learner, Model
from riskloom.operators.ordering import count_values, exact_quantiles


@dataclass(frozen=True)
class Logistic(Learner):
    """Hyperparameters for L2-regularised logistic regression.

    The objective is the weighted log loss plus ``|coefficients|^2 / (2 * inverse_penalty)``.
    Features are median-imputed and standardised. ``flag_missing`` adds a missing-value indicator
    with its own coefficient for each feature.
    """

    positive_weight: float | str = BALANCED
    inverse_penalty: float = 1.0
    max_iterations: int = 150
    tolerance: float = 0.001
    flag_missing: bool = True


class ScorecardTerm(NamedTuple):
    """Preprocessing statistics and coefficients for one scorecard feature.

    Expressions are built as SQL strings because a scorecard may have hundreds of terms.
    """

    field: str
    fill: float
    centre: float
    scale: float
    coefficient: float = 0.0
    if_missing: float = 0.0

    @property
    def standardised(self) -> str:
        """SQL for the z-score of the imputed value, or 0 for a constant feature."""
        imputed = f"coalesce({as_double_sql(self.field)}, {self.fill}D)"
        return f"({imputed} - {self.centre}D) / {self.scale}D" if self.scale else "0D"

    @property
    def is_missing(self) -> str:
        """SQL for the missing-value indicator: 1 if the value is imputed, otherwise 0."""
        return f"double({as_double_sql(self.field)} IS NULL)"

    @property
    def log_odds(self) -> str:
        """SQL for the feature's contribution to the log-odds."""
        linear_term = f"{self.standardised} * {self.coefficient}D"
        return f"({linear_term} + {self.is_missing} * {self.if_missing}D)"


def _pairwise_sum_sql(exprs: Sequence[str]) -> str:
    """Sum SQL expressions pairwise to keep the expression tree shallow."""
    mid = len(exprs) // 2
    return (
        f"({_pairwise_sum_sql(exprs[:mid])} + {_pairwise_sum_sql(exprs[mid:])})"
        if mid
        else exprs[0]
    )


@dataclass(frozen=True)
class Scorecard(Model):
    """Linear model of the log-odds of default: an intercept plus one term per feature."""

    terms: Sequence[ScorecardTerm]
    intercept: float

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(term.field for term in self.terms)

    def score(self, df: DataFrame, name: str = PROBABILITY) -> DataFrame:
        margin = _pairwise_sum_sql(
            [f"{self.intercept}D", *[term.log_odds for term in self.terms]]
        )
        return df.withColumn(name, sigmoid(F.expr(margin)))

    def importances(self) -> dict[str, float]:
        """Return the signed coefficients. Positive values increase the predicted risk."""
        return {term.field: term.coefficient for term in self.terms}

    def explain(self, df: DataFrame, background_df: DataFrame) -> DataFrame:
        """Compute Shapley values as each term's log-odds minus its mean on the background data."""
        exprs = [F.expr(term.log_odds) for term in self.terms]
        n_background, *means = background_df.agg(count("*"), *map(avg, exprs)).first()
        means = [mean or 0.0 for mean in means]
        return (df if n_background else df.limit(0)).withColumns(
            {
                "attributions": array(
                    *[expr - mean for expr, mean in zip(exprs, means)]
                ),
                "base_margin": lit(self.intercept + sum(means)),
            }
        )

    def save(self, spark: SparkSession, model_dir: str) -> dict:
        return {
            "terms": [term._asdict() for term in self.terms],
            "intercept": self.intercept,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, fields: tuple[str, ...], state: dict
    ) -> Self:
        return cls(
            [ScorecardTerm(**term) for term in state["terms"]], state["intercept"]
        )


def _fit_term_statistics(
    train: DataFrame, fields: Sequence[str]
) -> list[ScorecardTerm]:
    """Compute each feature's exact median, and its mean and standard deviation after imputation."""
    long_df = melt_numeric(train, fields)
    medians_df = exact_quantiles(
        count_values(long_df, ["field"]), ["field"], {"median": 0.5}
    )
    fill_values = dict.fromkeys(range(len(fields)), 0.0) | dict(medians_df.collect())

    imputed = coalesce("value", get(lit(list(fill_values.values())), col("field")))
    has_variance = (F.min(imputed) < F.max(imputed)).cast("double")
    stats_df = long_df.groupBy("field").agg(
        avg(imputed), stddev_pop(imputed) * has_variance
    )
    return [
        ScorecardTerm(fields[i], fill_values[i], *stats)
        for i, *stats in sorted(stats_df.collect())
    ]


def fit_logistic(
    train: DataFrame, fields: Sequence[str], params: Logistic, counts: ClassCounts
) -> Scorecard:
    """Fit a logistic regression scorecard. The training data must contain both classes."""
    terms = _fit_term_statistics(train, fields)
    indicators = [term.is_missing for term in terms] if params.flag_missing else []
    examples_df = train.select(
        array_to_vector(
            sql_array([term.standardised for term in terms] + indicators)
        ).alias("features"),
        col(TARGET).alias("label"),
        counts.weight_column(params.positive_weight).alias("weight"),
    )
    # MLlib averages the loss, so the penalty is divided by the total weight as well.
    model = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=1
        / (params.inverse_penalty * sum(counts.masses(params.positive_weight))),
        standardization=False,
        maxIter=params.max_iterations,
        tol=params.tolerance,
    ).fit(examples_df)
    coefs = model.coefficients.toArray().tolist()
    missing_coefs = coefs[len(terms) :] or [0.0] * len(terms)
    return Scorecard(
        [
            t._replace(coefficient=c, if_missing=m)
            for t, c, m in zip(terms, coefs, missing_coefs)
        ],
        model.intercept,
    )
