"""Incrementally refresh a stored table of features and scores.

Alongside the model fields, the table stores the running totals behind the repayment fields. A
refresh adds each new batch's totals to them, so historical payments never need to be reread.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide, zeroifnull
from pyspark.sql.types import StructType

from riskloom.fields import APPLICANT_ID, FIELD_NAMES, PROBABILITY
from riskloom.models.base import Model
from riskloom.operators.loan_features import (
    Tables,
    build_model_features,
    with_payment_behaviour,
)
from riskloom.operators.rollup import Rollup, rollup
from riskloom.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable, hash_bucket
from riskloom.sources.workspace import materialize

FIRST_REVISION = 1

_PAYMENT_TOTALS = Rollup(
    "instal", {"dpd": ("sum", "count"), "amt_payment": ("sum",)}, defaults=()
)
_TOTAL_COLUMNS = ("instal_dpd_sum", "instal_dpd_count", "instal_amt_payment_sum")


def score_table(
    spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    """Return the table of each applicant's ``revision``, model fields, probability and totals."""
    doubles_ddl = ", ".join(
        f"{name} double" for name in (*FIELD_NAMES, PROBABILITY, "instal_dpd_sum")
    )
    schema_ddl = (
        f"{APPLICANT_ID} bigint, revision int, {doubles_ddl}, instal_dpd_count bigint"
    )
    schema = StructType.fromDDL(schema_ddl)
    return KeyedTable(
        spark, path, schema, [APPLICANT_ID], hash_bucket(APPLICANT_ID, buckets)
    )


def _aggregate_payment_totals(payments: DataFrame) -> DataFrame:
    return rollup(with_payment_behaviour(payments), APPLICANT_ID, _PAYMENT_TOTALS)


def _score_with_revision(features: DataFrame, model: Model, revision: int) -> DataFrame:
    mean_dpd = try_divide("instal_dpd_sum", "instal_dpd_count")
    updated = features.withColumns(
        {"instal_dpd_mean": mean_dpd, "revision": lit(revision)}
    )
    return model.score(updated)


def build_scores(scores: KeyedTable, tables: Tables, model: Model) -> None:
    """Fully rebuild the score table for all valid applicants."""
    totals = _aggregate_payment_totals(tables["installments_payments"])
    features = (
        build_model_features(tables)
        .drop(*_TOTAL_COLUMNS)
        .join(totals, APPLICANT_ID, "left")
    )
    scores.replace(_score_with_revision(features, model, FIRST_REVISION))


def refresh_scores(
    scores: KeyedTable, batch: DataFrame, model: Model, revision: int
) -> None:
    """Update the totals and scores of existing applicants who have a payment in ``batch``.

    Batches must be numbered by ``revision`` and applied in order. Rows already at that revision
    are skipped, so the refresh is idempotent and safe to retry or resume. Raises ``ValueError`` if
    any affected applicant is already at a later revision.
    """
    scores.recover()
    batch_totals = _aggregate_payment_totals(batch).withColumnsRenamed(
        {name: f"new_{name}" for name in _TOTAL_COLUMNS}
    )
    affected = materialize(scores.read().join(batch_totals, APPLICANT_ID))
    if not affected.filter(col("revision") > revision).isEmpty():
        raise ValueError(
            f"delivery {revision} is out of order: a later one was applied already"
        )
    recomputed = affected.filter(col("revision") < revision).withColumns(
        {name: zeroifnull(name) + col(f"new_{name}") for name in _TOTAL_COLUMNS}
    )
    scores.upsert(_score_with_revision(recomputed, model, revision))
