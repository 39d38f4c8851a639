"""Incrementally update each applicant's repayment features from the payment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.fields import APPLICANT_ID
from riskloom.operators.loan_features import build_history_features
from riskloom.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable, hash_bucket
from riskloom.streaming.io import start_upserts


def repayment_table(
    spark: SparkSession, out_dir: str, buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    """Return the repayment feature table, keyed by applicant ID."""
    schema = StructType.fromDDL(
        f"{APPLICANT_ID} bigint, instal_count bigint, instal_dpd_mean double, instal_dpd_max double, "
        "instal_amt_payment_sum double, instal_payment_diff_var double"
    )
    path = f"{out_dir}/repayment_features"
    return KeyedTable(
        spark, path, schema, [APPLICANT_ID], hash_bucket(APPLICANT_ID, buckets)
    )


def start_repayment_features(
    payments: DataFrame,
    out_dir: str,
    buckets: int = DEFAULT_BUCKETS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply the batch job's aggregation to the payment stream and upsert the results.

    The state is one fixed-size row per applicant.
    """
    table = repayment_table(payments.sparkSession, out_dir, buckets)
    features = build_history_features(
        "installments_payments", payments, only=table.schema.names
    )
    return start_upserts(features, table, out_dir, trigger)
