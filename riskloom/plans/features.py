"""Feature jobs for each source table, and for the wide table that joins them all."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, lit, size

from riskloom.fields import APPLICANT_ID, MISSING_INDICATOR, TARGET
from riskloom.frames import union_by_name
from riskloom.functions.names import double_array
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.cleaning import feature_columns, text_columns, nullify_nonfinite
from riskloom.operators.loan_features import (
    CREDIT,
    PREVIOUS_LOAN,
    FeatureEncoding,
    Tables,
    fit_application_vocabulary,
    join_bureau_balances,
    encode_applications,
    build_history_features,
    build_wide_features,
    with_payment_behaviour,
)
from riskloom.operators.rollup import (
    category_shares,
    indicator_statistics,
    mean_child_shares,
)
from riskloom.sources.schemas import LOAN_TABLES
from riskloom.sources.tables import read_table, read_tables, overwrite_table, table_path
from riskloom.sources.workspace import is_complete, resolve_output_dir

FEATURE_TABLE = "features"
FEATURE_ENCODING = "feature_encoding"

# A few features from each source, returned as a summary of the stored feature table.
SUMMARY_FEATURES = (
    "payment_rate",
    "buro_amt_credit_sum_sum",
    "buro_months_balance_size_sum",
    "active_days_credit_max",
    "prev_app_credit_perc_mean",
    "refused_amt_credit_mean",
    "pos_count",
    "instal_payment_perc_mean",
    "instal_count",
    "cc_amt_balance_mean",
    "cc_count",
)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the applications, encode their categorical columns and add five business ratios."""
    applications = read_table(spark, data_dir, "applications")
    return encode_applications(applications, fit_application_vocabulary(applications))


def _aggregate_history(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return build_history_features(table_name, read_table(spark, data_dir, table_name))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bureau credits per applicant, overall and by active or closed status."""
    tables = read_tables(spark, data_dir, ["bureau", "bureau_balance"])
    return build_history_features("bureau", join_bureau_balances(*tables.values()))


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications per applicant, overall and by approved or refused status."""
    return _aggregate_history(spark, data_dir, "previous_application")


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan balances and days past due per applicant."""
    return _aggregate_history(spark, data_dir, "pos_cash_balance")


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment delinquency, shortfalls, amounts and schedule changes per applicant."""
    return _aggregate_history(spark, data_dir, "installments_payments")


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max, mean, sum and variance of each credit card measure per applicant."""
    return _aggregate_history(spark, data_dir, "credit_card_balance")


def payment_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days past due, days before due, shortfall and payment ratio for each payment."""
    payments = with_payment_behaviour(
        read_table(spark, data_dir, "installments_payments")
    )
    measures = ["num_instalment_number", "dpd", "dbd", "payment_diff", "payment_perc"]
    return nullify_nonfinite(payments.select(PREVIOUS_LOAN, APPLICANT_ID, *measures))


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau credit's month range, month count and share of each observed status."""
    balances = read_table(spark, data_dir, "bureau_balance").fillna(
        {"status": MISSING_INDICATOR}
    )
    month = nan_to_null("months_balance")
    by_status = balances.groupBy(CREDIT, "status").agg(
        count("*").alias("months"),
        F.min(month).alias("first"),
        F.max(month).alias("last"),
    )
    credit_window = Window.partitionBy(CREDIT)
    total_months = F.sum("months").over(credit_window)
    return by_status.select(
        CREDIT,
        "status",
        (col("months") / total_months).alias("share"),
        F.min("first").over(credit_window).alias("months_balance_min"),
        F.max("last").over(credit_window).alias("months_balance_max"),
        total_months.alias("months_balance_size"),
    )


def history_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of an applicant's history rows, for every string column."""
    tables = read_tables(
        spark, data_dir, ["bureau", "previous_application", "pos_cash_balance"]
    )
    return union_by_name(
        category_shares(history, APPLICANT_ID, text_columns(history)).select(
            lit(name).alias("source"), "*"
        )
        for name, history in tables.items()
    )


def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of monthly status shares across each applicant's credits."""
    bureau, balances = read_tables(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    shares = mean_child_shares(bureau, APPLICANT_ID, balances, CREDIT, "status")
    return shares.toDF(APPLICANT_ID, "status", "share_mean", "n_credits")


def card_status_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max, mean, sum and variance of each card status indicator per applicant."""
    cards = read_table(spark, data_dir, "credit_card_balance")
    status_column = "name_contract_status"
    statistics = indicator_statistics(cards, APPLICANT_ID, status_column)
    return statistics.toDF(
        APPLICANT_ID, "status", *[f"status_{s}" for s in statistics.columns[2:]]
    )


def load_or_build_features(
    spark: SparkSession,
    load_tables: Callable[[], Tables],
    out_dir: str,
    reload: bool = False,
) -> DataFrame:
    """Load the wide table from ``out_dir``, building it first if missing or ``reload`` is set."""
    if not reload and is_complete(spark, table_path(out_dir, FEATURE_TABLE)):
        return read_table(spark, out_dir, FEATURE_TABLE)
    tables = load_tables()
    encoding = FeatureEncoding.fit(tables)
    encoding.save(f"{out_dir}/{FEATURE_ENCODING}")
    return overwrite_table(
        build_wide_features(tables, encoding), out_dir, FEATURE_TABLE
    )


def load_or_build_parquet_features(
    spark: SparkSession, data_dir: str, out_dir: str, reload: bool = False
) -> DataFrame:
    """Run :func:`load_or_build_features` on the Parquet tables in ``data_dir``."""
    load_tables = partial(read_tables, spark, data_dir, LOAN_TABLES)
    return load_or_build_features(spark, load_tables, out_dir, reload)


def feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the wide table of about 600 features per applicant, and return a summary.

    ``n_filled`` is the number of non-null features for the applicant.
    """
    features = load_or_build_parquet_features(
        spark, data_dir, resolve_output_dir(spark, out_dir), reload=True
    )
    n_filled = size(array_compact(double_array(feature_columns(features))))
    return features.select(
        APPLICANT_ID, TARGET, n_filled.alias("n_filled"), *SUMMARY_FEATURES
    )
