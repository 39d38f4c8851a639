"""Data quality reports for the raw tables, and distributions of the model fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, when

from riskloom.concurrency import map_concurrently
from riskloom.fields import APPLICANT_ID, CATEGORICAL_FIELDS, TARGET, UNKNOWN_LABEL
from riskloom.frames import union_by_name, replace_nan_with_null
from riskloom.functions.names import quoted_col
from riskloom.operators.cleaning import filter_labelled, filter_unlabelled
from riskloom.operators.loan_features import (
    PREVIOUS_LOAN,
    fit_application_vocabulary,
    encode_applications,
)
from riskloom.operators.profiling import (
    baseline_shares,
    column_profile,
    density_curves,
    describe_columns,
    field_summary,
    label_counts,
    outlier_rows,
    sketch_profile,
)
from riskloom.plans.snapshots import (
    split_fields_by_type,
    read_populations,
    read_snapshots,
    decode_labels,
)
from riskloom.sources.schemas import LOAN_TABLES
from riskloom.sources.tables import read_table, read_tables, overwrite_table
from riskloom.sources.workspace import resolve_output_dir

# The data dictionary lists these tables under one file name, and all others as ``<table>.csv``.
APPLICATION_TABLES = ("applications", "application_train", "application_test")
APPLICATION_FILE = "application_{train|test}.csv"
PROFILED_TYPES = ("string", "boolean", "int", "bigint", "double")
SERVICE_TABLES = ("api_calls", "prediction_log", "score_requests")
MONTHLY_TABLES = ("installments_payments", "pos_cash_balance", "credit_card_balance")


def _profile_with_descriptions(
    tables: Mapping[str, DataFrame], dictionary: DataFrame
) -> DataFrame:
    file_names = {name: f"{name}.csv" for name in tables}
    file_names |= dict.fromkeys(APPLICATION_TABLES, APPLICATION_FILE)
    return describe_columns(column_profile(tables), dictionary, file_names)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's missing values, zeros, outliers, categories and description."""
    tables = read_tables(spark, data_dir, [*LOAN_TABLES, "column_descriptions"])
    dictionary = tables.pop("column_descriptions")
    return _profile_with_descriptions(tables, dictionary)


def profile_table(table: DataFrame, name: str, dictionary: DataFrame) -> DataFrame:
    """Profile a single table of any schema, in the format of :func:`data_quality_report`.

    Columns whose type is not in ``PROFILED_TYPES`` are reported as ``other`` and profiled only for
    missing values.
    """
    unsupported_columns = [
        field for field, dtype in table.dtypes if dtype not in PROFILED_TYPES
    ]
    not_null_flags = {
        field: when(quoted_col(field).isNotNull(), True)
        for field in unsupported_columns
    }
    profile = _profile_with_descriptions(
        {name: replace_nan_with_null(table).withColumns(not_null_flags)}, dictionary
    )
    data_type = when(col("column_name").isin(unsupported_columns), "other").otherwise(
        col("data_type")
    )
    return profile.withColumn("data_type", data_type)


def profile_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("application_train", "application_test", *SERVICE_TABLES),
) -> DataFrame:
    """Profile each of the named tables in ``data_dir`` independently.

    ``application_train`` and ``application_test`` are the labelled and unlabelled applications.
    """
    dictionary = read_table(spark, data_dir, "column_descriptions")

    def read_and_profile(name: str) -> DataFrame:
        table = read_table(
            spark, data_dir, "applications" if name in APPLICATION_TABLES else name
        )
        if name == "application_train":
            table = filter_labelled(table)
        elif name == "application_test":
            table = filter_unlabelled(table).drop(TARGET)
        return profile_table(table, name, dictionary)

    return union_by_name(map_concurrently(spark, read_and_profile, names))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the large monthly tables cheaply, using approximate distinct counts and quartiles."""
    return union_by_name(
        sketch_profile(table).select(lit(name).alias("table_name"), "*")
        for name, table in read_tables(spark, data_dir, MONTHLY_TABLES).items()
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments whose amount due or paid lies outside the IQR fences."""
    payments = read_table(spark, data_dir, "installments_payments")
    id_columns = [PREVIOUS_LOAN, APPLICANT_ID]
    return outlier_rows(payments, id_columns, ["amt_instalment", "amt_payment"]).select(
        "column_name",
        *id_columns,
        col("value").alias("amount"),
        "lower_fence",
        "upper_fence",
    )


def dataset_summary(
    spark: SparkSession, snapshot_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and write summary statistics for every field of both published serving tables."""
    snapshots = decode_labels(read_snapshots(spark, snapshot_dir), UNKNOWN_LABEL)
    summary = field_summary(snapshots, ["dataset"], *split_fields_by_type(snapshots))
    return overwrite_table(
        summary, resolve_output_dir(spark, out_dir), "dataset_summary"
    )


def baseline_density_curves(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Estimate each numeric field's baseline density, for comparison with individual applicants."""
    baseline, _ = read_populations(spark, data_dir, snapshot_dir, reused=True)
    return density_curves(baseline, split_fields_by_type(baseline)[0])


def baseline_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baseline applicants by gender and education level, using the model's decoded labels."""
    applications = read_table(spark, data_dir, "applications")
    applications = applications.select(
        APPLICANT_ID, TARGET, "days_employed", *CATEGORICAL_FIELDS
    )
    encoded = encode_applications(
        applications, fit_application_vocabulary(applications), ratios=[]
    )
    counts = label_counts(
        decode_labels(filter_labelled(encoded), None), CATEGORICAL_FIELDS
    )
    position = row_number().over(Window.partitionBy("field").orderBy("label"))
    return counts.withColumnRenamed("count", "n_applicants").withColumn(
        "position", position
    )


def applicant_percentiles(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Compute each current applicant's percentile rank in the baseline for every numeric field."""
    baseline, current = read_populations(spark, data_dir, snapshot_dir, reused=True)
    return baseline_shares(
        baseline, current, APPLICANT_ID, split_fields_by_type(baseline)[0]
    )
