"""Monitor daily drift of the categorical fields in live requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, year
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.fields import MODEL_CODES, UNKNOWN_LABEL
from riskloom.frames import melt
from riskloom.functions.categories import label_or_fallback
from riskloom.functions.times import utc_date
from riskloom.operators.cleaning import filter_labelled
from riskloom.operators.drift import DriftThresholds, psi_term, is_drifted
from riskloom.operators.loan_features import filter_valid_applications
from riskloom.operators.logs import parse_timestamps
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.io import start_upserts


def daily_drift_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the drift results table, keyed by UTC date and field and partitioned by year."""
    schema = StructType.fromDDL(
        "log_date date, field string, n_rows bigint, psi double, drifted boolean"
    )
    path = f"{out_dir}/daily_label_drift"
    return KeyedTable(spark, path, schema, ["log_date", "field"], year("log_date"))


def _label_proportion_exprs() -> list[Column]:
    """Build one aggregate per field: the proportion of each allowed label, then of all others."""

    def label_proportions(field: str) -> Column:
        value = label_or_fallback(col(field), MODEL_CODES[field], UNKNOWN_LABEL)
        labels = [*MODEL_CODES[field], UNKNOWN_LABEL]
        return array(*[avg((value == label).cast("double")) for label in labels]).alias(
            field
        )

    return [label_proportions(field) for field in MODEL_CODES]


def start_label_drift(
    predictions: DataFrame,
    applications: DataFrame,
    out_dir: str,
    limits: DriftThresholds = DriftThresholds(),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert the daily population stability index (PSI) of each field after every micro-batch.

    The labelled applications are the baseline. The state is one row of counters per day, so late
    rows are never dropped.
    """
    baseline = (
        filter_labelled(filter_valid_applications(applications))
        .agg(*_label_proportion_exprs())
        .first()
    )
    requests = parse_timestamps(predictions).filter(col("inputs").isNotNull())
    daily_proportions = (
        requests.select(utc_date(col("ts")).alias("log_date"), "inputs.*")
        .groupBy("log_date")
        .agg(count("*").alias("n_rows"), *_label_proportion_exprs())
    )

    def psi_expr(field: str) -> Column:
        expected = [lit(proportion).cast("double") for proportion in baseline[field]]
        return sum(
            psi_term(proportion, col(field)[i]) for i, proportion in enumerate(expected)
        )

    daily_psi = daily_proportions.withColumns(
        {field: psi_expr(field) for field in MODEL_CODES}
    )
    drift_results = melt(
        daily_psi, ["log_date", "n_rows"], list(MODEL_CODES), value="psi"
    )
    drift_results = drift_results.withColumn(
        "drifted", is_drifted(col("psi"), limits.psi)
    )
    table = daily_drift_table(predictions.sparkSession, out_dir)
    return start_upserts(drift_results, table, out_dir, trigger)
