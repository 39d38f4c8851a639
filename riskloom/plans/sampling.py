"""Train/test splits, cross-validation folds, class weights and applicant sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct, zeroifnull

from riskloom.concurrency import map_concurrently
from riskloom.fields import (
    APPLICANT_ID,
    FALSE_POSITIVE_COST,
    FALSE_NEGATIVE_COST,
    TARGET,
)
from riskloom.frames import union_by_name
from riskloom.models.base import BALANCED, count_classes
from riskloom.models.families import FIXED_POSITIVE_WEIGHT
from riskloom.models.selection import RANKING_SEEDS
from riskloom.operators.cleaning import filter_labelled
from riskloom.operators.joins import filter_by_keys
from riskloom.operators.loan_features import CREDIT, filter_valid_applications
from riskloom.operators.sampling import (
    DEFAULT_SEED,
    fold_columns,
    sample_rows,
    with_split,
)
from riskloom.sources.schemas import LOAN_TABLES
from riskloom.sources.tables import read_table, read_tables, overwrite_table
from riskloom.sources.workspace import materialize, resolve_output_dir

COST_WEIGHT = FALSE_NEGATIVE_COST / FALSE_POSITIVE_COST


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicant ID and target of each valid, labelled application."""
    applications = filter_valid_applications(
        read_table(spark, data_dir, "applications")
    )
    return filter_labelled(applications).select(APPLICANT_ID, TARGET)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split labelled applicants 64/16/20 into train, calibration and test, stratified by class."""
    return with_split(read_labels(spark, data_dir), seed)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    seeds: Sequence[int] = RANKING_SEEDS,
) -> DataFrame:
    """Assign labelled applicants to stratified folds, once per seed."""
    labels = read_labels(spark, data_dir)
    assignments = [
        struct(lit(seed).alias("seed"), fold.alias("fold"))
        for seed, fold in zip(seeds, fold_columns(labels, folds, seeds))
    ]
    assigned = labels.select("*", inline(array(*assignments)))
    return assigned.select("seed", APPLICANT_ID, TARGET, "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three training weights per labelled applicant to offset class imbalance."""
    labels = read_labels(spark, data_dir)
    (counts,) = count_classes(labels, [lit(True)])
    return labels.withColumns(
        {
            "cost_weight": counts.weight_column(COST_WEIGHT),
            "fixed_weight": counts.weight_column(FIXED_POSITIVE_WEIGHT),
            "balanced_weight": counts.weight_column(BALANCED),
        }
    )


def sample_applicants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample labelled applicants and their full histories into the ``sample`` data directory.

    Returns each sampled applicant's row count in every extracted history table.
    """
    sample_dir = f"{resolve_output_dir(spark, out_dir)}/sample"
    tables = read_tables(spark, data_dir, LOAN_TABLES)
    eligible = filter_labelled(tables["applications"]).select(APPLICANT_ID, TARGET)
    sampled = materialize(sample_rows(eligible, size, seed))

    def extract_table(name: str) -> DataFrame:
        return overwrite_table(
            filter_by_keys(tables[name], sampled.select(APPLICANT_ID), size),
            sample_dir,
            name,
        )

    applicant_tables = [name for name in tables if name != "bureau_balance"]
    extracts = dict(
        zip(applicant_tables, map_concurrently(spark, extract_table, applicant_tables))
    )
    credits = extracts["bureau"].select(CREDIT, APPLICANT_ID)
    balances = filter_by_keys(
        tables["bureau_balance"], credits.select(CREDIT), credits.count()
    )
    balances = overwrite_table(balances, sample_dir, "bureau_balance")

    history_tables = [name for name in tables if name != "applications"]
    row_indicators = [
        df.select(APPLICANT_ID, lit(1).alias(name)) for name, df in extracts.items()
    ]
    balance_counts = balances.groupBy(CREDIT).agg(count("*").alias("bureau_balance"))
    combined = union_by_name(
        [sampled, *row_indicators, credits.join(balance_counts, CREDIT)]
    )
    totals = combined.groupBy(APPLICANT_ID).agg(
        F.max("draw").cast("int").alias("draw"),
        F.max(TARGET).alias(TARGET),
        *[zeroifnull(F.sum(name)).alias(f"n_{name}") for name in history_tables],
    )
    return totals.select("draw", APPLICANT_ID, *totals.columns[2:])
