"""Serving feature snapshots for the baseline (labelled) and current (unlabelled) populations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskloom.fields import APPLICANT_ID, FIELD_NAMES, MODEL_CODES, TARGET
from riskloom.frames import union_by_name
from riskloom.functions.categories import decode_label
from riskloom.functions.names import quoted
from riskloom.operators.cleaning import filter_labelled, filter_unlabelled
from riskloom.operators.loan_features import MODEL_TABLES, build_model_features
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.workspace import exists, materialize, resolve_output_dir

BASELINE, CURRENT = "baseline", "current"


def read_model_features(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Return each valid applicant's ID, target and model features, computed from the loan tables.

    If ``snapshot_dir`` is given, skip the history scans and join the published features to the
    latest labels in ``applications``. Applicants no longer in that table get a null target.
    """
    if not snapshot_dir:
        return build_model_features(read_tables(spark, data_dir, MODEL_TABLES))
    labels = read_table(spark, data_dir, "applications").select(APPLICANT_ID, TARGET)
    features = read_snapshots(spark, snapshot_dir).join(labels, APPLICANT_ID, "left")
    return features.select(APPLICANT_ID, TARGET, *FIELD_NAMES)


def dataset_name() -> Column:
    """Return the ``dataset`` column: ``baseline`` for labelled rows, otherwise ``current``."""
    return when(col(TARGET).isNull(), CURRENT).otherwise(BASELINE).alias("dataset")


def snapshot_path(out_dir: str, name: str) -> str:
    """Return the path of a Parquet snapshot, which holds IDs and model features but no target."""
    return f"{out_dir}/serving/dataset={name}"


def publish_snapshots(
    features: DataFrame, out_dir: str, fields: Sequence[str] = FIELD_NAMES
) -> None:
    """Write both serving snapshots in one pass, overwriting any existing ones."""
    snapshots = features.select(APPLICANT_ID, *map(quoted, fields), dataset_name())
    writer = snapshots.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("dataset").parquet(f"{out_dir}/serving")
    for name in (BASELINE, CURRENT):
        if not exists(features.sparkSession, snapshot_path(out_dir, name)):
            snapshots.drop("dataset").limit(0).write.parquet(
                snapshot_path(out_dir, name)
            )


def read_snapshot(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """Read a published serving snapshot by name."""
    path = snapshot_path(snapshot_dir, name)
    if not exists(spark, path):
        raise FileNotFoundError(
            f"no serving table at {path}; run serving_snapshots first"
        )
    return spark.read.parquet(path)


def read_snapshots(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the union of both serving snapshots, with a ``dataset`` column identifying each."""
    return union_by_name(
        read_snapshot(spark, snapshot_dir, name).withColumn("dataset", lit(name))
        for name in (BASELINE, CURRENT)
    )


def read_populations(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None, reused: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return applicant IDs and model features for the baseline and current populations.

    Read them from ``snapshot_dir`` if given, to avoid scanning the history tables.
    Otherwise compute them, materializing the result first if ``reused`` is set.
    """
    if snapshot_dir:
        return tuple(
            read_snapshot(spark, snapshot_dir, name) for name in (BASELINE, CURRENT)
        )
    features = read_model_features(spark, data_dir)
    features = materialize(features) if reused else features
    return filter_labelled(features).drop(TARGET), filter_unlabelled(features).drop(
        TARGET
    )


def split_fields_by_type(snapshots: DataFrame) -> tuple[list[str], list[str]]:
    """Split the snapshots' feature names into numeric and categorical lists."""
    fields = [
        name for name in snapshots.columns if name not in (APPLICANT_ID, "dataset")
    ]
    return [f for f in fields if f not in MODEL_CODES], [
        f for f in fields if f in MODEL_CODES
    ]


def decode_labels(df: DataFrame, fallback: str | None) -> DataFrame:
    """Decode categorical features to their string labels, using ``fallback`` for unknown codes."""
    _, categorical_cols = split_fields_by_type(df)
    return df.withColumns(
        {f: decode_label(col(f), MODEL_CODES[f], fallback) for f in categorical_cols}
    )


def serving_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the baseline and current feature snapshots and return their union."""
    out_dir = resolve_output_dir(spark, out_dir)
    publish_snapshots(read_model_features(spark, data_dir), out_dir)
    return read_snapshots(spark, out_dir).select(APPLICANT_ID, "dataset", *FIELD_NAMES)
