"""Read and write Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path under ``base_dir``. The path may be a single file or a directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(
    spark: SparkSession, base_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name, listing their files concurrently."""
    names = list(names)
    dfs = map_concurrently(spark, lambda name: read_table(spark, base_dir, name), names)
    return dict(zip(names, dfs))


def overwrite_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written files."""
    path = table_path(base_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
