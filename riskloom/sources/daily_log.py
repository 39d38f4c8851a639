"""Append-only logs, partitioned by day, with one record per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskloom.sources.workspace import exists

DAY = "day"


def append_if_absent(
    df: DataFrame, path: str, key: str, day: Column, file_format: str, **options
) -> None:
    """Append rows whose key is not already stored. A key must always map to the same ``day``.

    Only the day partitions present in ``df`` are read, so cost does not grow with log history.
    """
    spark, df = df.sparkSession, df.withColumn(DAY, day)
    if exists(spark, path):
        days = [row[0] for row in df.select(DAY).dropna().distinct().collect()]
        log_df = spark.read.schema(df.select(key, DAY).schema).load(path, file_format)
        existing_keys = log_df.filter(col(DAY).isin(days) | col(DAY).isNull())
        df = df.join(existing_keys, key, "left_anti")
    df.write.save(path, file_format, "append", DAY, **options)
