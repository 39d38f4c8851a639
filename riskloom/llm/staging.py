"""Stage intermediate tables in shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.workspace import get_fs_and_path, resolve_output_dir

Stage = Callable[[DataFrame], DataFrame]

_WRITE_SETTINGS = {
    # Split skewed join partitions across tasks, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are unused once the table is written, so delete them to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    original_conf = {key: spark.conf.get(key) for key in _WRITE_SETTINGS}
    try:
        for key, value in _WRITE_SETTINGS.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a new table in shared storage, with skew join handling enabled."""
    return _write(df, resolve_output_dir(df.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`store` that writes to a temporary directory, deleted on exit."""
    temp_dir = resolve_output_dir(spark)
    try:
        yield lambda df: _write(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        fs, path = get_fs_and_path(spark, temp_dir)
        fs.delete(path, True)
