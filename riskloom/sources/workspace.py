"""Shared storage utilities for checkpoints, default job outputs and small files."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_SMALL_FILE_BYTES = 256 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    If no directory is configured, only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder shared by the cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/riskloom-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path or URL."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a single file or a directory with a ``_SUCCESS`` marker."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/_SUCCESS")


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single file, such as a manifest or a model, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a file into memory, rejecting files too large to distribute to every executor."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > MAX_SMALL_FILE_BYTES:
        raise ValueError(
            f"{path} has {size} bytes; the limit is {MAX_SMALL_FILE_BYTES}"
        )
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
