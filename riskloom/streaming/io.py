"""Sources and sinks shared by the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.fields import REQUEST_ID
from riskloom.session import DEFAULT_SETTINGS, STATE_STORE_SETTING
from riskloom.sources.keyed_table import KeyedTable


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from ``input_dir`` and its subdirectories using an explicit schema."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.load(input_dir)


def deduplicate_requests(df: DataFrame, max_lateness: str | None) -> DataFrame:
    """Deduplicate requests by ID, within and across micro-batches.

    Without ``max_lateness``, late rows are always accepted and state holds one key per request.
    Setting it (e.g. ``"3 days"``) adds a watermark: older keys are evicted from state and rows
    behind the watermark are dropped.
    """
    if max_lateness is None:
        return df.dropDuplicates([REQUEST_ID])
    return df.withWatermark("ts", max_lateness).dropDuplicatesWithinWatermark(
        [REQUEST_ID]
    )


@contextmanager
def state_off_heap(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already set."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, DEFAULT_SETTINGS[STATE_STORE_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def create_checkpointed_writer(
    df: DataFrame, out_dir: str, output_mode: str, trigger: dict | None
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``out_dir``. ``trigger`` holds trigger options."""
    writer = df.writeStream.outputMode(output_mode)
    writer = writer.option("checkpointLocation", f"{out_dir}/progress")
    return writer.trigger(**trigger) if trigger else writer


def start_foreach_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], object],
    out_dir: str,
    output_mode: str,
    trigger: dict | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and its batch ID."""
    return (
        create_checkpointed_writer(df, out_dir, output_mode, trigger)
        .foreachBatch(batch_fn)
        .start()
    )


def start_upserts(
    aggregates: DataFrame, table: KeyedTable, out_dir: str, trigger: dict | None
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated aggregates into ``table``."""
    return start_foreach_batch(
        aggregates, lambda df, _: table.upsert(df), out_dir, "update", trigger
    )
