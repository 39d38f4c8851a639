"""Match API calls to their predictions with a stream-stream join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from riskloom.fields import REQUEST_ID
from riskloom.operators.logs import service_overhead, parse_timestamps
from riskloom.streaming.io import (
    create_checkpointed_writer,
    deduplicate_requests,
    state_off_heap,
)

MAX_GAP_SECONDS = 60
PAIR_SCHEMA = f"{REQUEST_ID} string, call_ts timestamp_ltz, status_code int, success boolean, overhead_ms double"


def _prepare_join_side(
    log: DataFrame, max_lateness: str | None, *columns: str
) -> DataFrame:
    """Select the columns needed for the join and deduplicate by request ID.

    The ID is wrapped in a struct to make the join key null-safe.
    """
    projected = parse_timestamps(log).select(
        struct(REQUEST_ID).alias(REQUEST_ID), "ts", *columns
    )
    return deduplicate_requests(projected, max_lateness)


def start_pairing(
    calls: DataFrame,
    predictions: DataFrame,
    out_dir: str,
    max_lateness: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append one row per request whose call and prediction are within a minute of each other.

    Unmatched rows stay in the checkpointed state indefinitely unless ``max_lateness`` is set.
    Deduplication already partitions both sides by request ID, so the join adds no shuffle and
    has no hot keys.
    """
    call_side = _prepare_join_side(
        calls, max_lateness, "status_code", "latency_ms"
    ).alias("asked")
    prediction_side = _prepare_join_side(
        predictions, max_lateness, "success", "inference_ms"
    ).alias("answered")
    join_key = col(f"asked.{REQUEST_ID}")
    call_ts = col("asked.ts")
    max_gap = expr(f"INTERVAL {MAX_GAP_SECONDS} SECONDS")
    in_time_range = col("answered.ts").between(call_ts - max_gap, call_ts + max_gap)
    pairs = call_side.join(
        prediction_side, (join_key == col(f"answered.{REQUEST_ID}")) & in_time_range
    ).select(
        join_key[REQUEST_ID].alias(REQUEST_ID),
        call_ts.alias("call_ts"),
        "status_code",
        coalesce("success", lit(False)).alias("success"),
        service_overhead(),
    )
    with state_off_heap(calls.sparkSession):
        return create_checkpointed_writer(pairs, out_dir, "append", trigger).start(
            f"{out_dir}/pairs", "parquet"
        )


def read_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the call-prediction pairs from all committed micro-batches."""
    return spark.read.schema(PAIR_SCHEMA).parquet(f"{out_dir}/pairs")
