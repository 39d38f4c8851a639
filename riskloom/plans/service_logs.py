"""Scoring service health metrics, computed from the API call log and the prediction log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskloom.concurrency import map_concurrently
from riskloom.fields import REQUEST_ID
from riskloom.frames import melt, union_by_name
from riskloom.functions.numeric import nan_to_null
from riskloom.functions.times import parse_instant, utc_date
from riskloom.operators.logs import (
    compare_latencies,
    parse_gauge,
    filter_monitored_calls,
    deduplicate_requests,
    route_summary,
    runtime_readings,
    filter_successful,
    parse_timestamps,
    trace_requests,
)
from riskloom.operators.ordering import moving_average, with_row_number
from riskloom.sources.json_lines import CORRUPT_RECORD, read_service_log
from riskloom.sources.keyed_table import KeyedTable, hash_bucket
from riskloom.sources.schemas import API_CALLS, PREDICTION_LOG
from riskloom.sources.tables import read_table, overwrite_table
from riskloom.sources.workspace import materialize, resolve_output_dir

LOGS = {"api_calls": API_CALLS, "prediction_log": PREDICTION_LOG}
TIME_ORDER = ("ts", REQUEST_ID)
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_LOGGER = logging.getLogger(__name__)


def _ingest_log(spark: SparkSession, path: str, out_dir: str, name: str) -> DataFrame:
    """Parse a log once into the tables ``<name>`` and ``<name>_torn`` and return their union."""
    lines = materialize(read_service_log(spark, path, LOGS[name]))
    is_corrupt = isnotnull(CORRUPT_RECORD)
    valid = overwrite_table(
        lines.filter(~is_corrupt).drop(CORRUPT_RECORD), out_dir, name
    )
    corrupt = overwrite_table(
        lines.filter(is_corrupt).select(CORRUPT_RECORD), out_dir, f"{name}_torn"
    )
    if n_corrupt := corrupt.count():
        _LOGGER.warning(
            "%d torn lines of %s are set aside in %s", n_corrupt, path, out_dir
        )
    return union_by_name([valid, corrupt]).withColumn("log_name", lit(name))


def ingest_service_logs(
    spark: SparkSession, call_log: str, prediction_log: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest both raw logs into ``out_dir``, which this module's other jobs can use as ``data_dir``.
    Corrupt records are quarantined with their raw text, and a missing log is treated as empty.

    Returns one flattened row per line, with ``outcome`` set to ``loaded`` or ``torn`` (corrupt).
    """
    out_dir, paths = resolve_output_dir(spark, out_dir), dict(
        zip(LOGS, (call_log, prediction_log))
    )
    logs = map_concurrently(
        spark, lambda name: _ingest_log(spark, paths[name], out_dir, name), LOGS
    )
    return union_by_name(logs).select(
        "log_name",
        when(isnull(CORRUPT_RECORD), "loaded").otherwise("torn").alias("outcome"),
        REQUEST_ID,
        parse_instant(col("ts")).alias("ts"),
        *("path", "status_code", "latency_ms"),
        *(
            "probability",
            "prediction_label",
            "inference_ms",
            "model_version",
            "success",
            "error",
        ),
        "inputs.*",
    )


def summarize_call_log(
    spark: SparkSession, log_path: str, out_dir: str | None = None
) -> DataFrame:
    """Report volume, errors and mean latency per monitored route from a JSON Lines call log.

    As in :func:`ingest_service_logs`, corrupt records are reported and quarantined.
    """
    return route_summary(
        _ingest_log(spark, log_path, resolve_output_dir(spark, out_dir), "api_calls")
    )


def _read_route_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = parse_timestamps(
        filter_monitored_calls(read_table(spark, data_dir, "api_calls"))
    )
    return calls.select(
        "route", *TIME_ORDER, parse_gauge("latency_ms").alias("latency_ms")
    )


def route_latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored route's latencies, numbered in timestamp order."""
    series = with_row_number(
        _read_route_latencies(spark, data_dir), ["route"], TIME_ORDER
    )
    return series.select("route", "position", *TIME_ORDER, "latency_ms")


def latency_percentiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Report approximate median, P95 and P99 latency per monitored route and UTC day."""
    calls = _read_route_latencies(spark, data_dir).dropna(subset="latency_ms")
    quantile_levels = list(LATENCY_QUANTILES.values())
    accuracy = round(4 / rank_error)
    daily_stats = calls.groupBy("route", utc_date(col("ts")).alias("log_date")).agg(
        count("*").alias("n_calls"),
        avg("latency_ms").alias("mean_ms"),
        percentile_approx("latency_ms", quantile_levels, accuracy).alias("found"),
    )
    quantiles = {
        name: col("found")[index] for index, name in enumerate(LATENCY_QUANTILES)
    }
    return daily_stats.withColumns(quantiles).drop("found")


def runtime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two time series for successful predictions: inference time and CPU/memory usage."""
    readings = runtime_readings(read_table(spark, data_dir, "prediction_log"))
    metric_cols = readings.columns[len(TIME_ORDER) :]
    stacked = readings.selectExpr(
        *TIME_ORDER,
        """stack(2, 'inference', inference_ms, NULL, NULL,
                    'resources', NULL, cpu_percent, memory_mb)
           AS (series, inference_ms, cpu_percent, memory_mb)""",
    ).dropna(how="all", subset=metric_cols)
    series = with_row_number(stacked, ["series"], TIME_ORDER)
    return series.select("series", "position", *TIME_ORDER, *metric_cols)


def runtime_moving_average(
    spark: SparkSession, data_dir: str, width: int = 20
) -> DataFrame:
    """Compute trailing ``width``-row averages of inference time, CPU and memory across the log."""
    readings = runtime_readings(read_table(spark, data_dir, "prediction_log"))
    metric_cols = readings.columns[len(TIME_ORDER) :]
    unpivoted = melt(readings, TIME_ORDER, metric_cols, "metric", "reading").dropna(
        subset="reading"
    )
    series = with_row_number(unpivoted, ["metric"], TIME_ORDER)
    smoothed = moving_average(series, ["metric"], "reading", width)
    return smoothed.select("metric", "position", "ts", "reading", "moving_average")


def latency_comparison(
    spark: SparkSession, data_dir: str, reference_version: str = "trees_v1"
) -> DataFrame:
    """Compare model versions by mean and tail inference time, speed-up and throughput."""
    predictions = filter_successful(read_table(spark, data_dir, "prediction_log"))
    return compare_latencies(
        predictions, "model_version", "inference_ms", reference_version
    )


def request_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both logs on request ID to find failures, rejections, missing records and overhead."""
    calls = read_table(spark, data_dir, "api_calls")
    return trace_requests(calls, read_table(spark, data_dir, "prediction_log"))


def _log_schema(**type_overrides: DataType) -> StructType:
    field_types = {
        field.name: field.dataType for field in PREDICTION_LOG
    } | type_overrides
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def prediction_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the typed prediction log table: one row per request, partitioned by UTC day."""
    schema = _log_schema(ts=TimestampType()).add("log_date", DateType())
    return KeyedTable(
        spark, f"{out_dir}/predictions", schema, [REQUEST_ID], col("log_date")
    )


def invalid_timestamp_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the quarantine table for predictions with unparseable timestamps, kept as raw text."""
    path = f"{out_dir}/untimed_predictions"
    return KeyedTable(
        spark, path, PREDICTION_LOG, [REQUEST_ID], hash_bucket(REQUEST_ID, 4)
    )


def invalid_line_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the quarantine table for log lines that are corrupt or have no request ID."""
    path = f"{out_dir}/unusable_lines"
    schema = StructType().add(CORRUPT_RECORD, StringType())
    return KeyedTable(
        spark, path, schema, [CORRUPT_RECORD], hash_bucket(CORRUPT_RECORD, 4)
    )


def upsert_prediction_batch(
    spark: SparkSession, batch_path: str, out_dir: str
) -> DataFrame:
    """Upsert a JSON Lines batch of the prediction log and return daily metrics for the full table.

    Batches may overlap or be redelivered. Only new or changed rows are written.
    """
    lines = materialize(read_service_log(spark, batch_path, PREDICTION_LOG))
    records = deduplicate_requests(lines.dropna(subset=REQUEST_ID))
    line_text = coalesce(CORRUPT_RECORD, to_json(struct(PREDICTION_LOG.names))).alias(
        CORRUPT_RECORD
    )
    invalid_lines = lines.filter(isnull(REQUEST_ID)).select(line_text).distinct()

    table = prediction_table(spark, out_dir)
    valid_records = parse_timestamps(records).withColumn(
        "log_date", utc_date(col("ts"))
    )
    invalid_ts_records = records.filter(parse_instant(col("ts")).isNull())
    upserts = [
        (table, valid_records),
        (invalid_timestamp_table(spark, out_dir), invalid_ts_records),
        (invalid_line_table(spark, out_dir), invalid_lines),
    ]
    map_concurrently(spark, lambda args: KeyedTable.upsert_news(*args), upserts)

    by_date = table.read().groupBy("log_date")
    return by_date.agg(
        count("*").alias("n_requests"),
        count_if("success").alias("n_success"),
        count(nan_to_null("inputs.ext_source_1")).alias("n_ext_source_1"),
        avg("inference_ms").alias("mean_inference_ms"),
        F.max("ts").alias("last_ts"),
    )
