"""Analytics on the scoring service's call log and prediction log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide, when

from riskloom.fields import REQUEST_ID
from riskloom.functions.numeric import coerce_numeric
from riskloom.functions.text import LOOKUP_ROUTE, normalize_route
from riskloom.functions.times import parse_instant
from riskloom.operators.ordering import count_values, exact_quantiles
from riskloom.sources.workspace import materialize

PREDICT_ROUTE = "/predict"
MONITORED_ROUTES = (LOOKUP_ROUTE, "/model-info", PREDICT_ROUTE, "/reference")
STATUS_OK = 200
FIRST_ERROR_STATUS = 400
STATUS_REJECTED = 422


def parse_gauge(col_name: str) -> Column:
    """Parse a gauge column as a number; NaN and unparseable strings become null."""
    return coerce_numeric(col(col_name))


def filter_monitored_calls(
    calls: DataFrame, routes: Sequence[str] = MONITORED_ROUTES
) -> DataFrame:
    """Add a normalised ``route`` column and keep only calls to the given routes."""
    with_route = calls.withColumn("route", normalize_route(col("path")))
    return with_route.filter(col("route").isin(*routes))


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by request ID, map-side first to reduce the shuffle."""
    return df.dropDuplicates([REQUEST_ID])


def parse_timestamps(log: DataFrame) -> DataFrame:
    """Parse ``ts`` as a timestamp and drop rows where it is missing or invalid."""
    return log.withColumn("ts", parse_instant(col("ts"))).filter(col("ts").isNotNull())


def filter_successful(predictions: DataFrame) -> DataFrame:
    """Keep successful predictions. Legacy logs without a ``success`` column are not filtered."""
    return (
        predictions.filter("success")
        if "success" in predictions.columns
        else predictions
    )


def route_aggregates() -> list[Column]:
    """Return aggregate expressions for call volume, error count and mean latency."""
    return [
        count(REQUEST_ID).alias("volume"),
        count_if(col("status_code") >= FIRST_ERROR_STATUS).alias("n_errors"),
        avg(parse_gauge("latency_ms")).alias("mean_latency_ms"),
    ]


def route_summary(calls: DataFrame) -> DataFrame:
    """Aggregate volume, errors and mean latency per monitored route, in batch or streaming."""
    return filter_monitored_calls(calls).groupBy("route").agg(*route_aggregates())


def runtime_readings(predictions: DataFrame) -> DataFrame:
    """Return runtime metrics for successful predictions with a valid timestamp.

    CPU and memory are both set to null if either is missing.
    """
    cpu = parse_gauge("cpu_percent")
    memory = parse_gauge("memory_mb")
    return parse_timestamps(filter_successful(predictions)).select(
        "ts",
        REQUEST_ID,
        parse_gauge("inference_ms").alias("inference_ms"),
        when(memory.isNotNull(), cpu).alias("cpu_percent"),
        when(cpu.isNotNull(), memory).alias("memory_mb"),
    )


def compare_latencies(
    timings: DataFrame, engine_col: str, latency_col: str, baseline_engine: str
) -> DataFrame:
    """Compute latency statistics per engine from timings in milliseconds.

    Returns the call count, mean, exact P95 and P99, speed-up over ``baseline_engine`` and calls
    per second.
    """
    latencies = timings.select(
        engine_col, parse_gauge(latency_col).alias("value")
    ).dropna()
    counts = materialize(count_values(latencies, [engine_col]))
    means = counts.groupBy(engine_col).agg(
        F.sum("n").alias("n_calls"),
        (F.sum(col("value") * col("n")) / F.sum("n")).alias("mean_ms"),
    )
    percentiles = exact_quantiles(
        counts, [engine_col], {"p95_ms": 0.95, "p99_ms": 0.99}
    )
    baseline_mean_ms = (
        means.filter(col(engine_col) == baseline_engine).select("mean_ms").scalar()
    )
    return means.join(percentiles, engine_col).withColumns(
        {
            "speedup": try_divide(baseline_mean_ms, col("mean_ms")),
            "per_second": try_divide(lit(1000.0), col("mean_ms")),
        }
    )


def service_overhead() -> Column:
    """Return call latency minus model inference time, in milliseconds."""
    return (parse_gauge("latency_ms") - parse_gauge("inference_ms")).alias(
        "overhead_ms"
    )


def trace_requests(calls: DataFrame, predictions: DataFrame) -> DataFrame:
    """Full outer join the call and prediction logs and classify each scoring request's outcome.

    Deduplication partitions both sides by request ID, so the join needs no extra shuffle and has
    no hot keys.
    """
    requests = filter_monitored_calls(calls, [PREDICT_ROUTE]).select(
        REQUEST_ID, "status_code", "latency_ms"
    )
    results = predictions.select(
        REQUEST_ID, "success", "model_version", "error", "inference_ms"
    )
    requests = deduplicate_requests(requests).withColumn("asked", lit(True))
    results = deduplicate_requests(results).withColumn("answered", lit(True))
    unmatched_call_outcome = when(
        col("status_code") == STATUS_REJECTED, "rejected"
    ).otherwise("call_only")
    outcome = (
        when(col("asked").isNull(), "prediction_only")
        .when(col("answered").isNull(), unmatched_call_outcome)
        .when(col("success"), "scored")
        .otherwise("failed")
    )
    return requests.join(results, REQUEST_ID, "full").select(
        REQUEST_ID,
        outcome.alias("outcome"),
        "status_code",
        "model_version",
        "error",
        service_overhead(),
    )
