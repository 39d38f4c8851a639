"""DuckDB SQL for the scoring service health metrics."""

from riskloom.plans.features_sql import finite

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)

# The ``ts`` string parsed as a UTC timestamp, or null if it is invalid.
PARSED_TIMESTAMP = f"""CASE WHEN regexp_full_match(ts, '{_TIMESTAMP_PATTERN}')
    THEN make_timestamp(epoch_us(try_cast(ts AS TIMESTAMPTZ))) END"""

MONITORED_CALLS = f"""
SELECT request_id, status_code, {finite("latency_ms")} AS latency_ms, {PARSED_TIMESTAMP} AS instant,
    if(rtrim(path, '/') LIKE '/lookup/%', '/lookup/{{sk_id}}', rtrim(path, '/')) AS route
FROM api_calls WHERE route IN ('/lookup/{{sk_id}}', '/model-info', '/predict', '/reference')"""

ROUTE_LATENCY_SERIES = f"""
SELECT route, row_number() OVER (PARTITION BY route ORDER BY instant, request_id) AS position,
    instant AS ts, request_id, latency_ms
FROM ({MONITORED_CALLS}) WHERE instant IS NOT NULL"""

_SUCCESSFUL_PREDICTIONS = f"""
SELECT *, {PARSED_TIMESTAMP} AS instant FROM prediction_log WHERE success AND instant IS NOT NULL"""

RUNTIME_SERIES = f"""
SELECT series, row_number() OVER (PARTITION BY series ORDER BY instant, request_id) AS position,
    instant AS ts, request_id, inference_ms, cpu_percent, memory_mb
FROM (
    SELECT 'inference' AS series, instant, request_id, inference_ms
    FROM ({_SUCCESSFUL_PREDICTIONS}) WHERE isfinite(inference_ms)
    UNION ALL BY NAME
    SELECT 'resources' AS series, instant, request_id, cpu_percent, memory_mb
    FROM ({_SUCCESSFUL_PREDICTIONS}) WHERE isfinite(cpu_percent) AND isfinite(memory_mb)
)"""

RUNTIME_MOVING_AVERAGE = f"""
SELECT metric, position, ts, reading,
    avg(reading) OVER (PARTITION BY metric ORDER BY position ROWS 19 PRECEDING) AS moving_average
FROM ({RUNTIME_SERIES}) UNPIVOT (reading FOR metric IN (inference_ms, cpu_percent, memory_mb))"""

LATENCY_COMPARISON = """
SELECT *,
    max(if(model_version = 'trees_v1', mean_ms, NULL)) OVER () / nullif(mean_ms, 0) AS speedup,
    1000 / nullif(mean_ms, 0) AS per_second
FROM (
    SELECT model_version, count(*) AS n_calls, avg(inference_ms) AS mean_ms,
        quantile_cont(inference_ms, 0.95) AS p95_ms, quantile_cont(inference_ms, 0.99) AS p99_ms
    FROM prediction_log WHERE success AND model_version IS NOT NULL AND isfinite(inference_ms)
    GROUP BY model_version
)"""

REQUEST_TRACE = f"""
SELECT request_id,
    CASE WHEN asked.event IS NULL THEN 'prediction_only'
        WHEN answered.event IS NOT NULL THEN if(success, 'scored', 'failed')
        ELSE if(status_code = 422, 'rejected', 'call_only') END AS outcome,
    status_code, model_version, error, {finite("asked.latency_ms - inference_ms")} AS overhead_ms
FROM (SELECT DISTINCT ON (request_id) * FROM api_calls WHERE rtrim(path, '/') = '/predict') asked
FULL JOIN (SELECT DISTINCT ON (request_id) * FROM prediction_log) answered USING (request_id)"""
