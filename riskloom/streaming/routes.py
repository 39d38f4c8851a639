"""Streaming traffic metrics per monitored route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.fields import REQUEST_ID
from riskloom.frames import local_frame
from riskloom.functions.times import utc_date, utc_hour
from riskloom.operators.logs import (
    parse_gauge,
    filter_monitored_calls,
    route_aggregates,
    route_summary,
    parse_timestamps,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import API_CALLS
from riskloom.sources.tables import read_table, overwrite_table, table_path
from riskloom.sources.workspace import exists
from riskloom.streaming.io import (
    deduplicate_requests,
    start_foreach_batch,
    start_upserts,
)

_SUMMARY_TABLE = "route_summary"


def start_route_summary(
    calls: DataFrame, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each route's volume, errors and mean latency after every micro-batch."""

    def write_batch(summary: DataFrame, _: int) -> None:
        overwrite_table(summary, out_dir, _SUMMARY_TABLE)

    return start_foreach_batch(
        route_summary(calls), write_batch, out_dir, "complete", trigger
    )


def read_route_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest route summary, or return an empty DataFrame if none has been written."""
    if not exists(spark, table_path(out_dir, _SUMMARY_TABLE)):
        return route_summary(local_frame(spark, [], API_CALLS))
    return read_table(spark, out_dir, _SUMMARY_TABLE)


def route_hours(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the metrics table, keyed by route and UTC hour and partitioned by month."""
    schema = StructType.fromDDL(
        "route string, hour_start timestamp_ltz, volume bigint, n_errors bigint, "
        "mean_latency_ms double, max_latency_ms double"
    )
    month = trunc(utc_date(col("hour_start")), "month")
    return KeyedTable(
        spark, f"{out_dir}/route_hours", schema, ["route", "hour_start"], month
    )


def start_route_hourly(
    calls: DataFrame,
    out_dir: str,
    max_lateness: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Deduplicate calls and upsert hourly route metrics. Late calls update their event-time hour."""
    monitored_calls = parse_timestamps(filter_monitored_calls(calls)).select(
        REQUEST_ID, "ts", "route", "status_code", "latency_ms"
    )
    hourly_metrics = (
        deduplicate_requests(monitored_calls, max_lateness)
        .groupBy("route", utc_hour(col("ts")).alias("hour_start"))
        .agg(
            *route_aggregates(),
            F.max(parse_gauge("latency_ms")).alias("max_latency_ms"),
        )
    )
    return start_upserts(
        hourly_metrics, route_hours(calls.sparkSession, out_dir), out_dir, trigger
    )
