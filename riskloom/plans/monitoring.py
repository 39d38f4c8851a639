"""All monitoring in one run, from published files alone."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from riskloom.concurrency import map_concurrently
from riskloom.fields import PROBABILITY
from riskloom.frames import local_frame, melt, union_by_name
from riskloom.models.bundle import ModelBundle
from riskloom.operators.logs import route_summary
from riskloom.plans import service_logs
from riskloom.plans.drift import drift_report
from riskloom.plans.quality import dataset_summary
from riskloom.plans.snapshots import read_snapshots
from riskloom.sources.tables import read_table, overwrite_table
from riskloom.sources.workspace import resolve_output_dir


def _unpivot_metrics(
    section: str, report: DataFrame, subject: Column, *metrics: str
) -> DataFrame:
    numbers = [col(metric).cast("double") for metric in metrics]
    wide = report.select(
        lit(section).alias("section"), subject.alias("subject"), *numbers
    )
    return melt(wide, ["section", "subject"], metrics, "metric")


def _line_counts(lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("log_name").agg(
        *[
            count_if(col("outcome") == kind).alias(f"n_{kind}")
            for kind in ("loaded", "torn")
        ]
    )
    logs = local_frame(lines.sparkSession, zip(service_logs.LOGS), "log_name string")
    return logs.join(counts, "log_name", "left").fillna(0)


def run_monitoring(
    spark: SparkSession,
    snapshot_dir: str,
    model_dir: str,
    call_log: str,
    prediction_log: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Report service health, inference cost, drift and scores as one row per figure.

    The serving tables, the model and the two logs are only read; a log may be absent. ``out_dir``
    gets the figures, the drift report, the dataset summary, the latency and runtime series and the
    typed logs, in place of those of an earlier run.
    """
    populations = read_snapshots(spark, snapshot_dir)
    bundle = ModelBundle.load(spark, model_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    lines = service_logs.ingest_service_logs(spark, call_log, prediction_log, out_dir)

    def store_series(job) -> DataFrame:
        return overwrite_table(job(spark, out_dir), out_dir, job.__name__)

    reports = [
        partial(drift_report, spark, snapshot_dir, out_dir),
        partial(service_logs.latency_comparison, spark, out_dir),
        partial(dataset_summary, spark, snapshot_dir, out_dir),
        partial(store_series, service_logs.route_latency_series),
        partial(store_series, service_logs.runtime_series),
    ]
    drift, inference, *_ = map_concurrently(spark, lambda report: report(), reports)
    routes = route_summary(read_table(spark, out_dir, "api_calls"))
    scores = (
        bundle.model.score(populations)
        .groupBy("dataset")
        .agg(
            count("*").alias("n_rows"),
            avg(PROBABILITY).alias("mean_probability"),
            avg(bundle.flags().cast("double")).alias("flagged_share"),
        )
    )
    timings = "n_calls", "mean_ms", "p95_ms", "p99_ms"
    sections = [
        _unpivot_metrics(
            "routes", routes, col("route"), "volume", "n_errors", "mean_latency_ms"
        ),
        _unpivot_metrics("inference", inference, col("model_version"), *timings),
        _unpivot_metrics("drift", drift, col("field"), "score", "drifted"),
        _unpivot_metrics(
            "drift", drift, lit("all"), "drift_share", "dataset_drift"
        ).distinct(),
        _unpivot_metrics(
            "scores",
            scores,
            col("dataset"),
            "n_rows",
            "mean_probability",
            "flagged_share",
        ),
        _unpivot_metrics(
            "logs", _line_counts(lines), col("log_name"), "n_loaded", "n_torn"
        ),
    ]
    return overwrite_table(union_by_name(sections), out_dir, "monitoring_figures")
