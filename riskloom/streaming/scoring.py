"""Validate, score and log requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.fields import REQUEST_ID
from riskloom.models.bundle import ModelBundle
from riskloom.serving.requests import (
    API_CHANNEL,
    answer,
    build_audit_records,
    filter_by_channel,
    get_rejected_requests,
)
from riskloom.sources.json_lines import read_log, write_log
from riskloom.sources.schemas import PREDICTION_LOG
from riskloom.streaming.io import start_foreach_batch


def start_scoring(
    requests: DataFrame, bundle: ModelBundle, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each valid JSON request to ``prediction_log`` and each invalid one to ``rejected``.

    Each micro-batch writes to its own partition of each log, so a retry overwrites only that
    batch's records.
    """

    def write_batch(responses: DataFrame, batch_id: int) -> None:
        responses.persist()
        try:
            records = build_audit_records(responses, bundle.version)
            write_log(
                records, f"{out_dir}/prediction_log/batch={batch_id}", "overwrite"
            )
            write_log(
                get_rejected_requests(responses),
                f"{out_dir}/rejected/batch={batch_id}",
                "overwrite",
            )
        finally:
            responses.unpersist()

    api_requests = filter_by_channel(requests, API_CHANNEL).select(
        REQUEST_ID, "received_at", "body"
    )
    return start_foreach_batch(
        answer(api_requests, bundle), write_batch, out_dir, "append", trigger
    )


def read_prediction_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all prediction log records written so far."""
    return read_log(spark, f"{out_dir}/prediction_log", PREDICTION_LOG).drop("batch")
