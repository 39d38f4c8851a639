"""Batch serving jobs for JSON scoring requests, applicant lookups and what-if forms.

Form requests use the baseline that ``serving_snapshots`` published to ``snapshot_dir``.
If ``snapshot_dir`` is omitted, the baseline is computed from the loan tables first. Set
``model_dir`` to use a saved model instead of the tree ensemble in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, when

from riskloom.fields import (
    APPLICANT_ID,
    EDUCATION,
    EDUCATION_CODES,
    FIELD_NAMES,
    GENDER,
    GENDER_CODES,
    PROBABILITY,
    REQUEST_ID,
)
from riskloom.frames import union_by_name
from riskloom.functions.categories import decode_label
from riskloom.functions.times import parse_instant, utc_date
from riskloom.models.bundle import ModelBundle
from riskloom.operators.joins import lookup
from riskloom.operators.logs import deduplicate_requests
from riskloom.plans.shipped import load_shipped_bundle
from riskloom.plans.snapshots import BASELINE, read_populations, read_snapshot
from riskloom.serving.edits import (
    REJECTED,
    SCORED,
    score_forms,
    edit_outcome,
    parse_edit_value,
    score_scenarios,
)
from riskloom.serving.requests import (
    API_CHANNEL,
    FORM_CHANNEL,
    answer,
    build_audit_records,
    filter_by_channel,
    get_rejected_requests,
    validate,
)
from riskloom.sources.daily_log import append_if_absent
from riskloom.sources.json_lines import LOG_OPTIONS
from riskloom.sources.tables import read_table, overwrite_table, table_path
from riskloom.sources.workspace import materialize, resolve_output_dir

# Form defaults, used when a stored code has no matching label.
FORM_DEFAULT_GENDER = "M"
FORM_DEFAULT_EDUCATION = "Higher education"


def _read_requests(
    spark: SparkSession, data_dir: str, channel: str, *columns: str
) -> DataFrame:
    requests = filter_by_channel(read_table(spark, data_dir, "score_requests"), channel)
    return deduplicate_requests(requests.select(REQUEST_ID, *columns))


def _append_unscored_requests(requests: DataFrame, out_dir: str, table: str) -> None:
    received_date = utc_date(col("received_at"))
    append_if_absent(
        requests, table_path(out_dir, table), REQUEST_ID, received_date, "parquet"
    )


def _log_predictions(responses: DataFrame, version: str, out_dir: str) -> None:
    log_path = f"{out_dir}/prediction_log.jsonl"
    received_date = utc_date(parse_instant(col("ts")))
    append_if_absent(
        build_audit_records(responses, version),
        log_path,
        REQUEST_ID,
        received_date,
        "json",
        **LOG_OPTIONS,
    )


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each JSON request's violations and write valid and rejected requests separately."""
    out_dir = resolve_output_dir(spark, out_dir)
    validated = materialize(
        validate(_read_requests(spark, data_dir, API_CHANNEL, "received_at", "body"))
    )
    valid_requests = validated.filter("is_valid").select(
        REQUEST_ID, "received_at", "inputs.*"
    )
    overwrite_table(valid_requests, out_dir, "valid_requests")
    _append_unscored_requests(
        get_rejected_requests(validated), out_dir, "rejected_requests"
    )
    return validated.select(REQUEST_ID, "is_valid", "violations")


def serve_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Validate and score JSON requests; append each to the prediction log or ``rejected_requests``.

    Writes are idempotent: an already stored request gets a response but is not appended again.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    bundle = load_shipped_bundle(spark, data_dir, model_dir)
    requests = _read_requests(spark, data_dir, API_CHANNEL, "received_at", "body")
    responses = materialize(answer(requests, bundle))
    _append_unscored_requests(
        get_rejected_requests(responses), out_dir, "rejected_requests"
    )
    _log_predictions(responses, bundle.version, out_dir)
    return responses.select(REQUEST_ID, "status_code", PROBABILITY, "prediction")


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    snapshot_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Score both JSON and form requests using a saved model and the published baseline.

    Scored requests are appended to the prediction log and all others to ``unscored_requests``.
    Each request is written only once.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    bundle = ModelBundle.load(spark, model_dir)
    api_requests = _read_requests(
        spark, data_dir, API_CHANNEL, "channel", "received_at", "body"
    )
    forms = _read_requests(
        spark, data_dir, FORM_CHANNEL, "channel", "received_at", APPLICANT_ID, "edits"
    )
    outcome = when(col("is_valid"), SCORED).otherwise(REJECTED)
    channel_responses = [
        answer(api_requests, bundle).withColumn("outcome", outcome),
        score_forms(forms, read_snapshot(spark, snapshot_dir, BASELINE), bundle),
    ]
    responses = materialize(union_by_name(channel_responses))
    common_cols = [REQUEST_ID, "channel", "outcome"]
    unscored_cols = [
        *common_cols,
        "received_at",
        "body",
        "violations",
        APPLICANT_ID,
        "edits",
    ]
    _append_unscored_requests(
        responses.filter("NOT is_valid").select(unscored_cols),
        out_dir,
        "unscored_requests",
    )
    _log_predictions(responses, bundle.version, out_dir)
    threshold = lit(bundle.threshold).alias("threshold")
    return responses.select(*common_cols, threshold, PROBABILITY, "prediction")


def lookup_applicants(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Look up each form's applicant in the baseline, adding decoded labels and a ``found`` flag."""
    forms = _read_requests(spark, data_dir, FORM_CHANNEL, APPLICANT_ID)
    gender = decode_label(col(GENDER), GENDER_CODES, FORM_DEFAULT_GENDER)
    education = decode_label(col(EDUCATION), EDUCATION_CODES, FORM_DEFAULT_EDUCATION)
    baseline, _ = read_populations(spark, data_dir, snapshot_dir)
    return lookup(forms, baseline, APPLICANT_ID).select(
        REQUEST_ID,
        APPLICANT_ID,
        "found",
        *FIELD_NAMES,
        when(col("found"), gender).alias("gender_label"),
        when(col("found"), education).alias("education_label"),
    )


def parse_form_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each analyst-entered value and classify it as numeric, blank or invalid."""
    forms = _read_requests(spark, data_dir, FORM_CHANNEL, "edits")
    field = col("edit.field")
    raw_value = col("edit.typed")
    edits = forms.select(REQUEST_ID, posexplode("edits").alias("position", "edit"))
    return edits.withColumn("value", parse_edit_value(field, raw_value)).select(
        REQUEST_ID,
        "position",
        field,
        edit_outcome(field, raw_value, col("value")).alias("outcome"),
        "value",
    )


def what_if_rescoring(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each form's applicant before and after the analyst's edits."""
    forms = _read_requests(spark, data_dir, FORM_CHANNEL, APPLICANT_ID, "edits")
    baseline, _ = read_populations(spark, data_dir, snapshot_dir)
    return score_scenarios(
        forms, baseline, load_shipped_bundle(spark, data_dir, model_dir)
    )
