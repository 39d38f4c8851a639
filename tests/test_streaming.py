"""Test each streaming job with two batches of synthetic rows, replaying the last micro-batch once."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from riskloom.fields import APPLICANT_ID
from riskloom.operators.loan_features import build_history_features
from riskloom.session import STATE_STORE_SETTING
from riskloom.sources.schemas import (
    API_CALLS,
    LOAN_TABLES,
    PREDICTION_LOG,
    SCORE_REQUESTS,
)
from riskloom.streaming import label_drift, pairing, repayments, routes, scoring
from riskloom.streaming.io import read_stream
from tests.support import assert_same_rows
from tests.test_requests import BUNDLE, VALID_BODY


class StreamInputDir:
    """A streaming source directory that tests append Parquet files to."""

    def __init__(self, spark, frame, path, schema):
        path.mkdir()
        self.frame = frame
        self.path = str(path)
        self.schema = schema
        self.stream = read_stream(spark, self.path, schema)

    def deliver(self, *records):
        rows = [[record.get(name) for name in self.schema.names] for record in records]
        self.frame(rows, self.schema).coalesce(1).write.mode("append").parquet(
            self.path
        )


@pytest.fixture
def inbox(spark, frame, tmp_path):
    return lambda name, schema: StreamInputDir(spark, frame, tmp_path / name, schema)


@pytest.fixture
def run(out_dir):
    """Return a job runner that processes all available input. ``replay`` reruns the last batch."""

    def run_job(start_query, *inputs, replay=False, **options):
        start_query(
            *inputs, out_dir, trigger={"availableNow": True}, **options
        ).awaitTermination()
        if replay:
            commits_dir = Path(out_dir, "progress", "commits")
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()
            run_job(start_query, *inputs, **options)

    return run_job


def call(request_id, ts, latency_ms=10.0, status_code=200):
    return {
        "request_id": request_id,
        "ts": ts,
        "path": "/predict",
        "status_code": status_code,
        "latency_ms": latency_ms,
    }


def test_route_summary_counts_each_batch_once(spark, inbox, run, out_dir):
    calls = inbox("calls", API_CALLS)
    calls.deliver(call("a", "unreadable"), call("a", "unreadable"))
    run(routes.start_route_summary, calls.stream)
    assert routes.read_route_summary(spark, out_dir).collect() == [
        ("/predict", 2, 0, 10.0)
    ]
    calls.deliver(call("b", None, 40.0, 500))
    run(routes.start_route_summary, calls.stream, replay=True)
    assert routes.read_route_summary(spark, out_dir).collect() == [
        ("/predict", 3, 1, 20.0)
    ]


@pytest.mark.parametrize("max_lateness", [None, "60 days"])
def test_hourly_windows_include_late_calls_and_drop_duplicates(
    spark, inbox, run, out_dir, max_lateness
):
    calls = inbox("calls", API_CALLS)
    first_call = call("a", "2026-03-02T10:59:59Z")
    calls.deliver(first_call, call("b", "2026-04-20T00:00:00Z"))
    run(routes.start_route_hourly, calls.stream, max_lateness=max_lateness)
    calls.deliver(
        first_call, call("late", "2026-03-02T12:00:00+02:00", 30.0, 404), call("c", "")
    )
    run(routes.start_route_hourly, calls.stream, max_lateness=max_lateness, replay=True)
    hourly_rows = (
        routes.route_hours(spark, out_dir).read().orderBy("hour_start").collect()
    )
    assert hourly_rows[0].hour_start.astimezone(UTC) == datetime(
        2026, 3, 2, 10, tzinfo=UTC
    )
    assert [row[2:] for row in hourly_rows] == [(2, 1, 20.0, 30.0), (1, 0, 10.0, 10.0)]


def test_scoring_logs_each_record_exactly_once(spark, inbox, run, out_dir):
    def make_request(request_id, body, channel="api"):
        received_at = datetime(2026, 3, 2, 1, 2, 3, 456789, UTC)
        return {
            "request_id": request_id,
            "received_at": received_at,
            "channel": channel,
            "body": body,
        }

    requests = inbox("requests", SCORE_REQUESTS)
    injection_body = f'{{}}],"items":[{{}},{VALID_BODY}'
    requests.deliver(
        make_request("a", VALID_BODY), make_request("form", VALID_BODY, "form")
    )
    run(scoring.start_scoring, requests.stream, BUNDLE)
    requests.deliver(
        make_request("a", VALID_BODY),
        make_request("b", VALID_BODY),
        make_request("bad", injection_body),
    )
    run(scoring.start_scoring, requests.stream, BUNDLE, replay=True)
    log_rows = scoring.read_prediction_log(spark, out_dir).collect()
    assert sorted(row.request_id for row in log_rows) == ["a", "a", "b"]
    assert {row.ts for row in log_rows} == {"2026-03-02T01:02:03.456789+00:00"}
    rejected_df = spark.read.json(f"{out_dir}/rejected").select("body", "violations")
    assert rejected_df.collect() == [(injection_body, ["body:malformed"])]


def test_streaming_repayment_features_match_batch_features(spark, inbox, run, out_dir):
    def make_payment(applicant_id, day, amount):
        instalment = {"days_instalment": -10.0, "amt_instalment": 100.1}
        return {
            APPLICANT_ID: applicant_id,
            "days_entry_payment": day,
            "amt_payment": amount,
        } | instalment

    payments = inbox("payments", LOAN_TABLES["installments_payments"])
    payments.deliver(
        make_payment(1, -7.0, 90.0),
        make_payment(2, None, None),
        make_payment(None, -1.0, 5.0),
    )
    run(repayments.start_repayment_features, payments.stream)
    payments.deliver(
        make_payment(1, -12.0, 70.0),
        make_payment(3, -9.0, 0.3),
        make_payment(3, -9.0, 0.3),
    )
    run(repayments.start_repayment_features, payments.stream, replay=True)
    stored_df = repayments.repayment_table(spark, out_dir).read()
    batch_df = build_history_features(
        "installments_payments", spark.read.parquet(payments.path)
    )
    assert_same_rows(stored_df, batch_df.select(stored_df.columns))


@pytest.mark.parametrize(
    ("target", "psi"), [(0, pytest.approx(0.415888, abs=1e-6)), (None, None)]
)
def test_daily_label_drift_includes_late_rows(
    spark, frame, inbox, run, out_dir, target, psi
):
    def make_prediction(gender):
        return {
            "request_id": "a",
            "ts": "2026-03-02T00:00:00Z",
            "inputs": {"code_gender": gender},
        }

    schema = "target int, code_gender string, name_education_type string"
    applications_df = frame(
        [(target, gender, None) for gender in ("F", "M", "XNA")], schema
    )
    log = inbox("log", PREDICTION_LOG)
    log.deliver(
        make_prediction("F"),
        make_prediction("M"),
        {"request_id": "b", "ts": "2026-03-09T00:00:00Z"},
    )
    run(label_drift.start_label_drift, log.stream, applications_df)
    log.deliver(*[make_prediction("F")] * 3)
    run(label_drift.start_label_drift, log.stream, applications_df, replay=True)
    gender_drift, _ = sorted(
        label_drift.daily_drift_table(spark, out_dir).read().collect()
    )
    assert gender_drift == (date(2026, 3, 2), "code_gender", 5, psi, psi is not None)


@pytest.mark.parametrize("max_lateness", [None, "2 days"])
def test_stream_stream_join_matches_in_either_arrival_order(
    spark, inbox, run, out_dir, max_lateness
):
    def make_prediction(request_id, ts):
        return {"request_id": request_id, "ts": ts, "inference_ms": 4.0}

    noon = "2026-03-02T12:00:00Z"
    calls = inbox("calls", API_CALLS)
    log = inbox("log", PREDICTION_LOG)
    calls.deliver(call("call first", noon), call("too far", noon), call("alone", noon))
    log.deliver(make_prediction("answer first", "2026-03-02T11:59:00Z"))
    run(pairing.start_pairing, calls.stream, log.stream, max_lateness=max_lateness)
    calls.deliver(call("answer first", noon), call("call first", noon))
    log.deliver(
        make_prediction("call first", noon),
        make_prediction("call first", noon),
        make_prediction("too far", "2026-03-02T12:01:00.000001Z"),
    )
    run(
        pairing.start_pairing,
        calls.stream,
        log.stream,
        max_lateness=max_lateness,
        replay=True,
    )
    pairs_df = pairing.read_pairs(spark, out_dir).select(
        "request_id", "success", "overhead_ms"
    )
    assert sorted(pairs_df.collect()) == [
        ("answer first", False, 6.0),
        ("call first", False, 6.0),
    ]


@pytest.fixture
def no_chosen_state_store(spark):
    original_provider = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.unset(STATE_STORE_SETTING)
    yield
    spark.conf.set(STATE_STORE_SETTING, original_provider)


@pytest.mark.usefixtures("no_chosen_state_store")
def test_pairing_uses_native_operators_and_rocksdb_state_store(spark, inbox, out_dir):
    noon = "2026-03-02T12:00:00Z"
    calls = inbox("calls", API_CALLS)
    log = inbox("log", PREDICTION_LOG)
    calls.deliver(*[call("a", noon), call(None, noon)] * 50)
    log.deliver(*[{"request_id": "a", "ts": noon}, {"ts": noon}] * 50)
    query = pairing.start_pairing(
        calls.stream, log.stream, out_dir, trigger={"availableNow": True}
    )
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert {op.operatorName for op in state_operators} == {
        "dedupe",
        "symmetricHashJoin",
    }
    assert all("rocksdbPutCount" in op.customMetrics for op in state_operators)
    assert spark.conf.get(STATE_STORE_SETTING, None) is None
    pairs = pairing.read_pairs(spark, out_dir).orderBy("request_id").collect()
    assert [row.request_id for row in pairs] == [None, "a"]
