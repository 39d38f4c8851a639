"""Tests for file-based and incremental jobs, including reruns on the same output directory."""

import json
import math
import re
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom import cli
from riskloom.fields import APPLICANT_ID, FIELD_NAMES
from riskloom.operators.loan_features import MODEL_TABLES
from riskloom.plans import (
    monitoring,
    quality,
    refresh,
    service_logs,
    serving,
    serving_sql,
    shipped,
    shipped_sql,
    snapshots,
    training,
)
from riskloom.sources.tables import read_tables
from tests.support import assert_same_rows, physical_plan, run_sql


def write_lines(path, records):
    path.write_text("".join(json.dumps(record) + "\n" for record in records))
    return str(path)


def test_republishing_overwrites_both_serving_tables(
    spark, medium_data, small_data, out_dir
):
    snapshots.serving_snapshots(spark, medium_data, out_dir)
    published_df = snapshots.serving_snapshots(spark, small_data, out_dir)
    row_counts = dict(published_df.groupBy("dataset").count().collect())
    assert sum(row_counts.values()) <= 200
    for name in ("baseline", "current"):
        df = spark.read.parquet(f"{out_dir}/serving/dataset={name}")
        assert (
            df.columns == [APPLICANT_ID, *FIELD_NAMES]
            and df.count() == row_counts[name]
        )


def test_applicant_lookup_uses_published_baseline(spark, small_data, out_dir):
    snapshots.serving_snapshots(spark, small_data, out_dir)
    lookups_df = serving.lookup_applicants(spark, small_data, snapshot_dir=out_dir)
    assert not [file for file in lookups_df.inputFiles() if "installments" in file]
    assert_same_rows(lookups_df, run_sql(serving_sql.LOOKUPS, small_data))


def test_training_and_evaluation_run_without_history_tables(
    spark, small_data, out_dir, tmp_path
):
    snapshots.serving_snapshots(spark, small_data, out_dir)
    for name in ("applications.parquet", "model_trees.parquet"):
        (tmp_path / name).symlink_to(Path(small_data, name).resolve())
    for job in (
        snapshots.read_model_features,
        training.train_boosted_weighted,
        shipped.evaluate_shipped_model,
        shipped.business_cost_by_segment,
    ):
        assert_same_rows(
            job(spark, str(tmp_path), snapshot_dir=out_dir), job(spark, small_data)
        )


def test_read_model_features_prunes_unused_columns(spark, small_data):
    plan = physical_plan(snapshots.read_model_features(spark, small_data))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sorted(len(scan.split(",")) for scan in scans) == [3, 3, 3, 3, 4, 13]


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, small_data, out_dir
):
    tables = read_tables(spark, small_data, MODEL_TABLES)
    payments_df = tables["installments_payments"]
    is_new = col("sk_id_prev") % 5 == 0
    initial_df = payments_df.where(~is_new)
    incremental_df = payments_df.where(is_new)
    model = shipped.load_shipped_bundle(spark, small_data).model
    score_table = refresh.score_table(spark, out_dir, buckets=4)
    refresh.build_scores(
        score_table, tables | {"installments_payments": initial_df}, model
    )

    expected_sql = f"""
        SELECT sk_id_curr, if(sk_id_curr IN (
            SELECT sk_id_curr FROM installments_payments WHERE sk_id_prev % 5 = 0
        ), 2, 1) AS revision, * EXCLUDE (sk_id_curr, target)
        FROM ({shipped_sql.SCORED_APPLICANTS})"""
    for _ in range(2):
        refresh.refresh_scores(score_table, incremental_df, model, revision=2)
        stored_df = score_table.read().drop("instal_dpd_sum", "instal_dpd_count")
        assert_same_rows(stored_df, run_sql(expected_sql, small_data))
    with pytest.raises(ValueError, match="out of order"):
        refresh.refresh_scores(score_table, incremental_df, model, revision=1)


def test_upsert_deduplicates_requests_across_overlapping_batches(
    spark, tmp_path, out_dir
):
    # Synthetic log records.
    early = {
        "request_id": "a",
        "ts": "2026-03-02T23:30:00-02:00",
        "inference_ms": "4.0",
    }
    late = {
        "request_id": "b",
        "ts": "2026-03-03T10:00:00Z",
        "inference_ms": "?",
        "success": True,
    }
    invalid = {"request_id": "c", "ts": "clock not set", "inference_ms": 9}
    first_path = write_lines(tmp_path / "first.jsonl", [early, early, invalid])
    second_path = write_lines(tmp_path / "second.jsonl", [early, late, invalid])
    files_per_run = []
    for path in (first_path, second_path, second_path):
        daily_df = service_logs.upsert_prediction_batch(spark, path, out_dir)
        files_per_run.append(sorted(Path(out_dir).rglob("*.parquet")))
    assert files_per_run[0] != files_per_run[1] == files_per_run[2]
    assert [row[:5] for row in daily_df.collect()] == [(date(2026, 3, 3), 2, 1, 0, 4.0)]
    quarantined_df = service_logs.invalid_timestamp_table(spark, out_dir).read()
    assert quarantined_df.select("request_id", "ts").collect() == [
        ("c", "clock not set")
    ]


def test_call_log_summary_handles_existing_and_missing_files(spark, tmp_path):
    # Synthetic log records.
    calls = [
        {"request_id": "a", "path": "/predict/", "status_code": 422, "latency_ms": 3.0},
        {"request_id": "b", "path": "/predict", "status_code": None, "is_error": True},
        {"request_id": "c", "path": "/docs", "status_code": 500},
    ]
    summary_df = service_logs.summarize_call_log(
        spark, write_lines(tmp_path / "calls.jsonl", calls)
    )
    assert summary_df.collect() == [("/predict", 2, 1, 3.0)]
    empty_df = service_logs.summarize_call_log(spark, str(tmp_path / "absent.jsonl"))
    assert empty_df.collect() == [] and empty_df.columns == summary_df.columns


def test_monitoring_reads_published_files_without_modifying_them(
    spark, small_data, tmp_path, out_dir
):
    input_dir = tmp_path / "published"
    snapshots.serving_snapshots(spark, small_data, str(input_dir))
    shipped.load_shipped_bundle(spark, small_data).save(spark, str(input_dir))
    # A synthetic log line and a truncated copy of it.
    line = json.dumps({"request_id": "a", "path": "/predict", "status_code": 500})
    (input_dir / "calls.jsonl").write_text(f"{line[:-1]}\n{line}\n")
    original_mtimes = {file: file.stat().st_mtime for file in input_dir.rglob("*")}

    log_paths = str(input_dir / "calls.jsonl"), str(input_dir / "absent.jsonl")
    report = monitoring.run_monitoring(
        spark, str(input_dir), str(input_dir), *log_paths, out_dir
    ).collect()
    metrics = {row[:3]: row.value for row in report}
    assert len(metrics) == len(report) == 3 + 42 + 6 + 4
    assert (
        metrics["routes", "/predict", "n_errors"]
        == metrics["logs", "api_calls", "n_torn"]
        == 1
    )
    assert metrics["routes", "/predict", "mean_latency_ms"] is None
    assert metrics["logs", "prediction_log", "n_loaded"] == 0
    current_scores = (
        run_sql(shipped_sql.CURRENT_DECISIONS, small_data).to_pandas().probability
    )
    assert metrics["scores", "current", "mean_probability"] == pytest.approx(
        current_scores.mean()
    )
    assert {
        file: file.stat().st_mtime for file in input_dir.rglob("*")
    } == original_mtimes
    with pytest.raises(FileNotFoundError, match="no serving table"):
        monitoring.run_monitoring(spark, out_dir, str(input_dir), *log_paths)


def test_profile_table_supports_arbitrary_schemas(frame):
    df = frame(
        [([], 0.5, 1), (None, math.nan, 1)], "tags array<int>, `a.b` float, n int"
    )
    entries = [("odd.csv", "n", "a count"), ("other.csv", "tags", "not this table's")]
    dictionary_df = frame(
        entries, "file_name string, field_name string, description string"
    )
    assert sorted(
        row[1:] for row in quality.profile_table(df, "odd", dictionary_df).collect()
    ) == [
        ("a.b", "other", 50, None, None, None, None, None),
        ("n", "int", 0, 1, ["1"], None, None, "a count"),
        ("tags", "other", 50, None, None, None, None, None),
    ]


def test_cli_passes_options_to_job(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    result_path = tmp_path / "result"
    job_args = ["sampling.stratified_folds", small_data, "folds=3", "seeds=[7]"]
    cli.main([*job_args, "--result", str(result_path)])
    folds = pd.read_parquet(result_path)
    assert set(folds.seed) == {7} and set(folds.fold) == {0, 1, 2}
    with pytest.raises(SystemExit):
        cli.main(["sampling.nothing", small_data])
