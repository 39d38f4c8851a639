import csv
import json
import math
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType
from riskloom.sources.json_lines import read_log, read_service_log, write_log
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import overwrite_table
from riskloom.sources.workspace import resolve_output_dir, get_shared_dir
from tests.support import assert_same_rows

# Synthetic strings that cover quoting edge cases.
EDGE_CASE_STRINGS = [
    " padded ",
    " ",
    "a,b",
    '"',
    '""',
    'say "hi", then go',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends in a break\n",
    "ends in a return\r",
    "#no comment",
    "\ttab",
    "再见 déjà",
    "XNA",
    " NA",
    "x" * 50_000,
]


def test_read_service_log_normalises_fields_and_captures_corrupt_records(
    spark, tmp_path
):
    # Synthetic log lines.
    line = '{"timestamp": "noon", "status": "busy", "inputs": {"AGE": 40, "rate": 0.1}}'
    corrupt_lines = [line[:-1], line + line, f"[{line}]", "", "7"]
    path = tmp_path / "log.jsonl"
    path.write_text(
        "\n".join(
            [*corrupt_lines, line, '{"ts": "night", "status": 500, "inputs": null}']
        )
    )
    schema = StructType.fromDDL(
        "ts string, status int, inputs struct<age bigint, rate double>"
    )
    assert read_service_log(spark, str(path), schema).collect() == [
        *[(None, None, None, text) for text in corrupt_lines],
        ("noon", None, (40, 0.1), None),
        ("night", 500, None, None),
    ]


def test_write_log_appends_and_preserves_null_fields(spark, frame, out_dir):
    df = frame(
        [("é", math.nan, (None,))], "id string, ms double, inputs struct<x double>"
    )
    assert read_log(spark, out_dir, df.schema).count() == 0
    write_log(df, out_dir)
    write_log(df, out_dir)
    text = "".join(path.read_text("utf-8") for path in Path(out_dir).glob("*.json"))
    expected = {"id": "é", "ms": None, "inputs": {"x": None}}
    assert list(map(json.loads, text.splitlines())) == [expected, expected]


def test_overwrite_table_replaces_existing_rows(frame, out_dir):
    overwrite_table(frame([(1,), (2,)], "id int"), out_dir, "numbers")
    assert overwrite_table(frame([(3,)], "id int"), out_dir, "numbers").collect() == [
        (3,)
    ]


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def table(spark, frame, out_dir):
    initial_df = frame([(1, "a"), (2, "a"), (11, "a")], "id int, state string")
    table = KeyedTable(spark, out_dir, initial_df.schema, ["id"], expr("id DIV 10"))
    table.replace(initial_df)
    return table


def list_parquet_files(table, subdir):
    return sorted(Path(table.path, subdir).rglob("*.parquet"))


def test_upsert_writes_only_delta_rows_and_is_idempotent(table, frame):
    base_files = list_parquet_files(table, "rows")
    updates_df = frame([(2, "b"), (25, "b")], table.schema)
    table.upsert(updates_df)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(table, "deltas")
        )
        == 2
    )
    table.upsert(updates_df)
    table.upsert(updates_df.limit(0))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b"), (11, "a"), (25, "b")]
    assert base_files and list_parquet_files(table, "rows") == base_files


def test_compaction_rewrites_only_affected_partitions(table, frame):
    table, base_files = replace(table, max_deltas=2), list_parquet_files(
        table, "rows/part=1"
    )
    for updates in ([(2, "b"), (25, "b")], [(2, "c")], [(25, "d")]):
        table.upsert(frame(updates, table.schema))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "c"), (11, "a"), (25, "d")]
    assert (
        list_parquet_files(table, "rows/part=1") == base_files
        and len(list_parquet_files(table, "deltas")) == 1
    )


def test_next_upsert_completes_interrupted_compaction(table, frame, monkeypatch):
    original_write = KeyedTable._write
    table = replace(table, max_deltas=1)

    def delete_partition_and_fail(df, target_dir, overwrite):
        if not target_dir.endswith("rows"):
            return original_write(df, target_dir, overwrite)
        for path in Path(target_dir, "part=0").iterdir():
            path.unlink()
        raise ConnectionError

    updates_df = frame([(2, "b")], table.schema)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "_write", staticmethod(delete_partition_and_fail))
        table.upsert(updates_df)
    table.upsert(updates_df)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b"), (11, "a")]


def test_replace_removes_all_existing_rows(table, frame):
    replacement_df = frame([(30, "c")], table.schema)
    table.replace(replacement_df)
    assert_same_rows(table.read(), replacement_df)
