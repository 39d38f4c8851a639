"""Helpers shared by the tests."""

import math
import os
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.session import build_session


def start_session() -> SparkSession:
    """Start a local session with task retries. A non-UTC time zone exposes time zone bugs."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    spark = build_session("local[*,2]", config)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(name: str) -> str:
    """Return the path to the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        cells = zip(actual.column_names, actual_row, expected_row)
        assert _values_match(actual_row, expected_row), (
            actual_row[:3],
            [cell for cell in cells if not _values_match(*cell[1:])],
        )


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(((score_diffs > 0) + 0.5 * (score_diffs == 0)).mean())


def find_min_cost_threshold(labels, scores) -> tuple[float, float]:
    """Return the minimum-cost threshold and its cost by grid search, taking the lowest on ties."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    grid = np.linspace(0.01, 0.99, 200)
    costs = [
        (10 * (labels * (scores < t)) + (1 - labels) * (scores >= t)).mean()
        for t in grid
    ]
    return float(grid[np.argmin(costs)]), float(min(costs))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = physical_plan(df)
    violations = [
        op for op in ("Cartesian", "NestedLoopJoin", "BatchEvalPython") if op in plan
    ]
    assert not violations, plan


# Non-nullable columns by table. Duplicate rows are only injected into tables without a unique key.
_NON_NULL_COLUMNS = {
    "applications": {"sk_id_curr"},
    "bureau": {"sk_id_bureau"},
    "bureau_balance": {"sk_id_bureau"},
    "previous_application": {"sk_id_prev"},
    "pos_cash_balance": {"sk_id_prev"},
    "installments_payments": {"sk_id_prev"},
    "credit_card_balance": {"sk_id_prev"},
    "column_descriptions": {"file_name", "field_name"},
    "api_calls": {"request_id", "event"},
    "prediction_log": {"request_id", "event"},
    "score_requests": {"request_id", "received_at", "channel"},
    "model_trees": {"tree_id", "nodes"},
}
_UNIQUE_KEY_TABLES = {"applications", "bureau", "previous_application", "model_trees"}


def write_transformed_tables(
    source_dir: str, output_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    """Apply ``transform`` to each table, write the results to ``output_dir`` and return its path."""
    for name in _NON_NULL_COLUMNS:
        table = transform(name, pq.read_table(f"{source_dir}/{name}.parquet"))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def roughen(name: str, table: pa.Table) -> pa.Table:
    """Inject random nulls and NaNs, plus duplicate rows if the table has no unique key."""
    rng = np.random.default_rng(len(name))
    if "request_id" in table.column_names:
        table = table.take(
            np.unique(table["request_id"].to_numpy(), return_index=True)[1]
        )
    for column_index, field in enumerate(table.schema):
        values = table[column_index]
        draws = rng.random(table.num_rows)
        if field.type == pa.float64():
            values = pc.if_else(draws > 0.97, math.nan, values)
        if field.name not in _NON_NULL_COLUMNS[name]:
            values = values.take(pa.array(range(table.num_rows), mask=draws < 0.05))
        table = table.set_column(column_index, field, values)
    if name in _UNIQUE_KEY_TABLES:
        return table
    return pa.concat_tables([table, table.filter(rng.random(table.num_rows) < 0.1)])
