import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from riskloom.operators.ordering import (
    count_values,
    exact_quantiles,
    moving_average,
    running_totals,
    with_row_number,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def readings(frame):
    """Return skewed data with a hot key, a null key, a single-row group and many tied values."""
    rng = np.random.default_rng(0)
    groups = ["hot"] * 600 + ["warm"] * 90 + [None] * 40 + ["single"]
    rows = [(g, i, float(rng.integers(-50, 50)) / 4) for i, g in enumerate(groups)]
    return frame(rows, "g string, id int, value double").repartition(5)


@pytest.mark.parametrize("by", [["g"], []])
def test_running_totals_match_window_functions(readings, by):
    counts = count_values(readings, by)
    window = Window.partitionBy(*by).orderBy("value")
    expected = counts.select(
        "*",
        F.sum("n").over(window).alias("running_n"),
        lead("value").over(window).alias("next_value"),
        F.sum("n").over(Window.partitionBy(*by)).alias("total_n"),
    )
    assert_same_rows(
        running_totals(counts, by, ["value"], ["n"], lead="value"), expected
    )


def test_row_numbers_match_window_function(readings):
    order = [desc("value"), "id"]
    row_num = row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint")
    assert_same_rows(
        with_row_number(readings, ["g"], order),
        readings.withColumn("position", row_num),
    )


def test_row_numbering_spreads_duplicates_across_partitions(spark):
    duplicates = spark.range(0, 4000, 1, 8).select(
        lit("g").alias("g"), (col("id") * 0).alias("x")
    )
    numbered = with_row_number(duplicates, ["g"], ["x"]).withColumn(
        "task", spark_partition_id()
    )
    rows = numbered.toPandas()
    assert sorted(rows.position) == list(range(1, 4001))
    assert rows.task.value_counts().max() <= 1000


def test_quantiles_interpolate_like_numpy(readings):
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    actual = exact_quantiles(
        count_values(readings, ["g"]), ["g"], probabilities
    ).collect()
    rows = readings.collect()
    assert len(actual) == 4
    for group, *quantiles in actual:
        values = [row.value for row in rows if row.g == group]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_quantile_interpolates_across_partitions(frame):
    values = frame(
        [("g", 1.0), ("g", 3.0), ("g", None), ("empty", None)], "g string, value double"
    )
    medians = exact_quantiles(count_values(values, ["g"]), ["g"], {"median": 0.5})
    assert medians.collect() == [("g", 2.0)]


@pytest.mark.parametrize("width", [1, 5, 20])
def test_moving_average_spans_block_boundaries(readings, width):
    window = Window.partitionBy("g").orderBy("id")
    series = readings.withColumn("position", row_number().over(window))
    mean = avg("value").over(window.rowsBetween(1 - width, 0))
    smoothed = moving_average(series, ["g"], "value", width, block_rows=16)
    assert_same_rows(smoothed, series.withColumn("moving_average", mean))
