import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from riskloom.frames import broadcast_if_small, collect_bounded, union_by_name
from riskloom.operators.joins import join_many_to_one, lookup, filter_by_keys
from tests.support import assert_same_rows, physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(0, 9000, 1, 8).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    dim_df = spark.range(5, 500).select(
        col("id").alias("key"), (-col("id")).alias("partner")
    )
    salted = join_many_to_one(skewed, dim_df, "key", how, hot_rows=100)
    assert_same_rows(salted, skewed.join(dim_df, "key", how))


def test_hot_key_is_spread_across_partitions(spark, skewed):
    joined = join_many_to_one(skewed, spark.range(10).toDF("key"), "key", hot_rows=100)
    partition_counts = joined.groupBy("key", spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] <= 1500


@pytest.mark.parametrize(("claimed_keys", "is_broadcast"), [(2, True), (10**9, False)])
def test_filter_by_keys_broadcasts_only_small_key_sets(
    frame, skewed, claimed_keys, is_broadcast
):
    filtered = filter_by_keys(skewed, frame([(7,), (4,)], "key bigint"), claimed_keys)
    assert ("Broadcast" in physical_plan(filtered)) == is_broadcast
    assert_same_rows(filtered, skewed.filter("key IN (7, 4)"))


def test_lookup_distinguishes_unmatched_keys_from_null_values(frame):
    entities = frame([(1, 10.0), (2, None)], "id bigint, value double")
    result = lookup(frame([(1,), (2,), (999,), (None,)], "id bigint"), entities, "id")
    expected = {
        (1, 10.0, True),
        (2, None, True),
        (999, None, False),
        (None, None, False),
    }
    assert set(result.collect()) == expected


def test_broadcast_and_collect_respect_row_limits(spark):
    small_df = spark.range(10)
    large_df = spark.range(100)
    assert "Broadcast" in physical_plan(
        large_df.join(broadcast_if_small(small_df, 10), "id")
    )
    assert "Broadcast" not in physical_plan(
        large_df.join(broadcast_if_small(small_df, 9), "id")
    )
    with pytest.raises(ValueError, match="more than 9 things"):
        collect_bounded(small_df, 9, "things")


def test_union_by_name_aligns_columns_and_keeps_duplicates(frame):
    result = union_by_name(
        [frame([(1, 0), (1, 0)], "id int, target int"), frame([(2,)], "id int")]
    )
    assert result.collect() == [(1, 0), (1, 0), (2, None)]
