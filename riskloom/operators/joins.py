"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from riskloom.frames import MAX_BROADCAST_ROWS, get_parallelism
from riskloom.functions.names import quoted_col, quoted

HOT_KEY_ROWS = 100_000
_MAX_HOT_KEYS = 1_000
_SALT = "_salt"


def join_many_to_one(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join to a lookup table with unique keys, salting hot keys to mitigate skew.

    Keys with more than ``hot_rows`` rows are salted by input partition ID to preserve their
    distribution, and only their matching lookup rows are replicated. Keys outside the 1,000 most
    frequent each account for under 0.1% of the rows and are joined without salting.
    """
    counts_df = (
        df.groupBy(quoted_col(key).alias("key")).count().filter(col("count") > hot_rows)
    )
    hot_keys = [
        row.key
        for row in counts_df.orderBy(desc("count")).limit(_MAX_HOT_KEYS).collect()
    ]
    if not hot_keys:
        return df.join(lookup_df, key, how)
    n_salts = get_parallelism(df)
    is_hot = quoted_col(key).isNull() | quoted_col(key).isin(
        [k for k in hot_keys if k is not None]
    )
    salted_df = df.withColumn(
        _SALT, when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    max_salt = when(is_hot, n_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [key, _SALT], how).drop(_SALT)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Semi-join to ``keys_df``, which must have one column of at most ``n_keys`` unique keys."""
    (key,) = keys_df.columns
    if n_keys <= MAX_BROADCAST_ROWS:
        matched_df = df.join(broadcast(keys_df), key, "left_semi")
    else:
        matched_df = join_many_to_one(df, keys_df, key, "left_semi")
    return matched_df.select(*map(quoted, df.columns))


def lookup(requests_df: DataFrame, entities_df: DataFrame, key: str) -> DataFrame:
    """Left-join requests to entities. ``found`` distinguishes no match from an all-null match."""
    joined_df = join_many_to_one(
        requests_df, entities_df.withColumn("found", lit(True)), key
    )
    return joined_df.withColumn("found", col("found").isNotNull())


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join using null-safe equality, so that null keys match each other."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
