"""Exact-size random splits, folds and samples that depend only on the seed and the keys.

Each key gets a seeded hash (see :func:`ticket`). Each class is divided into buckets, using the
hashes at given ranks as boundaries. Finding the boundaries takes two aggregations over a few
columns; a row's bucket is then a column expression, so the full table is never sorted or shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    lit,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from riskloom.fields import APPLICANT_ID, TARGET
from riskloom.frames import collect_bounded, local_frame
from riskloom.functions.categories import string_array
from riskloom.operators.ordering import with_row_number

DEFAULT_SEED = 42
SPLIT = "split"
TRAIN = "train"
CALIBRATION = "calibration"
TEST = "test"

MAX_TOP_K_SAMPLE = 10_000
_RANGE_BITS = 12
_MAX_CLASSES = 16


def ticket(salt: str, seed: int, key: str = APPLICANT_ID) -> Column:
    """Return a seeded 64-bit hash of the key, independent across salts and seeds.

    The hash is a permutation of the 64-bit integers, so integer keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), key)


def uniform(salt: str, seed: int, key: str = APPLICANT_ID) -> Column:
    """Return a deterministic pseudo-random value in [0, 1) for each key."""
    return shiftrightunsigned(ticket(salt, seed, key), 11) / float(1 << 53)


def _stratified_bucket_columns(
    df: DataFrame,
    hash_cols: Sequence[Column],
    get_boundary_ranks: Callable[[int], Sequence[int]],
    label: Column,
) -> list[Column]:
    """For each hash column, return an expression for a row's 0-based bucket within its class.

    ``get_boundary_ranks`` maps a class's row count to the 0-based start rank of each bucket after
    the first.
    """
    hashed = df.filter(label.isNotNull()).select(
        label.cast("bigint").alias("label"),
        posexplode(array(*hash_cols)).alias("draw", "ticket"),
    )
    hashed = hashed.withColumn("span", shiftright("ticket", 64 - _RANGE_BITS))
    range_counts = hashed.groupBy("draw", "label", "span").count()
    max_ranges = (len(hash_cols) * _MAX_CLASSES) << _RANGE_BITS
    hash_ranges = defaultdict(list)
    for hash_index, label_value, range_id, size in sorted(
        collect_bounded(range_counts, max_ranges, "class ticket spans")
    ):
        hash_ranges[hash_index, label_value].append((range_id, size))

    boundary_positions = []
    for (hash_index, label_value), class_ranges in hash_ranges.items():
        ranks = get_boundary_ranks(sum(size for _, size in class_ranges))
        start = 0
        for range_id, size in class_ranges:
            boundary_positions += [
                (hash_index, label_value, range_id, r - start + 1)
                for r in ranks
                if 0 <= r - start < size
            ]
            start += size

    range_window = Window.partitionBy("draw", "label", "span").orderBy("ticket")
    schema = "draw int, label bigint, span bigint, place int"
    positions_df = broadcast(local_frame(df.sparkSession, boundary_positions, schema))
    boundaries = (
        hashed.filter(
            col("span").isin([range_id for _, _, range_id, _ in boundary_positions])
        )
        .withColumn("place", row_number().over(range_window))
        .join(positions_df, positions_df.columns)
    )
    bucket_cols = [when(label.isNotNull(), 0)] * len(hash_cols)
    for boundary in sorted(boundaries.collect()):
        bucket_cols[boundary.draw] += (
            (label == boundary.label) & (hash_cols[boundary.draw] >= boundary.ticket)
        ).cast("int")
    return bucket_cols


def with_split(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    test_fraction: float = 0.2,
    calibration_fraction: float = 0.2,
    key: str = APPLICANT_ID,
    label_col: str = TARGET,
) -> DataFrame:
    """Add a stratified train/calibration/test ``split`` column.

    ``test_fraction`` applies to each class and ``calibration_fraction`` to its remaining rows.
    Both counts are rounded to the nearest row. Unlabelled rows get null.
    """
    if not (0 <= test_fraction < 1 and 0 <= calibration_fraction < 1):
        raise ValueError(
            "the test and calibration shares must be at least 0 and below 1"
        )

    def get_boundary_ranks(n_rows: int) -> tuple[int, int]:
        n_test = math.floor(n_rows * test_fraction + 0.5)
        return n_test, n_test + math.floor(
            (n_rows - n_test) * calibration_fraction + 0.5
        )

    (bucket,) = _stratified_bucket_columns(
        df, [ticket("split", seed, key)], get_boundary_ranks, col(label_col)
    )
    return df.withColumn(SPLIT, get(string_array([TEST, CALIBRATION, TRAIN]), bucket))


def in_split(split_name: str) -> Column:
    """Return a predicate matching the rows that :func:`with_split` assigned to the given split."""
    return col(SPLIT) == split_name


def fold_columns(
    df: DataFrame,
    n_folds: int,
    seeds: Sequence[int],
    key: str = APPLICANT_ID,
    label_col: str = TARGET,
) -> list[Column]:
    """Return one column of 0-based stratified fold indices per seed.

    Within a class, fold sizes differ by at most one row.
    """
    if n_folds < 2:
        raise ValueError("at least two folds are needed")

    def get_boundary_ranks(n_rows: int) -> list[int]:
        return [n_rows * fold // n_folds for fold in range(1, n_folds)]

    hash_cols = [ticket("fold", seed, key) for seed in seeds]
    return _stratified_bucket_columns(df, hash_cols, get_boundary_ranks, col(label_col))


def sample_rows(
    df: DataFrame,
    size: int,
    seed: int = DEFAULT_SEED,
    key: str = APPLICANT_ID,
    max_top: int = MAX_TOP_K_SAMPLE,
) -> DataFrame:
    """Sample up to ``size`` rows with the lowest key hashes, numbered by ``draw``.

    Samples of at most ``max_top`` rows use a per-partition top-k. Larger samples filter on a hash
    boundary and use distributed row numbering.
    """
    if size < 0:
        raise ValueError("the sample size cannot be negative")
    order_by = [ticket("sample", seed, key)]
    if size <= max_top:
        top_k = df.orderBy(*order_by).limit(size)
        return top_k.withColumn(
            "draw", row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    (bucket,) = _stratified_bucket_columns(df, order_by, lambda _: [size], lit(0))
    return with_row_number(df.filter(bucket == 0), [], order_by, "draw")
