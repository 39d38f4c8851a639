"""Bucketed group-by for entries too numerous and small to store one per row, such as shingles.

Each task hash-partitions its entries into buckets and emits one row of packed arrays per bucket.
The bucket count scales with the entry count, so bucket size is independent of corpus size. A first
pass counts the entries and finds the hot keys that must be spread across several buckets.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, zeroifnull

from riskloom.frames import get_parallelism
from riskloom.llm.kernels.memory import release_memory
from riskloom.llm.kernels.packing import HotKeys, Layout

BUCKET_ENTRIES = 1_000_000
HOT_KEY_ENTRIES = 1_000
MAX_HOT_KEYS = 200_000
REPEATED_KEYS_FIELD = "repeats array<struct<key: bigint, n: bigint>>"


def packed_schema(layout: Layout) -> str:
    """Return the DDL schema for packed rows with the given layout."""
    return ", ".join(["bucket int", *(f"{name} binary" for name in layout)])


def plan_buckets(batch_stats: DataFrame, count_col: str) -> tuple[int, HotKeys]:
    """Compute the bucket count and hot keys from first-pass corpus statistics.

    ``batch_stats`` has entry counts in ``count_col`` and each batch's repeated keys in ``repeats``.
    A key that is not marked as hot has all its entries in one bucket; results are the same either
    way.
    """
    total_entries = batch_stats.agg(zeroifnull(F.sum(count_col))).first()[0]
    key_counts = (
        batch_stats.select(inline("repeats")).groupBy("key").agg(F.sum("n").alias("n"))
    )
    hot_key_counts = key_counts.filter(col("n") >= HOT_KEY_ENTRIES).orderBy(
        desc("n"), "key"
    )
    table = hot_key_counts.limit(MAX_HOT_KEYS).toArrow()
    hot_keys = HotKeys(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy())
    return (
        max(get_parallelism(batch_stats), math.ceil(total_entries / BUCKET_ENTRIES)),
        hot_keys,
    )


def map_buckets(
    packed: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket's rows, distributing buckets evenly across partitions."""

    def process_bucket(table: pa.Table) -> pa.Table:
        result = func(table)
        release_memory()
        return result

    partitioned = packed.repartitionById(get_parallelism(packed), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(process_bucket, schema)
