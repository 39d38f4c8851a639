"""Skew-resistant row numbers, running totals and exact quantiles over groups of any size.

A window partitioned by a class, a route or a field would sort a third of the table in one task.
These operators range-partition by group and sort order instead, which splits a large group into
moderately sized *slices* (the rows of one group in one partition). Each slice is processed
independently and then offset by the totals of the preceding slices. The number of slices is at
most the number of partitions plus the number of groups.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from riskloom.frames import broadcast_if_small
from riskloom.operators.joins import null_safe_join
from riskloom.sources.workspace import materialize

_PARTITION_ID = "_slice"
_ROW = "_row"
MOVING_BLOCK_ROWS = 65_536


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add their partition ID.

    Range bounds are sampled, so the result must be materialized to keep the IDs stable.
    """
    partitioned = df.repartitionByRange(*by, *order_by)
    return materialize(partitioned.withColumn(_PARTITION_ID, spark_partition_id()))


def _partition_totals(
    partitioned: DataFrame,
    by: Sequence[str],
    sum_cols: Sequence[str],
    first_of: str | None = None,
) -> DataFrame:
    """Compute each slice's subtotal, preceding total and group total for each of ``sum_cols``."""
    group_window = Window.partitionBy(*by).orderBy(_PARTITION_ID)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_value_aggs = [F.min(first_of).alias("_first")] if first_of else []
    subtotals = partitioned.groupBy(*by, _PARTITION_ID).agg(
        *[F.sum(c).alias(f"_own_{c}") for c in sum_cols], *first_value_aggs
    )
    return subtotals.select(
        "*",
        *[
            zeroifnull(F.sum(f"_own_{c}").over(preceding_window)).alias(f"_before_{c}")
            for c in sum_cols
        ],
        *[F.sum(f"_own_{c}").over(full_window).alias(f"total_{c}") for c in sum_cols],
    )


def _partition_window(
    by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*by, _PARTITION_ID).orderBy(*order_by)


def _running_sum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    lead: str | None = None,
) -> DataFrame:
    """Add ``running_<c>`` (including the current row) and ``total_<c>`` for each of ``sum_cols``.

    Rows that tie on ``order_by`` stay in one partition, so pre-aggregate them or add a tiebreaker.
    ``lead`` names an ascending sort column whose next value is added as ``next_<lead>``.
    """
    partitioned = _range_partition(df, by, order_by)
    window = _partition_window(by, order_by)
    totals = _partition_totals(partitioned, by, sum_cols, first_of=lead)
    local_cols = {f"running_{name}": _running_sum(name, window) for name in sum_cols}
    global_cols = [
        (col(f"running_{c}") + col(f"_before_{c}")).alias(f"running_{c}")
        for c in sum_cols
    ]
    if lead:
        next_partition_first = F.lead("_first").over(
            Window.partitionBy(*by).orderBy(_PARTITION_ID)
        )
        totals = totals.withColumn("_next_first", next_partition_first)
        local_cols["_next"] = F.lead(lead).over(window)
        global_cols.append(coalesce("_next", "_next_first").alias(f"next_{lead}"))
    # Hash partitioning would skew the load, giving some tasks several slices and others none.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), _PARTITION_ID
    )
    joined = null_safe_join(
        repartitioned.withColumns(local_cols),
        broadcast_if_small(totals),
        [*by, _PARTITION_ID],
    )
    return joined.select(
        *df.columns, *global_cols, *[f"total_{name}" for name in sum_cols]
    )


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, in one shuffle.

    Ties are broken by source partition ID, so even heavily duplicated rows are spread across
    tasks.
    """
    sort_keys = [*by, *order_by, "_origin"]
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    numbered = materialize(
        partitioned.sortWithinPartitions(*sort_keys).select(
            *df.columns,
            spark_partition_id().alias(_PARTITION_ID),
            monotonically_increasing_id().alias(_ROW),
        )
    )
    with_unit_count = numbered.withColumn("_n", lit(1))
    offsets = _partition_totals(with_unit_count, by, ["_n"], first_of=_ROW).select(
        *by, _PARTITION_ID, (col("_before__n") - col("_first") + 1).alias("_shift")
    )
    joined = null_safe_join(numbered, broadcast_if_small(offsets), [*by, _PARTITION_ID])
    return joined.select(*df.columns, (col(_ROW) + col("_shift")).alias(output_col))


def count_values(
    df: DataFrame, by: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return the row count ``n`` of each distinct ``value`` per group, including null."""
    return df.groupBy(*by, col(value_col).alias("value")).agg(count("*").alias("n"))


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles, one column each, from :func:`count_values` output.

    Only slices containing a target rank are sorted. Groups with no non-null values are omitted.
    """
    non_null_counts = counts.filter(col("value").isNotNull()).select(*by, "value", "n")
    partitioned = _range_partition(non_null_counts, by, ["value"])
    ranks = {
        name: (col("total_n") - 1) * quantile for name, quantile in quantiles.items()
    }

    start_rank = col("_before_n")
    end_rank = col("_before_n") + col("_own_n")
    contains_rank = [
        (start_rank <= ceil(rank)) & (floor(rank) < end_rank) for rank in ranks.values()
    ]
    target_slices = _partition_totals(partitioned, by, ["n"]).filter(
        reduce(or_, contains_rank)
    )
    ranked = null_safe_join(
        partitioned, broadcast_if_small(target_slices), [*by, _PARTITION_ID]
    ).withColumn(
        "_end", start_rank + _running_sum("n", _partition_window(by, ["value"]))
    )

    def interpolate(rank: Column) -> Column:
        low = F.min(when(col("_end") > floor(rank), col("value")))
        high = F.min(when(col("_end") > ceil(rank), col("value")))
        return when(low == high, low).otherwise(
            low + (high - low) * (rank - floor(rank))
        )

    quantile_cols = [interpolate(rank).alias(name) for name, rank in ranks.items()]
    return ranked.groupBy(*by, "total_n").agg(*quantile_cols).drop("total_n")


def moving_average(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    width: int,
    block_rows: int = MOVING_BLOCK_ROWS,
) -> DataFrame:
    """Add the mean of the last ``width`` values to rows numbered by :func:`with_row_number`.

    Rows are partitioned into blocks. The trailing rows of each block are replicated into the next
    so that windows can cross block boundaries.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    block_rows = max(block_rows, width)
    block_id = expr(f"position DIV {block_rows}")
    last_overlap_block_id = expr(f"(position + {width - 1}) DIV {block_rows}")
    trailing_window = (
        Window.partitionBy(*by, "_block").orderBy("position").rowsBetween(1 - width, 0)
    )
    return (
        df.withColumn("_block", explode(sequence(block_id, last_overlap_block_id)))
        .withColumn("moving_average", avg(value_col).over(trailing_window))
        .filter(col("_block") == block_id)
        .drop("_block")
    )
