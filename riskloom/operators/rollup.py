"""Aggregate a one-to-many history table to one row per key.

Overall statistics, per-segment statistics and category shares are computed in one aggregation.
Each has a fixed-size aggregation buffer, so even a hot key with a third of the rows is reduced
map-side and shuffles only one row per task.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, NumericType

from riskloom.fields import MISSING_INDICATOR
from riskloom.frames import broadcast_if_small, columns_of_type, melt
from riskloom.functions.categories import category_index
from riskloom.functions.names import (
    quoted_col,
    display_name,
    as_double_sql,
    make_storage_safe_names,
)
from riskloom.functions.numeric import finite_or_null_sql
from riskloom.operators.encoding import Categories
from riskloom.sources.workspace import materialize

_CATEGORIES_PER_GROUP = 100

# Statistics of a numeric column x. An empty sum is 0. Merging partial variances can introduce
# floating-point error, so the variance is forced to 0 when the minimum equals the maximum.
_MEASURES = {
    "min": "min({x})",
    "max": "max({x})",
    "mean": "avg({x})",
    "sum": "coalesce(sum({x}), 0D)",
    "var": "var_samp({x}) * IF(min({x}) = max({x}), 0D, 1D)",
}
_COUNTS = {"size": "{n}", "count": "count({x})", "nunique": "count(DISTINCT {x})"}

# Statistics of a 0/1 indicator, derived from the count of ones k and the row count n.
_INDICATOR_STATISTICS = {
    "min": "double({k} = {n})",
    "max": "double({k} > 0)",
    "mean": "{k} / {n}",
    "sum": "double({k})",
    "var": "try_divide({k} / {n} * ({n} - {k}), {n} - 1)",
}


@dataclass(frozen=True)
class Rollup:
    """Per-key aggregation spec. Output columns are named ``<prefix>_<column>_<statistic>``.

    ``statistics`` maps columns to any of min, max, mean, sum, var, size (row count), count
    (non-null count) or nunique. Unlisted numeric columns and category indicators use ``defaults``.
    ``segments`` maps an additional prefix to a value of ``segment_column``; the listed statistics
    are also computed over the rows with that value.
    """

    prefix: str
    statistics: Mapping[str, Sequence[str]] = field(default_factory=dict)
    defaults: Sequence[str] = ("mean",)
    segment_column: str | None = None
    segments: Mapping[str, str] = field(default_factory=dict)
    count: bool = False


def _category_count_sql(col_name: str, code: int) -> str:
    """Build SQL that counts the rows with the given category code.

    Avoids ``count_if``, which would first project each of hundreds of conditions into a column.
    """
    return f"count(IF({col_name} = {code}, 1, NULL))"


def _statistic_sql(
    statistic: str, value_sql: str, row_count_sql: str = "count(1)"
) -> str:
    if statistic in _COUNTS:
        return _COUNTS[statistic].format(x=value_sql, n=row_count_sql)
    if statistic not in _MEASURES:
        raise ValueError(
            f"unknown statistic {statistic!r}; choose from {[*_MEASURES, *_COUNTS]}"
        )
    return finite_or_null_sql(_MEASURES[statistic].format(x=value_sql))


def _output_expressions(
    spec: Rollup, numeric_cols: Sequence[str], categories: Categories
) -> Iterator[tuple[str, str]]:
    """Yield the name and SQL expression of each output column.

    Inputs are aliased x0.. (numeric columns), c0.. (category codes) and s (segment code).
    """
    for index, name in enumerate(numeric_cols):
        for statistic in spec.statistics.get(name, spec.defaults):
            sql = _statistic_sql(statistic, f"x{index}")
            yield f"{spec.prefix}_{display_name(name)}_{statistic}", sql
    for index, (name, values) in enumerate(categories.items()):
        for code, value in enumerate(values):
            match_count_sql = _category_count_sql(f"c{index}", code)
            for statistic in spec.defaults:
                sql = _INDICATOR_STATISTICS[statistic].format(
                    k=match_count_sql, n="count(1)"
                )
                yield f"{spec.prefix}_{name}_{value}_{statistic}", sql
    for code, prefix in enumerate(spec.segments):
        row_count_sql = _category_count_sql("s", code)
        for index, name in enumerate(numeric_cols):
            value = f"IF(s = {code}, x{index}, NULL)"
            for statistic in spec.statistics.get(name, ()):
                sql = f"IF({row_count_sql} > 0, {_statistic_sql(statistic, value, row_count_sql)}, NULL)"
                yield f"{prefix}_{name}_{statistic}", sql
    if spec.count:
        yield f"{spec.prefix}_count", "count(1)"


def rollup(
    history: DataFrame,
    key: str,
    spec: Rollup,
    categories: Categories | None = None,
    output_cols: Collection[str] | None = None,
) -> DataFrame:
    """Compute the statistics in ``spec`` for each non-null key, with sanitised column names.

    Statistics ignore null and NaN. Infinite inputs are included, and non-finite results become
    null. String columns are aggregated only for the values listed in ``categories``.
    ``output_cols`` restricts the outputs and prunes the scan to the columns they require.
    """
    available_cols = [
        n for n in columns_of_type(history, NumericType, BooleanType) if n != key
    ]
    if output_cols is None and (
        missing_cols := sorted(set(spec.statistics) - set(available_cols))
    ):
        raise ValueError(f"the history has no numeric columns {missing_cols}")
    numeric_cols = [
        name
        for name in dict.fromkeys([*spec.statistics, *available_cols])
        if name in available_cols
    ]
    categories = {
        name: categories[name] for name in history.columns if name in (categories or {})
    }

    input_cols = [
        expr(f"{as_double_sql(name)} AS x{index}")
        for index, name in enumerate(numeric_cols)
    ]
    for index, (name, values) in enumerate(categories.items()):
        input_cols.append(
            category_index(quoted_col(name), values, MISSING_INDICATOR).alias(
                f"c{index}"
            )
        )
    if spec.segments:
        segment_col = quoted_col(spec.segment_column)
        values = list(spec.segments.values())
        input_cols.append(
            category_index(segment_col, values, MISSING_INDICATOR).alias("s")
        )

    names, expressions = zip(*_output_expressions(spec, numeric_cols, categories))
    agg_exprs = dict(zip(make_storage_safe_names(names), expressions))
    if output_cols is not None:
        agg_exprs = {
            name: sql for name, sql in agg_exprs.items() if name in output_cols
        }
    return (
        history.filter(quoted_col(key).isNotNull())
        .select(quoted_col(key).alias("key"), *input_cols)
        .groupBy("key")
        .agg(
            *[
                expr(f"{sql} AS y{index}")
                for index, sql in enumerate(agg_exprs.values())
            ]
        )
        .toDF(key, *agg_exprs)
    )


def join_child_rollup(
    parents: DataFrame, children: DataFrame, join_key: str
) -> DataFrame:
    """Left join child aggregates to their parents, null if unmatched, and drop the join key."""
    return parents.join(children, join_key, "left").drop(join_key)


def category_shares(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute each observed category's share of a key's rows, per key, column and category."""
    counts = (
        melt(history, [key], columns, "column_name", "category")
        .fillna({"category": MISSING_INDICATOR})
        .groupBy(key, "column_name", "category")
        .count()
    )
    row_counts = history.groupBy(key).agg(F.count("*").alias("n_rows"))
    share = (col("count") / col("n_rows")).alias("share")
    return counts.join(row_counts, key).select(key, "column_name", "category", share)


def _category_counts(history: DataFrame, key: str, category_col: str) -> DataFrame:
    """Materialize the row count ``k`` for each key and ``category``."""
    category = coalesce(quoted_col(category_col), lit(MISSING_INDICATOR)).alias(
        "category"
    )
    return materialize(history.groupBy(key, category).agg(F.count("*").alias("k")))


def _cross_join_categories(keys: DataFrame, counts: DataFrame) -> DataFrame:
    """Cross join ``keys`` with the distinct ``category`` values in ``counts``.

    Categories are hashed into buckets, so a task joins one bucket at a time at any cardinality.
    """
    categories = counts.select("category").distinct()
    n_buckets = categories.count() // _CATEGORIES_PER_GROUP + 1
    bucketed_categories = categories.withColumn(
        "_group", pmod(F.hash("category"), lit(n_buckets))
    )
    replicated_keys = keys.withColumn(
        "_group", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    return replicated_keys.join(broadcast_if_small(bucketed_categories), "_group").drop(
        "_group"
    )


def indicator_statistics(history: DataFrame, key: str, category_col: str) -> DataFrame:
    """Compute min, max, mean, sum and var of the one-hot indicator per key and ``category``.

    The output includes categories that never occur for a given key.
    """
    counts = _category_counts(history, key, category_col)
    row_counts = counts.dropna(subset=key).groupBy(key).agg(F.sum("k").alias("n"))
    dense_counts = _cross_join_categories(row_counts, counts).join(
        counts, [key, "category"], "left"
    )
    statistics = [
        expr(sql.format(k="zeroifnull(k)", n="n")).alias(statistic)
        for statistic, sql in _INDICATOR_STATISTICS.items()
    ]
    return dense_counts.select(key, "category", *statistics)


def mean_child_shares(
    parents: DataFrame, key: str, children: DataFrame, join_key: str, category_col: str
) -> DataFrame:
    """Compute each parent's share of child rows by ``category``, then the unweighted mean per key.

    ``join_key`` must be unique in ``parents``; ``n_parents`` counts the parents that have children.
    """
    counts = _category_counts(children, join_key, category_col)
    parent_window = Window.partitionBy(join_key)
    shares = counts.withColumn("share", col("k") / F.sum("k").over(parent_window))
    keyed_shares = shares.join(parents.select(key, join_key).dropna(), join_key)
    totals = keyed_shares.groupBy(key, "category").agg(F.sum("share").alias("total"))
    parent_counts = keyed_shares.groupBy(key).agg(
        count_distinct(join_key).alias("n_parents")
    )
    dense_totals = _cross_join_categories(parent_counts, counts).join(
        totals, [key, "category"], "left"
    )
    mean_share = (zeroifnull("total") / col("n_parents")).alias("share")
    return dense_totals.select(key, "category", mean_share, "n_parents")
