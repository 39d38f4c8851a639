"""Vocabulary-based ordinal and one-hot encoding of categorical columns.

A vocabulary is a DataFrame of ``column_name``, ``category`` and ``code``. It is fitted once, stored
as a regular table and reused to encode new data.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit

from riskloom.fields import MISSING_CATEGORY, MISSING_INDICATOR
from riskloom.frames import (
    collect_bounded,
    collect_if_small,
    local_frame,
    melt,
    union_by_name,
)
from riskloom.functions.categories import category_index
from riskloom.functions.names import quoted_col, quoted, make_storage_safe_names
from riskloom.operators.cleaning import fill_categorical_nulls, text_columns
from riskloom.operators.joins import join_many_to_one
from riskloom.operators.ordering import with_row_number

VOCABULARY_SCHEMA = "column_name string, category string, code int"
MAX_INLINE_CATEGORIES = 1_000
MAX_INDICATORS = 20_000

Categories = Mapping[str, Sequence[str]]


def _distinct_categories(
    df: DataFrame, columns: Sequence[str], null_category: str
) -> DataFrame:
    if not columns:
        return local_frame(df.sparkSession, [], VOCABULARY_SCHEMA).drop("code")
    return (
        melt(df, [], columns, "column_name", "category")
        .fillna(null_category)
        .distinct()
    )


def _collect_categories_by_column(
    rows: Iterable[Row], order_by: str
) -> dict[str, list[str]]:
    categories = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        categories[row.column_name].append(row.category)
    return dict(categories)


def fit_vocabulary(
    df: DataFrame,
    columns: Sequence[str],
    null_category: str = MISSING_CATEGORY,
    max_inline: int = MAX_INLINE_CATEGORIES,
) -> DataFrame:
    """Assign zero-based codes to each column's distinct values in Unicode code point order."""
    categories_df = _distinct_categories(df, columns, null_category)
    collected_rows = collect_if_small(categories_df, max_inline)
    if collected_rows is None:
        numbered_df = with_row_number(
            categories_df, ["column_name"], ["category"], "code"
        )
        return numbered_df.withColumn("code", (col("code") - 1).cast("int"))
    rows = [
        (name, category, code)
        for name, categories in _collect_categories_by_column(
            collected_rows, "category"
        ).items()
        for code, category in enumerate(categories)
    ]
    return local_frame(df.sparkSession, rows, VOCABULARY_SCHEMA)


def ordinal_encode(
    df: DataFrame,
    vocabulary_df: DataFrame,
    columns: Sequence[str],
    null_category: str = MISSING_CATEGORY,
    max_inline: int = MAX_INLINE_CATEGORIES,
) -> DataFrame:
    """Replace each category with its code, or with -1 if it is not in the vocabulary.

    Small vocabularies are inlined in the query plan to avoid a shuffle; large ones are joined.
    """
    collected_rows = collect_if_small(vocabulary_df, max_inline)
    if collected_rows is not None:
        categories = _collect_categories_by_column(collected_rows, "code")
        return df.withColumns(
            {
                name: category_index(
                    quoted_col(name), categories.get(name, []), null_category
                )
                for name in columns
            }
        )
    encoded_df = fill_categorical_nulls(df, dict.fromkeys(columns, null_category))
    for name in columns:
        codes_df = vocabulary_df.filter(col("column_name") == name).select(
            col("category").alias(name), col("code").alias("_code")
        )
        encoded_df = join_many_to_one(encoded_df, codes_df, name)
        encoded_df = encoded_df.withColumn(name, coalesce("_code", lit(-1))).drop(
            "_code"
        )
    return encoded_df.select(*map(quoted, df.columns))


def collect_indicator_categories(vocabulary_df: DataFrame) -> Categories:
    """Collect each column's categories in code order.

    The vocabulary must be small because each entry becomes an indicator column.
    """
    return _collect_categories_by_column(
        collect_bounded(vocabulary_df, MAX_INDICATORS, "indicator columns"), "code"
    )


def fit_categories(tables: Mapping[str, DataFrame]) -> dict[str, Categories]:
    """Collect the distinct categories of every string column across all tables in a single job."""
    categories_df = union_by_name(
        _distinct_categories(df, text_columns(df), MISSING_INDICATOR).withColumn(
            "table", lit(name)
        )
        for name, df in tables.items()
    )
    rows = collect_bounded(categories_df, MAX_INDICATORS, "indicator columns")
    return {
        name: _collect_categories_by_column(
            (r for r in rows if r.table == name), "category"
        )
        for name in tables
    }


def one_hot(df: DataFrame, categories: Categories) -> DataFrame:
    """Replace the given columns with 0/1 indicators named ``<column>_<category>``.

    Indicators are appended after the remaining columns. Nulls map to the category ``nan``, and
    unseen values are encoded as all zeros.
    """
    passthrough_cols = [name for name in df.columns if name not in categories]
    categorical_cols = [name for name in df.columns if name in categories]
    indexed_df = df.withColumns(
        {
            name: category_index(quoted_col(name), categories[name], MISSING_INDICATOR)
            for name in categorical_cols
        }
    )
    exprs = [quoted(name) for name in passthrough_cols]
    output_cols = list(passthrough_cols)
    for name in categorical_cols:
        for code, category in enumerate(categories[name]):
            exprs.append(f"CAST({quoted(name)} = {code} AS TINYINT)")
            output_cols.append(f"{name}_{category}")
    return indexed_df.selectExpr(*exprs).toDF(*make_storage_safe_names(output_cols))
