"""Row filters and data cleaning transformations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StringType

from riskloom.fields import APPLICANT_ID, TARGET
from riskloom.frames import FLOAT_TYPES, columns_of_type
from riskloom.functions.names import (
    quoted_col,
    display_name,
    quoted,
    make_storage_safe_names,
)
from riskloom.functions.numeric import finite_or_null_sql, sentinel_to_null


def text_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return columns_of_type(df, StringType)


def feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the applicant ID and the label."""
    return [name for name in df.columns if name not in (APPLICANT_ID, TARGET)]


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return rows with a non-null label."""
    return df.filter(col(TARGET).isNotNull())


def filter_unlabelled(df: DataFrame) -> DataFrame:
    """Return rows with a null label."""
    return df.filter(col(TARGET).isNull())


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where ``column`` equals ``value``. Unlike a ``!=`` filter, this keeps nulls."""
    return df.filter(~quoted_col(column).eqNullSafe(value))


def nullify_sentinel(
    df: DataFrame, columns: Iterable[str], sentinel: float
) -> DataFrame:
    """Replace a sentinel value with null in the given columns."""
    return df.withColumns(
        {name: sentinel_to_null(quoted_col(name), sentinel) for name in columns}
    )


def fill_categorical_nulls(df: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Replace nulls with the placeholder category given for each column."""
    exprs = {
        name: coalesce(quoted_col(name), lit(fill))
        for name, fill in fill_values.items()
    }
    return df.withColumns(exprs)


def nullify_nonfinite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = columns_of_type(df, *FLOAT_TYPES)
    return df.withColumns(
        {name: expr(finite_or_null_sql(quoted(name))) for name in float_cols}
    )


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to unique, storage-safe names."""
    return df.toDF(*make_storage_safe_names(map(display_name, df.columns)))
