"""Numeric expressions that always represent missing values as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, nanvl, nullif, signum, when


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null.

    Sources do this first because Spark sorts NaN above every number and propagates it in sums.
    """
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) < math.inf, value)


def finite_or_null_sql(value: str) -> str:
    """Return :func:`finite_or_null` as SQL, which is faster to build for hundreds of columns."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def sentinel_to_null(value: Column | str, sentinel: float) -> Column:
    """Replace a missing-value sentinel with null."""
    return nullif(value, lit(sentinel))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null for 0/0 and signed infinity for any other x/0.

    Infinity is kept deliberately: it invalidates the group's aggregates instead of silently
    excluding the row from them.
    """
    zero_division_result = when(numerator != 0, signum(numerator) * math.inf)
    return when(denominator == 0, zero_division_result).otherwise(
        numerator / denominator
    )


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def truncate(value: Column) -> Column:
    """Truncate toward zero, keeping the double type to avoid integer overflow."""
    return value - value % 1


def coerce_numeric(value: Column) -> Column:
    """Cast to double, returning null for NaN and unparseable text."""
    return nan_to_null(value.try_cast("double"))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))
