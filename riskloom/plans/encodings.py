"""Categorical encoders that are fitted on labelled applications and applied to all applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, lit, when, zip_with

from riskloom.fields import APPLICANT_ID, MISSING_INDICATOR
from riskloom.functions.categories import string_array
from riskloom.functions.names import display_name, quoted
from riskloom.operators.cleaning import filter_labelled, text_columns
from riskloom.operators.encoding import (
    fit_vocabulary,
    collect_indicator_categories,
    one_hot,
    ordinal_encode,
)
from riskloom.operators.loan_features import vocabulary_columns
from riskloom.sources.tables import read_table, overwrite_table
from riskloom.sources.workspace import resolve_output_dir


def ordinal_encode_fitted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary, then ordinal-encode all applications; unseen values become -1."""
    applications = read_table(spark, data_dir, "applications")
    columns = vocabulary_columns(applications)
    fitted = fit_vocabulary(filter_labelled(applications), columns)
    vocabulary = overwrite_table(
        fitted, resolve_output_dir(spark, out_dir), "ordinal_vocabulary"
    )
    return ordinal_encode(
        applications.select(APPLICANT_ID, *columns), vocabulary, columns
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the applications with a fitted vocabulary and write the result.

    Returns the number of indicator columns and the names of the active ones for each application.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    applications = read_table(spark, data_dir, "applications")
    fitted = fit_vocabulary(
        filter_labelled(applications), text_columns(applications), MISSING_INDICATOR
    )
    categories = collect_indicator_categories(
        overwrite_table(fitted, out_dir, "indicator_vocabulary")
    )
    encoded = overwrite_table(
        one_hot(applications, categories), out_dir, "applications_one_hot"
    )

    indicators = encoded.columns[len(applications.columns) - len(categories) :]
    flags = array(*map(quoted, indicators))
    names = string_array(map(display_name, indicators))
    active = array_compact(
        zip_with(flags, names, lambda flag, name: when(flag == 1, name))
    )
    return encoded.select(
        APPLICANT_ID, lit(len(indicators)).alias("width"), active.alias("active")
    )
