"""Applicant-level features built from loan applications and six aggregated history tables."""

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide

from riskloom.fields import (
    APPLICANT_ID,
    EDUCATION,
    EDUCATION_CODES,
    FIELD_NAMES,
    GENDER,
    NOT_APPLICABLE_DAYS,
    TARGET,
)
from riskloom.functions.categories import category_index
from riskloom.functions.names import quoted
from riskloom.functions.numeric import finite_or_null, floor_at_zero, nan_to_null, ratio
from riskloom.operators.cleaning import (
    exclude_value,
    feature_columns,
    sanitize_columns,
    text_columns,
    nullify_nonfinite,
    nullify_sentinel,
)
from riskloom.operators.encoding import (
    Categories,
    fit_categories,
    fit_vocabulary,
    ordinal_encode,
)
from riskloom.operators.rollup import Rollup, join_child_rollup, rollup
from riskloom.sources.tables import read_table, overwrite_table
from riskloom.sources.workspace import read_small_file, write_small_file

CREDIT = "sk_id_bureau"
PREVIOUS_LOAN = "sk_id_prev"
INVALID_GENDER = "XNA"
UNKNOWN_EDUCATION = "Unknown"

# Application ratio features, as (numerator, denominator) column pairs.
APPLICATION_RATIOS = {
    "days_employed_perc": ("days_employed", "days_birth"),
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}

# Day columns in previous applications that may contain the "not applicable" sentinel.
PREVIOUS_SENTINEL_DAY_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Aggregation specs for each history table.
BUREAU_BALANCE = Rollup("", {"months_balance": ("min", "max", "size")})
BUREAU = Rollup(
    "buro",
    {
        "days_credit": ("min", "max", "mean", "var"),
        "days_credit_enddate": ("min", "max", "mean"),
        "days_credit_update": ("mean",),
        "credit_day_overdue": ("max", "mean"),
        "amt_credit_max_overdue": ("mean",),
        "amt_credit_sum": ("max", "mean", "sum"),
        "amt_credit_sum_debt": ("max", "mean", "sum"),
        "amt_credit_sum_overdue": ("mean",),
        "amt_credit_sum_limit": ("mean", "sum"),
        "amt_annuity": ("max", "mean"),
        "cnt_credit_prolong": ("sum",),
        "months_balance_min": ("min",),
        "months_balance_max": ("max",),
        "months_balance_size": ("mean", "sum"),
    },
    segment_column="credit_active",
    segments={"active": "Active", "closed": "Closed"},
)
PREVIOUS_APPLICATION = Rollup(
    "prev",
    {
        "amt_annuity": ("min", "max", "mean"),
        "amt_application": ("min", "max", "mean"),
        "amt_credit": ("min", "max", "mean"),
        "app_credit_perc": ("min", "max", "mean", "var"),
        "amt_down_payment": ("min", "max", "mean"),
        "amt_goods_price": ("min", "max", "mean"),
        "hour_appr_process_start": ("min", "max", "mean"),
        "rate_down_payment": ("min", "max", "mean"),
        "days_decision": ("min", "max", "mean"),
        "cnt_payment": ("mean", "sum"),
    },
    segment_column="name_contract_status",
    segments={"approved": "Approved", "refused": "Refused"},
)
POS_CASH = Rollup(
    "pos",
    {
        "months_balance": ("max", "mean", "size"),
        "sk_dpd": ("max", "mean"),
        "sk_dpd_def": ("max", "mean"),
    },
    count=True,
)
INSTALLMENTS = Rollup(
    "instal",
    {
        "num_instalment_version": ("nunique",),
        "dpd": ("max", "mean", "sum"),
        "dbd": ("max", "mean", "sum"),
        "payment_perc": ("max", "mean", "sum", "var"),
        "payment_diff": ("max", "mean", "sum", "var"),
        "amt_instalment": ("max", "mean", "sum"),
        "amt_payment": ("min", "max", "mean", "sum"),
        "days_entry_payment": ("max", "mean", "sum"),
    },
    count=True,
)
CREDIT_CARD = Rollup("cc", defaults=("min", "max", "mean", "sum", "var"), count=True)

ROLLUPS = {
    "bureau": BUREAU,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH,
    "installments_payments": INSTALLMENTS,
    "credit_card_balance": CREDIT_CARD,
}
MODEL_TABLES = ("applications", *ROLLUPS)

Tables = Mapping[str, DataFrame]


def filter_valid_applications(applications_df: DataFrame) -> DataFrame:
    """Drop applications with the invalid gender code, which are excluded from modelling."""
    return exclude_value(applications_df, GENDER, INVALID_GENDER)


def vocabulary_columns(applications_df: DataFrame) -> list[str]:
    """Return the string columns that need a fitted vocabulary. Education uses a fixed order."""
    return [name for name in text_columns(applications_df) if name != EDUCATION]


def fit_application_vocabulary(applications_df: DataFrame) -> DataFrame:
    """Fit a category vocabulary on the valid applications."""
    return fit_vocabulary(
        filter_valid_applications(applications_df), vocabulary_columns(applications_df)
    )


def encode_applications(
    applications_df: DataFrame,
    vocabulary_df: DataFrame,
    ratios: Iterable[str] = APPLICATION_RATIOS,
) -> DataFrame:
    """Encode valid applications and add ``ratios``. Every feature is a finite double or null."""
    valid_df = filter_valid_applications(applications_df)
    valid_df = nullify_sentinel(valid_df, ["days_employed"], NOT_APPLICABLE_DAYS)
    encoded_df = ordinal_encode(
        valid_df, vocabulary_df, vocabulary_columns(valid_df)
    ).withColumn(
        EDUCATION,
        category_index(
            col(EDUCATION), [UNKNOWN_EDUCATION, *EDUCATION_CODES], UNKNOWN_EDUCATION
        ),
    )
    ratio_exprs = {name: try_divide(*APPLICATION_RATIOS[name]) for name in ratios}
    cast_exprs = {
        name: expr(f"double({quoted(name)})") for name in feature_columns(encoded_df)
    }
    return nullify_nonfinite(encoded_df.withColumns(ratio_exprs)).withColumns(
        cast_exprs
    )


def with_payment_behaviour(payments_df: DataFrame) -> DataFrame:
    """Add days past due, days before due, shortfall and paid-to-due ratio for each payment.

    Missing days or amounts produce null, so an unpaid instalment is not treated as paid on time.
    """
    due_day = nan_to_null("days_instalment")
    paid_day = nan_to_null("days_entry_payment")
    due_amount = nan_to_null("amt_instalment")
    paid_amount = nan_to_null("amt_payment")
    return payments_df.withColumns(
        {
            "dpd": floor_at_zero(paid_day - due_day),
            "dbd": floor_at_zero(due_day - paid_day),
            "payment_diff": due_amount - paid_amount,
            "payment_perc": ratio(paid_amount, due_amount),
        }
    )


def _with_application_credit_ratio(previous_df: DataFrame) -> DataFrame:
    application_credit_ratio = ratio(
        finite_or_null(col("amt_application")), col("amt_credit")
    )
    cleaned_df = nullify_sentinel(
        previous_df, PREVIOUS_SENTINEL_DAY_COLUMNS, NOT_APPLICABLE_DAYS
    )
    return cleaned_df.withColumn("app_credit_perc", application_credit_ratio)


def build_history_features(
    table_name: str,
    history_df: DataFrame,
    categories: Categories | None = None,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Aggregate a history table listed in ``ROLLUPS`` to one row per applicant."""
    if table_name == "previous_application":
        history_df = _with_application_credit_ratio(history_df)
    elif table_name == "installments_payments":
        history_df = with_payment_behaviour(history_df)
    return rollup(
        history_df.drop(CREDIT, PREVIOUS_LOAN),
        APPLICANT_ID,
        ROLLUPS[table_name],
        categories,
        only,
    )


def join_bureau_balances(
    bureau_df: DataFrame, balances_df: DataFrame, categories: Categories | None = None
) -> DataFrame:
    """Join each bureau credit to its aggregated monthly balance records."""
    return join_child_rollup(
        bureau_df, rollup(balances_df, CREDIT, BUREAU_BALANCE, categories), CREDIT
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted application vocabulary and history categories for the wide feature table.

    Reusing a saved encoding gives new data the same columns and category codes.
    """

    application_codes: DataFrame
    history_categories: Mapping[str, Categories]

    @classmethod
    def fit(cls, tables: Tables) -> Self:
        """Fit the encoding on the seven loan tables."""
        history_tables = {
            name: df for name, df in tables.items() if name != "applications"
        }
        return cls(
            fit_application_vocabulary(tables["applications"]),
            fit_categories(history_tables),
        )

    def save(self, directory: str) -> None:
        """Save the encoding to a directory."""
        codes_df = overwrite_table(
            self.application_codes, directory, "application_codes"
        )
        content = json.dumps(self.history_categories, indent=2).encode()
        write_small_file(
            codes_df.sparkSession, f"{directory}/history_categories.json", content
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load an encoding written by :meth:`save`."""
        categories = json.loads(
            read_small_file(spark, f"{directory}/history_categories.json")
        )
        return cls(read_table(spark, directory, "application_codes"), categories)


def _feature_struct(features_df: DataFrame) -> Column:
    return expr(f"struct({', '.join(map(quoted, feature_columns(features_df)))})")


def build_wide_features(tables: Tables, encoding: FeatureEncoding) -> DataFrame:
    """Build the full feature table for all valid applicants.

    A history table's features are null for applicants with no rows in it.

    Each history table is aggregated before the join, leaving it partitioned by applicant with one
    row per key. The joins therefore avoid both reshuffling the history data and key skew. Each
    source's features are packed into a struct, which the joins copy whole instead of per column.
    """
    categories = encoding.history_categories
    bureau_df = join_bureau_balances(
        tables["bureau"], tables["bureau_balance"], categories["bureau_balance"]
    )
    applications_df = encode_applications(
        tables["applications"], encoding.application_codes
    )
    wide_df = applications_df.select(
        APPLICANT_ID, TARGET, _feature_struct(applications_df).alias("applications")
    )
    for name in ROLLUPS:
        history_df = bureau_df if name == "bureau" else tables[name]
        features_df = build_history_features(name, history_df, categories[name])
        packed_df = features_df.select(
            APPLICANT_ID, _feature_struct(features_df).alias(name)
        )
        wide_df = wide_df.join(packed_df.hint("merge"), APPLICANT_ID, "left")
    return sanitize_columns(
        wide_df.select(APPLICANT_ID, TARGET, *[f"{name}.*" for name in MODEL_TABLES])
    )


def build_model_features(tables: Tables) -> DataFrame:
    """Return the applicant ID, label and serving features, reading only the required columns."""
    application_cols = [
        name for name in FIELD_NAMES if name in tables["applications"].columns
    ]
    applications_df = tables["applications"].select(
        APPLICANT_ID, TARGET, *application_cols, "amt_credit"
    )
    df = encode_applications(
        applications_df, fit_application_vocabulary(applications_df), ["payment_rate"]
    )
    for name in ROLLUPS:
        df = df.join(
            build_history_features(name, tables[name], only=FIELD_NAMES),
            APPLICANT_ID,
            "left",
        )
    return df.select(APPLICANT_ID, TARGET, *FIELD_NAMES)
