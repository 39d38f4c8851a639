"""Schemas for the loan extracts and the scoring service's logs and incoming requests."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskloom.fields import MODEL_FIELDS

TEXT, FLAG = StringType(), BooleanType()
NUMBER = DoubleType()
WHOLE = LongType()
INT = IntegerType()


def _build_struct(*groups: tuple[DataType, str]) -> StructType:
    """Build a StructType from (data type, space-separated field names) pairs."""
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


LOAN_TABLES = {
    "applications": _build_struct(
        (WHOLE, "sk_id_curr"),
        (INT, "target"),
        (TEXT, "name_contract_type code_gender flag_own_car name_income_type"),
        (
            TEXT,
            "name_education_type name_family_status occupation_type organization_type",
        ),
        (FLAG, "flag_email"),
        (WHOLE, "flag_mobile"),
        (WHOLE, " ".join(f"flag_document_{number}" for number in range(1, 13))),
        (WHOLE, "cnt_children region_rating days_birth days_employed days_id_publish"),
        (NUMBER, "amt_income_total amt_credit amt_annuity amt_goods_price own_car_age"),
        (NUMBER, "cnt_fam_members living_area ext_source_1 ext_source_2 ext_source_3"),
    ),
    "bureau": _build_struct(
        (WHOLE, "sk_id_bureau sk_id_curr"),
        (TEXT, "credit_active credit_currency credit_type"),
        (
            NUMBER,
            "days_credit days_credit_enddate days_enddate_fact days_credit_update",
        ),
        (
            NUMBER,
            "credit_day_overdue cnt_credit_prolong amt_credit_max_overdue amt_credit_sum",
        ),
        (
            NUMBER,
            "amt_credit_sum_debt amt_credit_sum_limit amt_credit_sum_overdue amt_annuity",
        ),
    ),
    "bureau_balance": _build_struct(
        (WHOLE, "sk_id_bureau"),
        (NUMBER, "months_balance"),
        (TEXT, "status"),
    ),
    "previous_application": _build_struct(
        (WHOLE, "sk_id_prev sk_id_curr"),
        (
            TEXT,
            "name_contract_status name_contract_type name_loan_purpose name_goods_category",
        ),
        (TEXT, "name_client_type code_reject_reason channel_type name_seller_trade"),
        (TEXT, "name_price_band name_repayment_way weekday_appr_process_start"),
        (TEXT, "product_combination"),
        (
            NUMBER,
            "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price",
        ),
        (NUMBER, "rate_down_payment hour_appr_process_start cnt_payment days_decision"),
        (
            NUMBER,
            "days_first_drawing days_first_due days_last_due_1st_version days_last_due",
        ),
        (NUMBER, "days_termination"),
    ),
    "pos_cash_balance": _build_struct(
        (WHOLE, "sk_id_prev sk_id_curr"),
        (TEXT, "name_contract_status"),
        (
            NUMBER,
            "months_balance cnt_instalment cnt_instalment_future sk_dpd sk_dpd_def",
        ),
    ),
    "installments_payments": _build_struct(
        (WHOLE, "sk_id_prev sk_id_curr"),
        (NUMBER, "num_instalment_version num_instalment_number days_instalment"),
        (NUMBER, "days_entry_payment amt_instalment amt_payment"),
    ),
    "credit_card_balance": _build_struct(
        (WHOLE, "sk_id_prev sk_id_curr"),
        (TEXT, "name_contract_status"),
        (
            NUMBER,
            "months_balance amt_balance amt_credit_limit amt_drawings_atm_current",
        ),
        (
            NUMBER,
            "amt_drawings_pos_current amt_drawings_other_current amt_drawings_current",
        ),
        (
            NUMBER,
            "amt_fees amt_payment_least amt_payment_current cnt_drawings_atm_current",
        ),
        (
            NUMBER,
            "cnt_drawings_pos_current cnt_drawings_other_current cnt_drawings_current",
        ),
        (NUMBER, "cnt_instalment_paid sk_dpd sk_dpd_def"),
    ),
}

REQUEST_INPUTS = _build_struct(
    *[(TEXT if f.codes else WHOLE if f.whole else NUMBER, f.name) for f in MODEL_FIELDS]
)

API_CALLS = _build_struct(
    (TEXT, "request_id event ts method path"),
    (INT, "status_code"),
    (NUMBER, "latency_ms"),
    (FLAG, "is_error"),
    (TEXT, "client_host"),
)

PREDICTION_METRICS = (
    "latency_ms",
    "inference_ms",
    "cpu_percent",
    "memory_mb",
    "memory_delta_mb",
)

PREDICTION_LOG = _build_struct(
    (TEXT, "request_id event ts"),
    (REQUEST_INPUTS, "inputs"),
    (NUMBER, "probability"),
    (TEXT, "prediction_label"),
    (NUMBER, " ".join(PREDICTION_METRICS)),
    (TEXT, "model_version"),
    (FLAG, "success"),
    (TEXT, "error"),
)

SCORE_REQUESTS = _build_struct(
    (TEXT, "request_id"),
    (TimestampType(), "received_at"),
    (TEXT, "channel body"),
    (WHOLE, "sk_id_curr"),
    (ArrayType(_build_struct((TEXT, "field typed"))), "edits"),
)
