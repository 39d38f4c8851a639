"""Shared lending definitions: key columns, labels, model fields and validation rules."""

from collections.abc import Mapping
from dataclasses import dataclass

APPLICANT_ID = "sk_id_curr"
TARGET = "target"
PROBABILITY = "probability"
REQUEST_ID = "request_id"

# Sentinel day offset that means "not applicable" in the source extracts.
NOT_APPLICABLE_DAYS = 365243

# Null category placeholders for codes and segments, indicators, and drift reports, respectively.
MISSING_CATEGORY = "missing"
MISSING_INDICATOR = "nan"
UNKNOWN_LABEL = "Inconnu"

# Prediction labels and misclassification costs.
POSITIVE_LABEL = "Likely to default"
NEGATIVE_LABEL = "Not likely to default"
FALSE_NEGATIVE_COST = 10
FALSE_POSITIVE_COST = 1

# Encodings of the two categorical fields used in model training.
GENDER = "code_gender"
GENDER_CODES = {"F": 0, "M": 1}
EDUCATION = "name_education_type"
EDUCATION_CODES = {
    "Lower secondary": 1,
    "Secondary / secondary special": 2,
    "Incomplete higher": 3,
    "Higher education": 4,
    "Academic degree": 5,
}
MODEL_CODES = {GENDER: GENDER_CODES, EDUCATION: EDUCATION_CODES}

# The online scoring service uses 0-based education codes.
SERVICE_CODES = {
    GENDER: GENDER_CODES,
    EDUCATION: {level: code - 1 for level, code in EDUCATION_CODES.items()},
}


@dataclass(frozen=True)
class ModelField:
    """A model input and its validation rules for scoring requests."""

    name: str
    required: bool = False
    at_least: float | None = None
    above: float | None = None
    at_most: float | None = None
    whole: bool = False
    codes: Mapping[str, int] | None = None


# The served model's inputs, in input order.
MODEL_FIELDS = (
    ModelField("ext_source_2", required=True, at_least=0, at_most=1),
    ModelField("ext_source_3", at_least=0, at_most=1),
    ModelField("ext_source_1", at_least=0, at_most=1),
    ModelField("payment_rate", required=True, above=0),
    ModelField("instal_dpd_mean", required=True, at_least=0),
    ModelField("days_employed", whole=True),
    ModelField("instal_amt_payment_sum", required=True, at_least=0),
    ModelField("amt_annuity", required=True, above=0),
    ModelField("pos_cnt_instalment_future_mean", required=True, at_least=0),
    ModelField(GENDER, required=True, codes=GENDER_CODES),
    ModelField("own_car_age", at_least=0),
    ModelField(EDUCATION, required=True, codes=EDUCATION_CODES),
    ModelField("days_birth", required=True, whole=True),
    ModelField("prev_cnt_payment_mean", required=True, at_least=0),
    ModelField("cc_cnt_drawings_atm_current_mean", at_least=0),
    ModelField("active_days_credit_max"),
    ModelField("amt_goods_price", required=True, above=0),
    ModelField("prev_days_last_due_1st_version_mean", required=True),
    ModelField("pos_sk_dpd_def_mean", required=True, at_least=0),
    ModelField("cc_cnt_drawings_current_var", at_least=0),
)
FIELD_NAMES = tuple(field.name for field in MODEL_FIELDS)
NUMERIC_FIELDS = tuple(field.name for field in MODEL_FIELDS if not field.codes)
CATEGORICAL_FIELDS = tuple(field.name for field in MODEL_FIELDS if field.codes)
