"""Validate and score raw requests and build their audit records.

All transformations are stateless projections shared by the batch and streaming jobs.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    rint,
    size,
    struct,
    transform,
    when,
)

from riskloom.fields import (
    FIELD_NAMES,
    MODEL_CODES,
    MODEL_FIELDS,
    NUMERIC_FIELDS,
    PROBABILITY,
    REQUEST_ID,
    ModelField,
)
from riskloom.functions.categories import encode_label
from riskloom.functions.json_text import parse_json_object
from riskloom.functions.names import sql_array
from riskloom.functions.numeric import coerce_numeric
from riskloom.functions.text import parse_json_number
from riskloom.functions.times import format_instant
from riskloom.models.bundle import SERVED_DECIMALS, ModelBundle
from riskloom.operators.logs import STATUS_OK, STATUS_REJECTED
from riskloom.sources.schemas import PREDICTION_LOG

API_CHANNEL, FORM_CHANNEL = "api", "form"
MALFORMED_BODY = "body:malformed"


def filter_by_channel(requests: DataFrame, channel: str) -> DataFrame:
    """Return the requests received through the given channel."""
    return requests.filter(col("channel") == channel)


def out_of_range(field: ModelField, value: Column) -> Column:
    """Check whether a value is outside the field's bounds. Never true for null values."""
    conditions = [lit(False)]
    if field.at_least is not None:
        conditions.append(value < field.at_least)
    if field.above is not None:
        conditions.append(value <= field.above)
    if field.at_most is not None:
        conditions.append(value > field.at_most)
    return reduce(or_, conditions)


def _numeric_value(field: ModelField) -> Column:
    return get("_numbers", NUMERIC_FIELDS.index(field.name))


def _integer_value(field: ModelField) -> Column:
    """Return the submitted value as a bigint, or null if it overflows 64 bits."""
    raw_value = col(f"_texts.{field.name}")
    number = _numeric_value(field)
    in_range_value = when(F.abs(number) < 2.0**63, number)
    return coalesce(raw_value.try_cast("bigint"), in_range_value.cast("bigint"))


def _violation(field: ModelField) -> Column:
    raw_value = col(f"_texts.{field.name}")
    violation = when(
        raw_value.isNull(), f"{field.name}:required" if field.required else None
    )
    if field.codes:
        return violation.when(~raw_value.isin(*field.codes), f"{field.name}:enum")
    number = _numeric_value(field)
    type_error = number.isNull()
    range_error = out_of_range(field, number)
    if field.whole:
        type_error |= rint(number) != number
        range_error |= _integer_value(field).isNull()
    return violation.when(type_error, f"{field.name}:type").when(
        range_error, f"{field.name}:range"
    )


def _typed_input(field: ModelField) -> Column:
    if field.codes:
        return col(f"_texts.{field.name}").alias(field.name)
    return (_integer_value(field) if field.whole else _numeric_value(field)).alias(
        field.name
    )


def validate(requests: DataFrame) -> DataFrame:
    """Validate each JSON ``body`` against the model fields. Invalid input never fails the job.

    Adds ``is_valid`` and ``violations``, a sorted array with at most one ``<field>:<rule>`` string
    per field. For valid requests, ``body`` is set to null and ``inputs`` holds the typed struct.
    """
    numeric_strings = sql_array((f"_texts.{name}" for name in NUMERIC_FIELDS), "string")
    sorted_fields = sorted(MODEL_FIELDS, key=lambda field: f"{field.name}:")
    violations = when(col("_texts").isNull(), array(lit(MALFORMED_BODY))).otherwise(
        array_compact(array(*map(_violation, sorted_fields)))
    )
    is_valid = size("violations") == 0
    return (
        requests.withColumn("_texts", parse_json_object(col("body"), FIELD_NAMES))
        .withColumn("_numbers", transform(numeric_strings, parse_json_number))
        .withColumn("violations", violations)
        .select(
            *[name for name in requests.columns if name != "body"],
            when(~is_valid, col("body")).alias("body"),
            is_valid.alias("is_valid"),
            "violations",
            when(is_valid, struct(*map(_typed_input, MODEL_FIELDS))).alias("inputs"),
        )
    )


def with_model_fields(
    df: DataFrame, codes: Mapping[str, Mapping[str, int]] = MODEL_CODES
) -> DataFrame:
    """Flatten the ``inputs`` struct to one double column per field. Unknown labels become null."""

    def encode_field(name: str) -> Column:
        value = col(f"inputs.{name}")
        return (
            encode_label(value, codes[name]) if name in codes else coerce_numeric(value)
        )

    return df.withColumns({name: encode_field(name) for name in FIELD_NAMES})


def answer(requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Validate and score, adding ``status_code``, a rounded ``probability`` and ``prediction``."""
    if missing_fields := [
        name for name in bundle.model.fields if name not in FIELD_NAMES
    ]:
        raise ValueError(
            f"the model needs fields that requests do not carry: {missing_fields}"
        )
    validated = validate(requests)
    is_valid = col("is_valid")
    return bundle.decide(with_model_fields(validated)).select(
        *validated.columns,
        when(is_valid, STATUS_OK).otherwise(STATUS_REJECTED).alias("status_code"),
        when(is_valid, F.round(PROBABILITY, SERVED_DECIMALS)).alias(PROBABILITY),
        when(is_valid, col("prediction")).alias("prediction"),
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return invalid requests with the raw body and violations needed to correct them."""
    return validated.filter(~col("is_valid")).select(
        REQUEST_ID, "received_at", "body", "violations"
    )


def build_audit_records(responses: DataFrame, model_version: str) -> DataFrame:
    """Build one prediction log record per valid request.

    The ID and timestamp come from the request, so retries produce identical records. Serving
    process metrics do not apply here and are left null.
    """
    populated_cols = {
        REQUEST_ID: col(REQUEST_ID),
        "event": lit("prediction"),
        "ts": format_instant(col("received_at")),
        "inputs": col("inputs"),
        PROBABILITY: col(PROBABILITY),
        "prediction_label": col("prediction"),
        "model_version": lit(model_version),
        "success": lit(True),
    }
    columns = [
        populated_cols.get(field.name, lit(None).cast(field.dataType)).alias(field.name)
        for field in PREDICTION_LOG
    ]
    return responses.filter("is_valid").select(*columns)
