"""Apply and score what-if scenarios in which an analyst overrides an applicant's fields."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    reverse,
    struct,
    transform,
    when,
    zip_with,
)

from riskloom.fields import (
    APPLICANT_ID,
    FIELD_NAMES,
    MODEL_CODES,
    MODEL_FIELDS,
    NUMERIC_FIELDS,
    PROBABILITY,
    ModelField,
)
from riskloom.functions.categories import decode_label, encode_label
from riskloom.functions.numeric import truncate
from riskloom.functions.text import is_blank, parse_typed_number
from riskloom.models.bundle import SERVED_DECIMALS, ModelBundle
from riskloom.operators.joins import lookup
from riskloom.serving.requests import out_of_range

SET, CLEARED, BAD = "set", "cleared", "bad"
SCORED, REJECTED = "scored", "rejected"
_INTEGER_FIELDS = [field.name for field in MODEL_FIELDS if field.whole]


def parse_edit_value(field: Column, raw_value: Column) -> Column:
    """Parse an edit into a number or category code, returning null if it is blank or invalid."""
    number = parse_typed_number(raw_value)
    value = when(field.isin(_INTEGER_FIELDS), truncate(number))
    for name, codes in MODEL_CODES.items():
        value = value.when(field == name, encode_label(raw_value, codes))
    return value.when(field.isin(*NUMERIC_FIELDS), number)


def edit_outcome(field: Column, raw_value: Column, parsed_value: Column) -> Column:
    """Return ``set`` if the edit parsed, ``cleared`` for a blank numeric field, else ``bad``."""
    is_cleared = field.isin(*NUMERIC_FIELDS) & is_blank(raw_value)
    return when(parsed_value.isNotNull(), SET).when(is_cleared, CLEARED).otherwise(BAD)


def apply_edits(df: DataFrame) -> DataFrame:
    """Apply each row's ``edits`` to its model fields and add ``has_bad_edit``.

    Only the latest edit to each field is applied. Derived fields are not recomputed.
    """
    parsed_df = df.withColumn("_edits", reverse("edits")).withColumn(
        "_values",
        transform(
            "_edits", lambda edit: parse_edit_value(edit["field"], edit["typed"])
        ),
    )
    outcomes = zip_with(
        "_edits",
        "_values",
        lambda edit, value: edit_outcome(edit["field"], edit["typed"], value),
    )

    def resolve_value(name: str) -> Column:
        position = array_position("_edits.field", name).cast("int")
        return when(position > 0, element_at("_values", position)).otherwise(col(name))

    updates = {name: resolve_value(name) for name in FIELD_NAMES}
    updates["has_bad_edit"] = coalesce(array_contains(outcomes, BAD), lit(False))
    return parsed_df.withColumns(updates).drop("_edits", "_values")


def _violates_request_rules() -> Column:
    numeric = [field for field in MODEL_FIELDS if not field.codes]
    null_checks = [col(field.name).isNull() for field in numeric if field.required]
    return reduce(
        or_, null_checks + [out_of_range(field, col(field.name)) for field in numeric]
    )


def with_outcome(joined_df: DataFrame) -> DataFrame:
    """Apply edits to forms already joined to their applicants and add an ``outcome`` column.

    In order of precedence, ``outcome`` is ``not_found``, ``bad_edit``, ``rejected`` (the edited
    row fails request validation) or ``scored``.
    """
    outcome = (
        when(~col("found"), "not_found")
        .when(col("has_bad_edit"), "bad_edit")
        .when(_violates_request_rules(), REJECTED)
        .otherwise(SCORED)
    )
    return apply_edits(joined_df).withColumn("outcome", outcome)


def _cast_input(field: ModelField) -> Column:
    value = col(field.name)
    if field.codes:
        return decode_label(value, field.codes).alias(field.name)
    return (value.try_cast("bigint") if field.whole else value).alias(field.name)


def score_forms(
    forms: DataFrame, applicants: DataFrame, bundle: ModelBundle
) -> DataFrame:
    """Add ``outcome`` and ``is_valid`` to each form, plus inputs and predictions for valid ones."""
    is_scored = col("outcome") == SCORED
    return bundle.decide(with_outcome(lookup(forms, applicants, APPLICANT_ID))).select(
        *forms.columns,
        "outcome",
        is_scored.alias("is_valid"),
        when(is_scored, struct(*map(_cast_input, MODEL_FIELDS))).alias("inputs"),
        when(is_scored, F.round(PROBABILITY, SERVED_DECIMALS)).alias(PROBABILITY),
        when(is_scored, col("prediction")).alias("prediction"),
    )


def score_scenarios(
    scenarios: DataFrame, applicants: DataFrame, bundle: ModelBundle
) -> DataFrame:
    """Score each scenario's applicant before and after its edits; see :func:`with_outcome`."""
    scored = bundle.model.score(lookup(scenarios, applicants, APPLICANT_ID), "before")
    rescored = bundle.model.score(with_outcome(scored), "after")
    is_scored = col("outcome") == SCORED
    decision_changed = bundle.flags("before") != bundle.flags("after")
    return rescored.select(
        *[name for name in scenarios.columns if name != "edits"],
        "outcome",
        when(col("found"), F.round("before", SERVED_DECIMALS)).alias(
            "probability_before"
        ),
        when(is_scored, F.round("after", SERVED_DECIMALS)).alias("probability_after"),
        when(is_scored, decision_changed).alias("decision_changed"),
    )
