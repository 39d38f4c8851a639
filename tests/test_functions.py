import math
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskloom.fields import EDUCATION, EDUCATION_CODES, MODEL_FIELDS, SERVICE_CODES
from riskloom.functions.categories import decode_label, encode_label, category_index
from riskloom.functions.names import display_name, sanitize, make_storage_safe_names
from riskloom.functions.numeric import (
    coerce_numeric,
    finite_or_null,
    floor_at_zero,
    ratio,
    truncate,
)
from riskloom.functions.text import (
    normalize_route,
    parse_json_number,
    parse_typed_number,
)
from riskloom.functions.times import (
    format_instant,
    parse_instant,
    utc_date,
    utc_hour,
    utc_week,
)


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column function maps each dictionary key to its value."""

    def assert_mapping(column_fn, data_type, expected):
        input_df = frame([(value,) for value in expected], f"x {data_type}")
        results = [row[0] for row in input_df.select(column_fn(col("x"))).collect()]
        assert dict(zip(expected, results)) == expected

    return assert_mapping


def test_division_by_zero_returns_signed_infinity_or_null(frame):
    pairs = [(1.0, 2.0), (5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 0.0), (1.0, None)]
    quotients = frame(pairs, "a double, b double").select(ratio(col("a"), col("b")))
    assert [row[0] for row in quotients.collect()] == [
        0.5,
        math.inf,
        -math.inf,
        None,
        None,
        None,
    ]


def test_non_finite_values_become_null(check):
    check(
        finite_or_null,
        "double",
        {1.5: 1.5, math.inf: None, -math.inf: None, math.nan: None},
    )


def test_floor_at_zero_preserves_nulls(check):
    check(floor_at_zero, "double", {3.0: 3.0, -2.0: 0.0, None: None})


def test_truncate_rounds_toward_zero_at_any_magnitude(check):
    check(truncate, "double", {2.9: 2.0, -2.9: -2.0, 1e300: 1e300})


def test_unparseable_numbers_become_null(check):
    check(coerce_numeric, "string", {"1.5": 1.5, "NaN": None, "soon": None, "": None})


def test_json_numbers_follow_the_json_grammar(check):
    invalid = [
        "01",
        "1.",
        ".5",
        "+1",
        " 1",
        "1\n",
        "1,5",
        "1e999",
        "NaN",
        "0x10",
        "1d",
        "١",
    ]
    check(
        parse_json_number,
        "string",
        {"-0.5": -0.5, "1E+2": 100.0} | dict.fromkeys(invalid),
    )


def test_typed_numbers_allow_padding_and_a_decimal_comma(check):
    nbsp = "\N{NO-BREAK SPACE}"
    valid = {f"{nbsp}1,5\t": 1.5, ".5": 0.5, "7.": 7.0, "+,5": 0.5, "-2e3 ": -2000.0}
    invalid = [
        "1 000",
        "1,000.5",
        "-",
        ".",
        "5%",
        "1e999",
        "Infinity",
        "1f",
        "١",
        "",
        None,
    ]
    check(parse_typed_number, "string", valid | dict.fromkeys(invalid))


def test_normalize_route_strips_trailing_slashes_and_masks_lookup_ids(check):
    routes = {
        "/lookup/7/": "/lookup/{sk_id}",
        "/lookup/": "/lookup",
        "/predict///": "/predict",
        "/predict/\n": "/predict/\n",
        "//": "/",
        None: None,
    }
    check(normalize_route, "string", routes)


def test_parse_instant_requires_full_timestamp_and_utc_offset(check):
    valid = {
        "2026-03-02T00:00:43.787984+00:00": "2026-03-02T00:00:43.787984+00:00",
        "2026-03-02T00:00:43.5Z": "2026-03-02T00:00:43.500000+00:00",
        "2026-03-01T23:00:00-03:30": "2026-03-02T02:30:00.000000+00:00",
    }
    invalid = [
        "2026-03-02T00:00:43",
        "2026-03-02 00:00:43Z",
        "2026-02-30T00:00:00Z",
        "2026-03-02T24:00:00Z",
        "2026-03-02T00:00:43.1234567Z",
        "2026-03-02",
        "",
    ]
    expected = valid | dict.fromkeys(invalid)
    check(lambda text: format_instant(parse_instant(text)), "string", expected)


def test_calendar_periods_are_in_utc(check):
    monday_in_utc = "2026-03-08T22:45:10-02:00"
    check(
        lambda x: utc_date(parse_instant(x)),
        "string",
        {monday_in_utc: date(2026, 3, 9)},
    )
    weeks = {monday_in_utc: date(2026, 3, 9), "2026-03-08T23:59:59Z": date(2026, 3, 2)}
    check(lambda x: utc_week(parse_instant(x)), "string", weeks)
    hours = {monday_in_utc: "2026-03-09T00:00:00.000000+00:00"}
    check(lambda x: format_instant(utc_hour(parse_instant(x))), "string", hours)


def test_category_index_distinguishes_null_from_unseen_labels(check):
    categories = ["Unknown", *EDUCATION_CODES]
    expected = {None: 0, "Higher education": 4, "higher education": -1}
    check(
        lambda label: category_index(label, categories, "Unknown"), "string", expected
    )


def test_labels_encode_and_decode(check):
    service_codes = {"Higher education": 3.0, "Other": None}
    check(
        lambda label: encode_label(label, SERVICE_CODES[EDUCATION]),
        "string",
        service_codes,
    )
    labels = {4.0: "Higher education", 4.5: "?", None: "?"}
    check(lambda code: decode_label(code, EDUCATION_CODES, "?"), "double", labels)


def test_model_has_twenty_distinct_fields():
    assert len({field.name for field in MODEL_FIELDS}) == 20


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("hello world", "hello_world"),
        ("  two  spaces ", "two_spaces"),
        ("a, b: c/d\\e-f__g", "a_b_c_d_e_f_g"),
        ("Prêt (2.0)+", "Prêt_(2.0)+"),
    ],
)
def test_sanitize_replaces_separators_with_underscores(name, expected):
    assert sanitize(name) == expected


@given(st.lists(st.text("aA2_ -.${", max_size=5)))
def test_storage_safe_names_are_unique_and_display_as_sanitized(names):
    safe_names = make_storage_safe_names(names)
    assert len({name.lower() for name in safe_names}) == len(names)
    assert list(map(display_name, safe_names)) == list(map(sanitize, names))
