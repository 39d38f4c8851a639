"""DuckDB SQL for request validation, scoring, applicant lookups and what-if scenarios."""

from riskloom.plans.features_sql import EDUCATION_LEVELS, finite
from riskloom.plans.shipped_sql import THRESHOLD, decision, with_tree_score
from riskloom.plans.snapshots_sql import FIELDS, MODEL_FEATURES

# Input position, required flag and validation rule for each model feature.
_VALIDATION_RULES = """
FROM (VALUES
    (1, 'ext_source_2', true, 'unit'),
    (2, 'ext_source_3', false, 'unit'),
    (3, 'ext_source_1', false, 'unit'),
    (4, 'payment_rate', true, 'positive'),
    (5, 'instal_dpd_mean', true, 'unsigned'),
    (6, 'days_employed', false, 'whole'),
    (7, 'instal_amt_payment_sum', true, 'unsigned'),
    (8, 'amt_annuity', true, 'positive'),
    (9, 'pos_cnt_instalment_future_mean', true, 'unsigned'),
    (10, 'code_gender', true, 'label'),
    (11, 'own_car_age', false, 'unsigned'),
    (12, 'name_education_type', true, 'label'),
    (13, 'days_birth', true, 'whole'),
    (14, 'prev_cnt_payment_mean', true, 'unsigned'),
    (15, 'cc_cnt_drawings_atm_current_mean', false, 'unsigned'),
    (16, 'active_days_credit_max', false, 'any'),
    (17, 'amt_goods_price', true, 'positive'),
    (18, 'prev_days_last_due_1st_version_mean', true, 'any'),
    (19, 'pos_sk_dpd_def_mean', true, 'unsigned'),
    (20, 'cc_cnt_drawings_current_var', false, 'unsigned')
) AS rules(place, field, required, rule)"""

_OUT_OF_RANGE = """CASE rule WHEN 'unit' THEN value NOT BETWEEN 0 AND 1
    WHEN 'positive' THEN value <= 0 WHEN 'unsigned' THEN value < 0 END"""
_LABEL_CODE = f"""CASE field WHEN 'code_gender' THEN list_position(['F', 'M'], text) - 1
    ELSE list_position({EDUCATION_LEVELS}, text) END"""


def _deduplicated_requests(channel: str) -> str:
    return f"SELECT DISTINCT ON (request_id) * FROM score_requests WHERE channel = '{channel}'"


def _parse_number(text: str, pattern: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}([eE][+-]?[0-9]+)?')
        THEN {finite(f"try_cast({text} AS DOUBLE)")} END"""


_VALIDATED_BODIES = f"""
WITH body AS (
    SELECT request_id,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
    FROM ({_deduplicated_requests("api")})
), member AS (
    SELECT *, json_extract_string(object, '$.' || field) AS text,
        CASE rule WHEN 'label' THEN {_LABEL_CODE}
            ELSE {_parse_number("text", "-?(0|[1-9][0-9]*)([.][0-9]+)?")} END AS value,
        CASE WHEN object IS NULL THEN 'body:malformed'
            WHEN text IS NULL THEN if(required, field || ':required', NULL)
            WHEN value IS NULL THEN field || if(rule = 'label', ':enum', ':type')
            WHEN rule = 'whole' AND value <> floor(value) THEN field || ':type'
            WHEN rule = 'whole' AND abs(value) >= 2 ** 63 THEN field || ':range'
            WHEN {_OUT_OF_RANGE} THEN field || ':range' END AS violation
    FROM body, ({_VALIDATION_RULES})
)
SELECT request_id, count(violation) = 0 AS is_valid,
    list_sort(list_distinct(list(violation))) AS violations, list(value ORDER BY place) AS numbers
FROM member GROUP BY request_id"""

VIOLATIONS = f"SELECT request_id, is_valid, violations FROM ({_VALIDATED_BODIES})"

SCORED_BODIES = with_tree_score(_VALIDATED_BODIES, "numbers", "exact")

RESPONSES = f"""
SELECT request_id, if(is_valid, 200, 422) AS status_code,
    if(is_valid, round(exact, 4), NULL) AS probability,
    if(is_valid, {decision("exact")}, NULL) AS prediction
FROM ({SCORED_BODIES})"""

LOOKUPS = f"""
SELECT request_id, sk_id_curr, target IS NOT NULL AS found, {FIELDS},
    CASE WHEN code_gender = 0 THEN 'F' WHEN found THEN 'M' END AS gender_label,
    CASE WHEN name_education_type > 0 THEN {EDUCATION_LEVELS}[name_education_type::INTEGER]
        WHEN found THEN 'Higher education' END AS education_label
FROM ({_deduplicated_requests("form")})
LEFT JOIN (FROM ({MODEL_FEATURES}) WHERE target IS NOT NULL) USING (sk_id_curr)"""

_TRIM_PATTERN = r"^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$"

PARSED_EDITS = f"""
WITH edit AS (
    SELECT request_id, (generate_subscripts(edits, 1) - 1)::INTEGER AS position,
        unnest(edits, recursive := true)
    FROM ({_deduplicated_requests("form")})
), parsed AS (
    SELECT *, typed AS text,
        replace(regexp_replace(coalesce(typed, ''), '{_TRIM_PATTERN}', '', 'g'), ',', '.') AS bare,
        {_parse_number("bare", "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")} AS number,
        CASE WHEN rule = 'label' THEN {_LABEL_CODE} WHEN rule = 'whole' THEN trunc(number)
            WHEN rule IS NOT NULL THEN number END AS value
    FROM edit LEFT JOIN ({_VALIDATION_RULES}) USING (field)
)
SELECT request_id, position, field,
    CASE WHEN value IS NOT NULL THEN 'set' WHEN rule <> 'label' AND bare = '' THEN 'cleared'
        ELSE 'bad' END AS outcome,
    value
FROM parsed"""

_SCENARIOS = f"""
WITH edits AS ({PARSED_EDITS}),
last_edit AS (
    SELECT request_id, field, true AS is_edited, value AS typed_value FROM edits
    QUALIFY row_number() OVER (PARTITION BY request_id, field ORDER BY position DESC) = 1
), cell AS (
    SELECT request_id, sk_id_curr, found, place, required, rule, [{FIELDS}][place] AS stored,
        if(is_edited, typed_value, stored) AS value
    FROM (FROM ({LOOKUPS}), ({_VALIDATION_RULES})) LEFT JOIN last_edit USING (request_id, field)
)
SELECT request_id, sk_id_curr,
    CASE WHEN NOT found THEN 'not_found'
        WHEN request_id IN (SELECT request_id FROM edits WHERE outcome = 'bad') THEN 'bad_edit'
        WHEN bool_or((required AND value IS NULL) OR {_OUT_OF_RANGE}) THEN 'rejected'
        ELSE 'scored' END AS outcome,
    list(stored ORDER BY place) AS as_stored, list(value ORDER BY place) AS as_edited
FROM cell GROUP BY request_id, sk_id_curr, found"""

WHAT_IF_SCORES = f"""
SELECT request_id, sk_id_curr, outcome,
    if(outcome <> 'not_found', round(earlier, 4), NULL) AS probability_before,
    if(outcome = 'scored', round(later, 4), NULL) AS probability_after,
    if(outcome = 'scored', (earlier >= {THRESHOLD}) <> (later >= {THRESHOLD}), NULL)
        AS decision_changed
FROM ({with_tree_score(_SCENARIOS, "as_stored", "earlier")})
JOIN (
    SELECT request_id, later FROM ({with_tree_score(_SCENARIOS, "as_edited", "later")})
) USING (request_id)"""
