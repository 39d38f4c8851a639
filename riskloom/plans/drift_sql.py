"""DuckDB reference queries for the drift scores."""

from riskloom.fields import FIELD_NAMES
from riskloom.plans.encodings_sql import TEXT_COLUMNS
from riskloom.plans.features_sql import EDUCATION_LEVELS, unpivot_text_columns
from riskloom.plans.service_logs_sql import PARSED_TIMESTAMP
from riskloom.plans.shipped_sql import LOGGED_REQUESTS
from riskloom.plans.snapshots_sql import (
    SNAPSHOT_LABELS,
    SNAPSHOT_NUMERIC_VALUES,
    unpivot_numeric_fields,
)

_SIDE_COUNTS = """count(*) FILTER (WHERE dataset = 'baseline') AS b,
    count(*) FILTER (WHERE dataset = 'current') AS c"""


def _wasserstein(observations_sql: str, by: str) -> str:
    return f"""
    WITH observed AS (FROM ({observations_sql}) WHERE isfinite(value)),
    strip AS (
        SELECT *, coalesce(lead(value) OVER ascending - value, 0) * abs(
            sum(b) OVER ascending / nullif(sum(b) OVER whole, 0)
            - sum(c) OVER ascending / nullif(sum(c) OVER whole, 0)) AS area
        FROM (SELECT {by}, value, {_SIDE_COUNTS} FROM observed GROUP BY ALL)
        WINDOW whole AS (PARTITION BY {by}), ascending AS (PARTITION BY {by} ORDER BY value)
    )
    SELECT {by}, sum(b)::BIGINT AS n_baseline, sum(c)::BIGINT AS n_current, sum(area) AS distance,
        sum(area) / greatest(any_value(spread), 0.001) AS score
    FROM strip LEFT JOIN (
        SELECT {by}, stddev_pop(value) AS spread
        FROM observed WHERE dataset = 'baseline' GROUP BY ALL
    ) USING ({by})
    GROUP BY {by}"""


def _psi_terms(observations_sql: str, by: str) -> str:
    return f"""
    SELECT *, b / nullif(sum(b) OVER whole, 0) AS baseline_share,
        c / nullif(sum(c) OVER whole, 0) AS current_share,
        if(baseline_share = 0, 0.0001, baseline_share) AS expected,
        if(current_share = 0, 0.0001, current_share) AS seen,
        (seen - expected) * ln(seen / expected) AS contribution
    FROM (SELECT {by}, value, {_SIDE_COUNTS} FROM ({observations_sql}) GROUP BY ALL)
    WINDOW whole AS (PARTITION BY {by})"""


def population_stability_index(observations_sql: str, by: str) -> str:
    """Build SQL that computes the PSI per group from rows with ``dataset`` and ``value``."""
    return f"""
    SELECT {by}, sum(c)::BIGINT AS n_current, sum(contribution) AS score
    FROM ({_psi_terms(observations_sql, by)}) GROUP BY {by}"""


def normalised_labels(source_sql: str, id_cols: str) -> str:
    """Build SQL that unpivots categorical fields, mapping invalid values to the unknown label."""
    return f"""
    SELECT * FROM (
        SELECT {id_cols}, if(code_gender IN ('F', 'M'), code_gender, 'Inconnu') AS code_gender,
            if(list_contains({EDUCATION_LEVELS}, name_education_type), name_education_type,
                'Inconnu') AS name_education_type
        FROM ({source_sql})
    ) UNPIVOT (value FOR field IN (code_gender, name_education_type))"""


def _drift_query(
    expected_keys_sql: str, numeric_sql: str, categorical_sql: str, by: str
) -> str:
    return f"""
    SELECT {by},
        if(field IN ('code_gender', 'name_education_type'), 'psi', 'wasserstein') AS method,
        coalesce(n_current, 0) AS n_values, score,
        coalesce(score >= if(method = 'psi', 0.2, 0.1), false) AS drifted
    FROM ({expected_keys_sql}) LEFT JOIN (
        ({_wasserstein(numeric_sql, by)}) UNION ALL BY NAME ({population_stability_index(categorical_sql, by)})
    ) USING ({by})"""


_ALL_FIELDS = f"SELECT unnest({list(FIELD_NAMES)}) AS field"

DRIFT_REPORT = f"""
SELECT field, method, score, drifted, avg(drifted::INTEGER) OVER () AS drift_share,
    drift_share >= 0.5 AS dataset_drift
FROM ({_drift_query(_ALL_FIELDS, SNAPSHOT_NUMERIC_VALUES, SNAPSHOT_LABELS, "field")})"""

_LIVE_INPUTS = f"""
SELECT date_trunc('week', {PARSED_TIMESTAMP})::DATE AS week_start, 'current' AS dataset, unnest(inputs)
FROM ({LOGGED_REQUESTS}) WHERE week_start IS NOT NULL"""
_WEEKS = f"SELECT DISTINCT week_start FROM ({_LIVE_INPUTS})"


def _weekly_observations(baseline_sql: str, live_sql: str) -> str:
    return f"""
    SELECT week_start, dataset, field, value FROM ({baseline_sql}), ({_WEEKS})
    WHERE dataset = 'baseline' UNION ALL ({live_sql})"""


WEEKLY_DRIFT = _drift_query(
    f"FROM ({_WEEKS}), ({_ALL_FIELDS})",
    _weekly_observations(
        SNAPSHOT_NUMERIC_VALUES,
        unpivot_numeric_fields(_LIVE_INPUTS, "week_start, dataset"),
    ),
    _weekly_observations(
        SNAPSHOT_LABELS, normalised_labels(_LIVE_INPUTS, "week_start, dataset")
    ),
    "week_start, field",
)

_APPLICATION_CATEGORIES = f"""
SELECT column_name, category AS value, if(target IS NULL, 'current', 'baseline') AS dataset
FROM ({unpivot_text_columns("applications", "target", TEXT_COLUMNS, "Inconnu")})"""

CATEGORY_STABILITY = f"""
SELECT column_name, value AS category, baseline_share, current_share, contribution,
    sum(contribution) OVER (PARTITION BY column_name) AS psi, psi >= 0.2 AS drifted
FROM ({_psi_terms(_APPLICATION_CATEGORIES, "column_name")}) WHERE contribution IS NOT NULL"""

_PAYMENT_MEASURES = """
FROM (
    SELECT if(days_instalment < -365, 'baseline', 'current') AS dataset, amt_instalment,
        amt_payment, days_entry_payment - days_instalment AS delay
    FROM installments_payments WHERE isfinite(days_instalment)
) UNPIVOT (value FOR measure IN (amt_instalment, amt_payment, delay))"""

PAYMENT_DRIFT = f"""
SELECT measure, coalesce(n_baseline, 0) AS n_baseline, coalesce(n_current, 0) AS n_current,
    distance, score, coalesce(score >= 0.1, false) AS drifted
FROM (SELECT unnest(['amt_instalment', 'amt_payment', 'delay']) AS measure)
LEFT JOIN ({_wasserstein(_PAYMENT_MEASURES, "measure")}) USING (measure)"""
