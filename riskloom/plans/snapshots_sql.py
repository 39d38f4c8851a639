"""DuckDB SQL queries that compute the model features for each applicant."""

from riskloom.fields import FIELD_NAMES, NUMERIC_FIELDS
from riskloom.plans.features_sql import APPLICATION_FEATURES, EDUCATION_LEVELS, finite

FIELDS = ", ".join(FIELD_NAMES)

MODEL_FEATURES = f"""
SELECT sk_id_curr, target, {FIELDS}
FROM ({APPLICATION_FEATURES})
LEFT JOIN (
    SELECT sk_id_curr, max({finite("days_credit")}) AS active_days_credit_max
    FROM bureau WHERE credit_active = 'Active' GROUP BY sk_id_curr
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, avg({finite("cnt_payment")}) AS prev_cnt_payment_mean,
        avg(nullif({finite("days_last_due_1st_version")}, 365243))
            AS prev_days_last_due_1st_version_mean
    FROM previous_application GROUP BY sk_id_curr
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, avg({finite("cnt_instalment_future")}) AS pos_cnt_instalment_future_mean,
        avg({finite("sk_dpd_def")}) AS pos_sk_dpd_def_mean
    FROM pos_cash_balance GROUP BY sk_id_curr
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, coalesce(sum({finite("amt_payment")}), 0) AS instal_amt_payment_sum,
        avg(greatest(days_entry_payment - days_instalment, 0))
            FILTER (WHERE isfinite(days_entry_payment - days_instalment)) AS instal_dpd_mean
    FROM installments_payments GROUP BY sk_id_curr
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr,
        avg({finite("cnt_drawings_atm_current")}) AS cc_cnt_drawings_atm_current_mean,
        var_samp({finite("cnt_drawings_current")}) AS cc_cnt_drawings_current_var
    FROM credit_card_balance GROUP BY sk_id_curr
) USING (sk_id_curr)"""

SERVING_SNAPSHOTS = f"""
SELECT sk_id_curr, CASE WHEN target IS NULL THEN 'current' ELSE 'baseline' END AS dataset, {FIELDS}
FROM ({MODEL_FEATURES})"""


def unpivot_numeric_fields(source_query: str, id_columns: str) -> str:
    """Build SQL that unpivots the numeric model fields into ``field`` and ``value`` columns."""
    numeric_exprs = ", ".join(
        f"{finite(f'{name}::DOUBLE')} AS {name}" for name in NUMERIC_FIELDS
    )
    return f"""
    SELECT * FROM (SELECT {id_columns}, {numeric_exprs} FROM ({source_query}))
    UNPIVOT INCLUDE NULLS (value FOR field IN ({", ".join(NUMERIC_FIELDS)}))"""


SNAPSHOT_NUMERIC_VALUES = unpivot_numeric_fields(
    SERVING_SNAPSHOTS, "sk_id_curr, dataset"
)

SNAPSHOT_LABELS = f"""
SELECT * FROM (
    SELECT dataset,
        CASE code_gender WHEN 0 THEN 'F' WHEN 1 THEN 'M' ELSE 'Inconnu' END AS code_gender,
        CASE WHEN name_education_type > 0 THEN {EDUCATION_LEVELS}[name_education_type::INTEGER]
             ELSE 'Inconnu' END AS name_education_type
    FROM ({SERVING_SNAPSHOTS})
) UNPIVOT (value FOR field IN (code_gender, name_education_type))"""
