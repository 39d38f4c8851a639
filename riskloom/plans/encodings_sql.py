"""DuckDB reference queries for the encoding jobs."""

from riskloom.plans.features_sql import (
    ENCODED_COLUMNS,
    sanitised_name,
    unpivot_text_columns,
)

TEXT_COLUMNS = (
    "name_contract_type, code_gender, flag_own_car, name_income_type, name_education_type, "
    "name_family_status, occupation_type, organization_type"
)

_CODE_PER_COLUMN = ", ".join(
    f"coalesce(max(code) FILTER (WHERE column_name = '{name}'), -1)::INTEGER AS {name}"
    for name in ENCODED_COLUMNS
)

ORDINAL_ENCODING = f"""
WITH cells AS ({unpivot_text_columns("applications", "sk_id_curr, target", TEXT_COLUMNS, "missing")}),
vocabulary AS (
    SELECT column_name, category,
        row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM cells WHERE target IS NOT NULL GROUP BY column_name, category
)
SELECT sk_id_curr, {_CODE_PER_COLUMN}
FROM cells LEFT JOIN vocabulary USING (column_name, category) GROUP BY sk_id_curr"""

ACTIVE_INDICATORS = f"""
WITH cells AS ({unpivot_text_columns("applications", "sk_id_curr, target", TEXT_COLUMNS, "nan")}),
vocabulary AS (
    SELECT DISTINCT column_name, category, {sanitised_name("column_name || '_' || category")} AS name
    FROM cells WHERE target IS NOT NULL
)
SELECT sk_id_curr, (SELECT count(*) FROM vocabulary)::INTEGER AS width,
    coalesce(
        list(name ORDER BY strpos('{TEXT_COLUMNS}', column_name)) FILTER (WHERE name IS NOT NULL),
        []
    ) AS active
FROM cells LEFT JOIN vocabulary USING (column_name, category) GROUP BY sk_id_curr"""
