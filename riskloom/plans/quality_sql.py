"""DuckDB reference queries for the data quality reports and distributions."""

from riskloom.plans.snapshots_sql import SNAPSHOT_LABELS, SNAPSHOT_NUMERIC_VALUES

PAYMENT_OUTLIERS = """
WITH amounts AS (
    SELECT column_name, sk_id_prev, sk_id_curr, amount
    FROM installments_payments UNPIVOT (amount FOR column_name IN (amt_instalment, amt_payment))
    WHERE NOT isnan(amount)
)
SELECT amounts.*, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM amounts JOIN (
    SELECT column_name, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
    FROM amounts GROUP BY column_name
) USING (column_name)
WHERE amount < lower_fence OR amount > upper_fence"""

DATASET_SUMMARY = f"""
SELECT dataset, field, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    n_missing / n_rows AS missing_share, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM ({SNAPSHOT_NUMERIC_VALUES}) GROUP BY dataset, field
UNION ALL BY NAME
SELECT dataset, field, sum(n)::BIGINT AS n_rows, 0 AS n_missing, 0 AS missing_share,
    count(*) AS n_distinct, first(value ORDER BY n DESC, value) AS top_label
FROM (SELECT *, count(*) AS n FROM ({SNAPSHOT_LABELS}) GROUP BY ALL) GROUP BY dataset, field"""

DENSITY_CURVES = f"""
WITH known AS (FROM ({SNAPSHOT_NUMERIC_VALUES}) WHERE dataset = 'baseline' AND value IS NOT NULL),
grid AS (
    SELECT field, point::INTEGER AS point, h,
        if(point = 199, high, low + point * ((high - low) / 199)) AS x
    FROM (
        SELECT field, min(value) AS low, max(value) AS high,
            stddev_samp(value) * pow(count(*), -0.2) AS h
        FROM known GROUP BY field HAVING count(*) >= 10 AND low < high
    ), range(200) AS points(point)
)
SELECT field, point, x, if(estimate < 1e-30, 0, estimate) AS density
FROM (
    SELECT field, point, x,
        avg(exp(-0.5 * pow((x - value) / h, 2)) / (h * sqrt(2 * pi()))) AS estimate
    FROM grid JOIN known USING (field) GROUP BY ALL
)"""

BASELINE_LABEL_COUNTS = f"""
SELECT field, value AS label, count(*) AS n_applicants,
    row_number() OVER (PARTITION BY field ORDER BY value)::INTEGER AS position
FROM ({SNAPSHOT_LABELS}) WHERE dataset = 'baseline' AND value <> 'Inconnu' GROUP BY field, value"""

APPLICANT_PERCENTILES = f"""
SELECT sk_id_curr, field, value AS field_value,
    sum(in_baseline) OVER (PARTITION BY field ORDER BY round(value::VARCHAR::DECIMAL(38, 20), 6))
        / nullif(sum(in_baseline) OVER (PARTITION BY field), 0) AS baseline_share
FROM (SELECT *, (dataset = 'baseline')::INTEGER AS in_baseline FROM ({SNAPSHOT_NUMERIC_VALUES}))
WHERE value IS NOT NULL QUALIFY dataset = 'current'"""
