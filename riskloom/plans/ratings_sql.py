"""DuckDB reference queries for evaluating the external credit ratings."""

_SOURCES = "SELECT unnest(['ext_source_1', 'ext_source_2', 'ext_source_3']) AS source"

_RISK_SCORES = """
SELECT source, coalesce(name_contract_type, 'missing') AS contract_type, target,
    1 - rating AS probability
FROM applications UNPIVOT (rating FOR source IN (ext_source_1, ext_source_2, ext_source_3))
WHERE target IS NOT NULL AND NOT isnan(rating)"""

_THRESHOLDS = """
SELECT point::INTEGER AS point,
    CASE point WHEN 199 THEN 0.99::DOUBLE
        ELSE 0.01::DOUBLE + point * ((0.99::DOUBLE - 0.01::DOUBLE) / 199) END AS threshold
FROM range(200) AS grid(point)"""


def rank_sum_auc(scores_query: str) -> str:
    """Return SQL for class counts and ROC AUC per ``source``, using the positives' mid-ranks."""
    return f"""
    SELECT source, sum(target)::BIGINT AS n_positive, sum(1 - target)::BIGINT AS n_negative,
        (sum(target * mid_rank) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY source ORDER BY probability)
            + (count(*) OVER (PARTITION BY source, probability) - 1) / 2 AS mid_rank
        FROM ({scores_query})
    ) GROUP BY source"""


def metrics_at(scores_query: str, threshold: str) -> str:
    """Return SQL for the thirteen classification metrics per ``source`` at ``threshold``."""
    return f"""
    WITH scored AS ({scores_query}),
    cells AS (
        SELECT source, count(*) AS n,
            count(*) FILTER (WHERE target = 1 AND probability >= {threshold}) AS hits,
            count(*) FILTER (WHERE target = 1 AND probability < {threshold}) AS misses,
            count(*) FILTER (WHERE target = 0 AND probability >= {threshold}) AS alarms,
            count(*) FILTER (WHERE target = 0 AND probability < {threshold}) AS passes,
            avg(-ln(greatest(if(target = 1, probability, 1 - probability), 2.2e-16))) AS log_loss
        FROM scored GROUP BY source
    )
    SELECT source, metric, round(figure::DECIMAL(24, 14), 4)::DOUBLE AS value
    FROM (
        SELECT source, (10 * misses + alarms) / n AS business_cost, roc_auc, log_loss,
            hits / greatest(hits + misses, 1) AS recall, alarms / nullif(alarms + passes, 0) AS fpr,
            hits / n AS tp, misses / n AS fn, passes / n AS tn, alarms / n AS fp,
            (hits + alarms) / n AS positive_rate, (hits + misses) / n AS actual_positive_rate,
            hits / greatest(hits + alarms, 1) AS "precision",
            2 * hits / greatest(2 * hits + alarms + misses, 1) AS f1
        FROM cells JOIN ({rank_sum_auc("FROM scored")}) USING (source)
    ) UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(* EXCLUDE (source))))"""


def _cost_curves(group_columns: str) -> str:
    return f"""
    SELECT {group_columns}, point, threshold,
        count(*) FILTER (WHERE target = 1 AND probability < threshold) AS n_fn,
        count(*) FILTER (WHERE target = 0 AND probability >= threshold) AS n_fp,
        (10 * n_fn + n_fp) / count(*) AS business_cost, count(*) AS n_rows
    FROM ({_RISK_SCORES}), ({_THRESHOLDS}) GROUP BY {group_columns}, point, threshold"""


CONFUSION_MATRIX = f"""
SELECT cell.source, actual, predicted,
    count(*) FILTER (WHERE (probability >= 0.5)::INTEGER = predicted) AS n_rows,
    n_rows / nullif(count(probability), 0) AS class_share
FROM (FROM ({_SOURCES}), (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS pair(actual, predicted)) cell
LEFT JOIN ({_RISK_SCORES}) risk ON risk.source = cell.source AND target = actual
GROUP BY cell.source, actual, predicted"""

CLASSIFICATION_METRICS = metrics_at(_RISK_SCORES, "0.5")

ROC_AUC = f"""
SELECT source, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative, roc_auc
FROM ({_SOURCES}) LEFT JOIN ({rank_sum_auc(_RISK_SCORES)}) USING (source)"""

ROC_CURVE = f"""
SELECT source, row_number() OVER descending - 1 AS point, threshold,
    sum(negative) OVER descending / nullif(sum(negative) OVER (PARTITION BY source), 0) AS fpr,
    sum(positive) OVER descending / nullif(sum(positive) OVER (PARTITION BY source), 0) AS tpr
FROM (
    SELECT source, probability AS threshold, sum(target) AS positive, sum(1 - target) AS negative
    FROM ({_RISK_SCORES}) GROUP BY ALL
    UNION ALL SELECT DISTINCT source, NULL, 0, 0 FROM ({_RISK_SCORES})
)
WINDOW descending AS (PARTITION BY source ORDER BY threshold DESC NULLS FIRST)"""

THRESHOLD_COST_CURVE = f"SELECT * EXCLUDE (n_rows) FROM ({_cost_curves('source')})"

OPTIMAL_THRESHOLD = f"""
SELECT source, contract_type, n_rows, point, threshold, business_cost
FROM ({_cost_curves("source, contract_type")})
QUALIFY row_number() OVER (PARTITION BY source, contract_type ORDER BY business_cost, point) = 1"""
