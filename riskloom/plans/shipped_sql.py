"""DuckDB SQL for the shipped tree ensemble's predictions and metrics."""

from riskloom.fields import EDUCATION, FIELD_NAMES, GENDER
from riskloom.plans.features_sql import EDUCATION_LEVELS, finite, unpivot_text_columns
from riskloom.plans.ratings_sql import metrics_at, rank_sum_auc
from riskloom.plans.snapshots_sql import FIELDS, MODEL_FEATURES

THRESHOLD = "'0.09371859296482411'::DOUBLE"


def decision(probability: str) -> str:
    """Return a SQL expression that maps a probability to a label at the shipped threshold."""
    return f"""CASE WHEN {probability} >= {THRESHOLD} THEN 'Likely to default'
        WHEN {probability} < {THRESHOLD} THEN 'Not likely to default' END"""


def with_tree_score(query: str, vector: str, output_col: str) -> str:
    """Return SQL that adds the tree ensemble's probability for ``vector`` to each ``query`` row."""
    return f"""
    WITH RECURSIVE walker AS MATERIALIZED (
        SELECT *, row_number() OVER () AS walker_id, {vector} AS walked FROM ({query})
    ), node AS MATERIALIZED (
        SELECT *, list_position({list(FIELD_NAMES)}, field) AS input
        FROM (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_id,
                unnest(nodes, recursive := true)
            FROM model_trees
        )
    ), walk AS (
        SELECT walker_id, tree_id, 0 AS node_id FROM walker, model_trees
        UNION ALL
        SELECT walker_id, tree_id,
            if(coalesce(walked[input] <= node.threshold, missing_left), left_child, right_child)
        FROM walk JOIN node USING (tree_id, node_id) JOIN walker USING (walker_id)
        WHERE node.field IS NOT NULL
    )
    SELECT * EXCLUDE (walker_id, walked)
    FROM walker JOIN (
        SELECT walker_id, 1 / (1 + exp(-sum(leaf_value ORDER BY tree_id))) AS {output_col}
        FROM walk JOIN node USING (tree_id, node_id) WHERE field IS NULL GROUP BY walker_id
    ) USING (walker_id)"""


def input_vector(first_education_code: int = 1) -> str:
    """Return SQL that encodes the ``inputs`` struct as a feature vector in model input order."""
    categorical_exprs = {
        GENDER: f"list_position(['F', 'M'], inputs.{GENDER}) - 1",
        EDUCATION: f"list_position({EDUCATION_LEVELS}, inputs.{EDUCATION}) - 1"
        f" + {first_education_code}",
    }
    feature_exprs = (
        categorical_exprs.get(name, finite(f"inputs.{name}::DOUBLE"))
        for name in FIELD_NAMES
    )
    return f"[{', '.join(feature_exprs)}]::DOUBLE[]"


SCORED_APPLICANTS = with_tree_score(MODEL_FEATURES, f"[{FIELDS}]", "probability")
_SCORED_BASELINE = f"FROM ({SCORED_APPLICANTS}) WHERE target IS NOT NULL"
LOGGED_REQUESTS = (
    "SELECT DISTINCT ON (request_id) * FROM prediction_log WHERE inputs IS NOT NULL"
)

CURRENT_DECISIONS = f"""
SELECT sk_id_curr, probability, {decision("probability")} AS prediction
FROM ({SCORED_APPLICANTS}) WHERE target IS NULL"""

BASELINE_METRICS = f"""
SELECT metric, value FROM ({metrics_at(f"SELECT 0 AS source, * {_SCORED_BASELINE}", THRESHOLD)})"""

_SEGMENT_DIMENSIONS = "name_contract_type, name_income_type, occupation_type"
_SEGMENTED_BASELINE = f"""
FROM ({_SCORED_BASELINE})
JOIN ({unpivot_text_columns("applications", "sk_id_curr", _SEGMENT_DIMENSIONS, "missing")}) USING (sk_id_curr)"""

COST_BY_SEGMENT = f"""
SELECT column_name AS dimension, category AS segment, count(*) AS n_rows,
    count(*) FILTER (WHERE target = 1 AND probability < {THRESHOLD}) AS n_fn,
    count(*) FILTER (WHERE target = 0 AND probability >= {THRESHOLD}) AS n_fp,
    (10 * n_fn + n_fp) / n_rows AS business_cost
{_SEGMENTED_BASELINE} GROUP BY column_name, category"""

EXACT_AUC_BY_CONTRACT = rank_sum_auc(
    f"SELECT category AS source, * {_SEGMENTED_BASELINE} WHERE column_name = 'name_contract_type'"
)

SERVICE_VECTORS = f"""
SELECT request_id, {input_vector(0)} AS features, (20 - list_count(features))::INTEGER AS n_missing
FROM ({LOGGED_REQUESTS})"""

REPLAYED_DECISIONS = f"""
SELECT coalesce(model_version, 'missing') AS model_version, count(*) AS n_requests,
    avg(probability) AS mean_logged, avg(replayed) AS mean_new,
    avg(abs(replayed - probability)) AS mean_abs_change,
    count(*) FILTER (
        WHERE replayed >= {THRESHOLD} AND prediction_label IS DISTINCT FROM 'Likely to default'
    ) AS n_newly_flagged,
    count(*) FILTER (
        WHERE replayed < {THRESHOLD} AND prediction_label = 'Likely to default'
    ) AS n_newly_cleared
FROM ({with_tree_score(LOGGED_REQUESTS, input_vector(), "replayed")})
WHERE success AND NOT isnan(probability) GROUP BY 1"""

EDUCATION_SKEW = f"""
SELECT trained.inputs.name_education_type AS education, count(*) AS n_requests,
    avg(training) AS mean_training, avg(serving) AS mean_serving,
    count(*) FILTER (WHERE (training >= {THRESHOLD}) <> (serving >= {THRESHOLD})) AS n_flipped
FROM ({with_tree_score(LOGGED_REQUESTS, input_vector(1), "training")}) trained
JOIN ({with_tree_score(LOGGED_REQUESTS, input_vector(0), "serving")}) USING (request_id)
WHERE list_contains({EDUCATION_LEVELS}, education) GROUP BY education"""
