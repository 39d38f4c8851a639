"""DuckDB SQL for the training class weights."""

from riskloom.plans.features_sql import VALID_APPLICATIONS

CLASS_WEIGHTS = f"""
SELECT sk_id_curr, target,
    CASE target WHEN 1 THEN 10 ELSE 1 END::DOUBLE AS cost_weight,
    CASE target WHEN 1 THEN 11.5 ELSE 1 END::DOUBLE AS fixed_weight,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS balanced_weight
FROM ({VALID_APPLICATIONS}) WHERE target IS NOT NULL"""
