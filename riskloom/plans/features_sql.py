"""DuckDB reference queries for the feature jobs."""

VALID_APPLICATIONS = (
    "SELECT * FROM applications WHERE code_gender IS DISTINCT FROM 'XNA'"
)
EDUCATION_LEVELS = (
    "['Lower secondary', 'Secondary / secondary special', 'Incomplete higher', "
    "'Higher education', 'Academic degree']"
)
ENCODED_COLUMNS = (
    "name_contract_type code_gender flag_own_car name_income_type name_family_status "
    "occupation_type organization_type"
).split()


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def sanitised_name(name: str) -> str:
    """Return SQL that collapses separators in a name to single underscores and trims outer ones."""
    return rf"trim(regexp_replace({name}, '[\s\pZ,:/\\_-]+', '_', 'g'), '_')"


def unpivot_text_columns(
    table: str, id_columns: str, columns: str, fill_value: str
) -> str:
    """Return SQL that unpivots string columns into ``column_name`` and ``category``."""
    return f"""
    SELECT {id_columns}, column_name, coalesce(category, '{fill_value}') AS category
    FROM (SELECT {id_columns}, {columns} FROM {table})
    UNPIVOT INCLUDE NULLS (category FOR column_name IN ({columns}))"""


def _divide(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN {denominator} <> 0 THEN {numerator} / {denominator}
        WHEN {denominator} = 0 THEN {numerator} * 'inf'::DOUBLE END"""


def _aggregate_expressions(prefix: str, spec: str, predicate: str = "true") -> str:
    """Return SQL aggregate expressions over the rows of a group that match ``predicate``.

    Each line of ``spec`` holds a column name followed by the statistics to compute for it.
    """
    expressions = []
    for name, *statistics in map(str.split, spec.strip().splitlines()):
        values = f"({name}) FILTER (WHERE {predicate} AND NOT isnan({name}))"
        variance = f"var_samp({name}) FILTER (WHERE {predicate} AND isfinite({name}))"
        aggregates = {
            "min": finite(f"min{values}"),
            "max": finite(f"max{values}"),
            "mean": finite(f"avg{values}"),
            "sum": finite(f"coalesce(sum{values}, 0)"),
            "var": f"CASE WHEN isfinite(sum{values}) THEN {variance} END",
            "size": "count(*)",
            "nunique": f"count(DISTINCT {name}) FILTER (WHERE NOT isnan({name}))",
        }
        expressions += [
            f"CASE WHEN bool_or({predicate}) THEN {aggregates[stat]} END AS {prefix}_{name}_{stat}"
            for stat in statistics
        ]
    return ",\n".join(expressions)


_CODES = ", ".join(
    f"dense_rank() OVER (ORDER BY coalesce({name}, 'missing')) - 1 AS {name}"
    for name in ENCODED_COLUMNS
)

APPLICATION_FEATURES = f"""
WITH coded AS (
    SELECT * REPLACE (
        {_CODES},
        nullif(days_employed, 365243) AS days_employed,
        CASE WHEN coalesce(name_education_type, 'Unknown') = 'Unknown' THEN 0
             ELSE coalesce(list_position({EDUCATION_LEVELS}, name_education_type), -1)
        END AS name_education_type)
    FROM ({VALID_APPLICATIONS})
), extended AS (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE,
        days_employed / nullif(days_birth, 0) AS days_employed_perc,
        amt_income_total / nullif(amt_credit, 0) AS income_credit_perc,
        amt_income_total / nullif(cnt_fam_members, 0) AS income_per_person,
        amt_annuity / nullif(amt_income_total, 0) AS annuity_income_perc,
        amt_annuity / nullif(amt_credit, 0) AS payment_rate
    FROM coded
)
SELECT sk_id_curr, target, {finite("COLUMNS(* EXCLUDE (sk_id_curr, target))")} FROM extended"""

_BUREAU_STATISTICS = """
    days_credit min max mean var
    days_credit_enddate min max mean
    days_credit_update mean
    credit_day_overdue max mean
    amt_credit_max_overdue mean
    amt_credit_sum max mean sum
    amt_credit_sum_debt max mean sum
    amt_credit_sum_overdue mean
    amt_credit_sum_limit mean sum
    amt_annuity max mean
    cnt_credit_prolong sum
    months_balance_min min
    months_balance_max max
    months_balance_size mean sum"""

_BUREAU_BALANCE_STATISTICS = f"""
SELECT sk_id_bureau,
    min({finite("months_balance")}) AS months_balance_min,
    max({finite("months_balance")}) AS months_balance_max,
    count(*) AS months_balance_size
FROM bureau_balance GROUP BY sk_id_bureau"""

BUREAU_FEATURES = f"""
SELECT sk_id_curr,
    {_aggregate_expressions("buro", _BUREAU_STATISTICS)},
    {_aggregate_expressions("buro", "days_enddate_fact mean")},
    {_aggregate_expressions("active", _BUREAU_STATISTICS, "credit_active = 'Active'")},
    {_aggregate_expressions("closed", _BUREAU_STATISTICS, "credit_active = 'Closed'")}
FROM bureau
LEFT JOIN (
    SELECT * REPLACE (months_balance_size::DOUBLE AS months_balance_size) FROM ({_BUREAU_BALANCE_STATISTICS})
) USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

_PREVIOUS_STATISTICS = """
    amt_annuity min max mean
    amt_application min max mean
    amt_credit min max mean
    app_credit_perc min max mean var
    amt_down_payment min max mean
    amt_goods_price min max mean
    hour_appr_process_start min max mean
    rate_down_payment min max mean
    days_decision min max mean
    cnt_payment mean sum"""
_SENTINEL_DAY_MEANS = ", ".join(
    f"avg(nullif({finite(f'days_{name}')}, 365243)) AS prev_days_{name}_mean"
    for name in (
        "first_drawing",
        "first_due",
        "last_due_1st_version",
        "last_due",
        "termination",
    )
)

PREVIOUS_APPLICATION_FEATURES = f"""
SELECT sk_id_curr,
    {_aggregate_expressions("prev", _PREVIOUS_STATISTICS)},
    {_SENTINEL_DAY_MEANS},
    {_aggregate_expressions("approved", _PREVIOUS_STATISTICS, "name_contract_status = 'Approved'")},
    {_aggregate_expressions("refused", _PREVIOUS_STATISTICS, "name_contract_status = 'Refused'")}
FROM (
    SELECT *, {_divide("amt_application", "amt_credit")} AS app_credit_perc
    FROM previous_application
)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

_POS_STATISTICS = """
    months_balance max mean size
    sk_dpd max mean
    sk_dpd_def max mean
    cnt_instalment mean
    cnt_instalment_future mean"""

POS_CASH_FEATURES = f"""
SELECT sk_id_curr, {_aggregate_expressions("pos", _POS_STATISTICS)}, count(*) AS pos_count
FROM pos_cash_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

_PAYMENTS = f"""
SELECT *,
    CASE WHEN late > 0 THEN late WHEN late <= 0 THEN 0 END AS dpd,
    CASE WHEN late < 0 THEN -late WHEN late >= 0 THEN 0 END AS dbd,
    amt_instalment - amt_payment AS payment_diff,
    {_divide("amt_payment", "amt_instalment")} AS payment_perc
FROM (
    SELECT *, {finite("days_entry_payment - days_instalment")} AS late FROM installments_payments
)"""

PAYMENT_DELINQUENCY = f"""
SELECT sk_id_prev, sk_id_curr, {finite("num_instalment_number")} AS num_instalment_number, dpd, dbd,
    {finite("payment_diff")} AS payment_diff, {finite("payment_perc")} AS payment_perc
FROM ({_PAYMENTS})"""

_INSTALLMENT_STATISTICS = """
    num_instalment_version nunique
    dpd max mean sum
    dbd max mean sum
    payment_perc max mean sum var
    payment_diff max mean sum var
    amt_instalment max mean sum
    amt_payment min max mean sum
    days_entry_payment max mean sum
    num_instalment_number mean
    days_instalment mean"""

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr, {_aggregate_expressions("instal", _INSTALLMENT_STATISTICS)}, count(*) AS instal_count
FROM ({_PAYMENTS}) WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

_CARD_NUMERIC_COLUMNS = """
    months_balance amt_balance amt_credit_limit amt_drawings_atm_current amt_drawings_pos_current
    amt_drawings_other_current amt_drawings_current amt_fees amt_payment_least amt_payment_current
    cnt_drawings_atm_current cnt_drawings_pos_current cnt_drawings_other_current
    cnt_drawings_current cnt_instalment_paid sk_dpd sk_dpd_def""".split()

CREDIT_CARD_FEATURES = f"""
SELECT sk_id_curr,
    {", ".join(_aggregate_expressions("cc", f"{name} min max mean sum var") for name in _CARD_NUMERIC_COLUMNS)},
    count(*) AS cc_count
FROM credit_card_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

BUREAU_BALANCE_FEATURES = f"""
SELECT sk_id_bureau, status, months / months_balance_size AS share,
    months_balance_min, months_balance_max, months_balance_size
FROM (
    SELECT sk_id_bureau, coalesce(status, 'nan') AS status, count(*) AS months
    FROM bureau_balance GROUP BY ALL
)
JOIN ({_BUREAU_BALANCE_STATISTICS}) USING (sk_id_bureau)"""

_HISTORY_TEXT_COLUMNS = {
    "bureau": "credit_active, credit_currency, credit_type",
    "previous_application": """name_contract_status, name_contract_type, name_loan_purpose,
        name_goods_category, name_client_type, code_reject_reason, channel_type, name_seller_trade,
        name_price_band, name_repayment_way, weekday_appr_process_start, product_combination""",
    "pos_cash_balance": "name_contract_status",
}
_UNPIVOTED_HISTORY = " UNION ALL ".join(
    f"SELECT '{table}' AS source, * FROM ({unpivot_text_columns(table, 'sk_id_curr', columns, 'nan')})"
    for table, columns in _HISTORY_TEXT_COLUMNS.items()
)

HISTORY_CATEGORY_SHARES = f"""
SELECT source, sk_id_curr, column_name, category,
    count(*) / sum(count(*)) OVER (PARTITION BY source, sk_id_curr, column_name) AS share
FROM ({_UNPIVOTED_HISTORY}) WHERE sk_id_curr IS NOT NULL
GROUP BY source, sk_id_curr, column_name, category"""

BUREAU_STATUS_SHARES = f"""
SELECT sk_id_curr, known.status,
    sum(CASE WHEN had.status = known.status THEN share ELSE 0 END)
        / count(DISTINCT sk_id_bureau) AS share_mean,
    count(DISTINCT sk_id_bureau) AS n_credits
FROM bureau JOIN ({BUREAU_BALANCE_FEATURES}) had USING (sk_id_bureau),
    (SELECT DISTINCT coalesce(status, 'nan') AS status FROM bureau_balance) known
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr, known.status"""

CARD_STATUS_FEATURES = """
SELECT sk_id_curr, status, min(has) AS status_min, max(has) AS status_max, avg(has) AS status_mean,
    sum(has) AS status_sum, var_samp(has) AS status_var
FROM (
    SELECT sk_id_curr, status, (coalesce(name_contract_status, 'nan') = status)::DOUBLE AS has
    FROM credit_card_balance,
        (SELECT DISTINCT coalesce(name_contract_status, 'nan') AS status FROM credit_card_balance)
)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr, status"""


def _unpivot_features(query: str, keys: str = "sk_id_curr") -> str:
    return f"""
    SELECT * FROM (SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE ({keys}))))"""


_UNPIVOTED_NUMERIC_FEATURES = " UNION ALL ".join(
    _unpivot_features(query)
    for query in (
        f"SELECT * EXCLUDE (target) FROM ({APPLICATION_FEATURES})",
        BUREAU_FEATURES,
        PREVIOUS_APPLICATION_FEATURES,
        POS_CASH_FEATURES,
        INSTALLMENT_FEATURES,
        CREDIT_CARD_FEATURES,
    )
)

# The feature table in long format (one row per applicant and feature), before names are sanitised.
UNPIVOTED_FEATURES = f"""
{_UNPIVOTED_NUMERIC_FEATURES}
UNION ALL
SELECT sk_id_curr, 'buro_status_' || status || '_mean_mean', share_mean
FROM ({BUREAU_STATUS_SHARES})
UNION ALL
SELECT sk_id_curr, 'cc_name_contract_status_' || status || substr(feature, 7), value
FROM ({_unpivot_features(CARD_STATUS_FEATURES, "sk_id_curr, status")})
UNION ALL
SELECT sk_id_curr,
    CASE source WHEN 'bureau' THEN 'buro' WHEN 'pos_cash_balance' THEN 'pos' ELSE 'prev' END
        || '_' || column_name || '_' || category || '_mean',
    coalesce(share, 0)
FROM (SELECT DISTINCT source, sk_id_curr FROM ({_UNPIVOTED_HISTORY}))
JOIN (SELECT DISTINCT source, column_name, category FROM ({_UNPIVOTED_HISTORY})) USING (source)
LEFT JOIN ({HISTORY_CATEGORY_SHARES}) USING (source, sk_id_curr, column_name, category)"""

FEATURE_SUMMARY = f"""
SELECT sk_id_curr, target, n_filled, payment_rate, buro_amt_credit_sum_sum,
    buro_months_balance_size_sum, active_days_credit_max, prev_app_credit_perc_mean,
    refused_amt_credit_mean, pos_count, instal_payment_perc_mean, instal_count,
    cc_amt_balance_mean, cc_count
FROM ({APPLICATION_FEATURES})
JOIN (
    SELECT sk_id_curr, count(value)::INTEGER AS n_filled FROM ({UNPIVOTED_FEATURES}) GROUP BY sk_id_curr
) USING (sk_id_curr)
LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({PREVIOUS_APPLICATION_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({POS_CASH_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({CREDIT_CARD_FEATURES}) USING (sk_id_curr)"""
