"""DuckDB SQL equivalents of the ``portfolio`` plans."""

from riskloom.plans.common_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    LABELLED_APPLICATIONS,
    PAYMENT_RATE,
    finite_or_null_sql,
)

_FEATURE_VALUE_CASES = " ".join(
    f"WHEN '{name}' THEN {finite_or_null_sql(name)}"
    for name in (*APPLICATION_NUMERIC_COLUMNS, "payment_rate")
)


def _scoring_cte(applications_sql: str) -> str:
    return f"""
    WITH inputs AS (
        SELECT sk_id_curr, target, feature, weight, CASE WHEN feature = 'intercept' THEN 1 ELSE
            (coalesce(CASE feature {_FEATURE_VALUE_CASES} END, fill_value) - low)
            / coalesce(nullif(high - low, 0), 1) END AS scaled_value
        FROM ({applications_sql}), saved_model
    ), scored AS (
        SELECT sk_id_curr, target, list_sum(list(weight * scaled_value ORDER BY feature)) AS z,
            (z > 0)::INTEGER AS predicted, (2 * target - predicted)::INTEGER AS outcome_code,
            ['FP', 'TN', 'TP', 'FN'][outcome_code + 2] AS result
        FROM inputs GROUP BY sk_id_curr, target
    )"""


_SCORED_LABELLED_CTE = _scoring_cte(LABELLED_APPLICATIONS)
_SCORED_TRAINING_CTE = _scoring_cte(f"SELECT *, {PAYMENT_RATE} FROM application_train")
_SCORED_NEW_CTE = _scoring_cte(
    f"SELECT *, NULL::BIGINT AS target, {PAYMENT_RATE} FROM application_test"
)

OUTCOME_BREAKDOWN = f"""
{_SCORED_LABELLED_CTE}
SELECT result, outcome_code, count(*) AS applications, sum(target)::BIGINT AS target_sum,
    count(*) / (SELECT count(*) FROM scored) AS share
FROM scored GROUP BY result, outcome_code
"""

NEW_APPLICATION_SCORES = f"""
{_SCORED_NEW_CTE}
SELECT sk_id_curr, predicted, 1 / (1 + exp(z)) AS probability_0, 1 / (1 + exp(-z)) AS probability_1
FROM scored
"""

APPLICANT_RANGE_INPUTS = f"""
{_SCORED_TRAINING_CTE}
SELECT sk_id_curr, feature, scaled_value, predicted FROM inputs JOIN scored USING (sk_id_curr)
WHERE sk_id_curr BETWEEN 100002 AND 100099 AND feature != 'intercept'
"""

PREDICTED_DEFAULTERS = f"""
{_SCORED_TRAINING_CTE} SELECT sk_id_curr, target, predicted FROM scored WHERE predicted = 1
"""

SCORED_OUTCOMES = f"""
{_SCORED_LABELLED_CTE}
SELECT sk_id_curr, target, predicted, outcome_code, result,
    if(target = predicted, 'True ', 'False ') || if(predicted = 1, 'Positive', 'Negative')
        AS result_label
FROM scored
"""

FIRST_ROWS_PER_PREDICTION = f"""
{_SCORED_LABELLED_CTE}
SELECT predicted,
    row_number() OVER (PARTITION BY predicted ORDER BY sk_id_curr)::INTEGER AS position,
    sk_id_curr, target
FROM scored QUALIFY position <= 5
"""

F2 = f"""
{_SCORED_LABELLED_CTE}
SELECT count(*) FILTER (result = 'TP') AS tp, count(*) FILTER (result = 'FP') AS fp,
    count(*) FILTER (result = 'FN') AS fn, count(*) FILTER (result = 'TN') AS tn,
    coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2
FROM scored
"""

ROC_AUC = f"""
{_SCORED_LABELLED_CTE}, ranked AS (
    SELECT target, rank() OVER (ORDER BY z) + (count(*) OVER (PARTITION BY z) - 1) / 2 AS midrank
    FROM scored
)
SELECT count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
    (sum(midrank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS roc_auc
FROM ranked
"""

BEST_THRESHOLD = f"""
{_SCORED_LABELLED_CTE}
SELECT level AS threshold_z, 1 / (1 + exp(-level)) AS threshold_probability,
    count(*) FILTER (z >= level AND target = 1) AS tp, count(*) FILTER (z >= level AND target = 0) AS fp,
    count(*) FILTER (z < level AND target = 1) AS fn, count(*) FILTER (z < level AND target = 0) AS tn,
    5 * tp / (5 * tp + 4 * fn + fp) AS f2, (tp + fp) / count(*) AS flagged_share
FROM (SELECT DISTINCT z AS level FROM scored), scored
GROUP BY level ORDER BY f2 DESC, level DESC LIMIT 1
"""


def _feature_values_sql(applications_sql: str) -> str:
    return f"""
    SELECT sk_id_curr, target, feature, CASE feature {_FEATURE_VALUE_CASES} END AS given,
        coalesce(given, fill_value) AS feature_value,
        weight * (feature_value - fill_value) / coalesce(nullif(high - low, 0), 1) AS contribution
    FROM ({applications_sql}), saved_model WHERE feature != 'intercept'"""


def _percentile_rank_sql(target: int) -> str:
    return f"""(SELECT avg((known.feature_value < asked.feature_value)::INTEGER) FROM known
        WHERE known.feature = asked.feature AND known.target = {target})"""


DECISION_REASONS = f"""
{_SCORED_NEW_CTE}, known AS ({_feature_values_sql(LABELLED_APPLICATIONS)}),
asked AS ({_feature_values_sql(f"SELECT *, NULL AS target, {PAYMENT_RATE} FROM application_test")})
SELECT sk_id_curr, feature, feature_value, given IS NULL AS filled, contribution,
    row_number() OVER (PARTITION BY sk_id_curr ORDER BY round(contribution, 9) DESC, feature)::INTEGER
        AS reason_rank,
    predicted, {_percentile_rank_sql(0)} AS repaid_below, {_percentile_rank_sql(1)} AS defaulted_below
FROM asked JOIN scored USING (sk_id_curr)
"""
