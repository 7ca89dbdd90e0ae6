"""DuckDB SQL equivalents of the ``histories`` queries."""

from riskloom.plans import histories
from riskloom.plans.common_sql import (
    HISTORY_STRING_COLUMNS,
    unpivot_categories_sql,
    nan_to_null_sql,
    ratio_sql,
    vocabulary_sql,
)

CARD_SPEC = dict.fromkeys(
    "months_balance cnt_drawings sk_dpd balance amt_credit_limit amt_drawings amt_payment".split(),
    ("min", "max", "mean", "sum", "var"),
)

_DOUBLE_PREFIXES = ("amt_", "app_", "balance", "cnt_payment", "payment_", "rate_")


def _aggregate_sql(column: str, statistic: str) -> str:
    is_double = column.startswith(_DOUBLE_PREFIXES)
    expr = nan_to_null_sql(column) if is_double else column
    sum_expr = f"coalesce(sum({expr}), 0)"
    variance_expr = f"var_samp({expr}) FILTER (isfinite({expr}))"
    return {
        "min": f"min({expr})",
        "max": f"max({expr})",
        "mean": nan_to_null_sql(f"avg({expr})"),
        "sum": nan_to_null_sql(sum_expr) if is_double else f"{sum_expr}::BIGINT",
        "var": f"CASE WHEN NOT bool_or(isinf({expr})) THEN {variance_expr} END",
        "nunique": f"count(DISTINCT {expr})",
        "size": "count(*)",
    }[statistic]


def _aggregations_sql(spec, prefix: str = "") -> str:
    return ", ".join(
        f"{_aggregate_sql(column, statistic)} AS {prefix}{column}_{statistic}"
        for column, statistics in spec.items()
        for statistic in statistics
    )


def _segment_aggregations_sql(source_sql: str, spec, conditions: dict[str, str]) -> str:
    segments_sql = " UNION ALL ".join(
        f"""SELECT sk_id_curr, '{prefix}' AS prefix, covered.* EXCLUDE sk_id_curr
        FROM (SELECT DISTINCT sk_id_curr FROM history) LEFT JOIN (
            SELECT sk_id_curr, {_aggregations_sql(spec)} FROM history WHERE {condition} GROUP BY 1
        ) AS covered USING (sk_id_curr)""" for prefix, condition in conditions.items()
    )
    return f"WITH history AS ({source_sql}) {segments_sql}"


def _indicators_sql(table: str) -> str:
    """Build SQL that one-hot encodes string columns in long format, with ``flag`` 1 for the matching category."""
    return f"""
        SELECT cells.* EXCLUDE category, known.category,
            (cells.category IS NOT DISTINCT FROM known.category)::INTEGER AS flag
        FROM ({unpivot_categories_sql(table, HISTORY_STRING_COLUMNS[table])}) AS cells
        JOIN ({vocabulary_sql(table, HISTORY_STRING_COLUMNS[table])}) AS known USING (column_name)"""


def _category_shares_sql(table: str, key: str = "sk_id_curr") -> str:
    group_columns = f"{key}, column_name, category"
    return f"SELECT {group_columns}, avg(flag) AS share FROM ({_indicators_sql(table)}) GROUP BY ALL"


_CREDITS = """
SELECT * FROM bureau LEFT JOIN (
    SELECT sk_id_bureau, min(months_balance) AS months_balance_min,
        max(months_balance) AS months_balance_max, count(*) AS months_balance_size
    FROM bureau_balance GROUP BY sk_id_bureau
) USING (sk_id_bureau)
"""

_PREVIOUS = f"""
SELECT *, {ratio_sql("amt_application", "amt_credit")} AS app_credit_perc FROM previous_application
"""

_PAYMENTS = f"""
SELECT *, {ratio_sql("amt_payment", "amt_instalment")} AS payment_perc,
    {nan_to_null_sql("amt_instalment - amt_payment")} AS payment_diff,
    greatest(days_entry_payment - days_instalment, 0) AS dpd,
    greatest(days_instalment - days_entry_payment, 0) AS dbd
FROM installments_payments
"""

CREDIT_MONTHS = (
    f"SELECT sk_id_bureau, sk_id_curr, COLUMNS('^months_balance') FROM ({_CREDITS})"
)

BUREAU_FEATURES = _segment_aggregations_sql(
    _CREDITS,
    histories.BUREAU_SPEC,
    {
        "buro": "true",
        "active": "credit_active = 'Active'",
        "closed": "credit_active = 'Closed'",
    },
)

BUREAU_CATEGORY_SHARES = f"""
{_category_shares_sql("bureau")}
UNION ALL
SELECT sk_id_curr, known.column_name, known.category, avg(share)
FROM bureau CROSS JOIN ({vocabulary_sql("bureau_balance", ("status",))}) AS known
LEFT JOIN ({_category_shares_sql("bureau_balance", "sk_id_bureau")}) AS monthly
    ON monthly.sk_id_bureau = bureau.sk_id_bureau
    AND monthly.category IS NOT DISTINCT FROM known.category
GROUP BY ALL
"""

CLEANED_PREVIOUS = f"""
SELECT sk_id_prev, sk_id_curr, nullif(COLUMNS('^days_(first|last|termination)'), 365243),
    app_credit_perc
FROM ({_PREVIOUS})
"""

PREVIOUS_FEATURES = _segment_aggregations_sql(
    _PREVIOUS,
    histories.PREVIOUS_SPEC,
    {
        "prev": "true",
        "approved": "name_contract_status = 'Approved'",
        "refused": "name_contract_status = 'Refused'",
    },
)

PREVIOUS_CATEGORY_SHARES = _category_shares_sql("previous_application")

POS_CASH_FEATURES = f"""
SELECT sk_id_curr, {_aggregations_sql(histories.POS_CASH_SPEC, "pos_")}, count(*) AS pos_count
FROM pos_cash_balance GROUP BY sk_id_curr
"""

POS_CASH_STATUS_SHARES = f"""
SELECT sk_id_curr, category AS status, share FROM ({_category_shares_sql("pos_cash_balance")})
"""

PAYMENT_LATENESS = f"""
SELECT sk_id_curr, sk_id_prev, num_instalment_number, payment_perc, payment_diff, dpd, dbd
FROM ({_PAYMENTS})
"""

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr, {_aggregations_sql(histories.INSTALLMENT_SPEC, "instal_")}, count(*) AS instal_count
FROM ({_PAYMENTS}) GROUP BY sk_id_curr
"""

CREDIT_CARD_FEATURES = f"""
SELECT sk_id_curr, {_aggregations_sql(CARD_SPEC, "cc_")}, count(*) AS cc_count
FROM credit_card_balance GROUP BY sk_id_curr
"""

CARD_STATUS_STATISTICS = f"""
SELECT sk_id_curr, category AS status, min(flag) AS indicator_min, max(flag) AS indicator_max,
    avg(flag) AS indicator_mean, sum(flag)::BIGINT AS indicator_sum, var_samp(flag) AS indicator_var
FROM ({_indicators_sql("credit_card_balance")}) GROUP BY sk_id_curr, category
"""
