"""DuckDB SQL equivalents of the ``feature_matrix`` and ``cleaning`` queries, before downcasting."""

from riskloom.plans import applications_sql, histories_sql
from riskloom.plans.common_sql import APPLICATION_NUMERIC_COLUMNS, finite_or_null_sql

# Block name -> (query, ordered prefixes, number of aggregates per prefix).
_FEATURE_BLOCKS = {
    "bureau_features": (
        histories_sql.BUREAU_FEATURES,
        ["buro", "active", "closed"],
        27,
    ),
    "previous_features": (
        histories_sql.PREVIOUS_FEATURES,
        ["prev", "approved", "refused"],
        30,
    ),
    "pos_cash_features": (histories_sql.POS_CASH_FEATURES, [], 8),
    "installment_features": (histories_sql.INSTALLMENT_FEATURES, [], 26),
    "credit_card_features": (histories_sql.CREDIT_CARD_FEATURES, [], 36),
}

_APPLICATION_FEATURE_COLUMNS = (
    *("code_gender", "flag_own_car", "flag_own_realty"),
    *APPLICATION_NUMERIC_COLUMNS,
    *("days_employed_perc", "income_credit_perc", "income_per_person"),
    *("annuity_income_perc", "payment_rate"),
)


def _block_join_sql(name: str) -> str:
    block_sql, prefixes, _ = _FEATURE_BLOCKS[name]
    array_expr = (
        "list_value(*COLUMNS('_(min|max|mean|sum|var|size|nunique|count)$'))::DOUBLE[]"
    )
    packed_sql = f"SELECT *, {array_expr} AS entries FROM ({block_sql})"
    if prefixes:
        flatten_expr = (
            f"flatten(list(entries ORDER BY list_position({prefixes}, prefix)))"
        )
        packed_sql = f"SELECT sk_id_curr, {flatten_expr} AS entries FROM ({packed_sql}) GROUP BY sk_id_curr"
    return f"LEFT JOIN ({packed_sql}) AS of_{name} USING (sk_id_curr)"


def _block_array_sql(name: str) -> str:
    _, prefixes, aggregate_count = _FEATURE_BLOCKS[name]
    null_array = f"list_resize([]::DOUBLE[], {aggregate_count * max(len(prefixes), 1)})"
    return f"coalesce(of_{name}.entries, {null_array}) AS {name}"


def _impute_median_sql(expr: str, partition_clause: str = "") -> str:
    return f"coalesce({finite_or_null_sql(expr)}, median({finite_or_null_sql(expr)}) OVER ({partition_clause}))"


def _imputed_block_join_sql(name: str) -> str:
    return f"""JOIN (
        SELECT sk_id_curr, list(filled ORDER BY slot) AS {name} FROM (
            SELECT sk_id_curr, slot, {_impute_median_sql("entry", "PARTITION BY slot")} AS filled FROM (
                SELECT sk_id_curr, unnest({name}) AS entry, generate_subscripts({name}, 1) AS slot
                FROM labelled
            )
        ) GROUP BY sk_id_curr
    ) USING (sk_id_curr)"""


FEATURE_MATRIX = f"""
SELECT source, sk_id_curr, target, target IS NOT NULL AS labelled, {", ".join(_APPLICATION_FEATURE_COLUMNS)},
    {", ".join(map(_block_array_sql, _FEATURE_BLOCKS))}
FROM ({applications_sql.APPLICATION_FEATURES}) {" ".join(map(_block_join_sql, _FEATURE_BLOCKS))}
"""

CLEANED_TABLE = f"""
WITH labelled AS MATERIALIZED (SELECT * FROM ({FEATURE_MATRIX}) WHERE labelled)
SELECT * FROM (
    SELECT sk_id_curr, target, {", ".join(f"{_impute_median_sql(name)} AS {name}" for name in _APPLICATION_FEATURE_COLUMNS)}
    FROM labelled
) {" ".join(map(_imputed_block_join_sql, _FEATURE_BLOCKS))}
"""
