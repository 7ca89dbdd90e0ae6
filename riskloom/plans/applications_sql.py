"""DuckDB reference queries for ``applications``."""

from riskloom.plans.common_sql import (
    APPLICATIONS,
    APPLICATION_CATEGORY_COLUMNS,
    APPLICATION_DOUBLE_COLUMNS,
    APPLICATION_INTEGER_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    FILTERED_APPLICATIONS,
    PAYMENT_RATE,
    unpivot_categories_sql,
    nan_to_null_sql,
    ratio_sql,
)

_ENCODING_ORDER = "row_number() OVER (ORDER BY source = 'test', sk_id_curr) AS arrival"


def _label_encode_sql(column: str) -> str:
    ordered_categories = f"""
        SELECT list({column} ORDER BY seen) FROM (
            SELECT {column}, min(arrival) AS seen FROM kept WHERE {column} IS NOT NULL GROUP BY 1
        )"""
    return f"coalesce(list_position(({ordered_categories}), {column}) - 1, -1)::INTEGER AS {column}"


def _category_lists_sql(table: str) -> str:
    list_exprs = (
        f"coalesce(list(DISTINCT {c} ORDER BY {c}) FILTER ({c} IS NOT NULL), []) AS all_{c}"
        for c in APPLICATION_CATEGORY_COLUMNS
    )
    return f"SELECT {', '.join(list_exprs)} FROM {table}"


def _one_hot_sql(column: str) -> str:
    return f"[({column} IS NOT DISTINCT FROM v)::INTEGER FOR v IN all_{column}]"


APPLICATION_FEATURES = f"""
WITH kept AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed), {_ENCODING_ORDER}
    FROM ({FILTERED_APPLICATIONS})
)
SELECT source, sk_id_curr, target,
    {_label_encode_sql("code_gender")}, {_label_encode_sql("flag_own_car")}, {_label_encode_sql("flag_own_realty")},
    {", ".join(APPLICATION_INTEGER_COLUMNS)},
    {", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in APPLICATION_DOUBLE_COLUMNS)},
    {ratio_sql("days_employed", "days_birth")} AS days_employed_perc,
    {ratio_sql("amt_income_total", "amt_credit")} AS income_credit_perc,
    {ratio_sql("amt_income_total", "cnt_fam_members")} AS income_per_person,
    {ratio_sql("amt_annuity", "amt_income_total")} AS annuity_income_perc,
    {PAYMENT_RATE}
FROM kept
"""

APPLICATION_INDICATORS = f"""
WITH kept AS ({FILTERED_APPLICATIONS}), known AS ({_category_lists_sql("kept")})
SELECT source, sk_id_curr, {" || ".join(map(_one_hot_sql, APPLICATION_CATEGORY_COLUMNS))} AS indicators
FROM kept, known
"""

NEW_APPLICATION_INDICATORS = f"""
WITH known AS ({_category_lists_sql("application_train")})
SELECT sk_id_curr,
    {" || ".join(f"{_one_hot_sql(c)} || [({c} IS NULL)::INTEGER]" for c in APPLICATION_CATEGORY_COLUMNS)}
        AS indicators,
    (4 - list_sum(indicators))::INTEGER AS unseen_values
FROM application_test, known
"""

FIRST_APPEARANCE_CODES = f"""
WITH arrivals AS (SELECT *, {_ENCODING_ORDER} FROM ({APPLICATIONS}))
SELECT column_name,
    CASE WHEN category IS NULL THEN -1 ELSE row_number() OVER (
        PARTITION BY column_name ORDER BY category IS NULL, min(arrival)) - 1
    END::INTEGER AS code,
    category
FROM ({unpivot_categories_sql("arrivals", APPLICATION_STRING_COLUMNS)}) GROUP BY column_name, category
"""

APPLICANT_AGES = (
    "SELECT sk_id_curr, abs(days_birth / 360) AS age_years FROM application_train"
)
