"""DuckDB SQL equivalents of the ``profiles`` plans."""

from riskloom.plans.catalog import HISTORY_TABLES, SOURCE_TABLES
from riskloom.plans.common_sql import (
    APPLICATIONS,
    APPLICATION_DOUBLE_COLUMNS,
    APPLICATION_INTEGER_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    HISTORY_STRING_COLUMNS,
    FILTERED_APPLICATIONS,
    unpivot_categories_sql,
    vocabulary_sql,
)

_HISTORY_KEYS = {
    "bureau_balance": "sk_id_bureau, months_balance",
    "pos_cash_balance": "sk_id_prev, months_balance",
    "installments_payments": "sk_id_prev, num_instalment_number",
    "credit_card_balance": "sk_id_prev, months_balance",
}

_NAN_TO_NULL = """
CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
"""


def _columns_of_type_sql(dtype: str) -> str:
    return f"coalesce(list(column_name ORDER BY place) FILTER (column_type = '{dtype}'), [])"


TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
        count(*)::INTEGER AS column_count, {_columns_of_type_sql("BIGINT")} AS integer_columns,
        {_columns_of_type_sql("DOUBLE")} AS float_columns, {_columns_of_type_sql("VARCHAR")} AS string_columns
    FROM (SELECT *, row_number() OVER () AS place FROM (DESCRIBE {table}))"""
    for table in SOURCE_TABLES
)

NULL_PROFILE = " UNION ALL ".join(f"""SELECT '{table}' AS table_name, column_name,
        (SELECT count(*) FROM {table}) - value_count AS missing_count, value_count
    FROM (SELECT count(COLUMNS(*)) FROM (SELECT {_NAN_TO_NULL} FROM {table}))
    UNPIVOT (value_count FOR column_name IN (COLUMNS(*)))""" for table in SOURCE_TABLES)

DUPLICATE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS repeated_keys,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_NAN_TO_NULL} FROM {table}))
            AS repeated_rows
    FROM {table}""" for table, key in _HISTORY_KEYS.items()
)

HISTORY_VOCABULARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name,
        row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST)::INTEGER
            AS position,
        category, column_name || '_' || coalesce(category, 'nan') AS indicator
    FROM ({vocabulary_sql(table, columns)})"""
    for table, columns in HISTORY_STRING_COLUMNS.items()
)

HISTORY_COVERAGE = f"WITH kept AS ({FILTERED_APPLICATIONS}) " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(DISTINCT sk_id_curr) AS block_rows,
        (SELECT count(*) FROM kept SEMI JOIN {table} USING (sk_id_curr)) AS matched_applications,
        (SELECT count(*) FROM kept ANTI JOIN {table} USING (sk_id_curr)) AS unmatched_applications,
        (SELECT count(*) FROM {table} ANTI JOIN kept USING (sk_id_curr)) AS unused_rows
    FROM {table}""" for table in HISTORY_TABLES if table != "bureau_balance"
)

VALUE_COUNTS = f"""
SELECT column_name, category, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INTEGER
        AS count_rank
FROM ({unpivot_categories_sql("application_train", APPLICATION_STRING_COLUMNS)})
WHERE category IS NOT NULL GROUP BY column_name, category
"""

CLASS_BALANCE = f"""
WITH everything AS (SELECT count(*) AS total FROM ({APPLICATIONS}))
SELECT target, count(*) AS applications, 100 * count(*) / total AS percentage,
    printf('%.1f%%', round_even(1000 * count(*) / total, 0) / 10) AS label
FROM application_train, everything WHERE target IS NOT NULL GROUP BY target, total
"""

DOWNCAST_TYPES = " UNION ALL ".join(
    [
        f"""SELECT '{name}' AS column_name, 'bigint' AS source_type, CASE count({name})
            WHEN count(try_cast({name} AS TINYINT)) THEN 'tinyint'
            WHEN count(try_cast({name} AS SMALLINT)) THEN 'smallint'
            WHEN count(try_cast({name} AS INTEGER)) THEN 'int' ELSE 'bigint' END AS narrow_type
        FROM application_train"""
        for name in ("sk_id_curr", "target", *APPLICATION_INTEGER_COLUMNS)
    ]
    + [
        f"""SELECT '{name}', 'double', CASE count(*) WHEN 0 THEN 'float' ELSE 'double' END
        FROM application_train WHERE isfinite({name})
            AND (abs({name} - try_cast({name} AS FLOAT)::DOUBLE) <= 0.0005) IS NOT TRUE"""
        for name in APPLICATION_DOUBLE_COLUMNS
    ]
)
