"""DuckDB SQL equivalents of the ``deliveries`` queries."""

from riskloom.plans.common_sql import PAYMENT_RATE, nan_to_null_sql
from riskloom.plans.deliveries import INPUT_SCHEMA

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')"
_FIELD_EXPRESSIONS = {
    name: f"fields[{position}]" for position, name in enumerate(INPUT_SCHEMA, start=1)
}

_RECORDS = "SELECT * FROM application_csv WHERE line != '' AND NOT starts_with(line, 'sk_id_curr,')"

_SPLIT_RECORDS = f"""
SELECT file_name, line_id, regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{0,7}}') AS intact, [
    CASE WHEN f NOT IN {_NULL_TOKENS} THEN f END FOR f IN [
        CASE WHEN r[1] = '"' THEN replace(r[2:-2], '""', '"') ELSE r END
        FOR r IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
    ]
] AS fields
FROM ({_RECORDS})
"""


def _try_cast_sql(expr: str, data_type: str) -> str:
    pattern = {
        "bigint": "[+-]?[0-9]+",
        "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf",
        "string": "(?s).*",
    }[data_type]
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


_CAST_EXPRESSIONS = {
    name: _try_cast_sql(_FIELD_EXPRESSIONS[name], data_type)
    for name, data_type in INPUT_SCHEMA.items()
}
_ALL_FIELDS_VALID = " AND ".join(
    f"({_FIELD_EXPRESSIONS[name]} IS NULL OR {expr} IS NOT NULL)"
    for name, expr in _CAST_EXPRESSIONS.items()
)

INGESTED_LINES = f"""
SELECT line_id, intact AND {_ALL_FIELDS_VALID} AS accepted,
    {", ".join(f"CASE WHEN accepted THEN {expr} END AS {name}" for name, expr in _CAST_EXPRESSIONS.items())}
FROM ({_SPLIT_RECORDS})
"""

INFERRED_TYPES = f"WITH records AS ({_SPLIT_RECORDS}) " + " UNION ALL ".join(
    f"""SELECT file_name, '{name}' AS column_name, CASE count({expr})
        WHEN 0 THEN 'double'
        WHEN count({_try_cast_sql(expr, "bigint")}) THEN 'bigint'
        WHEN count({_try_cast_sql(expr, "double")}) THEN 'double' ELSE 'string' END AS inferred_type,
        count({expr}) AS value_count
    FROM records WHERE intact GROUP BY file_name"""
    for name, expr in _FIELD_EXPRESSIONS.items()
)

FIRST_RECORDS = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS record_no,
    line_id, line
FROM ({_RECORDS}) QUALIFY record_no <= 20000
"""

EXPORTED_COLUMNS = f"""
SELECT sk_id_curr, target, nullif(organization_type, '') AS organization_type, days_employed,
    {nan_to_null_sql("COLUMNS('^ext_source_[123]')")}, {PAYMENT_RATE}
FROM application_train
"""
