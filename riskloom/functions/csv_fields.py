"""Spark SQL expressions for strict CSV parsing and type inference."""

from riskloom.functions.sql_text import text_literal

# Markers that represent a missing value in source files.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

# Column types, ordered from narrowest to widest.
FIELD_TYPES = ("bigint", "double", "string")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{QUOTED_FIELD}|[^",]*+)'
_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf)\z",
}


def split_fields(line: str) -> str:
    """Split a CSV line into an array of unquoted fields; null if a quote is unclosed or misplaced."""
    line_pattern = text_literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    field_pattern = text_literal(f"({_FIELD}),")
    unquoted = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {line_pattern}
        THEN transform(regexp_extract_all(concat({line}, ','), {field_pattern}), f -> {unquoted})
    END"""


def missing_to_null(field: str) -> str:
    """Replace any missing-value marker in ``NULL_VALUES`` with null."""
    null_markers = ", ".join(map(text_literal, NULL_VALUES))
    return f"IF({field} IN ({null_markers}), NULL, {field})"


def parse_field(field: str, field_type: str) -> str:
    """Cast the field to one of ``FIELD_TYPES``; null if it is invalid for that type.

    A plain cast would be too lenient: it trims spaces and accepts ``1d`` or ``0x1p3`` as numbers.
    """
    if field_type == "string":
        return field
    pattern = text_literal(_NUMBER_PATTERNS[field_type])
    return f"IF({field} RLIKE {pattern}, try_cast({field} AS {field_type}), NULL)"


def infer_type_level(field: str) -> str:
    """Return the ``FIELD_TYPES`` index of the narrowest type that fits the field; null for null input."""
    return f"""CASE
        WHEN {field} IS NULL THEN NULL
        WHEN {parse_field(field, "bigint")} IS NOT NULL THEN 0
        WHEN {field} RLIKE {text_literal(_NUMBER_PATTERNS["double"])} THEN 1
        ELSE 2
    END"""


def type_name(level: str) -> str:
    """Map an ``infer_type_level`` result to its type name. All-null columns default to double."""
    return f"coalesce(get(array({', '.join(map(text_literal, FIELD_TYPES))}), {level}), 'double')"
