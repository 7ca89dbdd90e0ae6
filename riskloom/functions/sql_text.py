"""Spark SQL string builders for expressions applied to hundreds of columns.

Every ``Column`` operation makes several calls into the JVM, which adds up to seconds on a wide table.
One SQL string per column takes a single call and yields the same plan.
"""

from collections.abc import Mapping

_TEXT_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a list of aliased select expressions."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def text_literal(value: str | None) -> str:
    """Format a string as a SQL literal, escaping ``$`` to prevent Spark variable substitution."""
    return "string(NULL)" if value is None else f"'{value.translate(_TEXT_ESCAPES)}'"


def double_literal(value: float | None) -> str:
    """Format a double as a SQL literal without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_or_default(name: str, otherwise: str = "NULL") -> str:
    """Cast the column to double, replacing null, NaN and infinite values with ``otherwise``."""
    value = f"double({quoted(name)})"
    return f"IF(abs({value}) < double('inf'), {value}, {otherwise})"


def magnitude_bucket(name: str, bits: int) -> str:
    """Compute an order-preserving histogram bucket by rounding to ``bits`` significant bits.

    Buckets widen with magnitude, so the range need not be known in advance. Rounding uses Veltkamp
    splitting, which is much cheaper than a logarithm; clamping prevents its product from overflowing.
    Dividing by pi repopulates the low bits, which Spark's fast aggregation hash map relies on.
    """
    value = f"greatest(least(double({quoted(name)}), 1e290D), -1e290D)"
    scaled = f"({value} * {2 ** (53 - bits) + 1}D)"
    return f"(({scaled} - ({scaled} - {value})) / pi())"
