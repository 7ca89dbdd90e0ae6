"""Arithmetic for features. A missing value is always null, never NaN."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import quoted

DAYS_PER_BANKING_YEAR = 360


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns. A non-zero value divided by zero gives infinity with that value's sign."""
    num = f"double({quoted(numerator)})"
    denom = f"double({quoted(denominator)})"
    return expr(f"nanvl(IF({denom} = 0, {num} * double('inf'), {num} / {denom}), NULL)")


def difference(minuend: str, subtrahend: str) -> Column:
    """Subtract two columns, returning null where the result is undefined."""
    return expr(
        f"nanvl(double({quoted(minuend)}) - double({quoted(subtrahend)}), NULL)"
    )


def excess(value_col: str, limit_col: str) -> Column:
    """Return ``value_col - limit_col`` if positive; zero otherwise, or if either is missing."""
    diff = f"({quoted(value_col)} - {quoted(limit_col)})"
    return expr(f"IF({diff} > 0 AND NOT isnan({diff}), {diff}, 0)")


def sentinel_to_null(col_name: str, sentinel: int) -> Column:
    """Replace the column's missing-value sentinel with null."""
    return expr(f"nullif({quoted(col_name)}, {sentinel})")


def days_to_years(col_name: str) -> Column:
    """Convert a signed day offset to an absolute duration in 360-day banking years."""
    return expr(f"abs({quoted(col_name)} / {DAYS_PER_BANKING_YEAR})")


def format_percent(count_col: str, total_col: str) -> Column:
    """Format the ratio of two counts as a percentage such as ``8.0%``, rounding half to even.

    Uses integer arithmetic, because a double cannot distinguish an exact tie from a near tie.
    """
    scaled = f"({quoted(count_col)} * 1000L)"
    total = quoted(total_col)
    quotient = f"({scaled} div {total})"
    tenths = f"({quotient} + int(2 * ({scaled} % {total}) + {quotient} % 2 > {total}))"
    return expr(f"concat({tenths} div 10, '.', {tenths} % 10, '%')")
