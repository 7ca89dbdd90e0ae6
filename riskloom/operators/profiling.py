"""Data profiling: table shape, missing values, duplicates and value frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import FractionalType, IntegralType, StringType

from riskloom.functions.numeric import format_percent
from riskloom.functions.sql_text import to_select_exprs, quoted, text_literal
from riskloom.operators.columns import columns_of_type, nan_to_null
from riskloom.operators.encoding import category_counts
from riskloom.operators.order_statistics import compute_column_order_statistics
from riskloom.operators.ranking import add_row_number
from riskloom.sources.small_tables import create_local_dataframe

MEDIAN_RANK_ERROR = 0.0009

_COLUMN_KINDS = {
    "integer_columns": IntegralType,
    "float_columns": FractionalType,
    "string_columns": StringType,
}


def shape(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and column names grouped by data type."""
    column_list_exprs = {}
    for alias, data_type in _COLUMN_KINDS.items():
        name_literals = ", ".join(map(text_literal, columns_of_type(df, data_type)))
        column_list_exprs[alias] = f"CAST(array({name_literals}) AS array<string>)"
    return df.selectExpr(
        "count(1) AS row_count",
        f"{len(df.columns)} AS column_count",
        *to_select_exprs(column_list_exprs),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the missing (null or NaN) and non-missing values in each column."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    name_literals = ", ".join(map(text_literal, df.columns))
    return (
        nan_to_null(df)
        .selectExpr(
            "count(1) AS rows",
            f"map_from_arrays(array({name_literals}), array({count_exprs})) AS held",
        )
        .selectExpr("rows", "explode_outer(held) AS (column_name, value_count)")
        .selectExpr("column_name", "rows - value_count AS missing_count", "value_count")
    )


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = MEDIAN_RANK_ERROR
) -> DataFrame:
    """Count each column's finite values and estimate their median, usually in a single scan.

    The estimate's rank is always within ``rank_error`` of the median's, as a fraction of the value count.
    """
    stats = compute_column_order_statistics(df, columns, ["n div 2"], rank_error)
    return create_local_dataframe(
        df.sparkSession,
        [
            (c, stats[c].count, *stats[c].at_rank) if c in stats else (c, 0, None)
            for c in columns
        ],
        "column_name string, value_count bigint, median_value double",
    )


def count_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row counting duplicate keys and fully duplicated rows, excluding first occurrences.

    Null and NaN are treated as the same missing value and compare equal.
    """
    distinct_rows = (
        nan_to_null(df)
        .groupBy(*map(quoted, df.columns))
        .agg(expr("count(1) AS _copies"))
    )
    distinct_keys = distinct_rows.groupBy(*map(quoted, key_columns)).agg(
        expr("sum(_copies) AS _rows"), expr("count(1) AS _variants")
    )
    return distinct_keys.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        "coalesce(sum(_rows - 1), 0) AS repeated_keys",
        "coalesce(sum(_rows - _variants), 0) AS repeated_rows",
    )


def flag_duplicates(df: DataFrame, column: str, order: str) -> DataFrame:
    """Add ``is_repeat``, true if a row earlier in ``order`` has the same value (null-safe comparison)."""
    first_seen = df.groupBy(expr(f"{quoted(column)} AS _value")).agg(
        F.min(order).alias("_first")
    )
    return (
        df.join(first_seen, expr(f"{quoted(column)} <=> _value"))
        .withColumn("is_repeat", expr(f"{quoted(order)} > _first"))
        .drop("_value", "_first")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of string columns and rank them by descending frequency."""
    counts = category_counts(df, columns)
    ranked = add_row_number(
        counts, "count_rank", [desc("row_count"), "category"], ["column_name"]
    )
    return ranked.withColumn("count_rank", expr("int(count_rank)"))


def compute_class_distribution(df: DataFrame, label_column: str) -> DataFrame:
    """Return each non-null class's row count and its percentage of all rows, including unlabelled ones."""
    total_rows = df.selectExpr("count(1)").scalar()
    counts = (
        df.filter(col(label_column).isNotNull())
        .groupBy(label_column)
        .agg(expr("count(1) AS rows"))
    )
    return counts.withColumn("total", total_rows).select(
        label_column,
        "rows",
        expr("100D * rows / total AS percentage"),
        format_percent("rows", "total").alias("label"),
    )
