"""Helpers for selecting, validating and reshaping DataFrame columns."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskloom.functions.sql_text import to_select_exprs, quoted, text_literal

FLOATING_TYPES = (FloatType, DoubleType)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def columns_of_type(
    df: DataFrame, data_type: type | tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns whose type is an instance of ``data_type``, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, all of which are treated as categorical."""
    return columns_of_type(df, StringType, exclude)


def require_columns(df: DataFrame, table_name: str, required: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has all the required columns."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"Table {table_name} lacks required columns: {', '.join(missing)}"
        )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, in a single projection."""
    passthrough = {name: quoted(name) for name in df.columns}
    return df.selectExpr(*to_select_exprs({**passthrough, **expressions}))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so that aggregates and comparisons skip it."""
    return with_expressions(
        df,
        {
            name: f"nanvl({quoted(name)}, NULL)"
            for name in columns_of_type(df, FLOATING_TYPES)
        },
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows(
    df: DataFrame, id_columns: Sequence[str], row_exprs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per ``{column: SQL expression}`` mapping in ``row_exprs``."""
    structs = ", ".join(
        f"struct({', '.join(to_select_exprs(exprs))})" for exprs in row_exprs
    )
    return df.selectExpr(*map(quoted, id_columns), f"inline(array({structs}))")


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns to ``(*id_columns, column_name, category)``, keeping nulls."""
    if not columns:
        null_row = {"column_name": text_literal(None), "category": text_literal(None)}
        return explode_rows(df, id_columns, [null_row]).filter("false")
    row_exprs = [
        {"column_name": text_literal(name), "category": quoted(name)}
        for name in columns
    ]
    return explode_rows(df, id_columns, row_exprs)
