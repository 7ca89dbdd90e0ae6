"""Data profiling reports for inspecting the source tables before feature engineering."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from riskloom.concurrency import map_concurrently
from riskloom.functions.sql_text import text_literal
from riskloom.operators import profiling
from riskloom.operators.columns import (
    explode_rows,
    numeric_columns,
    union_by_name,
    text_columns,
)
from riskloom.operators.encoding import MISSING_SUFFIX, category_counts
from riskloom.operators.narrowing import narrowest_types
from riskloom.operators.packing import PackedTable
from riskloom.operators.ranking import add_row_number
from riskloom.plans.applications import (
    read_applications,
    union_applications,
    drop_unknown_gender,
)
from riskloom.plans.catalog import (
    CREDIT_KEY,
    HISTORY_TABLES,
    KEY,
    LABEL,
    LOAN_KEY,
    SOURCE_TABLES,
)
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.sources.tables import read_table, read_tables, write_table
from riskloom.workspace import scratch_path

# The expected unique key of each monthly or payment table.
HISTORY_KEYS = {
    "bureau_balance": (CREDIT_KEY, "months_balance"),
    "pos_cash_balance": (LOAN_KEY, "months_balance"),
    "installments_payments": (LOAN_KEY, "num_instalment_number"),
    "credit_card_balance": (LOAN_KEY, "months_balance"),
}


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source table's shape and its integer, float and string columns."""
    return _profile_tables(
        spark, folder, SOURCE_TABLES, lambda _, df: profiling.shape(df)
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing and non-missing values in every column of every source table."""
    return _profile_tables(
        spark, folder, SOURCE_TABLES, lambda _, df: profiling.count_missing_values(df)
    )


def history_repeat_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys and duplicate rows in the monthly and payment tables."""

    def count_table_duplicates(table_name: str, df: DataFrame) -> DataFrame:
        return profiling.count_duplicates(df, HISTORY_KEYS[table_name])

    return _profile_tables(spark, folder, list(HISTORY_KEYS), count_table_duplicates)


def approximate_history_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median of every numeric history column, excluding ids."""

    def compute_medians(_: str, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in numeric_columns(df) if not name.startswith("sk_id_")
        ]
        return profiling.approximate_medians(df, value_columns)

    return _profile_tables(spark, folder, HISTORY_TABLES, compute_medians)


def history_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history table's one-hot encoding categories, sorted with nulls last."""

    def get_categories(_: str, df: DataFrame) -> DataFrame:
        string_columns = text_columns(df)
        null_rows = [(name, None) for name in string_columns]
        categories = category_counts(df, string_columns).drop("row_count")
        return categories.union(
            create_local_dataframe(
                spark, null_rows, "column_name string, category string"
            )
        )

    ranked = add_row_number(
        _profile_tables(spark, folder, HISTORY_TABLES, get_categories),
        "position",
        order=[asc_nulls_last("category")],
        groups=["table_name", "column_name"],
    )
    return ranked.selectExpr(
        "table_name",
        "column_name",
        "int(position) AS position",
        "category",
        f"concat(column_name, '_', coalesce(category, '{MISSING_SUFFIX}')) AS indicator",
    )


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched applications, unmatched applications and orphan rows per history table.

    The join keys of all tables are counted in a single aggregation to avoid five outer joins.
    """
    table_names = [name for name in SOURCE_TABLES if name != "bureau_balance"]
    tables = read_tables(spark, folder, table_names)
    applications = union_applications(
        tables.pop("application_train"), tables.pop("application_test")
    )
    sources = {"applications": drop_unknown_gender(applications), **tables}
    source_ids = {name: index for index, name in enumerate(sources)}
    rows_per_key = (
        union_by_name(
            sources[name].selectExpr(KEY, f"{source_ids[name]} AS origin")
            for name in sources
        )
        .groupBy(KEY)
        .agg(
            *(
                expr(f"count_if(origin = {source_ids[name]}) AS {name}")
                for name in sources
            )
        )
    )
    totals = rows_per_key.selectExpr(*(f"""struct(
                count_if({name} > 0) AS block_rows,
                coalesce(sum(IF({name} > 0, applications, 0)), 0) AS matched_applications,
                coalesce(sum(IF({name} = 0, applications, 0)), 0) AS unmatched_applications,
                coalesce(sum(IF(applications = 0, {name}, 0)), 0) AS unused_rows
            ) AS {name}""" for name in tables))
    rows = [{"table_name": text_literal(name), "counts": name} for name in tables]
    return explode_rows(totals, [], rows).select("table_name", "counts.*")


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency and rank of every categorical value in the training applications."""
    applications = read_table(spark, folder, "application_train")
    return profiling.value_counts(applications, text_columns(applications))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return repaid and defaulted loans as a percentage of all applications, including unlabelled ones."""
    distribution = profiling.compute_class_distribution(
        read_applications(spark, folder), LABEL
    )
    return distribution.withColumnRenamed("rows", "applications")


def narrow_numeric_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training applications with downcast numeric columns and return the type mapping."""
    applications = read_table(spark, folder, "application_train")
    packed = PackedTable.of(applications, KEY)
    downcast_types = narrowest_types(packed)
    write_table(
        packed.unpack(downcast_types), scratch_path(spark, "narrow"), "applications"
    )
    source_types = dict(applications.dtypes)
    return create_local_dataframe(
        spark,
        [(name, source_types[name], dtype) for name, dtype in downcast_types.items()],
        "column_name string, source_type string, narrow_type string",
    )


def _profile_tables(
    spark: SparkSession,
    folder: str,
    table_names: Sequence[str],
    profile_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    def profile_table(table_name: str) -> DataFrame:
        profile = profile_fn(table_name, read_table(spark, folder, table_name))
        return profile.selectExpr(f"{text_literal(table_name)} AS table_name", "*")

    return union_by_name(map_concurrently(spark, profile_table, table_names))
