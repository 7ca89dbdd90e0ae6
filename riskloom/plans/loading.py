"""Ingestion job that loads the eight CSV sources into typed tables and quarantines rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from riskloom.concurrency import map_concurrently
from riskloom.functions.csv_fields import FIELD_TYPES
from riskloom.functions.sql_text import quoted, text_literal
from riskloom.operators.columns import explode_rows, union_by_name
from riskloom.plans.catalog import SCHEMAS, SOURCE_TABLES
from riskloom.plans.feature_matrix import REQUIRED_COLUMNS
from riskloom.sources.csv_deliveries import read_csv_with_rejects
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.sources.tables import table_path, write_tables

REJECTED_TABLE = "source_lines_rejected"


def load_sources(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load ``<table>.csv`` for each source and return the ``build_load_report`` result for the output.

    Known columns use their declared types and the rest are inferred. Malformed lines and lines with
    type mismatches are quarantined with their source file and rejection reason. Nothing is written if
    any file is missing a required column.
    """

    def read_source(name: str) -> tuple[DataFrame, DataFrame]:
        column_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(SCHEMAS[name])
        }
        path = table_path(input_folder, name, "csv")
        valid_df, rejected_df = read_csv_with_rejects(
            spark, path, column_types, REQUIRED_COLUMNS[name]
        )
        return valid_df, rejected_df.selectExpr(
            f"{text_literal(name)} AS table_name", "*"
        )

    valid_dfs, rejected_dfs = zip(
        *map_concurrently(spark, read_source, SOURCE_TABLES), strict=True
    )
    outputs = dict(zip(SOURCE_TABLES, valid_dfs, strict=True)) | {
        REJECTED_TABLE: union_by_name(rejected_dfs)
    }
    *valid_dfs, rejected_df = write_tables(outputs, output_folder)
    return build_load_report(
        dict(zip(SOURCE_TABLES, valid_dfs, strict=True)), rejected_df
    )


def build_load_report(
    tables: dict[str, DataFrame], rejected_df: DataFrame
) -> DataFrame:
    """Compute control totals for reconciliation with the source, one row per table and column.

    Each row has the table's ``loaded_rows`` and ``rejected_lines``, plus the column's non-null count,
    exact distinct count and ``magnitude``: the sum of finite absolute values, or of lengths for
    string columns.
    """
    spark = rejected_df.sparkSession
    rejected_counts = dict(rejected_df.groupBy("table_name").count().collect())
    loaded_counts = map_concurrently(spark, lambda df: df.count(), tables.values())
    column_records = [
        (name, column, row_count, rejected_counts.get(name, 0))
        for (name, df), row_count in zip(tables.items(), loaded_counts, strict=True)
        for column in df.columns
    ]
    columns_df = create_local_dataframe(
        spark,
        [(column_id, *record) for column_id, record in enumerate(column_records)],
        "number int, table_name string, column_name string, loaded_rows bigint, rejected_lines bigint",
    )
    column_ids = {
        record[:2]: column_id for column_id, record in enumerate(column_records)
    }

    def build_unpivot_exprs(
        table_name: str, column: str, column_type: str
    ) -> dict[str, str]:
        exprs_by_type = {
            data_type: f"{data_type}({quoted(column) if data_type == column_type else 'NULL'})"
            for data_type in FIELD_TYPES
        }
        return {"number": str(column_ids[table_name, column]), **exprs_by_type}

    unpivoted_df = union_by_name(
        explode_rows(df, [], [build_unpivot_exprs(name, *field) for field in df.dtypes])
        for name, df in tables.items()
    )
    size_expr = (
        "coalesce(abs(double(`bigint`)), abs(`double`), length(`string`)) AS size"
    )
    value_counts_df = (
        unpivoted_df.groupBy("number", *FIELD_TYPES)
        .count()
        .selectExpr("number", "count", size_expr)
    )
    totals_df = (
        value_counts_df.filter("size IS NOT NULL")
        .groupBy("number")
        .agg(
            expr("sum(count) AS value_count"),
            expr("count(1) AS distinct_values"),
            expr("sum(IF(size < double('inf'), size * count, 0)) AS magnitude"),
        )
    )
    return columns_df.join(totals_df, "number", "left").drop("number").fillna(0)
