"""Cleaning job: impute missing values in the labelled feature table without scaling the features."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql_text import quoted
from riskloom.operators.columns import numeric_columns
from riskloom.operators.preparation import Preparation
from riskloom.plans.catalog import KEY, LABEL
from riskloom.plans.feature_matrix import LABELLED_TABLE, build_feature_tables
from riskloom.sources.csv_files import write_csv
from riskloom.sources.tables import read_table, table_path
from riskloom.workspace import scratch_path

CLEANED_TABLE = "features_cleaned"


def impute_medians(df: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite values with each feature's median, and drop empty features."""
    preparation = Preparation.fit(df, numeric_columns(df, exclude=(KEY, LABEL)))
    return preparation.fill(df, keep=(KEY, LABEL))


def require_no_missing_values(df: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails the consuming job at the first row containing null or NaN."""
    column_list = ", ".join(map(quoted, df.columns))
    # array_contains returns null rather than false if there is no match and the array contains a null.
    is_complete = f"array_contains(array({column_list}), double('nan')) IS FALSE"
    error_message = f"concat('A value is still missing for application ', {KEY})"
    return df.filter(f"assert_true({is_complete}, {error_message}) IS NULL")


def write_cleaned_table(
    spark: SparkSession, feature_folder: str, output_folder: str
) -> DataFrame:
    """Clean the saved labelled feature table, write it as CSV with a header and return the written data."""
    cleaned = impute_medians(read_table(spark, feature_folder, LABELLED_TABLE))
    path = table_path(output_folder, CLEANED_TABLE, "csv")
    return write_csv(require_no_missing_values(cleaned), path, all_finite=True)


def export_cleaned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and clean features in a scratch folder, and return the export without category columns."""
    scratch_folder = scratch_path(spark, "cleaned")
    layout = build_feature_tables(spark, folder, scratch_folder).layout
    cleaned = write_cleaned_table(spark, scratch_folder, scratch_folder)
    double_layout = replace(layout, form=dict.fromkeys(layout.form, "double"))
    return double_layout.compact(
        cleaned, {KEY: f"bigint({KEY})", LABEL: f"bigint({LABEL})"}
    )
