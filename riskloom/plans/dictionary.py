"""Read and audit the data dictionary, a Windows-1252 CSV file describing the source columns."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.profiling import flag_duplicates
from riskloom.sources.csv_files import read_csv_columns

logger = logging.getLogger(__name__)

ENCODING = "windows-1252"
SCHEMA = "entry_id bigint, table_name string, column_name string, description string"


def read_dictionary(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the data dictionary CSV file."""
    return read_csv_columns(spark, path, SCHEMA, ENCODING, line_sep)


def audit_dictionary(dictionary_df: DataFrame) -> DataFrame:
    """Flag entries that duplicate an earlier entry's column name, and log the counts."""
    flagged_df = flag_duplicates(dictionary_df, "column_name", order="entry_id")
    row_count, duplicate_count = flagged_df.selectExpr(
        "count(1)", "count_if(is_repeat)"
    ).first()
    logger.info(
        "The dictionary has %d entries with columns %s; %d repeat a name",
        row_count,
        ", ".join(dictionary_df.columns),
        duplicate_count,
    )
    return flagged_df
