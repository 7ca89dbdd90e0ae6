"""CSV ingestion and export of application data exchanged with other teams."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.applications import with_payment_rate
from riskloom.sources import csv_lines
from riskloom.sources.csv_files import read_csv_columns, write_csv
from riskloom.sources.tables import (
    read_repartitioned,
    read_table,
    table_path,
    write_tables,
)
from riskloom.workspace import checkpoint, scratch_path

ACCEPTED_TABLE = "applications_accepted"
REJECTED_TABLE = "lines_rejected"
TRIAL_RECORD_LIMIT = 20_000

# The fields of an input CSV line, in order.
INPUT_SCHEMA = {
    "sk_id_curr": "bigint",
    "target": "bigint",
    "code_gender": "string",
    "organization_type": "string",
    "days_birth": "bigint",
    "amt_credit": "double",
    "amt_annuity": "double",
    "ext_source_2": "double",
}

# The columns read back from an export for analyst review.
REVIEW_COLUMNS = (
    "sk_id_curr",
    "target",
    "organization_type",
    "days_employed",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "payment_rate",
)


def ingest_lines(
    lines: DataFrame, output_folder: str, cap: int | None = None
) -> DataFrame:
    """Parse raw CSV lines, write valid records to a typed table and quarantine the rejected lines.

    If ``cap`` is set, at most that many records are read per file. Returns every record read, with
    an ``accepted`` flag indicating which table it was written to.
    """
    if cap is not None:
        lines = csv_lines.limit_records_per_file(lines, INPUT_SCHEMA, cap)
    parsed = csv_lines.parse_records(lines, INPUT_SCHEMA)
    records = checkpoint(
        parsed.selectExpr(
            "file_name",
            "line_id",
            "IF(accepted, NULL, line) AS line",
            "accepted",
            *INPUT_SCHEMA,
        )
    )
    outputs = {
        ACCEPTED_TABLE: records.filter("accepted").select(
            "file_name", "line_id", *INPUT_SCHEMA
        ),
        REJECTED_TABLE: records.filter("NOT accepted").select(*csv_lines.LINE_COLUMNS),
    }
    write_tables(outputs, output_folder)
    return records.drop("line")


def ingest_files(
    spark: SparkSession, input_folder: str, output_folder: str, cap: int | None = None
) -> DataFrame:
    """Run ``ingest_lines`` on a folder of CSV files."""
    return ingest_lines(csv_lines.read_lines(spark, input_folder), output_folder, cap)


def csv_ingest_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw CSV lines into a scratch folder and return each record with its ``accepted`` flag."""
    lines = read_repartitioned(spark, folder, "application_csv")
    return ingest_lines(lines, scratch_path(spark, "ingest")).drop("file_name")


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types for each input file to identify senders of malformed data."""
    lines = read_repartitioned(spark, folder, "application_csv")
    return csv_lines.infer_types(lines, INPUT_SCHEMA)


def csv_first_rows(
    spark: SparkSession, folder: str, cap: int | None = TRIAL_RECORD_LIMIT
) -> DataFrame:
    """Return the first ``cap`` records of each input file for a trial run."""
    lines = read_table(spark, folder, "application_csv")
    return csv_lines.limit_records_per_file(lines, INPUT_SCHEMA, cap)


def csv_export_and_select(spark: SparkSession, folder: str) -> DataFrame:
    """Export the training applications with their payment rate as CSV and read back ``REVIEW_COLUMNS``."""
    applications = with_payment_rate(read_table(spark, folder, "application_train"))
    path = table_path(scratch_path(spark, "export"), "applications", "csv")
    write_csv(applications, path)
    return read_csv_columns(
        spark, path, applications.select(*REVIEW_COLUMNS).schema, line_end="\n"
    )
