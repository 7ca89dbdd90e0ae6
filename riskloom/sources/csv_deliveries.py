"""Strict readers for external CSV files with headers. Every record is either parsed or rejected.

Columns are matched case-insensitively using each file's own header. A record is malformed if it has
a stray or unclosed quote or more fields than its header. Missing trailing fields and all of
``csv_fields.NULL_VALUES`` are read as null. By default each line is one record, so a malformed record
cannot corrupt adjacent ones and large files can be split across tasks. Set ``MULTI_LINE_SETTING`` to
``true`` in the session if quoted fields contain newlines; each file is then read whole by one task.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import csv_fields
from riskloom.functions.sql_text import to_select_exprs, quoted, text_literal
from riskloom.operators.columns import union_by_name
from riskloom.sources.csv_files import decode_sql, group_files_by_header
from riskloom.workspace import materialise

MULTI_LINE_SETTING = "spark.riskloom.csv.multiLine"
REJECTION_COLUMNS = ("_file_name", "_line", "_reason")

SOURCE_POSITION = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"

# Match a sequence of well-formed fields up to a line ending, or fall back to a single line.
_FIELD_PATTERN = rf'(?:{csv_fields.QUOTED_FIELD}|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"(?=[^\r\n])(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?![^\r\n])|[^\r\n]++)"
)


class MalformedCsvError(ValueError):
    """Raised when CSV input contains records that cannot be parsed."""


def read_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    text_columns: Collection[str] = (),
    first_rows: int | None = None,
) -> DataFrame:
    """Read CSV input, or its ``first_rows``, inferring types from all rows read. Raise if any is malformed."""
    column_types = dict.fromkeys(text_columns, "string")
    valid_df, rejected_df = read_csv_with_rejects(
        spark, path, column_types, encoding=encoding, first_rows=first_rows
    )
    if bad_row := rejected_df.first():
        raise MalformedCsvError(
            f"{bad_row.file_name} has a line with {bad_row.reason}: {bad_row.line[:200]}"
        )
    return valid_df


def read_csv_with_rejects(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    required: Iterable[str] = (),
    encoding: str = "UTF-8",
    first_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV input once; return the valid rows and the rejects (``file_name``, ``line``, ``reason``).

    Columns without an entry in ``column_types`` get the narrowest type that holds all their values.
    """
    records = _read_raw_records(spark, path, required, encoding)
    if first_rows is not None:
        records = records.orderBy("_place").limit(first_rows)
    records = records.drop("_place")
    columns = [name for name in records.columns if name not in REJECTION_COLUMNS]
    if untyped_columns := [name for name in columns if name not in column_types]:
        type_exprs = [
            csv_fields.type_name(f"max({csv_fields.infer_type_level(quoted(c))})")
            for c in untyped_columns
        ]
        inferred_types = (
            records.filter("_reason IS NULL").selectExpr(*type_exprs).first()
        )
        column_types = {
            **column_types,
            **dict(zip(untyped_columns, inferred_types, strict=True)),
        }

    cast_exprs = {
        name: csv_fields.parse_field(quoted(name), column_types[name])
        for name in columns
    }
    cast_error_exprs = [
        f"IF({quoted(name)} IS NOT NULL AND {cast_exprs[name]} IS NULL, "
        f"{text_literal(f'a value of {name} that is no {column_types[name]}')}, NULL)"
        for name in columns
        if name not in untyped_columns and column_types[name] != "string"
    ]
    reason_expr = f"coalesce({', '.join(['_reason', *cast_error_exprs])}) AS _reason"
    validated = records.selectExpr(
        "_file_name", "_line", reason_expr, *to_select_exprs(cast_exprs)
    )
    rejection_exprs = [
        f"IF(_reason IS NULL, NULL, {name}) AS {name}" for name in REJECTION_COLUMNS
    ]
    staged = materialise(
        validated.selectExpr(*rejection_exprs, *map(quoted, columns)), "delivery"
    )
    rejected_df = staged.filter("_reason IS NOT NULL").select(*REJECTION_COLUMNS)
    valid_df = staged.filter("_reason IS NULL").drop(*REJECTION_COLUMNS)
    return valid_df, rejected_df.toDF("file_name", "line", "reason")


def _read_raw_records(
    spark: SparkSession, path: str, required: Iterable[str], encoding: str
) -> DataFrame:
    """Return every record with its source position, rejection reason (if any) and fields as strings."""
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
    record_dfs = []
    for columns, header, files in group_files_by_header(
        spark, path, encoding, required, str.lower
    ):
        line_expr = decode_sql("value", encoding)
        if multi_line:
            line_expr = f"explode(regexp_extract_all(ltrim('\ufeff', {line_expr}), {text_literal(_RECORD_PATTERN)}, 0))"
        lines = spark.read.text(files, wholetext=multi_line).selectExpr(
            "_metadata", f"{line_expr} AS _line"
        )
        tokenised = lines.filter(
            f"_line NOT IN ('', {text_literal(header)})"
        ).selectExpr(
            f"{SOURCE_POSITION} AS _place",
            "_metadata.file_path AS _file_name",
            "_line",
            f"{csv_fields.split_fields('_line')} AS _fields",
        )
        reason_expr = f"""CASE
            WHEN _fields IS NULL THEN 'a stray or unclosed quote'
            WHEN size(_fields) > {len(columns)} THEN 'more fields than the header'
        END AS _reason"""
        field_exprs = {
            name: csv_fields.missing_to_null(f"get(_fields, {i})")
            for i, name in enumerate(columns)
        }
        record_dfs.append(
            tokenised.selectExpr(
                "_place",
                "_file_name",
                "_line",
                reason_expr,
                *to_select_exprs(field_exprs),
            )
        )
    return union_by_name(record_dfs)
