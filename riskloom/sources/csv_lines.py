"""Parse CSV files line by line, so that a malformed line cannot corrupt other records.

A *line table* has the columns ``file_name``, ``line`` and ``line_id``, which increases within each
file. A *schema* is ``{column: type}`` in file order, with types from ``csv_fields.FIELD_TYPES``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.functions import csv_fields
from riskloom.functions.sql_text import to_select_exprs, quoted, text_literal
from riskloom.operators.columns import explode_rows
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ranking import add_running_total

CsvSchema = Mapping[str, str]

LINE_COLUMNS = ("line_id", "file_name", "line")
IDS_PER_BUCKET = 1 << 15


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files as a line table; ``file_name`` is the file's full path.

    ``line_id`` is the byte offset of the file split plus the line's row number within it. Each line
    takes at least one byte, so IDs increase across splits without any task reading a whole file.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS arrival",
        "value AS line",
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY file_name, split_start ORDER BY arrival)"
    )
    return lines.selectExpr(
        f"split_start + {row_number_expr} AS line_id", "file_name", "line"
    )


def filter_data_lines(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Drop empty lines and header lines anywhere in a file."""
    header_prefix = text_literal(f"{next(iter(schema))},")
    return lines.filter(f"line != '' AND NOT startswith(line, {header_prefix})")


def parse_records(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Parse each record into typed columns and add an ``accepted`` flag.

    A record is rejected, with all its fields set to null, if it has a stray or unclosed quote, too
    many fields or a value that is invalid for its type. Missing trailing fields are null.
    """
    raw_columns = _raw_column_names(schema)
    parse_exprs = {
        name: csv_fields.parse_field(raw_columns[name], field_type)
        for name, field_type in schema.items()
    }
    type_checks = [
        f"({raw_columns[name]} IS NULL OR {quoted(name)} IS NOT NULL)"
        for name in schema
    ]
    return (
        _split_fields(lines, schema)
        .selectExpr("*", *to_select_exprs(parse_exprs))
        .selectExpr("*", f"{' AND '.join(['intact', *type_checks])} AS accepted")
        .selectExpr(
            *LINE_COLUMNS,
            "accepted",
            *to_select_exprs(
                {name: f"IF(accepted, {quoted(name)}, NULL)" for name in schema}
            ),
        )
    )


def infer_types(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Infer the type and count non-null values per file and column, using well-formed records."""
    raw_columns = _raw_column_names(schema)
    type_levels = {
        raw_col: f"IF(intact, {csv_fields.infer_type_level(raw_col)}, NULL)"
        for raw_col in raw_columns.values()
    }
    agg_exprs = [
        f"struct(max({raw_col}) AS level, count({raw_col}) AS size) AS {raw_col}"
        for raw_col in type_levels
    ]
    file_stats = (
        _split_fields(lines, schema)
        .selectExpr("file_name", "intact", *to_select_exprs(type_levels))
        .groupBy("file_name")
        .agg(expr("any(intact) AS has_records"), *map(expr, agg_exprs))
        .filter("has_records")
    )
    row_exprs = [
        {
            "column_name": text_literal(name),
            "inferred_type": csv_fields.type_name(f"{raw_col}.level"),
            "value_count": f"{raw_col}.size",
        }
        for name, raw_col in raw_columns.items()
    ]
    return explode_rows(file_stats, ["file_name"], row_exprs)


def limit_records_per_file(
    lines: DataFrame,
    schema: CsvSchema,
    limit: int | None = None,
    ids_per_run: int = IDS_PER_BUCKET,
) -> DataFrame:
    """Add ``record_no`` and keep the first ``limit`` records of each file, or all if it is None.

    Records are first counted per bucket of ``ids_per_run`` line IDs to get each bucket's offset.
    Buckets can then be numbered independently regardless of file size, and those past the limit are
    dropped before their records are sorted.
    """
    bucket_keys = ["file_name", "run"]
    bucketed = filter_data_lines(lines, schema).selectExpr(
        "*", f"line_id div {ids_per_run} AS run"
    )
    bucket_counts = bucketed.groupBy(*bucket_keys).agg(expr("count(1) AS size"))
    offsets = add_running_total(
        bucket_counts, col("size"), "so_far", ["run"], ["file_name"]
    ).selectExpr(*bucket_keys, "so_far - size AS before")
    if limit is not None:
        offsets = broadcast_if_small(offsets.filter(f"before < {limit}"))
    row_number_expr = "row_number() OVER (PARTITION BY file_name, run ORDER BY line_id)"
    numbered = bucketed.join(offsets, bucket_keys).selectExpr(
        "file_name", f"before + {row_number_expr} AS record_no", "line_id", "line"
    )
    return numbered if limit is None else numbered.filter(f"record_no <= {limit}")


def _raw_column_names(schema: CsvSchema) -> dict[str, str]:
    return {name: f"_text_{position}" for position, name in enumerate(schema)}


def _split_fields(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Split records into raw string fields (null if missing) and flag well-formed ones as ``intact``."""
    field_exprs = {
        raw_col: csv_fields.missing_to_null(f"get(fields, {position})")
        for position, raw_col in enumerate(_raw_column_names(schema).values())
    }
    return (
        filter_data_lines(lines, schema)
        .selectExpr(*LINE_COLUMNS, f"{csv_fields.split_fields('line')} AS fields")
        .selectExpr(
            *LINE_COLUMNS,
            f"fields IS NOT NULL AND size(fields) <= {len(schema)} AS intact",
            *to_select_exprs(field_exprs),
        )
    )
