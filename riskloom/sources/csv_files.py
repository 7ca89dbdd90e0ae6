"""Write CSV files with headers losslessly, and read them back by column name."""

import codecs
import csv
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.sql_text import quoted, text_literal
from riskloom.operators import columns
from riskloom.sources import csv_numbers, storage

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark supports Latin-1 but not Windows-1252; the two differ only in this byte range.
_CP1252_EXTRA_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_CP1252_EXTRA_CHARS_AS_LATIN_1 = _CP1252_EXTRA_CHARS.encode("cp1252").decode("latin-1")
_NON_CP1252_PATTERN = rf"[^\x00-\x7F\xA0-\xFF{_CP1252_EXTRA_CHARS}]"


def write_csv(
    df: DataFrame, path: str, encoding: str = "UTF-8", all_finite: bool = False
) -> DataFrame:
    """Overwrite ``path`` with CSV files, including headers, and return the table read back.

    Null and NaN are written as empty fields, infinities as ``inf`` and ``-inf``, and unencodable
    characters as ``?``. Set ``all_finite`` to skip the per-value NaN and infinity handling.
    """
    storage.require_safe_overwrite(df.sparkSession, path)
    if (
        encoding == "UTF-8"
        and csv_numbers.supports_schema(df.schema)
        and not df.isEmpty()
    ):
        csv_numbers.write(df, path)
        return read_csv_columns(df.sparkSession, path, df.schema, multi_line=False)
    float_columns = (
        [] if all_finite else columns.columns_of_type(df, columns.FLOATING_TYPES)
    )
    format_exprs = {
        name: f"replace(string(nanvl({quoted(name)}, NULL)), 'Infinity', 'inf')"
        for name in float_columns
    }
    if _is_cp1252(encoding):
        for name in columns.text_columns(df):
            encodable = f"regexp_replace({quoted(name)}, {text_literal(_NON_CP1252_PATTERN)}, '?')"
            format_exprs[name] = _translate_sql(
                encodable, _CP1252_EXTRA_CHARS, _CP1252_EXTRA_CHARS_AS_LATIN_1
            )
    writer = columns.with_expressions(df, format_exprs).write.options(**_CSV_OPTIONS)
    writer.csv(
        path, mode="overwrite", encoding=_resolve_charset(encoding), lineSep="\n"
    )
    has_string_columns = bool(columns.text_columns(df))
    return _scan_csv(
        df.sparkSession,
        path,
        encoding,
        df.schema,
        multiLine=has_string_columns,
        lineSep="\n",
    )


def read_csv_columns(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    encoding: str = "UTF-8",
    line_end: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read only the columns in ``schema``, matching them by name against each file's header.

    Only empty fields are read as null, and a malformed value fails the job. Setting ``line_end``
    preserves other line breaks inside quoted fields. With ``multi_line`` disabled, fields must not
    contain line breaks, and large files are split across tasks.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    required_fields = {field.name: field for field in target_schema}
    dfs = []
    for names, header, files in group_files_by_header(
        spark, path, encoding, required_fields
    ):
        file_schema = StructType(
            [
                required_fields.get(name, StructField(name, StringType()))
                for name in names
            ]
        )
        if (
            encoding == "UTF-8"
            and csv_numbers.supports_schema(file_schema)
            and not multi_line
        ):
            lines = spark.read.text(files, lineSep=line_end)
            df = csv_numbers.parse_lines(
                lines.filter(f"value NOT IN ('', {text_literal(header)})"), file_schema
            )
        else:
            options = {"multiLine": multi_line, "lineSep": line_end, "mode": "FAILFAST"}
            df = _scan_csv(spark, files, encoding, file_schema, **options)
        dfs.append(df.selectExpr(*map(quoted, required_fields)))
    return columns.union_by_name(dfs)


def group_files_by_header(
    spark: SparkSession,
    path: str,
    encoding: str,
    required_columns: Iterable[str] = (),
    normalize_name: Callable[[str], str] = str,
) -> list[tuple[list[str], str, list[str]]]:
    """Return the column names, header line and files for each distinct header under ``path``."""
    groups = []
    for header, files in storage.group_files_by_first_line(
        spark, path, encoding
    ).items():
        names = [
            normalize_name(name) or f"_c{i}"
            for i, name in enumerate(next(csv.reader([header])))
        ]
        if missing := sorted(set(required_columns) - set(names)):
            raise columns.MissingColumnsError(
                f"{files[0]} lacks required columns: {', '.join(missing)}"
            )
        if len(set(names)) < len(names):
            raise ValueError(f"{files[0]} has two columns of the same name")
        groups.append((names, header, [storage.escape_glob(name) for name in files]))
    if not groups:
        raise ValueError(f"No file at {path} has a header")
    return groups


def decode_sql(expr: str, encoding: str) -> str:
    """Return SQL that decodes a column of raw bytes loaded by Spark's text reader."""
    if codecs.lookup(encoding).name == "utf-8":
        return expr
    expr = f"decode(binary({expr}), {text_literal(_resolve_charset(encoding))})"
    return (
        _translate_sql(expr, _CP1252_EXTRA_CHARS_AS_LATIN_1, _CP1252_EXTRA_CHARS)
        if _is_cp1252(encoding)
        else expr
    )


def _scan_csv(
    spark: SparkSession,
    path: str | list[str],
    encoding: str,
    schema: StructType,
    **options,
) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, positiveInf="inf", negativeInf="-inf")
    df = reader.csv(path, schema, encoding=_resolve_charset(encoding), **options)
    if not _is_cp1252(encoding):
        return df
    decode_exprs = {
        name: _translate_sql(
            quoted(name), _CP1252_EXTRA_CHARS_AS_LATIN_1, _CP1252_EXTRA_CHARS
        )
        for name in columns.text_columns(df)
    }
    return columns.with_expressions(df, decode_exprs)


def _is_cp1252(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "cp1252"


def _resolve_charset(encoding: str) -> str:
    return "ISO-8859-1" if _is_cp1252(encoding) else encoding


def _translate_sql(expr: str, from_chars: str, to_chars: str) -> str:
    return f"translate({expr}, {text_literal(from_chars)}, {text_literal(to_chars)})"
