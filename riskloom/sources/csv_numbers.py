"""Batched CSV formatting and parsing of numeric-only tables using Arrow.

Spark uses big-integer arithmetic to format and parse 17-digit doubles, which dominates the export
time of a wide table. Arrow produces the same values several times faster.
"""

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

_SUPPORTED_TYPES = (IntegralType, DoubleType)

# These options make the CSV writer emit a line verbatim, unless it contains a reserved character.
_RAW_LINE_OPTIONS = {
    "sep": "\x01",
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RESERVED_CHARS = set("\x00\x01\r\n")

_ROWS_PER_BATCH = 2_500


def supports_schema(schema: StructType) -> bool:
    """Check for multiple columns, all integral or double, with names that are safe to write verbatim."""
    names = "".join(schema.names)
    is_safe_header = _RESERVED_CHARS.isdisjoint(names) and not names.startswith("#")
    return (
        is_safe_header
        and len(schema) > 1
        and all(isinstance(field.dataType, _SUPPORTED_TYPES) for field in schema)
    )


def write(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers, using empty fields for null and NaN."""
    header_buffer = io.StringIO()
    csv.writer(header_buffer).writerow(df.columns)
    header = header_buffer.getvalue().removesuffix("\r\n")

    def format_column(column: pa.Array) -> pa.Array:
        if not pa.types.is_floating(column.type):
            return column.cast(pa.string())
        encoded = column.dictionary_encode()
        strings = encoded.dictionary.cast(pa.string())
        # Append ".0" to integer-valued doubles so that readers infer the correct type.
        is_integral = pc.ascii_is_decimal(pc.ascii_ltrim(strings, "-"))
        strings = pc.if_else(
            is_integral, pc.binary_join_element_wise(strings, "0", "."), strings
        )
        return pc.if_else(pc.is_nan(encoded.dictionary), "", strings).take(
            encoded.indices
        )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": [header]})
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                fields = map(format_column, batch.slice(start, _ROWS_PER_BATCH).columns)
                lines = pc.binary_join_element_wise(
                    *fields, ",", null_handling="replace"
                )
                yield pa.record_batch({"line": lines})

    lines = df.toDF(*_positional_schema(df.schema).names).mapInArrow(
        format_batches, "line string"
    )
    lines.write.options(**_RAW_LINE_OPTIONS).csv(path, mode="overwrite", lineSep="\n")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a column of CSV lines into typed rows. A malformed value fails the job."""
    positional_schema = _positional_schema(schema)
    arrow_schema = to_arrow_schema(positional_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert_options = arrow_csv.ConvertOptions(
            column_types=arrow_schema, null_values=[""]
        )
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                data = "\n".join(
                    [*batch[0].slice(start, _ROWS_PER_BATCH).to_pylist(), ""]
                ).encode()
                read_options = arrow_csv.ReadOptions(
                    use_threads=False,
                    block_size=len(data),
                    column_names=arrow_schema.names,
                )
                yield from arrow_csv.read_csv(
                    pa.py_buffer(data), read_options, None, convert_options
                ).to_batches()

    return lines.mapInArrow(parse_batches, positional_schema).toDF(*schema.names)


def _positional_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(schema)]
    )
