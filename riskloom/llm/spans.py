"""Column expressions for the text spans detected by the scanners.

A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, and a ``score`` that is
null for fixed-pattern matches. A document's spans are sorted by ``start``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    greatest,
    lit,
    struct,
    substr,
    substring,
    transform,
    when,
)

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, score: double>>"


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[kind]``. Overlapping spans are merged and use the first span's kind."""

    def redact_span(acc: Column, span: Column) -> Column:
        prefix = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = concat(prefix, lit("["), span["kind"], lit("]"))
        segment = when(span["start"] >= acc["end"], redacted).otherwise("")
        end = greatest(acc["end"], span["end"])
        return struct(concat(acc["text"], segment).alias("text"), end.alias("end"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(spans, initial, redact_span, append_remainder)
