"""Categorical encoding: one-hot indicators, or integer codes in order of first appearance.

Values are compared exactly, so case, whitespace and Unicode normalization form all matter.
"""

import re
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from riskloom.functions.sql_text import to_select_exprs, quoted, text_literal
from riskloom.operators.columns import unpivot_categories, with_expressions
from riskloom.operators.ranking import add_row_number
from riskloom.sources.small_tables import load_rows, save_rows

MAX_INDICATORS_SETTING = "spark.riskloom.maxIndicators"
MAX_INDICATORS = 20_000
MAX_INLINE_CODES = 200
MISSING_SUFFIX = "nan"
MISSING_CODE = -1

_STORED_SCHEMA = (
    "column_name string, categories array<string>, indicators array<string>"
)

# Line breaks would split a CSV header, and "${" would trigger Spark SQL variable substitution.
_UNSAFE_IN_NAMES = re.compile(r"[\r\n\x00]|\$(?=\{)")


class TooManyCategoriesError(ValueError):
    """Raised when the columns have too many distinct values to one-hot encode."""


@dataclass(frozen=True)
class Indicator:
    """A 0/1 column called ``name`` that is 1 where ``column`` equals ``value`` (null-safe)."""

    column: str
    value: str | None
    name: str

    @property
    def label(self) -> str:
        """The unsanitized ``column_value`` label for reports; unlike ``name``, not always unique."""
        return _base_indicator_name(self.column, self.value)

    @property
    def condition(self) -> str:
        """A SQL predicate that is true where the indicator is 1 and false otherwise."""
        return f"{quoted(self.column)} <=> {text_literal(self.value)}"


@dataclass(frozen=True)
class Vocabulary:
    """One-hot indicators for string columns, ordered by column, then code point, with nulls last."""

    columns: tuple[str, ...] = ()
    indicators: tuple[Indicator, ...] = ()

    @classmethod
    def fit(
        cls,
        frame: DataFrame,
        columns: Sequence[str],
        indicate_missing: bool = True,
        max_indicators: int | None = None,
    ) -> "Vocabulary":
        """Collect the distinct values of the columns in one pass, including rare ones.

        Each value becomes a column, so fitting fails if there are more than ``max_indicators``.
        A job can raise the default limit by setting ``MAX_INDICATORS_SETTING`` in its session.
        """
        if max_indicators is None:
            max_indicators = int(
                frame.sparkSession.conf.get(MAX_INDICATORS_SETTING, str(MAX_INDICATORS))
            )
        counts = category_counts(frame, columns).take(max_indicators + 1)
        if len(counts) > max_indicators:
            raise TooManyCategoriesError(
                f"{', '.join(columns)} hold over {max_indicators} values; "
                f"drop identifiers and free text, or raise {MAX_INDICATORS_SETTING}."
            )
        null_pairs = [(column, None) for column in columns if indicate_missing]
        by_frequency = [
            row[:2] for row in sorted(counts, key=lambda row: (-row.row_count, row[:2]))
        ]
        names = _indicator_names([*null_pairs, *by_frequency], taken=frame.columns)
        pairs = sorted(
            [*sorted(by_frequency), *null_pairs],
            key=lambda pair: columns.index(pair[0]),
        )
        return cls(
            tuple(columns), tuple(Indicator(*pair, names[pair]) for pair in pairs)
        )

    def encode(self, frame: DataFrame) -> DataFrame:
        """Replace the string columns with their indicators. Unseen values encode as all zeros."""
        passthrough_columns = [
            quoted(name) for name in frame.columns if name not in self.columns
        ]
        indicator_exprs = {
            indicator.name: f"int({indicator.condition})"
            for indicator in self.indicators
        }
        return frame.selectExpr(*passthrough_columns, *to_select_exprs(indicator_exprs))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabulary to ``path``, overwriting any existing one."""
        rows = []
        for column in self.columns:
            indicators = [
                indicator for indicator in self.indicators if indicator.column == column
            ]
            rows.append(
                (
                    column,
                    [ind.value for ind in indicators],
                    [ind.name for ind in indicators],
                )
            )
        save_rows(spark, rows, _STORED_SCHEMA, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a vocabulary written by ``save``."""
        rows = load_rows(spark, _STORED_SCHEMA, path)
        indicators = [
            Indicator(column, value, name)
            for column, values, names in rows
            for value, name in zip(values, names, strict=True)
        ]
        return cls(tuple(column for column, _, _ in rows), tuple(indicators))


def category_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of string columns as ``(column_name, category, row_count)``."""
    non_null_df = unpivot_categories(frame, columns).filter("category IS NOT NULL")
    return non_null_df.groupBy("column_name", "category").agg(
        expr("count(1) AS row_count")
    )


def build_code_tables(
    frame: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build the code tables ``(column_name, code, category)`` for string columns.

    Values are numbered from 0 in order of first appearance, with rows sorted by ``order_by``. If a
    column contains nulls, its table also maps null to ``MISSING_CODE``.
    """
    return _assign_codes(
        _first_occurrences(unpivot_categories(frame, columns, order_by), order_by)
    )


def factorize(
    frame: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    max_inline_codes: int = MAX_INLINE_CODES,
) -> DataFrame:
    """Replace string columns with the integer codes defined by ``build_code_tables``.

    Codes for each column's most frequent values are inlined in the query plan. A column is joined
    to its code table only if it exceeds ``max_inline_codes``, and inlined values skip the lookup.
    """
    first_seen_df = _first_occurrences(
        unpivot_categories(frame, columns, order_by).filter("category IS NOT NULL"),
        order_by,
    )
    rank_expr = "row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category) AS rank"
    top_categories = first_seen_df.selectExpr("*", rank_expr).filter(
        f"rank <= {max_inline_codes + 1}"
    )
    top_categories = top_categories.orderBy("first_seen").take(
        len(columns) * (max_inline_codes + 1)
    )
    for column in columns:
        values = [row.category for row in top_categories if row.column_name == column]
        if len(values) <= max_inline_codes:
            frame = with_expressions(
                frame, {column: _inline_codes(column, enumerate(values))}
            )
        else:
            codes_df = _assign_codes(
                first_seen_df.filter(col("column_name") == column)
            ).drop("column_name")
            inline_expr = _inline_codes(
                column, codes_df.filter(col("category").isin(values)).collect()
            )
            frame = _join_codes(frame, column, codes_df, inline_expr, order_by)
    return frame


def _first_occurrences(unpivoted_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # min() over a struct requires a sort aggregate, so reduce the data with a hash aggregate first.
    *leading_keys, last_key = order_by
    return (
        unpivoted_df.groupBy("column_name", "category", *leading_keys)
        .agg(F.min(last_key).alias(last_key), expr("count(1) AS row_count"))
        .groupBy("column_name", "category")
        .agg(
            F.min(struct(*order_by)).alias("first_seen"),
            expr("sum(row_count) AS row_count"),
        )
    )


def _assign_codes(first_seen_df: DataFrame) -> DataFrame:
    numbered_df = add_row_number(
        first_seen_df.selectExpr("*", "category IS NULL AS missing"),
        "position",
        order=["first_seen"],
        groups=["column_name", "missing"],
    )
    return numbered_df.selectExpr(
        "column_name",
        f"int(IF(missing, {MISSING_CODE}, position - 1)) AS code",
        "category",
    )


def _inline_codes(column: str, codes: Iterable[tuple[int, str]]) -> str:
    cases = " ".join(
        f"WHEN {quoted(column)} <=> {text_literal(value)} THEN {code}"
        for code, value in [*codes, (MISSING_CODE, None)]
    )
    return f"CASE {cases} END"


def _join_codes(
    frame: DataFrame,
    column: str,
    codes_df: DataFrame,
    inline_expr: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Join the code table. Rows with an inlined code get a non-matching salt to avoid skew."""
    salt = f"IF({inline_expr} IS NULL, 0, xxhash64({', '.join(map(quoted, order_by))}) | 1)"
    lookup_df = codes_df.selectExpr(
        "category AS _category", "0L AS _lane", "code AS _code"
    )
    condition = expr(f"({quoted(column)}, {salt}) = (_category, _lane)")
    encoded_df = with_expressions(
        frame.join(lookup_df, condition, "left"),
        {column: f"coalesce({inline_expr}, _code)"},
    )
    return encoded_df.drop(*lookup_df.columns)


def _indicator_names(
    pairs: Iterable[tuple[str, str | None]], taken: Iterable[str]
) -> dict[tuple[str, str | None], str]:
    """Assign each ``(column, value)`` pair a unique name based on ``column_value``.

    Spark column names are case-insensitive. On a collision, the earlier pair keeps the base name
    and the later one gets a checksum suffix, so a rare variant never displaces an existing column.
    """
    used_names = {_normalize_case(name) for name in taken}
    names = {}
    for column, value in pairs:
        name = _UNSAFE_IN_NAMES.sub("_", _base_indicator_name(column, value))
        while _normalize_case(name) in used_names:
            name += f"_{zlib.crc32((value or '').encode()) & 0xFFFF:04x}"
        used_names.add(_normalize_case(name))
        names[column, value] = name
    return names


def _base_indicator_name(column: str, value: str | None) -> str:
    return f"{column}_{MISSING_SUFFIX if value is None else value}"


def _normalize_case(name: str) -> str:
    return name.replace("İ", "I").upper().casefold()
