"""Aggregate history tables to one row per key.

The builders return *aggregations*, ``{output column: aggregate SQL}``. These are merged with ``|``
and computed by ``aggregate_by_key`` in a single groupBy, however many segments and categories they cover.
All of them support map-side partial aggregation, so a skewed key does not overload a single task.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import to_select_exprs, quoted, text_literal
from riskloom.operators.columns import explode_rows, nan_to_null
from riskloom.operators.encoding import Vocabulary

AggregationSpec = Mapping[str, Sequence[str]]
Aggregations = dict[str, str]

ROW_COUNT = "count(1)"

# Nulls are ignored but infinities are not. An empty sum is 0; undefined results are null.
_AGGREGATE_TEMPLATES = {
    "min": "min({value})",
    "max": "max({value})",
    "mean": "nanvl(avg({value}), NULL)",
    "sum": "IF(isnan(sum({value})), NULL, coalesce(sum({value}), 0))",
    "var": "nanvl(var_samp({value}), NULL)",
    "nunique": "count(DISTINCT {value})",
    "size": "{rows}",
}

# Every statistic of a 0/1 indicator can be derived from its count of ones, so they share one counter.
INDICATOR_AGGREGATE_TEMPLATES = {
    "min": "int({ones} = {rows})",
    "max": "int({ones} > 0)",
    "mean": "{ones} / {rows}",
    "sum": "{ones}",
    "var": "try_divide({ones} / {rows} * ({rows} - {ones}), {rows} - 1)",
}


def aggregation_name(prefix: str, column: str, statistic: str) -> str:
    """Return the output name ``prefix_column_statistic``, or ``column_statistic`` without a prefix."""
    return f"{prefix}_{column}_{statistic}" if prefix else f"{column}_{statistic}"


def build_aggregations(spec: AggregationSpec, prefix: str = "") -> Aggregations:
    """Build an aggregate expression for each column and statistic in ``spec``."""
    return {
        aggregation_name(prefix, column, statistic): _AGGREGATE_TEMPLATES[
            statistic
        ].format(value=quoted(column), rows=ROW_COUNT)
        for column, statistics in spec.items()
        for statistic in statistics
    }


def flag_segments(
    df: DataFrame, status_column: str, segments: Mapping[str, str]
) -> DataFrame:
    """For each ``{prefix: value}``, flag the rows where ``status_column`` equals that value."""
    flags = {
        _segment_flag_name(prefix): f"{quoted(status_column)} <=> {text_literal(value)}"
        for prefix, value in segments.items()
    }
    return df.selectExpr("*", *to_select_exprs(flags))


def build_segment_aggregations(
    spec: AggregationSpec, prefixes: Iterable[str]
) -> Aggregations:
    """Build conditional aggregations that apply ``spec`` to each segment flagged by ``flag_segments``.

    A key with no rows in a segment gets null for all of that segment's aggregations, including sums.
    """
    aggregations = {}
    for prefix in prefixes:
        in_segment = quoted(_segment_flag_name(prefix))
        count_expr = _count_where(in_segment)
        for column, statistics in spec.items():
            value_expr = f"IF({in_segment}, {quoted(column)}, NULL)"
            for statistic in statistics:
                agg_expr = _AGGREGATE_TEMPLATES[statistic].format(
                    value=value_expr, rows=count_expr
                )
                name = aggregation_name(prefix, column, statistic)
                aggregations[name] = f"IF({count_expr} > 0, {agg_expr}, NULL)"
    return aggregations


def build_category_aggregations(
    vocabulary: Vocabulary, prefix: str = "", statistics: Sequence[str] = ("mean",)
) -> Aggregations:
    """Build aggregations for each category's indicator; the mean is the category's relative frequency."""
    return {
        aggregation_name(
            prefix, indicator.name, statistic
        ): INDICATOR_AGGREGATE_TEMPLATES[statistic].format(
            ones=_count_where(indicator.condition), rows=ROW_COUNT
        )
        for indicator in vocabulary.indicators
        for statistic in statistics
    }


def aggregate_by_key(df: DataFrame, key: str, aggregations: Aggregations) -> DataFrame:
    """Group by ``key`` and compute the aggregations, treating NaN inputs as null."""
    return nan_to_null(df).groupBy(key).agg(*map(expr, to_select_exprs(aggregations)))


def unpivot_segments(
    df: DataFrame, key: str, spec: AggregationSpec, prefixes: Iterable[str]
) -> DataFrame:
    """Unpivot prefixed aggregate columns to one row per key and ``prefix``."""
    names = list(build_aggregations(spec))
    rows = [
        {
            "prefix": text_literal(prefix),
            **{name: quoted(f"{prefix}_{name}") for name in names},
        }
        for prefix in prefixes
    ]
    return explode_rows(df, [key], rows)


def _count_where(condition: str) -> str:
    return f"count(IF({condition}, 1, NULL))"


def _segment_flag_name(prefix: str) -> str:
    return f"_in_{prefix}"
