"""Incremental rollups: partial aggregates let new rows be merged without rescanning old ones."""

from pyspark.sql import DataFrame

from riskloom.functions.sql_text import quoted
from riskloom.operators.rollup import (
    ROW_COUNT,
    Aggregations,
    AggregationSpec,
    aggregation_name,
    aggregate_by_key,
)

ROW_COUNT_COLUMN = "_rows"

# SQL templates for each partial aggregate: (compute from raw rows, merge partials).
_PARTIAL_AGGREGATES = {
    "min": ("min({})", "min({})"),
    "max": ("max({})", "max({})"),
    "sum": ("sum({})", "sum({})"),
    "count": ("count({})", "sum({})"),
}

# For each statistic: (required partial aggregates, SQL template for the final value).
_STATISTICS = {
    "min": (["min"], "{min}"),
    "max": (["max"], "{max}"),
    "sum": (["sum"], "coalesce({sum}, 0)"),
    "mean": (["sum", "count"], "try_divide({sum}, {count})"),
    "size": ([], ROW_COUNT_COLUMN),
}


def compute_partial_aggregates(
    df: DataFrame, key: str, spec: AggregationSpec
) -> DataFrame:
    """Compute one row of partial aggregates per key. The aggregated values must be finite."""
    partial_exprs = {
        name: _PARTIAL_AGGREGATES[agg][0].format(quoted(column))
        for name, column, agg in _required_partials(spec)
    }
    return aggregate_by_key(df, key, {**partial_exprs, ROW_COUNT_COLUMN: ROW_COUNT})


def merge_measures(spec: AggregationSpec) -> Aggregations:
    """Return the aggregations that merge several rows of partial aggregates into one."""
    merge_exprs = {
        name: _PARTIAL_AGGREGATES[agg][1].format(quoted(name))
        for name, _, agg in _required_partials(spec)
    }
    return {**merge_exprs, ROW_COUNT_COLUMN: f"sum({ROW_COUNT_COLUMN})"}


def final_statistics(spec: AggregationSpec, prefix: str) -> dict[str, str]:
    """Return SQL that computes each statistic in ``spec`` from the partial aggregates."""
    return {
        aggregation_name(prefix, column, statistic): _STATISTICS[statistic][1].format(
            **{
                agg: quoted(_partial_column_name(column, agg))
                for agg in _PARTIAL_AGGREGATES
            }
        )
        for column, statistics in spec.items()
        for statistic in statistics
    }


def _required_partials(spec: AggregationSpec) -> list[tuple[str, str, str]]:
    return [
        (_partial_column_name(column, agg), column, agg)
        for column, statistics in spec.items()
        for statistic in statistics
        for agg in _STATISTICS[statistic][0]
    ]


def _partial_column_name(column: str, agg: str) -> str:
    return f"_{column}_{agg}"
