"""Tests for per-key aggregations against hand-computed results."""

import pytest

from riskloom.functions.sql_text import to_select_exprs
from riskloom.operators import incremental
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.rollup import (
    build_category_aggregations,
    flag_segments,
    aggregate_by_key,
    build_segment_aggregations,
    build_aggregations,
)
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import INF, NAN, assert_same_table, collect_sorted_rows

ALL_STATISTICS = ("min", "max", "mean", "sum", "var", "nunique", "size")


def test_statistics_skip_missing_values_but_not_infinities(spark):
    groups = {
        1: [None, NAN],
        2: [5],
        3: [1, INF],
        4: [INF, -INF],
        5: [1, 3, 3, 5, None],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "key int, v double")
    assert collect_sorted_rows(
        aggregate_by_key(df, "key", build_aggregations({"v": ALL_STATISTICS}))
    ) == [
        (1, None, None, None, 0.0, None, 0, 2),
        (2, 5.0, 5.0, 5.0, 5.0, None, 1, 1),
        (3, 1.0, INF, INF, INF, None, 2, 2),
        (4, -INF, INF, None, None, None, 2, 2),
        (5, 1.0, 5.0, 3.0, 12.0, pytest.approx(8 / 3), 3, 5),
    ]


def test_empty_segment_is_null_and_all_null_segment_sums_to_zero(spark):
    rows = [
        (1, "Active", 100.0),
        (1, "Closed", 300.0),
        (2, "Active", None),
        (3, "active", 50.0),
    ]
    df = create_local_dataframe(spark, rows, "key int, state string, v double")
    flagged_df = flag_segments(df, "state", {"a": "Active"})
    aggregated_df = aggregate_by_key(
        flagged_df, "key", build_segment_aggregations({"v": ["sum", "size"]}, ["a"])
    )
    assert aggregated_df.columns == ["key", "a_v_sum", "a_v_size"]
    assert collect_sorted_rows(aggregated_df) == [
        (1, 100.0, 1),
        (2, 0.0, 1),
        (3, None, None),
    ]


def test_category_aggregations_match_explicit_one_hot_encoding(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (1, "A"), (2, "a"), (3, "{b}"), (3, "{b}")]
    df = create_local_dataframe(spark, rows, "key int, c string")
    vocabulary = Vocabulary.fit(df, ["c"])
    statistics = ALL_STATISTICS[:5]
    one_hot_aggs = build_aggregations(
        {indicator.name: statistics for indicator in vocabulary.indicators}, "x"
    )
    assert_same_table(
        aggregate_by_key(
            df, "key", build_category_aggregations(vocabulary, "x", statistics)
        ).toArrow(),
        aggregate_by_key(vocabulary.encode(df), "key", one_hot_aggs).toArrow(),
    )


def test_merged_partial_aggregates_match_full_aggregation(spark):
    nullable_value_expr = "IF(id % 7 > 0 AND id % 3 > 0, id, NULL) AS v"
    df = spark.range(200).selectExpr("id", "id % 7 AS key", nullable_value_expr)
    spec = {"v": ("min", "max", "mean", "sum", "size")}
    first_partial_df, second_partial_df = (
        incremental.compute_partial_aggregates(df.filter(predicate), "key", spec)
        for predicate in ("id < 5", "id >= 5")
    )
    merged_df = aggregate_by_key(
        first_partial_df.union(second_partial_df),
        "key",
        incremental.merge_measures(spec),
    )
    assert_same_table(
        merged_df.selectExpr(
            "key", *to_select_exprs(incremental.final_statistics(spec, "x"))
        ).toArrow(),
        aggregate_by_key(df, "key", build_aggregations(spec, "x")).toArrow(),
    )
