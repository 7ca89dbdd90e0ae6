"""Tests for column expressions against hand-computed values."""

import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions import draws, numeric, sql_text
from riskloom.functions.outcomes import outcome_columns
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import INF, NAN


def evaluate_expression(spark, rows, schema, expression):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_ratio_returns_signed_infinity_for_zero_denominator_and_null_when_undefined(
    spark,
):
    cases = [
        (6.0, 3.0, 2.0),
        (1.0, 0.0, INF),
        (1.0, -0.0, INF),
        (-1.0, 0.0, -INF),
        (0.0, 0.0, None),
        (INF, INF, None),
        (None, 2.0, None),
        (NAN, 0.0, None),
        (2.0, NAN, None),
    ]
    actual = evaluate_expression(
        spark, cases, "a double, b double, wanted double", numeric.ratio("a", "b")
    )
    assert actual == [expected for *_, expected in cases]


def test_excess_is_zero_when_negative_or_missing(spark):
    rows = [(3.0, 0.0), (-2.0, 0.0), (None, 0.0), (NAN, 0.0)]
    assert evaluate_expression(
        spark, rows, "a double, b double", numeric.excess("a", "b")
    ) == [3, 0, 0, 0]


def test_difference_of_equal_infinities_is_null(spark):
    rows = [(INF, INF), (INF, 1.0), (5.0, 7.0)]
    actual = evaluate_expression(
        spark, rows, "a double, b double", numeric.difference("a", "b")
    )
    assert actual == [None, INF, -2.0]


def test_format_percent_rounds_half_to_even(spark):
    rows = [(count, total) for total in (3, 16, 2000) for count in range(total + 1)]
    actual = evaluate_expression(
        spark, rows, "part long, whole long", numeric.format_percent("part", "whole")
    )
    assert actual == [
        f"{round(Fraction(1000 * count, total)) / 10:.1f}%" for count, total in rows
    ]


def test_outcome_columns_classify_predictions_and_are_null_for_null_labels(spark):
    predictions_df = create_local_dataframe(
        spark, [(0, 1), (0, 0), (1, 1), (1, 0), (None, 1)], "label int, guess int"
    )
    outcome_rows = predictions_df.withColumns(
        outcome_columns("label", "guess")
    ).collect()
    assert [tuple(row)[2:] for row in outcome_rows] == [
        (-1, "FP", "False Positive"),
        (0, "TN", "True Negative"),
        (1, "TP", "True Positive"),
        (2, "FN", "False Negative"),
        (None, None, None),
    ]


def test_uniform_fraction_ignores_key_type_and_differs_by_salt(spark):
    ids_df = spark.range(2000).selectExpr("id", "smallint(id) AS narrow")
    fractions_df = ids_df.select(
        draws.uniform_fraction("id", "a", 1),
        draws.uniform_fraction("narrow", "a", 1),
        draws.uniform_fraction("id", "b", 1),
    )
    fractions_pdf = fractions_df.toDF("wide", "narrow", "other").toPandas()
    assert fractions_pdf.wide.equals(fractions_pdf.narrow)
    assert fractions_pdf.wide.between(0, 1, inclusive="left").all()
    assert abs(fractions_pdf.wide.mean() - 0.5) < 0.03
    assert abs(fractions_pdf.wide.corr(fractions_pdf.other)) < 0.1


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text(), max_size=10), st.lists(st.floats(allow_nan=False), max_size=10)
)
def test_literals_round_trip_through_sql(spark, strings, numbers):
    strings = [*strings, "${env:HOME}", "\\u0041 \\% '' \\", None]
    literals = [
        *map(sql_text.text_literal, strings),
        *map(sql_text.double_literal, numbers),
    ]
    assert list(spark.range(1).selectExpr(*literals).first()) == strings + numbers


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=20, max_size=200))
def test_magnitude_buckets_preserve_order(spark, values):
    values = sorted([*values, *(math.nextafter(value, 0) for value in values)])
    df = create_local_dataframe(spark, [(value,) for value in values], "v double")
    buckets = [
        row[0] for row in df.selectExpr(sql_text.magnitude_bucket("v", 7)).collect()
    ]
    assert all(map(math.isfinite, buckets))
    assert buckets == sorted(buckets)
