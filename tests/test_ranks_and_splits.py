"""Tests for ranking, order statistics and splits against sort-based reference results."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from riskloom.operators.order_statistics import compute_order_statistics
from riskloom.operators.ranking import add_row_number, add_running_total, top_k
from riskloom.operators.splits import with_stratified_folds, with_holdout
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import collect_sorted_rows

RNG = np.random.default_rng(3)

DOUBLES = [
    RNG.normal(size=2001).tolist(),
    [7.0] * 700 + RNG.uniform(6.99, 7.01, 1400).tolist(),
    (1 + RNG.integers(0, 5000, 1000) * 2.0**-52).tolist() + [1.001],
    [-1.7e308, 1.7e308, 1e300, 1e295, 1e291, 5e-324, -5e-324, 0.0, -0.0, 1e-310],
    [42.0],
]
INTEGERS = [
    RNG.integers(-(2**63), 2**63 - 1, 3000).tolist() + [-(2**63), 2**63 - 1],
    [2**62 + offset for offset in range(1000)],
]


@pytest.mark.parametrize("max_fetched", [0, 250_000], ids=["splitting", "fetching"])
@pytest.mark.parametrize("kind, groups", [("double", DOUBLES), ("long", INTEGERS)])
def test_order_statistics_match_sorted_values(spark, kind, groups, max_fetched):
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    df = create_local_dataframe(spark, rows, f"group int, value {kind}")
    stats_by_group = compute_order_statistics(
        df, ["n div 2", "n * 3 div 4", "n - 1", "n"], max_fetched
    )
    for group_id, values in enumerate(groups):
        sorted_values = sorted(values)
        n = len(values)
        stats = stats_by_group[group_id]
        assert (stats.count, stats.minimum, stats.maximum) == (
            n,
            sorted_values[0],
            sorted_values[-1],
        )
        assert stats.at_rank == [
            sorted_values[n // 2],
            sorted_values[n * 3 // 4],
            sorted_values[-1],
            None,
        ]


@pytest.mark.parametrize(
    "rows_per_range", [10_000, 97], ids=["one range", "many ranges"]
)
def test_running_totals_span_ranges_and_reset_per_group(spark, rows_per_range):
    rows = [
        ("hot" if n % 3 else [None, "a", "z"][n // 3 % 3], n, n % 5) for n in range(900)
    ]
    df = create_local_dataframe(spark, rows, "g string, id int, w int")
    totals_df = add_running_total(
        df, col("w"), "total", [desc("id")], ["g"], rows_per_range
    )
    expected = {}
    for group in (None, "a", "hot", "z"):
        ids, weights = zip(
            *[row[1:] for row in reversed(rows) if row[0] == group], strict=True
        )
        expected.update(zip(ids, accumulate(weights), strict=True))
    assert totals_df.columns == ["g", "id", "w", "total"]
    assert {row.id: row.total for row in totals_df.collect()} == expected


def test_add_row_number_without_grouping_keys(spark):
    numbered_df = add_row_number(spark.range(500), "n", ["id"], rows_per_range=64)
    assert collect_sorted_rows(numbered_df) == [(n, n + 1) for n in range(500)]


def test_top_k_breaks_ties_by_name_and_puts_nulls_last(spark):
    rows = [("b", 1), ("a", 1), ("c", None), ("d", 2)]
    df = create_local_dataframe(spark, rows, "name string, score int")
    assert collect_sorted_rows(top_k(df, "score", "name", 2, "rank")) == [
        ("a", 1, 2),
        ("d", 2, 1),
    ]


@pytest.mark.parametrize("size", [0, 1, 10, 5001])
def test_holdout_size_is_thirty_percent_rounded_up(spark, size):
    holdout_df = with_holdout(spark.range(size), "id").filter("held_out")
    assert holdout_df.count() == math.ceil(3 * size / 10)


def test_holdout_is_uniform_and_depends_only_on_ids_and_seed(spark):
    def get_holdout_ids(df, **options):
        return {
            row.id
            for row in with_holdout(df, "id", **options).filter("held_out").collect()
        }

    holdout_ids = get_holdout_ids(spark.range(4000))
    assert holdout_ids == get_holdout_ids(
        spark.range(3999, -1, -1, 13).selectExpr("int(id)")
    )
    assert holdout_ids != get_holdout_ids(spark.range(4000), seed=1)
    assert abs(sum(key < 2000 for key in holdout_ids) - 600) < 70


def test_stratified_folds_are_contiguous_within_each_class(spark):
    labels = {key * key: int(key in (3, 50)) for key in range(103)}
    folds_df = with_stratified_folds(
        create_local_dataframe(spark, labels.items(), "id long, y int"), "id", "y"
    )
    class_counts = Counter(labels.values())
    seen_counts = Counter()
    for _, label, fold in collect_sorted_rows(folds_df):
        assert fold == 4 * seen_counts[label] // class_counts[label]
        seen_counts[label] += 1
