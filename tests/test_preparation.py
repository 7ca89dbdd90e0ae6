"""Tests for imputation, scaling and profiling."""

import numpy as np
import pytest

from riskloom.operators import profiling
from riskloom.operators.preparation import Preparation
from riskloom.plans.profiles import approximate_history_medians
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import INF, NAN, read_arrow, collect_sorted_rows

SCHEMA = "id int, `a.b` double, constant tinyint, empty double"


@pytest.fixture(scope="module")
def learned(spark):
    values = [1.0, 2.0, 3.0, 11.0, None, NAN, INF]
    df = create_local_dataframe(
        spark, [(n, v, -128, -INF) for n, v in enumerate(values)], SCHEMA
    )
    return df, Preparation.fit(df, ["a.b", "constant", "empty"])


def test_fill_imputes_interpolated_median_and_drops_empty_features(learned):
    df, preprocessor = learned
    imputed_df = preprocessor.fill(df, ["id"])
    assert imputed_df.columns == ["id", "a.b", "constant"]
    assert [row[1] for row in collect_sorted_rows(imputed_df)] == [
        1,
        2,
        3,
        11,
        2.5,
        2.5,
        2.5,
    ]


def test_new_rows_are_scaled_without_clipping(spark, learned):
    _, preprocessor = learned
    new_df = create_local_dataframe(
        spark, [(1, 16.0, -128, 9.0), (2, None, -126, None)], SCHEMA
    )
    assert collect_sorted_rows(preprocessor.scale(new_df, ["id"])) == [
        (1, 1.5, 0.0),
        (2, 0.15, 2.0),
    ]
    assert collect_sorted_rows(
        new_df.select("id", preprocessor.select(["empty", "a.b"]).vector())
    ) == [
        (1, [0.0, 1.5]),
        (2, [0.0, 0.15]),
    ]


def test_preprocessor_round_trips_through_save_and_load(spark, learned, tmp_path):
    _, preprocessor = learned
    preprocessor.save(spark, str(tmp_path / "preparation"))
    assert Preparation.load(spark, str(tmp_path / "preparation")) == preprocessor


def test_count_duplicates_treats_null_and_nan_as_equal(spark):
    rows = [("a", 1.0), ("a", 2.0), (None, None), (None, NAN), ("b", 1.0)]
    df = create_local_dataframe(spark, rows, "key string, v double")
    assert collect_sorted_rows(profiling.count_duplicates(df, ["key"])) == [(5, 2, 1)]


def test_approximate_medians_are_within_rank_error_tolerance(spark, larger_folder):
    estimates = approximate_history_medians(spark, larger_folder).collect()
    assert len(estimates) == 43
    for table_name, column, count, median in estimates:
        values = read_arrow(larger_folder, table_name)[column].to_numpy().astype(float)
        values = values[np.isfinite(values)]
        assert count == len(values)
        assert max((values < median).mean(), (values > median).mean()) <= 0.501
