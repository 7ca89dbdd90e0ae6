"""Tests for column drift, with a NumPy reference implementation."""

import csv

import numpy as np
import pandas as pd
import pytest
from riskloom.operators.drift import column_drift
from riskloom.plans.feature_matrix import LABELLED_TABLE, UNLABELLED_TABLE
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import INF, NAN, collect_sorted_rows


def reference_drift(baseline: pd.Series, current: pd.Series) -> float:
    baseline, current = (
        np.sort(values[np.isfinite(values)])
        for values in (baseline.astype(float), current.astype(float))
    )
    if not len(current) or len(set(baseline)) < 2:
        return NAN
    distinct_values = np.union1d(baseline, current)
    cdf_diffs = abs(
        baseline.searchsorted(distinct_values, "right") / len(baseline)
        - current.searchsorted(distinct_values, "right") / len(current)
    )
    return cdf_diffs[:-1] @ np.diff(distinct_values) / baseline.std()


@pytest.mark.parametrize("rows_per_range", [100, 2])
def test_drift_of_shifted_equal_constant_and_empty_columns(spark, rows_per_range):
    schema = "shifted double, equal int, constant int, empty double"
    baseline_df = create_local_dataframe(
        spark, [(0.0, 1, 7, None), (2.0, 5, 7, INF)], schema
    )
    current_df = create_local_dataframe(
        spark, [(3.0, 5, 8, 1.0), (5.0, 1, 9, NAN)] * 2, schema
    )
    assert collect_sorted_rows(
        column_drift(baseline_df, current_df, baseline_df.columns, rows_per_range)
    ) == [
        ("constant", 0, 0, 7, 8.5, None),
        ("empty", 1, 0.5, None, 1, None),
        ("equal", 0, 0, 3, 3, 0),
        ("shifted", 0, 0, 1, 4, 3),
    ]
