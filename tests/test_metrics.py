"""Tests for model evaluation metrics against hand-computed and brute-force values."""

import numpy as np
import pytest

from riskloom.operators import metrics
from riskloom.plans import portfolio, portfolio_sql
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import assert_matches_sql, pairwise_auc, collect_sorted_rows

RNG = np.random.default_rng(8)
LABELS = (RNG.random(3000) < 0.2).astype(int)
CONTINUOUS_SCORES = RNG.normal(size=3000) + LABELS
SCORES = {
    "spread": CONTINUOUS_SCORES,
    "a third tied": np.where(np.arange(3000) % 3, CONTINUOUS_SCORES, 0.4),
    "crowded": 5 + CONTINUOUS_SCORES * 1e-9,
}


def create_scores_df(spark, labels, scores):
    return create_local_dataframe(
        spark, zip(labels.tolist(), scores.tolist(), strict=True), "y int, s double"
    )


def test_confusion_computes_counts_and_f_beta_for_positive_class(spark):
    rows = [(1, 1), (1, 0), (1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]
    predictions_df = create_local_dataframe(spark, rows, "y int, guess int")
    assert collect_sorted_rows(metrics.confusion(predictions_df, "y", "guess")) == [
        (1, 1, 2, 3, 5 / 14)
    ]
    assert collect_sorted_rows(
        metrics.confusion(predictions_df, "y", "guess", beta=1)
    ) == [(1, 1, 2, 3, 2 / 5)]
    assert collect_sorted_rows(
        metrics.confusion(predictions_df.limit(0), "y", "guess")
    ) == [(0, 0, 0, 0, 0.0)]


@pytest.mark.parametrize("kind", SCORES)
def test_auc_is_exact_and_approximate_auc_is_within_tolerance(spark, kind):
    scores_df = create_scores_df(spark, LABELS, SCORES[kind])
    expected_auc = pairwise_auc(LABELS, SCORES[kind])
    exact = metrics.roc_auc(scores_df, "y", "s", rows_per_range=400).first()
    assert tuple(exact) == (
        LABELS.sum(),
        3000 - LABELS.sum(),
        pytest.approx(expected_auc, abs=1e-12),
    )
    estimate = metrics.approximate_roc_auc(scores_df, "y", "s").first()
    assert tuple(estimate) == (
        *exact[:2],
        pytest.approx(expected_auc, abs=metrics.AUC_TOLERANCE),
    )


@pytest.mark.parametrize("measure", [metrics.roc_auc, metrics.approximate_roc_auc])
def test_auc_is_null_for_single_class(spark, measure):
    scores_df = create_scores_df(spark, np.zeros(3, int), np.arange(3.0))
    assert collect_sorted_rows(measure(scores_df, "y", "s")) == [(0, 3, None)]


def test_approximate_auc_of_saved_model_matches_sql(spark, larger_folder):
    auc_df = portfolio.approximate_roc_auc(spark, larger_folder)
    assert_matches_sql(auc_df, portfolio_sql.ROC_AUC, larger_folder, absolute=0.001)
