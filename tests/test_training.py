"""Tests for model fitting, tuning and training jobs."""

import numpy as np
import pandas as pd
import pytest
from riskloom.models import families
from riskloom.models.fitting import TrainingSet, classify
from riskloom.models.forest import Forest
from riskloom.operators.resampling import ClassCounts
from riskloom.plans.feature_matrix import UNLABELLED_TABLE
from riskloom.plans.portfolio import load_scorecard
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.sources.tables import read_table, write_table

EXAMPLE_SCHEMA = "row_id long, label int, features array<double>"


@pytest.fixture(scope="module")
def planted(spark):
    """Return an imbalanced synthetic dataset where only the second of three features is informative."""
    rng = np.random.default_rng(2)
    points = rng.random((800, 3))
    labels = points[:, 1] + rng.normal(0, 0.1, 800) > 0.85
    rows = zip(range(800), labels.astype(int).tolist(), points.tolist(), strict=True)
    return create_local_dataframe(spark, rows, EXAMPLE_SCHEMA)


def test_forest_grows_to_pure_leaves_on_bounded_sample(spark):
    points = np.random.default_rng(0).random((2_000, 4)).tolist()
    noise_df = create_local_dataframe(
        spark, [(n, n % 2, point) for n, point in enumerate(points)], EXAMPLE_SCHEMA
    )
    training_set = TrainingSet.of(noise_df)
    full_forest, bounded_forest = (
        Forest.fit(training_set, 15, 0, max_rows_per_tree=n) for n in (2_000, 100)
    )
    assert max(tree.depth for tree in full_forest.model.trees) > 16
    assert classify(full_forest, noise_df).where("predicted = label").count() > 1_950
    assert bounded_forest.model.totalNumNodes < 15 * 2 * 100


def test_class_weights_increase_minority_predictions_and_are_skipped_when_balanced(
    planted,
):
    family = families.BOOSTED_BY_WEIGHTING.with_fixed(trees=2)
    training_set = TrainingSet.of(planted)
    weighted, unweighted = (
        {"class_weighted": flag, "row_sampled": False} for flag in (True, False)
    )
    balanced_counts = ClassCounts(5, 5)
    assert family.parameters(weighted, balanced_counts) == family.parameters(
        unweighted, balanced_counts
    )

    def count_predicted_positives(settings) -> int:
        return (
            classify(family.fit(training_set, settings), planted)
            .where("predicted = 1")
            .count()
        )

    assert count_predicted_positives(weighted) > count_predicted_positives(unweighted)
