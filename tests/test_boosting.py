"""Tests for gradient-boosted trees against a reference implementation."""

import numpy as np
import pytest

from riskloom.models import boosting
from riskloom.models.boosting import BoostedTrees
from riskloom.models.fitting import TrainingSet, bin_edges, classify
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import spark_work

_RNG = np.random.default_rng(5)
POINTS = _RNG.integers(0, 30, (600, 3)) / 6
LABELS = (POINTS[:, 1] * POINTS[:, 2] + _RNG.normal(0, 2, 600) > 9).astype(int)


def reference_probabilities(
    trees, learning_rate, max_depth, min_leaf_weight, class_weights=(1, 1)
):
    def compute_leaf_value(mask):
        return -gradient[mask].sum() / (hessian[mask].sum() + 1)

    def score_split(*masks):
        return sum(-compute_leaf_value(mask) * gradient[mask].sum() for mask in masks)

    def find_best_split(mask):
        candidates = [
            (mask & (x <= threshold), mask & (x > threshold))
            for x in POINTS.T
            for threshold in np.unique(x)
        ]
        valid_splits = [
            pair
            for pair in candidates
            if min(hessian[child].sum() for child in pair) >= min_leaf_weight
        ]
        return max([(mask,), *valid_splits], key=lambda masks: score_split(*masks))

    def to_probabilities(outputs):
        return 1 / (1 + np.exp(-sum(outputs, np.zeros(len(LABELS)))))

    # Track each tree's contribution to the margins at every depth as it grows.
    tree_outputs = []
    weights = np.take(class_weights, LABELS)
    for _ in range(trees):
        leaves, level_outputs = [np.ones(len(LABELS), bool)], []
        for level in range(max_depth):
            probs = to_probabilities(
                tree[: level + offset][-1]
                for offset, tree in enumerate(reversed(tree_outputs), 1)
            )
            gradient, hessian = weights * (probs - LABELS), weights * probs * (
                1 - probs
            )
            leaves = [child for mask in leaves for child in find_best_split(mask)]
            level_outputs.append(
                learning_rate * sum(compute_leaf_value(mask) * mask for mask in leaves)
            )
        tree_outputs.append(level_outputs)
    return to_probabilities(tree[-1] for tree in tree_outputs)


@pytest.fixture(scope="module")
def examples(spark):
    rows = zip(range(len(LABELS)), LABELS.tolist(), POINTS.tolist(), strict=True)
    return create_local_dataframe(
        spark, rows, "row_id long, label int, features array<double>"
    )


def predict_probabilities(model, examples):
    return (
        classify(model, examples).toPandas().sort_values("row_id").probability.tolist()
    )


def test_batched_fits_match_reference_implementation(spark, examples, tmp_path):
    param_sets = [
        {"trees": 3, "learning_rate": 0.3, "max_depth": 3, "min_leaf_weight": 3},
        {"trees": 4, "learning_rate": 0.5, "max_depth": 1, "min_leaf_weight": 1},
        {
            "trees": 2,
            "learning_rate": 0.1,
            "max_depth": 2,
            "min_leaf_weight": 9,
            "class_weights": (1, 3),
        },
    ]
    full_set = TrainingSet.of(examples)
    subset = TrainingSet.of(examples.where("row_id < 100"))
    _, *models = BoostedTrees.fit_all(
        [(subset, param_sets[0]), *((full_set, params) for params in param_sets)]
    )
    for model, params in zip(models, param_sets, strict=True):
        assert predict_probabilities(model, examples) == pytest.approx(
            reference_probabilities(**params), abs=1e-4
        )
    assert (
        sum(models[0].importances) == pytest.approx(1)
        and models[0].importances[0] < 0.02
    )

    models[0].save(spark, f"{tmp_path}/model")
    loaded = BoostedTrees.load(spark, f"{tmp_path}/model")
    assert predict_probabilities(loaded, examples) == predict_probabilities(
        models[0], examples
    )


def test_model_is_independent_of_task_count(examples, monkeypatch):
    fit_spec = (
        TrainingSet.of(examples),
        {"trees": 12, "learning_rate": 0.3, "max_depth": 2, "row_share": 0.3},
    )
    (single_task_model,) = BoostedTrees.fit_all([fit_spec])
    monkeypatch.setattr("riskloom.models.fitting.MIN_VALUES_PER_TASK", 50)
    (multi_task_model,) = BoostedTrees.fit_all([fit_spec])
    assert predict_probabilities(multi_task_model, examples) == predict_probabilities(
        single_task_model, examples
    )
    assert classify(multi_task_model, examples).where("predicted = label").count() > 500


@pytest.fixture(scope="module")
def wide_examples(spark):
    points = np.random.default_rng(0).random((2_000, 60)).tolist()
    rows = [(n, n % 2, point) for n, point in enumerate(points)]
    return create_local_dataframe(
        spark, rows, "row_id long, label int, features array<double>"
    )


def test_histograms_are_not_collected_to_driver(spark, wide_examples, monkeypatch):
    fit_spec = (
        TrainingSet.of(wide_examples),
        {"trees": 3, "learning_rate": 0.3, "max_depth": 6},
    )
    monkeypatch.setattr("riskloom.models.fitting.MIN_VALUES_PER_TASK", 8_000)
    with spark_work(spark) as metrics:
        BoostedTrees.fit_all([fit_spec])
    histogram_bytes_per_task = 3 * 63 * 60 * 32 * 16
    assert metrics["returned"] < histogram_bytes_per_task / 2


def test_each_partition_holds_blocks_from_one_training_set(
    spark, wide_examples, monkeypatch
):
    training_sets = [TrainingSet.of(wide_examples) for _ in range(4)]
    monkeypatch.setattr("riskloom.models.fitting.MIN_VALUES_PER_TASK", 8_000)
    blocks = boosting._binned_blocks(
        [(ts, {}) for ts in training_sets], {ts: bin_edges(ts) for ts in training_sets}
    )
    fit_ids = blocks.mapPartitions(
        lambda partition: [{fit_id for *_, margins in partition for fit_id in margins}]
    )
    assert fit_ids.collect() == [{fit_id} for fit_id in range(4) for _ in range(2)]


def test_driver_result_size_is_bounded_for_weighted_and_sampled_fits(
    spark, wide_examples, monkeypatch
):
    training_set = TrainingSet.of(wide_examples)
    base_params = {"trees": 3, "learning_rate": 0.1, "max_depth": 5}
    fit_specs = [
        (training_set, base_params | {"row_share": 0.3}),
        (training_set, base_params | {"class_weights": (1, 3)}),
    ]
    monkeypatch.setattr("riskloom.models.fitting.MIN_VALUES_PER_TASK", 5_000)
    with spark_work(spark) as metrics:
        models = BoostedTrees.fit_all(fit_specs)
    assert [len(model.trees) for model in models] == [3, 3] and metrics[
        "returned"
    ] < 3e6
