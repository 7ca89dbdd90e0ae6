"""Tests for random forest split selection, training cost and storage size."""

import tracemalloc

import numpy as np
import pytest

from riskloom.models import deep_trees, families
from riskloom.models.fitting import TrainingSet, bin_edges, classify
from riskloom.models.forest import Forest
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import collect_sorted_rows, spark_work


@pytest.fixture(scope="module")
def noise(spark):
    points = np.random.default_rng(0).random((3_000, 4)).tolist()
    rows = [(n, n % 2, point) for n, point in enumerate(points)]
    return create_local_dataframe(
        spark, rows, "row_id long, label int, features array<double>"
    )


def test_deep_forest_does_not_run_one_spark_job_per_level(spark, noise):
    training_set = TrainingSet.of(noise)
    with spark_work(spark) as spark_metrics:
        forest = Forest.fit(training_set, 12, 0)
    assert (
        len(forest.model.trees) == 12
        and min(tree.depth for tree in forest.model.trees) > 16
    )
    assert spark_metrics["jobs"] <= 5


def test_forest_is_independent_of_partitioning_and_task_assignment(noise, monkeypatch):
    expected = Forest.fit(TrainingSet.of(noise), 6, 1)
    monkeypatch.setattr("riskloom.models.forest._MAX_BYTES_PER_TASK", 1)
    actual = Forest.fit(TrainingSet.of(noise.repartition(5)), 6, 1)
    assert (
        actual.model.trees == expected.model.trees and len(set(actual.model.trees)) == 6
    )


def test_split_minimizes_weighted_gini_impurity():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 32, 400).astype(np.uint8)
    weights = rng.poisson(1, 400)
    labels = (values + rng.normal(0, 8, 400) > 20).astype(np.uint8)

    def positive_rate(mask):
        return np.average(labels[mask], weights=weights[mask])

    def weighted_gini(*masks):
        return sum(
            2 * weights[mask].sum() * positive_rate(mask) * (1 - positive_rate(mask))
            for mask in masks
        )

    left_mask = min(
        (values <= threshold for threshold in range(31)),
        key=lambda mask: weighted_gini(mask, ~mask),
    )
    tree, (gain,) = deep_trees.grow(values[:, None], labels, weights, rng, 2, 1)
    assert gain == pytest.approx(
        weighted_gini(left_mask | ~left_mask) - weighted_gini(left_mask, ~left_mask)
    )
    np.testing.assert_allclose(
        tree.vote(values[:, None]),
        np.where(left_mask, positive_rate(left_mask), positive_rate(~left_mask)),
    )


@pytest.mark.parametrize("min_split_rows, votes", [(4, [1, 0, 0, 0]), (5, [0.25] * 4)])
def test_node_split_respects_min_split_rows(min_split_rows, votes):
    binned = np.arange(4, dtype=np.uint8)[:, None]
    labels = np.array([1, 0, 0, 0])
    tree, _ = deep_trees.grow(
        binned, labels, np.ones(4), np.random.default_rng(0), min_split_rows, 30
    )
    assert tree.vote(binned).tolist() == votes


@pytest.mark.parametrize("rate", [1.0, 0.1])
def test_bootstrap_counts_are_poisson_and_differ_by_tree(rate):
    row_hashes = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    counts_a, counts_b = (
        deep_trees.bootstrap_counts(row_hashes, 0, tree_index, rate)
        for tree_index in (0, 1)
    )
    assert (counts_a.mean(), counts_a.var()) == pytest.approx((rate, rate), rel=0.03)
    assert abs(np.corrcoef(counts_a, counts_b)[0, 1]) < 0.01


def test_saved_forest_is_compact_and_preserves_predictions(spark, noise, tmp_path):
    forest = Forest.fit(TrainingSet.of(noise), 20, 0)
    forest.save(spark, f"{tmp_path}/model")
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 4 * forest.model.totalNumNodes
    )
    loaded = Forest.load(spark, f"{tmp_path}/model")
    assert loaded.importances == forest.importances
    assert collect_sorted_rows(classify(loaded, noise)) == collect_sorted_rows(
        classify(forest, noise)
    )


def test_in_place_training_set_avoids_shuffle_and_is_order_independent(spark, noise):
    with spark_work(spark) as spark_metrics:
        training_set = TrainingSet.in_place(noise, 4)
    assert training_set.counts.total == 3_000 and spark_metrics["shuffled"] < 3_000
    repartitioned_set = TrainingSet.in_place(noise.repartition(7), 4)
    assert (
        Forest.fit(training_set, 3, 0).model.trees
        == Forest.fit(repartitioned_set, 3, 0).model.trees
    )


def test_fitting_full_parameter_grid_runs_few_spark_jobs(spark, noise):
    family = families.FOREST
    training_set = TrainingSet.of(noise)
    fit_args = [
        (training_set, family.parameters(params, training_set.counts))
        for params in family.grid
    ]
    with spark_work(spark) as spark_metrics:
        larger_forest, smaller_forest = Forest.fit_all(fit_args)
    assert len(larger_forest.model.trees) == len(smaller_forest.model.trees) == 100
    assert (
        larger_forest.model.totalNumNodes > smaller_forest.model.totalNumNodes
        and spark_metrics["jobs"] <= 10
    )


def test_high_dimensional_fit_runs_few_spark_jobs_and_ranks_informative_feature_first(
    spark,
):
    points = np.random.default_rng(1).random((1_000, 400)).tolist()
    rows = [(n, int(point[300] > 0.7), point) for n, point in enumerate(points)]
    training_set = TrainingSet.of(
        create_local_dataframe(
            spark, rows, "row_id long, label int, features array<double>"
        )
    )
    with spark_work(spark) as spark_metrics:
        importances = Forest.fit(training_set, 10, 0).importances
    assert (
        np.argmax(importances) == 300
        and sum(importances) == pytest.approx(1)
        and spark_metrics["jobs"] <= 5
    )


def test_bin_edges_are_computed_without_collecting_sample_to_driver(spark):
    points = np.random.default_rng(2).random((5_000, 20))
    rows = [(n, n % 2, point) for n, point in enumerate(points.tolist())]
    training_set = TrainingSet.of(
        create_local_dataframe(
            spark, rows, "row_id long, label int, features array<double>"
        )
    )
    with spark_work(spark) as spark_metrics:
        edges = bin_edges(training_set)
    np.testing.assert_array_equal(
        edges[:, :-1], np.quantile(points, np.arange(1, 32) / 32, axis=0).T
    )
    assert (
        np.isinf(edges[:, -1]).all() and spark_metrics["returned"] < points.nbytes / 20
    )


def test_tree_training_does_not_copy_column_major_input():
    binned = np.random.default_rng(4).integers(0, 32, (900, 10_000), np.uint8).T
    labels = (binned[:, ::9].mean(axis=1) > 15.5).astype(np.uint8)
    weights = np.arange(10_000) % 3
    tracemalloc.start()
    try:
        tree, _ = deep_trees.grow(
            binned, labels, weights, np.random.default_rng(0), 2, 2
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    in_bag_arrays = (
        np.ascontiguousarray(array[weights > 0]) for array in (binned, labels, weights)
    )
    assert tree == deep_trees.grow(*in_bag_arrays, np.random.default_rng(0), 2, 2)[0]
    assert tree.size == 7 and peak_bytes < binned.nbytes / 3


def test_bins_are_contiguous_per_feature_and_right_inclusive():
    values = np.random.default_rng(5).integers(-2, 70, (500, 3)) / 2
    edges = np.full((3, 32), np.inf)
    edges[0, :31], edges[1, :2] = np.arange(31), (0, 1)
    binned = deep_trees.bins_by_feature(values, edges)
    np.testing.assert_array_equal(binned, list(map(np.searchsorted, edges, values.T)))
    assert binned.flags.c_contiguous and binned.dtype == np.uint8
