"""Tests for nearest neighbour search against a brute-force reference."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators import cells
from riskloom.operators.centres import CentreTree
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.plans import model_inputs_sql, rebalancing
from riskloom.plans.common_sql import APPLICATION_NUMERIC_COLUMNS
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import pairwise_distances, run_sql


def generate_points(kind: str, size: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    points = rng.random((size, 4))
    if kind == "lattice":
        return np.floor(points * 4)
    if kind == "a third equal":
        points[::3] = 0.5
    if kind == "all equal":
        points[:] = 0.25
    if kind == "far from the origin":
        return 1e6 + points * 1e-3
    if kind == "outliers":
        points[:3] *= 1000
    return points


POINT_DISTRIBUTIONS = [
    "uniform",
    "lattice",
    "a third equal",
    "all equal",
    "far from the origin",
    "outliers",
]


def brute_force_knn(points: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    distances = pairwise_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    neighbour_indices = np.argsort(distances, axis=1, kind="stable")[
        :, : min(k, len(points) - 1)
    ]
    return [
        [(distances[i, j], j) for j in neighbours]
        for i, neighbours in enumerate(neighbour_indices)
    ]


def run_knn_search(
    spark, points: np.ndarray, k: int, **options
) -> list[list[tuple[float, int]]]:
    df = create_local_dataframe(
        spark, enumerate(points.tolist()), "id long, features array<double>"
    )
    rows = nearest_neighbours(df, ["id"], k, **options).collect()
    return [
        list(map(tuple, row.neighbours)) for row in sorted(rows, key=lambda row: row.id)
    ]


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.sampled_from(POINT_DISTRIBUTIONS),
    st.integers(1, 2500),
    st.integers(1, 7),
    st.integers(0, 99),
)
def test_search_within_cell_is_exact(kind, size, k, seed):
    points = generate_points(kind, size, seed)
    queries = generate_points(kind, 50, seed + 1)
    distances = pairwise_distances(queries, points)
    radius = np.where(
        np.arange(50) % 2, np.inf, np.quantile(distances, 0.01, axis=1, method="lower")
    )
    expected = [
        (query_index, point_index, distances[query_index, point_index])
        for query_index in range(50)
        for point_index in np.argsort(distances[query_index], kind="stable")[:k]
        if distances[query_index, point_index] <= radius[query_index]
    ]
    assert (
        list(zip(*cells.nearest(queries, radius, points, k), strict=True)) == expected
    )


@pytest.mark.parametrize("kind", POINT_DISTRIBUTIONS)
def test_search_across_cells_is_exact_and_breaks_ties_by_key(spark, kind):
    points = generate_points(kind, 1500)
    assert run_knn_search(spark, points, 5, cell_rows=100) == brute_force_knn(points, 5)


def test_search_is_exact_with_multi_pass_tree_build(spark, monkeypatch):
    monkeypatch.setattr("riskloom.operators.neighbours._CELLS_PER_SPLIT", 3)
    points = generate_points("a third equal", 2000)
    assert run_knn_search(spark, points, 2, cell_rows=120) == brute_force_knn(points, 2)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_search_returns_all_other_rows_when_fewer_than_k(spark, size):
    points = generate_points("uniform", size)
    assert run_knn_search(spark, points, 5) == brute_force_knn(points, 5)


@settings(max_examples=60, deadline=None, database=None)
@given(st.sampled_from(POINT_DISTRIBUTIONS), st.integers(1, 700), st.integers(0, 99))
def test_centre_tree_bounds_cell_sizes_and_finds_all_cells_within_radius(
    kind, size, seed
):
    points = generate_points(kind, size, seed)
    tree = CentreTree.grow(points, 30, 6)
    cell_ids = tree.cell_of(points)
    for cell_id in set(cell_ids):
        assert (cell_ids == cell_id).sum() >= min(6, size) and len(
            np.unique(points[cell_ids == cell_id], axis=0)
        ) <= 60
    assert [tree.cell_of(point[None])[0] for point in points[:20]] == cell_ids[
        :20
    ].tolist()
    distances = pairwise_distances(points, points)
    radius = np.quantile(distances, 0.05, axis=1)
    query_cell_pairs = set(zip(*tree.cells_within(points, radius)[:2], strict=True))
    assert {
        (i, cell_ids[j]) for i, j in np.argwhere(distances < radius[:, None])
    } <= query_cell_pairs


@pytest.mark.parametrize("size", [500, 5_000])
def test_centre_tree_colocates_high_dimensional_neighbours_across_table_sizes(size):
    rng = np.random.default_rng(size)
    cluster_centres = rng.random((size // 10, 300)) < 0.1
    base_points, directions = (
        cluster_centres[rng.integers(len(cluster_centres), size=size)] for _ in range(2)
    )
    points = base_points + 0.4 * rng.random((size, 1)) * directions
    partial_sq_distances = np.square(points).sum(axis=1) - 2 * points @ points.T
    np.fill_diagonal(partial_sq_distances, np.inf)
    cell_ids = CentreTree.grow(points[::2], 64, 2).cell_of(points)
    assert (cell_ids[partial_sq_distances.argmin(axis=1)] == cell_ids).mean() > 0.9


@pytest.mark.parametrize("kind", ["a third equal", "all equal", "outliers"])
def test_approximate_search_returns_k_neighbours_with_multi_pass_tree_build(
    spark, monkeypatch, kind
):
    monkeypatch.setattr("riskloom.operators.neighbours._CELLS_PER_SPLIT", 5)
    points = generate_points(kind, 2000)
    actual = np.array(run_knn_search(spark, points, 3, cell_rows=120, recall=0.95))
    assert (
        actual[:, :, 0] <= np.array(brute_force_knn(points, 3))[:, -1:, 0]
    ).mean() > 0.93


@pytest.mark.parametrize("room_for_centres", [0, 1_000])
def test_approximate_search_meets_target_recall_and_prunes_cells(
    spark, monkeypatch, room_for_centres
):
    monkeypatch.setattr(
        "riskloom.operators.neighbours.MAX_CENTRE_VALUES", room_for_centres
    )
    points = np.random.default_rng(1).random((3000, 12))
    approximate = run_knn_search(spark, points, 5, cell_rows=200, recall=0.9)
    exact = brute_force_knn(points, 5)
    hits = [
        pair in exact_row
        for row, exact_row in zip(approximate, exact, strict=True)
        for pair in row
    ]
    assert len(hits) == 5 * len(points)
    assert 0.88 < np.mean(hits) < 0.95


def test_approximate_search_meets_target_recall_on_all_features(spark, larger_folder):
    vectors = run_sql(
        model_inputs_sql.feature_vectors_sql(APPLICATION_NUMERIC_COLUMNS), larger_folder
    ).sort_by("sk_id_curr")
    exact = brute_force_knn(np.array(vectors["features"].to_pylist()), 5)
    kth_distances = dict(
        zip(
            vectors["sk_id_curr"].to_pylist(),
            (row[-1][0] for row in exact),
            strict=True,
        )
    )
    pairs_pdf = rebalancing.approximate_nearest_neighbours(
        spark, larger_folder
    ).toPandas()
    assert len(pairs_pdf) == 5 * len(kth_distances)
    assert (
        pairs_pdf.distance <= pairs_pdf.sk_id_curr.map(kth_distances) + 1e-12
    ).mean() >= 0.9


def test_memory_is_bounded_for_many_queries_in_one_cell_corner():
    rng = np.random.default_rng(0)
    points = rng.random((4_096, 10))
    queries = rng.random((40_000, 10)) * 0.05
    tracemalloc.start()
    try:
        query_indices, _, _ = cells.nearest(
            queries, np.full(len(queries), np.inf), points, 4
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(query_indices) == 4 * len(queries) and peak_bytes < 100e6


def test_memory_is_bounded_for_many_queries_with_large_radius():
    rng = np.random.default_rng(1)
    points = rng.random((500, 10))
    queries = rng.random((40_000, 10))
    tracemalloc.start()
    try:
        _, _, distances = cells.nearest(queries, np.full(len(queries), 2.0), points, 4)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        distances[-400:],
        np.sort(pairwise_distances(queries[-100:], points))[:, :4].ravel(),
    )
    assert peak_bytes < 100e6


@pytest.mark.parametrize("kind", ["copies", "equally far apart"])
def test_ties_are_broken_by_lowest_index_with_bounded_memory(kind):
    points = (
        np.random.default_rng(2).random((10, 10)).repeat(300, 0)
        if kind == "copies"
        else np.eye(250)
    )
    tracemalloc.start()
    try:
        _, neighbour_indices, _ = cells.nearest(
            points, np.full(len(points), np.inf), points, 4
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        neighbour_indices,
        pairwise_distances(points, points).argsort(kind="stable")[:, :4].ravel(),
    )
    assert peak_bytes < 30e6
