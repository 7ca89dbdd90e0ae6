"""Tests that each resampling algorithm matches its definition."""

import numpy as np
import pytest

from riskloom.operators import resampling
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.plans import rebalancing
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import pairwise_distances, collect_sorted_rows, spark_work

SCHEMA = "row_id long, label int, features array<double>"


def create_examples_df(spark, num_negatives: int, num_positives: int):
    points = (
        np.random.default_rng(5).random((num_negatives + num_positives, 3)).tolist()
    )
    return create_local_dataframe(
        spark, [(n, int(n >= num_negatives), p) for n, p in enumerate(points)], SCHEMA
    )


def reference_nearest_neighbours(pdf, k: int) -> np.ndarray:
    points = np.stack(pdf.features)
    distances = pairwise_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, axis=1, kind="stable")[:, :k]


def collect_sorted_by_key(df):
    return df.toPandas().sort_values(list(resampling.ROW_KEY), ignore_index=True)


def test_smote_interpolates_between_minority_row_and_one_of_five_nearest_neighbours(
    spark, larger_folder
):
    pdf = collect_sorted_by_key(rebalancing.smote_oversample(spark, larger_folder))
    synthetic = pdf[pdf.synthetic]
    minority = pdf[~pdf.synthetic & (pdf.target == 1)].set_index("row_id")
    assert len(synthetic) + len(minority) == (pdf.target == 0).sum() // 2
    assert synthetic.row_id.tolist() == list(range(1, len(synthetic) + 1))
    assert (synthetic.target == 1).all() and synthetic.gap.between(
        0, 1, inclusive="left"
    ).all()

    base_idx, neighbour_idx = (
        minority.index.get_indexer(synthetic[name])
        for name in ("base_id", "neighbour_id")
    )
    neighbour_mask = (
        reference_nearest_neighbours(minority, 5)[base_idx] == neighbour_idx[:, None]
    )
    assert neighbour_mask.any(axis=1).all()
    assert neighbour_mask.mean(axis=0).min() > 0.12
    assert len(set(base_idx)) > 0.9 * len(minority)
    points = np.stack(minority.features)
    gap = synthetic.gap.to_numpy()[:, None]
    expected = points[base_idx] + gap * (points[neighbour_idx] - points[base_idx])
    np.testing.assert_allclose(np.stack(synthetic.features), expected)


def test_smote_tomek_drops_both_rows_of_each_link(spark, larger_folder):
    pdf = collect_sorted_by_key(rebalancing.smote_tomek(spark, larger_folder))
    nearest = reference_nearest_neighbours(pdf, 1)[:, 0]
    labels = pdf.target.to_numpy()
    in_tomek_link = (nearest[nearest] == np.arange(len(pdf))) & (
        labels[nearest] != labels
    )
    assert labels.mean() == 0.5 and in_tomek_link.any()
    assert pdf.kept.tolist() == (~in_tomek_link).tolist()


def test_smote_enn_keeps_only_rows_whose_label_matches_all_three_neighbours(
    spark, folder
):
    pdf = collect_sorted_by_key(rebalancing.smote_enn(spark, folder))
    labels = pdf.target.to_numpy()
    assert labels.mean() == 0.5
    label_matches = labels[reference_nearest_neighbours(pdf, 3)] == labels[:, None]
    assert pdf.kept.tolist() == label_matches.all(axis=1).tolist()


@pytest.mark.parametrize(
    "query", [rebalancing.random_undersample, rebalancing.smote_undersample]
)
def test_undersampling_keeps_all_defaulters_and_balances_classes(spark, folder, query):
    pdf = query(spark, folder).toPandas()
    assert pdf[pdf.target == 1].kept.all()
    assert pdf[pdf.kept].target.mean() == 0.5


@pytest.mark.parametrize(
    "zeros, ones, kept_per_class, made",
    [
        (100, 10, 50, 40),
        (3, 101, 50, 47),
        (10, 8, 8, 0),
        (5, 5, 5, 0),
        (9, 1, 1, 0),
        (9, 0, 0, 0),
    ],
)
def test_default_sampler_produces_expected_class_counts(
    spark, zeros, ones, kept_per_class, made
):
    rows = resampling.rebalance(
        create_examples_df(spark, zeros, ones), "SMOTE"
    ).collect()
    assert (
        sorted(row.label for row in rows) == [0] * kept_per_class + [1] * kept_per_class
    )
    assert sum(row.synthetic for row in rows) == made


def test_resampling_does_not_depend_on_partitioning(spark):
    examples_df = create_examples_df(spark, 300, 30)
    baseline_df, repartitioned_df = (
        resampling.rebalance(df, "SMOTE")
        for df in (examples_df, examples_df.repartition(7))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)


def test_tomek_links_and_enn_on_one_dimensional_data(spark):
    points_by_label = {0: [0, 1, 2.5, 7, 10], 1: [10.4, 15, 16.1, 17.5, 19.7]}
    rows = [
        (int(10 * x), label, [float(x)])
        for label, xs in points_by_label.items()
        for x in xs
    ]
    df = create_local_dataframe(spark, rows, SCHEMA)
    (link,) = resampling.find_tomek_links(df, ["row_id"]).collect()
    assert (link.zero.row_id, link.one.row_id) == (100, 104)
    dropped_df = resampling.apply_edited_nearest_neighbours(df, ["row_id"]).where(
        "NOT kept"
    )
    assert collect_sorted_rows(dropped_df.select("row_id", "agreeing")) == [
        (70, 2),
        (100, 1),
        (104, 1),
    ]


def test_rebalance_rejects_unknown_sampler(spark):
    with pytest.raises(ValueError, match="SMOTETOMEK"):
        resampling.rebalance(create_examples_df(spark, 2, 2), "smote")


@pytest.mark.parametrize(
    "recall, scanning_rows", [(1.0, 0), (1.0, 5_000), (0.9, 5_000)]
)
def test_tomek_links_across_cells_match_full_neighbour_search(
    spark, monkeypatch, recall, scanning_rows
):
    monkeypatch.setattr("riskloom.operators.neighbours.MIN_CELL_ROWS", 250)
    monkeypatch.setattr(
        "riskloom.operators.neighbours.MAX_SCANNING_ROWS", scanning_rows
    )
    df = create_examples_df(spark, 700, 300)
    neighbour_rows = nearest_neighbours(df, ["row_id"], 1, recall=recall).collect()
    nearest = {row.row_id: row.neighbours[0].row_id for row in neighbour_rows}
    expected = [
        (n, nearest[n])
        for n in range(700)
        if nearest[n] >= 700 and nearest[nearest[n]] == n
    ]
    links_df = resampling.find_tomek_links(df, ["row_id"], recall)
    assert (
        expected
        and collect_sorted_rows(links_df.select("zero.row_id", "one.row_id"))
        == expected
    )


def test_tomek_link_search_has_bounded_shuffle_size_for_wide_rows(spark, monkeypatch):
    monkeypatch.setattr("riskloom.operators.neighbours.MIN_CELL_ROWS", 200)
    points = np.random.default_rng(0).random((2_000, 100))
    df = create_local_dataframe(
        spark, [(n, int(n < 100), p) for n, p in enumerate(points.tolist())], SCHEMA
    )
    with spark_work(spark) as metrics:
        assert resampling.find_tomek_links(df, ["row_id"], 0.9).count()
    assert metrics["shuffled"] < 4 * points.nbytes
